-- The signed actions whose login holds no duty on their control.
WITH actions AS (
    SELECT * REPLACE (lower(rtrim(ccs_key, ' ')) AS ccs_key,
                      lower(rtrim(ccs_ccm_code, ' ')) AS ccs_ccm_code,
                      lower(rtrim(ccs_ccm_name, ' ')) AS ccs_ccm_name),
           '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
           nullif(lower(rtrim(ccs_usr_login, ' ')), '') AS login,
           login IS NULL AND coalesce(ccs_status, 1) = 1 AS placeholder
    FROM ccs_actions
), accounts AS (
    SELECT usr_id, lower(rtrim(usr_login, ' ')) AS account FROM app_users
), rules AS (
    SELECT ccm_id, lower(rtrim(ccm_xcpy, ' ')) AS company, lower(rtrim(ccm_code, ' ')) AS code,
           lower(rtrim(ccm_name, ' ')) AS name
    FROM ccm_rules
)
SELECT full_name, ccs_id, login, ccs_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM accounts WHERE account = login) THEN 'unknown_user'
            WHEN NOT EXISTS (SELECT 1 FROM rules WHERE company = lower(rtrim(schema_name, ' '))
                             AND code = ccs_ccm_code AND name = ccs_ccm_name) THEN 'no_rule'
            ELSE 'not_assigned' END AS reason
FROM actions
WHERE login IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ccm_assignments JOIN accounts ON usr_id = cus_xusr JOIN rules ON ccm_id = cus_xccm
    WHERE cus_xpfc IN (1, 2) AND account = login AND company = lower(rtrim(schema_name, ' '))
      AND code = ccs_ccm_code AND name = ccs_ccm_name
)
