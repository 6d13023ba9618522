-- Each open finding with every active supervisor or controller of its control, or with nobody.
WITH actions AS (
    SELECT '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
           lower(rtrim(schema_name, ' ')) AS company, lower(rtrim(ccs_key, ' ')) AS ccs_key,
           lower(rtrim(ccs_ccm_code, ' ')) AS ccs_ccm_code,
           lower(rtrim(ccs_ccm_name, ' ')) AS ccs_ccm_name, ccs_id, ccs_date, ccs_status,
           ccs_date IS NOT NULL AND ccs_status IS NOT NULL
               AND NOT (ccs_status = 1 AND coalesce(rtrim(ccs_usr_login, ' '), '') = '') AS is_review
    FROM ccs_actions
), findings AS (
    SELECT *, if(is_review, ccs_status, NULL) AS last_status,
           if(is_review, ccs_date, NULL) AS last_date
    FROM actions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY full_name, ccs_key, ccs_ccm_code, ccs_ccm_name
        ORDER BY is_review DESC, ccs_date DESC, ccs_id DESC NULLS LAST, ccs_status DESC
    )
), owners AS (
    SELECT lower(rtrim(ccm_xcpy, ' ')) AS company, lower(rtrim(ccm_code, ' ')) AS ccs_ccm_code,
           lower(rtrim(ccm_name, ' ')) AS ccs_ccm_name, usr_id,
           bool_or(cus_xpfc = 1) AS supervises, bool_or(cus_xpfc = 2) AS controls
    FROM ccm_rules JOIN ccm_assignments ON cus_xccm = ccm_id JOIN app_users ON usr_id = cus_xusr
    WHERE usr_active AND cus_xpfc IN (1, 2)
    GROUP BY ALL
)
SELECT full_name, ccs_key, ccs_ccm_code, ccs_ccm_name, usr_id, supervises IS TRUE AS is_supervisor,
       controls IS TRUE AS is_controller, last_status, last_date
FROM findings LEFT JOIN owners USING (company, ccs_ccm_code, ccs_ccm_name)
WHERE (last_status IN (4, 5)) IS NOT TRUE
