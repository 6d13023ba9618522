-- The findings that have nothing but placeholders.
WITH actions AS (
    SELECT * REPLACE (lower(rtrim(ccs_key, ' ')) AS ccs_key,
                      lower(rtrim(ccs_ccm_code, ' ')) AS ccs_ccm_code,
                      lower(rtrim(ccs_ccm_name, ' ')) AS ccs_ccm_name),
           '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
           nullif(lower(rtrim(ccs_usr_login, ' ')), '') AS login,
           login IS NULL AND coalesce(ccs_status, 1) = 1 AS placeholder
    FROM ccs_actions
)
SELECT full_name, ccs_key, ccs_ccm_code, ccs_ccm_name, count(*) AS times_flagged,
       min(ccs_date) AS first_flagged,
       (DATE '2024-03-31' - min(ccs_date)::DATE)::INTEGER AS age_days
FROM actions
GROUP BY ALL
HAVING bool_and(placeholder)
