-- The findings that one login both worked on and then closed.
WITH actions AS (
    SELECT * REPLACE (lower(rtrim(ccs_key, ' ')) AS ccs_key,
                      lower(rtrim(ccs_ccm_code, ' ')) AS ccs_ccm_code,
                      lower(rtrim(ccs_ccm_name, ' ')) AS ccs_ccm_name),
           '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
           nullif(lower(rtrim(ccs_usr_login, ' ')), '') AS login,
           login IS NULL AND coalesce(ccs_status, 1) = 1 AS placeholder
    FROM ccs_actions
), signed AS (
    SELECT *, min(ccs_date) FILTER (ccs_status IN (2, 3, 6))
        OVER (PARTITION BY full_name, ccs_key, ccs_ccm_code, ccs_ccm_name, login) AS worked_at
    FROM actions
    WHERE login IS NOT NULL
)
SELECT full_name, ccs_key, ccs_ccm_code, ccs_ccm_name, login, worked_at, min(ccs_date) AS closed_at
FROM signed
WHERE ccs_status IN (4, 5) AND ccs_date >= worked_at
GROUP BY ALL
