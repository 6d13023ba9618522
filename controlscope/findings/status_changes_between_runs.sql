-- The findings whose status is new or different after a quarter.
WITH actions AS (
    SELECT * REPLACE (lower(rtrim(ccs_key, ' ')) AS ccs_key,
                      lower(rtrim(ccs_ccm_code, ' ')) AS ccs_ccm_code,
                      lower(rtrim(ccs_ccm_name, ' ')) AS ccs_ccm_name),
           '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
           nullif(lower(rtrim(ccs_usr_login, ' ')), '') AS login,
           login IS NULL AND coalesce(ccs_status, 1) = 1 AS placeholder
    FROM ccs_actions
), reviews AS (
    SELECT * FROM actions WHERE ccs_date IS NOT NULL AND ccs_status IS NOT NULL AND NOT placeholder
), compared AS (
    SELECT full_name, ccs_key, ccs_ccm_code, ccs_ccm_name, max(ccs_date) AS last_date,
           first(ccs_status ORDER BY ccs_date DESC, ccs_id DESC NULLS LAST, ccs_status DESC)
               FILTER (ccs_date <= TIMESTAMP '2023-12-31 10:00:00') AS old_status,
           first(ccs_status ORDER BY ccs_date DESC, ccs_id DESC NULLS LAST, ccs_status DESC)
               AS new_status
    FROM reviews
    WHERE ccs_date <= TIMESTAMP '2024-03-31 10:00:00'
    GROUP BY ALL
)
SELECT full_name, ccs_key, ccs_ccm_code, ccs_ccm_name, old_status, new_status,
       CASE WHEN old_status IS NULL THEN 'new' ELSE 'changed' END AS change_type, last_date
FROM compared
WHERE old_status IS DISTINCT FROM new_status
