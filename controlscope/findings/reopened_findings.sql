-- The findings in which a closing review is followed by one that does not close.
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
), moves AS (
    SELECT *, lag(ccs_status) OVER in_order AS old_status, lag(ccs_date) OVER in_order AS old_date
    FROM reviews
    WINDOW in_order AS (PARTITION BY full_name, ccs_key, ccs_ccm_code, ccs_ccm_name
                        ORDER BY ccs_date, ccs_id NULLS FIRST, ccs_status)
)
SELECT full_name, ccs_key, ccs_ccm_code, ccs_ccm_name, count(*) AS reopenings,
       max(ccs_date) AS last_reopened,
       min(epoch_us(ccs_date) - epoch_us(old_date)) / 3.6e9 AS shortest_closed_hours
FROM moves
WHERE old_status IN (4, 5) AND ccs_status NOT IN (4, 5)
GROUP BY ALL
