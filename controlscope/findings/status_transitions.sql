-- Moves between statuses per company, with their mean duration.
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
    SELECT schema_name, lag(ccs_status) OVER in_order AS from_status, ccs_status AS to_status,
           epoch_us(ccs_date) - epoch_us(lag(ccs_date) OVER in_order) AS microseconds
    FROM (SELECT DISTINCT schema_name, full_name, ccs_key, ccs_ccm_code, ccs_ccm_name,
                          ccs_date, ccs_id, ccs_status
          FROM reviews)
    WINDOW in_order AS (PARTITION BY full_name, ccs_key, ccs_ccm_code, ccs_ccm_name
                        ORDER BY ccs_date, ccs_id NULLS FIRST, ccs_status)
)
SELECT schema_name, from_status, to_status, count(*) AS moves, avg(microseconds) / 3.6e9 AS mean_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
