-- The periods during which each finding held one status.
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
), marked AS (
    SELECT *, ccs_status IS DISTINCT FROM lag(ccs_status) OVER in_order AS starts_period
    FROM reviews
    WINDOW in_order AS (PARTITION BY full_name, ccs_key, ccs_ccm_code, ccs_ccm_name
                        ORDER BY ccs_date, ccs_id NULLS FIRST, ccs_status)
), numbered AS (
    SELECT *, (sum(starts_period::INTEGER) OVER in_order)::BIGINT AS period_no
    FROM marked
    WINDOW in_order AS (PARTITION BY full_name, ccs_key, ccs_ccm_code, ccs_ccm_name
                        ORDER BY ccs_date, ccs_id NULLS FIRST, ccs_status)
)
SELECT full_name, ccs_key, ccs_ccm_code, ccs_ccm_name, period_no, ccs_status,
       min(ccs_date) AS valid_from,
       lead(min(ccs_date)) OVER (PARTITION BY full_name, ccs_key, ccs_ccm_code, ccs_ccm_name
                                 ORDER BY period_no) AS valid_to,
       count(*) AS review_count
FROM numbered
GROUP BY full_name, ccs_key, ccs_ccm_code, ccs_ccm_name, period_no, ccs_status
