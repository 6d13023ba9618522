-- The findings reviewed in several databases, with their last review.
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
)
SELECT schema_name, table_name, ccs_key, ccs_ccm_code, ccs_ccm_name,
       count(DISTINCT database_name) AS year_count,
       min(database_name) AS first_database, max(database_name) AS last_database,
       max(ccs_date) AS last_date,
       first(ccs_status ORDER BY ccs_date DESC, ccs_id DESC NULLS LAST, ccs_status DESC)
           AS last_status
FROM reviews
GROUP BY ALL
HAVING year_count > 1
