-- Findings by latest status per database and company, with subtotals.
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
), latest AS (
    SELECT * FROM reviews LEFT JOIN ccm_statuses ON csa_id = ccs_status
    QUALIFY 1 = row_number() OVER (PARTITION BY full_name, ccs_key, ccs_ccm_code, ccs_ccm_name
                                   ORDER BY ccs_date DESC, ccs_id DESC NULLS LAST, ccs_status DESC)
)
SELECT 0 AS rollup_level, database_name, schema_name, ccs_status, csa_status, count(*) AS findings
FROM latest GROUP BY ALL
UNION ALL SELECT 1, database_name, schema_name, NULL, NULL, count(*) FROM latest GROUP BY ALL
UNION ALL SELECT 2, database_name, NULL, NULL, NULL, count(*) FROM latest GROUP BY ALL
UNION ALL SELECT 3, NULL, NULL, NULL, NULL, count(*) FROM latest HAVING count(*) > 0
