-- Rows found, read and staged per source table, each loaded all or nothing.
WITH staged AS (
    SELECT schema_name,
           '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS table_name,
           (SELECT min(cpy_label) FROM companies
            WHERE lower(rtrim(cpy_code, ' ')) = lower(rtrim(schema_name, ' '))) AS company,
           * EXCLUDE (database_name, schema_name, table_name)
    FROM ccs_actions
    WHERE database_name IN ('fy2021', 'fy2022', 'fy2023') AND table_name ILIKE 'T_%_CCS'
      AND NOT (coalesce(rtrim(ccs_usr_login, ' '), '') = '' AND coalesce(ccs_status, 1) = 1)
), verdicts AS (
    SELECT table_name, count(*) AS candidates,
           count(DISTINCT ccs_id) < count(*) OR bool_or(coalesce(
               ccs_date IS NULL OR ccs_status IS NULL OR
               length(rtrim(schema_name, ' ')) > 10 OR length(rtrim(table_name, ' ')) > 96
               OR length(rtrim(company, ' ')) > 100 OR length(rtrim(ccs_key, ' ')) > 2550
               OR length(rtrim(ccs_ccm_code, ' ')) > 10 OR length(rtrim(ccs_ccm_name, ' ')) > 200
               OR length(rtrim(ccs_usr_login, ' ')) > 100 OR length(rtrim(ccs_usr_name, ' ')) > 200,
               false)) AS failed
    FROM staged
    GROUP BY table_name
), sources AS (
    SELECT '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
           (SELECT sum(row_count)::BIGINT FROM table_files f
            WHERE f.database_name = a.database_name AND f.schema_name = a.schema_name
              AND f.table_name = a.table_name) AS rows_found,
           count(*) AS rows_read
    FROM ccs_actions a
    WHERE database_name IN ('fy2021', 'fy2022', 'fy2023') AND table_name ILIKE 'T_%_CCS'
    GROUP BY database_name, schema_name, table_name
)
SELECT full_name AS table_name, rows_found, rows_read,
       CASE WHEN failed THEN 0 ELSE coalesce(candidates, 0) END AS rows_staged,
       CASE WHEN failed THEN 'failed' ELSE 'ok' END AS status
FROM sources LEFT JOIN verdicts ON full_name = verdicts.table_name
