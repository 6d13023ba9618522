-- The distinct staged rows that break a rule, with their reasons.
WITH staged AS (
    SELECT schema_name,
           '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS table_name,
           (SELECT min(cpy_label) FROM companies
            WHERE lower(rtrim(cpy_code, ' ')) = lower(rtrim(schema_name, ' '))) AS company,
           * EXCLUDE (database_name, schema_name, table_name)
    FROM ccs_actions
    WHERE database_name IN ('fy2021', 'fy2022', 'fy2023') AND table_name ILIKE 'T_%_CCS'
      AND NOT (coalesce(rtrim(ccs_usr_login, ' '), '') = '' AND coalesce(ccs_status, 1) = 1)
), judged AS (
    SELECT table_name, ccs_id, ccs_date, ccs_status, concat_ws(',',
        CASE WHEN count(ccs_id) OVER (PARTITION BY table_name, ccs_id) > 1 THEN 'duplicate_id' END,
        CASE WHEN ccs_id IS NULL OR ccs_date IS NULL OR ccs_status IS NULL THEN 'null_value' END,
        CASE WHEN
            length(rtrim(schema_name, ' ')) > 10 OR length(rtrim(table_name, ' ')) > 96
            OR length(rtrim(company, ' ')) > 100 OR length(rtrim(ccs_key, ' ')) > 2550
            OR length(rtrim(ccs_ccm_code, ' ')) > 10 OR length(rtrim(ccs_ccm_name, ' ')) > 200
            OR length(rtrim(ccs_usr_login, ' ')) > 100 OR length(rtrim(ccs_usr_name, ' ')) > 200
        THEN 'too_long' END) AS reasons
    FROM (SELECT DISTINCT * FROM staged)
)
SELECT * FROM judged WHERE reasons <> ''
