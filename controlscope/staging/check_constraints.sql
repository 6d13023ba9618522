-- Offending rows per source table, staging rule and column.
WITH staged AS (
    SELECT schema_name,
           '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS table_name,
           (SELECT min(cpy_label) FROM companies
            WHERE lower(rtrim(cpy_code, ' ')) = lower(rtrim(schema_name, ' '))) AS company,
           * EXCLUDE (database_name, schema_name, table_name)
    FROM ccs_actions
    WHERE database_name IN ('fy2021', 'fy2022', 'fy2023') AND table_name ILIKE 'T_%_CCS'
      AND NOT (coalesce(rtrim(ccs_usr_login, ' '), '') = '' AND coalesce(ccs_status, 1) = 1)
), offences(table_name, rule_name, column_name) AS (
    (SELECT table_name, 'unique', 'ccs_id' FROM staged WHERE ccs_id IS NOT NULL
     QUALIFY count(*) OVER (PARTITION BY table_name, ccs_id) > 1)
    UNION ALL SELECT table_name, 'not_null', 'ccs_id' FROM staged WHERE ccs_id IS NULL
    UNION ALL SELECT table_name, 'not_null', 'ccs_date' FROM staged WHERE ccs_date IS NULL
    UNION ALL SELECT table_name, 'not_null', 'ccs_status' FROM staged WHERE ccs_status IS NULL
    UNION ALL SELECT table_name, 'max_length', 'schema_name' FROM staged
              WHERE length(rtrim(schema_name, ' ')) > 10
    UNION ALL SELECT table_name, 'max_length', 'table_name' FROM staged
              WHERE length(rtrim(table_name, ' ')) > 96
    UNION ALL SELECT table_name, 'max_length', 'company' FROM staged
              WHERE length(rtrim(company, ' ')) > 100
    UNION ALL SELECT table_name, 'max_length', 'ccs_key' FROM staged
              WHERE length(rtrim(ccs_key, ' ')) > 2550
    UNION ALL SELECT table_name, 'max_length', 'ccs_ccm_code' FROM staged
              WHERE length(rtrim(ccs_ccm_code, ' ')) > 10
    UNION ALL SELECT table_name, 'max_length', 'ccs_ccm_name' FROM staged
              WHERE length(rtrim(ccs_ccm_name, ' ')) > 200
    UNION ALL SELECT table_name, 'max_length', 'ccs_usr_login' FROM staged
              WHERE length(rtrim(ccs_usr_login, ' ')) > 100
    UNION ALL SELECT table_name, 'max_length', 'ccs_usr_name' FROM staged
              WHERE length(rtrim(ccs_usr_name, ' ')) > 200
)
SELECT *, count(*) AS violations FROM offences GROUP BY ALL
