-- The non-empty action tables of the fiscal years, with company and row count.
SELECT '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
       schema_name, table_name, cpy_code, cpy_label, sum(row_count)::BIGINT AS row_count
FROM table_files LEFT JOIN companies ON lower(rtrim(cpy_code, ' ')) = lower(rtrim(schema_name, ' '))
WHERE object_type = 'U'
  AND database_name IN ('fy2021', 'fy2022', 'fy2023') AND table_name ILIKE 'T_%_CCS'
GROUP BY ALL
HAVING sum(row_count) > 0
