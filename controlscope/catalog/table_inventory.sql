-- Files, rows and size of every non-empty user table.
WITH inventory AS (
    SELECT database_name, schema_name, table_name, count(*) AS file_count,
           sum(row_count)::BIGINT AS row_count,
           ceil(coalesce(sum(size_bytes), 0) / 1024)::BIGINT AS total_space_kb,
           max(written_at) AS last_written
    FROM table_files
    WHERE object_type = 'U' AND NOT is_system
    GROUP BY ALL
    HAVING sum(row_count) > 0
)
SELECT database_name, schema_name, table_name,
       (SELECT min(cpy_label) FROM companies
        WHERE lower(rtrim(cpy_code, ' ')) = lower(rtrim(schema_name, ' '))) AS company,
       file_count, row_count, total_space_kb, last_written
FROM inventory
