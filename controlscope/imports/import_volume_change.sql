-- Each table's rows per fiscal year beside the year before.
WITH sizes AS (
    SELECT fiscal_year, lower(rtrim(schema_name, ' ')) AS schema_name,
           lower(rtrim(table_name, ' ')) AS table_name,
           coalesce(sum(f.row_count) FILTER (database_name = 'fy' || fiscal_year), 0)::BIGINT
               AS row_count,
           coalesce(sum(f.row_count) FILTER (database_name = 'fy' || (fiscal_year - 1)), 0)::BIGINT
               AS previous_rows
    FROM table_files f, (VALUES (2021), (2022), (2023)) years(fiscal_year)
    WHERE object_type = 'U' AND NOT is_system
    GROUP BY 1, 2, 3
)
SELECT *, row_count / nullif(previous_rows, 0) AS ratio
FROM sizes
WHERE row_count > 0 OR previous_rows > 0
