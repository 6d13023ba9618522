-- The needed inputs that each company lacks in each fiscal year.
WITH needs AS (
    SELECT DISTINCT rpt_code, rpt_selected, lower(rtrim(piece, ' ')) AS token
    FROM report_catalog, unnest(string_split(rpt_import_map, '|')) pieces(piece)
    WHERE rtrim(piece, ' ') <> ''
)
SELECT fiscal_year, cpy_code, token AS refquery, count(*) AS reports_affected
FROM (VALUES (2021), (2022), (2023)) years(fiscal_year), companies, needs
WHERE rpt_selected = 1 AND NOT EXISTS (
    SELECT 1 FROM table_files
    WHERE database_name = 'fy' || fiscal_year AND object_type = 'U' AND NOT is_system
      AND row_count > 0 AND lower(rtrim(schema_name, ' ')) = lower(rtrim(cpy_code, ' '))
      AND lower(rtrim(table_name, ' ')) IN (token, 't_' || token)
)
GROUP BY ALL
