-- The enabled reports that missing imports block, directly or through other reports.
WITH RECURSIVE needs AS (
    SELECT DISTINCT rpt_code, rpt_selected, lower(rtrim(piece, ' ')) AS token
    FROM report_catalog, unnest(string_split(rpt_import_map, '|')) pieces(piece)
    WHERE rtrim(piece, ' ') <> ''
), blocked AS (
    SELECT fiscal_year, cpy_code, rpt_code, 0 AS depth
    FROM (VALUES (2021), (2022), (2023)) years(fiscal_year), companies, needs
    WHERE token NOT IN (SELECT lower(rtrim(rpt_code, ' ')) FROM report_catalog) AND NOT EXISTS (
        SELECT 1 FROM table_files
        WHERE database_name = 'fy' || fiscal_year AND object_type = 'U' AND NOT is_system
          AND row_count > 0 AND lower(rtrim(schema_name, ' ')) = lower(rtrim(cpy_code, ' '))
          AND lower(rtrim(table_name, ' ')) IN (token, 't_' || token)
    )
    UNION
    SELECT fiscal_year, cpy_code, needs.rpt_code, depth + 1
    FROM blocked JOIN needs ON token = lower(rtrim(blocked.rpt_code, ' '))
    WHERE depth < (SELECT count(*) FROM report_catalog)
)
SELECT fiscal_year, cpy_code, rpt_code, min(depth) AS depth
FROM blocked JOIN report_catalog USING (rpt_code)
WHERE rpt_selected = 1
GROUP BY ALL
