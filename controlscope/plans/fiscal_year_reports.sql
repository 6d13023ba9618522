-- Records and source tables in each report of each fiscal year.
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
), valid AS (
    SELECT *, substr(table_name, 4, 4)::INTEGER AS fiscal_year
    FROM staged
    WHERE table_name IN (SELECT table_name FROM verdicts WHERE NOT failed)
), inventory AS (
    SELECT database_name, schema_name, table_name, count(*) AS file_count,
           sum(row_count)::BIGINT AS row_count,
           ceil(coalesce(sum(size_bytes), 0) / 1024)::BIGINT AS total_space_kb,
           max(written_at) AS last_written
    FROM table_files
    WHERE object_type = 'U' AND NOT is_system
    GROUP BY ALL
    HAVING sum(row_count) > 0
), tokens AS (
    SELECT min(piece) AS refquery
    FROM report_catalog, unnest(string_split(rpt_import_map, '|')) pieces(piece)
    WHERE rpt_selected = 1
    GROUP BY lower(rtrim(piece, ' '))
), coverage AS (
    SELECT *
    FROM tokens CROSS JOIN (VALUES (2021), (2022), (2023)) years(fiscal_year)
    LEFT JOIN inventory
           ON database_name = 'fy' || fiscal_year
          AND lower(rtrim(table_name, ' '))
              IN (lower(rtrim(refquery, ' ')), 't_' || lower(rtrim(refquery, ' ')))
), records AS (
    SELECT fiscal_year, report, schema_name, table_name
    FROM (
        SELECT *, 'all_actions' AS report FROM valid
        UNION ALL
        SELECT *, 'latest_status' FROM valid
        QUALIFY 1 = rank() OVER (
            PARTITION BY table_name, lower(rtrim(ccs_key, ' ')), lower(rtrim(ccs_ccm_code, ' ')),
                         lower(rtrim(ccs_ccm_name, ' '))
            ORDER BY ccs_date DESC NULLS LAST
        )
    )
    LEFT JOIN ccm_rules
           ON lower(rtrim(ccm_xcpy, ' ')) = lower(rtrim(schema_name, ' '))
          AND lower(rtrim(ccm_code, ' ')) = lower(rtrim(ccs_ccm_code, ' '))
          AND lower(rtrim(ccm_name, ' ')) = lower(rtrim(ccs_ccm_name, ' '))
    LEFT JOIN ccm_statuses ON csa_id = ccs_status
    UNION ALL
    SELECT fiscal_year, 'import_coverage', schema_name, table_name FROM coverage
), counts AS (
    SELECT fiscal_year, report, count(*) AS row_count,
           count(DISTINCT (schema_name, table_name)) FILTER (table_name IS NOT NULL) AS table_count
    FROM records
    GROUP BY ALL
)
SELECT fiscal_year, report, coalesce(row_count, 0) AS row_count,
       coalesce(table_count, 0) AS table_count, 'ok' AS status
FROM (VALUES (2021), (2022), (2023)) years(fiscal_year)
CROSS JOIN (VALUES ('all_actions'), ('latest_status'), ('import_coverage')) reports(report)
LEFT JOIN counts USING (fiscal_year, report)
