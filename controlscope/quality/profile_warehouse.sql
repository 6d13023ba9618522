-- The figures of every column of the warehouse's tables, from their values as text.
WITH described AS (
    SELECT 'ccs_actions' AS table_name, column_name, column_type FROM (DESCRIBE ccs_actions)
    UNION ALL
    SELECT 'build_log' AS table_name, column_name, column_type FROM (DESCRIBE build_log)
    UNION ALL
    SELECT 'import_runs' AS table_name, column_name, column_type FROM (DESCRIBE import_runs)
    UNION ALL
    SELECT 'mailbox' AS table_name, column_name, column_type FROM (DESCRIBE mailbox)
    UNION ALL
    SELECT 'ccm_rules' AS table_name, column_name, column_type FROM (DESCRIBE ccm_rules)
    UNION ALL
    SELECT 'ccm_assignments' AS table_name, column_name, column_type FROM (DESCRIBE ccm_assignments)
    UNION ALL
    SELECT 'table_files' AS table_name, column_name, column_type FROM (DESCRIBE table_files)
), cells AS (
    SELECT 'ccs_actions' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM ccs_actions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'build_log' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM build_log)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'import_runs' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM import_runs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mailbox' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM mailbox)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ccm_rules' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM ccm_rules)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ccm_assignments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM ccm_assignments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'table_files' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM table_files)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT described.*, cells.table_name AS present, cell, column_type = 'VARCHAR' AS is_text,
           if(column_type IN ('INTEGER', 'BIGINT'), cell, NULL)::BIGINT AS number,
           if(column_type = 'TIMESTAMP', cell, NULL)::TIMESTAMP AS moment
    FROM described LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, count(present) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_values,
       if(is_text, count(DISTINCT lower(rtrim(cell, ' '))), NULL) AS folded_values,
       if(is_text, count(*) FILTER (rtrim(cell, ' ') = ''), NULL) AS blank_count,
       if(is_text, max(length(cell)), NULL)::INTEGER AS max_length,
       min(number) AS min_number, max(number) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time
FROM typed
GROUP BY table_name, column_name, is_text
