-- Rows, columns, filled cells and characters of each warehouse table.
SELECT 'warehouse-dbo-ccs_actions' AS dump_name, count(*) AS row_count, 13 AS column_count,
       (SELECT count_if(cell <> '') FROM (SELECT '' AS cell UNION ALL
        SELECT unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM ccs_actions))::BIGINT
           AS filled_cells,
       coalesce(sum(length(concat(database_name, schema_name, table_name, ccs_key, ccs_ccm_code,
           ccs_ccm_name, ccs_usr_login, ccs_usr_name, ccs_comment, ccs_file))), 0)::BIGINT AS
           text_chars,
       'ok' AS status
FROM ccs_actions
UNION ALL
SELECT 'warehouse-dbo-build_log' AS dump_name, count(*) AS row_count, 6 AS column_count,
       (SELECT count_if(cell <> '') FROM (SELECT '' AS cell UNION ALL
        SELECT unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM build_log))::BIGINT
           AS filled_cells,
       coalesce(sum(length(concat(log_module, log_message, log_type))), 0)::BIGINT AS text_chars,
       'ok' AS status
FROM build_log
UNION ALL
SELECT 'warehouse-dbo-import_runs' AS dump_name, count(*) AS row_count, 9 AS column_count,
       (SELECT count_if(cell <> '') FROM (SELECT '' AS cell UNION ALL
        SELECT unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM import_runs))::BIGINT
           AS filled_cells,
       coalesce(sum(length(concat(htr_message, htr_idsyst_target, htr_mandant_target))),
           0)::BIGINT AS text_chars,
       'ok' AS status
FROM import_runs
UNION ALL
SELECT 'warehouse-dbo-mailbox' AS dump_name, count(*) AS row_count, 7 AS column_count,
       (SELECT count_if(cell <> '') FROM (SELECT '' AS cell UNION ALL
        SELECT unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM mailbox))::BIGINT
           AS filled_cells,
       coalesce(sum(length(concat(ebx_to, ebx_subject, ebx_body))), 0)::BIGINT AS text_chars,
       'ok' AS status
FROM mailbox
UNION ALL
SELECT 'warehouse-dbo-ccm_rules' AS dump_name, count(*) AS row_count, 6 AS column_count,
       (SELECT count_if(cell <> '') FROM (SELECT '' AS cell UNION ALL
        SELECT unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM ccm_rules))::BIGINT
           AS filled_cells,
       coalesce(sum(length(concat(ccm_xcpy, ccm_code, ccm_name, ccm_monitoring_name, ccm_xrpt))),
           0)::BIGINT AS text_chars,
       'ok' AS status
FROM ccm_rules
UNION ALL
SELECT 'warehouse-dbo-ccm_assignments' AS dump_name, count(*) AS row_count, 3 AS column_count,
       (SELECT count_if(cell <> '') FROM (SELECT '' AS cell UNION ALL
        SELECT unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM ccm_assignments))::BIGINT
           AS filled_cells,
       0::BIGINT AS text_chars,
       'ok' AS status
FROM ccm_assignments
UNION ALL
SELECT 'warehouse-dbo-table_files' AS dump_name, count(*) AS row_count, 9 AS column_count,
       (SELECT count_if(cell <> '') FROM (SELECT '' AS cell UNION ALL
        SELECT unnest([UNPACK(COLUMNS(*)::VARCHAR)]) FROM table_files))::BIGINT
           AS filled_cells,
       coalesce(sum(length(concat(database_name, schema_name, table_name, object_type))),
           0)::BIGINT AS text_chars,
       'ok' AS status
FROM table_files
