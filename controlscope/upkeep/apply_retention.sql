-- The rows that each retention policy removes and keeps.
SELECT 'mailbox' AS table_name, TIMESTAMP '2023-02-28 10:00:00' AS cutoff,
       count(*) AS rows_before,
       count(*) FILTER (ebx_creation < TIMESTAMP '2023-02-28 10:00:00') AS rows_removed,
       rows_before - rows_removed AS rows_kept, 'ok' AS status
FROM mailbox
UNION ALL
SELECT 'build_log' AS table_name, TIMESTAMP '2023-02-28 10:00:00' AS cutoff,
       count(*) AS rows_before,
       count(*) FILTER (log_date < TIMESTAMP '2023-02-28 10:00:00') AS rows_removed,
       rows_before - rows_removed AS rows_kept, 'ok' AS status
FROM build_log
UNION ALL
SELECT 'import_runs' AS table_name, TIMESTAMP '2022-01-31 10:00:00' AS cutoff,
       count(*) AS rows_before,
       count(*) FILTER (htr_date_start < TIMESTAMP '2022-01-31 10:00:00') AS rows_removed,
       rows_before - rows_removed AS rows_kept, 'ok' AS status
FROM import_runs
