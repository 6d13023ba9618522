-- What each retention policy would remove.
SELECT 'mailbox' AS table_name, 'ebx_creation' AS column_name,
       TIMESTAMP '2023-02-28 10:00:00' AS cutoff,
       count(*) FILTER (ebx_creation < TIMESTAMP '2023-02-28 10:00:00') AS rows_removed,
       count(*) - rows_removed AS rows_kept, count(*) - count(ebx_creation) AS rows_undated,
       min(ebx_creation) FILTER (ebx_creation >= TIMESTAMP '2023-02-28 10:00:00')
           AS oldest_kept,
       'ok' AS status
FROM mailbox
UNION ALL
SELECT 'build_log' AS table_name, 'log_date' AS column_name,
       TIMESTAMP '2023-02-28 10:00:00' AS cutoff,
       count(*) FILTER (log_date < TIMESTAMP '2023-02-28 10:00:00') AS rows_removed,
       count(*) - rows_removed AS rows_kept, count(*) - count(log_date) AS rows_undated,
       min(log_date) FILTER (log_date >= TIMESTAMP '2023-02-28 10:00:00')
           AS oldest_kept,
       'ok' AS status
FROM build_log
UNION ALL
SELECT 'import_runs' AS table_name, 'htr_date_start' AS column_name,
       TIMESTAMP '2022-01-31 10:00:00' AS cutoff,
       count(*) FILTER (htr_date_start < TIMESTAMP '2022-01-31 10:00:00') AS rows_removed,
       count(*) - rows_removed AS rows_kept, count(*) - count(htr_date_start) AS rows_undated,
       min(htr_date_start) FILTER (htr_date_start >= TIMESTAMP '2022-01-31 10:00:00')
           AS oldest_kept,
       'ok' AS status
FROM import_runs
