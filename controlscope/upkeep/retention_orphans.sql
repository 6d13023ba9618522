-- The expiring import runs that kept log lines still refer to.
SELECT htr_id, htr_date_start, count(*) AS lines_kept, count(*) - count(log_date) AS lines_undated,
       max(log_date) AS last_line
FROM import_runs JOIN build_log ON fk_htr_id = htr_id
WHERE htr_date_start < TIMESTAMP '2022-01-31 10:00:00'
  AND (log_date IS NULL OR log_date >= TIMESTAMP '2023-02-28 10:00:00')
GROUP BY ALL
