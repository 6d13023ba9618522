-- The 1,000 problem lines of the last 30 days with the highest ids, with their runs.
SELECT * EXCLUDE (fk_htr_id)
FROM build_log LEFT JOIN import_runs ON htr_id = fk_htr_id
WHERE lower(rtrim(log_type, ' ')) <> 'info' AND log_date > TIMESTAMP '2024-03-01 10:00:00'
ORDER BY log_id DESC
LIMIT 1000
