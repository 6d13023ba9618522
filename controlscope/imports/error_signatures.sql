-- Problem lines grouped by type and message pattern.
SELECT lower(rtrim(log_type, ' ')) AS log_type,
       regexp_replace(regexp_extract(log_message, '^[^\r\n]*'), '[0-9]+', '#', 'g') AS signature,
       count(*) AS line_count, count(DISTINCT fk_htr_id) AS run_count,
       min(log_date) AS first_seen, max(log_date) AS last_seen
FROM build_log
WHERE lower(rtrim(log_type, ' ')) <> 'info'
GROUP BY 1, 2
