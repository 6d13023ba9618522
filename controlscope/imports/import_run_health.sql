-- Lines, problems, first problem and duration of each import run.
WITH counted AS (
    SELECT htr_id, count(log_id) AS line_count,
           count(*) FILTER (lower(rtrim(log_type, ' ')) <> 'info') AS problem_count,
           min(log_id) FILTER (lower(rtrim(log_type, ' ')) <> 'info') AS first_problem_id,
           CASE WHEN htr_date_end >= htr_date_start
                THEN (epoch_us(htr_date_end) - epoch_us(htr_date_start)) / 1e6
           END AS elapsed_seconds
    FROM import_runs LEFT JOIN build_log ON fk_htr_id = htr_id
    GROUP BY ALL
)
SELECT htr_id, line_count, problem_count, first_problem_id, log_message AS first_problem_message,
       elapsed_seconds
FROM counted LEFT JOIN build_log ON log_id = first_problem_id
