-- The days on which a module logged more than twice its four-week mean of problems.
WITH daily AS (
    SELECT lower(rtrim(log_module, ' ')) AS log_module, log_date::DATE AS log_day,
           count(*) AS line_count
    FROM build_log
    WHERE lower(rtrim(log_type, ' ')) <> 'info' AND log_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT today.*, coalesce(sum(earlier.line_count), 0)::BIGINT AS prior_count
FROM daily today
LEFT JOIN daily earlier
       ON earlier.log_module IS NOT DISTINCT FROM today.log_module
      AND earlier.log_day BETWEEN today.log_day - 28 AND today.log_day - 1
GROUP BY ALL
HAVING today.line_count >= 5 AND 14 * today.line_count > prior_count
