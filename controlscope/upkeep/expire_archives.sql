-- Each archived month with its verdict and its lines before and after expiry.
SELECT strftime(log_date, '%Y%m') AS archive_month, max(log_date) AS newest_date,
       count(*) AS rows_before, newest_date < TIMESTAMP '2023-03-31 10:00:00' AS expired,
       CASE WHEN expired THEN 0 ELSE rows_before END AS rows_after
FROM build_log
WHERE log_date < TIMESTAMP '2024-03-23 10:00:00'
GROUP BY archive_month
