-- Every log line with the store and month it ends up in.
SELECT *, CASE WHEN log_date < TIMESTAMP '2024-03-23 10:00:00' THEN 'archive' ELSE 'hot' END AS store,
       CASE WHEN store = 'archive' THEN strftime(log_date, '%Y%m') END AS archive_month
FROM build_log
