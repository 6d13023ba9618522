-- Findings opened, closed and still open per company and month.
WITH actions AS (
    SELECT * REPLACE (lower(rtrim(ccs_key, ' ')) AS ccs_key,
                      lower(rtrim(ccs_ccm_code, ' ')) AS ccs_ccm_code,
                      lower(rtrim(ccs_ccm_name, ' ')) AS ccs_ccm_name),
           '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
           nullif(lower(rtrim(ccs_usr_login, ' ')), '') AS login,
           login IS NULL AND coalesce(ccs_status, 1) = 1 AS placeholder
    FROM ccs_actions
), lives AS (
    SELECT schema_name, full_name, ccs_key, ccs_ccm_code, ccs_ccm_name,
           date_trunc('month', min(ccs_date)) AS opened_in,
           date_trunc('month', min(ccs_date) FILTER (ccs_status IN (4, 5))) AS closed_in
    FROM actions
    WHERE ccs_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT schema_name, unnest(generate_series(
        min(opened_in), max(coalesce(closed_in, opened_in)), INTERVAL 1 MONTH)) AS shown
    FROM lives
    GROUP BY schema_name
)
SELECT schema_name, strftime(shown, '%Y%m') AS year_month,
       count(*) FILTER (opened_in = shown) AS opened, count(*) FILTER (closed_in = shown) AS closed,
       count(*) FILTER (opened_in <= shown) - count(*) FILTER (closed_in <= shown) AS backlog
FROM calendar JOIN lives USING (schema_name)
GROUP BY ALL
