-- Hours from first flag to first review per database and company.
WITH actions AS (
    SELECT * REPLACE (lower(rtrim(ccs_key, ' ')) AS ccs_key,
                      lower(rtrim(ccs_ccm_code, ' ')) AS ccs_ccm_code,
                      lower(rtrim(ccs_ccm_name, ' ')) AS ccs_ccm_name),
           '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
           nullif(lower(rtrim(ccs_usr_login, ' ')), '') AS login,
           login IS NULL AND coalesce(ccs_status, 1) = 1 AS placeholder
    FROM ccs_actions
), flagged AS (
    SELECT *, min(ccs_date) FILTER (placeholder)
                  OVER (PARTITION BY full_name, ccs_key, ccs_ccm_code, ccs_ccm_name) AS flagged_at
    FROM actions
), waits AS (
    SELECT database_name, schema_name, full_name, ccs_key, ccs_ccm_code, ccs_ccm_name,
           min(epoch_us(ccs_date) - epoch_us(flagged_at))
               FILTER (NOT placeholder AND ccs_date >= flagged_at) / 3.6e9 AS wait
    FROM flagged
    WHERE flagged_at IS NOT NULL
    GROUP BY ALL
)
SELECT database_name, schema_name, count(*) AS flagged, count(wait) AS reviewed,
       quantile_cont(wait, 0.5) AS median_hours, quantile_cont(wait, 0.9) AS p90_hours
FROM waits
GROUP BY ALL
