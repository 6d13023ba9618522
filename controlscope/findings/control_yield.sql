-- Each control's findings by the outcome of their last review.
WITH actions AS (
    SELECT * REPLACE (lower(rtrim(ccs_key, ' ')) AS ccs_key,
                      lower(rtrim(ccs_ccm_code, ' ')) AS ccs_ccm_code,
                      lower(rtrim(ccs_ccm_name, ' ')) AS ccs_ccm_name),
           '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
           nullif(lower(rtrim(ccs_usr_login, ' ')), '') AS login,
           login IS NULL AND coalesce(ccs_status, 1) = 1 AS placeholder
    FROM ccs_actions
), outcomes AS (
    SELECT schema_name, full_name, ccs_key, ccs_ccm_code, ccs_ccm_name,
           first(ccs_status ORDER BY ccs_date DESC, ccs_id DESC NULLS LAST, ccs_status DESC)
               FILTER (ccs_date IS NOT NULL AND ccs_status IS NOT NULL AND NOT placeholder)
               AS outcome
    FROM actions
    GROUP BY ALL
)
SELECT schema_name, ccs_ccm_code, ccs_ccm_name, count(*) AS findings,
       count(*) - count(outcome) AS unreviewed, count(*) FILTER (outcome = 4) AS justified,
       count(*) FILTER (outcome = 5) AS confirmed,
       confirmed / nullif(confirmed + justified, 0) AS confirmed_share
FROM outcomes
GROUP BY schema_name, ccs_ccm_code, ccs_ccm_name
