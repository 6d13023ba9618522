-- The 25 closed findings with the smallest tickets per database and company.
WITH actions AS (
    SELECT * REPLACE (lower(rtrim(ccs_key, ' ')) AS ccs_key,
                      lower(rtrim(ccs_ccm_code, ' ')) AS ccs_ccm_code,
                      lower(rtrim(ccs_ccm_name, ' ')) AS ccs_ccm_name),
           '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
           nullif(lower(rtrim(ccs_usr_login, ' ')), '') AS login,
           login IS NULL AND coalesce(ccs_status, 1) = 1 AS placeholder
    FROM ccs_actions
), closed AS (
    SELECT DISTINCT database_name, schema_name, full_name, ccs_key, ccs_ccm_code, ccs_ccm_name,
           sha1('audit2024:' || full_name || ':' || coalesce(ccs_key, 'NULL') || ':'
                || coalesce(ccs_ccm_code, 'NULL') || ':' || coalesce(ccs_ccm_name, 'NULL')) AS ticket
    FROM actions
    WHERE ccs_status IN (4, 5)
)
SELECT database_name, schema_name,
       (row_number() OVER (stratum ORDER BY ticket, full_name, ccs_key NULLS FIRST,
                           ccs_ccm_code NULLS FIRST, ccs_ccm_name NULLS FIRST))::INTEGER AS draw_no,
       full_name, ccs_key, ccs_ccm_code, ccs_ccm_name, ticket, count(*) OVER stratum AS population
FROM closed
WINDOW stratum AS (PARTITION BY database_name, schema_name)
QUALIFY draw_no <= 25
