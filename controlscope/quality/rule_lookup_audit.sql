-- How many rules match each control that actions name.
WITH controls AS (
    SELECT lower(rtrim(schema_name, ' ')) AS schema_name,
           lower(rtrim(ccs_ccm_code, ' ')) AS ccs_ccm_code,
           lower(rtrim(ccs_ccm_name, ' ')) AS ccs_ccm_name, count(*) AS actions
    FROM ccs_actions
    WHERE NOT (coalesce(rtrim(ccs_usr_login, ' '), '') = '' AND coalesce(ccs_status, 1) = 1)
    GROUP BY 1, 2, 3
)
SELECT controls.*, count(*) FILTER (lower(rtrim(ccm_name, ' ')) = ccs_ccm_name) AS matching_rules,
       CASE WHEN matching_rules = 1 THEN 'ok' WHEN matching_rules > 1 THEN 'ambiguous'
            WHEN count(ccm_id) > 0 THEN 'renamed' ELSE 'missing' END AS verdict
FROM controls
LEFT JOIN ccm_rules
       ON lower(rtrim(ccm_xcpy, ' ')) = schema_name AND lower(rtrim(ccm_code, ' ')) = ccs_ccm_code
GROUP BY schema_name, ccs_ccm_code, ccs_ccm_name, actions
