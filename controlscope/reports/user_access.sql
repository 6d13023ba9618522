-- Each user and role with the profile, its companies and the role lists.
WITH profile_lists AS (
    SELECT pfl_id, pfl_code AS profile_code, pfl_label AS profile_name,
           string_agg(code, ', ' ORDER BY lower(rtrim(code, ' ')), code) AS company_codes,
           string_agg(name, ', ' ORDER BY lower(rtrim(code, ' ')), code, lower(name), name)
               AS company_names
    FROM (SELECT *, unnest(pcp_xcpy) AS code FROM user_profiles)
    JOIN (
        SELECT cpy_code, regexp_replace(regexp_replace(regexp_replace(cpy_label,
            'vLq', 'VLQ', 'gi'), 'Velquorin', 'VLQ', 'gi'), 'velQuörin', 'VLQ', 'gi') AS name
        FROM companies
    ) ON lower(rtrim(code, ' ')) = lower(rtrim(cpy_code, ' '))
    GROUP BY ALL
), held AS (
    SELECT * FROM ccm_assignments JOIN ccm_rules ON ccm_id = cus_xccm
), role_lists AS (
    SELECT cus_xusr,
           string_agg(company, ', ' ORDER BY lower(rtrim(company, ' ')), company)
               FILTER (cus_xpfc = 2) AS controller_companies,
           string_agg(report, ', ' ORDER BY lower(rtrim(report, ' ')), report)
               FILTER (cus_xpfc = 2) AS controller_reports,
           string_agg(company, ', ' ORDER BY lower(rtrim(company, ' ')), company)
               FILTER (cus_xpfc = 1) AS supervisor_companies,
           string_agg(report, ', ' ORDER BY lower(rtrim(report, ' ')), report)
               FILTER (cus_xpfc = 1) AS supervisor_reports
    FROM (SELECT cus_xusr, cus_xpfc, min(ccm_xcpy) AS company FROM held
          GROUP BY cus_xusr, cus_xpfc, lower(rtrim(ccm_xcpy, ' ')))
    JOIN (SELECT cus_xusr, cus_xpfc, min(ccm_xrpt) AS report FROM held
          GROUP BY cus_xusr, cus_xpfc, lower(rtrim(ccm_xrpt, ' '))) USING (cus_xusr, cus_xpfc)
    GROUP BY cus_xusr, cus_xpfc
)
SELECT * EXCLUDE (pfl_id, cus_xusr) REPLACE ('***' AS usr_pwd)
FROM app_users
JOIN profile_lists ON pfl_id = usr_xpfl
JOIN role_lists ON cus_xusr = usr_id
