-- Each user's rules, companies and reports per duty.
SELECT usr_id, CASE cus_xpfc WHEN 1 THEN 'supervisor' ELSE 'controller' END AS role_name,
       count(DISTINCT ccm_id) AS rule_count,
       string_agg(DISTINCT company, ', ' ORDER BY company) AS company_list,
       string_agg(DISTINCT report, ', ' ORDER BY report) AS report_list
FROM ccm_assignments
JOIN app_users ON usr_id = cus_xusr
JOIN (SELECT ccm_id, lower(rtrim(ccm_xcpy, ' ')) AS company, lower(rtrim(ccm_xrpt, ' ')) AS report
      FROM ccm_rules) ON ccm_id = cus_xccm
WHERE cus_xpfc IN (1, 2)
GROUP BY ALL
