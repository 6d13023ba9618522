-- The rules without an active supervisor or without an active controller.
SELECT ccm_id, ccm_xcpy, ccm_code,
       count(DISTINCT usr_id) FILTER (cus_xpfc = 1) AS supervisors,
       count(DISTINCT usr_id) FILTER (cus_xpfc = 2) AS controllers
FROM ccm_rules
LEFT JOIN ccm_assignments ON cus_xccm = ccm_id
LEFT JOIN app_users ON usr_id = cus_xusr AND usr_active
GROUP BY ALL
HAVING supervisors = 0 OR controllers = 0
