-- Each account with every risk that applies to it.
WITH on_duty AS (
    SELECT * FROM app_users
    WHERE usr_id IN (SELECT cus_xusr FROM ccm_assignments JOIN ccm_rules ON ccm_id = cus_xccm
                     WHERE cus_xpfc IN (1, 2))
)
(SELECT usr_id, usr_login, 'shared_login' AS risk FROM app_users WHERE rtrim(usr_login, ' ') <> ''
 QUALIFY count(*) OVER (PARTITION BY lower(rtrim(usr_login, ' '))) > 1)
UNION ALL
SELECT usr_id, usr_login, 'old_password' FROM app_users
WHERE usr_active AND (usr_pwddate IS NULL OR usr_pwddate < DATE '2024-03-31' - 365)
UNION ALL
SELECT usr_id, usr_login, 'inactive_with_duties' FROM on_duty WHERE usr_active IS NOT TRUE
UNION ALL
SELECT usr_id, usr_login, 'admin_with_duties' FROM on_duty WHERE usr_active AND usr_isadmin
