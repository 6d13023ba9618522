-- The active accounts without an action in the last 180 days.
SELECT usr_id, usr_login, usr_isadmin, max(ccs_date) AS last_action
FROM app_users
LEFT JOIN (SELECT * FROM ccs_actions
           WHERE rtrim(ccs_usr_login, ' ') <> '' AND ccs_date <= TIMESTAMP '2024-03-31 10:00:00')
       ON lower(rtrim(ccs_usr_login, ' ')) = lower(rtrim(usr_login, ' '))
WHERE usr_active
GROUP BY ALL
HAVING last_action IS NULL OR last_action < TIMESTAMP '2023-10-03 10:00:00'
