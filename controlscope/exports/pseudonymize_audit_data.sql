-- How many rows of each table carry each pseudonym that the trial secret gives.
WITH mentions(place, kind, value) AS (
    SELECT 'accounts', 'login', lower(rtrim(usr_login, ' ')) FROM app_users
    UNION ALL SELECT 'actions', 'login', lower(rtrim(ccs_usr_login, ' ')) FROM ccs_actions
    UNION ALL SELECT 'accounts', 'user', usr_id::VARCHAR FROM app_users
    UNION ALL SELECT 'grants', 'user', cus_xusr::VARCHAR FROM ccm_assignments
    UNION ALL SELECT 'mails', 'user', ebx_xusr::VARCHAR FROM mailbox
)
SELECT kind, sha256('handover2024:' || kind || ':' || value) AS pseudonym,
       count(*) FILTER (place = 'accounts') AS accounts,
       count(*) FILTER (place = 'actions') AS actions,
       count(*) FILTER (place = 'grants') AS grants,
       count(*) FILTER (place = 'mails') AS mails
FROM mentions
WHERE value <> ''
GROUP BY ALL
