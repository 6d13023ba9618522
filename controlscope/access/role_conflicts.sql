-- Grants of both duties on one rule, or of a duty outside the user's profile.
WITH pairs AS (
    SELECT usr_id, usr_xpfl, ccm_id, ccm_xcpy, count(DISTINCT cus_xpfc) = 2 AS both_roles
    FROM ccm_assignments JOIN app_users ON usr_id = cus_xusr JOIN ccm_rules ON ccm_id = cus_xccm
    WHERE cus_xpfc IN (1, 2)
    GROUP BY ALL
), judged AS (
    SELECT usr_id, ccm_id, ccm_xcpy, both_roles, ccm_xcpy IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM (SELECT pfl_id, unnest(pcp_xcpy) AS code FROM user_profiles)
        WHERE pfl_id = usr_xpfl AND lower(rtrim(code, ' ')) = lower(rtrim(ccm_xcpy, ' '))
    ) AS outside_profile
    FROM pairs
)
SELECT * FROM judged WHERE both_roles OR outside_profile
