-- The finding hashes that different findings share.
WITH hashed AS (
    SELECT *, '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name,
           sha1(full_name || ':' || ccs_key || ':' || ccs_ccm_name) AS myhash
    FROM ccs_actions
    WHERE NOT (coalesce(rtrim(ccs_usr_login, ' '), '') = '' AND coalesce(ccs_status, 1) = 1)
)
SELECT myhash,
       count(DISTINCT (full_name, lower(rtrim(ccs_key, ' ')), lower(rtrim(ccs_ccm_code, ' ')),
                       lower(rtrim(ccs_ccm_name, ' ')))) AS findings,
       count(*) AS actions
FROM hashed
WHERE myhash IS NOT NULL
GROUP BY ALL
HAVING findings > 1
