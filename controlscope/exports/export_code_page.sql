-- All comments as they read back from ISO-8859-1.
WITH comments AS (
    SELECT *, '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name
    FROM ccs_actions
)
SELECT regexp_replace(full_name, '[^\x00-\xFF]', '?', 'g') AS full_name, ccs_id,
       nullif(regexp_replace(ccs_usr_name, '[^\x00-\xFF]', '?', 'g'), '') AS ccs_usr_name,
       nullif(regexp_replace(ccs_comment, '[^\x00-\xFF]', '?', 'g'), '') AS ccs_comment,
       nullif(regexp_replace(ccs_file, '[^\x00-\xFF]', '?', 'g'), '') AS ccs_file,
       regexp_matches(concat(full_name, ccs_usr_name, ccs_comment, ccs_file), '[^\x00-\xFF]')
           AS lossy
FROM comments
