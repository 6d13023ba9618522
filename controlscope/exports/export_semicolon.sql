-- The mailbox as it reads back from CSV.
SELECT * REPLACE (nullif(ebx_to, '') AS ebx_to, nullif(ebx_subject, '') AS ebx_subject,
                  nullif(ebx_body, '') AS ebx_body)
FROM mailbox
