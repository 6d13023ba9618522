-- The mails that are undated or at most 13 months old.
SELECT * FROM mailbox WHERE ebx_creation IS NULL OR ebx_creation >= TIMESTAMP '2023-02-28 10:00:00'
