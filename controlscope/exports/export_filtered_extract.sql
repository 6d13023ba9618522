-- One module's log lines as they read back from CSV.
SELECT * REPLACE (nullif(log_message, '') AS log_message, nullif(log_type, '') AS log_type)
FROM build_log
WHERE lower(rtrim(log_module, ' ')) = 'lfbk'
