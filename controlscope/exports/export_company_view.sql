-- One company's labelled actions of one fiscal year as they read back from CSV.
SELECT schema_name, nullif(table_name, '') AS table_name,
       ccs_id, nullif(ccs_key, '') AS ccs_key, nullif(ccs_ccm_code, '') AS ccs_ccm_code,
       nullif(ccs_ccm_name, '') AS ccs_ccm_name, nullif(ccs_usr_login, '') AS ccs_usr_login,
       nullif(ccs_usr_name, '') AS ccs_usr_name, ccs_date, ccs_status,
       nullif(ccs_comment, '') AS ccs_comment, nullif(ccs_file, '') AS ccs_file,
       nullif(csa_status, '') AS csa_status
FROM ccs_actions LEFT JOIN ccm_statuses ON csa_id = ccs_status
WHERE lower(rtrim(database_name, ' ')) = 'fy2022' AND rtrim(schema_name, ' ') = '0042'
