-- One company's action table as it reads back from CSV.
SELECT ccs_id, nullif(ccs_key, '') AS ccs_key, nullif(ccs_ccm_code, '') AS ccs_ccm_code,
       nullif(ccs_ccm_name, '') AS ccs_ccm_name, nullif(ccs_usr_login, '') AS ccs_usr_login,
       nullif(ccs_usr_name, '') AS ccs_usr_name, ccs_date, ccs_status,
       nullif(ccs_comment, '') AS ccs_comment, nullif(ccs_file, '') AS ccs_file
FROM ccs_actions
WHERE lower(rtrim(database_name, ' ')) = 'fy2022' AND rtrim(schema_name, ' ') = '0042'
  AND lower(rtrim(table_name, ' ')) = 't_fi00_ccs'
