-- For each link between tables, the rows whose value is null or leads nowhere.
SELECT 'ccs_actions.ccs_status' AS link_name, count(*) AS total_rows,
       count(*) - count(ccs_status) AS null_rows, count(ccs_status) - count(csa_id) AS broken_rows,
       count(DISTINCT ccs_status) - count(DISTINCT csa_id) AS broken_values
FROM ccs_actions LEFT JOIN ccm_statuses ON csa_id = ccs_status
UNION ALL
SELECT 'build_log.fk_htr_id' AS link_name, count(*) AS total_rows,
       count(*) - count(fk_htr_id) AS null_rows, count(fk_htr_id) - count(htr_id) AS broken_rows,
       count(DISTINCT fk_htr_id) - count(DISTINCT htr_id) AS broken_values
FROM build_log LEFT JOIN import_runs ON htr_id = fk_htr_id
UNION ALL
SELECT 'ccm_assignments.cus_xusr' AS link_name, count(*) AS total_rows,
       count(*) - count(cus_xusr) AS null_rows, count(cus_xusr) - count(usr_id) AS broken_rows,
       count(DISTINCT cus_xusr) - count(DISTINCT usr_id) AS broken_values
FROM ccm_assignments LEFT JOIN app_users ON usr_id = cus_xusr
UNION ALL
SELECT 'ccm_assignments.cus_xccm' AS link_name, count(*) AS total_rows,
       count(*) - count(cus_xccm) AS null_rows, count(cus_xccm) - count(ccm_id) AS broken_rows,
       count(DISTINCT cus_xccm) - count(DISTINCT ccm_id) AS broken_values
FROM ccm_assignments LEFT JOIN ccm_rules ON ccm_id = cus_xccm
UNION ALL
SELECT 'mailbox.ebx_xusr' AS link_name, count(*) AS total_rows,
       count(*) - count(ebx_xusr) AS null_rows, count(ebx_xusr) - count(usr_id) AS broken_rows,
       count(DISTINCT ebx_xusr) - count(DISTINCT usr_id) AS broken_values
FROM mailbox LEFT JOIN app_users ON usr_id = ebx_xusr
UNION ALL
SELECT 'app_users.usr_xpfl' AS link_name, count(*) AS total_rows,
       count(*) - count(usr_xpfl) AS null_rows, count(usr_xpfl) - count(pfl_id) AS broken_rows,
       count(DISTINCT usr_xpfl) - count(DISTINCT pfl_id) AS broken_values
FROM app_users LEFT JOIN user_profiles ON pfl_id = usr_xpfl
