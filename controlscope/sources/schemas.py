"""Declared schemas of the audit application's tables."""

SOURCE_TABLE_COLUMNS = ("database_name", "schema_name", "table_name")
SOURCE_TABLE_SCHEMA = "database_name string, schema_name string, table_name string"

# The storage catalog's ``object_type`` for a table, as opposed to a view.
TABLE_TYPE = "U"

# The columns of each per-company action table.
ACTION_COLUMNS = (
    "ccs_id",
    "ccs_key",
    "ccs_ccm_code",
    "ccs_ccm_name",
    "ccs_usr_login",
    "ccs_usr_name",
    "ccs_date",
    "ccs_status",
    "ccs_comment",
    "ccs_file",
)

SCHEMAS = {
    "ccs_actions": """
        ccs_id bigint, database_name string, schema_name string, table_name string,
        ccs_key string, ccs_ccm_code string, ccs_ccm_name string, ccs_usr_login string,
        ccs_usr_name string, ccs_date timestamp_ntz, ccs_status int, ccs_comment string,
        ccs_file string
    """,
    "ccm_rules": """
        ccm_id bigint, ccm_xcpy string, ccm_code string, ccm_name string,
        ccm_monitoring_name string, ccm_xrpt string
    """,
    "ccm_assignments": "cus_xusr bigint, cus_xpfc int, cus_xccm bigint",
    "ccm_statuses": "csa_id bigint, csa_status string",
    "companies": "cpy_code string, cpy_label string",
    "app_users": """
        usr_id bigint, usr_xpfl bigint, usr_login string, usr_sname string, usr_fname string,
        usr_pwd string, usr_pwdinit boolean, usr_pwddate date, usr_active boolean,
        usr_langage string, usr_virtualpath string, usr_physicalpath string, usr_isuser boolean,
        usr_isadmin boolean, usr_email string, usr_isfunctional boolean
    """,
    "user_profiles": "pfl_id bigint, pfl_code string, pfl_label string, pcp_xcpy array<string>",
    "report_catalog": """
        rpt_code string, rpt_label string, rpt_selected int, rpt_import_map string,
        rpt_threshold decimal(15,2), rpt_updated date
    """,
    "table_files": """
        file_id bigint, database_name string, schema_name string, table_name string,
        object_type string, is_system boolean, row_count bigint, size_bytes bigint,
        written_at timestamp_ntz
    """,
    "build_log": """
        log_id bigint, log_date timestamp_ntz, log_module string, log_message string,
        log_type string, fk_htr_id bigint
    """,
    "import_runs": """
        htr_id bigint, htr_warning boolean, htr_message string, htr_date_start timestamp_ntz,
        htr_date_end timestamp_ntz, htr_date_import timestamp_ntz, htr_time_import bigint,
        htr_idsyst_target string, htr_mandant_target string
    """,
    "mailbox": """
        ebx_id bigint, ebx_creation timestamp_ntz, ebx_xusr bigint, ebx_to string,
        ebx_subject string, ebx_body string, ebx_sent boolean
    """,
}
