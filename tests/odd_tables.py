"""Small test tables made up mostly of edge cases. All values, including passwords, are synthetic.

Values are drawn from short lists so that nulls, case and whitespace variants, ties, duplicates
and boundary values occur in combination.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import make_action, at

# Job cutoffs, plus times that daylight saving skips or repeats in the time zones under test.
BOUNDARY_TIMES = [
    at(text)
    for text in (
        "2021-06-01 00:04:05",
        "2022-01-31 10:00",
        "2022-07-01 15:04:05",
        "2022-10-30 02:30",
        "2023-02-28 10:00",
        "2023-03-12 02:30",
        "2023-03-26 02:30",
        "2023-03-31 10:00",
        "2023-10-03 10:00",
        "2023-12-31 10:00",
        "2024-01-01 00:00",
        "2024-03-01 10:00",
        "2024-03-07 10:00",
        "2024-03-23 10:00",
        "2024-03-31 02:30",
        "2024-03-31 10:00",
    )
]
TIME_OFFSETS = [
    timedelta(microseconds=n) for n in (0, 0, -1, 1, 1_800_000_000, 3_600_000_001)
]
TIMES = [None] * 8 + [
    boundary + offset for boundary in BOUNDARY_TIMES for offset in TIME_OFFSETS
]

TEXTS = [
    None,
    "",
    "  ",
    " a ",
    "NULL",
    'say "no", or; not',
    "a\r\nb\nc\r",
    "C:\\dir\\",
    "é€😀",
]
SCHEMA_NAMES = ["0042", "0042", "0042", "eu7b ", "42", "0007"]
DATABASES = ["fy2020", "fy2021", "fy2022", "fy2022", "FY2022", "fy2023"]
ACTION_TABLES = ["T_FI00_CCS"] * 8 + [
    "t_fi00_ccs",
    "TXAYCCS",
    "T_CCS",
    "T_FI00_CCS_OLD",
]
KEYS = [None, "", "Pièce|1", "PIÈCE|1 ", "pièce|1", " Pièce|1"]
CODES = [None, "C1", "C1", "c1 ", "C2"]
NAMES = [None, "Écart", "Écart", "écart ", "Écart", "Twice"]
LOGINS = [None, "", "  ", "ann", "ANN ", "bob", "bob", " bob", "éva", "ÉVA", "ghost"]
MESSAGES = [
    None,
    "",
    "Timeout on A after 12 s",
    "Timeout on A after 7 s\r\n at 3",
    "\nlate 1",
]
INPUTS = ["GL", "gl ", " GL", "", "PO", "T_PO", "NOWHERE", "R1", "r2", "R3", "R4", "R5"]


def generate_edge_case_rows(seed=5):
    """Return generated rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_rows(count, id_column=None, **choices):
        rows = [
            {name: choice(options) for name, options in choices.items()}
            for _ in range(count)
        ]
        return (
            [row | {id_column: 3 * n} for n, row in enumerate(rows)]
            if id_column
            else rows
        )

    def generate_actions(count, **overrides):
        defaults = {
            "ccs_id": [None, *range(40)],
            "database_name": DATABASES,
            "schema_name": SCHEMA_NAMES,
            "table_name": ACTION_TABLES,
            "ccs_key": KEYS * 20 + ["k" * 2551, "😀" * 2550 + "  "],
            "ccs_ccm_code": CODES * 20 + ["C1234567890"],
            "ccs_ccm_name": NAMES,
            "ccs_usr_login": LOGINS,
            "ccs_usr_name": TEXTS,
            "ccs_date": TIMES,
            "ccs_status": [None, 1, 1, 1, 2, 3, 4, 4, 5, 6, 8, 10],
            "ccs_comment": TEXTS,
            "ccs_file": TEXTS,
        }
        return generate_rows(count, **(defaults | overrides))

    dirty = generate_actions(1500)
    valid = generate_actions(
        300,
        id_column="ccs_id",
        table_name=["T_OK_CCS"],
        ccs_key=KEYS,
        ccs_ccm_code=CODES,
        ccs_date=BOUNDARY_TIMES,
        ccs_status=[1, 2, 4, 5],
    )
    dormancy_boundary_actions = [
        make_action(ccs_usr_login="just", ccs_date=at("2023-10-03 10:00")),
        make_action(ccs_usr_login="gone", ccs_date=at("2023-10-03 09:59:59.999999")),
        make_action(ccs_usr_login="gone", ccs_date=at("2024-04-02 10:00")),
    ]
    emails = generate_rows(
        120,
        ebx_id=range(50),
        ebx_creation=TIMES,
        ebx_xusr=[None, 0, 1, 3],
        ebx_to=TEXTS,
        ebx_subject=TEXTS,
        ebx_body=[*TEXTS, "long\r\n" * 12_000],
        ebx_sent=[None, True, False],
    )
    import_maps = [
        None,
        "",
        *("|".join(rng.choices(INPUTS, k=choice([1, 2, 4]))) for _ in range(20)),
    ]
    reports = generate_rows(
        12,
        rpt_label=TEXTS,
        rpt_selected=[None, 0, 1, 1, 1, 2],
        rpt_import_map=import_maps,
        rpt_threshold=[None, Decimal("0.00"), Decimal("-1234567890123.45")],
        rpt_updated=[None, date(2023, 3, 26)],
    )
    codes = ["R1", "r1 ", "R2", "R3", "R4", "R5", "R6", "r7", "É1", "Z9", "a1", " R8"]
    dependencies = {
        "X0": "PO",
        "X1": "x0|X3",
        "X2": "X1",
        "X3": "X2",
        "Y0": "Y1",
        "Y1": "Y0",
    }
    flags = [None, True, True, False]
    return {
        "ccs_actions": dirty
        + valid
        + dormancy_boundary_actions
        + dirty[:60]
        + dirty[:1] * 400,
        "ccm_rules": generate_rows(
            30,
            "ccm_id",
            ccm_xcpy=[None, "0042", "0042 ", "EU7B", "eu7b", "9999"],
            ccm_code=CODES,
            ccm_name=NAMES,
            ccm_monitoring_name=TEXTS,
            ccm_xrpt=[None, "", "R1", "r1", "É1", "a1"],
        ),
        "ccm_assignments": generate_rows(
            150,
            cus_xusr=[None, 1, *range(0, 90, 3)],
            cus_xpfc=[None, 1, 1, 2, 2, 3],
            cus_xccm=[None, 1, *[0, 3] * 8, *range(0, 75, 3)],
        ),
        "app_users": generate_rows(
            40,
            "usr_id",
            usr_xpfl=[None, 1, 2, 3, 3, 3, 4, 5, 6],
            usr_login=LOGINS[:-1],
            usr_sname=TEXTS,
            usr_pwd=[None, "made-up-password"],
            usr_pwddate=[None, date(2023, 3, 31), date(2023, 4, 1)],
            usr_active=flags,
            usr_physicalpath=TEXTS,
            usr_isadmin=flags,
        )
        + [
            {"usr_id": 500, "usr_login": "Just", "usr_active": True},
            {"usr_id": 501, "usr_login": "gone ", "usr_active": True},
        ],
        "build_log": generate_rows(
            900,
            "log_id",
            log_date=TIMES,
            log_module=[None, "LFBK", "lfbk ", " LFBK", ""],
            log_message=MESSAGES + TEXTS,
            log_type=[None, "", "INFO", "info ", " INFO", "ERROR", "error ", "WARN"],
            fk_htr_id=[None, 1, 0, 0, 0, 3, 6, 9],
        ),
        "import_runs": generate_rows(
            200,
            "htr_id",
            htr_warning=flags,
            htr_message=TEXTS,
            htr_date_start=TIMES,
            htr_date_end=TIMES,
            htr_date_import=TIMES,
            htr_time_import=[None, 0, 5, 60, 61, 4000],
            htr_idsyst_target=[None, "PX1", "px1 ", "QA7"],
            htr_mandant_target=[None, "100", "100 ", "010"],
        ),
        "mailbox": emails + emails[:10],
        "table_files": generate_rows(
            900,
            "file_id",
            database_name=[*DATABASES, "warehouse", "Warehouse ", "master"],
            schema_name=[*SCHEMA_NAMES, "dbo"],
            table_name=[
                *ACTION_TABLES[6:],
                "GL",
                "T_gl ",
                "T_PO",
                "T_T_PO",
                "T_",
                "Control ",
            ],
            object_type=["U", "U", "U", "u ", "V"],
            is_system=[False, False, False, True],
            row_count=[None, 0, 0, 7],
            size_bytes=[None, 0, 1, 1024, 1025],
            written_at=TIMES,
        ),
        "companies": [
            {"cpy_code": "0042", "cpy_label": 'VELQUÖRIN & vlq, "Nord"'},
            {"cpy_code": "EU7B", "cpy_label": "velquorin Sud"},
            {"cpy_code": "eu7b", "cpy_label": None},
            {"cpy_code": "0007", "cpy_label": "x" * 101},
            {"cpy_code": "0099", "cpy_label": None},
        ],
        "ccm_statuses": [
            {"csa_id": status_id, "csa_status": label}
            for status_id, label in {1: "New", 2: "", 4: "Justified", 8: None}.items()
        ],
        "user_profiles": [
            {
                "pfl_id": profile_id,
                "pfl_code": choice(TEXTS),
                "pfl_label": choice(TEXTS),
                "pcp_xcpy": company_codes,
            }
            for profile_id, company_codes in {
                1: None,
                2: [],
                3: ["Eu7b", None, "0042 ", "0099", "0042", "0042", "42"],
                4: ["0099"],
                5: ["9999", None],
            }.items()
        ],
        "report_catalog": [
            row | {"rpt_code": code} for row, code in zip(reports, codes)
        ]
        + [
            {"rpt_code": c, "rpt_selected": 1, "rpt_import_map": m}
            for c, m in dependencies.items()
        ],
    }
