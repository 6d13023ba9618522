"""Tests for pseudonymized exports to third parties. All users and secrets are fictitious."""

import hashlib
from pathlib import Path

import pytest

from controlscope.cli import main
from controlscope.exports.pseudonyms import (
    MASKING_POLICIES,
    MaskingPolicy,
    PseudonymizedExport,
    run_pseudonymize_audit_data,
)
from controlscope.sources.tables import Tables
from tests.support import collect_multiset, read_event_log, values

SECRET = "made-up sécret"


def test_export_is_complete_and_does_not_leak_pii_or_secret(spark, odd_dir, tmp_path):
    (tmp_path / "secret").write_text(f"{SECRET}\n")
    path_args = ["--data", odd_dir, "--out", f"{tmp_path}/out"]
    assert main(["handover", *path_args, "--secret-file", f"{tmp_path}/secret"]) == 0
    export = PseudonymizedExport(spark, f"{tmp_path}/out")
    tables = Tables(spark, odd_dir)
    for name, policy in MASKING_POLICIES.items():
        exported_df = export.read(name)
        pii_columns = [*policy.kinds, *policy.masked]
        assert exported_df.columns == tables[name].columns
        assert collect_multiset(exported_df.drop(*pii_columns)) == collect_multiset(
            tables[name].drop(*pii_columns)
        )
        assert not policy.masked or set().union(
            *collect_multiset(exported_df, *policy.masked)
        ) == {"***"}

    logins = ("ann", "bob", " bob", "éva", "just", "gone")
    expected = {
        hashlib.sha256(f"{SECRET}:login:{login}".encode()).hexdigest()
        for login in logins
    }
    assert set(values(export.read("app_users"), "usr_login")) == {*expected, None}
    assert set(values(export.read("ccs_actions"), "ccs_usr_login")) > expected
    written_files = [
        read_event_log(spark),
        *filter(Path.is_file, (tmp_path / "out").rglob("*")),
    ]
    assert not any(SECRET.encode() in path.read_bytes() for path in written_files)


@pytest.mark.parametrize(
    "disguise, secret, reason",
    [
        (MaskingPolicy(masked=("ebx_bodi",)), SECRET, "missing columns: ebx_bodi"),
        (MaskingPolicy({"ebx_user": "user"}), SECRET, "missing columns: ebx_user"),
        (MaskingPolicy(), "", "without a secret"),
    ],
)
def test_invalid_export_request_writes_nothing(
    spark, odd_dir, tmp_path, disguise, secret, reason
):
    policies = MASKING_POLICIES | {"mailbox": disguise}
    with pytest.raises(ValueError, match=reason):
        PseudonymizedExport(spark, str(tmp_path)).replace(
            Tables(spark, odd_dir), policies, secret
        )
    assert not list(tmp_path.iterdir())


def test_export_rejects_overlapping_paths_and_default_secret(spark, odd_dir):
    with pytest.raises(ValueError, match="overlaps"):
        run_pseudonymize_audit_data(spark, odd_dir, odd_dir, SECRET)
    with pytest.raises(ValueError, match="secret of their own"):
        run_pseudonymize_audit_data(spark, odd_dir, f"{odd_dir}-copies")
