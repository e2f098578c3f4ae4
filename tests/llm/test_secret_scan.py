"""Test secret detection and incremental scanning with the scan cache. All credentials here are fake."""

import re
from dataclasses import replace
from pathlib import Path

import pytest

from shoplens.llm.secret_scan import RULES, SecretScanCache
from shoplens.operators.joins import BROADCAST_THRESHOLD_KEY
from tests.llm.support import collect_annotations, documents
from tests.support import simulate_partial_write, create_df, collect_sorted

HEX_SECRET = "0123456789abcdef" * 2
PRIVATE_KEY_BLOCK = (
    "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
)
EXPECTED_FINDINGS = {
    f'😀 API_Key" = "{HEX_SECRET}"': [
        ("assign", f'API_Key" = "{HEX_SECRET}'),
        ("hex", HEX_SECRET),
    ],
    "passwd:1234567 password=12345678": [("assign", "password=12345678")],
    "token=secret:abcdefghij ſecret=abcdefghij": [],
    f"AKIAMADEUPMADEU {HEX_SECRET[1:]} AKIAMADEUPMADEUP": [
        ("access", "AKIAMADEUPMADEUP")
    ],
    f"{PRIVATE_KEY_BLOCK}\nmore": [("private_key", PRIVATE_KEY_BLOCK)],
    "ftp://me:made-up-1@host, http://host:8080/a@b": [
        ("url_password", "://me:made-up-1@")
    ],
    "Bearer abcdefghij0123456789 Bearer xxxxxxxxxxxxxxxxxxxxxx": [
        ("bearer", "Bearer abcdefghij0123456789")
    ],
    "": [],
    None: [],
}
HISTORY_SCHEMA = "path string, version int, text string"


def test_scan_finds_expected_spans(spark, out):
    cache = SecretScanCache.open(spark, out.root)
    findings = collect_annotations(
        cache.scan(documents(spark, *enumerate(EXPECTED_FINDINGS))), "secrets"
    )
    for (text, expected), spans in zip(
        EXPECTED_FINDINGS.items(), findings, strict=True
    ):
        assert [(span.kind, text[span.start : span.end]) for span in spans] == expected
    assert HEX_SECRET not in str(cache.entries().collect())


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_scans_only_uncached_blob_and_rule_version_pairs(
    spark, out, session_setting, broadcast_bytes
):
    session_setting(BROADCAST_THRESHOLD_KEY, broadcast_bytes)
    initial_rows = [
        ("a", 1, "token=12345678"),
        ("a", 2, "token=1234"),
        ("b", 1, "token=12345678"),
    ]
    history_df = create_df(
        spark,
        HISTORY_SCHEMA,
        *initial_rows,
        ("c", 1, "token=12345678"),
        ("c", 2, HEX_SECRET),
    )
    cache = SecretScanCache.open(spark, out.root)
    assert [
        cache.update(df).count()
        for df in (create_df(spark, HISTORY_SCHEMA, *initial_rows), history_df)
    ] == [2, 1]

    stricter_rule = replace(RULES[0], min_length=4)
    stricter_cache = SecretScanCache.open(spark, out.root, [stricter_rule, *RULES[1:]])
    assert (
        collect_sorted(stricter_cache.update(history_df).select("rules"))
        == [([stricter_rule.version],)] * 3
    )
    findings_df = stricter_cache.scan(history_df).selectExpr(
        "path", "version", "secrets.kind"
    )
    assert collect_sorted(findings_df) == [
        (*row[:2], ["hex" if row[2] == HEX_SECRET else "assign"])
        for row in collect_sorted(history_df)
    ]
    assert stricter_cache.entries().count() == 6


def test_findings_above_broadcast_threshold_are_joined_without_shuffling_text(
    spark, out, nothing_is_small, capsys
):
    history_df = out.write(
        "history",
        create_df(
            spark,
            HISTORY_SCHEMA,
            ("a", 1, HEX_SECRET),
            ("a", 2, "plain"),
            ("b", 1, HEX_SECRET),
        ),
    )
    findings_df = (
        SecretScanCache.open(spark, out.path("ledger"))
        .scan(history_df)
        .selectExpr("path", "version", "size(secrets)")
    )
    findings_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert any("path#" in columns for columns in shuffle_inputs) and not any(
        "text#" in columns for columns in shuffle_inputs
    )
    assert collect_sorted(findings_df) == [("a", 1, 1), ("a", 2, 0), ("b", 1, 1)]


def test_interrupted_scan_is_rerun(spark, out):
    docs = documents(spark, (1, f"a token={HEX_SECRET} b"), (2, None))
    cache = SecretScanCache.open(spark, out.root)
    cache.update(docs)
    simulate_partial_write(str(next(Path(out.root).glob("scan-*"))))
    assert collect_annotations(cache.redact(docs), "text") == ["a [REDACTED] b", None]
