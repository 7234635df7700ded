"""Secret detection and redaction. All credentials in this file are fake test values."""

from __future__ import annotations

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridsnap.llm.queries import secret_spans
from gridsnap.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_DOCS, row_multiset, documents

FRAGMENTS = st.sampled_from(
    ["PassWord", "token", "toKen", "api_key", "=", ": ", '"', "'", " ", "\n", "😀", "x"]
    + ["AKIA", "0123456789AB", "0123456789ab"]
)


def added(text: str) -> list[tuple[str, str]]:
    non_pattern_findings = [
        finding for finding in find_secrets(text) if finding.kind not in PATTERN_KINDS
    ]
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in non_pattern_findings
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(FRAGMENTS, min_size=5, max_size=40).map("".join))
def test_pattern_spans_match_brute_force(text):
    spans = [
        finding[:3] for finding in find_secrets(text) if finding.kind in PATTERN_KINDS
    ]
    assert spans == brute_force.pattern_spans(text)


@pytest.mark.parametrize(
    "text",
    [
        'db_password = "n0t!real"',
        "const clientSecret: string = 'n0t!real';",
        '{"user": "me", "privateKey": "n0t!real"}',
        "export DB_PASS=n0t!real",
        "  smtp.pwd: n0t!real",
        "$config['auth_token'] => 'n0t!real',",
        "signingKey := `n0t!real`",
        '#define ADMIN_PWD "n0t!real"',
        "run --password n0t!real --verbose",
        "<db><passphrase>n0t!real</passphrase></db>",
        "see scheme://me:n0t!real@host/db",
        'url = "scheme://me:n0t!real@host/db"',
        'link = "Server=here;Pwd=n0t!real;Port=1"',
        'connect(host="here", password="n0t!real")',
        'SECRET = (\n    "n0t!real"\n)',
        'secret = """n0t!real"""',
        "private_key: |\n  n0t!real\nnext: 1",
    ],
)
def test_detects_secret_literals_across_syntaxes(text):
    assert added(text) == [("literal", "n0t!real")]


@pytest.mark.parametrize(
    "text, values",
    [
        ('a = "n0t!real"\nb = a\npwd = b', ["n0t!real"]),
        ('a = "n0t!"; b = "re4l"; pwd = a+b', ["n0t!", "re4l"]),
        ('a = "n0t!"\na += "re4l"\npwd = a', ["n0t!", "re4l"]),
        ("SEED=n0t!real\nDB_PASS=${SEED}", ["n0t!real"]),
        ("$a = 'n0t!'; $b = 're4l'; $pwd = $a . $b;", ["n0t!", "re4l"]),
        ('a = "n0t!real"\npwd = f"{a}"', ["n0t!real"]),
        ('a = "0ld!value"\na = "n0t!real"\npwd = a', ["n0t!real"]),
        ('a = "n0t!real"\na = ask()\npwd = a', []),
        ('pwd = a\na = "n0t!real"', []),
    ],
)
def test_constants_are_propagated(text, values):
    assert added(text) == [("propagated", value) for value in values]


@pytest.mark.parametrize(
    "text",
    [
        'title = "n0t!real"',
        'password_file = "/etc/app/pass 1"',
        'bypass = "n0t!real"',
        'password = "<your password>"',
        'pwd = "********"; pass = "${FROM_ENV}"; auth = null',
        'pwd = os.getenv("DB_PWD")',
        'if pwd == "n0t!real":',
        "They crossed the pass: mountains everywhere, and it's late.",
    ],
)
def test_no_false_positives_on_benign_text(text):
    assert find_secrets(text) == []


def test_more_sensitive_variable_name_scores_higher():
    auth_finding, passphrase_finding = find_secrets(
        'auth = "n0t!real"\npassphrase = "n0t!real"'
    )
    assert (auth_finding.target, passphrase_finding.target) == (
        "auth",
        "passphrase",
    ) and auth_finding.score < passphrase_finding.score


@pytest.mark.parametrize(
    "unit",
    [
        "a=",
        "a-",
        'a="',
        "a = a + a\npwd = a\n",
        "://a:",
        "<a>",
        "a: ",
        "pwd1",
        "--",
        " ",
    ],
)
def test_repetitive_input_takes_linear_time(unit):
    start_time = time.process_time()
    find_secrets('a = "x"\n' + unit * 50_000 + "x = 1")
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("unit, ending", [("a=", "f("), ("k:v:", "x["), ("k=v|", "(")])
def test_long_line_ending_in_call_takes_linear_time(unit, ending):
    start_time = time.process_time()
    line = unit * (2**20 // len(unit)) + ending
    (finding,) = find_secrets(f'{line}pwd="n0t!real")')
    assert finding.start == len(line) + 5 and time.process_time() - start_time < 20


def test_scans_and_redacts_edge_case_rows(spark):
    padding = "😀 " * 500_000
    key = "0123456789abcdef" * 2
    secret_rows = [
        (1, f'{padding}token = "{key}" and pwd: n0t!real.'),
        (None, "AKIA" + "X" * 16),
    ]
    redacted_rows = [
        (1, f'{padding}token = "[SECRET]" and pwd: [SECRET]'),
        (None, "[SECRET]"),
    ]
    docs = documents(spark, EDGE_CASE_DOCS + secret_rows).withColumn(
        "n_chars", F.lit(-1)
    )
    expected = [
        (doc_id, find_secrets(text or ""))
        for doc_id, text in EDGE_CASE_DOCS + secret_rows
    ]
    assert row_multiset(scan_secrets(docs)) == row_multiset(expected)
    assert expected[-2][1][1][:3] == ("hex", len(padding) + 9, len(padding) + 41)

    redacted = redact_secrets(docs, length_column="n_chars")
    expected = [(*row, -1) for row in EDGE_CASE_DOCS] + [
        (*row, len(row[1])) for row in redacted_rows
    ]
    assert redacted.dtypes == docs.dtypes
    assert row_multiset(redacted.select("doc_id", "text", "n_chars")) == row_multiset(
        expected
    )
    assert not any(find_secrets(text) for _, text in redacted_rows)


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    docs = documents(spark, [(1, f'😀 Token = "{"ab12" * 6}" secret=short')])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert secret_spans(spark, str(tmp_path)).first().spans == "assign:2:35,hex:11:35"
    assert redact_secrets(docs).first().text == '😀 Token = "[SECRET]" secret=short'


def test_empty_input(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
