"""Test secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import re
from collections import Counter

from playmart.llm.queries import secret_scan
from playmart.llm.secrets import BASE_KINDS, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, stored_rows, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"
HEX_TOKEN = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "TEST" * 4
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def get_sorted_base_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        (SECRET_ASSIGNMENT_PATTERN, 6),
        ("(AKIA[A-Z0-9]+)", 20),
        ("([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in zip(BASE_KINDS, rules)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_reports_all_base_spans_without_python_udfs(spark, small_data):
    text_by_id = dict(stored_rows(small_data, "doc_id", "text"))
    result_df = secret_scan(spark, small_data)
    rows = result_df.collect()
    assert len(rows) == len(text_by_id) and any(row.spans for row in rows)
    for row in rows:
        spans = get_sorted_base_spans(text_by_id[row.doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f'😀é TOKEN = "{HEX_TOKEN}" 😀 {AWS_ACCESS_KEY}{HEX_TOKEN}',
        f"secret=token: abcdefg Api_Key':'abcde apikey=abcdef {HEX_TOKEN[1:]} {AWS_ACCESS_KEY[:-1]}",
        "toKen=abcdefg paſſword=abcdefg",
        " ".join([HEX_TOKEN] * 3000),
        "f" * 200_000,
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] * 2 + [
        (None, AWS_ACCESS_KEY, None)
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "row", "owner", "findings"
    )
    actual = [
        (doc_id, *(finding[:3] for finding in findings))
        for doc_id, findings in scan_secrets(docs_df).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *get_sorted_base_spans(text)) for doc_id, text, _ in rows
    )
    assert scan_secrets(docs_df.limit(0)).count() == 0


def test_owner_count_distinguishes_examples_from_live_credentials(spark, no_broadcast):
    shared_token = "Zq8Lm3Xv7Rt2Kp9Wn4Bs6"
    private_token = "Hy5Gd1Fc8Js3Ne7Ua2Vo9"
    rows = [
        (doc_id, f"password=changeme {shared_token}", f"owner{doc_id % 30}")
        for doc_id in range(90)
    ]
    rows += [
        (doc_id, f"token={HEX_TOKEN} {private_token} {'plain' * 5}", "one")
        for doc_id in range(90, 100)
    ]
    findings_by_id = dict(scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect())

    def summarize_findings(doc_id: int) -> list[tuple]:
        return [
            (finding.kind, finding.n_repositories, finding.n_owners, finding.live)
            for finding in findings_by_id[doc_id]
        ]

    assert summarize_findings(0) == [("assign", 90, 30, False)]
    assert summarize_findings(99) == [
        ("assign", 10, 1, True),
        ("hex", 10, 1, True),
        ("opaque", 10, 1, True),
    ]
    assert findings_by_id[0][0].value_start == len("password=")
