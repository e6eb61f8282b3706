"""Tests for secret scanning. All credentials are fake test values and grant no access."""

import hashlib
import random
import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    create_numbered_docs,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from tillstar.llm.queries import secret_spans
from tillstar.llm.secret_scan import SecretScanner

ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def brute_force_secret_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span())
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_pattern_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Token",
        "secret=",
        "API_KEY",
        '" : "',
        "=",
        " ",
        "\n",
        "AKIA",
        "Q7TEST9",
        "0f3c9a1b",
        "\U0001f600",
        "ſ",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: madeup123456789",
        "é 0f3c9a1b0f3c9a1b" * 5_000,
        "a1" * 500_000,
    ]
    create_numbered_docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, text in enumerate(texts):
        spans = brute_force_secret_spans(text or "")
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append((doc_id, *counts, digest))
    rows = secret_spans(spark, str(tmp_path)).collect()
    assert_same_rows([row[:5] for row in rows], expected)
    for row in rows:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("live:")
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256
    assert any("live:" in row.spans for row in rows)


def test_ownership_distinguishes_copied_examples_from_live_credentials(
    spark, either_join
):
    owners_by_secret = {
        "tutorial7madeUp41": ["ann", "bob", None],
        "companyWide9madeUp": ["acme"] * 12,
        "forked3madeUp8812": ["ann", "bob"],
        "vendored5madeUp77": ["ann", "bob"] * 5,
        "your_key_goes_here1": ["ann"],
        "zzzzzzzzzzzzzzzzzZ1": ["ann"],
    }
    occurrences = [
        (secret, owner)
        for secret, owners in owners_by_secret.items()
        for owner in owners
    ]
    rows = [
        (doc_id, f"api_key = '{secret}'", owner)
        for doc_id, (secret, owner) in enumerate(occurrences)
    ]
    scanned = SecretScanner().scan(documents(spark, rows * 2)).collect()
    assert len(scanned) == 2 * len(rows)
    verdicts = {
        (occurrences[doc_id][0], finding.owners, finding.repositories, finding.verdict)
        for doc_id, (finding,) in scanned
    }
    assert verdicts == {
        ("tutorial7madeUp41", 3, 3, "copied"),
        ("companyWide9madeUp", 1, 12, "live"),
        ("forked3madeUp8812", 2, 2, "live"),
        ("vendored5madeUp77", 2, 10, "copied"),
        ("your_key_goes_here1", 1, 1, "inert"),
        ("zzzzzzzzzzzzzzzzzZ1", 1, 1, "inert"),
    }


def test_detects_generic_patterns_without_exposing_secret_values(spark):
    text = "see db://ann:madeUp4Test9@host, not a-long-but-plain-lower-case-slug, and mAdeUp_7fOr9tHe3TeSt_qZx81Lk2"
    (findings,) = collect_column_by_id(
        SecretScanner().scan(create_numbered_docs(spark, [text])), "findings"
    )
    actual = [
        (finding.kind, text[finding.value_start : finding.end], finding.verdict)
        for finding in findings
    ]
    assert actual == [
        ("url", "madeUp4Test9", "live"),
        ("token", "mAdeUp_7fOr9tHe3TeSt_qZx81Lk2", "live"),
    ]
    assert "madeUp" not in str(findings)


def test_handles_null_ids_clashing_columns_and_empty_input(spark):
    docs = with_clashing_columns(
        documents(spark, [(None, "passwd:madeUp4Test9x", None), (None, None, None)])
    )
    assert sorted(
        len(row.findings) for row in SecretScanner().scan(docs).collect()
    ) == [0, 1]
    assert SecretScanner().scan(docs.limit(0)).collect() == []
