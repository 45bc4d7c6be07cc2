"""Test secret scanning against a Python regex reference. All credentials here are fake."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from tests.llm.corpus import EDGE_CASE_DOCS, documents, get_executed_plan
from tripmart.llm.credentials import DETECTORS, find_secrets

# Fake test credentials that do not grant access to anything.
ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
BARE_SECRET = "madeUp/Secret+4Tests" * 2
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "to\u212aen",
        "secret",
        "user",
        ": ",
        *'=" ',
    ),
    *(
        "token=",
        "login=",
        "abcd",
        "0123456789abcdef",
        "abcdefghijk",
        "AKIA",
        "AKIA0123456789ABC",
    ),
    *(
        ACCESS_ID,
        BARE_SECRET,
        "https://db.example",
        "192.0.2.1",
        "\n",
        "\n \n",
        "𝒁é",
        " " * 9,
        ",",
    ),
]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def find_strong_spans(text: str) -> list[tuple]:
    return [
        *(
            ("assign", *m.span())
            for m in re.finditer(ASSIGNMENT_PATTERN, text)
            if len(m[2]) >= 12
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 18
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 16
        ),
    ]


def find_all_spans(text: str, max_gap: int) -> tuple:
    """Find secret spans by brute force, checking each weak span against every other span."""
    required_kinds = {detector.kind: detector.needs for detector in DETECTORS}
    candidates = find_strong_spans(text) + [
        (detector.kind, *match.span())
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if detector.needs and re.match(detector.accept, match[0], re.ASCII)
    ]

    def has_supporting_match(kind: str, start: int, end: int) -> bool:
        gaps = (
            text[end:s] if s >= end else text[e:start]
            for other_kind, s, e in candidates
            if other_kind in required_kinds[kind] and (s >= end or e <= start)
        )
        return any(
            len(gap) <= max_gap and not re.search(r"\n[ \t\r]*\n", gap) for gap in gaps
        )

    spans = [
        (*c, bool(required_kinds[c[0]]))
        for c in candidates
        if not required_kinds[c[0]] or has_supporting_match(*c)
    ]
    return tuple(
        sorted(spans, key=lambda span: (span[1], list(required_kinds).index(span[0])))
    )


def test_spans_match_brute_force_reference(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=25))) for n in range(1500)]
    rows += [
        *EDGE_CASE_DOCS,
        (7, ACCESS_ID),
        (7, ACCESS_ID),
        (None, "0123456789abcdef " * 5000),
    ]

    result_df = find_secrets(documents(spark, rows), reach=12)

    expected = Counter(
        (doc_id, find_all_spans(text or "", 12)) for doc_id, text in rows
    )
    assert (
        Counter((r.doc_id, tuple(map(tuple, r.spans))) for r in result_df.collect())
        == expected
    )
    assert {span[0] for _, spans in expected for span in spans} == {
        d.kind for d in DETECTORS
    }
    assert "Python" not in get_executed_plan(
        result_df
    ) and "NestedLoop" not in get_executed_plan(result_df)


def test_weak_matches_require_nearby_supporting_match(spark):
    cases = {
        BARE_SECRET: [],
        "password: hunter2": [],
        "see https://db.example or ask user=ann": [],
        f"{ACCESS_ID}\n{BARE_SECRET}": ["access", "bare"],
        f"{ACCESS_ID}{' ' * 200}{BARE_SECRET}": ["access", "bare"],
        f"{ACCESS_ID}{' ' * 201}{BARE_SECRET}": ["access"],
        f"{ACCESS_ID}\n\n{BARE_SECRET}": ["access"],
        "postgres://db.example:5432 user=ann password=hunter2": [
            "endpoint",
            "account",
            "short",
        ],
    }
    results = sorted(find_secrets(documents(spark, enumerate(cases))).collect())
    assert [[span.kind for span in row.spans] for row in results] == list(
        cases.values()
    )


def test_empty_input_returns_empty_output(spark):
    assert find_secrets(documents(spark, [])).isEmpty()


def test_scans_large_adversarial_inputs_in_linear_time(spark):
    fragments = [
        "word+",
        "a+",
        "a.",
        "a@",
        "a-",
        "7",
        "1.",
        " ",
        "\t",
        "a:/",
        "AKIA",
        "Aa1",
        "token",
    ]
    texts = [fragment * (2_000_000 // len(fragment)) for fragment in fragments]
    texts += [
        prefix + prefix[-1] * 2_000_000
        for prefix in ("token= ", "a@b.", "a://-", "\n ")
    ]
    docs = documents(
        spark, [(n, f"{text}; {ACCESS_ID}") for n, text in enumerate(texts)]
    )

    start_time = time.monotonic()
    results = sorted(find_secrets(docs.repartition(8)).collect())

    assert [row.spans[-1].start for row in results] == [len(text) + 2 for text in texts]
    # A quadratic-time scan would take hours.
    assert time.monotonic() - start_time < 120
