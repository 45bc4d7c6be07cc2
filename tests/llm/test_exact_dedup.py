"""Test exact deduplication against a reference that groups by normalised text."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    lower_ascii,
    get_executed_plan,
    generate_text,
)
from tests.support import collect_tuples
from tripmart.llm.exact_dedup import (
    DuplicateBloomFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tripmart.runtime import materialize, session_setting

# Duplicate groups sized to overflow a counter or a sum of counters, mixed with unique texts.
DUPLICATE_TEXTS = [
    text for size in (2, 3, 15, 16, 17, 256, 600) for text in [f"Copy {size}"] * size
]
ROWS = [
    *enumerate(
        [
            *DUPLICATE_TEXTS,
            "cOPY 2",
            "Copy  2",
            "É",
            "é",
            *(generate_text(n, 5) for n in range(900)),
        ]
    ),
    *EDGE_CASE_DOCS,
]


def expected_dedup_rows() -> Counter:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[hashlib.sha256(lower_ascii(text).encode()).hexdigest()].append(doc_id)
    rows = Counter()
    for digest, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        rows.update(
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        )
    return rows


@pytest.mark.parametrize(
    "filter_bits", [0, 21], ids=["overfull filter", "roomy filter"]
)
def test_assigns_each_document_to_its_duplicate_group(spark, filter_bits):
    result_df = find_exact_duplicates(documents(spark, ROWS), filter_bits)

    assert Counter(collect_tuples(result_df)) == expected_dedup_rows()
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_keeps_one_complete_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)

    assert deduped_df.dtypes == docs.dtypes and set(collect_tuples(deduped_df)) <= set(
        collect_tuples(docs)
    )
    assert Counter(collect_tuples(deduped_df, "doc_id")) == Counter(
        (row[0],) for row in expected_dedup_rows() if row[3]
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    ids_df = spark.range(9000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id"
    )
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        deduped_df = drop_exact_duplicates(
            ids_df.selectExpr("doc_id", "STRING(doc_id) AS text")
        )
        assert len(deduped_df.collect()) == 6001

    plan_nodes = [deduped_df._jdf.queryExecution().executedPlan()]
    for node in plan_nodes:
        plan_nodes += map(node.children().apply, range(node.children().size()))
    shuffles = [node for node in plan_nodes if node.nodeName() == "Exchange"]
    assert (
        max(node.longMetric("shuffleRecordsWritten").value() for node in shuffles) < 300
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    numbers_df = spark.range(22_000).selectExpr("id % 20000 AS n")
    digests_df = materialize(
        numbers_df.selectExpr("n", "sha2(STRING(n), 256) AS text_sha256")
    )

    unique_df, candidates_df = DuplicateBloomFilter.build(digests_df).split(digests_df)

    assert candidates_df.filter("n < 2000").count() == 4000
    assert unique_df.count() > 0.97 * 18_000
    assert "hashpartitioning" not in get_executed_plan(unique_df)


def test_empty_input_returns_empty_output(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )
