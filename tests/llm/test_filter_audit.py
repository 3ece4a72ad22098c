import os
from bisect import bisect
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import exact_duplicates, queries, queries_sql
from shelfcast.llm.exact_duplicates import flag_duplicates, range_boundaries
from shelfcast.llm.filter_audit import (
    audit_filter_orders,
    count_failures,
    compute_order_costs,
)
from shelfcast.llm.radix_trie import RadixTrie, common_prefix_length
from tests.llm.support import DOC_SCHEMA, make_text, run_sql, add_conflicting_columns
from tests.support import assert_rows, assert_same_table, collect_column

TEXTS = st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 40])).map(b"".join)


@given(st.lists(st.tuples(TEXTS, st.integers(-3, 9))))
def test_trie_returns_smallest_id_per_text(rows):
    trie = RadixTrie()
    for text, doc_id in rows:
        trie.insert(text, doc_id)
    expected = [min(n for other, n in rows if other == text) for text, _ in rows]
    assert trie.smallest_ids().tolist() == expected


@given(TEXTS, TEXTS, TEXTS)
def test_common_prefix_length(skipped, prefix, text):
    expected = len(os.path.commonprefix([prefix, text]))
    assert common_prefix_length(prefix, skipped + text, len(skipped)) == expected


def test_range_boundaries_use_shortest_distinguishing_prefix(table):
    keys = [
        b"apple",
        b"cherry",
        b"the cat ran",
        b"the cat sat",
        b"the end",
        b"the end",
        b"the end",
    ]
    sample = table([(key,) for key in reversed(keys)], "key binary")
    expected = [b"c", b"t", b"the cat s", b"the e", b"the end", b"the end"]
    assert (
        range_boundaries(sample, 1) == expected
        and range_boundaries(sample, 3) == expected[2::3]
    )


def test_range_size_is_bounded_by_stride_regardless_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    sample = session.range(100, 140).selectExpr("binary(string(id)) AS key")
    boundaries = range_boundaries(sample, 7)
    assert (
        max(Counter(bisect(boundaries, b"%d" % n) for n in range(100, 140)).values())
        <= 7
    )


def test_duplicates_and_long_common_prefixes_do_not_skew_tries(table, monkeypatch):
    def make_skewed_text(n):
        return [
            make_text(60, 0),
            make_text(60, 1) + str(n % 1500),
            make_text(60, n % 2400),
        ][n % 3]

    captured_dfs = []
    original_fn = exact_duplicates._through_tries
    monkeypatch.setattr(
        exact_duplicates,
        "_through_tries",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    texts = [make_skewed_text(n) for n in range(3000)]
    flagged = flag_duplicates(table(enumerate(texts), DOC_SCHEMA), trie_bytes=200_000)
    assert_rows(flagged, [(n, texts.index(text) < n) for n, text in enumerate(texts)])
    trie_sizes = (
        captured_dfs[0]
        .withColumn("task", F.spark_partition_id())
        .groupBy("task", "trie")
        .count()
    )
    assert (
        max(collect_column(trie_sizes, "count")) < 500
        and 3 <= captured_dfs[1].count() < 30
    )


def test_flag_duplicates_handles_edge_cases_and_conflicting_columns(table):
    rows = [
        (5, None, False),
        (6, "", True),
        (None, "", False),
        (None, "a", False),
        (9, "a", False),
    ]
    rows += [
        (1, "b", False),
        (1, "b", False),
        (2, "b", True),
        (2, "b", True),
        (3, "B", False),
    ]
    docs = add_conflicting_columns(
        table(rows, f"{DOC_SCHEMA}, id boolean"), "row", "trie", "is_duplicate"
    )
    flagged = flag_duplicates(docs)
    assert flagged.columns == [
        "doc_id",
        "id",
        "row",
        "trie",
        "with.dot",
        "is_duplicate",
    ]
    assert_rows(
        flagged, [(n, flag, "row", "trie", "with.dot", flag) for n, _, flag in rows]
    )


def test_audit_supports_custom_filters(table):
    docs = table(
        [(1, "a", 9), (2, "a", 1), (3, "a", None), (4, "b", 1)],
        f"{DOC_SCHEMA}, stars int",
    )
    docs = add_conflicting_columns(docs, "part", "mask", "n")
    counts = count_failures(docs, [F.col("stars") < 3], part_col="mask")
    assert_rows(
        audit_filter_orders(counts, ["stars", "copies"], ">")
        .filter("part = 'mask'")
        .drop("part"),
        [
            ("stars>copies", 1, "stars", 2, 2, 0, 1, 3),
            ("stars>copies", 2, "copies", 1, 1, 1, 1, 3),
            ("copies>stars", 1, "copies", 2, 2, 0, 1, 3),
            ("copies>stars", 2, "stars", 1, 1, 1, 1, 3),
        ],
    )
    with pytest.raises(ValueError, match="different filters"):
        audit_filter_orders(counts, "AA")


def test_query_matches_sql_at_filter_thresholds(spark, corpus, either_join):
    words = [f"w{n}" for n in range(200)]
    long_text = " ".join(f"long{n % 150_000}" for n in range(300_000))
    texts = [
        None,
        "",
        " ",
        " ".join(words[:199]),
        "\v".join(words),
        "\u00a0".join(words),
    ]
    texts += [
        "a a b b",
        "a a b b b",
        "a A a",
        "ABC" + "é" * 97,
        "ABC" + "é" * 96,
        "ÄÖÜ",
    ]
    texts += [*"#$%&*|@", long_text, long_text, long_text + " long0"]
    docs = [
        (n, text, ["en", None, ""][n % 3], "web", 0) for n, text in enumerate(texts)
    ]
    docs += [docs[4], (None, texts[4], "de", None, None), (-1, "#", "de", None, None)]
    labels = [(n, [0, 1, None][n % 3], n % 2) for n in range(20)] + [
        (0, 1, 1),
        (None, 1, 1),
    ]
    data_dir = corpus(documents=docs, labels=labels)
    audit = queries.filter_interactions(spark, data_dir).toArrow()
    assert len(audit) == 3 * 120 * 5
    assert_same_table(audit, run_sql(queries_sql.FILTER_INTERACTIONS_SQL, data_dir))


def test_query_matches_sql_on_sample_and_empty_tables(spark, sample_dir, corpus):
    for data_dir in (sample_dir, corpus(documents=[], labels=[])):
        expected = run_sql(queries_sql.FILTER_INTERACTIONS_SQL, data_dir)
        assert_same_table(queries.filter_interactions(spark, data_dir), expected)


def test_cheapest_filter_order_depends_on_failures_per_group(table):
    masks = [
        ("en", 0, 10),
        ("en", 1, 80),
        ("en", 3, 10),
        ("fr", 0, 10),
        ("fr", 2, 90),
        ("", 0, 1),
    ]
    audit = audit_filter_orders(table(masks, "part string, mask int, n long"), "AB")
    expected = [
        ("en", "AB", 120.0, True),
        ("en", "BA", 290.0, False),
        ("", "AB", 3.0, True),
    ]
    expected += [
        ("fr", "AB", 300.0, False),
        ("fr", "BA", 210.0, True),
        ("", "BA", 3.0, False),
    ]
    assert_rows(compute_order_costs(audit, {"A": 1, "B": 2}), expected)
    assert_rows(compute_order_costs(audit.limit(0), {"A": 1}), [])
    with pytest.raises(ValueError, match="no cost"):
        compute_order_costs(audit, {"A": 1})
