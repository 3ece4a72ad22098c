import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import decontamination, queries
from shelfcast.llm.decontamination import drop_contaminated, find_contamination
from shelfcast.llm.queries_sql import CONTAMINATED_WORDS_SQL
from shelfcast.llm.wu_manber import PatternIndex
from tests.llm.support import (
    DOC_SCHEMA,
    make_text,
    run_sql,
    add_conflicting_columns,
    make_words,
)
from tests.support import assert_rows, assert_same_table

BENCHMARK_SCHEMA = "item_id long, text string"
LONG = make_words(40, 100)
SHORT = ["two", "words"]
BENCHMARK = [
    (9, " ".join(LONG)),
    (10, " ".join(LONG[20:])),
    (10, " ".join(LONG[20:])),
    (11, "Two, words!"),
    (12, "la " * 20),
    (13, None),
    (14, "?!"),
    (None, "Élan"),
]
TEXTS = [
    None,
    "",
    "two",
    "words",
    "TWO_words",
    "élan",
    "Élan",
    "la " * 12,
    "la " * 300,
    " ".join(LONG[:12]),
    "\n".join(LONG[25:38]),
    " ".join([*LONG[:15], "gap", *LONG[5:], *SHORT]),
    " ".join([*make_words(38, 1), *SHORT]),
    " ".join([*make_words(39, 1), *SHORT]),
]


def reference_contamination(text):
    def tokenize(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    tokens = tokenize(text)
    hits = set()
    item_ids = set()
    for item_id, item in BENCHMARK:
        item, width = tokenize(item), min(13, len(tokenize(item)))
        ngrams = {
            tuple(item[n : n + width]) for n in range(len(item) - width + 1) if width
        }
        for start in range(len(tokens) - width + 1):
            if tuple(tokens[start : start + width]) in ngrams:
                hits.update(range(start, start + width))
                item_ids.add(str(item_id))
    return (
        len(tokens),
        len(hits),
        sorted(item_ids - {"None"}),
        bool(hits) and 20 * len(hits) >= len(tokens),
    )


@given(
    st.lists(st.integers(-1, 2), max_size=400), st.integers(1, 5), st.integers(0, 99)
)
def test_pattern_search_finds_all_occurrences(token_ids, length, seed):
    patterns = np.random.default_rng(seed).integers(0, 3, (6, length))
    index = PatternIndex.compile(patterns.ravel(), np.arange(6) * length, length)
    matches = index.search(np.array(token_ids, np.int32))
    assert sorted(pair for batch in matches for pair in zip(*batch, strict=True)) == [
        (start, pattern_id)
        for start in range(len(token_ids))
        for pattern_id, pattern in enumerate(patterns.tolist())
        if token_ids[start : start + length] == pattern
    ]


def test_shift_table_skips_most_positions():
    rng = np.random.default_rng(0)
    index = PatternIndex.compile(
        rng.integers(0, 5000, 13_000), np.arange(1000) * 13, 13
    )
    assert index.shifts.mean() > 10
    assert len(index.stops(rng.integers(0, 5000, 100_000))) < 300


@pytest.mark.parametrize(
    ("shard_bytes", "n_windows"), [(4 << 20, 9999), (4 << 20, 2), (300, 9999)]
)
def test_find_contamination_matches_reference(
    table, monkeypatch, shard_bytes, n_windows
):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_TABLE", n_windows)
    texts = [*TEXTS, TEXTS[-2], make_text(350_000, 2) + " " + " ".join(LONG[:13])]
    docs_df = add_conflicting_columns(
        table([(None, text) for text in texts], DOC_SCHEMA), "contamination"
    )
    results = find_contamination(
        docs_df, table(BENCHMARK, BENCHMARK_SCHEMA), shard_bytes=shard_bytes
    ).collect()
    assert len(results) == len(texts)
    for text, (n_words, _, *other_fields) in (
        (row.text, row.contamination) for row in results
    ):
        assert (n_words, *other_fields) == reference_contamination(text)


def test_drop_contaminated_preserves_other_rows(table):
    docs_df = add_conflicting_columns(
        table(enumerate(TEXTS), DOC_SCHEMA), "contamination", "_contamination"
    )
    clean_rows = [
        tuple(row)
        for row in docs_df.collect()
        if not reference_contamination(row.text)[-1]
    ]
    assert_rows(
        drop_contaminated(docs_df, table(BENCHMARK, BENCHMARK_SCHEMA)), clean_rows
    )
    assert drop_contaminated(docs_df, table([], BENCHMARK_SCHEMA)).count() == len(TEXTS)
    assert_rows(
        drop_contaminated(table([], DOC_SCHEMA), table(BENCHMARK, BENCHMARK_SCHEMA)), []
    )


def test_contamination_query_matches_reference_sql(spark, sample_dir, corpus):
    documents = [(n, text, None, None, None) for n, text in enumerate(TEXTS)]
    for data_dir in (sample_dir, corpus(documents=documents, benchmark=BENCHMARK)):
        result_df = queries.benchmark_contamination(spark, data_dir)
        assert_same_table(result_df, run_sql(CONTAMINATED_WORDS_SQL, data_dir))
