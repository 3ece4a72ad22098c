import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import arrays, collection_bwt, files, queries
from shelfcast.llm.repeats import remove_repeated_substrings
from tests.llm.support import DOC_SCHEMA, make_text, run_sql, add_conflicting_columns
from tests.support import assert_rows

SHORT_TEXTS = st.text("ab\0é", min_size=1, max_size=9)


def reference_remove_repeats(texts, min_length=50):
    """Return the byte length, removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[n : n + min_length] for n in range(len(data) - min_length + 1)]
        is_removed = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                is_removed[start : start + min_length] = True
        seen.update(windows)
        span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        remaining = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results[doc_id] = (
            len(data),
            list(map(tuple, span_bounds.reshape(-1, 2).tolist())),
            remaining,
        )
    return results


def collect_by_id(df):
    rows = df.collect()
    return {
        doc_id: (n_bytes, list(map(tuple, spans)), bytes(remaining))
        for doc_id, n_bytes, spans, remaining in rows
    }


@settings(max_examples=60)
@given(st.lists(SHORT_TEXTS, min_size=1, max_size=8), st.integers(1, 40))
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, texts, chunk_entries):
    strings = [text.encode() for text in texts]
    scratch_dir = tmp_path_factory.mktemp("steps")
    lengths = np.array(list(map(len, strings)))
    scratch = files.open_filesystem(f"file:{scratch_dir}")
    bwt, lcp = collection_bwt.build_bwt(
        b"".join(strings), arrays.lengths_to_offsets(lengths), scratch, chunk_entries
    )
    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    assert list(bwt) == [
        strings[n][pos - 1] + 1 if pos else 0 for _, n, pos in suffixes
    ]
    adjacent_pairs = zip([(b"",), *suffixes], suffixes, strict=False)
    assert list(lcp) == [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in adjacent_pairs
    ]
    suffix_array = zip(*collection_bwt.recover_suffix_array(bwt, lengths), strict=True)
    assert list(suffix_array) == [suffix[1:] for suffix in suffixes]
    assert not list(scratch_dir.iterdir())


@pytest.fixture(scope="module")
def texts():
    rng, passage = random.Random(3), make_text(40, 99)
    samples = [
        None,
        "",
        "short",
        "short",
        "a" * 49,
        "a" * 50,
        "a" * 500,
        "ab" * 300,
        "ba" * 40,
    ]
    samples += [
        passage[:30],
        passage[30:60],
        make_text(30, 98) * 4,
        "x" + "é" * 40,
        "x" + "é" * 30 + "è",
    ]
    for seed in range(90):
        start = rng.randrange(200)
        shared = passage[start : start + rng.randrange(30, 120)]
        samples.append(
            f"{make_text(15, seed)}{shared} this line is in every one {make_text(9, seed % 40)}"
        )
    samples += [samples[-1]] * 40
    return dict(zip(rng.sample(range(-50, 500), len(samples)), samples, strict=True))


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"group_bytes": 3000, "max_anchor_count": 5},
        {"min_length": 21, "group_bytes": 9000},
    ],
)
def test_removal_matches_brute_force(table, texts, options):
    result = remove_repeated_substrings(table(texts.items(), DOC_SCHEMA), **options)
    assert collect_by_id(result) == reference_remove_repeats(
        texts, options.get("min_length", 50)
    )


def test_handles_very_long_texts(table):
    long_text = make_text(40_000, 1)
    texts = {
        1: long_text + "z" * 90_000,
        2: "z" * 70 + long_text[1000:200_000] + "!",
        3: long_text[-60:],
    }
    assert collect_by_id(
        remove_repeated_substrings(table(texts.items(), DOC_SCHEMA))
    ) == reference_remove_repeats(texts)


def test_handles_duplicate_rows_null_ids_and_empty_input(table):
    text = make_text(20, 1)
    docs = table([(None, text), (4, text), (4, text), (5, text)], DOC_SCHEMA)
    result = remove_repeated_substrings(
        add_conflicting_columns(docs, "id", "group", "kept")
    )
    assert result.count() == 2 and collect_by_id(result) == reference_remove_repeats(
        {4: text, 5: text}
    )
    assert collect_by_id(
        remove_repeated_substrings(table([(1, None), (2, "a")], DOC_SCHEMA))
    ) == {
        1: (0, [], b""),
        2: (1, [], b"a"),
    }
    assert_rows(remove_repeated_substrings(table([], DOC_SCHEMA)), [])


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = run_sql("SELECT doc_id, text FROM documents", sample_dir).to_pydict()
    expected = reference_remove_repeats(dict(zip(*docs.values(), strict=True)))
    assert_rows(
        queries.repeated_passages(spark, sample_dir),
        [
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
            for doc_id, (n_bytes, spans, remaining) in expected.items()
        ],
    )
