import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import components, simhash
from tests.llm.support import (
    DOC_SCHEMA,
    make_text,
    reference_connected_components,
    add_conflicting_columns,
    make_words,
)
from tests.support import assert_rows


def reference_simhash(text, width=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        tokens[n : n + width] for n in range(max(len(tokens) - width + 1, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def reference_clusters(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_clusters_match_all_pairs_comparison(table):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "one two",
        "É a b",
        "é a b",
        "a b c\x1fd\x0be",
    ]
    for seed in range(6):
        original = make_words(300, seed)
        texts += [
            " ".join([*original[:n], "new", *original[n + 1 :]])
            for n in range(0, 99, 9)
        ]
    docs = table(enumerate([*texts, texts[-1]], -3), DOC_SCHEMA)
    fingerprints = {row.doc_id: reference_simhash(row.text) for row in docs.collect()}
    cluster_ids = reference_clusters(fingerprints)
    assert 6 < len(set(cluster_ids.values())) < len(set(fingerprints.values()))
    result = simhash.find_near_duplicates(
        add_conflicting_columns(docs, "id", "fingerprint")
    )
    assert_rows(
        result,
        [
            (doc_id, f"{value:016x}", cluster_ids[doc_id])
            for doc_id, value in fingerprints.items()
        ],
    )


def test_fingerprint_does_not_truncate_very_long_text(table):
    text = make_text(350_000, 1) + " " + "x" * 1_100_000 + " the end"
    fingerprint = (
        table([(1, text)], DOC_SCHEMA)
        .select(simhash.fingerprint(F.col("text"), 4))
        .first()[0]
    )
    assert fingerprint % 2**64 == reference_simhash(text, 4)


@pytest.mark.parametrize(("max_distance", "cell_rows"), [(3, 12), (6, 2048)])
def test_skewed_cells_preserve_connected_components(table, max_distance, cell_rows):
    rng, fingerprints = random.Random(5), set()
    while len(fingerprints) < 120:
        fingerprints.add(
            0x0123456789ABCDEF ^ sum(1 << bit for bit in rng.sample(range(16), 5))
        )
    # These differ from the base pivot by one bit in every band, so no split can separate them.
    equidistant_base = int(simhash.RANDOM_PIVOTS[0]) ^ 0x5555555555555555
    fingerprints |= {
        equidistant_base ^ sum(3 << 2 * n for n in rng.sample(range(7), k % 4))
        for k in range(40)
    }
    fingerprints = dict(enumerate(sorted(fingerprints)))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    with_distances = simhash.add_pivot_distances(
        table(signed_rows, "id long, fingerprint long")
    )
    result = components.connected_components(
        simhash.find_near_duplicate_links(with_distances, max_distance, cell_rows)
    )
    expected = reference_clusters(fingerprints, max_distance)
    assert_rows(
        result, [(node, root) for node, root in expected.items() if node != root]
    )


def test_drop_near_duplicates_keeps_one_document_per_cluster(table):
    a, b = make_text(50, 1), make_text(50, 2)
    docs = table(
        [(5, a), (2, a), (2, a), (3, b), (None, b), (7, None), (8, "")], DOC_SCHEMA
    )
    docs = add_conflicting_columns(docs, "copy_id", "component_id")
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"), [(2, a), (3, b), (None, b), (7, None)]
    )


def test_find_near_duplicates_handles_empty_input(table):
    assert_rows(simhash.find_near_duplicates(table([], DOC_SCHEMA)), [])
