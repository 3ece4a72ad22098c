import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import arrays, components, rows
from tests.llm.support import reference_connected_components
from tests.support import assert_rows

SMALL_INTS = st.integers(0, 30)


@given(st.lists(st.tuples(SMALL_INTS, SMALL_INTS)))
def test_contract_edges_maps_each_node_to_component_minimum(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    expected = reference_connected_components({*left, *right}, edges)
    actual = dict(zip(*components.contract_edges(left, right), strict=True))
    assert actual == {node: root for node, root in expected.items() if node != root}


@given(st.lists(st.tuples(st.integers(0, 2), SMALL_INTS, st.integers(1, 6))))
def test_merge_spans_returns_maximal_intervals(spans):
    keys, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*arrays.merge_spans(keys, starts, starts + lengths), strict=True))
    covered = {(key, pos) for key, start, n in spans for pos in range(start, start + n)}
    assert [
        (key, pos) for key, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert all((key, end) not in covered for key, _, end in merged)


@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_iter_groups_keeps_groups_intact_across_batches(keys, batch_size):
    full_batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        full_batch[i : i + batch_size] for i in range(0, len(keys) + 1, batch_size)
    ]
    groups = [group["key"].to_pylist() for group in arrays.iter_groups(batches, "key")]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_connected_components_handles_chain_and_star_across_partitions(
    spark, table, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 20)
    chain = random.Random(1).sample(range(-20, 100), 120)
    edges = [*pairwise(chain), *((900, leaf) for leaf in range(200, 260))]
    edges_df = table(
        [(max(edge), min(edge)) for edge in edges], components.EDGES_SCHEMA
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result_df = components.connected_components(edges_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [(n, -20) for n in range(-19, 100)] + [
        (n, 200) for n in [*range(201, 260), 900]
    ]
    assert_rows(result_df, expected)


def test_each_pair_in_oversized_cell_is_assigned_to_exactly_one_tile(table):
    cells_df = table([(n, 7, 40) for n in range(40)], "id long, cell long, size long")
    tiled_rows = components.assign_tiles(cells_df, 10).collect()
    candidate_pairs = [
        tuple(sorted([a.id, b.id]))
        for a, b in combinations(tiled_rows, 2)
        if a.tile == b.tile and a.side == -b.side
    ]
    assert sorted(candidate_pairs) == list(combinations(range(40), 2))
    assert len({row.tile for row in tiled_rows}) == 10


def test_deduplicate_by_id_keeps_last_row_in_sort_order(table):
    input_rows = [
        (1, "a", 0),
        (1, "b", 1),
        (1, None, 2),
        (2, "c", 3),
        *[(None, "d", 4)] * 2,
    ]
    df = table(input_rows, "k long, text string, repeated_id int")
    assert_rows(rows.deduplicate_by_id(df, "k", "text"), [(1, "b", 1), *input_rows[3:]])
