import numpy as np
import pytest

from shelfcast.llm.collisions import SearchConfig, count_collisions
from shelfcast.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import reference_connected_components, add_conflicting_columns
from tests.support import NAN, assert_rows, collect_column

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_neighbors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_clustered_vectors(n, cosine, rng):
    """Generate unit vectors whose pairwise cosine similarity is approximately `cosine`."""
    return make_neighbors_at_cosine(
        np.tile(np.eye(64)[0], (n, 1)), np.sqrt(cosine), rng
    )


def test_count_collisions_uses_windows_centred_on_each_row():
    projections = np.random.default_rng(0).choice(
        [*range(6), 100, *range(250, 256)], (130, 9)
    )
    expected = (np.abs(projections[:, None] - projections) <= 2).sum(axis=2)
    np.testing.assert_array_equal(
        count_collisions(projections.astype(np.uint8), 2), expected
    )


def test_near_duplicates_match_brute_force_on_skewed_data(table):
    rng = np.random.default_rng(1)
    uniform = l2_normalize(rng.normal(size=(300, 32)))
    cluster = make_neighbors_at_cosine(np.tile(uniform[0], (200, 1)), 0.975, rng)
    matrix = np.vstack(
        [
            uniform,
            cluster,
            3 * make_neighbors_at_cosine(uniform[:80], 0.97, rng),
            uniform[:20],
        ]
    )
    is_similar = l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95
    roots = reference_connected_components(
        range(600), np.argwhere(np.triu(is_similar, 1)).tolist()
    )
    result_df = find_near_duplicate_vectors(
        table(enumerate(matrix.tolist()), EMBEDDING_SCHEMA), cell_rows=24
    )

    # Each similar pair that shares a cell and has enough collisions must be counted exactly once.
    config = SearchConfig.calibrated(
        [l2_normalize(matrix[:580])], 600 / 24, 0.95, 0.999, 64, 42
    )
    cells = config.cells(l2_normalize(matrix))
    counts = count_collisions(
        config.projections(l2_normalize(matrix)), config.half_window
    )
    is_candidate = (cells[:, None] == cells).any(axis=2) & (
        counts >= config.min_collisions
    )
    n_links = ((is_similar & is_candidate).sum(axis=1) - 1).tolist()
    assert_rows(
        result_df, [(n, n_links[n], roots[n], roots[n] == n) for n in range(600)]
    )
    assert sum(n_links) >= 0.99 * (is_similar.sum() - 600)


@pytest.mark.parametrize("unrelated_cosine", [0, 0.75])
def test_high_recall_just_above_threshold_and_no_matches_just_below(
    table, unrelated_cosine
):
    rng = np.random.default_rng(2)
    originals = make_clustered_vectors(2000, unrelated_cosine, rng)
    above_threshold = make_neighbors_at_cosine(originals[:1000], 0.950001, rng)
    matrix = np.vstack(
        [
            originals,
            above_threshold,
            make_neighbors_at_cosine(originals[1000:], 0.949999, rng),
        ]
    )
    result_df = find_near_duplicate_vectors(
        table(enumerate(matrix.tolist()), EMBEDDING_SCHEMA), cell_rows=32
    )
    n_links = collect_column(result_df, "n_links", "vec_id")
    assert (
        sum(n_links[:1000]) >= 995
        and max(n_links) == 1
        and sum(n_links[1000:2000]) == 0
    )


@pytest.mark.parametrize("unrelated_cosine", [0, 0.75])
def test_cells_stay_small_and_collision_filter_rejects_most_unrelated_pairs(
    unrelated_cosine,
):
    vectors = make_clustered_vectors(40_000, unrelated_cosine, np.random.default_rng(3))
    config = SearchConfig.calibrated(
        [vectors[:1024]], 40_000 / 512, 0.95, 0.999, 64, 42
    )
    cell_sizes = np.concatenate(
        [np.bincount(cells) for cells in config.cells(vectors).T]
    )
    assert (cell_sizes**2).sum() / cell_sizes.sum() < 1.5 * 512
    counts = count_collisions(config.projections(vectors[:400]), config.half_window)
    assert (counts[np.triu_indices(400, 1)] >= config.min_collisions).mean() < 0.01


def test_handles_edge_case_vectors(table, either_join):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, -np.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
        (23, [1.0, 1.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(table(rows, EMBEDDING_SCHEMA), "id", "n_links")
    )
    singletons = [(n, 0, n, True) for n in [*range(16), 23]]
    assert_rows(result_df, singletons + [(n, 2, 20, n == 20) for n in (20, 21, 22)])


def test_handles_empty_input_and_rejects_invalid_threshold(table):
    assert_rows(find_near_duplicate_vectors(table([], EMBEDDING_SCHEMA)), [])
    with pytest.raises(ValueError, match="Threshold"):
        SearchConfig.calibrated([], 1, 1.5, 0.9, 24, 0)
