import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.frequency_trie import FrequencyTrie, find_one_edit_pairs
from shelfcast.llm.spelling import count_words, group_variants, normalize_spelling
from tests.llm.support import DOC_SCHEMA, add_conflicting_columns
from tests.support import assert_rows

WORD_COUNT_SCHEMA = "word string, n long"


def edits(word, alphabet):
    splits = [(word[:n], word[n:]) for n in range(len(word) + 1)]
    operations = product(splits, ["", *alphabet], (0, 1))
    return {
        prefix + letter + suffix[skip:] for (prefix, suffix), letter, skip in operations
    } - {word}


def reference_group_variants(counts):
    """Compute the expected `group_variants` rows by enumerating every edit of every word."""
    alphabet = set("".join(counts))
    neighbors = {}
    corrections = {}
    for word, n in counts.items():
        neighbors[word] = sorted(edits(word, alphabet) & counts.keys())
        most_frequent = max(neighbors[word], key=counts.get, default=None)
        corrections[word] = (
            most_frequent if counts.get(most_frequent, 0) >= 5 * n else None
        )

    def find_root(word):
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def to_sorted_pairs(batches):
    return sorted(pair for batch in batches for pair in np.column_stack(batch).tolist())


def test_trie_candidates_are_exactly_the_pairs_within_edit_budget():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 3, (400, 5))
    cells = rng.integers(0, 2, 400)
    diffs = counts[:, None] - counts
    within_budget = (diffs.clip(0).sum(axis=2) <= 1) & (
        (-diffs).clip(0).sum(axis=2) <= 1
    )
    expected = np.argwhere(
        np.triu(within_budget & (cells[:, None] == cells), 1)
    ).tolist()
    candidates = to_sorted_pairs(
        FrequencyTrie(cells, counts).candidates(np.ones(400, bool), batch_size=50)
    )
    assert sorted(map(sorted, candidates)) == expected


@given(st.integers(0, 4), st.data())
def test_finds_exactly_the_pairs_at_edit_distance_one(word_length, data):
    alphabet = "ab\0ß😀"
    word_strategy = st.text(alphabet, min_size=word_length, max_size=word_length + 1)
    words = data.draw(st.lists(word_strategy, min_size=1, unique=True))
    order = sorted(range(len(words)), key=lambda n: (len(words[n]), words[n]))
    expected = [
        [left, right]
        for left, right in combinations(order, 2)
        if len(words[left]) == word_length
        and words[right] in edits(words[left], alphabet)
    ]
    assert to_sorted_pairs(
        find_one_edit_pairs(words, np.zeros(len(words)), word_length)
    ) == sorted(expected)


@pytest.mark.parametrize("cell_words", [20, 8192])
def test_variants_match_brute_force_on_skewed_vocabulary(table, cell_words):
    rng = random.Random(1)

    def make_random_word(letters, min_length, max_length):
        return "".join(rng.choices(letters, k=rng.randint(min_length, max_length)))

    words = [make_random_word("abé", 1, 8) for _ in range(1500)]
    words += [
        make_random_word("abcdefghijklmnopqrstuvwxyzÀÿ", 2, 3) for _ in range(700)
    ]
    words += ["international" + make_random_word("abcdé", 0, 5) for _ in range(2000)]
    counts = {word: 5 ** rng.randint(1, 5) for word in words}
    variants = group_variants(
        table(counts.items(), WORD_COUNT_SCHEMA), cell_words=cell_words
    )
    assert_rows(variants, reference_group_variants(counts))


def test_group_variants_handles_ties_chains_and_very_long_words(table):
    long_word = "ab" * 50_000
    expected = [
        ("colour", None, "colour", 125, 1, None),
        ("color", "colour", "colour", 25, 4, 125),
        ("colon", "colons", "colons", 5, 2, 25),
        ("colons", None, "colons", 25, 1, None),
        ("dolor", None, "dolor", 6, 1, None),
        ("coluor", "color", "colour", 1, 1, 25),
        (long_word, None, long_word, 50, 1, None),
        (long_word[1:], long_word, long_word, 5, 1, 50),
    ]
    assert_rows(
        group_variants(
            table([(row[0], row[3]) for row in expected], WORD_COUNT_SCHEMA)
        ),
        expected,
    )


def test_count_words_handles_edge_cases(table):
    rows = [
        (1, None),
        (2, ""),
        (None, "ÉCLAIR éclair,Éclair3short"),
        (3, "lengthy " * 200_000),
    ]
    rows += [(4, "twice×TWICE rarity")] * 2 + [(5, "rarity Ārarity unique")]
    docs = add_conflicting_columns(table(rows, DOC_SCHEMA), "word", "run", "n")
    expected = [("Éclair", 2), ("lengthy", 200_000), ("twice×twice", 2), ("rarity", 4)]
    assert_rows(count_words(docs, min_count=2), expected)


def test_handles_empty_input_and_rejects_dominance_that_allows_cycles(table):
    assert_rows(group_variants(count_words(table([], DOC_SCHEMA))), [])
    with pytest.raises(ValueError, match="more frequent"):
        group_variants(table([], WORD_COUNT_SCHEMA), dominance=1)


def test_normalize_spelling_replaces_variants_with_canonical_forms(table, either_join):
    # The misspellings are synthetic test data.
    variant_rows = [
        ("colour", "colour"),
        ("color", "colour"),
        ("coluor", "colour"),
        ("éclar", "éclair"),
    ]
    variants = table(variant_rows, "word string, root string")
    cases = [
        ("Color,  COLUOR\ncolors éclar2color", "Colour,  COLOUR\ncolors éclair2colour")
    ] * 2
    cases += [
        (None, None),
        ("", ""),
        ("cOlour", "cOlour"),
        ("color " * 99_999, "colour " * 99_999),
    ]
    docs = table(cases, "text string, expected string")
    docs = add_conflicting_columns(docs, "word", "root", "key", "respellings")
    normalized = normalize_spelling(docs, variants)
    assert normalized.columns == docs.columns
    assert_rows(normalized.selectExpr("text <=> expected"), [(True,)] * len(cases))
    assert_rows(
        normalize_spelling(docs, variants.limit(0)).select("text", "expected"), cases
    )
    assert_rows(normalize_spelling(docs.limit(0), variants), [])
