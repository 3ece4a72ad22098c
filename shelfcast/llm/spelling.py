"""Spelling variants: rare words that are one edit away from a much more frequent one.

Only words of the same or of neighbouring lengths can be near, so these form a cell, which one trie
of letter counts searches; see `frequency_trie`. A crowded cell is divided first: near words share
their front or their back half, and are then near in what remains. Nothing is lost by that, and the
vocabulary never has to fit on one machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.llm import arrays, components, rows
from shelfcast.llm.frequency_trie import find_one_edit_pairs
from shelfcast.operators.frames import union_all
from shelfcast.sources.storage import materialize

# Matches runs of ASCII letters and characters in the upper quarter of Latin-1.
WORD_PATTERN = "[A-Za-z\u00c0-\u00ff]+"

PAIRS_SCHEMA = "word string, n long, other string, other_n long"


def count_words(
    docs: DataFrame,
    text_col: str = "text",
    min_length: int = 6,
    min_count: int = 5,
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Return each `word` of at least `min_length` code points whose count `n` is >= `min_count`.

    Only A-Z are lowercased. Null texts contribute no words, duplicate rows are counted again, and
    other columns are ignored. All words of a text are held in memory, at about ten times its size.
    """
    token = F.explode(
        F.regexp_extract_all(rows.clean_text(text_col), F.lit(pattern), 0)
    )
    tokens_df = docs.select(token.alias("run")).filter(F.length("run") >= min_length)
    grouped = tokens_df.groupBy(rows.lower_ascii(F.col("run")).alias("word"))
    return grouped.agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def group_variants(
    words: DataFrame, dominance: float = 5, cell_words: int = 8192
) -> DataFrame:
    """Return `form`, `root`, count `n`, `n_near` and `form_n` for each `word` from `count_words`.

    A word's neighbours differ by one inserted, deleted or replaced code point; `n_near` counts
    them. `form` is the most frequent neighbour (ties broken by code point order) if it occurs at
    least `dominance` times as often as the word, and null otherwise. `root` is the end of the chain
    of forms, or the word itself if it has no form. Empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError("A form must be more frequent than its variant")
    words = materialize(words.select("word", "n"))
    pairs = find_near_pairs(words, cell_words)

    def build_edge(word_col: str, neighbour_col: str, count_col: str) -> Column:
        sort_key = F.struct(
            (-F.col(count_col)).alias("rarity"), F.col(neighbour_col).alias("word")
        )
        return F.struct(F.col(word_col).alias("word"), sort_key.alias("near"))

    edges = F.array(
        build_edge("word", "other", "other_n"), build_edge("other", "word", "n")
    )
    word_stats = union_all([words, pairs.select(F.inline(edges))]).groupBy("word")
    word_stats = word_stats.agg(
        F.max("n").alias("n"),
        F.count("near").alias("n_near"),
        F.min("near").alias("best"),
    )
    form = F.when(-F.col("best.rarity") >= dominance * F.col("n"), F.col("best"))
    forms_df = materialize(
        word_stats.withColumns({"form": form["word"], "form_n": -form["rarity"]})
    )
    roots_df = forms_df.join(
        _resolve_roots(forms_df.select("word", "form").dropna()), "word", "left"
    )
    root = F.coalesce("root", "word").alias("root")
    return roots_df.select("word", "form", root, "n", "n_near", "form_n")


def normalize_spelling(
    docs: DataFrame,
    variants: DataFrame,
    text_col: str = "text",
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Replace each word in the texts with its root from `variants`, the output of `group_variants`.

    All-caps and initial capitals are preserved. Rare words are not always misspellings, so filter
    the variants first where that matters. `pattern` must behave the same in Java and Python.

    All rows and columns are preserved, including duplicates. Texts without variants, including null
    and empty ones, are unchanged, and empty input returns an empty result. However large `variants`
    is, a task receives only those that occur in a text, and holds that text's words in memory.
    """
    roots = materialize(variants.filter("root != word").select("word", "root"))
    text = rows.clean_text(text_col)
    mapping_col = rows.unique_column_name(docs, "respellings")
    distinct_words = F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), 0))
    keyed_df = docs.select(text.alias("text"), rows.content_hash(text).alias("key"))
    words = keyed_df.select("key", F.explode(distinct_words).alias("word"))
    min_length = roots.agg(F.min(F.length("word"))).first()[0]
    words = words.filter(F.length("word") >= min_length)
    matches_df = rows.lookup_join(
        words.withColumn("word", rows.lower_ascii(F.col("word"))), roots, "word"
    )
    entries = F.collect_set(F.array("word", "root")).alias("entries")
    joined_df = rows.join_by_content_hash(
        docs, text_col, matches_df.dropna().groupBy("key").agg(entries), mapping_col
    )

    def normalize_batch(texts: pa.Array, mappings: pa.Array) -> pa.Array:
        pairs = (
            (doc.as_py(), mapping.as_py())
            for doc, mapping in zip(texts, mappings, strict=True)
        )
        return pa.array(
            (
                mapping and _replace_variants(doc, dict(mapping), pattern)
                for doc, mapping in pairs
            ),
            "str",
        )

    normalized = F.arrow_udf(normalize_batch, "string")(
        F.when(F.isnotnull(mapping_col), text), mapping_col
    )
    return joined_df.withColumn(text_col, F.coalesce(normalized, named(text_col))).drop(
        mapping_col
    )


def find_near_pairs(words: DataFrame, cell_words: int = 8192) -> DataFrame:
    """Return each unordered pair of words at edit distance 1 exactly once, with both counts."""
    # A cell contains words whose `rest` is `width` or `width + 1` code points long.
    width = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("width")
    cells = words.select("word", "n", F.col("word").alias("rest"), width).filter(
        "width >= 0"
    )
    cells = cells.withColumn("cell", F.xxhash64("width"))
    final_cells = []
    while not (
        oversized_df := components.find_oversized_cells(
            cells.filter("width > 1"), cell_words
        )
    ).isEmpty():
        sized_df = rows.lookup_join(cells, oversized_df, "cell")
        final_cells.append(sized_df.filter("size IS NULL").drop("size"))
        cells = materialize(_block_by_halves(sized_df.filter("size IS NOT NULL")))

    # Searching one word costs about as much as reading one kilobyte.
    n_partitions = rows.estimate_partition_count(words, 1024 * words.count())
    partitioned_df = union_all([*final_cells, cells]).repartition(n_partitions, "cell")
    pairs = (
        partitioned_df.sortWithinPartitions("width", "cell")
        .mapInArrow(_search_cells, PAIRS_SCHEMA)
        .distinct()
    )
    # Cell IDs are hashes of the shared halves, so verify the distance in case of hash collisions.
    return pairs.filter(F.levenshtein("word", "other", 1) == 1)


def _replace_variants(text: str, roots: dict[str, str], pattern: str) -> str:
    def replace_match(match: re.Match) -> str:
        word = match[0]
        if (root := roots.get(word.encode().lower().decode())) is None:
            return word
        if word.isupper():
            return root.upper()
        return root[0].upper() + root[1:] if word[0].isupper() else root

    return re.sub(pattern, replace_match, text)


def _block_by_halves(cells: DataFrame) -> DataFrame:
    """Assign each word to two subcells, one keyed by its first half and one by its second half."""
    prefix_length = F.shiftright("width", 1)

    def build_subcell(is_suffix: int, shared_length: Column) -> Column:
        take_shared, take_rest = (F.right, F.left) if is_suffix else (F.left, F.right)
        return F.struct(
            take_rest("rest", F.length("rest") - shared_length).alias("rest"),
            (F.col("width") - shared_length).alias("width"),
            F.xxhash64(
                "cell", F.lit(is_suffix), take_shared("rest", shared_length)
            ).alias("cell"),
        )

    subcells = F.array(
        build_subcell(0, prefix_length),
        build_subcell(1, F.col("width") - prefix_length),
    )
    return cells.select("word", "n", F.inline(subcells))


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for cells in arrays.rebatch_by_key(batches, "cell"):
        for start, end in pairwise(arrays.run_boundaries(cells["width"].to_numpy())):
            width_group = cells[start:end]
            remainders = width_group["rest"].to_pylist()
            width = width_group["width"][0].as_py()
            words = width_group.select(["word", "n"])
            for left, right in find_one_edit_pairs(
                remainders, width_group["cell"].to_numpy(), width
            ):
                columns = words.take(left).columns + words.take(right).columns
                yield from pa.table(
                    columns, ["word", "n", "other", "other_n"]
                ).to_batches()


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` of each `word` that has a `form`.

    Roots propagate down one level per iteration. Counts drop by a fixed factor at each level, so
    few iterations are needed, and no join key has more rows than a word has neighbours.
    """
    variants = edges.select(F.col("word").alias("form"))
    first_level = edges.join(variants, "form", "left_anti").select(
        "word", F.col("form").alias("root")
    )
    levels = [materialize(first_level)]
    while not levels[-1].isEmpty():
        children = edges.join(levels[-1].withColumnRenamed("word", "form"), "form")
        levels.append(materialize(children.select("word", "root")))
    return union_all(levels)
