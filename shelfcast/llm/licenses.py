"""Detect license notices in documents using MinHash LSH over sliding windows.

Each template is split into pieces of a few shingles. Each document is split into windows that
overlap enough for any piece to fit entirely in one window. Windows and pieces are hashed with the
same MinHash bands. A band collision identifies a candidate template and its approximate position,
which is then verified by exact shingle containment. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

import json
import math
import random
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import rows
from shelfcast.llm.license_templates import (
    NO_LICENSE,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from shelfcast.sources.storage import materialize

# Matches runs of ASCII letters, digits and non-ASCII letters, excluding typographic punctuation.
WORD_PATTERN = "[a-z0-9\u00c0-\u1fff\u3040-\ud7ff]+"

# Cap on the total number of template bands, since they are all broadcast.
MAX_TEMPLATE_BANDS = 2_000_000

# Shingle width for candidate retrieval when a template is too short for one full-width piece.
SHORT_SHINGLE_WORDS = 3

# A notice may contain one inserted word, such as a name, per this many template words.
WORDS_PER_INSERTION = 8

TEMPLATES_SCHEMA = (
    "array<struct<license: string, words: array<string>, essential: string, width: int, "
    "verified_width: int, n_bands: int, slack: int>>"
)
MATCH_SCHEMA = (
    "struct<first: int, minus_end: int, minus_share: double, license: string>"
)
LICENSES_SCHEMA = "array<struct<license: string, containment: double>>"


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings that make a piece collide with a window containing it at the target `probability`.

    A text containing more than 1 - 1/`piece` of a template's shingles has at least one complete
    piece, so the guarantee applies to every match above that containment (0.75 by default).
    """

    window: int = 8
    piece: int = 4
    rows_per_band: int = 1
    probability: float = 0.999

    def __post_init__(self):
        if not (1 <= self.piece < self.window and self.rows_per_band >= 1):
            raise ValueError(
                "A window must be longer than a piece, and a band needs a row"
            )
        if not 0 < self.probability < 1:
            raise ValueError("The probability must lie between 0 and 1")

    @property
    def stride(self) -> int:
        return self.window - self.piece + 1

    def n_bands(self, n_shingles: int) -> int:
        similarity = min(self.piece, n_shingles) / self.window
        log_miss_probability = math.log1p(-(similarity**self.rows_per_band))
        return math.ceil(math.log1p(-self.probability) / log_miss_probability)


def find_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    shingle_words: int = 5,
    min_containment: float = 0.8,
    banding: BandingConfig = BandingConfig(),
    output_col: str = "license_matches",
) -> DataFrame:
    """Add `output_col`, an array of (`license`, `containment`) structs, to every row.

    Containment is the fraction of a template's distinct shingles found in a region of the text
    slightly longer than the template, ignoring case and punctuation. A template too short for one
    piece of `shingle_words`-word shingles must match in full. A match nested inside a match for a
    different license is discarded. For identical spans, the higher containment is kept, with ties
    broken by license name. Each license is listed once with its highest containment, sorted by name.

    Null and empty texts have no matches, and empty input gives empty output. Duplicate rows and all
    other columns are preserved, but an existing `output_col` is overwritten. Each text is loaded in
    full and needs about ten times its size in memory.
    """
    template_specs = _prepare_templates(templates, shingle_words, banding)
    catalog = F.from_json(F.lit(json.dumps(template_specs)), TEMPLATES_SCHEMA)
    text = rows.clean_text(text_col)
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    texts = docs.select(rows.content_hash(text).alias("key"), words.alias("words"))
    templates_df = docs.sparkSession.range(1).select(
        F.posexplode(catalog).alias("key", "template")
    )

    # Each window needs the maximum band count among templates with the same shingle width.
    bands_by_width = {
        spec["width"]: spec["n_bands"]
        for spec in sorted(template_specs, key=itemgetter("n_bands"))
    }
    multipliers = _minhash_multipliers(
        max(bands_by_width.values()), banding.rows_per_band
    )
    template_shingles = _hash_shingles(
        templates_df.select("key", "template.*").withColumnRenamed("width", "own"),
        bands_by_width,
    )
    piece_bands = _compute_bands(
        _windows(template_shingles.filter("width = own"), banding.piece, 1), multipliers
    )
    n_bands = F.create_map(
        *(F.lit(n) for item in bands_by_width.items() for n in item)
    )[F.col("width")]
    doc_shingles = _hash_shingles(texts, bands_by_width).withColumn("n_bands", n_bands)
    window_bands = _compute_bands(
        _windows(doc_shingles, banding.window, banding.stride), multipliers
    )

    candidates = materialize(
        _find_candidate_regions(window_bands, piece_bands, catalog, banding.window)
    )
    matches = candidates.select(
        "key", _verify_match(catalog, min_containment).alias("match")
    )
    matches_by_text = matches.groupBy("key").agg(
        _select_best_matches(F.collect_set("match")).alias("entries")
    )
    temp_col = rows.unique_column_name(docs, f"{output_col}_found")
    docs = rows.join_by_content_hash(docs, text_col, matches_by_text, temp_col)
    return docs.withColumn(output_col, F.coalesce(temp_col, F.array())).drop(temp_col)


def _prepare_templates(
    templates: Sequence[LicenseTemplate], shingle_words: int, banding: BandingConfig
) -> list[dict]:
    tokenized = [
        re.findall(WORD_PATTERN, template.text.lower()) for template in templates
    ]
    if not tokenized or not all(tokenized) or shingle_words < 1:
        raise ValueError(
            "There must be templates, and each template and shingle needs a word"
        )
    specs = []
    for template, words in zip(templates, tokenized, strict=True):
        is_short = len(words) - shingle_words + 1 < banding.piece
        width = min(SHORT_SHINGLE_WORDS, len(words)) if is_short else shingle_words
        specs.append(
            {
                "license": template.license,
                "words": words,
                "essential": " ".join(
                    ["", *re.findall(WORD_PATTERN, template.essential.lower()), ""]
                ),
                "width": width,
                "verified_width": len(words) if is_short else width,
                "n_bands": banding.n_bands(len(words) - width + 1),
                "slack": len(words) // WORDS_PER_INSERTION,
            }
        )
    if sum(spec["n_bands"] * len(spec["words"]) for spec in specs) > MAX_TEMPLATE_BANDS:
        raise ValueError(
            "These templates are too long to broadcast; scan for fewer at a time"
        )
    return specs


def _map_shingles(words: Column, width: Column | int, func) -> Column:
    """Return an array of `func(position)` for the start position of each shingle."""
    placeholders = F.array_repeat(F.lit(0), F.size(words) - width + 1)
    return F.transform(placeholders, lambda _, position: func(position))


def _hash_shingles(texts: DataFrame, widths: Iterable[int]) -> DataFrame:
    """Explode to one row per `width`, with the 32-bit shingle hashes of `words` in `shingles`."""
    words = F.col("words")

    def hash_for_width(width: int) -> Column:
        offsets = range(width)
        hashes = _map_shingles(
            words, width, lambda n: F.hash(*(words[n + k] for k in offsets))
        )
        return F.struct(F.lit(width).alias("width"), hashes.alias("shingles"))

    return texts.select("*", F.inline(F.array(*map(hash_for_width, widths))))


def _windows(shingled: DataFrame, window_size: int, stride: int) -> DataFrame:
    """Return one row per sliding window with `key`, `words`, `n_bands`, `start` and its shingle hashes."""
    shingles = F.col("shingles")
    n_shingles = F.size("shingles")
    n_windows = F.greatest(
        F.ceil((n_shingles - window_size) / stride), F.lit(0)
    ) + F.sign(n_shingles)
    repeated_keys = F.array_repeat("key", n_windows.cast("int"))
    indexed_keys = F.posexplode(repeated_keys).alias("number", "key")
    windows = shingled.select("shingles", "words", "n_bands", indexed_keys)
    start = F.col("number") * stride
    members = (shingles[F.least(start + k, n_shingles - 1)] for k in range(window_size))
    # Use a generator (inline) so the members are evaluated once per window, not once per band.
    member_struct = F.struct(
        *(member.alias(f"member_{k}") for k, member in enumerate(members))
    )
    return windows.select(
        "key",
        "words",
        "n_bands",
        start.alias("start"),
        F.inline(F.array(member_struct)),
    )


def _minhash_multipliers(n_bands: int, rows_per_band: int) -> Column:
    """Return a multiplier for each row of each band. Each is odd, so it permutes 32-bit hashes."""
    rng = random.Random(0)

    def make_multiplier(row: int) -> Column:
        return F.lit(rng.getrandbits(31) | 1).cast("long").alias(f"factor_{row}")

    return F.array(
        *(F.struct(*map(make_multiplier, range(rows_per_band))) for _ in range(n_bands))
    )


def _compute_bands(windows: DataFrame, multipliers: Column) -> DataFrame:
    """Return one row per window and `band`. Exploding to rows lets the MinHash minima use codegen."""
    banded = windows.select("*", F.inline(F.slice(multipliers, 1, F.col("n_bands"))))
    members = [F.col(name) for name in banded.columns if name.startswith("member_")]
    band = F.shiftleft("factor_0", 32)
    for multiplier in (
        F.col(name) for name in banded.columns if name.startswith("factor_")
    ):
        permuted = [(multiplier * member).bitwiseAND(0xFFFFFFFF) for member in members]
        band = band.bitwiseXOR(F.least(*permuted) if len(permuted) > 1 else permuted[0])
    return banded.select("key", "words", "start", band.alias("band"))


def _find_candidate_regions(
    window_bands: DataFrame, piece_bands: DataFrame, catalog: Column, window_size: int
) -> DataFrame:
    """Return each candidate `template` with the region of `words` it may span, starting at `first`.

    Offsets are snapped to a grid so the many collisions from one notice deduplicate to a few
    regions. Only those regions are shuffled.
    """
    template = catalog[F.col("key")]
    grid = F.col("grid")
    piece_bands = piece_bands.withColumn(
        "grid", template["slack"] + window_size
    ).select(
        "band",
        F.col("key").alias("template"),
        "grid",
        (F.col("start") - F.col("start") % grid + grid + template["slack"]).alias(
            "back"
        ),
        (F.size("words") + 3 * grid + template["slack"] + window_size).alias("length"),
    )
    earliest_start = F.greatest(F.col("start") - F.col("back") - window_size, F.lit(0))
    collisions = window_bands.join(F.broadcast(piece_bands.distinct()), "band")
    collisions = collisions.withColumn("first", earliest_start - earliest_start % grid)
    region = F.slice("words", F.col("first") + 1, F.col("length")).alias("words")
    return collisions.select("key", "template", "first", region).distinct()


def _verify_match(catalog: Column, min_containment: float) -> Column:
    """Return a `MATCH_SCHEMA` struct if `template` matches `words`, otherwise null.

    The end offset is negated so that a match sorts before any matches nested inside it.
    """
    template = catalog[F.col("template")]
    words = F.col("words")
    width = template["verified_width"]

    def build_shingles(tokens: Column) -> Column:
        return _map_shingles(
            tokens,
            width,
            lambda n: F.concat_ws(" ", rows.slice_array(tokens, n, width)),
        )

    def score_match(region_shingles: Column, template_shingles: Column) -> Column:
        shared = F.array_intersect(region_shingles, template_shingles)
        containment = F.size(shared) / F.size(template_shingles)
        endpoints = (F.try_element_at(shared, F.lit(position)) for position in (1, -1))
        first, last = (
            F.array_position(region_shingles, shingle) for shingle in endpoints
        )
        span = F.col("first") + first, -(F.col("first") + last + width)
        return F.when(
            containment >= min_containment,
            F.struct(*span, -containment, template["license"]),
        )

    shingle_arrays = F.array(
        build_shingles(words), F.array_distinct(build_shingles(template["words"]))
    )
    has_essential = F.concat_ws(" ", F.lit(""), words, F.lit("")).contains(
        template["essential"]
    )
    return F.when(
        has_essential,
        rows.bind_once(shingle_arrays, lambda pair: score_match(pair[0], pair[1])),
    ).cast(MATCH_SCHEMA)


def _select_best_matches(matches: Column) -> Column:
    """Return the best match per license, excluding matches nested inside another license's match."""

    def merge_match(acc: Column, match: Column) -> Column:
        enclosing, entries = acc["cover"], acc["listed"]
        is_nested = F.coalesce(
            match["minus_end"] >= enclosing["minus_end"], F.lit(False)
        )
        is_eligible = ~is_nested | (match["license"] == enclosing["license"])
        should_report = is_eligible & (match["license"] != NO_LICENSE)
        entry = F.array(F.struct(match["license"], -match["minus_share"])).cast(
            LICENSES_SCHEMA
        )
        return F.struct(
            F.when(is_nested, enclosing).otherwise(match).alias("cover"),
            F.when(should_report, F.array_union(entries, entry))
            .otherwise(entries)
            .alias("listed"),
        )

    def keep_last_per_license(entries: Column) -> Column:
        def is_last(entry: Column, position: Column) -> Column:
            return ~entry["license"].eqNullSafe(F.get(entries, position + 1)["license"])

        return F.filter(entries, is_last)

    initial_state = F.struct(
        F.lit(None).cast(MATCH_SCHEMA).alias("cover"),
        F.array().cast(LICENSES_SCHEMA).alias("listed"),
    )
    entries = F.aggregate(F.sort_array(matches), initial_state, merge_match)["listed"]
    return rows.bind_once(F.sort_array(entries), keep_last_per_license)
