"""Secret detection and redaction, using proximity to link the parts of a credential.

Some patterns are secrets on their own. Others, such as a username, a short password or a host,
are too common to report unless a complementary match appears nearby in the same paragraph. All
candidates are exploded into rows, and an interval join keeps the weak ones that have such a match.
Only built-in Spark SQL functions are used, and detection does not shuffle the texts themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import named
from shelfcast.llm import rows
from shelfcast.sources.storage import materialize


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule that reports the span of capture `group`, which must end where the match ends.

    `cues` are optional prefilter keywords: every lowercased match must contain one, and texts with
    none are skipped. Cues must not contain the letter i, whose lowercasing is locale-dependent.
    """

    kind: str
    pattern: str
    group: int = 0
    cues: tuple[str, ...] = ()


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

# Java regex matches enumerated characters with one table lookup, but tests ranges sequentially.
HEX_DIGITS = f"{digits}abcdef"
BASE64_DIGITS = f"{ascii_letters}{digits}+/"

# Assigned values shorter than this are downgraded to weak secrets.
MIN_ASSIGNED_LENGTH = 12
MIN_WEAK_LENGTH = 4

BASE_RULES = (
    DetectionRule(
        "assign",
        rf"(?i)(?=[psta])(password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        ("passw", "secret", "token", "key"),
    ),
    DetectionRule("access", r"AKIA[A-Z0-9]{14,}"),
    DetectionRule("hex", f"[{HEX_DIGITS}]{{16,}}"),
)
WEAK_SECRET_RULES = (
    DetectionRule(
        "weak_secret",
        rf"(?i)(?=[ps])(?<![a-z])(?:pwd|pass|passphrase|secret_?(?:access_?)?key){ASSIGNMENT_PATTERN}"
        rf"""([^\s"',;]{{{MIN_WEAK_LENGTH},}})""",
        1,
        ("pwd", "pass", "secret"),
    ),
    DetectionRule("weak_secret", r"://[^\s:/@]*+:([^\s/@]++)(?=@)", 1, ("://",)),
    DetectionRule(
        "weak_secret",
        f"(?<![{BASE64_DIGITS}])[{BASE64_DIGITS}]{{40}}(?![{BASE64_DIGITS}=])",
    ),
)
CONTEXT_RULES = (
    DetectionRule(
        "identifier",
        r"(?i)(?<![a-z])(?:user(?:[_\x20]?(?:name|id))?|uid|login|account|(?:client|app|key)_?id)"
        rf"{ASSIGNMENT_PATTERN}([\w.@-]*\w)",
        1,
    ),
    DetectionRule("identifier", r"://([^\s:/@]++)(?=:[^\s/@]++@)", 1, ("://",)),
    DetectionRule("endpoint", r"://(?:[^\s/@]*+@)?([\w.-]*\w(?::\d+)?)", 1, ("://",)),
    DetectionRule(
        "endpoint",
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}(?![a-z]++://)"
        r"([\w.-]*\w(?::\d+)?)",
        1,
        ("host", "server", "endpo"),
    ),
    DetectionRule("paragraph_break", r"\n[\x20\t\r]*+\n"),
)
SECRET_RULES = BASE_RULES + WEAK_SECRET_RULES
RULES = SECRET_RULES + CONTEXT_RULES

BASE_KINDS = [rule.kind for rule in BASE_RULES]

# Maps each weak kind to the kinds that confirm it. Bare hex next to a host is usually a checksum.
COMPLEMENTARY_KINDS = {
    "weak_secret": ["access", "identifier", "endpoint"],
    "identifier": ["assign", "hex", "weak_secret"],
    "endpoint": ["assign", "access", "weak_secret"],
}
KINDS = [*BASE_KINDS, *COMPLEMENTARY_KINDS]

# Spark scans a string from the start to find a character offset, so texts are chunked first.
CHUNK_LENGTH = 256


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    reach: int = 200,
    name: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add an array column `name` of spans (`kind`, `start`, `end`) to every row, even duplicates.

    Spans are end-exclusive code point offsets, sorted by start and then in `KINDS` order. The span
    of an assignment covers its value; with `whole_matches` it starts at the keyword instead. Base
    kinds are always reported. A weak kind is reported only if a value of one of its
    `COMPLEMENTARY_KINDS` is in the same paragraph, at most `reach` characters away.

    Null and empty texts have no spans, and empty input gives empty output. An existing `name`
    column is replaced, and all others are preserved. Each text is searched in one piece, using
    about ten times its size in memory.
    """
    spans_col = rows.unique_column_name(docs, f"{name}_found")
    spans_by_text = _find_spans_by_text(docs, text_col, reach, whole_matches)
    docs = rows.join_by_content_hash(docs, text_col, spans_by_text, spans_col)
    return docs.withColumn(name, F.coalesce(spans_col, F.array())).drop(spans_col)


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    reach: int = 200,
    marker: str = "[REDACTED]",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each run of overlapping or adjacent `find_secrets` spans with a single `marker`.

    All rows are returned, and texts without secrets, including nulls, are unchanged. If given,
    `length_col` is updated with the new character count of each redacted text. Texts without a
    candidate match are never shuffled.
    """
    spans_col = rows.unique_column_name(docs, "secrets")
    spans = F.col(spans_col)
    text = rows.clean_text(text_col)
    redacted = F.array_join(_split_around_spans(text, spans), marker)

    def replace_if_matched(new_value: Column, col_name: str) -> Column:
        return F.when(F.size(spans) > 0, new_value).otherwise(named(col_name))

    def has_candidate(lower_text: Column) -> Column:
        return reduce(
            or_, (_has_match(rule, text, lower_text) for rule in SECRET_RULES)
        )

    spans_by_text = _find_spans_by_text(docs, text_col, reach)
    may_match = rows.bind_once(F.lower(text), has_candidate)
    result = rows.join_by_content_hash(
        docs, text_col, spans_by_text, spans_col, may_match
    )
    result = result.withColumn(text_col, replace_if_matched(redacted, text_col))
    if length_col:
        result = result.withColumn(
            length_col, replace_if_matched(F.length(named(text_col)), length_col)
        )
    return result.drop(spans_col)


def _find_spans_by_text(
    docs: DataFrame, text_col: str, reach: int, whole_matches: bool = False
) -> DataFrame:
    """Return the content hash (`key`) and sorted spans (`entries`) of each text with secrets."""
    if reach < 1:
        raise ValueError("The reach must be at least one character")
    candidates = materialize(
        _find_candidates(docs.select(rows.clean_text(text_col).alias("text")))
    )
    base_spans = candidates.filter(F.col("kind").isin(BASE_KINDS))
    weak_spans = candidates.join(base_spans, ["key", "start", "end"], "left_anti")
    if whole_matches:
        base_spans = base_spans.withColumn("start", F.col("match_start"))
    spans = base_spans.unionByName(
        _confirm_weak_candidates(weak_spans, candidates, reach)
    )

    kind_order = F.array_position(F.lit(KINDS), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", kind_order, "end", "kind"))
    )
    entries = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[key].alias(key) for key in ("kind", "start", "end"))
        ),
    )
    return spans.groupBy("key").agg(entries.alias("entries"))


def _has_match(rule: DetectionRule, text: Column, lower_text: Column) -> Column:
    passes_prefilter = reduce(
        or_, map(lower_text.contains, rule.cues), F.lit(not rule.cues)
    )
    return passes_prefilter & text.rlike(rule.pattern)


def _extract_matches(text: Column, lower_text: Column, rule_index: int) -> Column:
    """Return each match's end offset relative to the previous match, its length and span length."""
    rule = RULES[rule_index]
    pattern = F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        *(
            F.regexp_extract_all(text, pattern, n).alias(f"group_{n}")
            for n in {0, rule.group}
        ),
    )

    def to_match_struct(segment: Column, ordinal: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            ordinal.alias("ordinal"),
            (F.length(segment["gap"]) + F.length(segment["group_0"])).alias("advance"),
            F.length(segment["group_0"]).alias("match_length"),
            F.length(segment[f"group_{rule.group}"]).alias("length"),
        )

    return F.when(
        _has_match(rule, text, lower_text), F.transform(segments, to_match_struct)
    ).otherwise(F.array())


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return each candidate's `kind`, `start`, `end` and `paragraph`, per distinct text `key`.

    `match_start` is the start offset of the full regex match that contains the candidate.
    """
    text = F.col("text")

    def extract_all_matches(lower_text: Column) -> Column:
        rule_matches = [
            _extract_matches(text, lower_text, i) for i in range(len(RULES))
        ]
        secrets = rule_matches[: -len(CONTEXT_RULES)]
        context = rule_matches[-len(CONTEXT_RULES) :]
        # Every complementary pair includes a secret or a key, so skip context rules if none match.
        return rows.bind_once(
            F.concat(*secrets),
            lambda hits: F.when(F.size(hits) > 0, F.concat(hits, *context)),
        )

    matches = texts.select(rows.content_hash(text).alias("key"), "text")
    matches = (
        matches.select(
            "key", F.inline(rows.bind_once(F.lower(text), extract_all_matches))
        )
        .dropna()
        .distinct()
    )

    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "rule").orderBy("ordinal"))
        .cast("int")
    )
    kind = F.lit([rule.kind for rule in RULES])[F.col("rule")]
    length = F.col("length")
    kind = (
        F.when((kind != "assign") | (length >= MIN_ASSIGNED_LENGTH), kind)
        .when(length >= MIN_WEAK_LENGTH, "weak_secret")
        .alias("kind")
    )
    start_cols = (end - length).alias("start"), (end - F.col("match_length")).alias(
        "match_start"
    )
    spans = matches.select("key", kind, *start_cols, end.alias("end")).dropna()
    is_break = F.col("kind") == "paragraph_break"
    paragraph = F.count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    return spans.withColumn("paragraph", paragraph).filter(~is_break)


def _confirm_weak_candidates(
    weak_spans: DataFrame, all_spans: DataFrame, reach: int
) -> DataFrame:
    """Keep weak candidates near a complementary match, using an interval join binned by `reach`."""

    def explode_bins(margin: int) -> Column:
        low = F.col("start") - margin
        high = F.col("end") + margin
        return F.explode(F.sequence(F.floor(low / reach), F.floor(high / reach)))

    candidates = weak_spans.withColumn("bin", explode_bins(0))
    partners = all_spans.withColumn("bin", explode_bins(reach))
    partners = partners.toDF(*(f"partner_{column}" for column in partners.columns))
    same_bin = [
        F.col(key) == F.col(f"partner_{key}") for key in ("key", "paragraph", "bin")
    ]
    gap = F.greatest(
        F.col("start") - F.col("partner_end"), F.col("partner_start") - F.col("end")
    )
    kind_conditions = (
        (F.col("kind") == kind) & F.col("partner_kind").isin(partner_kinds)
        for kind, partner_kinds in COMPLEMENTARY_KINDS.items()
    )
    join_condition = [*same_bin, gap.between(0, reach), reduce(or_, kind_conditions)]
    return candidates.join(partners, join_condition, "left_semi").drop("bin")


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the text segments before, between and after the merged spans."""
    # With starts and ends sorted independently, a gap occurs wherever the next start exceeds an end.
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), -1)
    gap_ends = F.array_append(F.sort_array(spans["start"]), F.length(text) + 1)

    def extract_segments(chunks: Column) -> Column:
        def extract_segment(low: Column, high: Column) -> Column:
            start = F.greatest(low, F.lit(0))
            first_chunk = F.floor(start / CHUNK_LENGTH)
            last_chunk = F.floor(high / CHUNK_LENGTH)
            chunk_text = F.array_join(
                rows.slice_array(chunks, first_chunk, last_chunk - first_chunk + 1), ""
            )
            return F.when(
                high > low,
                F.substring(chunk_text, start % CHUNK_LENGTH + 1, high - start),
            )

        return F.array_compact(F.zip_with(gap_starts, gap_ends, extract_segment))

    return rows.bind_once(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK_LENGTH}}}"), 0),
        extract_segments,
    )
