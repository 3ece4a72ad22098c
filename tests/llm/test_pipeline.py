"""The toxic text and the access key in this file are synthetic test data."""

import pytest

import corpus_pipeline
from shelfcast.llm.tables import SCHEMAS, read_table
from shelfcast.sources.storage import materialize
from tests.llm.support import make_text, add_conflicting_columns
from tests.support import assert_rows, collect_column

ITEM = make_text(30, 5000)
KEY = "AKIA" + "MADEUP00" * 2
TOXIC_DOCS = {
    n: f"{make_text(40, n)} idiot {make_text(20, -n)} you moron"
    for n in range(100, 130)
}
CLEAN_DOCS = {n: make_text(60, n) for n in range(90)} | {
    90: None,
    91: make_text(150_000, 91),
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: CLEAN_DOCS[91] + " more", 202: ""}
CONTAMINATED_DOCS = {300: f"{make_text(50, 300)} {ITEM}"}
DOCS_WITH_SECRETS = {400: f"{make_text(50, 400)} {KEY}"}
ALL_DOCS = (
    TOXIC_DOCS | CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | DOCS_WITH_SECRETS
)


@pytest.fixture
def data_dir(corpus):
    return corpus(
        documents=[
            (n, text, None, [None, "a", "b"][n % 3], None)
            for n, text in ALL_DOCS.items()
        ],
        labels=[
            (n, None, int(n in TOXIC_DOCS)) for n in [*range(70), *range(100, 122)]
        ],
        benchmark=[(1, ITEM)],
    )


def test_each_stage_removes_only_its_target_documents(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    docs = docs.union(docs.filter("doc_id = 2"))
    docs = add_conflicting_columns(
        docs, "score", "id", "key", "secrets", "contamination", "size"
    )
    dtypes, remaining_ids = docs.dtypes, set(ALL_DOCS)
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), removed in zip(
        filter_stages, [TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS, {}], strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids = remaining_ids - set(removed)
        assert (
            docs.dtypes == dtypes
            and set(collect_column(docs, "doc_id")) == remaining_ids
        )

    redacted = DOCS_WITH_SECRETS[400].replace(KEY, "[REDACTED]")
    expected = [(n, text, None) for n, text in CLEAN_DOCS.items()] + [
        (400, redacted, len(redacted))
    ]
    assert_rows(docs.select("doc_id", "text", "n_chars"), expected)
    blocks = mix_stage(spark, docs, data_dir).collect()
    n_words = sum(len((text or "").split()) for _, text, _ in expected)
    assert abs(sum(block.n_tokens for block in blocks) - n_words) <= 1
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= remaining_ids


def test_pipeline_handles_empty_input(spark, corpus):
    assert_rows(
        corpus_pipeline.run_pipeline(spark, corpus(**dict.fromkeys(SCHEMAS, []))), []
    )
