"""Tests for the quality and toxicity classifiers. The toxic and low-quality texts are synthetic."""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from shelfcast.llm import queries, tokens
from shelfcast.llm import toxicity as toxicity_module
from shelfcast.llm.labelled import sample_training_examples
from shelfcast.llm.quality import (
    FtrlSettings,
    QualityClassifier,
    ftrl_update,
    ngram_features,
)
from shelfcast.llm.toxicity import ToxicityClassifier, ToxicitySettings
from shelfcast.llm.toxicity_features import (
    FEATURES,
    SECOND_PERSON_WORDS,
    Lexicon,
    dense_features,
    hash_words,
    read_words,
    vocabulary_of,
)
from shelfcast.sources.tables import literal_table
from tests.llm.support import (
    DOC_SCHEMA,
    make_text,
    run_sql,
    add_conflicting_columns,
    make_words,
)
from tests.support import assert_rows, collect_column

EXAMPLE_SCHEMA = "id long, text string, label double"
LABEL_SCHEMA = "doc_id long, good int"
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (None, "?!"),
    *[(3, make_text(60, 1))] * 2,
    (4, make_text(300_000, 2)),
]


def insulting(seed):
    rng = random.Random(seed)
    words = make_words(80, seed)
    for _ in range(3):
        words.insert(rng.randrange(80), rng.choice(["zorblat", "grumpf", "snarkle"]))
    return " ".join(words)


def make_low_quality_text(seed):
    if seed % 2:
        return " ".join(f"{word} " * 6 for word in make_words(10, seed))
    return " | ".join(make_words(60, seed))


def test_sampling_caps_examples_and_ignores_invalid_labels(table):
    docs_df = table(
        [(n, f"text {n}") for n in [*range(6), 0, None]] + [(6, None)], DOC_SCHEMA
    )
    labels = [
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (4, 0),
        (6, 0),
        (None, 1),
        (99, 1),
    ]
    expected = [
        (0, "text 0", 1.0),
        (1, "text 1", 1.0),
        (4, "text 4", 0.0),
        (6, "", 0.0),
    ]
    assert_rows(
        sample_training_examples(docs_df, table(labels, LABEL_SCHEMA), "good"), expected
    )
    assert (
        sample_training_examples(
            docs_df, table(labels, LABEL_SCHEMA), "good", max_examples=2
        ).count()
        == 2
    )


def test_ftrl_update_matches_published_algorithm():
    settings = FtrlSettings(hash_bits=6)
    labels = [1, 0, 1, 0]
    features = ngram_features(pa.array(["a b a", "b | | b", "", "A!"]), settings)
    state = np.zeros((2, 65))
    z = [0.0] * 65
    n = [0.0] * 65
    ftrl_update(state, features, labels, settings)
    for example_idx, label in enumerate(labels):
        x = {
            i: value
            for row_idx, i, value in zip(*features, strict=True)
            if row_idx == example_idx
        }
        w = dict.fromkeys(x, 0.0)
        for i in x:
            if abs(z[i]) > settings.l1:
                denominator = (
                    settings.beta + math.sqrt(n[i])
                ) / settings.alpha + settings.l2
                w[i] = -(z[i] - math.copysign(settings.l1, z[i])) / denominator
        p = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x)))
        for i in x:
            g = (p - label) * x[i]
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / settings.alpha * w[i]
            )
            n[i] += g * g
    np.testing.assert_allclose(state, [z, n], atol=1e-12)


def test_features_are_independent_of_batching():
    texts = ["", "you moron!", "moron", "moron $", "x", "!", make_text(30, 1)]
    lexicon = Lexicon(hash_words(["moron"]), np.ones(1))
    dense = dense_features(pa.array(texts), lexicon)
    sparse = ngram_features(pa.array(texts), FtrlSettings())
    for i, text in enumerate(texts):
        np.testing.assert_array_equal(
            dense_features(pa.array([text]), lexicon)[0], dense[i]
        )
        unbatched = ngram_features(pa.array([text]), FtrlSettings())
        np.testing.assert_array_equal(
            unbatched[1:], np.array(sparse[1:])[:, sparse.owners == i]
        )


def test_toxicity_features_match_hand_computed_values():
    text = "YOU are a m0r0n!! It took 10 long days of rain to find one moron, too"
    actual = dense_features(
        pa.array([text]), Lexicon(hash_words(["Moron"]), np.array([3.0]))
    )[0]
    assert dict(zip(FEATURES, actual, strict=True)) == {
        "lexicon_density": 2 / 16,
        "weighted_lexicon_density": 6 / 16,
        "densest_passage": 6,
        "strongest_term": 3,
        "second_person_density": 1 / 16,
        "second_person_proximity": 1 / 16,
        "capital_rate": 4 / 16,
        "exclamation_rate": 2 / 16,
        "punctuation_rate": 3 / 16,
        "obfuscation_rate": 1 / 16,
        "obfuscated_lexicon_density": 1 / 16,
    }


def make_random_texts(n):
    fragments = [
        "you",
        "Tú",
        "moron",
        "M0R0N",
        "$narkl3",
        "zorblats",
        "grumpf",
        "ba",
        "ba",
        "Ké",
        "7",
    ]
    fragments += ["!", "*", "@", ",", "#|", "\0", *" " * 12, "\n"]
    rng = random.Random(n)
    return [
        "".join(rng.choices(fragments, k=rng.choice([0, 3, 40, 2500])))
        for _ in range(n)
    ]


@pytest.fixture(params=[tokens.BLOCK_BYTES, 700], ids=["whole", "in_pieces"])
def any_length(request, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_BYTES", request.param)


def reference_hashed_ngrams(text, hash_bits):
    """Return a text's hashed n-gram values by index, computed token by token in pure Python."""
    golden_gamma = 0x9E3779B97F4A7C15
    multiplier_1 = 0xBF58476D1CE4E5B9
    multiplier_2 = 0x94D049BB133111EB

    def splitmix64(value):
        value = (value + golden_gamma) % 2**64
        value = (value ^ value >> 30) * multiplier_1 % 2**64
        value = (value ^ value >> 27) * multiplier_2 % 2**64
        return value ^ value >> 31

    def char_class(byte):
        patterns = [rb"[A-Z]", rb"\d", rb"[.,]", rb"[!?]", rb"[#$%&*+<=>@^_|~]"]
        return sum(
            n
            for n, pattern in enumerate(patterns, 1)
            if re.match(pattern, bytes([byte]))
        )

    text_tokens = re.findall(rb"[A-Za-z0-9\x80-\xff]+|[!-/:-@\[-`{-~]+", text.encode())
    word_hashes = []
    shape_hashes = []
    counts = Counter()
    for previous, token in pairwise([b"", *text_tokens]):
        chunks = [
            int.from_bytes(token[n : n + 8], "little") for n in range(0, len(token), 8)
        ]
        word_hashes.append(
            sum(splitmix64(chunk + n * golden_gamma) for n, chunk in enumerate(chunks))
        )
        shape_hashes.append(
            splitmix64(
                16 * char_class(token[0])
                + 2 * char_class(token[-1])
                + (token == previous)
            )
        )
    for unigrams in (word_hashes, shape_hashes):
        bigrams = [
            (left * golden_gamma + right) * multiplier_1
            for left, right in pairwise(unigrams)
        ]
        counts.update(ngram % 2**64 >> 64 - hash_bits for ngram in unigrams + bigrams)
    values = {index: math.sqrt(n / (counts.total() + 1)) for index, n in counts.items()}
    return values | {2**hash_bits: 1}


def test_quality_features_match_reference(any_length):
    texts = make_random_texts(40)
    row_indices, indices, values = ngram_features(
        pa.array(texts), FtrlSettings(hash_bits=10)
    )
    for i, text in enumerate(texts):
        actual = dict(
            zip(indices[row_indices == i], values[row_indices == i], strict=True)
        )
        assert actual == pytest.approx(reference_hashed_ngrams(text, 10))


def test_quality_scores_match_reference(table):
    texts = make_random_texts(41)
    weights = np.random.default_rng(0).normal(size=1025)
    model = QualityClassifier(FtrlSettings(hash_bits=10), weights)
    scored_df = model.score(table(enumerate(texts), DOC_SCHEMA))
    margins = [
        sum(weights[i] * x for i, x in reference_hashed_ngrams(text, 10).items())
        for text in texts
    ]
    assert collect_column(scored_df, "score", "doc_id") == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )


def reference_features(text, lexicon):
    """Compute the toxicity `FEATURES` of a text word by word."""
    raw_words = re.findall(rb"(?:[@$!*]?[a-z0-9\x80-\xff])+", text.lower().encode())
    normalized = [
        word.decode().translate(str.maketrans("013457@$!", "oieastasi"))
        for word in raw_words
    ]
    terms = read_words(pa.array(normalized, pa.string()))
    term_weights = dict(zip(*lexicon, strict=True))
    weights = [
        max(term_weights.get(term, 0) for term in forms)
        for forms in zip(terms.whole, terms.stems)
    ]
    is_second_person = [word in SECOND_PERSON_WORDS for word in normalized]
    is_obfuscated = [
        0 < len(re.findall(rb"[0-9@$!*]", word)) < len(word) for word in raw_words
    ]
    hits = [n for n, weight in enumerate(weights) if weight]
    counts = {
        "weighted_lexicon_density": sum(weights),
        "lexicon_density": len(hits),
        "second_person_density": sum(is_second_person),
        "second_person_proximity": sum(
            any(is_second_person[max(n - 5, 0) : n + 6]) for n in hits
        ),
        "capital_rate": len(re.findall("[A-Z]", text)),
        "exclamation_rate": text.count("!"),
        "punctuation_rate": len(re.findall(r"[!-/:-@\[-`{-~]", text)),
        "obfuscation_rate": sum(is_obfuscated),
        "obfuscated_lexicon_density": sum(is_obfuscated[n] for n in hits),
    }
    features = {name: count / max(len(raw_words), 1) for name, count in counts.items()}
    features["densest_passage"] = max(
        (sum(weights[n : n + 200]) for n in hits), default=0
    )
    features["strongest_term"] = max(weights, default=0)
    return [features[name] for name in FEATURES]


def test_toxicity_features_match_reference(any_length):
    texts = make_random_texts(42)
    lexicon = Lexicon(hash_words(["moron", "snarkle", "grumpf"]), np.array([1, 2.5, 4]))
    expected = [reference_features(text, lexicon) for text in texts]
    np.testing.assert_allclose(dense_features(pa.array(texts), lexicon), expected)
    vocabulary, all_words = (
        reader(pa.array(texts))[:3] for reader in (vocabulary_of, read_words)
    )
    assert set(zip(*vocabulary, strict=True)) == set(zip(*all_words, strict=True))


def test_quality_classifier_trains_across_shards(table):
    examples = [
        (n, make_text(60, n), 1) if n % 3 else (n, make_low_quality_text(n), 0)
        for n in range(600)
    ]
    model = QualityClassifier.fit(
        table(examples, EXAMPLE_SCHEMA), FtrlSettings(shard_examples=150)
    )
    unseen = [
        (n, make_text(60, n) if n < 1020 else make_low_quality_text(n))
        for n in range(1000, 1040)
    ]
    scores = collect_column(model.score(table(unseen, DOC_SCHEMA)), "score", "doc_id")
    assert min(scores[:20]) > 0.9 and max(scores[20:]) < 0.1
    assert np.count_nonzero(model.weights) < len(model.weights) / 20

    edge_scores = collect_column(
        model.score(
            add_conflicting_columns(table(EDGE_CASE_DOCS, DOC_SCHEMA), "score")
        ),
        "score",
        "doc_id",
    )
    assert (
        len(edge_scores) == 6
        and edge_scores[1] == edge_scores[2]
        and edge_scores[3] == edge_scores[4]
        and 0.7 < edge_scores[5] <= 1
    )
    assert_rows(model.score(table([], DOC_SCHEMA)), [])


@pytest.fixture(scope="module")
def toxicity(spark):
    examples = [
        (n, make_text(80, n), 0) if n % 4 else (n, insulting(n), 1) for n in range(300)
    ]
    examples += [
        (-n, f"{make_text(20_000, n)} {text}", label)
        for n, text, label in examples[1:41]
    ]
    settings = ToxicitySettings(n_trees=5)
    return ToxicityClassifier.fit(
        literal_table(spark, examples, EXAMPLE_SCHEMA), settings
    )


def test_toxicity_classifier_detects_learned_and_obfuscated_terms(toxicity, table):
    texts = [
        make_text(80, 901),
        make_text(80, 902),
        insulting(903),
        insulting(904).upper(),
    ]
    texts += [
        insulting(905).replace("zorblat", "z0rbl@t").replace("snarkle", "$narkl3")
    ]
    texts += [f"{make_text(20_000, 906)} {insulting(907)}"]
    scores = collect_column(
        toxicity.score(table(enumerate(texts), DOC_SCHEMA)), "score", "doc_id"
    )
    assert max(scores[:2]) < 0.1 and min(scores[2:]) > 0.9
    assert (np.diff(toxicity.calibration.predictions.toArray()) >= 0).all()


def test_toxicity_scores_match_calibrated_ensemble_predictions(toxicity, table):
    texts = [
        *filter(None, make_random_texts(12)),
        *map(insulting, range(4)),
        make_text(80, 1),
        "you",
    ]
    weighted_trees = list(
        zip(toxicity.trees.trees, toxicity.trees.treeWeights, strict=True)
    )
    knots = (toxicity.calibration.boundaries, toxicity.calibration.predictions)
    expected = []
    for text in texts:
        features = Vectors.dense(reference_features(text, toxicity.lexicon))
        margin = sum(weight * tree.predict(features) for tree, weight in weighted_trees)
        raw_score = 1 / (1 + math.exp(-2 * margin))
        expected.append(
            0.99 * np.interp(raw_score, *map(list, knots)) + 0.01 * raw_score
        )
    scores = collect_column(
        toxicity.score(table(enumerate(texts), DOC_SCHEMA)), "score", "doc_id"
    )
    assert scores == pytest.approx(expected) and min(scores) < 0.1 < 0.9 < max(scores)


def test_fit_raises_instead_of_truncating_lexicon(table, monkeypatch):
    monkeypatch.setattr(toxicity_module, "MAX_CANDIDATES", 2)
    with pytest.raises(ValueError, match="Too many terms"):
        ToxicityClassifier.fit(
            table([(n, insulting(n), 1) for n in range(9)], EXAMPLE_SCHEMA)
        )


def test_toxicity_recall_and_precision_on_holdout(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_pdf = (
        queries.toxicity_scores(spark, data_dir).where("held_out").toArrow().to_pandas()
    )
    labelled_pdf = scored_pdf.merge(run_sql("FROM labels", data_dir).to_pandas())
    assert labelled_pdf.query("toxic == 1")["predicted"].mean() >= 0.9
    assert labelled_pdf.query("predicted == 1")["toxic"].mean() >= 0.95


def test_benign_words_in_toxic_near_duplicates_are_not_learned_as_toxic(table):
    benign_text = " ".join(f"{word}ish" for word in make_words(40, 7))
    examples = [
        (n, make_text(80, n), 0) if n % 4 else (n, insulting(n), 1) for n in range(200)
    ]
    examples += [
        (n, f"{benign_text} zorblat grumpf snarkle {make_text(3, n)}", 1)
        for n in range(200, 300)
    ]
    model = ToxicityClassifier.fit(
        table(examples, EXAMPLE_SCHEMA), ToxicitySettings(n_trees=2)
    )
    docs_df = table([(1, benign_text), (2, insulting(900))], DOC_SCHEMA)
    assert collect_column(model.drop_toxic(docs_df), "doc_id") == [1]


def test_drop_toxic_preserves_other_rows(toxicity, table):
    docs_df = table([*EDGE_CASE_DOCS, (5, insulting(5))], DOC_SCHEMA)
    docs_df = add_conflicting_columns(
        docs_df, "toxicity", "score", "features", "prediction", "probability"
    )
    assert_rows(toxicity.drop_toxic(docs_df), list(map(tuple, docs_df.collect()[:-1])))
    assert_rows(toxicity.drop_toxic(table([], DOC_SCHEMA)), [])


@pytest.mark.parametrize("examples", [[], [(n, make_text(9, n), 0) for n in range(9)]])
def test_drop_toxic_keeps_all_rows_without_toxic_training_examples(table, examples):
    model = ToxicityClassifier.fit(
        table(examples, EXAMPLE_SCHEMA), ToxicitySettings(n_trees=2)
    )
    assert model.drop_toxic(table(EDGE_CASE_DOCS[:4], DOC_SCHEMA)).count() == 4


def test_quality_score_is_one_half_without_training_examples(table):
    model = QualityClassifier.fit(table([], EXAMPLE_SCHEMA))
    assert (
        collect_column(model.score(table(EDGE_CASE_DOCS[:4], DOC_SCHEMA)), "score")
        == [0.5] * 4
    )


@pytest.mark.parametrize(
    ("query", "label", "hold_out"),
    [
        (queries.quality_scores, "quality", (4, 2)),
        (queries.toxicity_scores, "toxic", (5, 0)),
    ],
)
def test_holdout_labels_are_predicted_without_leakage(
    spark, larger_sample_dir, corpus, query, label, hold_out
):
    labels_pdf = run_sql("FROM labels", larger_sample_dir).to_pandas()
    scored = query(spark, larger_sample_dir).toArrow()
    labelled_pdf = scored.to_pandas().merge(labels_pdf)
    buckets = [
        zlib.crc32(str(doc_id).encode()) % hold_out[0]
        for doc_id in labelled_pdf["doc_id"]
    ]
    assert list(labelled_pdf["held_out"]) == [
        bucket == hold_out[1] for bucket in buckets
    ]
    assert labelled_pdf.query("held_out").eval(f"predicted == {label}").mean() >= 0.95
    assert labelled_pdf["score"].nunique() > 20

    labelled_pdf.loc[labelled_pdf["held_out"], label] ^= 1
    docs = run_sql(
        "SELECT doc_id, text, 'xx', 'other', 0 FROM documents", larger_sample_dir
    )
    flipped_dir = corpus(
        documents=zip(*(values.to_pylist() for values in docs.columns), strict=True),
        labels=labelled_pdf[labels_pdf.columns].to_numpy().tolist(),
    )
    assert_rows(
        query(spark, flipped_dir), list(zip(*scored.to_pydict().values(), strict=True))
    )
