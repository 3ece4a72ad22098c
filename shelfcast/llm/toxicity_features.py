"""Dense text features for the toxicity classifier."""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm import arrays, tokens

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself u ur tu toi ton tes vous votre vos du dich dir dein deine euch "
    "tú tus usted ustedes vosotros"
).split()

# Leetspeak characters used to evade filters, and the letters they replace.
LOOKALIKES, LETTERS = b"013457@$!", b"oieastasi"

# A word's stem is its prefix of this many bytes, which groups its inflections.
STEM_BYTES = 6
PROXIMITY_WORDS = 5
PASSAGE_WORDS = 200

CAPITAL, SMALL, DIGIT, MASK, OTHER_SIGN = range(1, 6)
MASK_BYTES = b"@$!*"
BYTE_CLASSES = tokens.build_byte_class_table(
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + tokens.NON_ASCII_BYTES,
    string.digits.encode(),
    MASK_BYTES,
    tokens.PUNCTUATION_BYTES.translate(None, MASK_BYTES),
)

# The trees break split ties by feature order, so the feature not diluted by text length is first.
FEATURES = (
    "densest_passage",
    "weighted_lexicon_density",
    "lexicon_density",
    "strongest_term",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_lexicon_density",
)

# These features are maxima over a text. All others are normalized by word count.
PEAK_FEATURES = ("densest_passage", "strongest_term")


class Lexicon(NamedTuple):
    """Sorted word and stem hashes, with their weights."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        """Look up the weight of each term, defaulting to 0 for unknown terms."""
        bitmap = np.zeros(1 << 20, bool)
        bitmap[self.terms & 0xFFFFF] = True
        candidates = np.flatnonzero(bitmap[terms & 0xFFFFF])
        weights = np.zeros(len(terms))
        indices = arrays.find_sorted(self.terms, terms[candidates])
        weights[candidates[indices >= 0]] = self.weights[indices[indices >= 0]]
        return weights


class HashedWords(NamedTuple):
    """Per-word arrays: source text index, deobfuscated word and stem hashes, obfuscation flag."""

    owners: np.ndarray
    whole: np.ndarray
    stems: np.ndarray
    is_obfuscated: np.ndarray


def read_words(texts: pa.Array) -> HashedWords:
    """Lowercase, tokenize and hash the texts.

    A masking character is part of a word if it is followed by a letter or digit.
    """
    data, offsets = arrays.unpack_texts(pc.utf8_lower(texts))
    byte_classes = tokens.classify_bytes(data, BYTE_CLASSES)
    in_word = (byte_classes >= CAPITAL) & (byte_classes <= DIGIT)
    mask_positions = np.setdiff1d(
        np.flatnonzero(byte_classes == MASK), offsets - 1, assume_unique=False
    )
    in_word[mask_positions] = in_word[mask_positions + 1]
    starts, ends, text_ids = tokens.split_runs(in_word, offsets)

    non_letter_positions = np.flatnonzero(in_word & (byte_classes >= DIGIT))
    n_non_letters = np.bincount(
        np.searchsorted(ends, non_letter_positions, "right"), minlength=len(starts)
    )
    deobfuscated = data.translate(bytes.maketrans(LOOKALIKES, LETTERS))
    stems = (
        arrays.sliding_uint64(deobfuscated)[starts] & tokens.LOW_BYTE_MASKS[STEM_BYTES]
    )
    word_hashes = tokens.hash_spans(deobfuscated, starts, ends)
    stems = np.where(
        ends - starts >= STEM_BYTES, arrays.hash_integers(~stems), word_hashes
    )
    is_obfuscated = (n_non_letters > 0) & (n_non_letters < ends - starts)
    return HashedWords(
        text_ids, word_hashes.view(np.int64), stems.view(np.int64), is_obfuscated
    )


def vocabulary_of(texts: pa.Array) -> HashedWords:
    """Tokenize like `read_words`, except that repeated words in long texts may be deduplicated."""
    chunks = tokens.chunk_long_texts(texts, 0)
    block_results = []
    if len(chunks.texts) == len(texts):
        return read_words(texts)
    for block in tokens.iter_text_blocks(chunks.texts):
        words = read_words(chunks.texts[block])
        words = words._replace(owners=chunks.owners[block][words.owners])
        _, first_indices = np.unique(
            [words.owners, words.whole], axis=1, return_index=True
        )
        block_results.append([field[first_indices] for field in words])
    return HashedWords(*map(np.concatenate, zip(*block_results, strict=True)))


def hash_words(words: Iterable[str]) -> np.ndarray:
    """Return the sorted, distinct hashes of the given words."""
    return np.unique(read_words(pa.array(list(words), pa.string())).whole)


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of `FEATURES` per text. Empty texts get all zeros."""
    chunks = tokens.chunk_long_texts(texts, PASSAGE_WORDS)
    totals = {name: np.zeros(len(texts)) for name in ("n_words", *FEATURES)}
    for block in tokens.iter_text_blocks(chunks.texts):
        for name, values in _compute_raw_features(chunks.texts[block], lexicon).items():
            if name in PEAK_FEATURES:
                np.maximum.at(totals[name], chunks.owners[block], values)
            else:
                np.add.at(
                    totals[name], chunks.owners[block], values * chunks.signs[block]
                )
    n_words = np.maximum(totals["n_words"], 1)
    return np.column_stack(
        [totals[name] / (1 if name in PEAK_FEATURES else n_words) for name in FEATURES]
    )


def _compute_raw_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return each text's `n_words` and its features before normalization by word count."""
    words, n_texts = read_words(texts), len(texts)

    def sum_per_text(
        selection: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(words.owners[selection], weights, n_texts)

    def max_per_text(selection: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(n_texts)
        np.maximum.at(result, words.owners[selection], values)
        return result

    def get_padded_positions(indices: np.ndarray) -> np.ndarray:
        """Return word positions, padded between texts so that no window spans two texts."""
        return indices + words.owners[indices] * PASSAGE_WORDS

    weights = np.maximum(lexicon.weigh(words.whole), lexicon.weigh(words.stems))
    hits = np.flatnonzero(weights)
    weights, hit_positions = weights[hits], get_padded_positions(hits)
    prefix_sums = np.append(0, np.cumsum(weights))
    passage_weights = (
        prefix_sums[np.searchsorted(hit_positions, hit_positions + PASSAGE_WORDS)]
        - prefix_sums[:-1]
    )

    pronoun_terms = hash_words(SECOND_PERSON_WORDS)
    pronouns = np.flatnonzero(
        Lexicon(pronoun_terms, np.ones(len(pronoun_terms))).weigh(words.whole)
    )
    window_bounds = [
        hit_positions - PROXIMITY_WORDS,
        hit_positions + PROXIMITY_WORDS + 1,
    ]
    pronoun_starts, pronoun_ends = np.searchsorted(
        get_padded_positions(pronouns), window_bounds
    )

    data, offsets = arrays.unpack_texts(texts)
    byte_classes = tokens.classify_bytes(data, BYTE_CLASSES)

    def count_bytes(is_match: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(is_match), offsets))

    return {
        "n_words": np.bincount(words.owners, minlength=n_texts),
        "lexicon_density": sum_per_text(hits),
        "weighted_lexicon_density": sum_per_text(hits, weights),
        "densest_passage": max_per_text(hits, passage_weights),
        "strongest_term": max_per_text(hits, weights),
        "second_person_density": sum_per_text(pronouns),
        "second_person_proximity": sum_per_text(hits[pronoun_ends > pronoun_starts]),
        "capital_rate": count_bytes(byte_classes == CAPITAL),
        "exclamation_rate": count_bytes(np.frombuffer(data, np.uint8) == ord("!")),
        "punctuation_rate": count_bytes(byte_classes >= MASK),
        "obfuscation_rate": sum_per_text(words.is_obfuscated),
        "obfuscated_lexicon_density": sum_per_text(hits[words.is_obfuscated[hits]]),
    }
