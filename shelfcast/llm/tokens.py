"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm import arrays

BLOCK_BYTES = 1 << 19

ASCII_WORD_BYTES = (string.ascii_letters + string.digits).encode()
NON_ASCII_BYTES = bytes(range(128, 256))
PUNCTUATION_BYTES = string.punctuation.encode()

# Entry n is the bitmask that keeps the first n of eight bytes.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Token byte ranges in the concatenated texts, with the index of each token's source text."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray


class TextChunks(NamedTuple):
    """Text chunks, each with its source text index and a sign (+1 to add, -1 to subtract)."""

    texts: pa.Array
    owners: np.ndarray
    signs: np.ndarray


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, small enough for their working arrays to fit in CPU cache."""
    return arrays.batch_slices(pc.binary_length(texts).to_numpy(), block_bytes)


def chunk_long_texts(texts: pa.Array, n_words: int) -> TextChunks:
    """Split texts longer than a block at whitespace into chunks overlapping by at least `n_words`.

    Each overlap is also emitted as a chunk with sign -1. For anything counted within a window of
    `n_words` words, the signed sum over the chunks therefore equals the count for the whole text.
    """
    if not (pc.binary_length(texts).to_numpy() > BLOCK_BYTES).any():
        return TextChunks(texts, np.arange(len(texts)), np.ones(len(texts), int))
    word_pattern = rb"[^A-Za-z0-9\x80-\xff]*+\S++"
    overlap_regex = re.compile(rb"(?s)\s(?:(?:%b){%d}|.*)" % (word_pattern, n_words))
    chunks = []
    for text_id, text in enumerate(texts.cast(pa.large_binary())):
        text, start = text.as_py(), 0
        while (
            overlap := overlap_regex.search(text, start + BLOCK_BYTES)
        ) and overlap.end() < len(text):
            chunks += (text[start : overlap.end()], text_id, 1), (
                overlap[0],
                text_id,
                -1,
            )
            start = overlap.start()
        chunks.append((text[start:], text_id, 1))
    chunk_texts, text_ids, signs = zip(*chunks, strict=True)
    return TextChunks(
        pa.array(chunk_texts, pa.large_string()), np.array(text_ids), np.array(signs)
    )


def build_byte_class_table(*byte_groups: bytes) -> bytes:
    """Build a lookup table mapping bytes in the nth group to class n, and all other bytes to 0."""
    classes = {
        byte: class_id
        for class_id, group in enumerate(byte_groups, 1)
        for byte in group
    }
    return bytes(classes.get(byte, 0) for byte in range(256))


def classify_bytes(data: bytes, class_table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(class_table), np.uint8)


def split_runs(byte_classes: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Return runs of bytes with the same nonzero class. Runs never cross text boundaries."""
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    counts = np.diff(np.searchsorted(starts, offsets))
    return Tokens(starts, ends, np.repeat(np.arange(len(counts)), counts))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of all bytes in each range. Ranges must be non-empty."""
    n_chunks = (ends - starts + 7) >> 3
    span_ids, ordinals = arrays.expand_ranges(np.zeros_like(n_chunks), n_chunks)
    positions = starts[span_ids] + 8 * ordinals
    masks = LOW_BYTE_MASKS[np.minimum(ends[span_ids] - positions, 8)]
    chunks = arrays.sliding_uint64(data)[positions] & masks
    hashes = arrays.hash_integers(
        chunks + ordinals.astype(np.uint64) * arrays.GOLDEN_GAMMA
    )
    return np.add.reduceat(hashes, arrays.lengths_to_offsets(n_chunks)[:-1])
