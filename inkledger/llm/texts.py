"""Executor-side helpers for splitting a single text into chunks, words and character n-grams."""

import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

# Unicode White_Space characters. Python's \s matches four additional characters.
WHITESPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK_CHARS = 1 << 16
SPACE = ord(" ")

_WORD_END = re.compile(f"[^{WHITESPACE}](?=[{WHITESPACE}])")
# Lookup table for letters, marks and numbers. The last entry covers all higher code points (rare scripts and emoji).
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code))[0] in "LMN" for code in range(0xFFFF)] + [True]
)
# 2^32 and 2^64 divided by the golden ratio, the standard constants for multiplicative hashing.
_MIX_32 = np.uint32(0x9E3779B1)
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_text_chunks(text: str, chunk_size: int = CHUNK_CHARS) -> Iterator[str]:
    """Split the text into consecutive chunks, each ending at the first word end after ``chunk_size`` characters."""
    start = 0
    while boundary := _WORD_END.search(text, start + chunk_size - 1):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


def word_codes(text: str) -> np.ndarray:
    """Return the code points of the lowercased words, with a single space before, between and after them."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_word_char = _IS_WORD_CHAR.take(code_points, mode="clip")
    keep_mask = is_word_char.copy()
    keep_mask[1:] |= is_word_char[:-1]
    keep_mask[0] = True
    return np.where(is_word_char, code_points, SPACE)[keep_mask]


def hash_ngrams(
    code_points: np.ndarray, ngram_lengths: Sequence[int], num_bits: int
) -> np.ndarray:
    """Return a ``num_bits``-bit hash for every character n-gram whose length is in ``ngram_lengths``."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngram_hashes = []
    for length in range(1, max(ngram_lengths) + 1):
        prefix_hashes = hashes[:-1]
        hashes = (
            (prefix_hashes ^ (prefix_hashes >> 15)) + code_points[length - 1 :]
        ) * _MIX_32
        if length in ngram_lengths:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> (32 - num_bits)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value into a pseudorandom unsigned 64-bit hash."""
    values = values * _MIX_64
    values = (values ^ (values >> 32)) * _MIX_64
    return values ^ (values >> 29)


def hash_words(code_points: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each word in the output of ``word_codes`` by summing its (position, character) hashes."""
    space_idx = np.flatnonzero(code_points == SPACE)
    positions = np.arange(len(code_points) - 1) - np.repeat(
        space_idx[:-1], space_idx[1:] - space_idx[:-1]
    )
    char_hashes = mix_hash64(((positions << 21) | code_points[:-1]).view(np.uint64))
    return np.add.reduceat(char_hashes, space_idx[:-1]).view(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Faster than ``numpy.unique`` for the few thousand values in a typical text."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
