"""Document fingerprinting using I-Match with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon contains terms that are neither very common nor very rare. A text's first signature is the hash of its
sorted distinct lexicon terms, so it ignores word order, stop words and typos. Changing a single lexicon term changes
that hash, so additional signatures are computed from random subsets of the lexicon. The subsets get progressively
smaller, so for any text length some contain few enough of its terms to be unaffected by an edit.

Texts with too few lexicon terms fall back to signatures over all their terms. These fallback signatures are computed
for every text, so any two texts can be compared on the same basis.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    explode_outer,
    least,
    lit,
    log,
    lower,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
    when,
    zip_with,
)
from xxhash import xxh64_intdigest

from inkledger.llm.frames import (
    map_values,
    pack_columns,
    checkpoint_and_release_shuffle,
    unpack_columns,
    limit_arrow_batch_size,
    sanitize_text,
)
from inkledger.llm.texts import (
    distinct,
    iter_text_chunks,
    mix_hash64,
    word_codes,
    hash_words,
)
from inkledger.operators.joins import lookup_join

NUM_SUBSETS = 56
SUBSETS_PER_HALVING = 4
MIN_TERMS = 5

# A term belongs to a subset if (term id * the subset's odd multiplier) mod 2^32 is at most the subset's threshold.
_MULTIPLIERS = (
    mix_hash64(np.arange(1, NUM_SUBSETS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)[:, None]
_SUBSET_THRESHOLDS = (
    (2.0**32 - 1) * 0.5 ** (np.arange(NUM_SUBSETS) / SUBSETS_PER_HALVING)
).astype(np.uint32)[:, None]


@dataclass(frozen=True)
class Lexicon:
    """The terms within the configured IDF range.

    ``terms`` holds each ``term`` id and its ``idf``. ``shipped`` is a broadcast of the sorted ids, or None if the
    lexicon is too large to broadcast.
    """

    terms: DataFrame
    shipped: Broadcast | None


def _extract_terms(text: str) -> np.ndarray:
    """Return the sorted ids of the text's distinct words, defined as lowercased runs of letters and digits."""
    return distinct(
        np.concatenate(
            [hash_words(word_codes(chunk)) for chunk in iter_text_chunks(text)]
        )
    )


def _term_ids(text: Column) -> Column:
    return map_values(text, lambda: _extract_terms, "array<bigint>")


def _digest(text: str) -> Column:
    return unhex(sha2(sanitize_text(text), 256))


def _compute_signatures(terms: np.ndarray | list[int]) -> list[int]:
    """Hash the sorted terms that belong to each subset, using 0 for subsets with no matching terms."""
    terms = np.asarray(terms, "<i8")
    in_subset = terms.astype(np.uint32) * _MULTIPLIERS <= _SUBSET_THRESHOLDS
    term_bytes = np.broadcast_to(terms, in_subset.shape)[in_subset].tobytes()
    end_offsets = (8 * np.count_nonzero(in_subset, axis=1).cumsum()).tolist()
    return [
        xxh64_intdigest(term_bytes[start:end]) >> 1 if end > start else 0
        for start, end in pairwise([0, *end_offsets])
    ]


def _compute_lexicon_signatures(kept: np.ndarray | list[int]) -> list[int]:
    return _compute_signatures(kept) if len(kept) >= MIN_TERMS else []


def _make_signature_function(lexicon: Broadcast) -> Callable[[str], list[int]]:
    lexicon_ids = lexicon.value

    def compute_text_signatures(text: str) -> list[int]:
        terms = _extract_terms(text)
        lexicon_terms = (
            terms[
                lexicon_ids.take(lexicon_ids.searchsorted(terms), mode="clip") == terms
            ]
            if len(lexicon_ids)
            else []
        )
        return _compute_lexicon_signatures(lexicon_terms) + _compute_signatures(terms)

    return compute_text_signatures


def build_lexicon(
    docs: DataFrame,
    *,
    min_idf: float = 2.0,
    max_idf: float = 10.0,
    max_shipped_terms: int = 8_000_000,
    text: str = "text",
) -> Lexicon:
    """Build a lexicon of terms that occur in at least two texts and have an IDF between ``min_idf`` and ``max_idf``.

    IDF is ln(texts / texts containing the term). Texts are deduplicated first, with null counted as one distinct text,
    so duplicates can't push a term out of the range.

    Each term in the range occurs in a minimum fraction of the texts, so the lexicon size is bounded regardless of
    corpus size: at most e^max_idf times the mean number of terms per text. Lexicons with up to ``max_shipped_terms``
    terms are broadcast; larger ones are joined.
    """
    limit_arrow_batch_size(docs.sparkSession)
    digest = when(col(text).isNotNull(), _digest(text))
    distinct_texts = docs.select(
        digest.alias("digest"), sanitize_text(text).alias("text")
    ).dropDuplicates(["digest"])
    doc_freqs = (
        distinct_texts.select(explode_outer(_term_ids(col("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log(lit(distinct_texts.count()) / col("count"))
    is_lexicon_term = (
        col("term").isNotNull() & (col("count") > 1) & idf.between(min_idf, max_idf)
    )
    terms = checkpoint_and_release_shuffle(
        doc_freqs.filter(is_lexicon_term).select("term", idf.alias("idf"))
    )
    if terms.count() > max_shipped_terms:
        return Lexicon(terms, None)
    ids = np.sort(terms.select("term").toArrow()["term"].to_numpy())
    return Lexicon(terms, docs.sparkSession.sparkContext.broadcast(ids))


def _add_signatures_by_join(
    docs: DataFrame, lexicon: DataFrame, text: str, output: str
) -> DataFrame:
    digest = _digest(text)
    distinct_texts = docs.select(
        digest.alias("digest"), sanitize_text(text).alias("text")
    ).dropDuplicates(["digest"])
    terms = distinct_texts.select(
        "digest", explode_outer(_term_ids(col("text"))).alias("term")
    )
    lexicon_terms = collect_list(when(col("idf").isNotNull(), col("term")))
    all_terms = collect_list("term")
    lexicon_signatures = map_values(
        col("kept"), lambda: _compute_lexicon_signatures, "array<bigint>"
    )
    fallback_signatures = map_values(
        col("every"), lambda: _compute_signatures, "array<bigint>"
    )
    signatures_df = (
        lookup_join(terms, lexicon, "term")
        .groupBy("digest")
        .agg(
            sort_array(lexicon_terms).alias("kept"),
            sort_array(all_terms).alias("every"),
        )
        .select(
            "digest",
            concat(lexicon_signatures, fallback_signatures).alias("signatures"),
        )
    )
    return unpack_columns(
        lookup_join(pack_columns(docs, digest=digest), signatures_df, "digest"),
        **{output: col("signatures")},
    )


def add_signatures(
    docs: DataFrame, lexicon: Lexicon, *, text: str = "text", output: str = "signatures"
) -> DataFrame:
    """Add signatures for each full text: one per subset of its lexicon terms, then one per subset of all its terms.

    The first ``NUM_SUBSETS`` signatures form the fingerprint, starting with the full-lexicon signature. Texts with
    fewer than ``MIN_TERMS`` lexicon terms get only the fallback signatures over all terms, so short or foreign-language
    texts don't all collide. Texts that are null, empty or have no words get only zeros. Identical texts get identical
    signatures, and no other columns are read. No shuffle is needed when the lexicon is broadcast.
    """
    limit_arrow_batch_size(docs.sparkSession)
    if lexicon.shipped is None:
        return _add_signatures_by_join(docs, lexicon.terms, text, output)
    return docs.withColumn(
        output,
        map_values(
            sanitize_text(text),
            partial(_make_signature_function, lexicon.shipped),
            "array<bigint>",
        ),
    )


def likeness(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' lexicon terms. Identical fingerprints score 1.

    If either text has too few lexicon terms, both are compared on all their terms. Each time the fraction of
    differing terms halves, another ``SUBSETS_PER_HALVING`` signatures are expected to match.
    """
    # Fallback signatures come last, so align the arrays at their ends when their lengths differ.
    min_size = least(size(left), size(right))
    left_slice, right_slice = (
        F.slice(signatures, -min_size, NUM_SUBSETS) for signatures in (left, right)
    )
    num_matches = size(
        array_remove(
            zip_with(left_slice, right_slice, lambda x, y: (x != 0) & (x == y)), False
        )
    )
    return when(left_slice == right_slice, 1.0).otherwise(
        1 - F.pow(0.5, num_matches / SUBSETS_PER_HALVING)
    )


def format_fingerprint(signatures: Column) -> Column:
    """Format a fingerprint as a hyphen-separated hex key. Texts with the same fingerprinted terms share a key."""
    return lower(
        array_join(
            transform(
                F.slice(signatures, 1, NUM_SUBSETS), lambda signature: F.hex(signature)
            ),
            "-",
        )
    )
