"""Near-duplicate detection with SimHash, using meet-in-the-middle Hamming ball hashing to find edges.

Any two fingerprints within Hamming distance ``radius`` share a variant halfway between them. Each distinct fingerprint
emits its variants within half the radius, the variants are shuffled, and fingerprints that share one are connected.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from inkledger.llm.frames import (
    long_array,
    map_values,
    pack_columns,
    checkpoint_and_release_shuffle,
    unpack_columns,
    limit_arrow_batch_size,
    sanitize_text,
)
from inkledger.operators.components import connected_components
from inkledger.operators.joins import lookup_join
from inkledger.session import get_shuffle_partitions

_HASH_SEED = 42
_WHITESPACE_PATTERN = re.compile(rb"\s")
# Small enough that a chunk's shingle count fits in 16 bits.
_CHUNK_BYTES = 1 << 16
_HUBS_PER_TASK = 1_000_000
_MOST_BROADCAST_ROWS = 1_000_000


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield the text's shingles one chunk at a time to limit memory overhead on very long texts."""
    words, start, has_shingle = [], 0, False
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + _CHUNK_BYTES)
        end = whitespace_match.end() if whitespace_match else len(text)
        words, start = (
            words[max(0, len(words) - width + 1) :] + text[start:end].lower().split(),
            end,
        )
        has_shingle |= len(words) >= width
        yield map(
            b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
        )
    if words and not has_shingle:
        yield [b" ".join(words)]


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def simhash(text: str = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the strict bitwise majority of the word shingles' XXH64 hashes, including duplicates.

    Words are split on ASCII whitespace and only A-Z is lowercased. Text with fewer than ``shingle_words`` words is
    treated as a single shingle, and text with no words hashes to 0.
    """
    return map_values(
        sanitize_text(text).cast("binary"),
        lambda: partial(_simhash, shingle_words=shingle_words),
        "long",
    )


def _bit_flip_masks(max_bits: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``max_bits`` bits set."""
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    return [
        sum(combination)
        for num_bits in range(max_bits + 1)
        for combination in combinations(bits, num_bits)
    ]


def find_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return fingerprint edges (``a``, ``b``) within ``radius`` bits that give the same components as all such pairs.

    Fingerprints that share a variant are connected to a single hub rather than pairwise, so the cost of a hot variant
    is linear in its row count. The hub is at most ``radius // 2`` bits from the variant, so it is within ``radius`` of
    all the others.

    For an odd radius, one side of a pair must flip one extra bit. One of the two always has most of the differing bits
    set and can reach the shared variant by clearing them, so the extra step only needs variants that clear bits. At
    radius 3 this reduces the variant count from 2,081 to about 570 without losing any edges.
    """
    if not 0 <= radius <= 5:
        raise ValueError(
            "the radius must be 0 to 5 bits; beyond that, a fingerprint has too many variants"
        )
    half_radius = radius // 2
    fingerprint = col("fingerprint")
    flip_mask = col("flip")
    distinct_df = checkpoint_and_release_shuffle(
        fingerprints.select(fingerprint).filter(fingerprint.isNotNull()).distinct()
    )
    num_partitions = max(
        get_shuffle_partitions(distinct_df.sparkSession),
        distinct_df.count() * len(_bit_flip_masks(half_radius)) // _HUBS_PER_TASK,
    )

    def generate_variants(max_bits: int, output_col: str) -> DataFrame:
        # Repartition explicitly: the input is tiny compared with its variants, so size is a poor guide to parallelism.
        exploded_df = distinct_df.repartition(num_partitions, fingerprint).select(
            fingerprint, explode(long_array(_bit_flip_masks(max_bits))).alias("flip")
        )
        pruned_df = exploded_df.filter(
            (bit_count(flip_mask) <= half_radius)
            | (fingerprint.bitwiseAND(flip_mask) == flip_mask)
        )
        return pruned_df.select(
            fingerprint.bitwiseXOR(flip_mask).alias("variant"),
            fingerprint.alias(output_col),
        ).repartition(num_partitions, "variant")

    hubs = (
        generate_variants(half_radius, "b")
        .groupBy("variant")
        .agg(F.min("b").alias("b"))
    )
    candidate_pairs = generate_variants(radius - half_radius, "a").join(
        hubs.hint("shuffle_hash"), "variant"
    )
    return (
        candidate_pairs.filter(
            bit_count(col("a").bitwiseXOR(col("b"))).between(1, radius)
        )
        .select("a", "b")
        .distinct()
    )


def _with_component_min_id(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Add a ``first`` column with the smallest ``id`` in the connected component of each row's ``fingerprint``."""
    components = connected_components(
        find_near_duplicate_edges(fingerprints, radius)
    ).toDF("fingerprint", "leader")
    labelled_df = checkpoint_and_release_shuffle(
        lookup_join(fingerprints, components, "fingerprint").withColumn(
            "leader", coalesce("leader", "fingerprint")
        )
    )
    return lookup_join(
        labelled_df,
        labelled_df.groupBy("leader").agg(F.min("id").alias("first")),
        "leader",
        "inner",
    )


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Null and blank texts have
    fingerprint 0 and are matched like any other. Duplicate input rows are preserved. Rows with null ids are grouped
    too, but ``component_id`` is null only if every id in the group is null.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprints = checkpoint_and_release_shuffle(
        docs.select(
            col(key).alias("id"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    groups = _with_component_min_id(fingerprints, radius)
    return groups.select(
        col("id").alias(key), "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text; if both match, an arbitrary row is kept. When few rows are dropped,
    their ids are broadcast; otherwise the texts are shuffled once.
    """
    limit_arrow_batch_size(docs.sparkSession)
    join_keys = ["unnamed", "key", "version"]
    key_exprs = dict(
        zip(join_keys, [col(key).isNull(), col(key), xxhash64(col(text))], strict=True)
    )
    fingerprints = pack_columns(
        docs, **key_exprs, fingerprint=simhash(text, shingle_words)
    )
    groups = _with_component_min_id(
        checkpoint_and_release_shuffle(
            fingerprints.select(struct(*join_keys).alias("id"), "fingerprint")
        ),
        radius,
    )
    is_canonical = col("id") == col("first")
    duplicate_keys = checkpoint_and_release_shuffle(
        groups.groupBy("id", "first")
        .count()
        .filter(~is_canonical | (col("count") > 1))
        .select("id.*", is_canonical.alias("stays"))
    )
    num_duplicate_keys, num_repeated_canonical_keys = duplicate_keys.agg(
        count("*"), count_if("stays")
    ).first()
    if num_duplicate_keys <= _MOST_BROADCAST_ROWS:
        duplicate_keys = broadcast(duplicate_keys)
    packed_df = pack_columns(docs, **key_exprs)
    deduplicated_df = lookup_join(
        packed_df, duplicate_keys, join_keys, "left_anti", match_nulls=True
    )
    if num_repeated_canonical_keys:
        canonical_copies = lookup_join(
            packed_df,
            duplicate_keys.filter("stays"),
            join_keys,
            "left_semi",
            match_nulls=True,
        )
        deduplicated_df = deduplicated_df.unionByName(
            canonical_copies.dropDuplicates(join_keys)
        )
    return unpack_columns(deduplicated_df)
