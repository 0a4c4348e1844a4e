"""A distributed Bloom filter stored as a DataFrame, so it can be built and probed without collecting it on one node.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key hashes to a 256-bit block, stored as one
row, and sets two bits in each of its four words. Building is a bitwise OR aggregation, and probing is a join on the
block index. At 20 keys per block, it uses under 13 bits per key with a false positive rate of about 0.5%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

KEYS_PER_BLOCK = 20
_WORDS = ("word_0", "word_1", "word_2", "word_3")


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the bit mask of ``key`` for each word, derived from eight 6-bit segments of a second hash."""
    key_hash = xxhash64(key, lit(1))
    one = lit(1).cast("bigint")
    bits = [
        call_function(
            "shiftleft", one, shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        )
        for i in range(8)
    ]
    return {
        word: bits[2 * i].bitwiseOR(bits[2 * i + 1]) for i, word in enumerate(_WORDS)
    }


def build_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on the ``key`` column, sized by row count. Each block also stores the total block count."""
    num_blocks = df.count() // KEYS_PER_BLOCK + 1
    word_aggs = [bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    return df.groupBy(_block_index(key, num_blocks).alias("block")).agg(
        *word_aggs, lit(num_blocks).cast("bigint").alias("blocks")
    )


def probe_filter(
    df: DataFrame, key: str, bloom_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column``, false if the key is definitely not in the filter. Expects distinct keys."""
    first_block = bloom_df.select("blocks").first()
    might_contain = col("blocks").isNotNull()
    for word, mask in _bit_masks(key).items():
        might_contain &= bitwise_not(word).bitwiseAND(mask) == 0
    probe_df = df.withColumn(
        "block", _block_index(key, first_block.blocks if first_block else 1)
    )
    return probe_df.join(bloom_df, "block", "left").select(
        *df.columns, might_contain.alias(flag_column)
    )
