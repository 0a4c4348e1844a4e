"""Joins between a large DataFrame and a lookup table, where the join key may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from inkledger.functions.values import all_not_null
from inkledger.session import checkpoint, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_SMALL_GROUP_ROWS = 10_000
MAX_BITMAP_WORDS = 1_000_000


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent values of ``key`` that have more rows than an average shuffle partition.

    Counts are estimated from a sample. They only affect the query plan, never the results.
    """
    key_counts = df.select(key).sample(_SAMPLE_FRACTION, seed=1).groupBy(key).count()
    count_col = col("count")
    # Fewer than num_partitions keys can exceed the average partition size, so this limit drops no hot keys.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    top_keys = (
        key_counts.filter(count_col > _SMALL_GROUP_ROWS * _SAMPLE_FRACTION)
        .orderBy(count_col.desc())
        .take(num_partitions)
    )
    if not top_keys:
        return []
    avg_partition_rows = key_counts.agg(F.sum(count_col)).first()[0] / num_partitions
    return [value for value, count in top_keys if count > avg_partition_rows]


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, hot: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, salting hot and null keys by input partition id, which is stable across retries.

    Lookup rows for those keys are replicated once per salt value.
    """
    is_hot = col(key).isNull() | col(key).isin(list(hot))
    num_salts = get_shuffle_partitions(df.sparkSession)
    salt_values = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        df.withColumn(
            "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
        ),
        lookup_df.withColumn("_salt", explode(salt_values)),
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
    hot: Sequence = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on shared key columns, allowing Spark to split a hot key across tasks.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise, adaptive query execution (AQE) splits a skewed
    partition only if both sides come directly from a shuffle. If the lookup table was just grouped by the join key,
    Spark would reuse its partitioning and leave the hot key in one task. Null-safe equality partitions on expressions
    other than the plain key, which reshuffles the small, grouped side so that skew join optimisation applies.

    Spark measures skew in compressed bytes, so it misses large numbers of identical rows. If ``df`` may contain these,
    pass the ``hot_keys`` of the first join key as ``hot`` to salt them.
    """
    on = [on] if isinstance(on, str) else list(on)
    if hot:
        df, lookup_df = _salt_hot_keys(df, lookup_df, on[0], hot)
        on.append("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in on}
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*key_aliases))
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        "_salt", *key_aliases.values()
    )


def filter_by_membership(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is in the single-column ``keys_df``, which may contain nulls and duplicates."""
    return lookup_join(df, keys_df.toDF(column).distinct(), column, "left_semi")


def flag_membership(
    df: DataFrame, column: str, keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column``, true if ``column`` is in ``keys_df``, which must be one column of unique keys."""
    flagged_keys = keys_df.toDF(column).withColumn(flag_column, lit(True))
    return lookup_join(df, flagged_keys, column).withColumn(
        flag_column, col(flag_column).isNotNull()
    )


def prefilter_by_bitmap(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose integer ``column`` has no match in ``keys_df``, to avoid shuffling wide rows in a later join.

    The keys are packed into a bitmap, 64 consecutive values per word, which is broadcast if it is small enough.
    Otherwise ``df`` is returned unfiltered and the later join must drop the unmatched rows.
    """
    word_index = shiftright(column, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), col(column).bitwiseAND(63).cast("int")
    )
    bitmap = checkpoint(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    if bitmap.count() > MAX_BITMAP_WORDS:
        return df
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )
