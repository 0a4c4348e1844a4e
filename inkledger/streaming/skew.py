"""Transformations for streams with skewed keys.

Stateful streams get neither adaptive query execution, which would split a hot join key, nor partial aggregation
before the ``dropDuplicates`` shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, octet_length, pmod, sequence

from inkledger.functions.values import all_not_null

MAX_BROADCAST_BYTES = 32 << 20
NUM_SALT_BUCKETS = 32

_BYTES_PER_ENTRY = 48


def distinct_rows(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate a stream on ``key``, no matter how late a duplicate arrives.

    Rows with the same key must be exact duplicates; only the key is stored in state. Each Arrow batch is deduplicated
    before the shuffle, so a heavily duplicated key doesn't overload a single task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def filter_by_allowlist(
    stream: DataFrame, column: str, allowlist_df: DataFrame, salt_by: str
) -> DataFrame:
    """Keep rows whose ``column`` is in a static, single-column allowlist, which may contain nulls and duplicates.

    The allowlist is broadcast if its estimated size is small enough. Otherwise it is replicated across salt buckets,
    and each stream row is assigned a bucket by hashing ``salt_by``.
    """
    keys_df = allowlist_df.toDF(column).filter(all_not_null(column)).distinct()
    estimated_bytes = (
        keys_df.agg(F.sum(octet_length(column) + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        return stream.join(broadcast(keys_df), column, "left_semi")
    salted_df = stream.withColumn("_salt", pmod(F.hash(salt_by), lit(NUM_SALT_BUCKETS)))
    replicated_df = keys_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(
        replicated_df.hint("merge"), [column, "_salt"], "left_semi"
    ).drop("_salt")
