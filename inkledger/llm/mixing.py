"""Mix sources to target weights by upsampling or downsampling their documents, using only Spark SQL.

``compute_source_sizes`` measures each source, the caller adds a ``weight``, ``compute_repetition_rates`` allocates the
budget, and ``resample_documents`` produces the mix. ``mix_sources`` runs all four steps given weights by source name.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from inkledger.llm.frames import (
    pack_columns,
    checkpoint_and_release_shuffle,
    unpack_columns,
    sanitize_text,
)
from inkledger.operators.joins import lookup_join
from inkledger.operators.ordering import rank_within


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return regexp_count(sanitize_text(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def compute_source_sizes(
    docs: DataFrame, size: Column, *, source: str = "source"
) -> DataFrame:
    """Sum document sizes per ``source`` as ``source_size``. Null sources form one group, and null sizes count as 0."""
    total_size = coalesce(F.sum(size), lit(0))
    return checkpoint_and_release_shuffle(
        docs.groupBy(col(source).alias("source")).agg(total_size.alias("source_size"))
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column by cycling through ``weights``, with sources sorted by code point and nulls last."""
    ranked_df = rank_within(
        sources.withColumn("all", lit(0)), "all", [col("source").asc_nulls_last()]
    )
    weight = lit([float(value) for value in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked_df.select(*sources.columns, weight.alias("weight"))


def compute_repetition_rates(
    sources: DataFrame, *, budget: float, max_rate: float
) -> DataFrame:
    """Compute each source's ``target`` size and repetition ``rate`` from its ``source_size`` and ``weight``.

    ``budget`` times the total source size is allocated in proportion to weight. Each target is capped at ``max_rate``
    times its source size, and the excess is redistributed until no source exceeds its cap. Budget that no source can
    absorb is left unused. Null and negative weights count as 0, and empty sources get a target and rate of 0.
    """
    weight = col("weight")
    size = col("source_size")
    sources = checkpoint_and_release_shuffle(
        sources.select(
            "source", size, greatest(weight.cast("double"), lit(0.0)).alias("weight")
        )
    )
    max_target = size * float(max_rate)
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= max_target
        remaining_budget = F.sum(size) * float(budget) - F.sum(
            when(is_capped, size).otherwise(0)
        ) * float(max_rate)
        next_size_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = least(max_target, weight * size_per_weight)
    return sources.withColumns(
        {"target": target, "rate": coalesce(try_divide(target, size), lit(0.0))}
    )


def resample_documents(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability frac(rate). ``copy`` is a 0-based index.

    Sampling hashes the seed and the id, so it is deterministic across reruns and task retries, and rows with the same
    id (including null) get the same random value. Sources without a rate are dropped. If the rates table is small,
    Spark broadcasts it and no documents are shuffled; otherwise adaptive query execution splits skewed sources.
    """
    random_value = shiftrightunsigned(xxhash64(lit(seed), col(key)), 11) / float(
        1 << 53
    )
    packed_df = pack_columns(docs, source=col(source), draw=random_value)
    joined_df = lookup_join(
        packed_df, rates.select("source", "rate"), "source", "inner", match_nulls=True
    )
    base_copies = floor("rate")
    num_copies = (
        base_copies + (col("draw") < col("rate") - base_copies).cast("int")
    ).cast("int")
    exploded_df = joined_df.select(
        "row", posexplode(array_repeat(lit(True), num_copies)).alias("copy", "emitted")
    )
    return unpack_columns(exploded_df, copy=col("copy"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    *,
    budget: float = 1.0,
    max_rate: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each ``source`` contributes its weighted share of the word count, or of ``size``.

    Sources missing from ``weights`` are dropped. The result is empty if the input is empty or has no words.
    """
    weights_df = docs.sparkSession.createDataFrame(
        [(name, float(weight)) for name, weight in weights.items()],
        "source string, weight double",
    )
    sources = lookup_join(
        compute_source_sizes(docs, word_count() if size is None else size),
        weights_df,
        "source",
        match_nulls=True,
    )
    return resample_documents(
        docs,
        compute_repetition_rates(sources, budget=budget, max_rate=max_rate),
        seed=seed,
    )
