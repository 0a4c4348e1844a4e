"""Tests for source-mixing targets against an exact reference allocation, and for the resulting resampling."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, nullif

from inkledger.llm import queries
from inkledger.llm.mixing import (
    mix_sources,
    resample_documents,
    compute_repetition_rates,
    assign_round_robin_weights,
    word_count,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    preserves_conflicting_columns,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support import get_physical_plan, sorted_rows, sample_folder

DOC_SCHEMA = "doc_id long, source string, text string"


def reference_allocation(
    sizes: dict, weights: dict, budget: Fraction, max_rate: int
) -> dict:
    allocations = {}
    while remaining_weights := {
        name: weight
        for name, weight in weights.items()
        if name not in allocations and weight
    }:
        budget_per_weight = (
            budget * sum(sizes.values()) - sum(allocations.values())
        ) / sum(remaining_weights.values())
        capped = {
            name: max_rate * sizes[name]
            for name in remaining_weights
            if remaining_weights[name] * budget_per_weight > max_rate * sizes[name]
        }
        allocations |= capped or {
            name: weight * budget_per_weight
            for name, weight in remaining_weights.items()
        }
    return {name: float(allocations.get(name, 0)) for name in sizes}


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    counts = make_corpus(spark, texts).select(word_count()).collect()
    assert [count for (count,) in counts] == [
        len((text or "").encode().split()) for text in texts
    ]


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "￮", "😀", None]
    weighted_df = assign_round_robin_weights(
        table(spark, "source string", zip(reversed(names), strict=True)), (3, 1, 2)
    )
    assert dict(sorted_rows(weighted_df)) == dict(
        zip(names, [3, 1, 2, 3, 1, 2], strict=True)
    )


@pytest.mark.parametrize("budget", [Fraction(1, 10), Fraction(3, 2), Fraction(5)])
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, budget):
    sizes = {
        "tiny": 10,
        "small": 400,
        "tied": 400,
        "large": 5000,
        None: 900,
        "empty": 0,
        "unwanted": 70,
    }
    weights = {
        "tiny": 3,
        "small": 1,
        "tied": 1,
        "large": 2,
        None: 1,
        "empty": 2,
        "unwanted": None,
    }
    sources_df = table(
        spark,
        "source string, source_size long, weight long",
        ((s, sizes[s], weights[s]) for s in sizes),
    )
    targets = dict(
        sorted_rows(
            compute_repetition_rates(sources_df, budget=budget, max_rate=2),
            "source",
            "target",
        )
    )
    assert targets == pytest.approx(reference_allocation(sizes, weights, budget, 2))


def test_resampling_rounds_rates_stochastically_and_reproducibly(spark, shuffled_plans):
    docs = spark.range(9000).select(
        col("id").alias("doc_id"), nullif(col("id") % 3, lit(0)).alias("source")
    )
    rates = {None: 0.25, 1: 2.0, 2: 1.6}
    rates_df = table(spark, "source long, rate double", rates.items())
    resampled_rows = sorted_rows(resample_documents(docs, rates_df))
    copy_counts = Counter(doc_id for doc_id, _, _ in resampled_rows)
    for source, rate in rates.items():
        counts = [copy_counts[doc_id] for doc_id in range(source or 0, 9000, 3)]
        assert set(counts) == {math.floor(rate), math.ceil(rate)}
        assert sum(counts) / 3000 == pytest.approx(rate, abs=0.03)
    assert (
        sorted_rows(resample_documents(docs.repartition(5), rates_df)) == resampled_rows
    )
    assert sorted_rows(resample_documents(docs, rates_df, seed=1)) != resampled_rows


def test_explicit_weights_with_nulls_and_duplicate_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "x y z w"),
        (3, None, None),
        (4, "unnamed", "x " * 8),
    ]
    mixed_rows = mix_sources(
        with_clashing_columns(table(spark, DOC_SCHEMA, rows)), {"a": 1, None: 3}
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == {1: 2, None: 3, 3: 3}
    assert preserves_conflicting_columns(mixed_rows)


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(table(spark, DOC_SCHEMA, rows), {"a": 1}).collect() == []


def test_source_mix_is_within_tolerance_of_targets(spark):
    doc_sizes_by_source = defaultdict(dict)
    for row in read_sample_rows("documents", "sf0.1"):
        doc_sizes_by_source[row["source"]][row["doc_id"]] = len(
            row["text"].encode().split()
        )
    sizes = {
        source: sum(doc_sizes.values())
        for source, doc_sizes in doc_sizes_by_source.items()
    }
    targets = reference_allocation(
        sizes,
        {name: (3, 1, 2)[n % 3] for n, name in enumerate(sorted(sizes))},
        Fraction(3, 2),
        2,
    )
    mix_df = queries.source_mix(spark, sample_folder("sf0.1"))
    rows_by_id = {row.doc_id: row for row in mix_df.collect()}
    for source, doc_sizes in doc_sizes_by_source.items():
        rows = [rows_by_id.pop(doc_id) for doc_id in doc_sizes]
        assert all(
            (row.size, row.source_size) == (doc_sizes[row.doc_id], sizes[source])
            for row in rows
        )
        assert all(
            math.isclose(row.target, targets[source]) and row.taken <= 2 * row.size
            for row in rows
        )
        max_stddev = math.sqrt(sum(size**2 for size in doc_sizes.values())) / 2
        assert abs(sum(row.taken for row in rows) - targets[source]) < 4 * max_stddev
    assert not rows_by_id and "Python" not in get_physical_plan(mix_df)
