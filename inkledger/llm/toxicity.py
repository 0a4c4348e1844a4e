"""Toxicity scoring with a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Implements NBSVM (Wang and Manning, 2012). Features are binarised: an n-gram's value is its log-count ratio whenever
it is present, so a few insults carry the same weight in a long text as in a short one.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    pmod,
    row_number,
    xxhash64,
)

from inkledger.llm.frames import (
    map_values,
    evaluate_once,
    checkpoint_and_release_shuffle,
    limit_arrow_batch_size,
    sanitize_text,
)
from inkledger.llm.linear import Shards, fit_svm
from inkledger.llm.texts import distinct, hash_ngrams, iter_text_chunks, word_codes

_NGRAM_LENGTHS = (4, 5, 6)
_HASH_BITS = 24
_SHARD_CHARS = 8_000_000
# Sample in hash buckets, because Spark only pushes a window group limit below the shuffle up to this size.
_BATCH_SIZE = 1000
# Critical value of the G-test at p = 0.001.
_MIN_CHI_SQUARED = 10.83
# If two insults always co-occur in a shard, each gets half the weight, so averaging the shards once misses texts with
# only one of them. Later rounds warm-start from the average (iterative parameter mixing; McDonald, Hall and Mann, 2010).
_MIXING_ROUNDS = 2
_SMOOTHING = 8.0
_COST = 0.02
_EPOCHS = 12
_BIAS_VALUE = 5.0
_SHARPNESS = 3.0


def _extract_ngrams(text: str, mask: np.ndarray | None = None) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes of the full text, optionally filtered by a boolean ``mask``."""
    chunk_hashes = (
        hash_ngrams(word_codes(chunk), _NGRAM_LENGTHS, _HASH_BITS)
        for chunk in iter_text_chunks(text)
    )
    return reduce(
        np.union1d,
        (
            distinct(grams if mask is None else grams[mask[grams]])
            for grams in chunk_hashes
        ),
    )


def _build_ngram_mask(grams: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << _HASH_BITS, bool)
    mask[grams] = True
    return mask


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Linear model holding the sorted hashes of the selected n-grams, their weights and the bias term."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str], float]:
        mask = _build_ngram_mask(self.grams)

        def score(text: str) -> float:
            margin = self.bias + self.weights[
                self.grams.searchsorted(_extract_ngrams(text, mask))
            ].sum(dtype=float)
            return float(0.5 + 0.5 * np.tanh(_SHARPNESS * margin / 2))

        return score


def _count_ngrams(texts: list[str], labels: np.ndarray) -> pa.Table:
    counts = np.zeros((2, 1 << _HASH_BITS), np.min_scalar_type(len(texts)))
    for text, label in zip(texts, labels, strict=True):
        counts[label, _extract_ngrams(text)] += 1
    observed_grams = np.flatnonzero(counts[0] | counts[1])
    clean_counts, toxic_counts = counts[:, observed_grams].astype(np.int32)
    return pa.table(
        {
            "gram": observed_grams.astype(np.int32),
            "clean": clean_counts,
            "toxic": toxic_counts,
        }
    )


def _fit_shard(
    grams: np.ndarray,
    values: np.ndarray,
    costs: np.ndarray,
    prior: np.ndarray,
    texts: list[str],
    labels: np.ndarray,
) -> np.ndarray:
    """Fit an SVM on one shard and return a weight for each feature in ``values``, with the bias last."""
    mask = _build_ngram_mask(grams)
    feature_indices = (
        np.append(grams.searchsorted(_extract_ngrams(text, mask)), len(grams))
        for text in texts
    )
    examples = [(indices, values[indices]) for indices in feature_indices]
    return fit_svm(
        examples, 2 * labels[:, None] - 1, costs[labels], prior[:, None], _EPOCHS
    )[:, 0]


def _log_count_ratios(
    shards: Shards, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-grams whose counts differ significantly between classes, and their log-count ratios.

    Other n-grams would add noise proportional to text length. Smoothing is proportional to class size, because adding
    the same pseudocount to both classes would bias every rare n-gram towards the minority class.
    """
    classes = ("toxic", "clean")
    sum_exprs = [F.sum(name).alias(name) for name in classes]
    counts = checkpoint_and_release_shuffle(
        shards.apply(_count_ngrams, "gram int, clean int, toxic int")
        .groupBy("gram")
        .agg(*sum_exprs)
    )
    class_totals = {
        name: 1 + (total or 0)
        for name, total in counts.agg(*sum_exprs).first().asDict().items()
    }
    class_fractions = {
        name: total / sum(class_totals.values()) for name, total in class_totals.items()
    }

    def g_test_term(name: str) -> Column:
        expected = (col("toxic") + col("clean")) * class_fractions[name]
        return 2 * col(name) * log(greatest(col(name), lit(1)) / expected)

    g_statistic = g_test_term("toxic") + g_test_term("clean")
    log_toxic, log_clean = (
        log(col(name) / class_fractions[name] + _SMOOTHING) for name in classes
    )
    significant_df = (
        counts.filter(g_statistic > _MIN_CHI_SQUARED)
        .orderBy(g_statistic.desc(), "gram")
        .limit(max_features)
    )
    features = (
        significant_df.select("gram", (log_toxic - log_clean).alias("ratio"))
        .toArrow()
        .sort_by("gram")
    )
    return features["gram"].to_numpy().astype(np.uint32), features["ratio"].to_numpy()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 15_000,
    max_features: int = 100_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` ids per label, sampled by hash. Ids are not features.

    Labels other than 0 and 1, null ids and labels without a matching document are ignored, and examples are
    deduplicated. With no toxic examples every text scores 0; with only toxic examples every text scores 1.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col(key).alias("id"), sanitize_text(text).alias("text"))
    labelled_ids = labels.select(
        col(key).alias("id"), col(label).try_cast("int").alias("label")
    )
    sample_rank = row_number().over(
        Window.partitionBy("label", "lot").orderBy(xxhash64("id"), "id")
    )
    num_buckets = -(-max_examples // _BATCH_SIZE)
    sampled_df = (
        labelled_ids.filter(col("label").isin(0, 1))
        .distinct()
        .join(texts.select("id").distinct(), "id", "left_semi")
        .withColumn("lot", pmod(F.hash("id"), lit(num_buckets)))
        .withColumn("place", sample_rank)
        .filter(col("place") <= max_examples // num_buckets)
    )
    shards = Shards.deal(
        texts.join(
            broadcast(checkpoint_and_release_shuffle(sampled_df.select("id", "label"))),
            "id",
        ),
        _SHARD_CHARS,
    )
    class_counts = np.array(
        shards.examples.agg(
            *(count_if(col("label") == value) for value in (0, 1))
        ).first()
    )
    if not class_counts.all():
        return ToxicityModel(
            np.zeros(0, np.uint32), np.zeros(0), np.inf if class_counts[1] else -np.inf
        )

    grams, ratios = _log_count_ratios(shards, max_features)
    # Balance the class weights, and scale by the shard count so each shard represents the full training set.
    costs = _COST * shards.count * class_counts.mean() / class_counts
    values = np.append(ratios, _BIAS_VALUE).astype(np.float32)
    weights = np.zeros_like(values)
    for _ in range(min(_MIXING_ROUNDS, shards.count)):
        weights = shards.mean(
            partial(_fit_shard, grams, values, costs, weights), values.shape
        )
    weights *= values
    return ToxicityModel(grams, weights[:-1], float(weights[-1]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` from 0 to 1 without a shuffle. Above 0.5, the full text is more likely toxic than not.

    Only the text column is read. Null, empty and wordless texts are scored from the bias term alone.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "score", evaluate_once(map_values(sanitize_text(text), model.scorer, "double"))
    )
