"""Linear classifiers on sparse features, trained per shard on the executors and then averaged."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64

from inkledger.llm.frames import checkpoint_and_release_shuffle

# A sparse feature vector: unique feature indices and their values.
Example = tuple[np.ndarray, np.ndarray]


def fit_svm(
    examples: Sequence[Example],
    targets: np.ndarray,
    costs: np.ndarray,
    prior: np.ndarray,
    epochs: int,
) -> np.ndarray:
    """Fit a linear SVM for each column of +1/-1 ``targets`` and return the weights, with one row per feature.

    Each SVM uses squared hinge loss and is trained by dual coordinate descent (Hsieh et al., 2008). ``costs`` weights
    each example's loss against the regularisation term, which penalises the weights' distance from ``prior``.
    """
    weights = prior.astype(np.float32)
    duals = np.zeros(targets.shape, np.float32)
    targets = targets.astype(np.float32)
    damping = (0.5 / costs).tolist()
    rng = np.random.default_rng(0)
    curvature = [
        float(values @ values) + damping_term
        for (_, values), damping_term in zip(examples, damping, strict=True)
    ]
    for _ in range(epochs):
        for i in rng.permutation(len(examples)).tolist():
            (features, values), target, dual = examples[i], targets[i], duals[i]
            active_weights = weights.take(features, axis=0)
            step = np.maximum(
                (1 - target * (values @ active_weights) - damping[i] * dual)
                / curvature[i],
                -dual,
            )
            if step.any():
                dual += step
                weights[features] = active_weights + values[:, None] * (step * target)
    return weights


@dataclass(frozen=True)
class Shards:
    """Examples (``text``, ``label``) hash-partitioned by text into ``count`` shards, each sized for one task."""

    examples: DataFrame
    count: int

    @classmethod
    def deal(cls, examples: DataFrame, shard_chars: int) -> "Shards":
        """Create shards of about ``shard_chars`` characters, deduplicating examples to avoid skew and training bias."""
        examples = checkpoint_and_release_shuffle(
            examples.select("text", "label").distinct()
        )
        total_chars = examples.agg(F.sum(length("text") + 1)).first()[0] or 0
        return cls(examples, total_chars // shard_chars + 1)

    def apply(
        self, func: Callable[[list[str], np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's texts and labels, sorted for determinism, and return the combined rows."""

        def process_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
            return func(shard["text"].to_pylist(), shard["label"].to_numpy())

        sharded_df = self.examples.withColumn(
            "shard", pmod(xxhash64("text"), lit(self.count))
        )
        # Set the partition count explicitly so that AQE doesn't coalesce small but slow shards into one task.
        return (
            sharded_df.repartition(4 * self.count, "shard")
            .groupBy("shard")
            .applyInArrow(process_shard, schema)
        )

    def mean(
        self,
        func: Callable[[list[str], np.ndarray], np.ndarray],
        shape: tuple[int, ...],
    ) -> np.ndarray:
        """Average the arrays of the given shape that ``func`` returns per shard, weighted by example count."""

        def compute_weighted_entries(texts: list[str], labels: np.ndarray) -> pa.Table:
            values = func(texts, labels).ravel()
            nonzero_indices = np.flatnonzero(values)
            return pa.table(
                {
                    "cell": nonzero_indices,
                    "value": values[nonzero_indices].astype(float) * len(texts),
                }
            )

        sums = (
            self.apply(compute_weighted_entries, "cell long, value double")
            .groupBy("cell")
            .agg(F.sum("value").alias("sum"))
            .toArrow()
        )
        mean = np.zeros(shape, np.float32)
        mean.flat[sums["cell"].to_numpy()] = sums["sum"].to_numpy() / max(
            1, self.examples.count()
        )
        return mean
