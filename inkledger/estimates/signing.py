"""Predict the probability that a newly opened document is signed within seven days.

The model is a table of log-odds: one per document kind (the first word of its name), plus an offset per owner. Both
are shrunk towards the mean when the sample is small. The number of kinds and owners grows with the data, so the model
is fitted with grouped aggregations and applied with joins, and never has to fit on a single machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    min_by,
    struct,
    substring_index,
    var_pop,
    when,
)

from inkledger.functions.values import all_not_null, is_signed
from inkledger.operators.joins import lookup_join
from inkledger.runs import DAY

SIGNING_HORIZON = 7 * DAY

# Pseudo-count of documents used to smooth each kind's rate towards the global rate.
KIND_PRIOR_DOCUMENTS = 10
# Prior variance of the per-owner offsets, on the log-odds scale.
OWNER_PRIOR_VARIANCE = 0.7


def label_opened_documents(feed: DataFrame) -> DataFrame:
    """Return ``opened``, the initial ``kind`` and ``user_id``, and ``label`` for each document not initially signed."""
    features = struct(
        "status", substring_index("document_name", " ", 1).alias("kind"), "user_id"
    )
    label = (
        (col("first_signed") <= col("opened") + SIGNING_HORIZON)
        .eqNullSafe(True)
        .cast("int")
    )
    return (
        feed.filter(all_not_null("id", "updated"))
        .groupBy("id")
        .agg(
            F.min("updated").alias("opened"),
            min_by(features, struct("updated", "change_id")).alias("opening"),
            F.min(when(is_signed(), col("updated"))).alias("first_signed"),
        )
        .select("id", "opened", "opening.*", label.alias("label"))
        .filter(~is_signed().eqNullSafe(True))
        .drop("status")
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def fit_model(training: DataFrame) -> DataFrame:
    """Fit on labelled documents and return rows of ``feature`` (average, kind or user_id), ``value`` and ``log_odds``.

    An owner's offset is their smoothed log-odds of signing minus the log-odds predicted by their document kinds.
    """
    global_rate = training.agg(
        ((count_if(col("label") == 1) + 0.5) / (count("*") + 1)).alias("rate")
    )
    prior = KIND_PRIOR_DOCUMENTS
    kind_rates = (
        training.filter(all_not_null("kind"))
        .groupBy("kind")
        .agg(F.sum("label").alias("signed"), count("*").alias("documents"))
        .select(
            "kind",
            (
                (col("signed") + global_rate.scalar() * prior)
                / (col("documents") + prior)
            ).alias("rate"),
        )
    )
    expected_rate = avg("rate")
    # Effective sample size, in documents, of a prior with OWNER_PRIOR_VARIANCE around the expected rate.
    prior_weight = 1 / (OWNER_PRIOR_VARIANCE * expected_rate * (1 - expected_rate))
    smoothed_rate = (F.sum("label") + expected_rate * prior_weight) / (
        count("*") + prior_weight
    )
    owner_offsets = (
        lookup_join(training.filter(all_not_null("user_id")), kind_rates, "kind")
        .withColumn("rate", coalesce("rate", global_rate.scalar()))
        .groupBy("user_id")
        .agg((_log_odds(smoothed_rate) - _log_odds(expected_rate)).alias("log_odds"))
    )
    return (
        global_rate.select(
            lit("average"), lit(None).cast("string"), _log_odds(col("rate"))
        )
        .union(kind_rates.select(lit("kind"), "kind", _log_odds(col("rate"))))
        .union(owner_offsets.select(lit("user_id"), "user_id", "log_odds"))
        .toDF("feature", "value", "log_odds")
    )


def score(documents: DataFrame, model: DataFrame) -> DataFrame:
    """Add each document's ``probability``. Unseen kinds fall back to the global rate, and unseen owners get no offset."""

    def get_coefficients(feature: str) -> DataFrame:
        return (
            model.filter(col("feature") == feature)
            .select("value", "log_odds")
            .toDF(feature, f"{feature}_odds")
        )

    global_log_odds = get_coefficients("average").agg(F.max("average_odds")).scalar()
    log_odds = coalesce("kind_odds", global_log_odds) + coalesce(
        "user_id_odds", lit(0.0)
    )
    joined = lookup_join(
        lookup_join(documents, get_coefficients("kind"), "kind"),
        get_coefficients("user_id"),
        "user_id",
    )
    return joined.select(*documents.columns, _sigmoid(log_odds).alias("probability"))


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the model and of a baseline that always predicts the mean label."""
    return scored.agg(
        count("*").alias("documents"),
        avg((col("probability") - col("label")) ** 2).alias("mean_squared_error"),
        var_pop("label").alias("constant_squared_error"),
    )
