"""Named queries that compute estimates from a folder of input tables.

Summaries and models overwrite those in the ``into`` warehouse. If it is omitted, they are written to a new warehouse.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inkledger.estimates import activity, forecast, signing, sketches
from inkledger.functions.values import all_not_null
from inkledger.operators.bloom import build_filter, probe_filter
from inkledger.runs import DAY, DUE_RUN, LAST_MERGED_RUN, Run, parse_load_date
from inkledger.session import checkpoint
from inkledger.sources.inputs import Inputs, Source
from inkledger.warehouse import Warehouse

VOLUME_TRAINING_WEEKS = 12
SIGNING_TEST_DAYS = 10


def approx_weekly_distinct(
    spark: SparkSession, source: Source, *, into: Warehouse | None = None
) -> DataFrame:
    """Update the daily sketches and use them to estimate distinct documents and owners per day and week."""
    warehouse = Warehouse.or_fresh(spark, into)
    changes = sketches.get_incremental_changes(
        warehouse, Inputs.of(spark, source)["document_feed"]
    )
    return sketches.estimate_weekly_distinct(
        sketches.upsert_daily_sketches(warehouse, changes)
    )


def approx_arrival_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate arrival delay percentiles for the change feed, to help size the lookback window."""
    return sketches.estimate_arrival_delays(Inputs.of(spark, source)["document_feed"])


def approx_heavy_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Find owners that account for at least 0.2 percent of the change feed, using a bounded-size sketch."""
    return sketches.find_frequent_owners(Inputs.of(spark, source)["document_feed"])


def approx_already_loaded(
    spark: SparkSession, source: Source, *, into: Warehouse | None = None
) -> DataFrame:
    """Publish a Bloom filter of the stored ids and probe it with the feed's ids. False means definitely new."""
    inputs = Inputs.of(spark, source)
    bloom = Warehouse.or_fresh(spark, into).publish(
        "stored_id_filter", build_filter(inputs["stored_documents"], "id")
    )
    incoming_ids = (
        inputs["document_feed"].select("id").filter(all_not_null("id")).distinct()
    )
    return probe_filter(incoming_ids, "id", bloom, "maybe_stored")


def forecast_owner_volume(
    spark: SparkSession,
    source: Source,
    run: Run = LAST_MERGED_RUN,
    *,
    into: Warehouse | None = None
) -> DataFrame:
    """Fit and publish per-owner volume models on the last twelve full weeks, and forecast the run's week."""
    run_date = parse_load_date(run.date).date()
    monday = run_date - timedelta(days=run_date.weekday())
    documents = Inputs.of(spark, source)["stored_documents"]
    models = forecast.fit_volume(
        documents,
        monday - timedelta(weeks=VOLUME_TRAINING_WEEKS),
        VOLUME_TRAINING_WEEKS,
    )
    return forecast.forecast_volume(
        Warehouse.or_fresh(spark, into).publish("owner_volume_models", models), monday
    )


def predict_signing(
    spark: SparkSession,
    source: Source,
    run: Run = DUE_RUN,
    *,
    into: Warehouse | None = None,
    saved_model: bool = False
) -> DataFrame:
    """Publish a model that predicts signing within seven days, and score documents opened after the training period.

    The holdout set is the last ten days of documents whose seven-day horizon ended before the run date. The holdout
    error is also published. With ``saved_model``, reuse the model in the warehouse instead of training a new one.
    """
    test_end = run.window_end // DAY * DAY - signing.SIGNING_HORIZON
    warehouse = Warehouse.or_fresh(spark, into)
    documents = checkpoint(
        signing.label_opened_documents(Inputs.of(spark, source)["document_feed"])
    )
    in_training = col("opened") < test_end - SIGNING_TEST_DAYS * DAY
    if not saved_model:
        warehouse.publish(
            "signing_model", signing.fit_model(documents.filter(in_training))
        )
    scored = signing.score(
        documents.filter(~in_training), warehouse.published("signing_model")
    )
    warehouse.publish(
        "signing_model_error", signing.evaluate(scored.filter(col("opened") < test_end))
    )
    return scored.select("id", "opened", "probability")


def unusual_owner_activity(
    spark: SparkSession, source: Source, *, into: Warehouse | None = None
) -> DataFrame:
    """Score daily activity against each owner's baseline volume, hours and login IPs, and rank all anomalies."""
    inputs = Inputs.of(spark, source)
    signings = activity.get_signing_times(
        inputs["stored_documents"], inputs["document_feed"]
    )
    logins = activity.get_distinct_logins(inputs["user_snapshots"])
    last_day = activity.get_last_complete_day(inputs["document_feed"])
    scores = activity.score_days(signings, logins, last_day)
    return activity.rank_anomalous_days(
        Warehouse.or_fresh(spark, into).publish("owner_day_scores", scores)
    )
