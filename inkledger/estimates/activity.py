"""Detect anomalies in daily owner activity that suggest a broken extract or account misuse.

Each day from an owner's first signing onward is compared with their baseline: the eight weeks up to their last signing
before that day. The baseline is therefore frozen during inactivity, so a long gap never becomes the norm. All scores
are log-likelihood ratios in nats, and sum to the daily score:

* volume: the day's signing count against the expected count for that weekday. A spike is a ``burst`` and a drop is a
  ``silence``. Consecutive inactive days accumulate, so a long enough gap is detected even for a low-volume owner. The
  score is divided by the owner's baseline dispersion, which bulk sends increase;
* hours: the time-of-day distribution (``odd_hours``);
* addresses: logins from a new IP address, weighted by how rarely the owner's address changes (``new_address``).

A day on which total signings across all owners fall below half the expected count is an ``outage``.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    datediff,
    dayofweek,
    desc,
    explode,
    first,
    greatest,
    hour,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    percentile,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
)

from inkledger.functions.times import epoch_seconds, epoch_to_pacific_ntz
from inkledger.functions.values import (
    all_not_null,
    empty_to_null,
    is_signed,
    parse_whole_number,
)
from inkledger.operators.ordering import rank_within
from inkledger.session import checkpoint

BASELINE_WEEKS = 8
BAND_HOURS = 4
# Pseudo-count of active hours added to each owner's baseline, following the global time-of-day distribution.
PRIOR_HOURS = 10
# Pseudo-count of signings added to each weekday, so that sparse data doesn't create spurious weekly seasonality.
PRIOR_SIGNINGS = 5
# Prior probability that a login comes from a new IP address.
NEW_ADDRESS_PRIOR = 0.05
OUTAGE_SHARE = 0.5
# Likelihood-ratio thresholds for flagging a day as anomalous. Login data is sparse, so its threshold is lower.
UNUSUAL_ODDS, UNUSUAL_ADDRESS_ODDS = 10_000, 20

_BASELINE_DAYS = 7 * BASELINE_WEEKS
_BAND_COLUMNS = [f"band_{band}" for band in range(24 // BAND_HOURS)]
_SCORE_COMPONENTS = ["volume_score", "hours_score", "address_score"]


def get_signing_times(documents: DataFrame, feed: DataFrame) -> DataFrame:
    """Return distinct signings from the document table and the feed: ``owner_id``, ``id`` and Pacific ``signed_at``."""
    feed_signings = feed.filter(is_signed()).select(
        "user_id", "id", epoch_to_pacific_ntz(col("updated"))
    )
    signings = documents.select(
        "owner_id", "id", col("updated").alias("signed_at")
    ).union(feed_signings)
    return signings.filter(all_not_null(*signings.columns)).distinct()


def get_distinct_logins(snapshots: DataFrame) -> DataFrame:
    """Return distinct logins recorded in the snapshots: ``owner_id``, ``ip`` and Pacific ``logged_in_at``."""
    epoch = parse_whole_number(col("last_login"))
    logins = snapshots.select(
        "id", empty_to_null(col("ip")), epoch_to_pacific_ntz(when(epoch > 0, epoch))
    )
    columns = ("owner_id", "ip", "logged_in_at")
    return logins.toDF(*columns).filter(all_not_null(*columns)).distinct()


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    """Compute one count's log-likelihood ratio term. Assumes ``expected`` is positive wherever ``observed`` is."""
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _aggregate_owner_days(signings: DataFrame) -> DataFrame:
    """Count signings and each band's distinct active hours per owner and day. A bulk send counts as one active hour."""
    hour_bit = call_function("shiftleft", lit(1), hour("signed_at"))
    bands = [
        bit_count(shiftright("hours", index * BAND_HOURS) % 2**BAND_HOURS).alias(name)
        for index, name in enumerate(_BAND_COLUMNS)
    ]
    return (
        signings.groupBy("owner_id", col("signed_at").cast("date").alias("day"))
        .agg(F.count("*").alias("signings"), bit_or(hour_bit).alias("hours"))
        .select("owner_id", "day", "signings", *bands)
    )


def get_last_complete_day(feed: DataFrame) -> date | None:
    """Return the Pacific date preceding that of the feed's last delivery. Later days may look inactive due to missing data."""
    return feed.agg(
        epoch_to_pacific_ntz(epoch_seconds(F.max("received_at"))).cast("date") - 1
    ).first()[0]


def _build_global_baseline(owner_days: DataFrame, last_day: date | None) -> DataFrame:
    """Build a baseline across all owners, with one row per day estimated from the preceding weeks.

    Each row has the day's ``signings``, the expected count for its weekday (``usual``), that count normalized to around
    1 (``weight``), the cumulative weight (``clock``), and each band's share of active hours (``prior``).
    """
    daily_totals = owner_days.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in ("signings", *_BAND_COLUMNS))
    )
    end = coalesce(lit(last_day), F.max("day"))
    date_range = owner_days.agg(
        sequence(F.min("day"), greatest(F.max("day"), end)).alias("days"),
        end.alias("last_day"),
    )
    by_day = Window.orderBy("day")
    by_weekday = Window.partitionBy(dayofweek("day")).orderBy("day")
    band_hours = [
        coalesce(F.sum(band).over(by_day.rowsBetween(-_BASELINE_DAYS, -1)), lit(0)) + 1
        for band in _BAND_COLUMNS
    ]
    # A median of at least three values is robust to a day on which the extract failed.
    preceding_weeks = by_weekday.rowsBetween(-BASELINE_WEEKS, -1)
    median = when(
        F.count("*").over(preceding_weeks) >= 3,
        percentile("signings", 0.5).over(preceding_weeks),
    )
    level = col("usual") + PRIOR_SIGNINGS
    return (
        date_range.select(explode("days").alias("day"), "last_day")
        .join(daily_totals, "day", "left")
        .fillna(0)
        .withColumn("usual", median + 0.5)
        .withColumn(
            "weight",
            coalesce(level / avg(level).over(by_day.rowsBetween(-6, 0)), lit(1.0)),
        )
        .withColumn("clock", F.sum("weight").over(by_day))
        .withColumn(
            "clock_before_habit", lag("clock", _BASELINE_DAYS, 0.0).over(by_day)
        )
        .withColumn("prior", array(*(band / sum(band_hours) for band in band_hours)))
        .drop(*_BAND_COLUMNS)
    )


def _score_outages(global_baseline: DataFrame) -> DataFrame:
    count = col("signings")
    expected = col("usual")
    volume_score = (
        expected - count + _log_likelihood_ratio_term(count, expected)
    ).alias("volume_score")
    outages = global_baseline.filter(
        (expected > 1)
        & (count < expected * OUTAGE_SHARE)
        & (col("day") <= col("last_day"))
    )
    return outages.select(
        "day", "signings", expected.alias("expected_signings"), volume_score
    )


def _with_owner_baselines(
    owner_days: DataFrame, global_baseline: DataFrame
) -> DataFrame:
    """Fill in inactive days after each owner's first signing and add the baseline preceding each day as ``habit``."""
    # Window partitions are bounded: at most one row per owner and calendar day.
    by_owner = Window.partitionBy("owner_id").orderBy(unix_date("day"))
    trailing = by_owner.rangeBetween(1 - _BASELINE_DAYS, 0)
    count = col("signings")
    cumulative_weight = col("clock")
    total = F.sum(count).over(trailing)
    exposure = cumulative_weight - greatest(
        "clock_before_habit", first(cumulative_weight - col("weight")).over(by_owner)
    )
    history_days = least(
        datediff("day", first("day").over(by_owner)) + 1, lit(_BASELINE_DAYS)
    )
    # Dispersion is Pearson's chi-squared per day. A bulk-send pseudo-observation avoids underestimating it on short histories.
    chi_squared = (
        F.sum(count * count / col("weight")).over(trailing) * exposure / total
        - total
        + avg(count).over(trailing)
    )
    baseline = struct(
        total.alias("total"),
        exposure.alias("exposure"),
        greatest(chi_squared / history_days, lit(1.0)).alias("scatter"),
        array(*(F.sum(band).over(trailing) for band in _BAND_COLUMNS)).alias("hours"),
        cumulative_weight,
    )
    inactive_until = least(lead("day").over(by_owner) - 1, "last_day")
    is_active = col("day") == col("signed_on")
    return (
        owner_days.join(global_baseline, "day")
        .withColumns(
            {
                "habit": baseline,
                "until": greatest("day", inactive_until),
                "signed_on": col("day"),
            }
        )
        .withColumn("earlier_habit", lag("habit").over(by_owner))
        .withColumn("day", explode(sequence("signed_on", "until")))
        .select(
            "owner_id",
            "day",
            *(
                when(is_active, col(name)).otherwise(0).alias(name)
                for name in ("signings", *_BAND_COLUMNS)
            ),
            when(is_active, col("earlier_habit"))
            .otherwise(col("habit"))
            .alias("habit"),
        )
    )


def _score_signings(owner_days: DataFrame, global_baseline: DataFrame) -> DataFrame:
    global_baseline = broadcast(global_baseline.drop("signings"))
    count, weight, total, exposure = map(
        col, ("signings", "weight", "habit.total", "habit.exposure")
    )
    pooled_rate = (total + count) / (exposure + weight)
    rate_score = _log_likelihood_ratio_term(
        count, pooled_rate * weight
    ) + _log_likelihood_ratio_term(total, pooled_rate * exposure)
    inactivity_score = total * log1p((col("clock") - col("habit.clock")) / exposure)
    observed = [col(name) for name in _BAND_COLUMNS]
    expected = [
        col("habit.hours")[index] + col("prior")[index] * PRIOR_HOURS
        for index in range(len(_BAND_COLUMNS))
    ]
    hours_score = sum(
        _log_likelihood_ratio_term(obs, exp * col("scale"))
        for obs, exp in zip(observed, expected, strict=True)
    )
    return (
        _with_owner_baselines(owner_days, global_baseline)
        .join(global_baseline, "day")
        .withColumn("scale", sum(observed) / sum(expected))
        .select(
            "owner_id",
            "day",
            "signings",
            (total * weight / exposure).alias("expected_signings"),
            (
                when(count > 0, rate_score).otherwise(inactivity_score)
                / col("habit.scatter")
            ).alias("volume_score"),
            hours_score.alias("hours_score"),
        )
    )


def _score_logins(logins: DataFrame) -> DataFrame:
    # Window partitions are bounded: at most one row per owner and calendar day.
    by_owner = Window.partitionBy("owner_id")
    new_addresses = when(
        col("day") > F.min("day").over(by_owner), col("addresses")
    ).otherwise(0)
    other_new_addresses = F.sum("new_addresses").over(by_owner) - col("new_addresses")
    other_logins = F.sum("logins").over(by_owner) - col("new_addresses")
    probability = (other_new_addresses + NEW_ADDRESS_PRIOR) / other_logins
    return (
        logins.groupBy("owner_id", "ip")
        .agg(
            F.min("logged_in_at").cast("date").alias("day"),
            F.count("*").alias("logins"),
        )
        .groupBy("owner_id", "day")
        .agg(F.count("*").alias("addresses"), F.sum("logins").alias("logins"))
        .withColumn("new_addresses", new_addresses)
        .select(
            "owner_id",
            "day",
            "new_addresses",
            (-log(probability) * col("new_addresses")).alias("address_score"),
        )
        .filter(col("new_addresses") > 0)
    )


def score_days(
    signings: DataFrame, logins: DataFrame, last_day: date | None = None
) -> DataFrame:
    """Return the anomaly ``score`` and its components per owner and Pacific day. ``reason`` names the largest component.

    Inactive days are scored up to ``last_day``, which defaults to the last signing date. Outage rows have a null owner.
    """
    owner_days = checkpoint(_aggregate_owner_days(signings))
    global_baseline = checkpoint(_build_global_baseline(owner_days, last_day))
    max_component = greatest(*_SCORE_COMPONENTS)
    is_below_expected = col("signings") < col("expected_signings")
    reason = (
        when(col("owner_id").isNull(), "outage")
        .when(
            col("volume_score") == max_component,
            when(is_below_expected, "silence").otherwise("burst"),
        )
        .when(col("hours_score") == max_component, "odd_hours")
        .otherwise("new_address")
    )
    return (
        _score_signings(owner_days, global_baseline)
        .join(_score_logins(logins), ["owner_id", "day"], "full")
        .unionByName(_score_outages(global_baseline), allowMissingColumns=True)
        .fillna(0)
        .withColumns(
            {
                "score": sum(col(component) for component in _SCORE_COMPONENTS),
                "reason": reason,
            }
        )
    )


def rank_anomalous_days(scores: DataFrame) -> DataFrame:
    """Return days whose score meets the threshold for their reason, with a 1-based rank per reason as ``place``."""
    is_new_address = col("reason") == "new_address"
    threshold = when(is_new_address, math.log(UNUSUAL_ADDRESS_ODDS)).otherwise(
        math.log(UNUSUAL_ODDS)
    )
    ranked = rank_within(
        scores.filter(col("score") >= threshold),
        "reason",
        [desc("score"), "owner_id", "day"],
    )
    return ranked.select(
        "reason", (col("rank") + 1).alias("place"), *scores.drop("reason").columns
    )
