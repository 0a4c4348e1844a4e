"""Test approximate queries against exact results, and models against held-out or synthetic data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import groupby
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from inkledger import Inputs
from inkledger.estimates import activity, forecast, queries, signing, sketches
from inkledger.runs import DAY
from tests.support import (
    assert_tables_equal,
    make_df,
    sorted_rows,
    sample_folder,
    write_inputs,
)

TRAINING_END = 1729555200
TEST_END = 1730419200


def table(inputs: Inputs, name: str) -> list[dict]:
    return pq.read_table(f"{inputs.folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build a skewed feed (one owner has a third of the rows) whose owner and delay cardinalities exceed sketch capacity."""
    rng = random.Random(1)
    owners = ["service"] * 20_000 + [
        f"busy{n}" for n in range(50) for _ in range(30 + 3 * n)
    ]
    owners += [f"rare{n}" for n in range(35_000)]
    changes = [
        {
            "id": f"d{rng.randrange(50_000)}",
            "user_id": owner,
            "status": "signed",
            "updated": TRAINING_END - int(rng.paretovariate(1) * 1000),
            "received_at": datetime(2024, 10, rng.choice([1, 2, 3, 9, 20])),
        }
        for owner in rng.sample(owners, len(owners))
    ]
    stored_rows = [{"id": f"d{n}"} for n in range(10_000)]
    folder = write_inputs(
        tmp_path_factory.mktemp("crowded"),
        document_feed=changes,
        stored_documents=stored_rows,
    )
    return Inputs(spark, folder)


@pytest.fixture(params=["sample", "awkward", "crowded"])
def inputs(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, inputs):
    changes = table(inputs, "document_feed")
    estimates = queries.approx_weekly_distinct(spark, inputs).collect()
    assert sorted(row.received_on for row in estimates) == sorted(
        {row["received_at"].date() for row in changes}
    )
    for row in estimates:
        for period, days in (("day", 1), ("week", 7)):
            window_rows = [
                change
                for change in changes
                if 0 <= (row.received_on - change["received_at"].date()).days < days
            ]
            for metric, column in (("documents", "id"), ("owners", "user_id")):
                exact_count = len({change[column] for change in window_rows} - {None})
                assert row[f"{period}_{metric}"] == pytest.approx(
                    exact_count, rel=0.05, abs=2
                )


def test_upserting_overlapping_sketches_matches_full_recompute(
    spark, warehouse, awkward
):
    feed_df = awkward["document_feed"]
    sketches.upsert_daily_sketches(warehouse, feed_df.filter("change_id < 300"))
    merged_df = sketches.upsert_daily_sketches(
        warehouse, feed_df.filter("change_id > 200")
    )
    assert_tables_equal(
        sketches.estimate_weekly_distinct(merged_df),
        queries.approx_weekly_distinct(spark, awkward),
    )


def test_delay_percentiles_are_within_rank_error_bound(spark, inputs):
    delays = defaultdict(list)
    for row in table(inputs, "document_feed"):
        if row["status"] is not None and row["updated"] is not None:
            delays[row["status"]].append(
                int(row["received_at"].replace(tzinfo=UTC).timestamp()) - row["updated"]
            )
    estimates = sorted_rows(queries.approx_arrival_delay(spark, inputs))
    assert [row[:3] for row in estimates] == [
        (s, p, len(delays[s])) for s in sorted(delays) for p in (50, 90, 95, 99)
    ]
    for status, percentile, record_count, delay in estimates:
        sorted_delays = sorted(delays[status])
        assert delay in sorted_delays
        assert (
            bisect_left(sorted_delays, delay)
            <= (percentile / 100 + 0.002) * record_count + 1
        )
        assert (
            bisect_right(sorted_delays, delay)
            >= (percentile / 100 - 0.002) * record_count - 1
        )


def test_heavy_hitters_include_all_frequent_owners_and_exclude_rare_ones(spark, inputs):
    exact_counts = Counter(
        row["user_id"]
        for row in table(inputs, "document_feed")
        if row["user_id"] is not None
    )
    total = exact_counts.total()
    estimates = sorted_rows(queries.approx_heavy_owners(spark, inputs))
    assert {
        owner for owner, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in estimates}
    for owner, estimated_rows, total_rows in estimates:
        assert (
            exact_counts[owner]
            >= 0.001 * total
            >= abs(estimated_rows - exact_counts[owner])
        )
        assert total_rows == total


def test_membership_filter_has_no_false_negatives_and_few_false_positives(
    spark, inputs
):
    incoming_ids = {row["id"] for row in table(inputs, "document_feed")} - {None}
    stored_ids = {row["id"] for row in table(inputs, "stored_documents")}
    results = sorted_rows(queries.approx_already_loaded(spark, inputs))
    assert [doc_id for doc_id, _ in results] == sorted(incoming_ids)
    positive_ids = {
        doc_id for doc_id, maybe_loaded in results if maybe_loaded is not False
    }
    assert incoming_ids & stored_ids <= positive_ids
    assert len(positive_ids - stored_ids) <= 0.02 * len(incoming_ids - stored_ids) + 5


def test_volume_model_matches_least_squares_fit(spark):
    counts = np.random.default_rng(1).poisson(np.linspace(0.3, 5, 35))
    start = date(2024, 7, 3)
    timestamps = [
        datetime(2024, 7, 3, 12) + timedelta(days=day)
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    documents_df = make_df(
        spark,
        "stored_documents",
        [{"owner_id": "u", "updated": ts} for ts in timestamps],
    )
    design_matrix = np.array([[*np.eye(7)[day % 7], day] for day in range(42)])
    expected = (
        design_matrix[35:] @ np.linalg.lstsq(design_matrix[:35], counts, rcond=None)[0]
    )
    forecast_df = forecast.forecast_volume(
        forecast.fit_volume(documents_df, start, 5), start + timedelta(days=35)
    )
    assert [
        value for _, value in sorted_rows(forecast_df, "forecast_date", "forecast")
    ] == pytest.approx(expected)


def opened_by_brute_force(changes: list[dict]) -> dict[str, tuple]:
    changes_by_id = defaultdict(list)
    for row in changes:
        if row["id"] is not None and row["updated"] is not None:
            changes_by_id[row["id"]].append(row)
    documents = {}
    for doc_id, rows in changes_by_id.items():
        first_row = min(rows, key=lambda row: (row["updated"], row["change_id"]))
        label = any(
            row["status"] == "signed"
            and row["updated"] <= first_row["updated"] + 7 * DAY
            for row in rows
        )
        if first_row["status"] != "signed":
            kind = (
                None
                if first_row["document_name"] is None
                else first_row["document_name"].partition(" ")[0]
            )
            documents[doc_id] = (first_row["updated"], kind, int(label))
    return documents


def test_labeled_documents_match_reference_implementation(awkward, awkward_rows):
    actual = sorted_rows(
        signing.label_opened_documents(awkward["document_feed"]),
        "id",
        "opened",
        "kind",
        "label",
    )
    assert {row[0]: row[1:] for row in actual} == opened_by_brute_force(
        awkward_rows["document_feed"]
    )


def test_signing_model_matches_or_beats_per_kind_baseline_on_holdout(spark):
    inputs = Inputs(spark, sample_folder("sf0.1"))
    documents = opened_by_brute_force(table(inputs, "document_feed"))
    labels_by_kind = defaultdict(list)
    for opened, kind, label in documents.values():
        if opened < TRAINING_END:
            labels_by_kind[kind].append(label)
    overall_rate = fmean(label for group in labels_by_kind.values() for label in group)
    rate_by_kind = {
        kind: fmean(group)
        for kind, group in labels_by_kind.items()
        if kind is not None and len(group) >= 30
    }

    scores = dict(
        sorted_rows(queries.predict_signing(spark, inputs), "id", "probability")
    )
    assert set(scores) == {
        doc_id for doc_id, (opened, _, _) in documents.items() if opened >= TRAINING_END
    }
    holdout = [
        (scores[doc_id], *documents[doc_id][1:])
        for doc_id in scores
        if documents[doc_id][0] < TEST_END
    ]
    assert len(holdout) > 1000
    brier_score = fmean((score - label) ** 2 for score, _, label in holdout)
    assert brier_score <= fmean(
        (rate_by_kind.get(kind, overall_rate) - label) ** 2
        for _, kind, label in holdout
    )


def test_signing_scores_have_no_leakage_from_events_after_opening(
    spark, tmp_path, awkward, awkward_rows
):
    scores = sorted_rows(queries.predict_signing(spark, awkward))
    opened_by_id = {doc_id: opened for doc_id, opened, _ in scores}
    truncated_feed = [
        row
        for row in awkward_rows["document_feed"]
        if row["updated"] == opened_by_id.get(row["id"], row["updated"])
    ]
    truncated_feed_scores = sorted_rows(
        queries.predict_signing(
            spark, write_inputs(tmp_path, document_feed=truncated_feed)
        )
    )
    assert scores and all(0 <= score <= 1 for _, _, score in scores)
    assert [row[2] for row in truncated_feed_scores] == pytest.approx(
        [row[2] for row in scores]
    )


def october_dates(first_day: int, last_day: int) -> list[date]:
    return [date(2024, 10, day) for day in range(first_day, last_day + 1)]


def test_detects_exactly_the_injected_anomalies_with_correct_reasons(spark):
    anomalies = {(f"u{n}", date(2024, 10, 9)): "burst" for n in range(10, 40)}
    anomalies |= {("u0", day): "silence" for day in october_dates(1, 31)} | {
        ("u1", day): "silence" for day in october_dates(3, 31)
    }
    anomalies |= {
        ("u2", date(2024, 10, 15)): "silence",
        ("u3", date(2024, 10, 22)): "odd_hours",
    }
    anomalies |= {
        ("u4", date(2024, 10, 29)): "new_address",
        (None, date(2024, 10, 5)): "outage",
    }
    rng, signings, logins = random.Random(1), [], []
    for owner in (f"u{n}" for n in range(40)):
        for day in (
            datetime(2024, 8, 1) + timedelta(days=offset) for offset in range(92)
        ):
            anomaly = anomalies.get(
                (owner, day.date()), anomalies.get((None, day.date()))
            )
            baseline_count = (
                rng.randint(10, 14) if day.weekday() < 5 else rng.randint(3, 4)
            )
            for n in range(
                {"burst": 70, "silence": 0, "outage": 0}.get(anomaly, baseline_count)
            ):
                signings.append(
                    (
                        owner,
                        day.replace(hour=n % 4 + (0 if anomaly == "odd_hours" else 8)),
                    )
                )
            logins.append(
                (owner, "elsewhere" if anomaly == "new_address" else "office", day)
            )
    scores_df = activity.score_days(
        spark.createDataFrame(signings, "owner_id string, signed_at timestamp_ntz"),
        spark.createDataFrame(
            logins, "owner_id string, ip string, logged_in_at timestamp_ntz"
        ),
    )
    assert {
        (row.owner_id, row.day): row.reason
        for row in activity.rank_anomalous_days(scores_df).collect()
    } == anomalies


def test_inactivity_is_eventually_flagged_for_infrequent_signer_but_not_one_off_bulk_sender(
    spark,
):
    start = datetime(2024, 6, 1, 9)
    signings = [
        ("rare", start + timedelta(days=offset)) for offset in range(0, 60, 2)
    ] + [("once", start)] * 40
    scores_df = activity.score_days(
        spark.createDataFrame(signings, "owner_id string, signed_at timestamp_ntz"),
        spark.createDataFrame(
            [], "owner_id string, ip string, logged_in_at timestamp_ntz"
        ),
        last_day=date(2024, 9, 30),
    )
    anomalies = sorted_rows(
        activity.rank_anomalous_days(scores_df), "day", "owner_id", "reason"
    )
    assert {row[1:] for row in anomalies} == {("rare", "silence")}
    assert date(2024, 8, 10) < anomalies[0][0] < date(2024, 8, 31) and anomalies[-1][
        0
    ] == date(2024, 9, 30)


def test_anomaly_ranking_is_ordered_with_finite_scores_on_edge_case_inputs(
    spark, awkward
):
    ranking = sorted_rows(
        queries.unusual_owner_activity(spark, awkward), "reason", "place", "score"
    )
    assert ranking
    for _, rows in groupby(ranking, key=lambda row: row[0]):
        _, ranks, scores = zip(*rows, strict=True)
        assert list(ranks) == list(range(1, len(ranks) + 1))
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )


def test_persisted_sketches_avoid_reprocessing_earlier_days(spark, warehouse, sample):
    feed_df = sample["document_feed"]
    old_df = feed_df.filter("received_at < '2024-10-20 12:00'")
    new_df = feed_df.filter("received_at >= '2024-10-20'")
    altered_df = feed_df.filter("received_at < '2024-10-20'").withColumn(
        "id", feed_df.change_id.cast("string")
    )
    queries.approx_weekly_distinct(
        spark, sample.replacing({"document_feed": lambda: old_df}), into=warehouse
    )
    next_inputs = sample.replacing({"document_feed": lambda: new_df.union(altered_df)})
    incremental_df = queries.approx_weekly_distinct(spark, next_inputs, into=warehouse)
    full_df = queries.approx_weekly_distinct(spark, sample)
    for actual, expected in zip(
        sorted_rows(incremental_df), sorted_rows(full_df), strict=True
    ):
        assert actual[0] == expected[0] and actual[1:] == pytest.approx(
            expected[1:], rel=0.02
        )


def test_saved_model_reproduces_scores_without_training_data(spark, warehouse, sample):
    scores_df = queries.predict_signing(spark, sample, into=warehouse)
    expected = scores_df.toArrow()
    recent_df = sample["document_feed"].join(scores_df, "id", "left_semi")
    scoring_inputs = sample.replacing({"document_feed": lambda: recent_df})
    assert_tables_equal(
        queries.predict_signing(
            spark, scoring_inputs, into=warehouse, saved_model=True
        ),
        expected,
    )
