"""Test run parameters and the checkpoint directory."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from inkledger import Run
from inkledger.runs import load_dates
from inkledger.session import materialize, get_checkpoint_dir
from tests.support import sorted_rows


def test_run_defaults_to_scheduled_time_and_one_day_lookback():
    run = Run.on("20241108")
    assert (run.time, run.window_start, run.window_end) == (
        datetime(2024, 11, 8, 8, 10),
        1730966400,
        1731052800,
    )


def test_window_bounds_are_exclusive(spark):
    run = Run.on("20241108", lookback_days=7)
    epochs_df = spark.createDataFrame(
        [1730448000, 1730448001, 1731052799, 1731052800, None], "bigint"
    )
    assert sorted_rows(epochs_df.filter(run.covers(col("value")))) == [
        (1730448001,),
        (1731052799,),
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        {"date": "2024118"},
        {"date": "20240230"},
        {"date": "20241108", "lookback_days": 0},
        {"date": "20241108", "time": datetime(2024, 11, 8, tzinfo=UTC)},
    ],
)
def test_rejects_invalid_parameters(arguments):
    with pytest.raises(ValueError):
        Run.on(**arguments)


def test_load_dates():
    assert load_dates("20240228", "20240301") == ["20240228", "20240229", "20240301"]
    with pytest.raises(ValueError):
        load_dates("20240301", "20240228")


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
