"""Test column expressions against known values and Python's Unicode and time zone handling."""

import random
import re
import sys
import unicodedata
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from inkledger.functions import names, times, values
from inkledger.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP_NTZ, struct
from tests.support import make_df

PACIFIC = ZoneInfo("America/Los_Angeles")


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(function, input_values, data_type=STRING):
        df = make_df(
            spark, struct(value=data_type), [{"value": value} for value in input_values]
        )
        return df.select(function(col("value"))).toArrow().column(0).to_pylist()

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(function, cases, data_type=STRING):
        assert (
            dict(zip(cases, evaluate(function, list(cases), data_type), strict=True))
            == cases
        )

    return assert_cases


def test_clean_name(check):
    cases = {
        None: None,
        "": "",
        "x" * 100: "x" * 61,
        'a<b>c:d"e/f\\g|h?i*j.k l': "a_b_c_d_e_f_g_h_i_j_k_l",
        "Zoë's ﬁnal (2)": "Zoes_final_(2)",
        "a…b c／d": "a...b_cd",
        "a\N{NO-BREAK SPACE}b": "a b",
        "#" * 60 + "ab": "a",
        "李" * 5000 + "tail": "tail",
        "two\nlines": "twolines",
    }
    check(names.clean_name, cases)


def test_ascii_folding_matches_python_for_all_characters(evaluate):
    assigned_chars = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    texts = [
        ",".join(assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    expected = [
        "".join(filter(str.isascii, unicodedata.normalize("NFKD", text)))
        for text in texts
    ]
    assert evaluate(names.fold_to_ascii, texts) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(max_size=150), min_size=30, max_size=30))
def test_clean_name_enforces_max_length_and_allowed_characters(evaluate, texts):
    assert all(
        re.fullmatch(r"[-\w.() ]{0,61}", name, re.ASCII)
        for name in evaluate(names.clean_name, texts)
    )


def test_storage_key(check):
    def build_key(epoch):
        return names.storage_key(
            lit("Ann"), times.epoch_to_pacific_ntz(epoch), lit("Lease v1.2")
        )

    cases = {
        1714583472: "contracts/Ann/05-01-2024T10-11-12/Lease_v1_2.pdf",
        1730622600: "contracts/Ann/11-03-2024T01-30-00/Lease_v1_2.pdf",
        1730626200: "contracts/Ann/11-03-2024T01-30-00/Lease_v1_2.pdf",
        None: None,
    }
    check(build_key, cases, BIGINT)


def test_is_regular_key(check):
    cases = {
        "contracts/a/05-01-2024T10-11-12/x.pdf": True,
        "contracts/a/13-45-2024T99-11-12/.pdf": True,
        "contracts//05-01-2024T10-11-12/x.pdf": False,
        "contracts/a/b/05-01-2024T10-11-12/x.pdf": False,
        "contracts/a/05-01-2024T10-11-12/x.pdf\n": False,
        "contracts/a/05-01-2024T10-11-12/xxpdf": False,
    }
    check(names.is_regular_key, cases)


def test_pacific_timestamp_formatting_matches_zoneinfo(evaluate):
    dst_boundary_epochs = [
        transition + offset
        for transition in (1710064800, 1711877400, 1730624400)
        for offset in (-1, 0, 1)
    ]
    epochs = [
        0,
        *dst_boundary_epochs,
        *random.Random(1).sample(range(2**31 - 10**7), 500),
    ]
    local_times = [datetime.fromtimestamp(epoch, PACIFIC) for epoch in epochs]
    assert evaluate(times.batch_time_text, epochs, BIGINT) == [
        f"{ts:%m-%d-%Y %H:%M:%S}" for ts in local_times
    ]
    assert evaluate(times.snapshot_time_text, epochs, BIGINT) == [
        ts.isoformat(" ") for ts in local_times
    ]

    def round_trip(epoch):
        return times.epoch_seconds(
            times.parse_snapshot_time(times.snapshot_time_text(epoch))
        )

    assert evaluate(round_trip, epochs, BIGINT) == epochs


def test_out_of_range_epoch_returns_null(check):
    check(times.batch_time_text, {2**63 - 1: None, -(2**63): None}, BIGINT)


def test_parse_batch_time(check):
    invalid_inputs = [
        None,
        "",
        "bad",
        "02-30-2024 10:00:00",
        "5-1-2024 10:11:12",
        "05-01-2024 24:00:00",
        "05-01-2024",
    ]
    cases = {
        "05-01-2024 10:11:12": datetime(2024, 5, 1, 10, 11, 12),
        "03-31-2024 02:30:00": datetime(2024, 3, 31, 2, 30),
    }
    check(times.parse_batch_time, cases | dict.fromkeys(invalid_inputs))


def test_parse_snapshot_time(check):
    invalid_inputs = [
        None,
        "",
        "now",
        "2024-05-01",
        "2024-05-01T10:11:12",
        "2024-02-30 10:11:12-07:00",
    ]
    cases = {
        "2024-05-01 10:11:12-07:00": datetime(2024, 5, 1, 17, 11, 12),
        "2024-01-01 00:10:00+05:30": datetime(2023, 12, 31, 18, 40),
        " 2024-03-31 02:30:00 ": datetime(2024, 3, 31, 2, 30),
    }
    check(times.parse_snapshot_time, cases | dict.fromkeys(invalid_inputs))


def test_dst_transitions(check):
    kind_cases = {
        datetime(2024, 3, 10, 1, 59, 59): "plain",
        datetime(2024, 3, 10, 2): "skipped",
        datetime(2024, 3, 10, 3): "plain",
        datetime(2024, 11, 3, 0, 59, 59): "plain",
        datetime(2024, 11, 3, 1): "repeated",
        datetime(2024, 11, 3, 2): "plain",
        None: None,
    }
    check(times.clock_change_kind, kind_cases, TIMESTAMP_NTZ)
    utc_cases = {
        datetime(2024, 3, 10, 2): datetime(2024, 3, 10, 10),
        datetime(2024, 11, 3, 1): datetime(2024, 11, 3, 8),
    }
    check(times.pacific_to_utc, utc_cases, TIMESTAMP_NTZ)


def test_epoch_seconds_and_floor_div_round_toward_negative_infinity(check):
    cases = {
        datetime(1970, 1, 1, 0, 0, 1, 999999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 500000): -1,
    }
    check(times.epoch_seconds, cases, TIMESTAMP_NTZ)
    check(
        lambda number: times.floor_div(number, 7),
        {-8: -2, -7: -1, -1: -1, 0: 0, 6: 0, 7: 1},
        BIGINT,
    )


def test_integer_and_epoch_parsing(check):
    invalid_cases = dict.fromkeys(
        [None, "", "x", "1.5", "1e3", "\t5", "9223372036854775808", "٥"]
    )
    check(values.parse_whole_number, {" 12 ": 12, "-5": -5, "+007": 7} | invalid_cases)
    check(
        values.parse_epoch,
        {"0012": 12, " 12": None, "-5": None, "12\n": None} | invalid_cases,
    )


def test_boolean_parsing_and_formatting(check):
    check(
        values.parse_flag,
        {
            "True": True,
            " YES ": True,
            "1": True,
            "f": False,
            "0": False,
            "2": None,
            "": None,
        },
    )
    check(values.flag_text, {True: "True", False: "False", None: None}, BOOLEAN)
