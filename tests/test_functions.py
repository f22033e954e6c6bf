from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadbay.functions import casts, dates, text
from loadbay.schemas import SPARK_TYPES
from loadbay.session import using_settings
from tests.support import assert_rows, create_df


def assert_cases(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    df = create_df(spark, [(value,) for value in cases], f"value {input_type}")
    assert_rows(df.select("value", column_fn(F.col("value"))), cases.items())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_float64_casts_only_plain_numbers(spark, ansi):
    cases = {"-3": -3.0, " .5\n": 0.5, "4.": 4.0, "1e1": 10.0}
    cases |= dict.fromkeys(
        [None, "", "NA", "NaN", "Infinity", "3d", "0x1p3", "1_000", "1,000", "٣", "5 6"]
    )
    with using_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_cases(spark, casts.to_float64, cases)


@pytest.mark.parametrize(
    ("type_name", "fit", "unfit"),
    [
        (
            "INTEGER",
            {"+007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", " 1", "1\n", ""],
        ),
        ("FLOAT", {"-1.5E-3": -0.0015}, ["NaN", "1f", "1 "]),
        (
            "NUMERIC",
            {"1.": Decimal(1), ".1000000000": Decimal("0.1")},
            ["0.0000000001", "9" * 30, "1e3", "."],
        ),
        ("BOOLEAN", {"tRuE": True, "false": False}, ["t", "1", "truefalse"]),
        (
            "DATE",
            {"2020-02-29": date(2020, 2, 29)},
            ["2019-02-29", "2020-2-1", "2020", "0000-01-01"],
        ),
        (
            "TIMESTAMP",
            {"2018-03-11T02:30:00Z": datetime(2018, 3, 11, 2, 30)},
            ["2018-03-11T24:00:00Z", "2018-03-11"],
        ),
    ],
)
def test_parse_enforces_strict_format_per_type(spark, type_name, fit, unfit):
    assert_cases(
        spark,
        lambda value: casts.parse(value, SPARK_TYPES[type_name]),
        fit | dict.fromkeys(unfit),
    )


def test_equals_whole_number_allows_padding(spark):
    cases = {
        "1": True,
        " +001\r": True,
        "1.0": False,
        "10": False,
        "-1": False,
        "S1": False,
    }
    assert_cases(spark, lambda value: casts.equals_whole_number(value, 1), cases)


def test_year_prefix_does_not_parse_dates(spark):
    assert_cases(
        spark,
        dates.year_prefix,
        {"2019-13-45": "2019", "11/28/2016": "11/28/2016", "-1": "", None: None},
    )


def test_date_stamp_observes_daylight_saving(spark):
    cases = {
        datetime(2024, 1, 1, 2, 59): "20231231",
        datetime(2024, 1, 1, 3): "20240101",
        datetime(2024, 7, 1, 3, 59): "20240630",
        datetime(2024, 7, 1, 4): "20240701",
    }
    assert_cases(spark, dates.date_stamp, cases, "timestamp_ntz")


def test_seconds_between_ignores_session_time_zone_and_rounds_down(spark):
    start = F.expr("TIMESTAMP_NTZ '2018-03-11 01:30:00'")
    cases = {
        datetime(2018, 3, 11, 3, 30): 7200,
        datetime(2018, 3, 11, 1, 29, 59, 500_000): -1,
    }
    assert_cases(
        spark, lambda end: dates.seconds_between(start, end), cases, "timestamp_ntz"
    )


def test_delimiters_are_literal(spark):
    assert_cases(
        spark,
        lambda value: text.split_literal(value, ".|"),
        {"a.|.|b|.": ["a", "", "b|."], "": [""]},
    )


def test_quotes_are_stripped_before_crlf_pairs(spark):
    assert_cases(
        spark,
        text.strip_quotes_and_crlf,
        {'a\r"\nb': "ab", "\r\r\n\n": "\r\n", "a\rb\n": "a\rb\n"},
    )


def test_only_one_trailing_cr_is_dropped(spark):
    assert_cases(
        spark,
        text.drop_trailing_cr,
        {"ñ\r\r": "ñ\r", "\r": "", "a\rb": "a\rb", "a\r\x85": "a\r\x85"},
    )


def test_decoding_falls_back_to_latin_1(spark):
    cases = {
        "ñ".encode(): "ñ",
        b"\xf1": "ñ",
        b"\xef\xbb\xbf": "\ufeff",
        b"\xc0\x80": "À\x80",
        b"": "",
    }
    assert_cases(spark, text.decode, cases, "binary")
