import sys
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kitledger.functions import dates, readings, text
from kitledger.operators.windows import build_weekly_windows
from kitledger.schemas import BIGINT
from tests.builders import make_df, collect_sorted


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(request, spark, configure):
    """Return a helper that evaluates a column expression on input strings in a non-UTC session time zone."""
    configure(
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )

    def evaluate(expression, texts):
        df = make_df(spark, "text string", [(value,) for value in texts])
        return dict(df.select("text", expression(F.col("text"))).collect())

    return evaluate


def test_read_integer_accepts_only_in_range_ascii_digits_with_optional_sign(apply):
    expected = {"007": 7, "+2": 2, "-0": 0, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        ["2147483648", "2.5", "2.0", " 2", "2\n", "1e3", "٣", "", "+", None]
    )
    assert apply(readings.read_integer, expected) == expected
    assert apply(lambda raw: readings.read_integer(raw, BIGINT), ["2147483648"]) == {
        "2147483648": 2**31
    }


def test_read_money_rounds_half_up_and_returns_null_on_overflow_or_malformed_input(
    apply,
):
    expected = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        "99999999.994": "99999999.99",
    }
    expected = {raw: Decimal(value) for raw, value in expected.items()}
    expected |= dict.fromkeys(
        ["99999999.995", "100000000.00", "12,50", ".5", "5.", "1e2", "R$ 5", "NaN"]
    )
    assert apply(readings.read_money, expected) == expected


def test_parse_timestamp_returns_null_for_invalid_or_incomplete_input(apply):
    expected = {"1970-01-01 00:00:01": 1_000_000, "1970-01-01 00:00:00.5": 500_000}
    expected |= dict.fromkeys(
        [
            "2023-02-29 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01",
            "2024-01-01T10:00:00",
        ]
    )
    expected |= dict.fromkeys(
        ["2024-01-01 10:00:00.1234567", "0000-01-01 00:00:00", "01/02/2024 10:00"]
    )
    assert (
        apply(lambda raw: F.unix_micros(readings.parse_timestamp(raw)), expected)
        == expected
    )


def test_parse_timestamp_applies_source_time_zone(apply):
    def get_offset(raw):
        return F.unix_seconds(
            readings.parse_timestamp(raw, "America/Sao_Paulo")
        ) - F.unix_seconds(readings.parse_timestamp(raw))

    assert apply(get_offset, ["2024-03-05 00:01:00"]) == {
        "2024-03-05 00:01:00": 3 * 3600
    }


def test_day_week_and_month_truncation_uses_utc(apply):
    def truncate_to_periods(raw):
        timestamp = readings.parse_timestamp(raw)
        return F.array(
            dates.utc_day(timestamp),
            dates.utc_week(timestamp),
            dates.utc_month(timestamp),
        )

    assert apply(
        truncate_to_periods, ["2024-03-31 23:59:59.999999", "1969-12-31 23:59:59.5"]
    ) == {
        "2024-03-31 23:59:59.999999": [
            date(2024, 3, 31),
            date(2024, 3, 25),
            date(2024, 3, 1),
        ],
        "1969-12-31 23:59:59.5": [
            date(1969, 12, 31),
            date(1969, 12, 29),
            date(1969, 12, 1),
        ],
    }


def test_strip_trims_exactly_the_unicode_whitespace_set(apply):
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
        - separators
    )
    expected = {
        f"{text.WHITE_SPACE}a\xa0b{text.WHITE_SPACE}": "a\xa0b",
        " \t": "",
        "à🎁 ": "à🎁",
        None: None,
    }
    assert apply(text.strip, expected) == expected


def test_missing_to_null_requires_exact_marker_match(apply):
    expected = {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        "na": "na",
        " NA": " NA",
        "None": "None",
        " ": " ",
    }
    assert apply(text.missing_to_null, expected) == expected


def test_case_is_folded_for_ascii_letters_only(apply):
    assert apply(text.clean_code, [" são\t", " "]) == {" são\t": "SãO", " ": None}
    assert apply(text.clean_tag, ["ÉX"]) == {"ÉX": "Éx"}


def test_weekly_windows_clip_to_end_date_and_handle_empty_range(spark):
    windows = build_weekly_windows(spark, date(2021, 2, 1), date(2021, 2, 16))
    assert collect_sorted(windows.select(dates.window_label())) == [
        ("2021-02-01_to_2021-02-07",),
        ("2021-02-08_to_2021-02-14",),
        ("2021-02-15_to_2021-02-16",),
    ]
    assert build_weekly_windows(spark, date(2021, 2, 1), date(2021, 1, 1)).isEmpty()
