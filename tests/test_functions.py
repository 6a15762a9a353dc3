import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ratemart.functions import dates, rates, text
from ratemart.session import session_settings
from tests.helpers import parse_date, create_dataframe, to_tuples


def round_half_away_from_zero(value: Fraction) -> int:
    return int(math.copysign(1, value)) * math.floor(abs(value) + Fraction(1, 2))


def test_quotients_round_exactly_at_every_magnitude(spark):
    rng = random.Random(1)
    pairs = [
        (a, b)
        for a in range(-40, 41)
        for b in (-160, -8, -3, 1, 2, 7, 160, 256, 6400, 2 * 10**7)
    ]
    pairs += [
        (rng.randrange(-(10**18), 10**18), rng.randrange(10**9, 10**18))
        for _ in range(500)
    ]
    pairs += [(10**11, 2 * 10**18 + offset) for offset in (-1, 0, 1)]
    result_df = create_dataframe(spark, pairs, "a bigint, b bigint").select(
        rates.rounded_quotient(F.col("a"), F.col("b"), 10**7)
    )
    assert to_tuples(result_df) == [
        (round_half_away_from_zero(Fraction(a * 10**7, b)),) for a, b in pairs
    ]


@pytest.mark.parametrize(
    ("figure", "left", "right", "expected"),
    [
        (rates.share_pct, 23, 160, 14.38),
        (rates.rate_per_100k, 1, 256, 390.63),
        (rates.rate_per_100k, 1, -256, -390.63),
        (rates.rate_per_100k, 1, 0, None),
        (rates.rate_per_100k, 1, None, None),
        (rates.period_rate, 1, 256, 390.62),
        (rates.period_rate, 1, 0, None),
        (rates.change_pct, 390.63, 10.0, 3806.3),
        (rates.change_pct, 1.83, 1.6, 14.38),
        (rates.change_pct, 5.0, -10.0, -150.0),
        (rates.change_pct, 5.0, 0.0, None),
    ],
)
def test_rate_and_percentage_metrics(spark, figure, left, right, expected):
    dtype = "double" if isinstance(left, float) else "bigint"
    df = create_dataframe(spark, [(left, right)], f"a {dtype}, b {dtype}")
    assert to_tuples(df.select(figure(F.col("a"), F.col("b")))) == [(expected,)]


def test_date_parsing_and_canonical_format_check(spark):
    expected = [
        ("2024-02-29", date(2024, 2, 29), True),
        ("0001-01-01", date.min, True),
        ("1582-10-10", date(1582, 10, 10), True),
        ("2024-2-3", date(2024, 2, 3), False),
        *(
            (invalid, None, False)
            for invalid in (
                None,
                "",
                "2023-02-29",
                "0000-01-01",
                "2024-02-03\n",
                "2024-02-3T",
                "2024",
            )
        ),
    ]
    df = create_dataframe(spark, [row[:1] for row in expected], "t string")
    assert (
        to_tuples(
            df.select("t", dates.parse_biz_date(df.t), dates.is_canonical_date(df.t))
        )
        == expected
    )


def test_normalizes_only_unambiguous_dates(spark):
    valid_dates = [
        "2024-02-03",
        "2024-2-3",
        "2024/02/03",
        " 2024-02-03 ",
        "2024-02-03 00:00:00",
        "2024/2/3T08:15",
    ]
    invalid_dates = [
        None,
        "",
        "45321",
        "03/02/2024",
        "2024/02/30",
        "2024-02-033",
        "2024-02-03 to 2024-02-04",
    ]
    df = create_dataframe(spark, zip(valid_dates + invalid_dates), "t string")
    assert (
        to_tuples(df.select(dates.normalize_date_string(df.t)))
        == [("2024-02-03",)] * 6 + [(None,)] * 7
    )


def test_date_range_selection():
    start_date = parse_date("2024-02-01")
    end_date = parse_date("2024-02-05")
    as_of = parse_date("2024-03-01")
    assert dates.select_dates(as_of=as_of) == dates.DateRange(
        parse_date("2024-02-29"), parse_date("2024-02-29")
    )
    assert dates.select_dates(end=end_date, as_of=as_of, days=2) == dates.DateRange(
        parse_date("2024-02-28"), parse_date("2024-02-28")
    )
    assert dates.select_dates(start_date) == dates.DateRange(start_date, start_date)
    assert end_date in dates.select_dates(start_date, end_date)
    assert dates.select_dates(end_date, start_date).is_empty


def test_timestamp_ntz_round_trip_ignores_session_time_zone(spark):
    # The first timestamp doesn't exist in New York because it falls in the daylight saving time gap.
    timestamps = [
        (datetime(2024, 3, 10, 2, 30, 0, 1),),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999),),
        (None,),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        round_trip_col = dates.utc_timestamp_to_ntz(
            dates.ntz_to_utc_timestamp(F.col("t"))
        )
        assert (
            to_tuples(
                create_dataframe(spark, timestamps, "t timestamp_ntz").select(
                    round_trip_col
                )
            )
            == timestamps
        )


def test_route_keys(spark):
    endpoints_df = create_dataframe(
        spark, [("A", "B"), ("A", None), (None, None), ("", " B")], "a string, b string"
    )
    keys_df = endpoints_df.select(
        text.route_key("a", "b"), text.route_key_strict("a", "b")
    )
    assert to_tuples(keys_df) == [
        ("A-B", "A-B"),
        ("A-", None),
        ("-", None),
        ("- B", "- B"),
    ]


@pytest.mark.parametrize(
    ("header", "name"),
    [
        (" a b\N{IDEOGRAPHIC SPACE}", "a_b"),
        ("x-y.z", "x_y_z"),
        ("1st", "col_1st"),
        ("２段", "col_２段"),
        ("a\tB", "a\tB"),
        ("9" * 70, "col_" + "9" * 56),
        ("𠮷" * 70, "𠮷" * 60),
        ("  ", ""),
    ],
)
def test_sanitizes_column_names(header, name):
    assert text.clean_name(header) == name


@pytest.mark.parametrize(
    ("dtype", "cases"),
    [
        ("string", {"NaN": "NaN", " 007 ": " 007 "}),
        (
            "bigint",
            {
                "9007199254740993": 2**53 + 1,
                "12.0": 12,
                "4e+12": 4 * 10**12,
                "12.5": None,
                "1e30": None,
            },
        ),
        (
            "double",
            {"1.5": 1.5, "1e-3": 0.001, "-inf": -math.inf, "NaN": None, "12d": None},
        ),
        (
            "decimal(12,2)",
            {
                "546.8399999999999": Decimal("546.84"),
                "1e20": None,
                "inf": None,
                "NaN": None,
            },
        ),
        ("boolean", {"True": True, "FALSE": False, "y": None}),
        ("date", {"2024-02-29": date(2024, 2, 29), "2024-02-30": None}),
        (
            "timestamp_ntz",
            {
                "2024-02-29 23:59:59.5": datetime(2024, 3, 1),
                "2024-02-29T10:00:00.499": datetime(2024, 2, 29, 10),
                "45321": None,
            },
        ),
    ],
)
def test_parse_value_returns_null_for_invalid_values(spark, dtype, cases):
    df = create_dataframe(spark, [(case,) for case in cases], "t string")
    assert dict(to_tuples(df.select("t", text.parse_value(df.t, dtype)))) == cases
