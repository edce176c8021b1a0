from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import md5

from pyspark.sql.functions import col, date_sub

from almoner.functions import dates, keys, money, values
from almoner.operators.frames import create_small_df
from tests.support import AS_OF, CONTRACT, to_multiset, day, parse_timestamp


def assert_cases(spark, func, arg_types, cases):
    """Check a column function against cases of the form ``(*args, expected)``."""
    schema = ", ".join(
        f"c{position} {data_type}" for position, data_type in enumerate(arg_types)
    )
    input_df = create_small_df(spark, [case[:-1] for case in cases], schema)
    results = input_df.select("*", func(*map(col, input_df.columns))).collect()
    assert [tuple(row) for row in results] == cases


def test_age_counts_completed_years(spark):
    cases = [
        (day("2000-06-15"), day("2018-06-14"), 17),
        (day("2000-06-15"), day("2018-06-15"), 18),
        (day("2004-02-29"), day("2022-02-28"), 17),
        (day("2004-02-29"), day("2022-03-01"), 18),
        (day("2030-01-01"), day("2026-10-01"), -3),
        (day("2027-09-30"), day("2026-10-01"), 0),
        (None, day("2026-10-01"), None),
    ]
    assert_cases(spark, dates.completed_years, ["date", "date"], cases)


def test_date_at_age_returns_first_day_of_that_age(spark):
    birth_dates_df = create_small_df(
        spark,
        [(date(1999, 12, 25) + timedelta(days=n),) for n in range(440)],
        "birth date",
    )
    for age in (1, 4, 18, 100):
        birthday = dates.date_at_age(col("birth"), age)
        boundary_ages = [
            dates.completed_years(col("birth"), date_sub(birthday, days))
            for days in (1, 0)
        ]
        assert set(to_multiset(birth_dates_df.select(boundary_ages))) == {
            (age - 1, age)
        }


def test_daily_cost_rounds_half_away_from_zero_and_avoids_division_by_zero(spark):
    jan_1 = day("2025-01-01")
    jan_2 = day("2025-01-02")
    cases = [
        (Decimal("100.00"), jan_1, jan_1, Decimal("100.00")),
        (Decimal("0.05"), jan_1, jan_2, Decimal("0.03")),
        (Decimal("-0.05"), jan_1, jan_2, Decimal("-0.03")),
        (Decimal("9999999999.99"), jan_2, jan_1, Decimal("9999999999.99")),
        (Decimal("7.00"), jan_1, None, Decimal("7.00")),
        (None, jan_1, jan_2, None),
    ]
    assert_cases(spark, money.daily_cost, ["decimal(12,2)", "date", "date"], cases)


def test_hours_between_ignores_session_timezone_dst(spark):
    cases = [
        (
            parse_timestamp("2026-10-24 12:00"),
            parse_timestamp("2026-10-25 12:30"),
            24.5,
        ),
        (
            parse_timestamp("2026-03-29 02:30"),
            parse_timestamp("2026-03-29 01:30"),
            -1.0,
        ),
    ]
    assert_cases(spark, dates.hours_between, ["timestamp_ntz", "timestamp_ntz"], cases)


def test_epoch_milliseconds_are_read_as_utc(spark):
    cases = [
        (1_790_816_400_123, datetime(2026, 10, 1, 1, 0, 0, 123_000)),
        (2**62, None),
        (None, None),
    ]
    assert_cases(spark, dates.from_epoch_millis, ["bigint"], cases)


def test_active_period_and_ten_year_retention_include_last_day(spark):
    active_cases = [(None, True), (AS_OF, True), (day("2026-09-30"), False)]
    assert_cases(
        spark, lambda end_date: dates.is_active(end_date, AS_OF), ["date"], active_cases
    )
    retention_cases = [
        (None, None),
        (day("2016-10-01"), False),
        (day("2016-09-30"), True),
    ]
    assert_cases(
        spark,
        lambda payment_date: dates.older_than_years(payment_date, 10, AS_OF),
        ["date"],
        retention_cases,
    )


def test_national_id_requires_full_match_with_ascii_digits(spark):
    # The national IDs are synthetic.
    cases = [
        ("756.0000.0000.00", True),
        ("756.0000.0000.00\n", False),
        (" 756.0000.0000.00", False),
        ("756.0000.0000.0٣", False),
        ("", False),
        (None, False),
    ]
    assert_cases(
        spark,
        lambda text: values.matches_format(text, CONTRACT.national_id_pattern),
        ["string"],
        cases,
    )


def test_exceeds_cap_is_strict_and_ignores_nulls_and_unknown_types(spark):
    cases = [
        ("LOYER", Decimal("2500.00"), False),
        ("LOYER", Decimal("2500.01"), True),
        ("LOYER", None, False),
        ("loyer", Decimal("9000.00"), False),
        (None, Decimal("9000.00"), False),
    ]
    assert_cases(
        spark,
        lambda *cols: values.exceeds_cap(*cols, CONTRACT.caps),
        ["string", "decimal(12,2)"],
        cases,
    )


def test_in_domain_propagates_null_even_for_empty_domain(spark):
    cases = [("B", True), ("b", False), (None, None)]
    assert_cases(spark, lambda code: values.in_domain(code, ["B"]), ["string"], cases)
    assert_cases(
        spark,
        lambda code: values.in_domain(code, []),
        ["string"],
        [("B", False), (None, None)],
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    cases = [
        ("A", day("2025-01-02"), md5(b"A-2025-01-02").hexdigest()),
        ("", None, md5(b"-_null_").hexdigest()),
        (None, None, md5(b"_null_-_null_").hexdigest()),
    ]
    assert_cases(spark, keys.surrogate_key, ["string", "date"], cases)
