"""Test period operators against a day-by-day Python reference, using random periods with a hot key and edge cases."""

import random
import statistics
from datetime import date, datetime, time, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from almoner.functions.dates import OPEN_END
from almoner.operators.daily import (
    count_rows_by_day,
    period_deltas,
    compute_running_totals,
    score_volume_anomalies,
)
from almoner.operators.frames import create_small_df
from almoner.operators.periods import (
    resolve_overlaps,
    merge_periods,
    find_overlapping_pairs,
    find_overlapping_periods,
)
from almoner.operators.salting import KeySalter
from almoner.operators.timeline import (
    StaticLookup,
    AnyPeriodLookup,
    RankedPeriodLookup,
    SkewConfig,
    latest_first,
    point_in_time_join,
)
from tests.support import to_multiset

ORIGIN = date(2023, 12, 10)
SCHEMA = "key string, start date, end date, label int"
KEYS = ["hot"] * 8 + [f"k{number}" for number in range(15)] + [None]


def after(days: int) -> date:
    return ORIGIN + timedelta(days=days)


def generate_random_periods(seed: int, open_ends: bool = True) -> list[tuple]:
    """Generate short, nested, adjacent, duplicate, inverted, open-ended and undated periods around a year boundary."""
    rng, periods = random.Random(seed), []
    for _ in range(150):
        start = rng.randrange(45)
        end = (
            OPEN_END
            if open_ends and rng.random() < 0.05
            else after(start + rng.choice([-3, -1, 0, 0, 1, 2, 5, 30]))
        )
        periods.append(
            (
                rng.choice(KEYS),
                None if rng.random() < 0.05 else after(start),
                end,
                rng.randrange(5),
            )
        )
    return periods + periods[:5]


def find_covering_periods(
    periods: list[tuple], key: str | None, day: date | None
) -> list[tuple]:
    return [
        p
        for p in periods
        if key and day and p[0] == key and p[1] and p[1] <= day <= p[2]
    ]


@pytest.mark.parametrize(
    "busy_span", [(after(-350), after(400)), (after(900), after(2000))]
)
def test_point_in_time_join_resolves_each_lookup_type(spark, busy_span):
    memberships = generate_random_periods(1)
    permits = generate_random_periods(2)
    static_labels = {"hot": 7, "k1": None, "no periods": 8, None: 9}
    days = [None, date.min, OPEN_END, *map(after, range(-2, 80))]
    events = [
        (key, day) for key in {*KEYS, *static_labels, "stranger"} for day in days
    ] * 2

    label = col("label")
    start = col("start")
    end = col("end")
    lookups = {
        "home": RankedPeriodLookup(
            create_small_df(spark, memberships, SCHEMA),
            label,
            start,
            end,
            [latest_first(start)],
        ),
        "least": RankedPeriodLookup(
            create_small_df(spark, permits, SCHEMA), label, start, end
        ),
        "begun": RankedPeriodLookup(
            create_small_df(spark, memberships, SCHEMA),
            start,
            start,
            lit(OPEN_END),
            [latest_first(start)],
        ),
        "held": AnyPeriodLookup(create_small_df(spark, permits, SCHEMA), start, end),
        "constant": StaticLookup(
            create_small_df(spark, static_labels.items(), "key string, label int"),
            label,
        ),
    }
    skew_config = SkewConfig(
        busy_span,
        KeySalter.of_hot_keys(
            create_small_df(spark, [["hot"], [None]], "key string"), "key", "day"
        ),
    )
    joined_df = point_in_time_join(
        create_small_df(spark, events, "key string, day date"),
        "key",
        "day",
        lookups,
        skew_config,
    )

    def build_expected_row(key, day):
        membership = max(
            find_covering_periods(memberships, key, day),
            key=lambda p: (p[1], -p[3]),
            default=None,
        )
        min_label = min(
            (p[3] for p in find_covering_periods(permits, key, day)), default=None
        )
        latest_start = max(
            (
                p[1]
                for p in find_covering_periods(
                    [(*p[:2], OPEN_END) for p in memberships], key, day
                )
            ),
            default=None,
        )
        has_permit = bool(find_covering_periods(permits, key, day)) or None
        return (
            key,
            day,
            membership and membership[3],
            min_label,
            latest_start,
            has_permit,
            key and static_labels.get(key),
        )

    assert to_multiset(joined_df) == to_multiset(
        build_expected_row(*event) for event in events
    )


def test_resolve_overlaps_keeps_daily_minimum_with_varied_lengths_and_negative_bounds(
    spark,
):
    rng, intervals = random.Random(6), []
    for _ in range(400):
        start = rng.randrange(-300, 300)
        intervals.append(
            (
                rng.choice(KEYS[:-1]),
                start,
                start + rng.randrange(2 ** rng.randrange(9)),
                rng.randrange(999),
            )
        )
    resolved_df = resolve_overlaps(
        create_small_df(
            spark, intervals * 2, "key string, since int, until int, claim int"
        ),
        "key",
    )

    def explode_to_days(periods):
        return [
            (key, day, value)
            for key, start, end, value in periods
            for day in range(start, end + 1)
        ]

    daily_minimums = {
        entry[:2]: entry for entry in sorted(explode_to_days(intervals), reverse=True)
    }
    assert to_multiset(explode_to_days(resolved_df.collect())) == to_multiset(
        daily_minimums.values()
    )


def test_overlap_counts_match_overlapping_pairs(spark):
    periods = generate_random_periods(3)
    dated_periods = [p for p in periods if p[0] and p[1]]
    expected_pairs = [
        (a[0], a[1:], b[1:])
        for a in dated_periods
        for b in dated_periods
        if a[0] == b[0] and a[1] < b[1] <= a[2]
    ]
    overlapping = {(key, *period) for key, *pair in expected_pairs for period in pair}
    expected_counts = [
        (*b, sum(a[0] == b[0] and a[1] < b[1] <= a[2] for a in dated_periods))
        for b in dated_periods
        if b in overlapping
    ]

    df = create_small_df(spark, periods, SCHEMA)
    assert to_multiset(
        find_overlapping_pairs(df, "key", "start", "end")
    ) == to_multiset(expected_pairs)
    assert to_multiset(
        find_overlapping_periods(df, "key", "start", "end")
    ) == to_multiset(expected_counts)
    assert sum(period[-1] for period in expected_counts) == len(expected_pairs)


def test_merge_periods_returns_contiguous_runs_of_covered_days(spark):
    periods = generate_random_periods(4, open_ends=False)
    expected = []
    for key in set(KEYS):
        covered_offsets = [
            offset
            for offset in range(80)
            if find_covering_periods(periods, key, after(offset))
        ]
        runs = [
            [n for _, n in run]
            for _, run in groupby(
                enumerate(covered_offsets), lambda pair: pair[1] - pair[0]
            )
        ]
        for i, run in enumerate(runs):
            start, end = after(run[0]), after(run[-1])
            merged_count = sum(
                1
                for p in periods
                if p[0] == key and p[1] and start <= p[1] <= p[2] <= end
            )
            expected.append(
                (
                    key,
                    i + 1,
                    start,
                    end,
                    merged_count,
                    run[0] - runs[i - 1][-1] - 1 if i else None,
                )
            )
    assert to_multiset(
        merge_periods(create_small_df(spark, periods, SCHEMA), "key", "start", "end")
    ) == to_multiset(expected)


def test_running_totals_carry_across_year_boundary_and_calendar_start(spark):
    periods = [p for p in generate_random_periods(5) if p[1] and p[1] <= p[2]]
    deltas_expr = period_deltas(col("start"), col("end"), {"x": col("label")})
    deltas_df = create_small_df(spark, periods, SCHEMA).select(deltas_expr)
    expected = [
        (day, sum(p[3] for p in periods if p[1] <= day <= p[2]))
        for day in map(after, range(10, 801))
    ]
    assert to_multiset(
        compute_running_totals(deltas_df, after(10), after(800))
    ) == to_multiset(expected)


def test_daily_volumes_are_scored_against_trailing_window(spark):
    counts = [5] * 8 + [6, 5, 0, 7, 4, 6, 5, 5, 6, 40, 5, 0, 0, 3]
    timestamps = [
        (datetime.combine(after(offset), time.max),)
        for offset, n in enumerate(counts)
        for _ in range(n)
    ]
    scored_rows = (
        score_volume_anomalies(
            count_rows_by_day(
                create_small_df(spark, timestamps, "at timestamp_ntz"), "at"
            )
        )
        .sort("day")
        .collect()
    )

    assert [row.n_rows for row in scored_rows] == counts
    assert [offset for offset, row in enumerate(scored_rows) if row.is_anomaly] == [
        8,
        10,
        17,
    ]
    assert {
        (row.mean_before, row.stddev_before, row.z_score) for row in scored_rows[:7]
    } == {(None, None, None)}
    assert (
        scored_rows[8].mean_before,
        scored_rows[8].stddev_before,
        scored_rows[8].z_score,
    ) == (5, 0, None)
    for offset in range(9, len(counts)):
        history = counts[max(offset - 14, 0) : offset]
        z_score = (counts[offset] - statistics.mean(history)) / statistics.stdev(
            history
        )
        assert scored_rows[offset].z_score == pytest.approx(z_score)
