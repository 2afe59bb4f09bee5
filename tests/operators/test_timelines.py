"""Tests comparing timeline operators with brute force on random data with one hot key."""

import random
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql.functions import count

from cohortgauge.operators.frames import create_literal_df
from cohortgauge.operators.timelines import (
    as_of_join,
    merge_intervals,
    summarise_timelines,
)
from tests.comparison import to_sorted_rows


def generate_dated_keys(seed: int, n_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    keys = [None, *range(80), *[0] * 40]
    days = [None, *(date(2015, 1, 1) + timedelta(n) for n in range(30))]
    return [(row_id, rng.choice(keys), rng.choice(days)) for row_id in range(n_rows)]


def test_as_of_join_selects_latest_event_with_tiebreaker(spark):
    rows = generate_dated_keys(1, 300)
    events = generate_dated_keys(2, 600)

    def find_latest_event(key, day) -> tuple:
        candidates = [event for event in events if None not in (key, day, event[2])]
        matches = [
            (event_day, event_id)
            for event_id, event_key, event_day in candidates
            if event_key == key and event_day <= day
        ]
        return max(matches, default=(None, None))[::-1]

    joined_df = as_of_join(
        create_literal_df(spark, rows, "row int, key int, day date"),
        create_literal_df(spark, events, "event int, key int, event_day date"),
        "key",
        "day",
        "event_day",
        prefer=["event"],
    )
    assert sorted(to_sorted_rows(joined_df)) == [
        (*row, *find_latest_event(*row[1:])) for row in rows
    ]


def test_intervals_merge_only_when_overlapping(spark):
    non_null_rows = [row for row in generate_dated_keys(3, 500) if None not in row]
    intervals = [
        (key, day, day + timedelta(row_id % 4)) for row_id, key, day in non_null_rows
    ]
    merged = []
    for key, start, end in intervals:
        overlapping = [
            span
            for span in merged
            if span[0] == key and span[1] <= end and start <= span[2]
        ]
        _, starts, ends, counts = zip(*overlapping, (key, start, end, 1))
        merged = [span for span in merged if span not in overlapping]
        merged.append((key, min(starts), max(ends), sum(counts)))

    df = create_literal_df(spark, intervals, "key int, first date, last date")
    assert sorted(
        to_sorted_rows(merge_intervals(df, "key", "first", "last", "n"))
    ) == sorted(merged)


def test_summaries_include_null_dates_in_counts_but_not_gaps(spark):
    events = generate_dated_keys(4, 300)
    expected = set()
    for key in {key for _, key, _ in events}:
        event_days = [day for _, event_key, day in events if event_key == key]
        days = sorted(set(event_days) - {None})
        max_gap = max(
            ((later - earlier).days for earlier, later in pairwise(days)), default=None
        )
        expected.add(
            (
                key,
                len(event_days),
                min(days, default=None),
                max(days, default=None),
                max_gap,
            )
        )

    df = create_literal_df(spark, events, "event int, key int, day date")
    assert (
        set(to_sorted_rows(summarise_timelines(df, "key", "day", n=count("*"))))
        == expected
    )
