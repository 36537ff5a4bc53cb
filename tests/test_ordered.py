"""Tests for running aggregates, quantiles and sessionization against plain Python reference results."""

import random
from datetime import timedelta

import numpy as np
import pytest

from tests.support import at, get_physical_plan, collect_sorted_rows
from wayfeed.operators.ordered import (
    RunningAggregate,
    exact_quantiles,
    with_running_aggregates,
    top_n_per_key,
)
from wayfeed.operators.sessions import SessionRule, sessionize, with_session_end


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("slab", [None, "floor(place / 16)"])
def test_running_aggregates_carry_across_buckets(spark, slab, descending):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "b", None]), position, rng.choice([None, -5, 1, 9]))
        for position in range(-100, 100)
    ]
    expected = []
    for key, position, value in rows:
        group = [(p, v) for k, p, v in rows if k == key and v is not None]
        preceding = [
            v for p, v in group if (p > position if descending else p < position)
        ]
        inclusive = preceding + ([] if value is None else [value])
        expected.append(
            (
                position,
                sum(inclusive) if inclusive else None,
                max(preceding, default=None),
                sum(v for _, v in group),
            )
        )

    aggregates = {
        "a": RunningAggregate("sum", "value"),
        "b": RunningAggregate("max", "value", "before"),
        "c": RunningAggregate("sum", "value", "all"),
    }
    df = spark.createDataFrame(rows, ["key", "place", "value"])
    result_df = with_running_aggregates(
        df, ["key"], "place", slab, descending, **aggregates
    )
    assert collect_sorted_rows(result_df, "place", *aggregates) == expected


@pytest.mark.parametrize("slab", [None, "floor(value / 10)"])
def test_quantiles_are_exact(spark, slab):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randint(0, 80)) for _ in range(size)]
        for size in (1, 2, 11, 400)
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in [*groups[key], None]],
        ["key", "value"],
    )
    result_df = exact_quantiles(df, ["key"], "value", {"a": 0.5, "b": 0.9}, slab)
    for key, samples, nulls, *stats in collect_sorted_rows(
        result_df, "key", "samples", "nulls", "mean", "a", "b"
    ):
        assert (samples, nulls) == (key, 1)
        assert stats == pytest.approx(
            [np.mean(groups[key]), *np.quantile(groups[key], [0.5, 0.9])]
        )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_key(
            spark.range(100).selectExpr("id % 2 AS key", "id"),
            ["key"],
            "id",
            3,
            "place",
        )
    )
    assert "Partial" in plan
    assert "WindowGroupLimit" in plan


SESSION_RULE = SessionRule(
    ["key"],
    "time",
    ["mode"],
    max_gap_seconds=4 * 3600,
    breaks="{earlier}.mode != {later}.mode",
)


@pytest.fixture
def known_sessions():
    """Expected sessions as ``(key, events)``. Some span days; some split at midnight or just over the maximum gap."""
    rng, sessions = random.Random(3), []
    for key in "abc":
        time, mode = at("2026-03-27"), 0
        for length in (1, 40, 2, 1, 6, 30, 3, 1):
            times = [
                time := time + timedelta(hours=rng.choice([1, 4, 4]) if step else 0)
                for step in range(length)
            ]
            sessions.append((key, [(event_time, mode) for event_time in times]))
            time, mode = rng.choice(
                [
                    (time + timedelta(hours=5), mode),
                    (time + timedelta(hours=1), mode + 1),
                ]
            )
    return sessions


@pytest.fixture
def events(spark, known_sessions):
    rows = [(key, *event) for key, session in known_sessions for event in session]
    return spark.createDataFrame(rows[::-1], "key STRING, time TIMESTAMP_NTZ, mode INT")


def test_sessionize_merges_sessions_across_days(events, known_sessions):
    result = (
        sessionize(events, SESSION_RULE)
        .select("key", "opening", "closing", "events")
        .collect()
    )
    assert sorted(result) == [
        (key, session[0], session[-1], len(session)) for key, session in known_sessions
    ]


def test_with_session_end_adds_closing_event_to_every_row(events, known_sessions):
    result = (
        with_session_end(events, SESSION_RULE)
        .select("key", "time", "closing")
        .collect()
    )
    assert sorted(result) == [
        (key, time, session[-1])
        for key, session in known_sessions
        for time, _ in session
    ]
