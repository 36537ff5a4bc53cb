"""Sessionize events by key, partitioning by day to spread hot keys across many tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wayfeed.functions import alias_columns
from wayfeed.operators.joins import materialize
from wayfeed.operators.ordered import over
from wayfeed.operators.shape import with_defaults
from wayfeed.session import checkpoint

DAY = "_day"


@dataclass(frozen=True)
class SessionRule:
    """Sessionization settings. A key must be non-null and have at most one event per ``time``.

    A session ends after ``max_gap_seconds`` of inactivity, or where ``breaks`` is true. ``breaks`` is a SQL
    predicate on the ``fields`` of two consecutive events, referenced as ``{earlier}`` and ``{later}``.
    """

    keys: Sequence[str]
    time: str
    fields: Sequence[str]
    max_gap_seconds: int
    breaks: str = "false"

    def ends_between(self, earlier: str, later: str) -> str:
        """Return a SQL predicate that is true unless both events exist and belong to the same session."""
        gap_exceeded = f"{later}.{self.time} - {earlier}.{self.time} > INTERVAL {self.max_gap_seconds} SECONDS"
        return f"({earlier} IS NULL OR {later} IS NULL OR {gap_exceeded} OR {self.breaks.format(earlier=earlier, later=later)})"

    def events(self, df: DataFrame) -> DataFrame:
        """Select the keys, the day and an ``_event`` struct containing the event time and fields."""
        event_struct = f"struct({', '.join([self.time, *self.fields])})"
        return with_defaults(df, {DAY: col(self.time).cast("date")}).select(
            *self.keys, DAY, *alias_columns(_event=event_struct)
        )

    def by_day(self, df: DataFrame) -> DataFrame:
        """Add ``DAY`` and repartition by key and day, so sessionization and daily aggregates share one shuffle."""
        return df.withColumn(DAY, col(self.time).cast("date")).repartition(
            *self.keys, DAY
        )

    def touches_midnight(self) -> str:
        """Return a SQL predicate for whether a session from ``opening`` to ``closing`` may extend beyond its ``_day``."""
        midnight = "CAST(_day AS TIMESTAMP_NTZ)"
        max_gap = f"INTERVAL {self.max_gap_seconds} SECONDS"
        starts_near_midnight = f"opening.{self.time} <= {midnight} + {max_gap}"
        return f"{starts_near_midnight} OR closing.{self.time} + {max_gap} >= {midnight} + INTERVAL 1 DAY"


def sessionize(df: DataFrame, rule: SessionRule) -> DataFrame:
    """Return one row per session with its keys, ``opening`` and ``closing`` event structs, and ``events`` count."""
    single_event_sessions = rule.events(df).select(
        *rule.keys,
        "_day",
        *alias_columns(opening="_event", closing="_event", events="1L"),
    )
    daily_sessions = checkpoint(
        _merge_partial_sessions(single_event_sessions, [*rule.keys, "_day"], rule)
    )
    # Only partial sessions near midnight are shuffled again, to merge them across days.
    boundary_sessions = _merge_partial_sessions(
        daily_sessions.filter(rule.touches_midnight()), rule.keys, rule
    )
    return (
        daily_sessions.filter(f"NOT ({rule.touches_midnight()})")
        .drop("_day")
        .unionByName(boundary_sessions)
    )


def _merge_partial_sessions(
    stretches: DataFrame, keys: Sequence[str], rule: SessionRule
) -> DataFrame:
    start_time = f"opening.{rule.time}"
    window = over(keys, "_at")
    running_window = over(keys, "_at", "so_far")
    with_neighbours = stretches.select("*", *alias_columns(_at=start_time)).select(
        "*",
        *alias_columns(
            _before=f"lag(closing) {window}",
            _after=f"lead(opening) {window}",
            _seen=f"sum(events) {running_window}",
        ),
    )
    session_start = f"IF({rule.ends_between('_before', 'opening')}, struct(opening, _seen - events AS skipped), NULL)"
    return (
        with_neighbours.select(
            "*", *alias_columns(_head=f"last({session_start}, true) {running_window}")
        )
        .filter(rule.ends_between("closing", "_after"))
        .select(
            *keys,
            "_head.opening",
            "closing",
            *alias_columns(events="_seen - _head.skipped"),
        )
    )


def with_session_end(df: DataFrame, rule: SessionRule) -> DataFrame:
    """Return every event with its session's ``closing`` event as a struct."""
    day_keys = [*rule.keys, "_day"]
    base_df = rule.events(df).select("*", *alias_columns(_at=f"_event.{rule.time}"))
    base_df = base_df.select(
        "*", *alias_columns(_after=f"lag(_event) {over(day_keys, '_at DESC')}")
    )
    end_marker = f"IF({rule.ends_between('_event', '_after')}, _event, NULL)"
    session_end = f"last({end_marker}, true) {over(day_keys, '_at DESC', 'so_far')}"
    day_end = f"IF(lead(_at) {over(day_keys, '_at DESC')} IS NULL, first(_event) {over(day_keys, '_at DESC', 'so_far')}, NULL)"
    events = checkpoint(
        base_df.select(
            *day_keys, "_event", *alias_columns(_end=session_end, _day_end=day_end)
        )
    )

    # A day's last session may continue into later days. Resolve its end from one summary row per key and day.
    first_events = events.filter("_day_end IS NOT NULL")
    daily_bounds = first_events.select(
        *day_keys,
        *alias_columns(opening="_event", _first_end="_end", closing="_day_end"),
    )
    next_day = (
        f"lag(struct(opening, _first_end, closing)) {over(rule.keys, '_day DESC')}"
    )
    resolved_end = (
        f"CASE WHEN {rule.ends_between('closing', '_next.opening')} THEN closing "
        f"WHEN _next._first_end.{rule.time} < _next.closing.{rule.time} THEN _next._first_end END"
    )
    cross_day_ends = (
        daily_bounds.filter(rule.touches_midnight())
        .select("*", *alias_columns(_next=next_day))
        .select(
            *day_keys,
            *alias_columns(_last_at=f"closing.{rule.time}"),
            *alias_columns(
                _true_end=f"last({resolved_end}, true) {over(rule.keys, '_day DESC', 'so_far')}"
            ),
        )
    )
    return events.join(
        materialize(cross_day_ends).broadcast_if_small(), day_keys, "left"
    ).select(
        *rule.keys,
        "_event.*",
        *alias_columns(closing=f"IF(_end.{rule.time} = _last_at, _true_end, _end)"),
    )
