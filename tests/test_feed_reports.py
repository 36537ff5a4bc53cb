"""Tests for the history and quality reports, using synthetic records and hand-calculated expected results."""

from datetime import date

from tests.support import at, disruption, make_snapshot_record, response


def day(day_of_month):
    return at(f"2026-03-0{day_of_month}")


def make_daily_snapshot(record_id, disruption_id, day_of_month, **fields):
    return make_snapshot_record(
        record_id, disruption_id, day(day_of_month).isoformat(), **fields
    )


# A appears on days 1, 2, 3 and 5. On day 3 its second record takes precedence; day 4 contains only a null id.
HISTORY = [
    make_daily_snapshot(1, "A", 1, enddatetime="2026-03-02"),
    make_daily_snapshot(2, "A", 2, enddatetime="2026-03-02T01:00:00+01:00"),
    make_daily_snapshot(3, "A", 3, severity="Moderate"),
    make_daily_snapshot(
        4, "A", 3, severity="Serious", enddatetime="2026-03-02T12:00:00"
    ),
    make_daily_snapshot(5, None, 4),
    make_daily_snapshot(6, "A", 5, enddatetime="2026-03-02"),
]


def test_reverting_to_earlier_values_creates_new_version(run_job):
    assert sorted(
        row[9:] for row in run_job("disruption_versions", disruption_snapshots=HISTORY)
    ) == [
        (1, day(1), day(2), False),
        (2, day(2), day(3), False),
        (3, day(3), day(5), False),
        (4, day(5), None, True),
    ]


def test_absence_from_snapshot_ends_presence_interval(run_job):
    actual = run_job("feed_presence_spells", disruption_snapshots=HISTORY)
    assert actual == [
        ("A", 1, day(1), day(3), 3, day(4)),
        ("A", 2, day(5), day(5), 1, None),
    ]


def test_severity_duration_spans_consecutive_snapshots_and_gaps(run_job):
    actual = run_job("severity_transitions", disruption_snapshots=HISTORY)
    assert actual == [
        ("Minimal", "Serious", 1, 1, 48),
        ("Serious", "Minimal", 1, 1, 48),
    ]


def test_slippage_ignores_same_instant_in_different_timezone(run_job):
    assert run_job("end_time_slippage", disruption_snapshots=HISTORY) == [
        ("A", 1, 1, day(2), day(2), 0, day(5))
    ]


def test_record_is_overdue_only_after_end_time(run_job):
    assert run_job("overdue_in_feed", disruption_snapshots=HISTORY) == [
        ("A", 2, day(3), day(5), 72, True)
    ]


def test_as_of_query_excludes_records_landed_later(run_job):
    records = [
        make_daily_snapshot(1, "A", 2),
        make_daily_snapshot(2, "A", 3, landed_at=day(4)),
        make_daily_snapshot(3, "B", 3),
        make_daily_snapshot(4, "C", 4),
    ]
    silver_rows = [disruption("C"), disruption("D", extracted_at=day(4))]
    actual = run_job(
        "disruptions_as_of",
        {"moment": day(3)},
        disruption_snapshots=records,
        road_disruptions=silver_rows,
    )
    assert [(row[0], *row[9:]) for row in actual] == [
        ("A", day(2), True),
        ("B", day(3), False),
        ("C", day(1), False),
    ]


def test_lengths_count_code_points_without_trailing_spaces(run_job):
    records = [
        make_daily_snapshot(1, "A", 1, category="😀" * 50 + " " * 99),
        *[make_daily_snapshot(2, "B", 1, severity=" " + "x" * 50)] * 2,
    ]
    actual = run_job("length_violations", disruption_snapshots=records)
    assert actual == [(2, "fact", "severity", 50, 51, " " + "x" * 50)]


def test_profile_distinguishes_null_empty_padded_and_unparseable_values(run_job):
    records = [
        make_daily_snapshot(1, "A", 1, point=point)
        for point in (None, "", " [1,2]", "[1,91]", "[1,91]")
    ]
    profile = {
        row[1]: row[2:]
        for row in run_job("snapshot_quality_profile", disruption_snapshots=records)
    }
    assert len(profile) == 9
    assert (profile["point"], profile["lastmoddatetime"]) == (
        (5, 1, 1, 1, 3, 6, 2),
        (5, 5, 0, 0, 0, None, 0),
    )


def test_id_in_rejected_load_counts_as_lost_until_reloaded(run_job):
    records = [
        make_daily_snapshot(1, "A", 2),
        make_daily_snapshot(2, "B", 2),
        make_daily_snapshot(3, "", 2),
        make_daily_snapshot(4, "A", 1),
        make_daily_snapshot(5, "B", 3),
    ]
    assert run_job("load_rejections", disruption_snapshots=records) == [
        (day(2), day(2), 1, "missing_id", 3, 1)
    ]


def test_flags_deliveries_missing_out_of_order_or_over_one_hour_late(run_job):
    deliveries = [(1, 1, "03"), (1, 2, "02T01:00:00"), (2, 2, "02T01:00:01")]
    records = [
        make_daily_snapshot(1, "A", n, area_id=area, landed_at=at(f"2026-03-{time}"))
        for area, n, time in deliveries
    ]
    assert run_job("feed_delivery_gaps", disruption_snapshots=2 * records) == [
        (1, day(1), "overtaken", 172_800, 1),
        (2, day(1), "missing", None, 0),
        (2, day(2), "late", 3601, 1),
    ]


def test_response_health_assigns_one_outcome_per_call(run_job):
    calls = [(200, "[{},{}]"), (200, "[]"), (200, "[{"), (429, "[]"), (None, None)]
    responses = [
        response(n, "2026-04-02", body, http_status=status)
        for n, (status, body) in enumerate(calls)
    ]
    (row,) = run_job("feed_response_health", road_responses=responses)
    assert [value for value in row if value != "road"] == [
        date(2026, 4, 2),
        5,
        0,
        1,
        1,
        0,
        1,
        1,
        0.4,
        2,
    ]


def test_schema_drift_flags_type_change_and_uses_last_duplicate_key(run_job):
    drifted_body = '[{"a":{"b":1,"b":[{"c":1}]}},{}]'
    responses = [
        response(1, "2026-03-01", {"a": {"b": 1}}),
        response(2, "2026-03-02", drifted_body),
    ]
    assert run_job("payload_schema_drift", road_responses=responses) == [
        (day(1), "a", "object", 1, 1, False),
        (day(1), "a.b", "number", 1, 1, False),
        (day(2), "a", "object", 1, 0.5, False),
        (day(2), "a.b", "array", 1, 0.5, True),
    ]


def test_type_mismatch_or_duplicate_key_does_not_affect_other_columns(run_job):
    body = '[{"id":7,"point":{"lat":1},"rank":2.5,"corridorIds":[],"geography":{"type":"a","type":"b"}}]'
    (row,) = run_job(
        "flatten_road_records", road_responses=[response(9, "2026-04-02", body)]
    )
    assert [value for value in row if value is not None] == [9, 1, 1.0, [], "b"]
