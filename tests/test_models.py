"""Tests for the models: holdout accuracy, absence of data leakage, and recovery of known synthetic effects."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, collect_list, substring_index

from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    at,
    disruption,
    frame,
    get_physical_plan,
    point_at,
    collect_sorted_rows,
    run_sql,
    settings,
    stop_at,
    write_tables,
)
from wayfeed.catalog import GROUPS
from wayfeed.models import (
    arrival_time,
    delay_effect,
    duration,
    forecast,
    severity,
    topics,
    zones,
)
from wayfeed.models.descriptions import load_model
from wayfeed.plans.bronze import flatten_road_records
from wayfeed.plans.prepared import with_starts
from wayfeed.plans.prepared_sql import WITH_VALID_PERIODS, hours
from wayfeed.schemas import SEVERITIES
from wayfeed.sources.inputs import read_input
from wayfeed.sources.run_log import RunLog
from wayfeed.sources.table import Table

# Maps each synthetic cause to its category, severity and duration in hours.
CAUSES = {
    "gas main renewed": ("Roadworks", "Moderate", 500),
    "white lines painted": ("Roadworks", "Minimal", 20),
    "lorry overturned": ("Crashes", "Serious", 6),
    "mirror clipped": ("Crashes", "Minimal", 0.5),
}


@pytest.fixture
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture
def later_rows(spark, data_dir):
    return with_starts(read_input(spark, data_dir, "road_disruptions")).where(
        "start_at >= '2026-02-16'"
    )


@pytest.mark.parametrize("job", GROUPS["Models"])
def test_model_handles_empty_training_data(spark, tmp_path, job):
    null_fields = dict.fromkeys(["category", "severity", "location", "comments"])
    assert (
        job(
            spark,
            write_tables(tmp_path, road_disruptions=[disruption("A", **null_fields)]),
        ).count()
        <= 1
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Synthetic disruptions whose cause determines severity and duration, plus edge cases in the holdout set."""
    rng, rows = random.Random(9), []
    for i in range(600):
        cause = rng.choice(list(CAUSES))
        category, level, duration_hours = CAUSES[cause]
        start = at("2026-01-01") + timedelta(hours=3 * i)
        times = {
            "startdatetime": start.isoformat(),
            "enddatetime": (start + timedelta(hours=duration_hours)).isoformat(),
        }
        comments = "Keep left. " * rng.choice([0, 1, 3000]) + cause
        rows.append(
            disruption(
                f"{cause}/{i}",
                category=category,
                severity=level,
                comments=comments,
                **times,
            )
        )
    rows += [
        disruption(
            "odd/1",
            category=None,
            severity=None,
            location=None,
            comments=None,
            point=None,
        ),
        disruption("odd/2", severity="severe", comments="😀 ?"),
        disruption("odd/3", comments="", startdatetime="soon"),
    ]
    return write_tables(tmp_path_factory.mktemp("planted"), road_disruptions=rows)


def collect_by_cause(df, column):
    """Collect a column's values by synthetic cause, with the edge-case rows under ``odd``."""
    return dict(
        df.groupBy(substring_index("id", "/", 1)).agg(collect_list(column)).collect()
    )


def test_severity_classifier_uses_end_of_long_comments(spark, planted):
    predictions = collect_by_cause(
        severity.severity_classifier(spark, planted), "predicted_severity"
    )
    assert [level in SEVERITIES for level in predictions.pop("odd")] == [True] * 3
    assert {cause: set(levels) for cause, levels in predictions.items()} == {
        cause: {CAUSES[cause][1]} for cause in CAUSES
    }


def test_duration_model_recovers_synthetic_durations(spark, planted):
    predictions = collect_by_cause(
        duration.duration_model(spark, planted), "predicted_hours"
    )
    assert [0 < prediction < math.inf for prediction in predictions.pop("odd")] == [
        True
    ] * 2
    for cause, (_, _, duration_hours) in CAUSES.items():
        assert np.array(predictions[cause]) == pytest.approx(duration_hours, rel=0.15)


def test_topics_match_synthetic_causes(spark, planted):
    topics_by_cause = collect_by_cause(topics.comment_topics(spark, planted), "topic")
    assert {cause: set(labels) for cause, labels in topics_by_cause.items()} == {
        "odd": set()
    } | {c: {c} for c in CAUSES}


def test_arrival_model_corrects_synthetic_bias(spark, tmp_path):
    rows = []
    for i in range(300):
        arrival = at("2026-03-28") + timedelta(minutes=17 * i)
        approach = {
            "lineid": f"L{i // 250}",
            "direction": "in",
            "stationname": "Quay",
            "vehicleid": f"V{i}",
        }
        for seconds_left in (900, 600, 300, 0):
            poll = {
                **approach,
                "snapshot_ts": arrival - timedelta(seconds=seconds_left),
            }
            rows += [
                {**poll, "timetostation": seconds}
                for seconds in (
                    seconds_left * 4 // 5,
                    seconds_left * 4 // 5,
                    None,
                    65535,
                )
            ]
    corrected_pdf = arrival_time.arrival_time_model(
        spark, write_tables(tmp_path, arrival_snapshots=rows)
    ).toPandas()
    assert set(corrected_pdf.lineid) == {"L0", "L1"}
    assert corrected_pdf.predicted_seconds.to_numpy() == pytest.approx(
        corrected_pdf.actual_seconds.to_numpy(), rel=0.01
    )


def test_severity_classifier_meets_f1_threshold_without_label_leakage(
    spark, data_dir, later_rows, out_dir
):
    predictions_df = severity.severity_classifier(spark, data_dir, out_dir)
    labelled_pdf = predictions_df.where(col("severity").isin(*SEVERITIES)).toPandas()
    is_true, is_predicted = (
        [labelled_pdf[column] == label for label in SEVERITIES]
        for column in labelled_pdf.columns[1:]
    )
    macro_f1 = np.mean(
        [
            2 * (a & b).sum() / (a.sum() + b.sum())
            for a, b in zip(is_true, is_predicted, strict=True)
        ]
    )
    assert macro_f1 >= 0.6
    assert RunLog(spark, out_dir).last_entry("evaluate")["macro_f1"] == pytest.approx(
        macro_f1
    )

    rescored_df = severity.predict_severity(
        later_rows.drop("severity", "enddatetime"), load_model(spark, out_dir)
    )
    assert set(collect_sorted_rows(rescored_df, "id", "predicted_severity")) <= set(
        collect_sorted_rows(predictions_df, "id", "predicted_severity")
    )


def test_duration_model_beats_median_baseline_without_end_time_leakage(
    spark, data_dir, later_rows, out_dir
):
    predictions_df = duration.duration_model(spark, data_dir, out_dir)
    median_sql = f"SELECT median({hours('start_at', 'end_at')}) FROM {WITH_VALID_PERIODS} WHERE start_at < '2026-02-16'"
    median = run_sql(median_sql, data_dir)[0][0].as_py()
    pdf = predictions_df.toPandas()
    model_error, baseline_error = (
        np.log(prediction / pdf.actual_hours).abs().mean()
        for prediction in (pdf.predicted_hours, median)
    )
    assert model_error <= 0.6 * baseline_error

    unlabelled_df = later_rows.join(predictions_df, "id", "left_semi").drop(
        "enddatetime"
    )
    rescored_df = duration.predict_hours(unlabelled_df, load_model(spark, out_dir))
    assert collect_sorted_rows(
        rescored_df, "id", "predicted_hours"
    ) == collect_sorted_rows(predictions_df, "id", "predicted_hours")


def test_arrival_model_beats_feed_baseline_using_only_saved_rates(
    spark, data_dir, out_dir
):
    corrected_df = arrival_time.arrival_time_model(spark, data_dir, out_dir)
    pdf = corrected_df.toPandas()
    predictions = (pdf.predicted_seconds, pdf.timetostation)
    model_mae, baseline_mae = (
        (prediction - pdf.actual_seconds).abs().mean() for prediction in predictions
    )
    assert model_mae <= 0.75 * baseline_mae

    feature_columns = ("lineid", "snapshot_ts", "timetostation")
    rescored_df = arrival_time.correct_predictions(
        corrected_df.select(*feature_columns),
        Table(spark, f"{out_dir}/delay_rates").read(),
    )
    assert collect_sorted_rows(rescored_df) == collect_sorted_rows(
        corrected_df, *feature_columns, "predicted_seconds"
    )
    assert "NestedLoop" not in get_physical_plan(rescored_df)


def test_forecast_halves_squared_error_of_recent_mean_baseline(
    spark, sample_data, out_dir
):
    pdf = forecast.daily_count_forecast(
        spark, str(sample_data / "sf0.1"), out_dir
    ).toPandas()
    metrics = RunLog(spark, out_dir).last_entry("evaluate")
    assert set(pdf.groupby("category").size()) == {14}
    assert ((pdf.forecast - pdf.actual) ** 2).sum() == pytest.approx(
        metrics["squared_error"]
    )
    assert metrics["squared_error"] <= metrics["baseline_squared_error"] / 2


def test_forecast_reproduces_weekly_seasonality_without_future_leakage(spark):
    monday = date(2026, 3, 2)
    weekday_counts = [900, 700, 700, 700, 500, 200, 500]
    counts = [
        (
            "A",
            monday + timedelta(offset),
            weekday_counts[offset % 7] if offset < 0 else 10**6,
        )
        for offset in range(-21, 7)
    ]
    history_df = spark.createDataFrame(
        counts, ["category", "report_date", "disruptions"]
    )
    result = (
        forecast.forecast_counts(history_df, monday, days=7)
        .orderBy("report_date")
        .collect()
    )
    assert [row.forecast for row in result] == pytest.approx(weekday_counts, rel=0.01)
    assert result[0].baseline == 3 * sum(weekday_counts) / 28


def test_response_zones_kmeans_converges(spark, data_dir, out_dir):
    pdf = zones.response_zones(spark, data_dir, out_dir).toPandas()
    scale = np.array([math.cos(math.radians(pdf.latitude.mean())), 1])
    points, assigned_centres = (
        pdf[[f"{prefix}longitude", f"{prefix}latitude"]].to_numpy() * scale
        for prefix in ("", "centre_")
    )
    centres = np.unique(assigned_centres, axis=0)
    distances = np.linalg.norm(points - assigned_centres, axis=1)
    assert (
        distances
        <= np.linalg.norm(points[:, None] - centres, axis=2).min(axis=1) + 1e-12
    ).all()
    for zone_no in range(1, 13):
        zone_mask = (pdf.zone_no == zone_no).to_numpy()
        offset = math.dist(
            points[zone_mask].mean(axis=0), assigned_centres[zone_mask][0]
        )
        assert offset <= 0.02 * math.sqrt((distances[zone_mask] ** 2).mean()) + 1e-6
    assert Table(spark, f"{out_dir}/centres").read().count() == len(centres) == 12


def test_no_zone_is_empty_for_tightly_clustered_points(spark, out_dir):
    rows = [
        disruption(f"D{i}", point=f"[0.0000{max(i - 50, 0):02},51.5]")
        for i in range(62)
    ]
    zoned_df = zones.cluster_into_zones(frame(spark, "road_disruptions", rows), out_dir)
    assert collect_sorted_rows(zoned_df.select("zone_no").distinct()) == [
        (i,) for i in range(1, 13)
    ]


def test_topics_match_cause_labels_in_later_responses(spark, data_dir, out_dir):
    tagged_df = topics.comment_topics(spark, data_dir, out_dir)
    assert tagged_df.count() == read_input(spark, data_dir, "road_disruptions").count()

    labelled_df = (
        flatten_road_records(spark, data_dir)
        .where("comments != '' AND id != ''")
        .dropDuplicates(["id"])
    )
    joined_df = topics.tag_topics(
        labelled_df, Table(spark, f"{out_dir}/topic_words").read()
    ).join(labelled_df, "id")
    counts_pdf = (
        joined_df.groupBy(coalesce("topic", "id").alias("topic"), "cause")
        .count()
        .toPandas()
    )
    for column in ("topic", "cause"):
        assert (
            counts_pdf.groupby(column)["count"].max().sum()
            >= 0.95 * counts_pdf["count"].sum()
        )


def test_delay_effect_is_recovered_despite_route_and_hour_confounding(spark, tmp_path):
    rng = random.Random(8)
    delays = {"Serious": 40, "Minimal": 0}
    tables = {
        "bus_stops": [],
        "route_stops": [],
        "road_disruptions": [],
        "arrival_snapshots": [],
    }
    for line in range(6):
        route = {"lineid": str(line), "direction": "out"}
        eta_by_hour = {8: 0, 12: 0}
        for stop_seq in range(16):
            stop = {"stop_id": 100 * line + stop_seq, "stationname": f"Stop {stop_seq}"}
            tables["bus_stops"].append(
                {**stop, "longitude": stop_seq / 100, "latitude": float(line)}
            )
            tables["route_stops"].append({**route, **stop, "stop_seq": stop_seq})
            level = rng.choice(list(delays)) if rng.random() < 0.1 + line / 10 else None
            if level:
                point = f"[{stop_seq / 100},{line}]"
                tables["road_disruptions"].append(
                    disruption(point, severity=level, point=point)
                )
            # The disruptions are active from 08:00 to 10:00, when baseline travel times are also higher.
            for hour in eta_by_hour:
                eta_by_hour[hour] += (
                    60
                    + 15 * line
                    + rng.randint(-3, 3)
                    + (30 + delays.get(level, 0) if hour == 8 else 0)
                )
                poll = {
                    "snapshot_ts": at(f"2026-03-02T{hour:02}:30"),
                    "vehicleid": "V",
                    "timetostation": eta_by_hour[hour],
                }
                tables["arrival_snapshots"].append({**route, **stop, **poll})

    effects_df = delay_effect.disruption_delay_effect(
        spark, write_tables(tmp_path, **tables)
    )
    assert collect_sorted_rows(
        effects_df, "severity", "delay_seconds", "is_significant"
    ) == [
        ("minimal", pytest.approx(0, abs=2), False),
        ("serious", pytest.approx(40, abs=2), True),
    ]


@pytest.mark.parametrize(
    "undisrupted_poll", ["2026-03-02T12:30", "2026-03-01T08:30", None]
)
def test_delay_effect_controls_for_segment_length(run_job, undisrupted_poll):
    rng, east = random.Random(3), 0
    eta_by_poll = dict.fromkeys(filter(None, ["2026-03-02T08:30", undisrupted_poll]), 0)
    tables = {
        name: []
        for name in ("bus_stops", "route_stops", "road_disruptions", "arrival_history")
    }
    for stop_seq in range(30):
        is_long = stop_seq % 2
        # When a segment has undisrupted travel times, space stops evenly so coordinates do not reveal its length.
        metres = rng.randint(300, 500) + 500 * is_long
        east += 400 if undisrupted_poll else metres
        stop = {
            **stop_at(stop_seq, east),
            "lineid": "7",
            "direction": "out",
            "stop_seq": stop_seq,
            "vehicleid": "V",
        }
        tables["bus_stops"].append(stop)
        tables["route_stops"].append(stop)
        tables["road_disruptions"] += [
            disruption(str(stop_seq), point=point_at(east))
        ] * is_long
        for poll in eta_by_poll:
            eta_by_poll[poll] += metres // 8 + rng.randint(-2, 2) + 20 * ("T08" in poll)
            tables["arrival_history"].append(
                {**stop, "snapshot_ts": at(poll), "timetostation": eta_by_poll[poll]}
            )
    ((*_, delay_seconds, _, is_significant),) = run_job(
        "disruption_delay_effect", {"metres": 100.0}, **tables
    )
    assert abs(delay_seconds) < 4
    assert not is_significant


def test_delay_effect_is_unchanged_with_broadcast_disabled(spark, data_dir):
    expected = delay_effect.disruption_delay_effect(spark, data_dir).toArrow()
    assert expected.num_rows
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            delay_effect.disruption_delay_effect(spark, data_dir).toArrow(), expected
        )


def test_duration_model_fits_rare_category(run_job):
    rows = []
    for i in range(5000):
        start = at("2026-01-01") + timedelta(minutes=20 * i)
        is_rare = i % 250 == 0
        end = start + timedelta(hours=2000 if is_rare else 20)
        times = {"startdatetime": start.isoformat(), "enddatetime": end.isoformat()}
        rows.append(
            disruption(str(i), category="Tunnels" if is_rare else "Roadworks", **times)
        )
    assert all(
        actual / 2 < predicted < actual * 2
        for _, actual, predicted in run_job("duration_model", road_disruptions=rows)
    )


def test_topics_separate_causes_within_category_down_to_min_comments(run_job):
    causes = (
        ["gas pipe mended"] * 2500
        + ["crane lifts plant"] * 2500
        + ["swans cross"] * 4
        + ["kites fly"] * 3
    )
    restrictions = (
        "The footway is narrowed",
        "A contraflow is running",
        "Parking is suspended",
    )
    rows = [
        disruption(f"{i:04}", comments=f"{restrictions[i % 3]} while {cause}. Go slow.")
        for i, cause in enumerate(causes)
    ]
    result = run_job("comment_topics", {"min_comments": 4}, road_disruptions=rows)
    assert [topic for _, _, topic, _ in result] == [*causes[:-3], None, None, None]
