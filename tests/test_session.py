"""Tests for session defaults, the shared directory and the CLI."""

from types import SimpleNamespace

import pytest

from tests.support import at, disruption, collect_sorted_rows, settings, write_tables
from wayfeed import cli
from wayfeed.session import apply_defaults, run_concurrently, get_shared_dir


def make_fake_cluster_session(conf):
    """Return a stub SparkSession for a cluster with remote executors."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_shared_dir_without_local_fallback():
    assert (
        get_shared_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_defaults_do_not_override_deployment_config(spark):
    with settings(spark, {"spark.sql.files.openCostInBytes": "1m"}):
        apply_defaults(spark)
        assert spark.conf.get("spark.sql.files.openCostInBytes") == "1m"


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_cli_runs_job(spark, tmp_path, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    data_dir = write_tables(
        tmp_path / "data",
        road_disruptions=[disruption("A"), disruption("B", category="Floods")],
    )
    options = [
        "--categories",
        "Floods",
        "--out-dir",
        out_dir,
        "--result",
        f"{tmp_path}/result",
    ]
    cli.main(["fact_category_lookup", data_dir, *options])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "disruption_id"
    ) == [("B",)]
