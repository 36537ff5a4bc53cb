"""Persist view definitions without a metastore, as SQL text in a directory that any session can load."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wayfeed.functions import quoted
from wayfeed.session import generate_unique_name
from wayfeed.sources.filesystem import HadoopDirectory


def save_view(spark: SparkSession, base_dir: str, view_name: str, query: str) -> None:
    """Save ``query`` as the definition of ``view_name`` in ``<base_dir>/views``. Other views are unchanged."""
    HadoopDirectory(spark, f"{base_dir}/views/{view_name}").write_note(
        f"{generate_unique_name()}.json", {"query": query}
    )


def register_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Register the views stored in ``base_dir`` as temporary views in this session and return their names."""
    registered_views = []
    for view_name in HadoopDirectory(spark, f"{base_dir}/views").names():
        view_dir = HadoopDirectory(spark, f"{base_dir}/views/{view_name}")
        if latest_file := view_dir.last_name("*.json"):
            spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {quoted(view_name)} AS {view_dir.read_note(latest_file)['query']}"
            )
            registered_views.append(view_name)
    return registered_views
