"""Spark jobs that ingest, merge and analyse road disruption and bus arrival feeds."""

__version__ = "0.1.0"
