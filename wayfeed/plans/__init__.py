"""Batch jobs and reports.

Each module defines DataFrame transformations and ``job(spark, data_dir)`` entry points that apply them
to the input tables. Jobs that write output take an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
