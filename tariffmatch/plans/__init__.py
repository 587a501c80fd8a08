"""Predefined jobs and reports. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``, unless a job is documented as reading raw files. Jobs
that write output take an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with equivalent reference queries in DuckDB SQL. The tests compare the two.
"""

JOB_MODULES = (
    "ranking",
    "reranking",
    "corpus",
    "experiments",
    "evaluation",
    "fusion",
    "checks",
    "audit",
    "text",
    "tariff",
    "labelling",
    "learning",
    "serving",
    "maintenance",
    "streams",
)
