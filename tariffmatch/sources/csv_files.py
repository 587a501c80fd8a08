"""Read and write rankings and label sheets as RFC 4180-quoted CSV with a header. Output is a directory of part files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.runtime.workspace import store
from tariffmatch.schema import LABEL_COLUMNS, RANKING_COLUMNS, require_columns
from tariffmatch.sources.tables import require_path

RANKING_SCHEMA = "declaration_id string, rank int, regulation_id string, score double"

# By default Spark escapes quotes with a backslash and trims values on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_predictions(
    ranking: DataFrame, out_dir: str, single_file: bool = False
) -> DataFrame:
    """Overwrite ``predictions.csv`` with a valid ranking and return a DataFrame that reads it back.

    Rows are sorted by declaration and rank across the part files, in file name order. ``single_file`` sends all
    rows through one task, so use it only for small exports.
    """
    path = f"{out_dir}/predictions.csv"
    sorted_df = ranking.select(*RANKING_COLUMNS).orderBy("declaration_id", "rank")
    (sorted_df.coalesce(1) if single_file else sorted_df).write.options(
        **CSV_OPTIONS
    ).csv(path, mode="overwrite")
    return read_predictions(ranking.sparkSession, path)


def read_predictions(
    spark: SparkSession, path: str, schema: str = RANKING_SCHEMA
) -> DataFrame:
    """Read a ranking CSV with string ids. Valid rankings have no nulls, so empty ids are read as empty strings."""
    return spark.read.options(**CSV_OPTIONS).csv(path, schema=schema).fillna("")


def is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranking from a ranking job's CSV output if ``path`` ends in ``.csv``, otherwise from Parquet."""
    require_path(spark, path)
    return (
        read_predictions(spark, path) if is_csv(path) else spark.read.parquet(path)
    ).select(*RANKING_COLUMNS)


def write_runs(rankings: DataFrame, out_dir: str) -> DataFrame:
    """Like :func:`write_predictions` for multiple runs, partitioned as ``runs/run_name=...``."""
    path = f"{out_dir}/runs"
    columns = ["run_name", *RANKING_COLUMNS]
    sorted_df = rankings.select(*columns).orderBy("run_name", "declaration_id", "rank")
    sorted_df.write.options(**CSV_OPTIONS, partitionOverwriteMode="static").partitionBy(
        "run_name"
    ).csv(path, "overwrite")
    return read_predictions(
        rankings.sparkSession, path, f"{RANKING_SCHEMA}, run_name string"
    ).select(*columns)


def write_label_sheet(sheet: DataFrame, path: str) -> None:
    """Write a sampled sheet as one part file sorted by ``pick_no``. Skip if ``path`` exists, to protect manual labels."""
    sorted_df = sheet.coalesce(1).sortWithinPartitions("pick_no").select(*LABEL_COLUMNS)
    sorted_df.write.options(**CSV_OPTIONS).csv(path, mode="ignore")


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually edited CSV using its header. Values are untrimmed strings, and empty fields are null.

    ``is_ragged`` flags rows whose field count differs from the header's, for example due to an unquoted comma.
    """
    # Line ending auto-detection would also rewrite CRLF inside quotes, so split on LF and strip the trailing CR below.
    reader = spark.read.options(
        **CSV_OPTIONS, lineSep="\n", columnNameOfCorruptRecord="ragged"
    )
    header = [
        name.removesuffix("\r")
        for name in reader.csv(require_path(spark, path)).columns
    ]
    fields = [f"field_{i}" for i in range(len(header))]
    # Materialize first: Spark only checks the field count when all columns are read.
    rows = store(
        reader.schema(
            ", ".join(f"{field} string" for field in [*fields, "ragged"])
        ).csv(path)
    )
    *leading_cols, last_col = map(F.col, fields)
    values = [
        *leading_cols,
        F.nullif(F.regexp_replace(last_col, r"\r\z", ""), F.lit("")),
    ]
    rows = rows.filter(F.concat_ws("", *fields) != "\r")
    aliased_cols = (value.alias(name) for value, name in zip(values, header))
    return rows.select(*aliased_cols, F.col("ragged").isNotNull().alias("is_ragged"))


def read_label_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a completed label sheet with :func:`read_sheet`, placing ``declaration_id`` first."""
    sheet = read_sheet(spark, path)
    require_columns(sheet, LABEL_COLUMNS)
    return sheet.select(
        "declaration_id",
        *(name for name in LABEL_COLUMNS if name != "declaration_id"),
        "is_ragged",
    )
