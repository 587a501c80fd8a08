"""Jobs that sample declarations for manual labelling and load the completed labels."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.functions.labels import SLICES, in_slice, slice_names
from tariffmatch.operators import sampling
from tariffmatch.operators.input_checks import check_labels, reconcile_labels
from tariffmatch.operators.reports import union_sections
from tariffmatch.operators.sampling import DEV_SEED_OFFSET, SEED
from tariffmatch.operators.search.index import Index
from tariffmatch.operators.selection import drop_ids, keep_ids
from tariffmatch.plans.inputs import read_csv_or_parquet
from tariffmatch.plans.ranking import WORD_TFIDF
from tariffmatch.runtime.workspace import exists, resolve_output_dir, store
from tariffmatch.schema import LABEL_COLUMNS, REQUIRED_DECLARATION_COLUMNS
from tariffmatch.sources.csv_files import read_label_sheet, write_label_sheet
from tariffmatch.sources.tables import read_table, read_tables, write_table

SHEET_FILE = "label_sheet.csv"
# Stratify by trade direction and country.
STRATA = ("g011", "g34")


def select_by_ids(
    spark: SparkSession, data_dir: str, lookup: str = "D000000001"
) -> DataFrame:
    """Return declaration texts for the ``holdout`` slice, the ``unlabelled`` records and a single ``lookup`` ID."""
    declarations, labels = read_tables(spark, data_dir, "declarations", "label_sheet")
    texts = declarations.select(*REQUIRED_DECLARATION_COLUMNS)
    selections = {
        "holdout": keep_ids(texts, labels.filter(in_slice("holdout"))),
        "unlabelled": drop_ids(texts, labels),
        "lookup": keep_ids(texts, [lookup]),
    }
    return union_sections("selection", selections)


def seeded_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    seed: int = SEED + DEV_SEED_OFFSET,
) -> DataFrame:
    """Return a fixed-size random sample of unlabelled declarations."""
    declarations, labels = read_tables(spark, data_dir, "declarations", "label_sheet")
    return sampling.seeded_sample(declarations, size, seed, labels)


def challenge_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample one unlabelled declaration per hard-case category."""
    declarations, labels = read_tables(spark, data_dir, "declarations", "label_sheet")
    return sampling.challenge_sample(declarations, seed, labels)


def hardest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the next declaration to label for each stored run: the unlabelled one with the lowest top score."""
    rankings, declarations, labels = read_tables(
        spark, data_dir, "run_rankings", "declarations", "label_sheet"
    )
    return sampling.select_hardest_queries(rankings, drop_ids(declarations, labels))


def stratified_sample(
    spark: SparkSession, data_dir: str, percent: int = 10, seed: int = SEED
) -> DataFrame:
    """Sample the same percentage of unlabelled declarations from each (trade direction, country) stratum."""
    declarations, labels = read_tables(spark, data_dir, "declarations", "label_sheet")
    return sampling.stratified_sample(
        declarations, STRATA, Fraction(percent, 100), seed, labels
    )


def evaluation_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample 5 holdout and 15 dev declarations from the unlabelled records, including hard cases."""
    declarations, regulations, labels = read_tables(
        spark, data_dir, "declarations", "regulations", "label_sheet"
    )
    candidates = store(
        drop_ids(declarations.select(*REQUIRED_DECLARATION_COLUMNS), labels)
    )
    return sampling.evaluation_split(
        candidates, Index(regulations).rank(candidates, WORD_TFIDF, top_k=1), seed
    )


def label_sheet_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Sample an evaluation split and write it to ``label_sheet.csv`` with blank labels, unless the file exists.

    A new sheet's IDs and splits are also written to the ``draw`` table, which is used to validate the completed sheet.
    """
    sheet = sampling.add_label_columns(evaluation_split(spark, data_dir, seed))
    out_dir = resolve_output_dir(spark, out_dir, "labelling")
    if not exists(spark, f"{out_dir}/{SHEET_FILE}"):
        write_table(sheet.select("declaration_id", "split"), out_dir, "draw")
        write_label_sheet(sheet, f"{out_dir}/{SHEET_FILE}")
    return sheet


def current_label_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Read the in-progress label sheet from ``out_dir``, first creating one with blank labels if none exists."""
    out_dir = resolve_output_dir(spark, out_dir, "labelling")
    if not exists(spark, f"{out_dir}/{SHEET_FILE}"):
        label_sheet_job(spark, data_dir, out_dir, seed)
    return read_label_sheet(spark, f"{out_dir}/{SHEET_FILE}").select(*LABEL_COLUMNS)


def read_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheet: str | None = None,
    draw: str | None = None,
) -> DataFrame:
    """Read a completed ``sheet`` (``label_sheet.csv`` by default) and add slice membership flags.

    Labels that fail validation, have the wrong number of fields, or do not match the sample stored at ``draw`` are
    kept in the result and reported in the ``label_faults`` table.
    """
    labels = read_label_sheet(spark, sheet or f"{data_dir}/{SHEET_FILE}")
    sample = read_csv_or_parquet(spark, draw) if draw else None
    violations = check_labels(
        labels, *read_tables(spark, data_dir, "declarations", "regulations"), sample
    )
    write_table(
        violations, resolve_output_dir(spark, out_dir, "labelling"), "label_faults"
    )
    return labels.drop("is_ragged").withColumns(
        {f"in_{name}": in_slice(name) for name in SLICES}
    )


def reconcile_labels_job(
    spark: SparkSession,
    data_dir: str,
    draw: str,
    sheet: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check that no label was removed, added or moved between dev and holdout relative to the sample at ``draw``.

    ``draw`` and ``sheet`` may each be a Parquet or CSV path. ``sheet`` defaults to the ``label_sheet`` table.
    """
    labels, sample = (
        read_csv_or_parquet(spark, path)
        for path in (sheet or f"{data_dir}/label_sheet.parquet", draw)
    )
    return reconcile_labels(
        labels,
        *read_tables(spark, data_dir, "declarations", "regulations"),
        sample,
        strict,
    )


def slice_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each label into one row per evaluation slice it belongs to."""
    output_columns = ["declaration_id", "expected_regulation_id", "confidence"]
    return read_table(spark, data_dir, "label_sheet").select(
        F.explode(slice_names()).alias("slice_name"), *output_columns
    )
