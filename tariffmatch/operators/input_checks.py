"""Input table validation. ``check_`` functions return a report; ``require_`` functions raise ``ValueError``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.codes import CODE_LENGTH
from tariffmatch.functions.labels import CONFIDENCES, SPLITS, matching_condition_names
from tariffmatch.functions.text import is_blank
from tariffmatch.operators.reports import (
    EXAMPLE_COUNT,
    sample_distinct_values,
    first_matching_condition,
    cartesian_grid,
    one_row_each,
)
from tariffmatch.runtime.skew import first_rows, join_lookup
from tariffmatch.schema import require_columns


def check_table(frame: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return a one-row report of missing columns, null ids and duplicate ids. ``required[0]`` is the id column."""
    record_id = (
        F.col(required[0])
        if required[0] in frame.columns
        else F.lit(None).cast("string")
    )
    id_counts = frame.groupBy(record_id.alias("id")).agg(F.count("*").alias("copies"))
    record_count = F.coalesce(F.sum("copies"), F.lit(0))
    null_id_count = F.coalesce(
        F.sum(F.when(F.col("id").isNull(), F.col("copies"))), F.lit(0)
    )
    report = id_counts.agg(
        record_count.alias("n_records"),
        F.lit(len(set(required) - set(frame.columns))).alias("n_missing_columns"),
        null_id_count.alias("n_null_ids"),
        (record_count - null_id_count - F.count("id")).alias("n_surplus_ids"),
    )
    return report.withColumn(
        "passed", F.greatest("n_missing_columns", "n_null_ids", "n_surplus_ids") == 0
    )


def require_table(frame: DataFrame, required: Sequence[str]) -> None:
    """Raise ``ValueError`` unless all ``required`` columns exist and the first is a unique, non-null id."""
    require_columns(frame, required)
    report = check_table(frame, required).first()
    if not report.passed:
        raise ValueError(
            f"{required[0]} must be present and unique: {report.n_null_ids} null, {report.n_surplus_ids} repeated"
        )


def check_codes(regulations: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Count violations per rule. The corpus must have the expected row count and unique, non-null, ten-digit codes."""
    code, row_count = F.col("code"), F.count("*")
    rules = {
        "row_count": F.abs(
            row_count - (row_count if expected_rows is None else expected_rows)
        ),
        "code_null": F.count_if(code.isNull()),
        "code_repeated": F.count(code) - F.count_distinct(code),
        "code_length": F.count_if(F.length(code) != CODE_LENGTH),
        "code_digits": F.count_if(~code.rlike(r"\A[0-9]+\z")),
    }
    report = one_row_each(regulations, rules, "rule_name", "n_violations")
    return report.withColumn("passed", F.col("n_violations") == 0)


def require_codes(regulations: DataFrame, expected_rows: int | None = None) -> None:
    """Raise ``ValueError`` if :func:`check_codes` reports any violations."""
    failed_rules = (
        check_codes(regulations, expected_rows).filter("not passed").collect()
    )
    if failed_rules:
        raise ValueError(
            "bad codes: "
            + ", ".join(f"{row.rule_name} ({row.n_violations})" for row in failed_rules)
        )


def check_labels(
    labels: DataFrame,
    declarations: DataFrame,
    regulations: DataFrame,
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Validate the labels and return one row of ``declaration_id`` and ``rule_name`` per violation.

    If the ``sampled`` split assignments are given, also report labels that were not sampled for their split
    (``not_drawn``) and sampled declarations that have no label in their split (``not_labelled``).
    """
    declaration_ids = declarations.select(
        "declaration_id", F.lit(True).alias("is_declared")
    )
    regulation_ids = regulations.select(
        F.col("regulation_id").alias("expected_regulation_id"),
        F.lit(True).alias("is_listed"),
    )
    joined = join_lookup(
        labels.join(declaration_ids, "declaration_id", "left"),
        regulation_ids,
        ["expected_regulation_id"],
        "left",
    )
    rules = {
        "bad_split": ~F.col("split").isin(*SPLITS).eqNullSafe(True),
        "unknown_declaration": F.col("is_declared").isNull(),
        "bad_confidence": ~F.col("confidence").isin(*CONFIDENCES).eqNullSafe(True),
        "unknown_regulation": F.col("is_listed").isNull(),
        "blank_rationale": is_blank("rationale"),
    }
    if "is_ragged" in labels.columns:
        rules["wrong_field_count"] = F.col("is_ragged")
    report = joined.select(
        "declaration_id", F.explode(matching_condition_names(rules)).alias("rule_name")
    )
    if sampled is not None:
        actual, expected = (
            frame.select("declaration_id", "split") for frame in (labels, sampled)
        )
        for rule, rows in {
            "not_drawn": actual.exceptAll(expected),
            "not_labelled": expected.exceptAll(actual),
        }.items():
            report = report.unionByName(
                rows.select("declaration_id", F.lit(rule).alias("rule_name"))
            )
    return report


def require_labels(
    labels: DataFrame,
    declarations: DataFrame,
    regulations: DataFrame,
    sampled: DataFrame | None = None,
) -> None:
    """Raise ``ValueError`` if :func:`check_labels` reports any violations."""
    report = check_labels(labels, declarations, regulations, sampled)
    examples = sample_distinct_values(
        report.select(F.concat_ws(": ", "declaration_id", "rule_name").alias("fault")),
        "fault",
    )
    if examples:
        raise ValueError(f"bad labels: {examples}")


def reconcile_labels(
    labels: DataFrame,
    declarations: DataFrame,
    regulations: DataFrame,
    sampled: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Return one row per ``sampled`` or labelled id, with its ``drawn_split``, ``sheet_split`` and ``status``.

    The status is the first match among ``not_drawn``, ``not_returned``, ``wrong_split``, ``faulty`` (the label
    fails :func:`check_labels`) and ``accepted``. Raises ``ValueError`` on duplicate ids and, if ``strict`` is set,
    on any row that is not accepted.
    """
    sides = []
    for name, table in {"drawn": sampled, "sheet": labels}.items():
        require_table(table, ["declaration_id", "split"])
        sides.append(
            table.select(
                "declaration_id",
                F.col("split").alias(f"{name}_split"),
                F.lit(True).alias(name),
            )
        )
    invalid_labels = (
        check_labels(labels, declarations, regulations)
        .groupBy("declaration_id")
        .agg(F.lit(True).alias("faulty"))
    )
    statuses = {
        "not_drawn": F.col("drawn").isNull(),
        "not_returned": F.col("sheet").isNull(),
        "wrong_split": ~F.col("drawn_split").eqNullSafe(F.col("sheet_split")),
        "faulty": F.col("faulty"),
        "accepted": F.lit(True),
    }
    joined = sides[0].join(
        sides[1].join(invalid_labels, "declaration_id", "left"),
        "declaration_id",
        "full",
    )
    report = joined.select(
        "declaration_id",
        "drawn_split",
        "sheet_split",
        first_matching_condition(statuses).alias("status"),
    )
    rejected = report.filter("status != 'accepted'").select(
        F.concat_ws(": ", "declaration_id", "status").alias("row")
    )
    if strict and (examples := sample_distinct_values(rejected, "row")):
        raise ValueError(f"the sheet does not match the draw: {examples}")
    return report


def compare_id_sets(
    declarations: DataFrame, sources: DataFrame, source_names: Sequence[str]
) -> DataFrame:
    """Compare the declaration ids with each source's ids. ``sources`` has ``source_name`` and ``declaration_id``.

    An id is ``missing`` if it is absent from the source and ``unknown`` if it is absent from the declarations.
    The report includes the smallest few ids of each kind as examples.
    """
    membership = (
        sources.filter(F.col("declaration_id").isNotNull())
        .groupBy("declaration_id")
        .agg(
            F.array(
                *(F.bool_or(F.col("source_name") == name) for name in source_names)
            ).alias("held_by")
        )
        .join(
            declarations.select("declaration_id", F.lit(True).alias("is_declared")),
            "declaration_id",
            "full",
        )
    )
    in_source = F.get("held_by", F.col("number")).eqNullSafe(True)
    is_declared = F.col("is_declared").isNotNull()
    states = (
        membership.select(
            "*", F.posexplode(F.lit(list(source_names))).alias("number", "source_name")
        )
        .withColumn(
            "state",
            F.when(in_source & is_declared, "common")
            .when(is_declared, "missing")
            .when(in_source, "unknown"),
        )
        .select("source_name", "state", "declaration_id")
    )
    counts = states.groupBy("source_name", "state").agg(F.count("*").alias("n"))
    example_ids = first_rows(
        states.filter(F.col("state") != "common"),
        ["source_name", "state"],
        ["declaration_id"],
        EXAMPLE_COUNT,
        "place",
    )

    def count_ids(state: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("state") == state, F.col("n"))), F.lit(0))

    def format_examples(state: str) -> Column:
        return F.array_join(
            F.sort_array(
                F.collect_list(F.when(F.col("state") == state, F.col("declaration_id")))
            ),
            ",",
        )

    report = cartesian_grid(declarations.sparkSession, source_name=source_names)
    for part in (counts, example_ids):
        report = report.unionByName(part, allowMissingColumns=True)
    return report.groupBy("source_name").agg(
        *(
            count_ids(state).alias(f"n_{state}")
            for state in ("common", "missing", "unknown")
        ),
        *(
            format_examples(state).alias(f"first_{state}")
            for state in ("missing", "unknown")
        ),
        (count_ids("missing") + count_ids("unknown") == 0).alias("is_equal"),
        (count_ids("common") == 0).alias("is_disjoint"),
    )
