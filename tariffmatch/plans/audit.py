"""Data profiling reports, run individually on the input tables or together on the raw input files."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.functions.codes import ancestor_code, is_full_code
from tariffmatch.functions.numbers import parse_amount
from tariffmatch.functions.text import is_blank
from tariffmatch.operators import hierarchy, input_checks, profiling
from tariffmatch.operators.reports import one_row_each, union_sections
from tariffmatch.plans.inputs import TARIFF_LINES_FILE, read_jsonl_inputs, read_inputs
from tariffmatch.runtime.session import run_concurrently
from tariffmatch.runtime.workspace import resolve_output_dir
from tariffmatch.schema import (
    DECLARATION_TEXT_COLUMNS,
    REGULATION_TEXT_COLUMNS,
    REQUIRED_DECLARATION_COLUMNS,
    REQUIRED_REGULATION_COLUMNS,
)
from tariffmatch.sources.tables import read_table, read_tables, write_table
from tariffmatch.sources.tariff_dump import read_lines

# Direction, currency, country, procedure code and permit flag.
CATEGORY_COLUMNS = ("g011", "g221", "g34", "gd0", "has_acceptance_docs")
DECLARATION_BINS, REGULATION_BINS = 30, 40
REPEATED_TEXTS, LARGEST_GROUPS = 5, 20


def _has_permitting_docs() -> Column:
    return F.coalesce(F.array_size("permitting_docs"), F.lit(0)) > 0


def _permit_crosstab(declarations: DataFrame) -> DataFrame:
    return profiling.crosstab(
        declarations, F.col("has_acceptance_docs"), _has_permitting_docs()
    )


def _describe_amounts(declarations: DataFrame) -> DataFrame:
    return profiling.describe_amounts(
        declarations.withColumnRenamed("g221", "currency"), "currency", "g42"
    )


@dataclass(frozen=True)
class AuditReports:
    """Audit reports that cover both declarations and regulations."""

    declarations: DataFrame
    regulations: DataFrame

    @classmethod
    def of_tables(cls, spark: SparkSession, data_dir: str) -> AuditReports:
        return cls(*read_inputs(spark, data_dir))

    def _of_both(
        self, report_fn: Callable, declaration_args: Sequence, regulation_args: Sequence
    ) -> DataFrame:
        builders = [
            lambda: report_fn(self.declarations, *declaration_args),
            lambda: report_fn(self.regulations, *regulation_args),
        ]
        reports = run_concurrently(self.declarations.sparkSession, builders)
        return union_sections(
            "dataset", dict(zip(("declarations", "regulations"), reports))
        )

    def of_texts(
        self, report_fn: Callable[[DataFrame, Sequence[str]], DataFrame]
    ) -> DataFrame:
        return self._of_both(
            report_fn, [DECLARATION_TEXT_COLUMNS], [REGULATION_TEXT_COLUMNS]
        )

    def table_checks(self) -> DataFrame:
        return self._of_both(
            input_checks.check_table,
            [REQUIRED_DECLARATION_COLUMNS],
            [REQUIRED_REGULATION_COLUMNS],
        )

    def column_profiles(self) -> DataFrame:
        return self._of_both(
            profiling.profile_columns, ["declaration_id"], ["regulation_id"]
        )

    def length_histogram(self) -> DataFrame:
        report_args = (DECLARATION_TEXT_COLUMNS, DECLARATION_BINS), (
            REGULATION_TEXT_COLUMNS,
            REGULATION_BINS,
        )
        return self._of_both(profiling.length_histogram, *report_args)

    def top_values(self) -> DataFrame:
        declaration_limits = dict.fromkeys(DECLARATION_TEXT_COLUMNS, REPEATED_TEXTS)
        regulation_limits = {
            "notes": REPEATED_TEXTS,
            "explanation": REPEATED_TEXTS,
            "group_code": LARGEST_GROUPS,
        }
        return profiling.top_values(self.declarations, declaration_limits).unionByName(
            profiling.top_values(
                hierarchy.with_code_levels(self.regulations), regulation_limits
            )
        )

    def headline(self, tariff_lines: DataFrame, coverage: DataFrame) -> DataFrame:
        row_count, code = F.count("*"), F.col("code")
        summarize = functools.partial(one_row_each, name="measure", value="n")
        declaration_metrics = {
            "rows": row_count,
            **{
                f"blank_{name}": F.count_if(is_blank(name))
                for name in DECLARATION_TEXT_COLUMNS
            },
            "with_permits": F.count_if(_has_permitting_docs()),
            "flag_conflicts": F.count_if(
                F.col("has_acceptance_docs") != _has_permitting_docs()
            ),
            "bad_amounts": F.count_if(parse_amount(F.col("g42")).isNull()),
        }
        regulation_metrics = {
            "rows": row_count,
            "blank_description": F.count_if(is_blank("description")),
            "bad_codes": F.count_if(~is_full_code(code)),
            "distinct_notes": F.count_distinct("notes"),
            "distinct_explanations": F.count_distinct("explanation"),
            "code_groups": F.count_distinct(ancestor_code(code, "group")),
        }
        coverage_summary = summarize(coverage, {"codes_known": F.count_if("is_known")})
        sections = {
            "declarations": summarize(self.declarations, declaration_metrics),
            "regulations": summarize(self.regulations, regulation_metrics).union(
                coverage_summary
            ),
            "tariff_lines": summarize(tariff_lines, {"rows": row_count}).union(
                summarize(hierarchy.known_codes(tariff_lines), {"codes": row_count})
            ),
        }
        return union_sections("dataset", sections)


def data_audit_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dump_file: str = TARIFF_LINES_FILE,
) -> DataFrame:
    """Audit the raw input files: ``declarations.jsonl``, ``regulations.jsonl`` and the tariff schedule text dump.

    Writes every report as a table and returns the ``headline`` counts. Data quality issues do not fail the job;
    a missing file or required column does.
    """
    tariff_lines = read_lines(spark, f"{data_dir}/{dump_file}")
    declarations, regulations = read_jsonl_inputs(spark, data_dir)
    audit = AuditReports(declarations, regulations)
    coverage = hierarchy.code_coverage(regulations, tariff_lines)
    report_builders = {
        "headline": lambda: audit.headline(tariff_lines, coverage),
        "column_profiles": audit.column_profiles,
        "amounts": lambda: _describe_amounts(declarations),
        "permits": lambda: _permit_crosstab(declarations),
        "text_lengths": lambda: audit.of_texts(profiling.text_length_stats),
        "length_histogram": audit.length_histogram,
        "duplicates": lambda: audit.of_texts(profiling.duplicate_audit),
        "top_values": audit.top_values,
        "table_checks": audit.table_checks,
        "code_checks": lambda: input_checks.check_codes(regulations),
        "blank_counts": lambda: audit.of_texts(profiling.blank_counts),
        "category_counts": lambda: profiling.value_counts(
            declarations, CATEGORY_COLUMNS
        ),
        "code_distribution": lambda: hierarchy.code_distribution(regulations),
        "unknown_codes": lambda: coverage.filter("not is_known").select(
            "regulation_id", "code", "description"
        ),
    }
    out_dir = resolve_output_dir(spark, out_dir, "audit")

    def write_report(name: str) -> DataFrame:
        return write_table(report_builders[name](), out_dir, name)

    return run_concurrently(
        spark, (functools.partial(write_report, name) for name in report_builders)
    )[0]


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, null count, distinct count and first example values of every input column."""
    return AuditReports.of_tables(spark, data_dir).column_profiles()


def profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the declarations' string columns cheaply, using approximate distinct counts and lengths."""
    declarations = read_table(spark, data_dir, "declarations")
    return profiling.profile_approx(
        declarations, [name for name, dtype in declarations.dtypes if dtype == "string"]
    )


def blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text field's blank values, which a ranker cannot use."""
    return AuditReports.of_tables(spark, data_dir).of_texts(profiling.blank_counts)


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate permit flag by presence of listed permits, and label split by confidence, with totals."""
    declarations, labels = read_tables(spark, data_dir, "declarations", "label_sheet")
    builders = [
        lambda: _permit_crosstab(declarations),
        lambda: profiling.crosstab(labels, labels.split, labels.confidence),
    ]
    return union_sections(
        "report", dict(zip(("permits", "labels"), run_concurrently(spark, builders)))
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value of the declarations' categorical columns, including nulls."""
    return profiling.value_counts(
        read_table(spark, data_dir, "declarations"), CATEGORY_COLUMNS
    )


def describe_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the declared amounts per currency and count those that fail to parse."""
    return _describe_amounts(read_table(spark, data_dir, "declarations"))


def text_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length statistics for each text field, in characters and words."""
    return AuditReports.of_tables(spark, data_dir).of_texts(profiling.text_length_stats)


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of text field lengths with equal-width bins."""
    return AuditReports.of_tables(spark, data_dir).length_histogram()


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate values in each text field, before and after normalization."""
    return AuditReports.of_tables(spark, data_dir).of_texts(profiling.duplicate_audit)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent texts and the largest tariff groups."""
    return AuditReports.of_tables(spark, data_dir).top_values()
