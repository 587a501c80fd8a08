"""Data quality reports. Multi-column reports scan the table once and return one row per ``column_name``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tariffmatch.functions.numbers import parse_amount, percentage, integer_divide
from tariffmatch.functions.text import (
    is_blank,
    normalize_text,
    or_empty,
    whitespace_token_count,
)
from tariffmatch.operators.reports import (
    explode_names,
    cartesian_grid,
    literal_rows,
    one_row_each,
)
from tariffmatch.runtime.sizing import distinct_names, repartition_if_small
from tariffmatch.runtime.skew import WindowOps, first_rows, apply_per_group
from tariffmatch.runtime.workspace import materialize, store
from tariffmatch.schema import require_columns, require_positive

EXAMPLE_VALUES = 3
MARGIN = "All"
DIGEST_BYTES = 32
# Sketch sizes: about 0.8% standard error for distinct counts and 0.1% rank error for quantiles.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 1000


def _unpivot_columns(
    frame: DataFrame, columns: Sequence[str], *id_columns: Column
) -> DataFrame:
    """Unpivot to ``column_name`` and ``value`` rows, casting atomic values to strings and nested values to JSON."""
    require_columns(frame, columns)

    def to_entry(name: str) -> Column:
        is_atomic = isinstance(frame.schema[name].dataType, AtomicType)
        text = frame[name].cast("string") if is_atomic else F.to_json(frame[name])
        return F.struct(F.lit(name).alias("column_name"), text.alias("value"))

    return frame.select(*id_columns, F.inline(F.array(*map(to_entry, columns))))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 8 * DIGEST_BYTES))


def value_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency ``n`` of each ``value`` per column, including nulls."""
    return (
        _unpivot_columns(frame, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )


def top_values(frame: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return each column's most frequent non-null values, up to its limit. Ties are broken by ascending value."""
    counts = value_counts(frame, list(limits)).filter(F.col("value").isNotNull())
    ranked = first_rows(
        counts, ["column_name"], [F.desc("n"), "value"], max(limits.values()), "rank"
    )
    column_limit = F.map_from_arrays(F.lit(list(limits)), F.lit(list(limits.values())))[
        F.col("column_name")
    ]
    return ranked.filter(F.col("rank") <= column_limit).select(
        "column_name", "rank", "value", "n"
    )


def profile_columns(frame: DataFrame, id_column: str) -> DataFrame:
    """Report each column's type, null and distinct counts, and first few distinct values in id order.

    Long values are counted by digest to avoid shuffling their text; the example values are then looked up by id.
    """
    value_bytes = F.col("value").cast("binary")
    key = F.when(F.length(value_bytes) < DIGEST_BYTES, value_bytes).otherwise(
        _digest(value_bytes)
    )
    record_id = F.col(id_column).alias("record")
    values = store(
        _unpivot_columns(repartition_if_small(frame), frame.columns, record_id)
        .groupBy("column_name", key.alias("key"))
        .agg(F.count("*").alias("n"), F.min("record").alias("first_record"))
        .select(
            "column_name",
            F.when(F.col("key").isNotNull(), F.hash("key")).alias("mark"),
            "n",
            "first_record",
        )
    )
    null_count = F.sum(F.when(F.col("mark").isNull(), F.col("n")).otherwise(0))
    counts = values.groupBy("column_name").agg(
        null_count.alias("missing_n"),
        percentage(null_count, F.sum("n")).alias("missing_pct"),
        F.count("mark").alias("n_unique"),
        percentage(F.count("mark"), F.sum("n")).alias("unique_pct"),
    )
    # Safe to broadcast: at most three rows per column. The "mark" hash distinguishes values when ids are duplicated.
    example_keys = store(
        first_rows(
            values.dropna(subset="mark"),
            ["column_name"],
            ["first_record"],
            EXAMPLE_VALUES,
            "place",
        )
    )
    records = frame.join(
        F.broadcast(example_keys),
        frame[id_column].eqNullSafe(example_keys["first_record"]),
        "left_semi",
    )
    unpivoted = _unpivot_columns(records, frame.columns).withColumn("mark", F.hash(key))
    example_values = unpivoted.join(F.broadcast(example_keys), ["column_name", "mark"])
    ranks = range(1, EXAMPLE_VALUES + 1)
    examples = example_values.groupBy("column_name").agg(
        *(
            F.max(F.when(F.col("place") == n, F.col("value"))).alias(f"example_{n}")
            for n in ranks
        )
    )
    types = literal_rows(
        frame.sparkSession, frame.dtypes, "column_name string, dtype string"
    )
    report = types.join(counts, "column_name", "left").join(
        examples, "column_name", "left"
    )
    return report.fillna(0, ["missing_n", "n_unique"])


def profile_approx(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report exact null counts and sketch-based distinct counts and length quantiles, without shuffling values."""
    require_columns(frame, columns)

    def build_profile(name: str) -> Column:
        # Hash the values first because the HLL sketch skips empty strings.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        lengths = F.percentile_approx(
            F.length(or_empty(name)), [0.5, 0.9, 0.95], QUANTILE_ACCURACY
        )
        return F.struct(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(name).isNull()).alias("missing_n"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)).alias(
                "approx_unique"
            ),
            *(
                lengths[i].alias(f"{label}_chars")
                for i, label in enumerate(("median", "p90", "p95"))
            ),
        )

    profiles = {name: build_profile(name) for name in columns}
    return one_row_each(frame, profiles, "column_name", "profile").select(
        "column_name", "profile.*"
    )


def blank_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, empty or whitespace-only values in each column."""
    require_columns(frame, columns)
    row_count = F.count("*").alias("n_rows")
    counts = {
        name: F.struct(row_count, F.count_if(is_blank(name)).alias("n_blank"))
        for name in columns
    }
    return one_row_each(frame, counts, "column_name", "counts").select(
        "column_name", "counts.*"
    )


def duplicate_audit(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count exact and normalized duplicates per column, excluding first occurrences. Nulls are treated as equal."""
    # Group by digest so that shuffled rows have a small, fixed size regardless of text length.
    normalized_counts = (
        _unpivot_columns(repartition_if_small(frame), columns)
        .groupBy(
            "column_name",
            _digest(normalize_text("value")).alias("form"),
            _digest(F.col("value")),
        )
        .agg(F.count("*").alias("rows"))
        .groupBy("column_name", "form")
        .agg(F.sum("rows").alias("rows"), F.count("*").alias("spellings"))
    )
    duplicates = normalized_counts.select(
        "column_name",
        (F.col("rows") - F.col("spellings")).alias("exact_duplicates"),
        (F.col("rows") - 1).alias("normalized_duplicates"),
    )
    zero_filled = duplicates.unionByName(
        cartesian_grid(frame.sparkSession, column_name=columns),
        allowMissingColumns=True,
    ).fillna(0)
    return zero_filled.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in duplicates.columns[1:])
    )


def crosstab(frame: DataFrame, rows: Column, columns: Column) -> DataFrame:
    """Cross-tabulate two categories, with totals and 0 for missing combinations. Rows with a null are dropped."""
    values = frame.select(
        rows.cast("string").alias("row_value"),
        columns.cast("string").alias("column_value"),
    )
    counts = materialize(values.dropna().groupBy("row_value", "column_value").count())
    zeros = counts.select(
        "row_value", explode_names(distinct_names(counts, "column_value")), F.lit(0)
    )
    kinds = F.lit(["cell", "row_total", "column_total", "total"])
    report = (
        counts.union(zeros)
        .cube("row_value", "column_value")
        .agg(
            kinds[F.grouping_id().cast("int")].alias("kind"), F.sum("count").alias("n")
        )
        # cube() produces no grand total row for empty input.
        .unionByName(
            literal_rows(frame.sparkSession, [("total", 0)], "kind string, n bigint"),
            True,
        )
        .fillna(MARGIN, ["row_value", "column_value"])
    )
    return report.groupBy("kind", "row_value", "column_value").agg(
        F.sum("n").alias("n")
    )


def _with_cumulative_counts(counts: DataFrame, groups: WindowOps) -> DataFrame:
    """Add each group's cumulative sum of ``n`` in ``value`` order (``so_far``) and its overall sum (``total``)."""
    return groups.annotate(
        groups.running_total(counts, "so_far", F.col("n"), [F.asc("value")]),
        total=F.sum("n"),
    )


def _quantile_bounds(percent: int) -> tuple[Column, Column, Column]:
    """Return aggregates for an exact quantile's lower bound, upper bound and interpolation weight in percent."""
    position = integer_divide((F.col("total") - 1) * percent, 100)
    lower, upper = (
        F.min(F.when(F.col("so_far") > position + offset, F.col("value")))
        for offset in (0, 1)
    )
    return lower, F.coalesce(upper, lower), (F.max("total") - 1) * percent % 100


def describe_amounts(frame: DataFrame, group: str, amount_column: str) -> DataFrame:
    """Parse a text column as numbers and compute summary statistics, with exact quartiles, per non-null group.

    Quartiles are derived from cumulative counts of the distinct values, so a group's values are never collected.
    """
    value, n = F.col("value"), F.col("n")
    counts = (
        frame.filter(F.col(group).isNotNull())
        .select(group, parse_amount(F.col(amount_column)).alias("value"))
        .groupBy(group, "value")
        .agg(F.count(value).alias("n"), F.count_if(value.isNull()).alias("n_failed"))
    )

    def quartile(percent: int) -> Column:
        lower, upper, weight_pct = _quantile_bounds(percent)
        return (lower + (upper - lower) * (weight_pct / 100)).alias(f"p{percent}")

    def describe(group_counts: DataFrame, groups: WindowOps) -> DataFrame:
        cumulative = groups.annotate(
            _with_cumulative_counts(group_counts, groups), value_sum=F.sum(value * n)
        )
        mean = F.try_divide("value_sum", "total")
        return cumulative.groupBy(group).agg(
            F.sum("n_failed").alias("n_failed"),
            F.sum(n).alias("n"),
            F.max(mean).alias("mean"),
            F.sqrt(F.try_divide(F.sum(n * F.pow(value - mean, 2)), F.sum(n) - 1)).alias(
                "std"
            ),
            F.min(value).alias("min_value"),
            *map(quartile, (25, 50, 75)),
            F.max(value).alias("max_value"),
        )

    return apply_per_group(materialize(counts), [group], describe)


def text_length_stats(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact text length quantiles in code points and words, rounded down. Nulls count as empty strings."""
    text = or_empty("value")
    lengths = F.create_map(
        F.lit("chars"), F.length(text), F.lit("words"), whitespace_token_count(text)
    )
    # Lengths have low cardinality: m distinct lengths require about m * m / 2 characters of text in total.
    counts = (
        _unpivot_columns(repartition_if_small(frame), columns)
        .select("column_name", F.explode(lengths).alias("unit", "value"))
        .groupBy("column_name", "unit", "value")
        .agg(F.count("*").alias("n"))
    )

    def quantile(percent: int) -> Column:
        lower, upper, weight_pct = _quantile_bounds(percent)
        return (lower + integer_divide((upper - lower) * weight_pct, 100)).cast("int")

    percentiles = {"min": 0, "median": 50, "p90": 90, "p95": 95, "max": 100}
    metrics = [
        *((name, "chars") for name in percentiles),
        ("median", "words"),
        ("max", "words"),
    ]
    return (
        _with_cumulative_counts(counts, WindowOps(("column_name", "unit")))
        .groupBy("column_name", "unit")
        .agg(*(quantile(percent).alias(name) for name, percent in percentiles.items()))
        .groupBy("column_name")
        .agg(
            *(
                F.max(F.when(F.col("unit") == unit, F.col(name))).alias(
                    f"{name}_{unit}"
                )
                for name, unit in metrics
            )
        )
    )


def length_histogram(frame: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count text lengths in equal-width bins, including empty bins, using the same range for all columns."""
    require_positive(bins=bins)
    length = F.length(or_empty("value")).cast("long").alias("length")
    counts = materialize(
        _unpivot_columns(frame, columns).groupBy("column_name", length).count()
    )
    min_len, max_len = (
        bound or 0 for bound in counts.agg(F.min("length"), F.max("length")).first()
    )

    # Half-character units keep the arithmetic exact when a zero-width range is padded by 0.5 on each side.
    low, width = (
        (2 * min_len, 2 * (max_len - min_len))
        if max_len > min_len
        else (2 * min_len - 1, 2)
    )
    bin_no = F.least(
        integer_divide((2 * F.col("length") - low) * bins, width) + 1, F.lit(bins)
    )
    empty_bins = cartesian_grid(frame.sparkSession, column_name=columns).select(
        "column_name",
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin_no"),
        F.lit(0).alias("count"),
    )

    def bin_edge(edge_index: Column) -> Column:
        return low / 2 + edge_index * (width / 2) / bins

    return (
        counts.select("column_name", bin_no.cast("int").alias("bin_no"), "count")
        .unionByName(empty_bins)
        .groupBy("column_name", "bin_no")
        .agg(
            bin_edge(F.col("bin_no") - 1).alias("bin_low"),
            bin_edge(F.col("bin_no")).alias("bin_high"),
            F.sum("count").alias("n"),
        )
    )
