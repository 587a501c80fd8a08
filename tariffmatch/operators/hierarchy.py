"""Parse the tariff hierarchy from a dump (columns ``line_no`` and ``line``) and enrich regulations with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.binding import evaluate_once
from tariffmatch.functions.codes import (
    LEVEL_LENGTHS,
    ancestor_code,
    parse_leading_code,
    parse_node_code,
    parse_node_description,
)
from tariffmatch.runtime.skew import join_lookup
from tariffmatch.runtime.workspace import materialize


def hierarchy_nodes(dump: DataFrame) -> DataFrame:
    """Parse node lines into ``code``, ``description`` and ``line_no``, keeping the first occurrence of each code."""
    return (
        dump.select(
            "line_no",
            "line",
            evaluate_once(parse_node_code(F.col("line"))).alias("code"),
        )
        .filter(F.col("code") != "")
        .groupBy("code")
        .agg(
            parse_node_description(F.min_by("line", "line_no")).alias("description"),
            F.min("line_no").alias("line_no"),
        )
    )


def _extract_codes(dump: DataFrame) -> DataFrame:
    return dump.select(
        evaluate_once(parse_leading_code(F.col("line"))).alias("code")
    ).filter(F.col("code") != "")


def known_codes(dump: DataFrame) -> DataFrame:
    """Return every distinct ``code`` of 4 to 10 digits that starts a line, with or without a description."""
    return _extract_codes(dump).distinct()


def with_code_levels(df: DataFrame) -> DataFrame:
    """Add ``group_code``, ``heading_code`` and ``subheading_code``: the first 2, 4 and 6 characters of ``code``."""
    return df.withColumns(
        {
            f"{level}_code": ancestor_code(F.col("code"), level)
            for level in LEVEL_LENGTHS
        }
    )


def with_ancestors(regulations: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each regulation's ancestor codes and names (``group_name`` etc.), and ``hierarchy_text``.

    ``hierarchy_text`` concatenates the names from the top level down, skipping null, empty and duplicate names.
    """
    # Catalyst pushes this filter below the aggregation of the dump, leaving at most about a million codes.
    ancestors = materialize(
        nodes.filter(F.length("code").isin(*LEVEL_LENGTHS.values())).select(
            "code", "description"
        )
    )
    enriched = with_code_levels(regulations)
    for level in LEVEL_LENGTHS:
        enriched = join_lookup(
            enriched,
            ancestors.toDF(f"{level}_code", f"{level}_name"),
            [f"{level}_code"],
            "left",
        )
    names = F.array(
        *(F.nullif(F.col(f"{level}_name"), F.lit("")) for level in LEVEL_LENGTHS)
    )
    return enriched.withColumn(
        "hierarchy_text", F.array_join(F.array_distinct(names), " ")
    )


def hierarchy_coverage(enriched: DataFrame) -> DataFrame:
    """Summarize :func:`with_ancestors` output in one row, counting the regulations with an ancestor at each level."""
    n_with_path = F.count_if(F.col("hierarchy_text") != "")
    return enriched.agg(
        F.count("*").alias("n_regulations"),
        *(
            F.count(f"{level}_name").alias(f"{level}_{length}")
            for level, length in LEVEL_LENGTHS.items()
        ),
        n_with_path.alias("non_empty_path"),
        (n_with_path == F.count("*")).alias("passed"),
    )


def code_coverage(regulations: DataFrame, dump: DataFrame) -> DataFrame:
    """Flag each regulation whose code appears in the dump, and add the totals to every row."""
    regulation_codes = regulations.select("code").distinct()
    matched_codes = (
        join_lookup(_extract_codes(dump), regulation_codes, ["code"], "left_semi")
        .distinct()
        .withColumn("found", F.lit(True))
    )
    flagged = materialize(
        regulations.join(matched_codes, "code", "left").select(
            "regulation_id",
            "code",
            "description",
            F.col("found").isNotNull().alias("is_known"),
        )
    )
    totals = {"n_known": F.count_if("is_known"), "n_regulations": F.count("*")}
    return flagged.withColumns(
        {name: flagged.agg(total).scalar() for name, total in totals.items()}
    )


def code_distribution(regulations: DataFrame) -> DataFrame:
    """Count the regulations per tariff group, ordered by group code, and add the total number of groups."""
    group_counts = (
        with_code_levels(regulations.filter(F.col("code").isNotNull()))
        .groupBy("group_code")
        .agg(F.count("*").alias("n_regulations"))
    )
    return group_counts.withColumn(
        "n_groups", group_counts.agg(F.count("*")).scalar()
    ).orderBy("group_code")
