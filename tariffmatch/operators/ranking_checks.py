"""Validation rules that a ranking must pass before downstream use.

A *list* is the rows of one run for one declaration. A valid ranking has exactly one list per declaration and no
extra lists. Each holds k distinct known regulations at ranks 1 to k, with finite, non-increasing scores.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from tariffmatch.operators.reports import EXAMPLE_COUNT, ValidationResult, explode_names
from tariffmatch.runtime.skew import first_rows, join_lookup
from tariffmatch.runtime.workspace import store
from tariffmatch.schema import RANKING_COLUMNS, TOP_K, require_positive

LIST = ("run_name", "declaration_id")

# Rule names and their error messages, in evaluation order.
RULES = {
    "missing_values": "a ranking cannot hold missing values",
    "infinite_score": "scores have to be finite values",
    "declaration_mismatch": "declaration_id mismatch between the ranking and the declarations",
    "unknown_regulations": "the ranking lists unknown regulations",
    "repeated_regulation": "the regulations of a list must be unique",
    "list_size": "every list needs exactly {top_k} predictions",
    "rank_sequence": "a list's ranks must be exactly 1 to {top_k}",
    "score_order": "a score rises as the rank increases",
}
# Row-level rules, as SQL predicates that are true on violation.
ROW_RULES = {
    "missing_values": " or ".join(
        [*(f"{name} is null" for name in RANKING_COLUMNS), "isnan(score)"]
    ),
    "infinite_score": "abs(double(score)) = double('infinity')",
}

# Prevalidation needs two columns per rank, so longer lists fall back to full validation.
MAX_SLOTS = 40
# Ranks are compared within bands of 2 ** 16 and then across bands, which bounds the size of each window partition.
RANK_BAND_BITS = 16


def require_ranking_schema(ranking: DataFrame, top_k: int) -> None:
    """Raise an error if ``top_k`` is below 1 or the columns do not exactly match the ranking schema."""
    require_positive(top_k=top_k)
    if tuple(ranking.columns) != RANKING_COLUMNS:
        raise ValueError(
            f"a ranking has the columns {list(RANKING_COLUMNS)} in that order, not {ranking.columns}"
        )
    if not isinstance(ranking.schema["rank"].dataType, IntegralType):
        raise ValueError("rank needs an integer dtype")
    if not isinstance(ranking.schema["score"].dataType, NumericType):
        raise ValueError("score needs a numeric dtype")


def _prevalidate_lists(
    rankings: DataFrame,
    regulations: DataFrame,
    top_k: int,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return one row per list, with ``is_valid`` true if a cheap single-pass check proves the list valid.

    The expected lists in ``wanted`` are flagged, and added if missing. The aggregation keeps one slot per rank, so
    its state has a fixed size for any list length. Partial aggregation means about one row per list is shuffled.
    """
    is_valid_row = ~F.expr(" or ".join(ROW_RULES.values())) & F.col("is_listed")
    rows = join_lookup(
        rankings, _regulation_lookup(regulations), ["regulation_id"], "left"
    ).select(
        *LIST,
        "score",
        F.xxhash64("regulation_id").alias("mark"),
        F.when(is_valid_row, F.col("rank")).alias("slot"),
    )
    rows = rows.withColumn("is_wanted", F.lit(None).cast("boolean"))
    if wanted is not None:
        rows = rows.unionByName(
            wanted.withColumn("is_wanted", F.lit(True)), allowMissingColumns=True
        )

    slots = range(1, min(top_k, MAX_SLOTS) + 1)
    scores, hashes = (
        [f"max(if(slot = {slot}, {name}, null))" for slot in slots]
        for name in ("score", "mark")
    )
    checks = [
        f"count_if(is_wanted is null) = {top_k}",
        # Distinct hashes imply distinct regulations. A hash collision only sends the list to full validation.
        f"size(array_except(array({', '.join(hashes)}), array(bigint(null)))) = {top_k}",
        *(
            f"{score} >= {next_score}"
            for score, next_score in itertools.pairwise(scores)
        ),
    ]
    is_valid = F.expr(" and ".join(checks)).alias("is_valid")
    return rows.groupBy(*LIST).agg(F.max("is_wanted").alias("is_wanted"), is_valid)


def _select_suspect_lists(lists: DataFrame) -> DataFrame:
    return lists.filter("is_wanted is null or not is_valid").select(*LIST, "is_wanted")


def _prevalidate_existing_lists(
    rankings: DataFrame, declarations: DataFrame, regulations: DataFrame, top_k: int
) -> DataFrame:
    """Apply :func:`_prevalidate_lists` to the runs present in ``rankings``. Missing lists produce no row."""
    expected_ids = declarations.select("declaration_id", F.lit(True).alias("is_wanted"))
    return (
        _prevalidate_lists(rankings, regulations, top_k)
        .drop("is_wanted")
        .join(expected_ids, "declaration_id", "left")
    )


def _regulation_lookup(regulations: DataFrame) -> DataFrame:
    return regulations.select("regulation_id", F.lit(True).alias("is_listed"))


def _merge_rank_ranges(ranges: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Merge summaries of consecutive rank ranges into one summary per ``keys``."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    score_increases = F.col("rises") | (
        F.col("highest") > F.min("lowest").over(preceding_window)
    )
    return (
        ranges.withColumn("rises", score_increases)
        .groupBy(*keys)
        .agg(
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.bool_or("rises").alias("rises"),
            *(
                F.sum(name).alias(name)
                for name in ("rows", "ranks_in_range", *ROW_RULES)
            ),
        )
    )


def _list_summaries(rankings: DataFrame, top_k: int) -> DataFrame:
    score = F.when(F.col("rank").isNotNull() & ~F.isnan("score"), F.col("score"))
    rank_summaries = rankings.groupBy(*LIST, "rank").agg(
        F.min(score).alias("lowest"),
        F.max(score).alias("highest"),
        F.lit(False).alias("rises"),
        F.count("*").alias("rows"),
        F.when(F.col("rank").between(1, top_k), 1).otherwise(0).alias("ranks_in_range"),
        *(
            F.count_if(F.expr(predicate)).alias(rule)
            for rule, predicate in ROW_RULES.items()
        ),
        F.shiftright("rank", RANK_BAND_BITS).alias("band"),
    )
    return _merge_rank_ranges(
        _merge_rank_ranges(rank_summaries, [*LIST, "band"], "rank"), LIST, "band"
    )


def _find_violations(
    rankings: DataFrame,
    suspect_lists: DataFrame,
    regulations: DataFrame,
    top_k: int,
    offender_col: str,
) -> DataFrame:
    """Fully validate the suspect lists, returning ``run_name``, ``rule_name``, ``offender`` and violation count ``n``.

    ``offender`` is the list's declaration id, or the value of ``offender_col`` for an unknown regulation. This
    rescans the rankings and needs several shuffles, but only the rows of the suspect lists are shuffled.
    """
    suspect_lists = store(suspect_lists)
    has_declaration_id = F.col("declaration_id").isNotNull()
    flagged = join_lookup(
        rankings,
        suspect_lists.select(*LIST, F.lit(True).alias("is_suspect")),
        LIST,
        "left",
    )
    suspect_rows = store(
        flagged.filter(F.col("is_suspect") | ~has_declaration_id).drop("is_suspect")
    )

    def unpivot_violations(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
        structs = (
            F.struct(
                F.lit(rule),
                offender_col if rule == "unknown_regulations" else "declaration_id",
                n,
            )
            for rule, n in counts.items()
        )
        typed_structs = (
            struct.cast("struct<rule_name string, offender string, n bigint>")
            for struct in structs
        )
        return df.select("run_name", F.inline(F.array(*typed_structs))).filter("n > 0")

    wrong_size = F.col("rows") != top_k
    rank_rules = {
        **{rule: F.col(rule) for rule in ROW_RULES},
        "declaration_mismatch": has_declaration_id
        & (F.col("rows").isNull() | F.col("is_wanted").isNull()),
        "list_size": has_declaration_id & wrong_size,
        "rank_sequence": has_declaration_id
        & (wrong_size | (F.col("ranks_in_range") != top_k)),
        "score_order": has_declaration_id & F.col("rises"),
    }
    lists = _list_summaries(suspect_rows, top_k).join(suspect_lists, list(LIST), "full")

    pair_rules = {
        "unknown_regulations": F.col("is_listed").isNull(),
        "repeated_regulation": has_declaration_id & (F.col("count") > 1),
    }
    pairs = (
        suspect_rows.filter(F.col("regulation_id").isNotNull())
        .groupBy(*LIST, "regulation_id")
        .count()
    )
    pairs = join_lookup(
        pairs, _regulation_lookup(regulations), ["regulation_id"], "left"
    )
    return unpivot_violations(lists, rank_rules).unionByName(
        unpivot_violations(pairs, pair_rules).distinct()
    )


def _rule_number() -> Column:
    return F.array_position(F.lit(list(RULES)), F.col("rule_name"))


def check_rankings(
    rankings: DataFrame,
    declarations: DataFrame,
    regulations: DataFrame,
    top_k: int = TOP_K,
) -> DataFrame:
    """Count violations per run and rule, and flag each run's ``first_failure``."""
    require_ranking_schema(rankings.drop("run_name"), top_k)
    lists = store(
        _prevalidate_existing_lists(rankings, declarations, regulations, top_k)
    )
    runs = lists.groupBy("run_name").agg(
        (declarations.count() - F.count("is_wanted")).alias("missing")
    )
    missing = F.when(
        F.col("rule_name") == "declaration_mismatch", F.col("missing")
    ).otherwise(0)
    rule_grid = runs.withColumn("rule_name", explode_names(RULES)).select(
        "run_name", "rule_name", missing.alias("n")
    )
    violations = _find_violations(
        rankings, _select_suspect_lists(lists), regulations, top_k, "regulation_id"
    ).drop("offender")
    report = (
        violations.unionByName(rule_grid)
        .groupBy("run_name", "rule_name")
        .agg(F.sum("n").alias("n_violations"))
    )
    failed_rule_number = F.when(F.col("n_violations") > 0, _rule_number())
    is_first_failure = failed_rule_number == F.min(failed_rule_number).over(
        Window.partitionBy("run_name")
    )
    return report.withColumn("first_failure", is_first_failure.eqNullSafe(True))


def screen_lists(
    rankings: DataFrame,
    declarations: DataFrame,
    regulations: DataFrame,
    top_k: int = TOP_K,
) -> ValidationResult:
    """Keep the rows of valid lists. Reject all rows of an invalid list, with its first violated rule as the reason."""
    require_ranking_schema(rankings.drop("run_name"), top_k)
    suspect_lists = _select_suspect_lists(
        _prevalidate_existing_lists(rankings, declarations, regulations, top_k)
    )
    violations = _find_violations(
        rankings, suspect_lists, regulations, top_k, "declaration_id"
    )
    by_list = violations.groupBy("run_name", F.col("offender").alias("declaration_id"))
    invalid_lists = store(
        by_list.agg(F.min_by("rule_name", _rule_number()).alias("reason"))
    )
    reason = F.when(F.col("declaration_id").isNull(), "missing_values").otherwise(
        F.col("reason")
    )
    return ValidationResult.by(
        join_lookup(rankings, invalid_lists, LIST, "left"), reason
    )


def require_valid_runs(
    rankings: DataFrame,
    declarations: DataFrame,
    regulations: DataFrame,
    runs: Sequence[str],
    top_k: int = TOP_K,
) -> None:
    """Raise ``ValueError`` for the first rule violated by one of the ``runs``, with a sample of offending ids."""
    require_ranking_schema(rankings.drop("run_name"), top_k)
    expected_lists = declarations.select(
        "declaration_id", explode_names(runs).alias("run_name")
    )
    suspect_lists = _select_suspect_lists(
        _prevalidate_lists(rankings, regulations, top_k, expected_lists)
    )
    if not suspect_lists.count():
        return
    violations = _find_violations(
        rankings, suspect_lists, regulations, top_k, "regulation_id"
    )
    examples = (
        first_rows(
            violations, ["run_name", "rule_name"], ["offender"], EXAMPLE_COUNT, "place"
        )
        .sort("place")
        .collect()
    )
    for run, (rule, message) in itertools.product(runs, RULES.items()):
        if offending_ids := [
            row.offender
            for row in examples
            if (row.run_name, row.rule_name) == (run, rule)
        ]:
            raise ValueError(f"{run}: {message.format(top_k=top_k)}: {offending_ids}")


def require_valid_ranking(
    ranking: DataFrame,
    declarations: DataFrame,
    regulations: DataFrame,
    top_k: int = TOP_K,
) -> None:
    """Validate a single ranking with :func:`require_valid_runs`."""
    require_ranking_schema(ranking, top_k)
    require_valid_runs(
        ranking.withColumn("run_name", F.lit("ranking")),
        declarations,
        regulations,
        ["ranking"],
        top_k,
    )


def validated(
    ranking: DataFrame,
    declarations: DataFrame,
    regulations: DataFrame,
    top_k: int = TOP_K,
) -> DataFrame:
    """Materialize and validate a ranking, then return exactly the validated rows, including any extra columns."""
    stored = store(ranking)
    require_valid_ranking(
        stored.select(*RANKING_COLUMNS), declarations, regulations, top_k
    )
    return stored
