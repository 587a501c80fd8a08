"""Deterministic sampling of declarations for manual labelling.

Candidates are ordered by a hash of the seed and their id. Samples are therefore independent of row order and
partitioning, and stable across task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.functions.numbers import quantize_score, is_finite
from tariffmatch.functions.wording import HARD_CASE_PATTERNS
from tariffmatch.operators.reports import literal_rows
from tariffmatch.operators.selection import Ids, drop_ids, keep_ids, tag_hard_cases
from tariffmatch.runtime.skew import WindowOps, first_rows, apply_per_group
from tariffmatch.runtime.workspace import materialize
from tariffmatch.schema import LABEL_COLUMNS, require_positive

SEED = 42
# The random dev sample uses a separate seed, so that it is not just the next rows in the holdout's sort order.
DEV_SEED_OFFSET = 100


def random_sort_keys(seed: int | Column) -> list[Column]:
    """Return sort keys that put declarations in a seeded pseudorandom order."""
    return [
        F.md5(F.concat_ws(":", F.lit(seed).cast("string"), "declaration_id")),
        F.col("declaration_id"),
    ]


def seeded_sample(
    declarations: DataFrame, size: int, seed: int = SEED, excluded: Ids = ()
) -> DataFrame:
    """Sample exactly ``size`` distinct declarations, numbered by ``pick_no``. Raise if there are too few candidates."""
    require_positive(size=size)
    sort_keys = random_sort_keys(seed)
    sample = materialize(
        drop_ids(declarations.select("declaration_id"), excluded)
        .orderBy(*sort_keys)
        .limit(size)
    )
    if (available := sample.count()) < size:
        raise ValueError(f"cannot draw {size} declarations from {available} candidates")
    sorted_ids = sample.agg(
        F.sort_array(F.collect_list(F.struct(*sort_keys)))["declaration_id"].alias(
            "ids"
        )
    )
    numbered = sorted_ids.select(
        F.posexplode("ids").alias("position", "declaration_id")
    )
    return numbered.select((F.col("position") + 1).alias("pick_no"), "declaration_id")


def challenge_sample(
    declarations: DataFrame,
    seed: int = SEED,
    excluded: Ids = (),
    patterns: Mapping[str, str] = HARD_CASE_PATTERNS,
) -> DataFrame:
    """Sample one declaration per hard-case tag, in order and without replacement. The n-th tag uses ``seed + n``."""
    tags = list(patterns)
    tag_seed = F.array_position(F.lit(tags), F.col("tag")) + seed
    # Earlier tags take at most len(tags) - 1 of a tag's candidates, so collecting len(tags) per tag is enough.
    tagged = tag_hard_cases(drop_ids(declarations, excluded), patterns)
    candidates = first_rows(
        tagged, ["tag"], random_sort_keys(tag_seed), len(tags), "place"
    ).collect()

    selected: dict[str, str] = {}
    for tag in tags:
        available = [
            row
            for row in candidates
            if row.tag == tag and row.declaration_id not in selected.values()
        ]
        if not available:
            raise ValueError(f"no unused declaration carries the tag {tag!r}")
        selected[tag] = min(available, key=lambda row: row.place).declaration_id
    rows = [
        (pick_no, *selection)
        for pick_no, selection in enumerate(selected.items(), start=1)
    ]
    return literal_rows(
        declarations.sparkSession,
        rows,
        "pick_no int, tag string, declaration_id string",
    )


def select_hardest_queries(rankings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidate with the lowest maximum finite score in each run, breaking ties by ascending id."""
    scored = rankings.filter(is_finite("score"))
    max_scores = scored.groupBy("run_name", "declaration_id").agg(
        F.max("score").alias("best_score")
    )
    hardest = first_rows(
        keep_ids(max_scores, candidates),
        ["run_name"],
        ["best_score", "declaration_id"],
        1,
        "place",
    )
    return hardest.select("run_name", "declaration_id", "best_score")


def stratified_sample(
    declarations: DataFrame,
    strata: Sequence[str],
    share: Fraction,
    seed: int = SEED,
    excluded: Ids = (),
) -> DataFrame:
    """Sample exactly the fraction ``share`` of each stratum, rounded up. Null is a valid stratum value."""
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")

    def sample_strata(df: DataFrame, window_ops: WindowOps) -> DataFrame:
        numbered = window_ops.number(df, "pick_no", random_sort_keys(seed))
        with_sizes = window_ops.annotate(numbered, stratum_size=F.count("*"))
        return with_sizes.filter(
            (F.col("pick_no") - 1) * share.denominator
            < F.col("stratum_size") * share.numerator
        )

    eligible = drop_ids(declarations.select("declaration_id", *strata), excluded)
    return apply_per_group(eligible, strata, sample_strata).select(
        *strata, "pick_no", "stratum_size", "declaration_id"
    )


def evaluation_split(
    candidates: DataFrame,
    baseline: DataFrame,
    seed: int = SEED,
    holdout_size: int = 5,
    random_dev_size: int = 10,
) -> DataFrame:
    """Sample disjoint sets for manual labelling: ``pick_no``, ``split``, ``selection_type``, ``declaration_id``.

    The random holdout is sampled first. The dev set then gets one hard case per tag, the declaration with the
    lowest top score in the ``baseline`` ranking, and an additional random sample.
    """
    selected: dict[str, tuple[str, str]] = {}

    def add_to_split(sample: DataFrame, split: str, selection_type: Column) -> None:
        for declaration_id, type_name in sample.select(
            "declaration_id", selection_type
        ).collect():
            selected[declaration_id] = (split, type_name)

    add_to_split(
        seeded_sample(candidates, holdout_size, seed), "holdout", F.lit("random")
    )
    add_to_split(challenge_sample(candidates, seed, selected), "dev", F.col("tag"))
    scored = baseline.withColumns(
        {"run_name": F.lit("baseline"), "score": quantize_score(F.col("score"))}
    )
    add_to_split(
        select_hardest_queries(scored, drop_ids(candidates, selected)),
        "dev",
        F.lit("low_lexical_score"),
    )
    add_to_split(
        seeded_sample(candidates, random_dev_size, seed + DEV_SEED_OFFSET, selected),
        "dev",
        F.lit("random"),
    )

    splits = [split for split, _ in selected.values()]
    if (splits.count("holdout"), splits.count("dev")) != (
        holdout_size,
        len(HARD_CASE_PATTERNS) + 1 + random_dev_size,
    ):
        raise ValueError("the holdout and dev sets are not full and disjoint")
    rows = [
        (pick_no, *assignment, declaration_id)
        for pick_no, (declaration_id, assignment) in enumerate(
            selected.items(), start=1
        )
    ]
    schema = "pick_no int, split string, selection_type string, declaration_id string"
    return literal_rows(candidates.sparkSession, rows, schema)


def add_label_columns(split: DataFrame) -> DataFrame:
    """Add any missing label columns to a sampled split as nulls, to be filled in by a labeller."""
    return split.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in LABEL_COLUMNS
            if name not in split.columns
        }
    )
