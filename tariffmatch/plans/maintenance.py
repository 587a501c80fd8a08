"""Jobs that load, publish and update stored tables. Each is safe to rerun after an interruption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.operators.embedding import Encoder
from tariffmatch.operators.ranking_checks import screen_lists, validated
from tariffmatch.operators.search.index import Index
from tariffmatch.plans import evaluation, inputs, ranking
from tariffmatch.runtime.session import run_concurrently
from tariffmatch.runtime.skew import first_rows
from tariffmatch.runtime.workspace import resolve_output_dir, store
from tariffmatch.schema import DECLARATION_TEXT_COLUMNS, REQUIRED_DECLARATION_COLUMNS
from tariffmatch.sources import feed
from tariffmatch.sources.csv_files import write_runs
from tariffmatch.sources.keyed_table import KeyedTable
from tariffmatch.sources.tables import quarantine, read_tables, write_table


def load_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate ``declarations.jsonl`` and ``regulations.jsonl`` and write them as tables for downstream jobs.

    Returns the stored declarations.
    """
    declarations, regulations = inputs.read_jsonl_inputs(spark, data_dir)
    inputs.validate_inputs(declarations, regulations)
    out_dir = resolve_output_dir(spark, out_dir, "records")
    write_table(regulations, out_dir, "regulations")
    return write_table(declarations, out_dir, "declarations")


def ingest_declarations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed into ``accepted_declarations``, quarantine invalid lines, and return the status of every line."""
    deduplicated = first_rows(
        inputs.read_validated_feed(spark, data_dir), ["line_id"], ["line_id"], 1, "copy"
    ).drop("copy")
    # Only invalid lines need their raw text downstream.
    raw_text = F.when(F.col("fault").isNotNull(), F.col("line"))
    parsed = store(feed.parse_lines(deduplicated).withColumn("line", raw_text))

    accepted = feed.get_latest_records(parsed).select(*feed.DECLARATION_COLUMNS)
    out_dir = resolve_output_dir(spark, out_dir, "ingest")
    write_tasks = [
        lambda: write_table(accepted, out_dir, "accepted_declarations"),
        lambda: write_table(feed.get_rejected_lines(parsed), out_dir, "quarantine"),
    ]
    run_concurrently(spark, write_tasks)
    n_permits = F.when(
        feed.is_object(), F.coalesce(F.array_size("permitting_docs"), F.lit(0))
    ).alias("n_permits")
    output_columns = [
        "line_id",
        "status",
        "declaration_id",
        *DECLARATION_TEXT_COLUMNS,
        "g34",
        "g42",
    ]
    return feed.with_status(parsed).select(*output_columns, n_permits)


def write_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish valid rankings from the stored runs as CSV under ``runs`` and write invalid ones to ``quarantine``.

    Returns the published rows, read back from the output.
    """
    validation = screen_lists(
        *read_tables(spark, data_dir, "run_rankings", "declarations", "regulations")
    )
    out_dir = resolve_output_dir(spark, out_dir, "published")
    return run_concurrently(
        spark,
        [
            lambda: write_runs(validation.kept, out_dir),
            lambda: quarantine(validation, out_dir),
        ],
    )[0]


def upsert_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the submission log into the ``results`` table, keeping the latest submission per experiment."""
    path = f"{resolve_output_dir(spark, out_dir, 'results')}/results"
    results_table = KeyedTable(spark, path, ["experiment"], version=["submission_no"])
    results_table.upsert(evaluation.leaderboard(spark, data_dir))
    return results_table.read()


def refresh_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Upsert the feed into ``declarations`` and recompute rankings only for records with new or changed text.

    The first run in an ``out_dir`` does an initial load of the input declarations and their ``predictions``. Returns
    all stored rankings, each with its ``change_type`` for this run: ``inserted``, ``updated`` or ``unchanged``.

    Each ranking is stored with a hash of its source text and recomputed whenever the current hash differs. This lets
    a run complete the work of an interrupted one, even if the feed has changed in between.
    """
    initial_declarations, regulations = inputs.read_validated_inputs(spark, data_dir)
    index = Index(regulations)
    ranker = ranking.hybrid(inputs.resolve_encoder(spark, data_dir, encoder))
    out_dir = resolve_output_dir(spark, out_dir, "predictions")
    declarations = KeyedTable(spark, f"{out_dir}/declarations", ["declaration_id"])
    predictions = KeyedTable(spark, f"{out_dir}/predictions", ["declaration_id"])

    text_hash = F.unhex(F.sha2(F.to_json(F.struct(*DECLARATION_TEXT_COLUMNS)), 256))

    def rank_and_upsert(records: DataFrame) -> None:
        rankings = validated(index.rank(records, ranker), records, regulations)
        predictions.upsert(
            rankings.join(
                records.select("declaration_id", text_hash.alias("wording")),
                "declaration_id",
            )
        )

    if not declarations.exists():
        declarations.upsert(initial_declarations.select(*feed.DECLARATION_COLUMNS))
    if not predictions.exists():
        rank_and_upsert(declarations.read())
    incoming = feed.get_latest_records(
        feed.parse_lines(inputs.read_validated_feed(spark, data_dir))
    )
    declarations.upsert(incoming.select(*feed.DECLARATION_COLUMNS))

    stored_hashes = (
        predictions.read()
        .filter(F.col("rank") == 1)
        .select("declaration_id", "wording")
    )
    change_type = F.when(F.col("wording").isNull(), "inserted").when(
        F.col("wording") != text_hash, "updated"
    )
    joined = (
        declarations.read()
        .select(*REQUIRED_DECLARATION_COLUMNS)
        .join(stored_hashes, "declaration_id", "left")
    )
    changed = store(
        joined.withColumn("change_type", change_type)
        .dropna(subset="change_type")
        .drop("wording")
    )
    rank_and_upsert(changed)

    rankings = predictions.read().join(
        changed.select("declaration_id", "change_type"), "declaration_id", "left"
    )
    return rankings.drop("wording").fillna({"change_type": "unchanged"})
