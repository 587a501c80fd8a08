"""Tests for upserts, job idempotency and recovery after an interruption."""

import json

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tariffmatch.operators.reports import literal_rows
from tariffmatch.plans import experiments, maintenance, maintenance_sql, ranking_sql
from tariffmatch.sources.keyed_table import KeyedTable
from tariffmatch.sources.tables import read_table
from tests import plain
from tests.support import assert_matches_sql, copy_tables, rows


def make_records_df(spark, *values):
    return literal_rows(spark, values, "key string, version int, value string")


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], commits_between_rewrites=3)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(make_records_df(spark, ("a", 1, "x"), ("a", 1, "y"), ("b", 1, "x")))
    initial_snapshot = table.read()
    for value in "pqr":
        table.upsert(make_records_df(spark, ("a", 1, value), (value, 1, value)))
    assert rows(table.read(), "key", "value") == [
        ("a", "r"),
        ("b", "x"),
        ("p", "p"),
        ("q", "q"),
        ("r", "r"),
    ]
    assert initial_snapshot.count() == 3
    assert len({path.rsplit("/", 2)[1] for path in table.read().inputFiles()}) == 2


def test_small_upsert_does_not_compact_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], commits_between_rewrites=1)
    table.upsert(spark.range(50_000))
    table.upsert(spark.range(49_999, 50_001, numPartitions=1))
    assert [path.name.split("-")[1] for path in sorted(tmp_path.iterdir())] == [
        "full",
        "changes",
    ]
    assert table.read().count() == 50_001


def test_upsert_keeps_latest_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["version"])
    for version in (2, None, 3, 1, 3):
        table.upsert(make_records_df(spark, ("a", version, str(version))))
    assert rows(table.read()) == [("a", 3, "3")]


def test_incomplete_commit_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_records_df(spark, ("a", 1, "kept")))
    (tmp_path / "0000000002-changes").mkdir()
    (tmp_path / "0000000002-changes" / "part-0.parquet").write_text(
        "made-up remains of a stopped write"
    )
    table.upsert(make_records_df(spark, ("b", 1, "new")))
    assert rows(table.read(), "value") == [("kept",), ("new",)]


def test_incremental_and_replayed_submissions_match_batch_leaderboard(
    spark, awkward_dir, tmp_path
):
    early_dir, late_dir = (
        copy_tables(
            awkward_dir,
            tmp_path / name,
            run_submissions=lambda log, predicate=predicate: log.filter(predicate),
        )
        for name, predicate in {
            "early": pc.field("submission_no") < 3,
            "late": pc.field("submission_no") >= 3,
        }.items()
    )
    for data_dir in (early_dir, late_dir, early_dir):
        leaderboard = maintenance.upsert_results(spark, data_dir, str(tmp_path / "out"))
    assert_matches_sql(leaderboard, maintenance_sql.UPSERT_RESULTS, awkward_dir)


def test_refresh_ranks_only_changes_and_resumes_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def fail_on_predictions_update(table, new_rows):
        if table.path.endswith("predictions") and table.exists():
            raise InterruptedError
        original_upsert(table, new_rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_predictions_update)
        maintenance.refresh_predictions(spark, awkward_dir, str(tmp_path))

    resumed = maintenance.refresh_predictions(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(resumed, maintenance_sql.REFRESH_PREDICTIONS, awkward_dir)
    reranked = spark.read.parquet(str(max((tmp_path / "predictions").iterdir())))
    assert reranked.count() == resumed.filter("change_type != 'unchanged'").count()

    repeated = maintenance.refresh_predictions(spark, awkward_dir, str(tmp_path))
    assert rows(repeated) == [
        (*row, "unchanged") for row in rows(resumed.drop("change_type"))
    ]
    stored = KeyedTable(spark, f"{tmp_path}/declarations", ["declaration_id"]).read()
    assert stored.filter("declaration_id = 'D000000000'").first().g011 == "ЭК"


def test_correction_reverted_after_interruption_leaves_no_stale_ranking(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original, other = plain.read(awkward_dir, "declarations")[20:22]
    output_dir = str(tmp_path / "out")
    original_upsert = KeyedTable.upsert
    upsert_calls = []

    def refresh(name, text_source):
        record = {
            "declaration_id": original["declaration_id"],
            "G31_1": text_source["g31_1"],
        }
        line = {
            "line_id": 1,
            "line": json.dumps(
                record | {"desc_extention": text_source["desc_extention"]}
            ),
        }
        feed = {
            "declaration_feed": lambda table: pa.Table.from_pylist([line], table.schema)
        }
        return maintenance.refresh_predictions(
            spark, copy_tables(awkward_dir, tmp_path / name, **feed), output_dir
        )

    def fail_between_merge_steps(table, new_rows):
        if len(upsert_calls) == 3:
            raise InterruptedError
        upsert_calls.append(original_upsert(table, new_rows))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_between_merge_steps)
        refresh("reworded", other)
    restored = refresh("restored", original)
    assert (
        original["g31_1"] != other["g31_1"]
        and restored.filter("change_type != 'unchanged'").isEmpty()
    )
    assert_matches_sql(
        restored.drop("change_type"), ranking_sql.RANK_HYBRID, awkward_dir
    )


def test_ingestion_output_matches_report(spark, awkward_dir, tmp_path):
    report = maintenance.ingest_declarations(spark, awkward_dir, str(tmp_path))
    accepted = read_table(spark, str(tmp_path), "accepted_declarations")
    assert accepted.dtypes == read_table(spark, awkward_dir, "declarations").dtypes
    columns = "declaration_id", "g31_1"
    assert rows(accepted, *columns) == rows(
        report.filter("status = 'accepted'"), *columns
    )
    rejected = report.filter("status not in ('accepted', 'superseded')")
    quarantined = read_table(spark, str(tmp_path), "quarantine")
    assert rows(quarantined, "line_id", "status") == rows(rejected, "line_id", "status")


def test_ingestion_fails_when_feed_is_missing_required_field(
    spark, awkward_dir, tmp_path
):
    def rename_field(feed):
        return feed.set_column(
            2, "line", pc.replace_substring(feed["line"], "desc_extention", "details")
        )

    with pytest.raises(ValueError, match=r"missing columns: \['desc_extention'\]"):
        maintenance.ingest_declarations(
            spark, copy_tables(awkward_dir, tmp_path, declaration_feed=rename_field)
        )


def test_experiment_rerun_replaces_only_its_own_rows(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    before = experiments.experiment_suite_job(
        spark, awkward_dir, output_dir, only=["E0", "E2b"]
    )
    unlabelled_dir = copy_tables(
        awkward_dir, tmp_path / "unlabelled", label_sheet=lambda labels: labels[:0]
    )
    after = experiments.experiment_suite_job(
        spark, unlabelled_dir, output_dir, only=["E0"]
    )
    assert (
        rows(after.filter("experiment = 'E0'"), "n_queries", "mrr_at_10", "is_best")
        == [(0, None, False)] * 2
    )
    assert rows(after.filter("is_best").drop("is_best")) == rows(
        before.filter("experiment = 'E2b'").drop("is_best")
    )
