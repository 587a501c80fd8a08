"""Tests that streaming jobs match batch results regardless of arrival order or interruptions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tariffmatch.plans import streams, streams_sql
from tariffmatch.runtime.workspace import list_child_names, get_checkpoint_dir
from tariffmatch.sources.keyed_table import KeyedTable
from tariffmatch.streaming import FeedAudit, FeedRanking, LiveMetrics, read_feed_stream
from tests.support import assert_matches_sql, run_sql

CASES = {
    "lists": (
        FeedRanking,
        streams.stream_rank_declarations,
        "declaration_feed",
        streams_sql.STREAM_RANK_DECLARATIONS,
    ),
    "audit": (
        FeedAudit,
        streams.stream_feed_audit,
        "declaration_feed",
        streams_sql.STREAM_FEED_AUDIT,
    ),
    "metrics": (
        LiveMetrics,
        streams.stream_ranking_metrics,
        "run_rankings",
        streams_sql.STREAM_RANKING_METRICS,
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, case
):
    job_class, job, name, sql = CASES[case]
    table = pq.read_table(f"{awkward_dir}/{name}.parquet")
    source = tmp_path / "source"
    output_dir = tmp_path / "out"
    source.mkdir()
    third = len(table) // 3
    original_write = job_class.write

    def run_job():
        return job(spark, awkward_dir, str(output_dir), str(source), files_per_batch=1)

    def write_then_fail(self, batch):
        original_write(self, batch)
        raise InterruptedError("stopped before the batch was marked as done")

    pq.write_table(table[third:], source / "1.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(job_class, "write", write_then_fail)
        run_job()
    pq.write_table(table[: 2 * third], source / "2.parquet")
    pq.write_table(table[:0], source / "3.parquet")
    assert_matches_sql(run_job(), sql, awkward_dir)

    if case == "lists":
        daily_counts = run_sql(streams_sql.STREAM_FEED_AUDIT, awkward_dir).to_pylist()
        invalid_count = sum(
            day["n_blank"] + day["n_malformed"] + day["n_no_id"] for day in daily_counts
        )
        assert (
            KeyedTable(spark, f"{output_dir}/quarantine", ["line_id"]).read().count()
            == invalid_count
        )


@pytest.mark.parametrize("case", ["lists", "metrics"])
def test_micro_batches_remove_temp_files_and_do_not_read_prior_output(
    spark, awkward_dir, tmp_path, monkeypatch, case
):
    _, job, name, _ = CASES[case]
    table = pq.read_table(f"{awkward_dir}/{name}.parquet")
    source = tmp_path / "source"
    read_paths, original_read = [], KeyedTable.read
    source.mkdir()
    for i in range(2):
        pq.write_table(table[20 * i :][:20], source / f"{i}.parquet")
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.rglob("*"))
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda table: read_paths.append(table.path) or original_read(table),
    )
    job(spark, awkward_dir, str(tmp_path / "out"), str(source), files_per_batch=1)
    assert (
        len(list_child_names(spark, str(tmp_path / "out" / "checkpoint" / "commits")))
        == 2
    )
    assert len(read_paths) == 1 and set(checkpoint_dir.rglob("*")) <= paths_before


def test_running_job_processes_new_files(spark, awkward_dir, tmp_path):
    table = pq.read_table(f"{awkward_dir}/declaration_feed.parquet")
    source = tmp_path / "source"
    source.mkdir()
    audit = FeedAudit(spark, str(tmp_path / "out"))
    query = audit.start(read_feed_stream(spark, str(source)), every="200 milliseconds")
    try:
        for i, part in enumerate([table[:20], table[20:]]):
            pq.write_table(part, tmp_path / "arriving")
            (tmp_path / "arriving").rename(source / f"{i}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(audit.result(), streams_sql.STREAM_FEED_AUDIT, awkward_dir)


@pytest.mark.parametrize("case", CASES)
def test_empty_source_produces_empty_table(spark, awkward_dir, tmp_path, case):
    _, job, _, sql = CASES[case]
    assert_matches_sql(
        job(spark, awkward_dir, source=str(tmp_path)),
        f"FROM ({sql}) LIMIT 0",
        awkward_dir,
    )
