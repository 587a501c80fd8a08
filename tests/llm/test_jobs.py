"""Test the jobs and the pipeline with production settings on sample tables and synthetic cases."""

import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tariffmatch.llm import jobs, jobs_sql
from tariffmatch.sources.tables import read_table
from tests import plain
from tests.llm.corpora import documents, make_edge_case_records, generate_text, table
from tests.support import assert_matches_sql, rows


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.benchmark_contamination])
def test_job_matches_reference_sql(spark, data_root, job):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        job(spark, data_dir), getattr(jobs_sql, job.__name__.upper()), data_dir
    )


def test_classifiers_meet_per_class_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")

    def check_classifier(
        job, label_table, label_col, pred_col, num_folds, holdout_fold
    ):
        result = job(spark, data_dir).collect()
        assert all(
            row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == holdout_fold)
            for row in result
        )
        labels = dict(
            read_table(spark, data_dir, label_table)
            .select("doc_id", label_col)
            .collect()
        )
        holdout_pairs = [
            (labels[row.doc_id], row[pred_col])
            for row in result
            if row.held_out and row.doc_id in labels
        ]
        for cls in set(labels.values()):
            assert (
                np.mean([pred == cls for label, pred in holdout_pairs if label == cls])
                >= 0.9
            ), (label_col, cls)

    cases = [
        (jobs.score_toxicity, "labels", "toxic", "predicted", 5, 0),
        (jobs.score_quality, "labels", "quality", "predicted", 3, 1),
        (jobs.identify_languages, "documents", "lang", "lang_pred", 5, 0),
    ]
    with ThreadPoolExecutor() as pool:
        list(pool.map(check_classifier, *zip(*cases)))


def test_shard_manifest_uses_utf8_sizes_and_checksums(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    encoded_texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in plain.read(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in sorted(encoded_texts.items())
    ]
    assert (
        rows(
            jobs.shard_documents(spark, data_dir), "doc_id", "size", "text_crc32", "law"
        )
        == expected
    )


def run_pipeline(spark, data_dir, records, items):
    records = [
        (doc_id, text, None if doc_id == 100 else "aa", len(text or ""))
        for doc_id, text in records
    ]
    docs = documents(spark, records, lang=pa.string(), n_chars=pa.int64())
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, enumerate(items), item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        docs,
        *(
            read_table(spark, f"{data_dir}/out", name)
            for name, _ in corpus_pipeline.STAGES
        ),
    ]


def test_each_stage_removes_injected_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(11)
    clean = [generate_text(rng, 200) for _ in range(40)]
    item = generate_text(rng, 30)
    prefix = generate_text(rng, 150)
    injected = [
        (100, "γλώσσα άγνωστη " * 60),
        (101, clean[0]),
        (102, clean[1] + " kari"),
        (103, f"{prefix} {' '.join(clean[2].split()[:60])}"),
        (104, " ".join(clean[3].split()[:70])),
        (105, f"{generate_text(rng, 100)} {item}"),
    ]
    stages = run_pipeline(
        spark,
        tmp_path,
        [*enumerate(clean), *injected, *make_edge_case_records(1000)],
        [item],
    )
    ids = [
        {n for (n,) in rows(stage.filter("doc_id < 999"), "doc_id")} for stage in stages
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {100},
        {101, 102},
        {104},
        {105},
        set(),
    ]
    assert all(stage.dtypes == stages[0].dtypes for stage in stages[1:-1])
    expected = [
        (n, text, len(text)) for n, text in [*enumerate(clean), (103, f"{prefix} ")]
    ]
    assert (
        rows(stages[-2].filter("doc_id < 999"), "doc_id", "text", "n_chars") == expected
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert all(stage.isEmpty() for stage in run_pipeline(spark, tmp_path, [], []))
