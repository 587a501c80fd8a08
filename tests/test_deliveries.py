"""Tests for jobs that read or write JSON Lines, CSV and text files."""

import csv
import json
from pathlib import Path

import pytest
from tariffmatch.operators import ranking_checks
from tariffmatch.plans import (
    audit,
    audit_sql,
    labelling,
    labelling_sql,
    maintenance,
    maintenance_sql,
    ranking,
)
from tariffmatch.schema import LABEL_COLUMNS
from tariffmatch.sources.records import DECLARATION_KEYS, REGULATION_KEYS
from tariffmatch.sources.tables import read_table
from tests import plain
from tests.support import assert_matches_sql, copy_tables, rows


def write_json_lines(path, records):
    Path(path).write_text("".join(json.dumps(record) + "\n" for record in records))


def read_csv_rows(csv_dir):
    """Return the header and rows of all part files, parsed with Python's ``csv`` module."""
    parts = []
    for path in sorted(Path(csv_dir).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as part_file:
            parts.append(list(csv.reader(part_file)))
    (header,) = {tuple(part[0]) for part in parts}
    return header, [row for part in parts for row in part[1:]]


@pytest.fixture
def delivery(awkward_dir, tmp_path):
    input_dir = copy_tables(awkward_dir, tmp_path / "delivery")
    for name, keys in ("declarations", DECLARATION_KEYS), (
        "regulations",
        REGULATION_KEYS,
    ):
        records = [
            {key: row[key.lower()] for key in keys}
            for row in plain.read(awkward_dir, name)
        ]
        write_json_lines(f"{input_dir}/{name}.jsonl", records)
    lines = [
        (row["line"] or "").replace("\n", " ") + "\n"
        for row in plain.read(awkward_dir, "tariff_lines")
    ]
    Path(input_dir, "tariff_lines.txt").write_text("".join(lines), encoding="utf-8")
    return input_dir


@pytest.mark.parametrize(
    ("name", "records", "message"),
    [
        (
            "declarations",
            [{"declaration_id": "a", "G31_1": "вал"}],
            "missing columns.*desc_extention",
        ),
        (
            "declarations",
            [
                {"declaration_id": 7, "G31_1": ""},
                {"declaration_id": "7", "desc_extention": ""},
            ],
            "1 repeated",
        ),
        (
            "regulations",
            [{"regulation_id": None, "code": "1", "description": "вал"}],
            "regulation_id must be present",
        ),
        (
            "regulations",
            [{"regulation_id": "a", "code": "1", "description": "вал"}],
            "number of documents",
        ),
    ],
)
def test_invalid_input_writes_no_output(
    spark, delivery, tmp_path, name, records, message
):
    write_json_lines(f"{delivery}/{name}.jsonl", records)
    with pytest.raises(ValueError, match=message):
        ranking.ranking_job(spark, delivery, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


# Synthetic corruption, such as that caused by concatenating files without a trailing newline.
@pytest.mark.parametrize(
    "damage",
    ["{0}{1}", "{0},{1}", "{0} garbage", "[{0},{1}]", "{{'G31_1': 'b'}}", "null"],
)
def test_malformed_json_line_fails_every_job(spark, delivery, tmp_path, damage):
    records = (
        json.dumps({"declaration_id": key, "G31_1": "вал", "desc_extention": ""})
        for key in "bc"
    )
    with open(f"{delivery}/declarations.jsonl", "a") as file:
        file.write("\n" + damage.format(*records))
    for job in (maintenance.load_records, ranking.ranking_job, audit.data_audit_job):
        with pytest.raises(ValueError, match="malformed line in .*declarations.jsonl"):
            job(spark, delivery, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_invalid_ranking_writes_no_output(spark, awkward_dir, tmp_path, monkeypatch):
    def drop_rows_before_validation(ranking_df, *args):
        return ranking_checks.validated(ranking_df.filter("rank < 9"), *args)

    monkeypatch.setattr(ranking, "validated", drop_rows_before_validation)
    with pytest.raises(ValueError, match="exactly 10 predictions"):
        ranking.rank_tfidf_word(spark, awkward_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_missing_input_file_or_model_raises(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="encoder_words"):
        ranking.ranking_job(spark, str(tmp_path))
    (tmp_path / "encoder_words.parquet").symlink_to(
        Path(awkward_dir, "encoder_words.parquet")
    )
    with pytest.raises(FileNotFoundError, match="declarations.jsonl"):
        ranking.ranking_job(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="tariff_lines.txt"):
        audit.data_audit_job(spark, str(tmp_path))


def test_json_lines_round_trip_preserves_records(spark, delivery):
    assert_matches_sql(
        maintenance.load_records(spark, delivery),
        maintenance_sql.LOAD_RECORDS,
        delivery,
    )


def test_audit_reports_match_sql_and_summary_counts(spark, delivery, tmp_path):
    out_dir = str(tmp_path / "audit")
    assert_matches_sql(
        audit.data_audit_job(spark, delivery, out_dir),
        audit_sql.DATA_AUDIT_JOB,
        delivery,
    )
    report_queries = {
        "column_profiles": audit_sql.PROFILE_COLUMNS,
        "blank_counts": audit_sql.BLANK_COUNTS,
        "category_counts": audit_sql.VALUE_COUNTS,
        "amounts": audit_sql.DESCRIBE_BY_GROUP,
        "text_lengths": audit_sql.TEXT_LENGTH_STATS,
        "length_histogram": audit_sql.LENGTH_HISTOGRAM,
        "duplicates": audit_sql.DUPLICATE_AUDIT,
        "top_values": audit_sql.TOP_VALUES,
    }
    for name, sql in report_queries.items():
        assert_matches_sql(read_table(spark, out_dir, name), sql, delivery)
    counts = dict(
        rows(
            read_table(spark, out_dir, "headline").filter("dataset = 'regulations'"),
            "measure",
            "n",
        )
    )
    assert (
        read_table(spark, out_dir, "unknown_codes").count()
        == counts["rows"] - counts["codes_known"]
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_read_labels_handles_quoting_and_line_ending_variants(
    spark, delivery, tmp_path, quoting, ending
):
    labels = plain.read(delivery, "label_sheet")
    with open(
        f"{delivery}/label_sheet.csv", "w", newline="", encoding="utf-8"
    ) as csv_file:
        writer = csv.DictWriter(
            csv_file, sorted(labels[0]), quoting=quoting, lineterminator=ending
        )
        writer.writeheader()
        writer.writerows(labels)
    assert_matches_sql(
        labelling.read_labels(spark, delivery, str(tmp_path)),
        labelling_sql.READ_LABELS,
        delivery,
    )
    assert ("D404", "unknown_declaration") in rows(
        read_table(spark, str(tmp_path), "label_faults")
    )


def test_read_labels_reports_unquoted_comma_and_preserves_quoted_newline(
    spark, delivery, tmp_path
):
    lines = [
        ",".join(LABEL_COLUMNS),
        "dev,random,a,r,high,,x,, z",
        "",
        'dev,random,b,r,high,,"one\r\ntwo"',
        "",
    ]
    Path(delivery, "label_sheet.csv").write_bytes("\r\n".join(lines).encode())
    labels_df = labelling.read_labels(spark, delivery, str(tmp_path))
    assert rows(labels_df, "declaration_id", "rationale") == [
        ("a", "x"),
        ("b", "one\r\ntwo"),
    ]
    violations_df = read_table(spark, str(tmp_path), "label_faults").filter(
        "rule_name = 'wrong_field_count'"
    )
    assert rows(violations_df, "declaration_id") == [("a",)]


def test_reconciles_returned_labels_with_stored_sample(spark, awkward_dir, tmp_path):
    labelling.label_sheet_job(spark, awkward_dir, str(tmp_path))
    header, sampled_rows = read_csv_rows(tmp_path / "label_sheet.csv")
    annotation = [
        plain.read(awkward_dir, "regulations")[0]["regulation_id"],
        "high",
        "",
        "подходит",
    ]
    labelled_rows = [[*row[:3], *annotation] for row in sampled_rows]

    def reconcile(labels, strict=False):
        with open(
            tmp_path / "returned.csv", "w", newline="", encoding="utf-8"
        ) as csv_file:
            csv.writer(csv_file).writerows([header, *labels])
        report = labelling.reconcile_labels_job(
            spark, awkward_dir, f"{tmp_path}/draw.parquet", csv_file.name, strict
        )
        return dict(
            rows(report.filter("status != 'accepted'"), "declaration_id", "status")
        )

    wrong_split, invalid, missing, *rest = labelled_rows
    edited_rows = [
        ["dev", *wrong_split[1:]],
        [*invalid[:-1], " "],
        ["dev", "random", "extra", *annotation],
        *rest,
    ]
    expected = {
        wrong_split[2]: "wrong_split",
        invalid[2]: "faulty",
        missing[2]: "not_returned",
        "extra": "not_drawn",
    }
    assert (
        reconcile(labelled_rows, strict=True) == {}
        and reconcile(edited_rows) == expected
    )
    with pytest.raises(ValueError, match="does not match the draw"):
        reconcile(edited_rows, strict=True)
    with pytest.raises(ValueError, match="1 repeated"):
        reconcile([*labelled_rows, missing])


def test_existing_label_sheet_is_not_overwritten(spark, awkward_dir, tmp_path):
    first_sample = (
        labelling.label_sheet_job(spark, awkward_dir, str(tmp_path))
        .orderBy("pick_no")
        .collect()
    )
    second_sample = (
        labelling.label_sheet_job(spark, awkward_dir, str(tmp_path), seed=1)
        .orderBy("pick_no")
        .collect()
    )
    header, csv_rows = read_csv_rows(tmp_path / "label_sheet.csv")
    assert first_sample != second_sample and len(header) == 7
    assert csv_rows == [[value or "" for value in row[1:]] for row in first_sample]


def test_each_ranking_row_is_published_in_order_or_quarantined(
    spark, awkward_dir, tmp_path
):
    published_df = maintenance.write_ranking(spark, awkward_dir, str(tmp_path))
    combined_df = published_df.unionByName(
        read_table(spark, str(tmp_path), "quarantine").drop("reason")
    )
    assert_matches_sql(
        combined_df,
        f"SELECT {', '.join(combined_df.columns)} FROM run_rankings",
        awkward_dir,
    )
    header, csv_rows = read_csv_rows(tmp_path / "runs" / "run_name=baseline")
    assert header == ("declaration_id", "rank", "regulation_id", "score")
    assert len(csv_rows) == 900 and csv_rows == sorted(
        csv_rows, key=lambda row: (row[0], int(row[1]))
    )
