"""Small test cases with hand-computed expected results, independent of the reference SQL."""

import pytest
from pyspark.sql import functions as F

from tariffmatch.operators import (
    comparison,
    evaluation,
    hierarchy,
    input_checks,
    profiling,
)
from tariffmatch.operators.reports import literal_rows
from tariffmatch.plans import fusion, reranking
from tariffmatch.sources.csv_files import RANKING_SCHEMA, write_predictions
from tariffmatch.sources.tables import read_table, write_table
from tests.support import rows

LABELS_SCHEMA = "declaration_id string, expected_regulation_id string"


def make_runs_df(spark, **runs):
    """Build a rankings DataFrame, e.g. ``old={"a": "xy"}`` is a run that ranks x and then y for declaration a."""
    records = [
        (run_name, declaration_id, rank, regulation_id, 0.0)
        for run_name, rankings in runs.items()
        for declaration_id, regulation_ids in rankings.items()
        for rank, regulation_id in enumerate(regulation_ids, start=1)
    ]
    return literal_rows(spark, records, f"run_name string, {RANKING_SCHEMA}")


def write_input_tables(spark, path, **tables):
    for name, (schema, *records) in tables.items():
        write_table(literal_rows(spark, records, schema), str(path), name)
    return str(path)


def test_code_level_errors(spark):
    codes = zip(
        "vwxyz", ["0101010000", "0101019999", "0101990000", "0199000000", "9900000000"]
    )
    regulations_df = literal_rows(
        spark, list(codes), "regulation_id string, code string"
    )
    labels_df = literal_rows(spark, [(id_, "v") for id_ in "abcdefg"], LABELS_SCHEMA)
    report_df = evaluation.code_level_errors(
        make_runs_df(spark, old=dict(zip("abcdef", "vwxyzz"))),
        labels_df,
        regulations_df,
    )
    counts = {
        "no_answer": 1,
        "exact": 1,
        "same_subheading": 1,
        "same_heading": 1,
        "same_group": 1,
        "other": 2,
    }
    expected = {
        "run_name": "old",
        "group_code": "01",
        "n_queries": 7,
        **{f"n_{k}": n for k, n in counts.items()},
    }
    assert [row.asDict() for row in report_df.collect()] == [expected]


def test_run_overlap(spark):
    runs_df = make_runs_df(
        spark, new={"a": "xyz", "b": "x", "c": "x"}, old={"a": "zyw", "b": "y"}
    )
    assert rows(comparison.run_overlap(runs_df)) == [
        ("new", "old", 2, 2, 1, (2 / 4 + 0) / 2)
    ]


def test_rank_change_summary(spark):
    runs_df = make_runs_df(
        spark,
        old={"a": "yx", "b": "yx", "c": "x", "d": "y"},
        new={"a": "x", "b": "x", "c": "x", "d": "yx"},
    )
    summary_df = comparison.rank_change_summary(
        runs_df, literal_rows(spark, [(id_, "x") for id_ in "abcde"], LABELS_SCHEMA)
    )
    assert rows(summary_df) == [
        ("new", "old", 0, 1, 2, 0, 1),
        ("old", "new", 2, 1, 0, 1, 0),
    ]


def test_compare_id_sets(spark):
    declarations_df = literal_rows(spark, list(zip("abc")), "declaration_id string")
    sources_df = literal_rows(
        spark,
        [("one", id_) for id_ in "aaB"],
        "source_name string, declaration_id string",
    )
    report_df = input_checks.compare_id_sets(
        declarations_df, sources_df, ["none", "one"]
    )
    assert rows(report_df, "source_name", "n_missing", "n_unknown") == [
        ("none", 3, 0),
        ("one", 2, 1),
    ]


def test_crosstab_margins(spark):
    pairs_df = literal_rows(
        spark,
        [("a", "x"), ("a", "x"), ("b", "y"), ("b", None)],
        "left string, right string",
    )
    crosstab_df = profiling.crosstab(pairs_df, F.col("left"), F.col("right"))
    assert [n for _, _, n in rows(crosstab_df, "row_value", "column_value", "n")] == [
        3,
        2,
        1,
        2,
        2,
        0,
        1,
        0,
        1,
    ]


def test_describe_by_group(spark):
    raw_amounts = ["1", "2", "2", "7", "1,5", None]
    amounts_df = literal_rows(
        spark, [("EUR", amount) for amount in raw_amounts], "unit string, sum string"
    )
    (stats,) = rows(profiling.describe_amounts(amounts_df, "unit", "sum"))
    assert stats == (
        "EUR",
        2,
        4,
        3,
        pytest.approx((22 / 3) ** 0.5),
        1,
        1.75,
        2,
        3.25,
        7,
    )


def test_hierarchy_path(spark):
    lines = [
        "01 | Животные:",
        "0101 | – Лошади",
        "010121 | Лошади",
        "01 | Другое",
        "0202 | Мясо",
    ]
    nodes_df = hierarchy.hierarchy_nodes(
        literal_rows(spark, list(enumerate(lines)), "line_no bigint, line string")
    )
    codes_df = literal_rows(
        spark, [("0101210000",), ("0202990000",), ("0300000000",)], "code string"
    )
    paths = rows(hierarchy.with_ancestors(codes_df, nodes_df), "code", "hierarchy_text")
    assert [path for _, path in paths] == ["Животные Лошади", "Мясо", ""]


def test_fusion_parameter_sweep(spark, tmp_path):
    # The lexical ranking is x y z w and the semantic ranking is w y z x. With an RRF constant of 1, x and w score
    # 1/2 + 1/5 and outrank y (2/3). With 60, y scores 2/62 and outranks both (1/61 + 1/64).
    rankings = {"lexical": "xyzw", "semantic": "wyzx"}
    scores = [
        ("a", id_, scorer, 4.0 - i)
        for scorer, ranking in rankings.items()
        for i, id_ in enumerate(ranking)
    ]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        pair_scores=[
            "declaration_id string, regulation_id string, scorer string, score double",
            *scores,
        ],
        label_sheet=[
            f"{LABELS_SCHEMA}, split string, confidence string",
            ("a", "y", "dev", "high"),
        ],
    )
    sweep_df = fusion.fusion_parameter_sweep(
        spark, data_dir, constants=(1, 60), lexical_percents=(50, 100)
    )
    expected = [
        ("rrf", 1, 1 / 3),
        ("rrf", 60, 1),
        ("weighted", 50, 1),
        ("weighted", 100, 1 / 2),
    ]
    assert rows(sweep_df, "method", "setting", "mrr_at_10") == expected


def test_fuses_csv_and_parquet_runs_by_stored_rank(spark, tmp_path):
    write_predictions(make_runs_df(spark, first={"a": "xyzv"}), str(tmp_path))
    second_run = [
        ("a", rank, id_, None)
        for rank, id_ in zip([900, 1, 0, 2, 2, 3], [*"xyzvv", None])
    ]
    out_dir = write_input_tables(
        spark, tmp_path, second=[RANKING_SCHEMA, *second_run, ("b", 1, "x", None)]
    )
    paths = f"{out_dir}/predictions.csv", f"{out_dir}/second.parquet"
    fused_df = fusion.fuse_stored_runs(
        spark, out_dir, out_dir, paths=paths, constant=10
    ).drop("other_run")
    assert rows(fused_df) == [
        ("a", 1, "y", 1 / 12 + 1 / 11, 2, 1),
        ("a", 2, "x", 1 / 11 + 1 / 910, 1, 900),
    ]
    reason_counts = dict(
        rows(read_table(spark, out_dir, "quarantine").groupBy("reason").count())
    )
    assert reason_counts == {
        "bad_rank": 2,
        "repeated_pair": 3,
        "null_id": 1,
        "unmatched_pair": 1,
    }
    with pytest.raises(ValueError, match="unusable input"):
        fusion.fuse_stored_runs(spark, out_dir, paths=paths, strict=True)


def test_review_queue(spark, tmp_path):
    one_hot = {
        word: [float(dim == i) for dim in range(384)]
        for i, word in enumerate(["валы", "трубы"])
    }
    texts = ["валы 20 кВт", "валы 50 кВт", "трубы без покрытия", "шланг", None]
    data_dir = write_input_tables(
        spark,
        tmp_path,
        declarations=[
            "declaration_id string, g31_1 string, desc_extention string",
            *zip("abcde", texts, [None] * 5),
        ],
        regulations=[
            "regulation_id string, code string, description string",
            ("x", None, "валы не более 30 кВт"),
            ("y", "02", "трубы с покрытием"),
        ],
        encoder_words=[
            "word string, weights array<float>",
            *one_hot.items(),
            ("шланг", one_hot["трубы"]),
        ],
    )
    assert rows(reranking.review_queue_job(spark, data_dir, data_dir)) == [
        ("a", "x", None, "x", "x", False, False, False, False, False),
        ("b", "x", None, "x", "x", False, False, True, False, True),
        ("c", "y", "02", "y", "y", False, False, False, True, True),
        ("d", "x", None, "x", "y", True, True, False, False, True),
        ("e", "x", None, "x", "x", True, False, False, False, True),
    ]
    queue = rows(
        read_table(spark, data_dir, "review_queue"),
        "declaration_id",
        "g31_1",
        "description",
    )
    assert [row[:2] for row in queue] == list(zip("bcde", texts[1:])) and queue[1][
        2
    ] == "трубы с покрытием"
