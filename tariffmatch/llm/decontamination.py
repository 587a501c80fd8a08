"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.llm.joins import LookupTable
from tariffmatch.llm.numbering import unpack_rows
from tariffmatch.llm.positional_index import (
    PositionalIndex,
    normalize_term,
    split_words,
)
from tariffmatch.runtime.sizing import broadcast_if_small
from tariffmatch.runtime.workspace import scratch_folder, store


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    text = F.make_valid_utf8(F.col("text").cast("string"))
    items = benchmark.select(
        "item_id",
        F.transform(split_words(text), lambda word: normalize_term(word)).alias(
            "terms"
        ),
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    windows = items.filter(F.size("terms") > 0).withColumn("start", F.explode(starts))
    return windows.select("item_id", F.slice("terms", "start", window).alias("terms"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        merged_span = F.struct(
            last["first"].alias("first"),
            F.greatest(last["end"], span["end"]).alias("end"),
        )
        extended = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return F.when(last["end"] >= span["first"], extended).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        spans, F.array().cast("array<struct<first:int,end:int>>"), merge_span
    )


def find_contamination(
    documents: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Report the words that match a benchmark window for each row of ``documents`` (a DataFrame or prebuilt index).

    A window is ``window`` consecutive words of an item's ``text``. A shorter item is a single window, and an item
    with null text or no words has none. Matching is ASCII case-insensitive and treats ASCII punctuation as a
    delimiter. ``slop`` enables proximity matching, as in :meth:`PositionalIndex.search`.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (matched word ranges, ``[first, end)``), ``item_ids``
    (distinct, sorted strings) and ``contaminated``. Null texts have no words and are never contaminated, and an
    empty benchmark matches nothing. Null ids and duplicate rows are reported like any other row. Items with a null
    id still match but are omitted from ``item_ids``.
    """
    with scratch_folder(benchmark.sparkSession) as scratch_dir:
        is_indexed = isinstance(documents, PositionalIndex)
        index = (
            documents
            if is_indexed
            else PositionalIndex.build(documents, f"{scratch_dir}/postings")
        )
        windows = _benchmark_windows(benchmark, window)
        distinct_windows = windows.select("terms").distinct()
        phrases = store(
            distinct_windows.withColumn("phrase", F.monotonically_increasing_id()),
            scratch_dir,
        )
        phrase_items = windows.join(phrases, "terms").select(
            "phrase", F.col("item_id").cast("string").alias("item_id")
        )
        matches = store(index.search(phrases, slop, scratch_dir), scratch_dir)

        span = F.struct("first", (F.col("last") + 1).alias("end"))
        spans = matches.groupBy("document").agg(
            _merge_spans(F.sort_array(F.collect_set(span))).alias("spans")
        )
        matched_items = LookupTable(store(phrase_items, scratch_dir)).join(matches)
        matched_items = matched_items.groupBy("document").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        report = (
            index.documents()
            .join(spans, "document", "left")
            .join(matched_items, "document", "left")
        )
        report = report.withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        n_hit = F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["first"],
        )
        contaminated = (F.size("spans") > 0).alias("contaminated")
        return store(
            report.select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                "spans",
                "item_ids",
                contaminated,
            )
        )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop every row whose id has a contaminated row, preserving all columns. The id comparison is null-safe."""
    contaminated_ids = (
        find_contamination(documents, benchmark, window, slop)
        .filter("contaminated")
        .select("doc_id")
    )
    rows = documents.select(F.struct("*").alias("row"))
    join_condition = F.col("row.doc_id").cast("long").eqNullSafe(F.col("doc_id"))
    return unpack_rows(
        rows.join(broadcast_if_small(contaminated_ids), join_condition, "left_anti")
    )
