"""Streaming evaluation metrics for runs whose rows are still arriving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.operators.evaluation import CUTOFFS
from tariffmatch.runtime.sizing import broadcast_if_small
from tariffmatch.schema import TOP_K
from tariffmatch.sources.keyed_table import KeyedTable
from tariffmatch.streaming.job import StreamingJob


class LiveMetrics(StreamingJob):
    """Maintains Hit@k and MRR for every run seen so far. A label whose predictions have not arrived counts as a miss.

    A hit at rank r counts toward cutoffs r through 10. The streaming state tracks which cutoffs each label has hit
    in each run, and only new ones are added to the run's counts. Duplicate and out-of-order rows therefore do not
    affect the result, and a micro-batch never rereads earlier data.
    """

    def __init__(self, labels: DataFrame, out_dir: str | None = None) -> None:
        spark = labels.sparkSession
        super().__init__(spark, out_dir)
        ground_truth = labels.select(
            "declaration_id", F.col("expected_regulation_id").alias("regulation_id")
        )
        self.answers = broadcast_if_small(ground_truth)
        self.label_count = labels.count()
        self.metrics = KeyedTable(spark, f"{self.out_dir}/metrics", ["run_name"])

    def transform(self, stream: DataFrame) -> DataFrame:
        hits = stream.filter(F.col("rank").between(1, TOP_K)).join(
            self.answers, ["declaration_id", "regulation_id"]
        )
        cutoff_hits = hits.select(
            "run_name",
            "declaration_id",
            F.explode(F.sequence("rank", F.lit(TOP_K))).alias("cutoff"),
        )
        # Also include every input row with a null cutoff, so that runs without hits are still reported.
        metric_rows = cutoff_hits.dropDuplicates().unionByName(
            stream.select("run_name"), allowMissingColumns=True
        )

        def count_hits_at(cutoff: int) -> Column:
            return F.count_if(F.col("cutoff") == cutoff)

        label_count = F.lit(self.label_count).cast("long")
        reciprocal_rank_sum = sum(
            (count_hits_at(rank) - count_hits_at(rank - 1)) / rank
            for rank in range(1, TOP_K + 1)
        )
        return metric_rows.groupBy("run_name").agg(
            label_count.alias("n_queries"),
            *(
                F.try_divide(count_hits_at(cutoff), label_count).alias(
                    f"hit_at_{cutoff}"
                )
                for cutoff in CUTOFFS
            ),
            F.try_divide(reciprocal_rank_sum, label_count).alias(f"mrr_at_{TOP_K}"),
        )

    def write(self, batch: DataFrame) -> None:
        self.metrics.upsert(batch)

    def result(self) -> DataFrame:
        return self.metrics.read()
