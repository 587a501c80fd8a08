"""Jobs that train models on dev labels or embeddings. Holdout labels are used only for evaluation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffmatch.operators import (
    clustering,
    code_groups,
    finetuning,
    learning,
    reranking,
)
from tariffmatch.operators.embedding import Encoder
from tariffmatch.operators.evaluation import run_metrics
from tariffmatch.operators.neighbours import EFFORT, approximate_neighbours
from tariffmatch.operators.ranking_checks import validated
from tariffmatch.operators.reports import literal_rows, union_sections
from tariffmatch.operators.search.matrices import to_arrow
from tariffmatch.operators.selection import drop_ids, keep_ids
from tariffmatch.plans import inputs
from tariffmatch.plans.reranking import build_shortlist
from tariffmatch.runtime.sizing import repartition_if_small
from tariffmatch.runtime.workspace import materialize, resolve_output_dir, store
from tariffmatch.schema import RANKING_COLUMNS, TOP_K
from tariffmatch.sources.tables import read_table, read_tables, write_table


def _holdout_quality(
    spark: SparkSession, data_dir: str, **runs: DataFrame
) -> DataFrame:
    rankings = union_sections(
        "run_name", {name: df.select(*RANKING_COLUMNS) for name, df in runs.items()}
    )
    return run_metrics(
        rankings, inputs.read_label_slice(spark, data_dir, "holdout"), list(runs)
    )


def train_fusion_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit weights for the lexical and semantic scores and write them to ``fusion_model``."""
    scores = read_table(spark, data_dir, "pair_scores")
    labels = inputs.read_label_slice(spark, data_dir, "dev")
    model = learning.train_fusion_model(scores, labels)
    return write_table(
        model, resolve_output_dir(spark, out_dir, "fusion-model"), "fusion_model"
    )


def train_reranker(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Train a reranker on similarity, numeric limit and negation features, and rerank every declaration's shortlist.

    Writes ``reranker_model``, plus holdout metrics for the reranker and the production ranker to ``holdout_quality``.
    """
    shortlist = build_shortlist(spark, data_dir, encoder, details=True)
    features = store(reranking.add_text_comparison_flags(*shortlist))
    coefficients = learning.train_reranker(
        features, inputs.read_label_slice(spark, data_dir, "dev")
    )
    reranked = validated(
        learning.apply_reranker(features, coefficients),
        shortlist.declarations,
        shortlist.regulations,
    )

    out_dir = resolve_output_dir(spark, out_dir, "reranker")
    model = literal_rows(
        spark, list(coefficients.items()), "feature string, coefficient double"
    )
    write_table(model, out_dir, "reranker_model")
    write_table(
        _holdout_quality(spark, data_dir, hybrid=shortlist.lists, reranker=reranked),
        out_dir,
        "holdout_quality",
    )
    return reranked


def finetune_pair_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder | None = None,
    rivals: int = finetuning.CLOSEST_RIVALS,
) -> DataFrame:
    """Fine-tune the encoder's cosine similarity on dev labels and their hard negatives, then rerank with it.

    Hard negatives are the incorrect regulations among a label's top ``rivals`` candidates. Writes ``pair_model``,
    plus holdout metrics for the tuned model and the production ranker to ``pair_model_quality``.
    """
    encoder = inputs.resolve_encoder(spark, data_dir, encoder)
    shortlist = build_shortlist(spark, data_dir, encoder, details=True)
    pairs = finetuning.embed_pairs(*shortlist, encoder)
    weights = finetuning.tune_weights(
        pairs,
        inputs.read_label_slice(spark, data_dir, "dev"),
        encoder.dimensions,
        rivals,
    )
    reranked = validated(
        finetuning.rerank_tuned(pairs, weights),
        shortlist.declarations,
        shortlist.regulations,
    )

    out_dir = resolve_output_dir(spark, out_dir, "pair-model")
    write_table(
        spark.createDataFrame(pa.Table.from_pylist([weights._asdict()])),
        out_dir,
        "pair_model",
    )
    write_table(
        _holdout_quality(spark, data_dir, hybrid=shortlist.lists, tuned=reranked),
        out_dir,
        "pair_model_quality",
    )
    return reranked


def predict_code_group(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each declaration's tariff group from its text, training on dev labels and regulation descriptions.

    Writes the ``group_model``, ``predicted_groups`` and ``holdout_accuracy`` tables.
    """
    declarations, regulations = read_tables(
        spark, data_dir, "declarations", "regulations"
    )
    texts = inputs.declaration_texts(declarations)
    dev, holdout = (
        code_groups.label_groups(
            inputs.read_label_slice(spark, data_dir, name), regulations
        )
        for name in ("dev", "holdout")
    )
    dev_examples = texts.join(dev, F.col("id") == F.col("declaration_id")).select(
        "text", "group_code"
    )
    regulation_examples = code_groups.regulation_groups(regulations).select(
        F.col("description").alias("text"), "group_code"
    )

    out_dir = resolve_output_dir(spark, out_dir, "groups")
    model = write_table(
        code_groups.train_group_votes(dev_examples.union(regulation_examples)),
        out_dir,
        "group_model",
    )
    predictions = code_groups.predict_groups(texts, model).withColumnRenamed(
        "id", "declaration_id"
    )
    predictions = write_table(predictions, out_dir, "predicted_groups")
    holdout_predictions = holdout.withColumnRenamed("group_code", "true_group").join(
        predictions, "declaration_id"
    )
    accuracy = F.avg((F.col("group_code") == F.col("true_group")).cast("int")).alias(
        "accuracy"
    )
    write_table(
        holdout_predictions.agg(F.count("*").alias("n_labels"), accuracy),
        out_dir,
        "holdout_accuracy",
    )
    return predictions


def cluster_declarations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, clusters: int = 16
) -> DataFrame:
    """Cluster declaration embeddings with k-means and write the centroids to ``cluster_means``."""
    vectors = inputs.read_vectors(
        spark, data_dir, "declaration"
    ).kept.withColumnRenamed("declaration_id", "id")
    assignments, centroids = clustering.fit_k_means(
        materialize(repartition_if_small(vectors)), clusters
    )
    centroid_table = pa.table(
        {
            "cluster_id": np.arange(len(centroids), dtype=np.int32),
            "mean": to_arrow(centroids),
        }
    )
    write_table(
        spark.createDataFrame(centroid_table),
        resolve_output_dir(spark, out_dir, "clusters"),
        "cluster_means",
    )
    return assignments.select(
        F.col("id").alias("declaration_id"), "cluster_id", "sq_distance"
    )


def similar_labelled_approx(
    spark: SparkSession, data_dir: str, top_k: int = TOP_K, effort: float = EFFORT
) -> DataFrame:
    """Find each unlabelled declaration's approximate nearest neighbours among the labelled declarations."""
    vectors = inputs.read_vectors(spark, data_dir, "declaration").kept
    labels = read_table(spark, data_dir, "label_sheet")
    search_inputs = (
        id_filter(vectors, labels).withColumnRenamed("declaration_id", "id")
        for id_filter in (drop_ids, keep_ids)
    )
    return approximate_neighbours(*search_inputs, top_k, effort).select(
        F.col("query_id").alias("declaration_id"),
        "rank",
        F.col("doc_id").alias("neighbour_id"),
        "score",
    )
