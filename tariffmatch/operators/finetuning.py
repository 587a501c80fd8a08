"""Fine-tune a pair-scoring model on top of a frozen encoder.

The pretrained model is the encoder's cosine similarity: the sum of the element-wise products of two unit embeddings.
Fine-tuning learns a weight for each dimension, along with weights for the first-stage features. Texts are embedded
in the encoder's own batches, never once per pair, so the encoder can be of any size.

Pairs are matched to embeddings using one of two equivalent strategies. If the regulation embeddings can be
broadcast, each declaration's pairs are collected into one list and sent to the task that embeds its text. Otherwise
both embeddings are joined to every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tariffmatch.functions.numbers import (
    SCORE_ROUNDING_LIMIT,
    SCORE_SCALE,
    quantize_score,
)
from tariffmatch.functions.text import declaration_text, search_text
from tariffmatch.operators.embedding import PASSAGE_PREFIX, QUERY_PREFIX, Encoder, embed
from tariffmatch.operators.learning import (
    COEFFICIENT_DECIMALS,
    Examples,
    select_answered_labels,
    fit_logistic,
    labelled_examples,
)
from tariffmatch.operators.reranking import FIRST_STAGE_RENAMES, rerank_pairs
from tariffmatch.operators.search.matrices import quantize_scores, from_arrow, to_arrow
from tariffmatch.operators.search.vectors import Block, VectorTable
from tariffmatch.runtime.sizing import BROADCAST_BYTES, measure
from tariffmatch.runtime.skew import join_lookup
from tariffmatch.runtime.workspace import materialize, store
from tariffmatch.schema import RANKING_COLUMNS, TOP_K, require_positive

CLOSEST_RIVALS = 10
# The intercept, first-stage rank, lexical score and unweighted cosine precede the per-dimension features.
COMMON_FEATURES = 4
VECTORS = ("declaration_vector", "regulation_vector")
# Keep each chunk small enough to fit in the CPU cache.
PRODUCTS_AT_ONCE = 1 << 18

Fit = Callable[..., np.ndarray]


class TunedWeights(NamedTuple):
    log_first_rank: float
    lexical_score: float
    axes: list[float]


class IndexedPairs(NamedTuple):
    """Pairs whose ``document`` is a row index into the broadcast ``documents``, which are sorted by ascending id."""

    pairs: DataFrame
    queries: VectorTable
    documents: Broadcast

    def map_lists(
        self,
        func: Callable[[_ShortlistBatch], pa.RecordBatch],
        schema: StructType,
        *carried: str,
    ) -> DataFrame:
        """Apply ``func`` to batches of declarations, each with its embedding and one list per pair column."""
        columns = ("document", "log_first_rank", "lexical_score", *carried)
        documents = self.documents
        pairs = self.pairs.withColumn("log_first_rank", F.log("first_rank"))
        shortlists = pairs.groupBy(F.col("declaration_id").alias("id")).agg(
            F.collect_list(F.struct(*columns)).alias("pairs")
        )
        shortlists = shortlists.select(
            "id", *(F.col("pairs")[name].alias(name) for name in columns)
        )

        def process_block(block: Block) -> pa.RecordBatch:
            return func(
                _ShortlistBatch(
                    block.rows,
                    block.matrices["embedding"].astype("<f4"),
                    documents.value,
                )
            )

        return self.queries.carrying(shortlists).map_blocks(
            partial(map, process_block), schema
        )


class _ShortlistBatch(NamedTuple):
    """A task-local batch of declarations with their shortlists, their embeddings and all regulation embeddings."""

    rows: pa.RecordBatch
    queries: np.ndarray
    documents: pa.RecordBatch

    def owners(self) -> np.ndarray:
        """Return the row index of each pair's declaration."""
        return np.repeat(
            np.arange(len(self.rows)), self.rows["document"].value_lengths().to_numpy()
        )

    def agreements(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the slice and the element-wise embedding products for each chunk of pairs."""
        documents = _deserialize_embeddings(self.documents["regulation_vector"])
        query_idx = self.owners()
        doc_idx = _flatten_pair_column(self.rows, "document")
        chunk_size = max(1, PRODUCTS_AT_ONCE // documents.shape[1])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_idx), chunk_size)
        ):
            yield chunk, np.multiply(
                self.queries[query_idx[chunk]],
                documents[doc_idx[chunk]],
                dtype=np.float64,
            )


EmbeddedPairs = DataFrame | IndexedPairs


def embed_pairs(
    shortlist: DataFrame,
    declarations: DataFrame,
    regulations: DataFrame,
    encoder: Encoder,
) -> EmbeddedPairs:
    """Attach declaration and regulation embeddings to a valid shortlist that includes its detail columns.

    Regulation embeddings are broadcast if they fit and there are more pairs than regulations. Otherwise every pair
    gets a ``declaration_vector`` and a ``regulation_vector``. Vectors are serialized as binary, which Spark copies
    as a single value, whereas an array would be copied element by element.
    """

    def select_texts(
        df: DataFrame, entity: str, prefix: str, text: Column
    ) -> DataFrame:
        return df.select(
            F.col(f"{entity}_id").alias("id"),
            F.concat(F.lit(prefix), text).alias("text"),
        )

    def embed_and_store(texts: DataFrame, entity: str) -> DataFrame:
        vectors = embed(texts, encoder).withColumn(
            "embedding", F.arrow_udf(_serialize_embeddings, "binary")("embedding")
        )
        return store(vectors).toDF(f"{entity}_id", f"{entity}_vector")

    spark = shortlist.sparkSession
    pairs = shortlist.withColumnsRenamed(FIRST_STAGE_RENAMES)
    query_texts = select_texts(
        declarations, "declaration", QUERY_PREFIX, declaration_text()
    )
    doc_texts = select_texts(
        regulations, "regulation", PASSAGE_PREFIX, search_text(["description"])
    )
    documents = embed_and_store(doc_texts, "regulation")
    size = measure(documents)
    if size.bytes > BROADCAST_BYTES.get(spark) or not 0 < size.rows < pairs.count():
        return join_lookup(
            pairs.join(embed_and_store(query_texts, "declaration"), "declaration_id"),
            documents,
            ["regulation_id"],
        )

    (doc_batch,) = (
        documents.toArrow().sort_by("regulation_id").combine_chunks().to_batches()
    )
    doc_lookup = pa.table(
        {
            "regulation_id": doc_batch["regulation_id"],
            "document": np.arange(len(doc_batch), dtype=np.int32),
        }
    )
    return IndexedPairs(
        pairs.join(F.broadcast(spark.createDataFrame(doc_lookup)), "regulation_id"),
        VectorTable(
            query_texts, {"embedding": encoder.channel(query_texts, F.col("text"))}
        ),
        spark.sparkContext.broadcast(doc_batch),
    )


def _flatten_pair_column(lists: pa.RecordBatch, name: str) -> np.ndarray:
    return lists[name].flatten().to_numpy(zero_copy_only=False)


def _serialize_embeddings(embeddings: pa.Array) -> pa.Array:
    return _serialize_matrix(from_arrow(embeddings).astype("<f4"))


def _serialize_matrix(matrix: np.ndarray) -> pa.Array:
    rows = pa.Array.from_buffers(
        pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix.ravel())]
    )
    return rows.cast(pa.binary())


def _deserialize_embeddings(vectors: pa.Array) -> np.ndarray:
    rows = vectors.cast(pa.binary(len(vectors[0].as_py())))
    width = rows.type.byte_width
    return np.ndarray(
        (len(rows), width // 4), "<f4", rows.buffers()[1], rows.offset * width
    )


def _elementwise_products(queries: pa.Array, documents: pa.Array) -> np.ndarray:
    """Return the element-wise product of each pair's two embeddings."""
    return np.multiply(
        _deserialize_embeddings(queries),
        _deserialize_embeddings(documents),
        dtype=np.float64,
    )


def _deterministic_row_sums(values: np.ndarray) -> np.ndarray:
    """Sum each row from left to right, so the result does not depend on batching or the CPU."""
    # Copy the last column, since a view would keep the whole matrix in memory.
    return values.cumsum(axis=1)[:, -1].copy()


def _prepare_joined_fits(pairs: DataFrame) -> tuple[Fit, Fit]:
    """Store training examples for labelled pairs and return fit functions for the common and full feature sets."""

    def compute_embedding_features(queries: pa.Array, documents: pa.Array) -> pa.Array:
        products = _elementwise_products(queries, documents)
        return to_arrow(np.column_stack([_deterministic_row_sums(products), products]))

    embedding_features = F.arrow_udf(compute_embedding_features, "array<double>")(
        *VECTORS
    )
    examples = labelled_examples(
        pairs,
        F.concat(
            F.array(F.lit(1.0), F.log("first_rank"), "lexical_score"),
            embedding_features,
        ),
    )
    common_examples = materialize(
        examples.withColumn("features", F.slice("features", 1, COMMON_FEATURES))
    )
    return partial(fit_logistic, common_examples), partial(fit_logistic, examples)


def _prepare_indexed_fits(indexed: IndexedPairs) -> tuple[Fit, Fit]:
    """Like :func:`_prepare_joined_fits`, but store one embedding per declaration and recompute products each pass."""
    documents = indexed.documents
    common_cols = ("log_first_rank", "lexical_score", "cosine")

    def add_cosines(lists: _ShortlistBatch) -> pa.RecordBatch:
        offsets = lists.rows["document"].offsets.to_numpy()
        cosines = np.concatenate(
            [_deterministic_row_sums(products) for _, products in lists.agreements()]
        )
        passthrough = {
            name: lists.rows[name]
            for name in ("document", "label", "log_first_rank", "lexical_score")
        }
        cosine_lists = pa.ListArray.from_arrays(offsets - offsets[0], cosines)
        return pa.record_batch(
            {
                **passthrough,
                "cosine": cosine_lists,
                "vector": _serialize_matrix(lists.queries),
            }
        )

    def read_common_features(batch: pa.RecordBatch) -> Iterator[Examples]:
        labels = _flatten_pair_column(batch, "label")
        yield np.column_stack(
            [
                np.ones(len(labels)),
                *(_flatten_pair_column(batch, name) for name in common_cols),
            ]
        ), labels

    def read_all_features(batch: pa.RecordBatch) -> Iterator[Examples]:
        features, labels = next(read_common_features(batch))
        for chunk, products in _ShortlistBatch(
            batch, _deserialize_embeddings(batch["vector"]), documents.value
        ).agreements():
            yield np.hstack([features[chunk], products]), labels[chunk]

    labelled = indexed.pairs.withColumn(
        "label", F.col("regulation_id") == F.col("expected_regulation_id")
    )
    features_ddl = ", ".join(f"{name} array<double>" for name in common_cols)
    schema = StructType.fromDDL(
        f"document array<int>, label array<boolean>, {features_ddl}, vector binary"
    )
    examples = store(
        indexed._replace(pairs=labelled).map_lists(add_cosines, schema, "label")
    )
    return (
        partial(
            fit_logistic,
            examples.select("label", *common_cols),
            read=read_common_features,
        ),
        partial(fit_logistic, examples, read=read_all_features),
    )


def tune_weights(
    pairs: EmbeddedPairs,
    labels: DataFrame,
    dimensions: int,
    rivals: int = CLOSEST_RIVALS,
    prior_scale: float = 0.5,
) -> TunedWeights:
    """Fit the weights on the output of :func:`embed_pairs` for labelled declarations.

    A label's hard negatives are the incorrect regulations among its top ``rivals`` candidates. The cosine weight is
    calibrated first. Per-dimension weights are then regularized towards it, with a prior standard deviation of about
    ``prior_scale`` times its size, so a small training set leaves the pretrained behaviour nearly unchanged.
    """
    require_positive(rivals=rivals)

    def select_training_pairs(df: DataFrame) -> DataFrame:
        return df.filter(F.col("first_rank") <= rivals).join(
            select_answered_labels(labels), "declaration_id"
        )

    if isinstance(pairs, IndexedPairs):
        fit_common, fit_all = _prepare_indexed_fits(
            pairs._replace(pairs=select_training_pairs(pairs.pairs))
        )
    else:
        fit_common, fit_all = _prepare_joined_fits(select_training_pairs(pairs))
    calibrated = fit_common(np.zeros(COMMON_FEATURES))

    prior_std = prior_scale * max(calibrated[-1], 1.0)
    prior = np.concatenate([calibrated, np.zeros(dimensions)])
    penalty = np.concatenate(
        [np.ones(COMMON_FEATURES), np.full(dimensions, prior_std**-2)]
    )
    _, rank, lexical, cosine, *deltas = (
        fit_all(prior, penalty).round(COEFFICIENT_DECIMALS).tolist()
    )
    return TunedWeights(rank, lexical, [cosine + delta for delta in deltas])


def _rerank_batch(
    lists: _ShortlistBatch, weights: TunedWeights, top_k: int
) -> pa.RecordBatch:
    dim_weights = np.array(weights.axes)
    query_idx = lists.owners()
    get_column = partial(_flatten_pair_column, lists.rows)
    score = np.concatenate(
        [
            _deterministic_row_sums(products * dim_weights)
            for _, products in lists.agreements()
        ]
    )
    score += weights.log_first_rank * get_column("log_first_rank")
    score += weights.lexical_score * get_column("lexical_score")
    score = np.where(
        np.abs(score) < SCORE_ROUNDING_LIMIT,
        quantize_scores(score) / SCORE_SCALE,
        score,
    )

    doc_idx = get_column("document")
    first_rank = get_column("first_rank")
    rank = np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
    top_idx = np.lexsort((doc_idx, first_rank, -score, query_idx))[rank <= top_k]
    return pa.record_batch(
        {
            "declaration_id": lists.rows["id"].take(query_idx[top_idx]),
            "rank": rank[rank <= top_k].astype(np.int32),
            "regulation_id": lists.documents["regulation_id"].take(doc_idx[top_idx]),
            "score": score[top_idx],
            "first_rank": first_rank[top_idx],
        }
    )


def rerank_tuned(
    pairs: EmbeddedPairs, weights: TunedWeights, top_k: int = TOP_K
) -> DataFrame:
    """Rerank the output of :func:`embed_pairs` with the tuned model, keeping ``first_rank``."""
    require_positive(top_k=top_k)
    if isinstance(pairs, IndexedPairs):
        template_df = pairs.pairs.withColumns(
            {"rank": F.lit(1), "score": F.lit(None).cast("double")}
        )
        rerank = partial(_rerank_batch, weights=weights, top_k=top_k)
        return pairs.map_lists(
            rerank,
            template_df.select(*RANKING_COLUMNS, "first_rank").schema,
            "first_rank",
        )
    dim_weights = np.array(weights.axes)

    def compute_similarity(queries: pa.Array, documents: pa.Array) -> pa.Array:
        return pa.array(
            _deterministic_row_sums(
                _elementwise_products(queries, documents) * dim_weights
            )
        )

    similarity = F.arrow_udf(compute_similarity, "double")(*VECTORS)
    score = (
        similarity
        + weights.log_first_rank * F.log("first_rank")
        + weights.lexical_score * F.col("lexical_score")
    )
    scored = pairs.withColumn("score", quantize_score(score))
    return rerank_pairs(scored, F.desc("score"), top_k).select(
        *RANKING_COLUMNS, "first_rank"
    )
