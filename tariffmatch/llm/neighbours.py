"""Approximate nearest neighbour search by inner product, using a random-projection forest and exact scoring.

Only the forest is broadcast; the indexed rows stay distributed. Adjacent leaves are grouped into *cells* of bounded
size. Each query traverses the forest locally and is shuffled to the cells that contain its leaves, where it is scored
exactly against the rows in those leaves only. Spark then merges the top matches across cells. A cell with too many
rows or queries is split into tiles.
"""

from __future__ import annotations

import dataclasses
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffmatch.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    owners,
    concat_ranges,
    run_boundaries,
)
from tariffmatch.llm.forest import Forest
from tariffmatch.operators.partial_sums import sum_over_rows
from tariffmatch.runtime.session import broadcast_with_classes
from tariffmatch.runtime.sizing import MIB, repartition_if_small
from tariffmatch.runtime.skew import first_rows
from tariffmatch.runtime.workspace import store

MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
QUERY_BATCH_SIZE = 256


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``vec_id``, ``vector`` and ``norm`` for rows with an id and a finite, non-zero vector without nulls."""
    vector = F.col(vector_column).cast("array<double>")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        vector.alias("vector"),
        norm.alias("norm"),
    )
    return rows.filter(
        F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )


def _sample_vectors(
    rows: DataFrame, max_rows: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ids and vectors of at most ``max_rows`` rows, sampled by a hash of the id."""
    ids = rows.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(max_rows)
    sample = (
        rows.join(F.broadcast(ids), "vec_id", "left_semi")
        .select("vec_id", "vector")
        .toArrow()
        .sort_by("vec_id")
    )
    return sample["vec_id"].to_numpy(), list_array_to_matrix(
        sample["vector"], dimensions
    )


def _best(
    query_id: int, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` matches for a query, excluding its own id.

    The summation order is fixed, so a pair gets the same score in every task.
    """
    scores = np.einsum("ij,j->i", vectors, query)
    threshold = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
    top_indices = np.flatnonzero((scores >= threshold) & (ids != query_id))
    top_indices = top_indices[np.lexsort([ids[top_indices], -scores[top_indices]])[:k]]
    return np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices]


def _to_match_table(matches: Iterable[tuple[np.ndarray, ...]]) -> pa.Table:
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return pa.table(
        [np.concatenate(column) for column in zip(empty, *matches)],
        ["query_id", "vec_id", "score"],
    )


def _merge_top_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` matches per query. A pair found by several trees shares a rank and is deduplicated."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


@dataclasses.dataclass(frozen=True)
class ForestIndex:
    """A vector index: materialized ``rows`` of ``vec_id``, ``vector`` and ``leaves``, plus row counts per leaf."""

    rows: DataFrame
    forest: Forest
    leaf_sizes: np.ndarray
    neighbours: int
    columns: tuple[str, str]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        neighbours: int = 20,
        trees: int = 16,
        leaf_rows: int = 64,
        sample_rows: int = 32_768,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        seed: int = 0,
    ) -> ForestIndex:
        """Build an index for top-``neighbours`` searches, fitting the splits on at most ``sample_rows`` rows.

        Each leaf holds about ``leaf_rows`` rows, but leaves per tree are capped at a quarter of the sample size.
        Rows are dropped if their id is null or their vector is null, zero, not of the most common length, or contains
        a null or non-finite value. Duplicate ids keep the vector that sorts first. Duplicate vectors keep only their
        smallest ids, because the rest could never be returned. Other columns are ignored.
        """
        if min(neighbours, trees, leaf_rows, sample_rows) < 1:
            raise ValueError(
                "neighbours, trees, leaf_rows and sample_rows must be positive"
            )
        rows = _select_valid_vectors(vectors, id_column, vector_column)
        size_stats = rows.groupBy(F.size("vector").alias("size")).agg(
            F.count("*").alias("rows"), F.max("norm")
        )
        dimensions, row_count, max_norm = size_stats.orderBy(
            F.desc("rows"), "size"
        ).first() or (1, 0, 1.0)
        rows = first_rows(
            rows.filter(F.size("vector") == dimensions),
            ["vec_id"],
            ["vector"],
            1,
            "place",
        )
        rows = first_rows(
            rows.drop("place"), ["norm", "vector"], ["vec_id"], neighbours + 1, "place"
        )
        rows = store(rows.select("vec_id", "vector"))

        depth = math.ceil(
            math.log2(max(min(row_count / leaf_rows, sample_rows / 8), 1))
        )
        forest = Forest.grow(
            _sample_vectors(rows, sample_rows, dimensions)[1],
            max_norm,
            trees,
            depth,
            seed,
        )
        forest_bc = broadcast_with_classes(vectors.sparkSession, forest)

        def assign_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = forest_bc.value.leaves(
                    list_array_to_matrix(batch["vector"], dimensions)
                )
                yield batch.append_column(
                    "leaves", matrix_to_list_array(leaves.astype(np.int32))
                )

        def count_leaf_rows(batch: pa.RecordBatch) -> np.ndarray:
            return np.bincount(batch["leaves"].flatten(), minlength=trees << depth)

        rows = store(
            rows.mapInArrow(
                assign_leaves, "vec_id bigint, vector array<double>, leaves array<int>"
            )
        )
        leaf_sizes = sum_over_rows(
            rows.select("leaves"), count_leaf_rows, trees << depth
        ).astype(np.int64)
        return cls(rows, forest, leaf_sizes, neighbours, (id_column, vector_column))

    def search(
        self,
        queries: DataFrame,
        num_probes: int | None = None,
        target_recall: float = 0.96,
        trial_queries: int = 200,
        tile_bytes: int = 32 * MIB,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and the exact ``score`` of each query's approximate neighbours.

        Each query probes its ``num_probes`` nearest leaves, or more if those contain too few rows. By default,
        ``num_probes`` is tuned to reach ``target_recall`` on a sample of ``trial_queries`` queries.
        A row with the query's id is never returned, and ties go to the smaller id. Queries that fail the validation
        applied at indexing return no rows. An empty index returns no rows for any query.
        """
        queries = self._queries(queries)
        num_probes = num_probes or self._leaves_needed(
            queries, target_recall, trial_queries
        )
        tile_rows = max(tile_bytes // (8 * self._dimensions), 1)
        tree_ids = np.arange(len(self.leaf_sizes)) // self.forest.leaves_per_tree
        sizes = self.leaf_sizes.reshape(-1, self.forest.leaves_per_tree)
        leaf_to_cell = owners(
            np.diff(
                run_boundaries(
                    tree_ids << 32 | (sizes.cumsum(axis=1) - sizes).ravel() // tile_rows
                )
            )
        )
        probes = store(
            self._visits(repartition_if_small(queries), num_probes, leaf_to_cell)
        )
        return _merge_top_matches(
            self._score(probes, leaf_to_cell, tile_rows), self.neighbours
        )

    def measure_recall(
        self, queries: DataFrame, matches: DataFrame, trial_queries: int = 1000
    ) -> float:
        """Return the recall of ``matches`` against a brute-force search on at most ``trial_queries`` queries."""
        hits = matches.select("query_id", "vec_id", F.lit(1).alias("hit"))
        joined = self._brute_force(self._queries(queries), trial_queries).join(
            hits, ["query_id", "vec_id"], "left"
        )
        return joined.agg(
            F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
        ).first()[0]

    @property
    def _dimensions(self) -> int:
        return self.forest.directions.shape[2] - 1

    def _queries(self, queries: DataFrame) -> DataFrame:
        valid_queries = _select_valid_vectors(queries, *self.columns).filter(
            F.size("vector") == self._dimensions
        )
        return store(
            first_rows(valid_queries, ["vec_id"], ["vector"], 1, "place").select(
                "vec_id", "vector"
            )
        )

    def _brute_force(self, queries: DataFrame, trial_queries: int) -> DataFrame:
        dimensions, k = self._dimensions, self.neighbours
        queries_bc = broadcast_with_classes(
            queries.sparkSession, _sample_vectors(queries, trial_queries, dimensions)
        )

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch["vec_id"].to_numpy(), list_array_to_matrix(
                    batch["vector"], dimensions
                )
                yield from _to_match_table(
                    _best(*query, *rows, k) for query in zip(*queries_bc.value)
                ).to_batches()

        return _merge_top_matches(
            self.rows.select("vec_id", "vector").mapInArrow(
                score_batches, MATCH_SCHEMA
            ),
            k,
        )

    def _leaves_needed(
        self, queries: DataFrame, target_recall: float, trial_queries: int
    ) -> int:
        forest_bc = broadcast_with_classes(queries.sparkSession, self.forest)

        def count_probe_steps(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in itertools.chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                remaining, steps = [set(leaves) for leaves in row["truth"]], []
                target_leaves = set().union(*remaining)
                for step, leaf in enumerate(
                    forest_bc.value.walk(np.array(row["vector"])), start=1
                ):
                    if leaf in target_leaves:
                        steps += [step for leaves in remaining if leaf in leaves]
                        remaining = [
                            leaves for leaves in remaining if leaf not in leaves
                        ]
                        if not remaining:
                            break
                yield pa.record_batch({"steps": steps})

        ground_truth = self.rows.join(
            F.broadcast(self._brute_force(queries, trial_queries)), "vec_id"
        )
        ground_truth = ground_truth.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.collect_list("leaves").alias("truth")
        )
        steps = (
            queries.join(F.broadcast(ground_truth), "vec_id")
            .mapInArrow(count_probe_steps, "steps bigint")
            .toArrow()
        )
        return (
            int(np.quantile(steps["steps"].to_numpy(), target_recall, method="higher"))
            if len(steps)
            else 1
        )

    def _visits(
        self, queries: DataFrame, num_probes: int, leaf_to_cell: np.ndarray
    ) -> DataFrame:
        """Return one row per query and cell, listing the ``leaves`` to probe in that cell."""
        routing_bc = broadcast_with_classes(
            queries.sparkSession, (self.forest, self.leaf_sizes, leaf_to_cell)
        )
        dimensions = self._dimensions
        min_candidates = self.neighbours + 1

        def find_nearest_leaves(query: np.ndarray) -> np.ndarray:
            forest, sizes, _ = routing_bc.value
            leaf_iter = forest.walk(query)
            selected = np.fromiter(itertools.islice(leaf_iter, num_probes), np.int64)
            # Count candidates per tree, since rows are only guaranteed to be distinct within one tree.
            while (
                np.bincount(selected // forest.leaves_per_tree, sizes[selected]).max()
                < min_candidates
            ):
                if len(selected) == len(sizes):
                    break
                selected = np.append(
                    selected,
                    np.fromiter(itertools.islice(leaf_iter, len(selected)), np.int64),
                )
            return np.sort(selected)

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(QUERY_BATCH_SIZE):
                    leaf_lists = [
                        find_nearest_leaves(query)
                        for query in list_array_to_matrix(chunk["vector"], dimensions)
                    ]
                    leaf_ids = np.concatenate(leaf_lists)
                    keys = (
                        owners([*map(len, leaf_lists)]) << 32
                        | routing_bc.value[2][leaf_ids]
                    )
                    bounds = run_boundaries(keys)
                    rows = chunk.take(keys[bounds[:-1]] >> 32)
                    rows = rows.append_column(
                        "cell", pa.array(keys[bounds[:-1]] & 0xFFFFFFFF)
                    )
                    yield rows.append_column(
                        "leaves",
                        to_list_array(leaf_ids.astype(np.int32), np.diff(bounds)),
                    )

        return queries.mapInArrow(
            route_queries,
            "vec_id bigint, vector array<double>, cell bigint, leaves array<int>",
        )

    def _score(
        self, probes: DataFrame, leaf_to_cell: np.ndarray, tile_rows: int
    ) -> DataFrame:
        spark = probes.sparkSession
        dimensions = self._dimensions
        k = self.neighbours

        def score_tile(rows: pa.Table, tile_probes: pa.Table) -> pa.Table:
            rows = rows.sort_by("leaf")
            leaf_ids = rows["leaf"].to_numpy()
            ids = rows["vec_id"].to_numpy()
            vectors = list_array_to_matrix(rows["vector"], dimensions)

            def score_query(
                query_id: int, query: np.ndarray, leaves: np.ndarray
            ) -> tuple[np.ndarray, ...]:
                starts = np.searchsorted(leaf_ids, leaves)
                candidates = concat_ranges(
                    starts, np.searchsorted(leaf_ids, leaves, "right") - starts
                )
                return _best(
                    query_id,
                    query,
                    ids[candidates],
                    vectors.take(candidates, axis=0),
                    k,
                )

            queries = list_array_to_matrix(tile_probes["vector"], dimensions)
            return _to_match_table(
                map(
                    score_query,
                    tile_probes["vec_id"].to_numpy(),
                    queries,
                    tile_probes["leaves"].to_numpy(),
                )
            )

        # Both lookup tables are safe to broadcast: they have at most one row per leaf of the forest.
        cells = spark.createDataFrame(
            pa.table(
                {
                    "leaf": np.arange(len(leaf_to_cell), dtype=np.int32),
                    "cell": leaf_to_cell,
                }
            )
        )
        query_counts = probes.groupBy("cell").count().toArrow()
        sizes = {
            "row_parts": np.bincount(leaf_to_cell, self.leaf_sizes)[
                query_counts["cell"]
            ],
            "query_parts": query_counts["count"],
        }
        split_counts = {
            name: np.maximum(np.ceil(np.divide(size, tile_rows)), 1).astype(int)
            for name, size in sizes.items()
        }
        cell_splits = F.broadcast(
            spark.createDataFrame(
                pa.table({"cell": query_counts["cell"], **split_counts})
            )
        )

        def group_by_tile(
            frame: DataFrame, salt_column: str, replica_column: str, *columns: str
        ):
            frame = frame.join(cell_splits, "cell").withColumn(
                salt_column, F.pmod(F.xxhash64("vec_id"), F.col(f"{salt_column}s"))
            )
            frame = frame.withColumn(
                replica_column,
                F.explode(
                    F.sequence(F.lit(0).cast("long"), F.col(f"{replica_column}s") - 1)
                ),
            )
            tile_keys = ["cell", "row_part", "query_part"]
            return frame.select(*tile_keys, "vec_id", "vector", *columns).groupBy(
                *tile_keys
            )

        entries = self.rows.withColumn("leaf", F.explode("leaves")).join(
            F.broadcast(cells), "leaf"
        )
        rows = group_by_tile(entries, "row_part", "query_part", "leaf")
        return rows.cogroup(
            group_by_tile(probes, "query_part", "row_part", "leaves")
        ).applyInArrow(score_tile, MATCH_SCHEMA)
