"""Cross-entropy difference (Moore and Lewis, 2010): score texts against a target corpus relative to a background one.

Both models are interpolated Kneser-Ney word bigram models that share a discount and the target vocabulary. A word's
probability is the product of three factors: the backoff weight of the previous word, its own unigram probability, and
a bigram gain, which is 1 unless the bigram count exceeds the discount. Each factor's loss is stored under its own key.

The number of words and bigrams grows with the corpus, so they stay in distributed tables. Only the frequent words and
keys, whose number is bounded by ``min_share``, are broadcast. These are scored map-side, which also prevents hot keys
from skewing a shard. The remaining keys are shuffled to the shard that holds their losses.
"""

from __future__ import annotations

import dataclasses
import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffmatch.llm import blocks
from tariffmatch.llm.arrays import (
    HashIndex,
    counts_to_offsets,
    list_sums,
    mix64,
    run_boundaries,
)
from tariffmatch.llm.vocabulary import START, UNKNOWN, Vocabulary
from tariffmatch.llm.words import select_texts
from tariffmatch.runtime.session import broadcast_with_classes
from tariffmatch.runtime.sizing import (
    BLOCK_BYTES,
    shuffle_partitions,
    repartition_if_small,
)
from tariffmatch.runtime.skew import join_lookup, join_skewed
from tariffmatch.runtime.workspace import scratch_folder, store

# Losses are summed as fixed-point integers in units of this many bits, so scores do not depend on summation order.
LOSS_UNIT = 2.0**-18
# Record layouts: (key, target loss, background loss); (key, doc_id); (doc_id, tokens, target loss, background loss).
FACTORS, QUESTIONS, LOSSES = range(3)
MODELS = "target", "background"
RECORD_BYTES = 24


def _bigram_key(left, right):
    return left * (1 << 32) + right


def _context_key(left):
    """Return the key for a context. No bigram ends in ``START``, so it cannot collide with a bigram key."""
    return _bigram_key(left, START)


def _word_key(right):
    """Return the key for a unigram. These are the only negative keys."""
    return -1 - right


def _previous_word_ids(doc_indices: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return np.where(np.diff(doc_indices, prepend=-1) > 0, START, np.roll(word_ids, 1))


def _has_integer_doc_id(corpus: DataFrame) -> bool:
    return dict(corpus.dtypes).get("doc_id") in ("int", "bigint")


def _word_count(encoded_df: DataFrame) -> int:
    return encoded_df.agg(F.sum("n_words")).first()[0] or 0


def _shard_count(corpora: list[DataFrame]) -> int:
    """Return enough shards for each shard's counts to fit in one block, even if every bigram is distinct."""
    spark = corpora[0].sparkSession
    max_bytes = RECORD_BYTES * sum(map(_word_count, corpora))
    return max(shuffle_partitions(spark), math.ceil(max_bytes / BLOCK_BYTES.get(spark)))


def _count_bigrams(corpora: list[DataFrame], num_shards: int) -> DataFrame:
    """Return one block per shard, containing (bigram, target count, background count) records."""

    def partial_counts(model: int) -> DataFrame:
        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bigrams = (
                _bigram_key(_previous_word_ids(*words), words[1])[None]
                for words in blocks.decompress_batches(batches)
            )
            for chunk in blocks.coalesce_records(bigrams):
                yield blocks.hash_partition(
                    np.array(np.unique(chunk, return_counts=True)),
                    num_shards,
                    kind=model,
                )

        return corpora[model].select("block").mapInArrow(count_partition, blocks.BLOCKS)

    def pivot_by_model(batch: pa.RecordBatch) -> Iterator[blocks.Records]:
        for model, (bigrams, counts) in zip(
            batch["kind"].to_pylist(), blocks.decompress_batches([batch])
        ):
            yield np.array([bigrams, counts * (model == 0), counts * (model == 1)])

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            chunks = itertools.chain.from_iterable(
                map(pivot_by_model, itertools.chain([first_batch], batches))
            )
            yield blocks.to_block_batch(
                {first_batch["shard"][0].as_py(): blocks.total(chunks, 3)}
            )

    return blocks.map_shards(
        partial_counts(0).unionByName(partial_counts(1)),
        num_shards,
        merge_counts,
        blocks.BLOCKS,
    )


def _aggregate_word_stats(counts: DataFrame) -> DataFrame:
    """Compute each model's total (``uses``) and distinct (``kinds``) bigram counts per context and word ``key``."""
    stat_columns = [f"{model}_{stat}" for stat in ("uses", "kinds") for model in MODELS]
    schema = ", ".join(f"{name} bigint" for name in ["key", *stat_columns])

    def aggregate_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[blocks.Records]:
        for bigrams, *model_counts in blocks.decompress_batches(batches):
            for group_keys in _context_key(bigrams >> 32), _word_key(
                bigrams & 0xFFFFFFFF
            ):
                keys, inverse = np.unique(group_keys, return_inverse=True)
                sums = (
                    np.bincount(inverse, weights)
                    for weights in [*model_counts, *np.sign(model_counts)]
                )
                yield np.array([keys, *(row.astype(np.int64) for row in sums)])

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in blocks.coalesce_records(aggregate_blocks(batches)):
            yield pa.record_batch(
                list(blocks.sum_by_key(chunk)), ["key", *stat_columns]
            )

    # The unknown token needs a probability even if it appears in neither corpus.
    unknown_df = counts.sparkSession.range(0, 1, 1, 1).select(
        F.lit(_word_key(UNKNOWN)), *(F.lit(0) for _ in stat_columns)
    )
    partial_stats = counts.mapInArrow(aggregate_partition, schema).union(unknown_df)
    return partial_stats.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in stat_columns)
    )


def _filter_bigrams_above_discount(counts: DataFrame, discount: float) -> DataFrame:
    """Keep bigrams whose count exceeds the discount in either model. All others have a gain of exactly 1 in both."""
    columns = ["left", "right", *(f"{model}_uses" for model in MODELS)]

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in blocks.decompress_batches(batches):
            bigrams, *model_counts = records.compress(
                records[1:].max(axis=0) > discount, axis=1
            )
            yield pa.record_batch(
                [bigrams >> 32, bigrams & 0xFFFFFFFF, *model_counts], columns
            )

    return counts.mapInArrow(
        filter_partition, ", ".join(f"{name} bigint" for name in columns)
    )


def _factor_losses(
    bigrams: DataFrame, word_stats: DataFrame, vocabulary: Vocabulary, discount: float
) -> DataFrame:
    """Return each factor's ``key``, its background count (``uses``), and its loss per model in ``LOSS_UNIT``."""
    words = word_stats.filter("key < 0")
    contexts = word_stats.filter("key >= 0")
    totals = words.agg(
        *(F.sum(f"{model}_kinds").alias(f"{model}_kinds") for model in MODELS),
        *(
            F.count_if(F.col(f"{model}_kinds") > 0).alias(f"{model}_words")
            for model in MODELS
        ),
    ).first()

    def unigram_prob(model: str, suffix: str = "kinds") -> Column:
        bigram_types = totals[f"{model}_kinds"]
        word_types = totals[f"{model}_words"]
        uniform_term = (discount * word_types / bigram_types if bigram_types else 1) / (
            vocabulary.size - 1
        )
        return (
            F.greatest(F.col(f"{model}_{suffix}") - discount, F.lit(0))
            / max(bigram_types, 1)
            + uniform_term
        )

    def backoff_weight(model: str) -> Column:
        return F.coalesce(
            F.try_divide(discount * F.col(f"{model}_kinds"), f"{model}_uses"), F.lit(1)
        )

    def bigram_gain(model: str) -> Column:
        discounted_count = F.col(f"{model}_uses") - discount
        return F.when(
            discounted_count > 0,
            1
            + discounted_count
            / (discount * F.col(f"{model}_left") * unigram_prob(model, "right")),
        ).otherwise(1)

    def join_distinct_counts(
        rows: DataFrame, side: str, key_func: Callable, stats_df: DataFrame
    ) -> DataFrame:
        distinct_counts = stats_df.select(
            "key",
            *(F.col(f"{model}_kinds").alias(f"{model}_{side}") for model in MODELS),
        )
        rows = rows.withColumn("key", key_func(F.col(side)))
        is_frequent = F.abs("key") < abs(key_func(vocabulary.first_rare))
        frequent_df = join_lookup(
            rows.filter(is_frequent), distinct_counts.filter(is_frequent), ["key"]
        )
        return frequent_df.unionByName(
            join_skewed(rows.filter(~is_frequent), distinct_counts, ["key"])
        ).drop("key")

    def compute_losses(rows: DataFrame, factor: Callable[[str], Column]) -> DataFrame:
        loss_columns = (
            F.rint(F.log2(factor(model)) / -LOSS_UNIT).cast("long").alias(model)
            for model in MODELS
        )
        return rows.select("key", F.col("background_uses").alias("uses"), *loss_columns)

    bigrams = join_distinct_counts(
        join_distinct_counts(bigrams, "left", _context_key, contexts),
        "right",
        _word_key,
        words,
    )
    bigrams = bigrams.withColumn("key", _bigram_key(F.col("left"), F.col("right")))
    return (
        compute_losses(contexts, backoff_weight)
        .union(compute_losses(words, unigram_prob))
        .union(compute_losses(bigrams, bigram_gain))
    )


def _to_records(rows: pa.RecordBatch | pa.Table) -> blocks.Records:
    return np.array([column.to_numpy() for column in rows.columns], np.int64)


def _build_loss_lookup(factors: blocks.Records) -> tuple[HashIndex, np.ndarray]:
    """Return a hash index of the keys and their losses, padded so that missing keys (index -1) get zero loss."""
    return HashIndex(mix64(factors[0].view(np.uint64))), np.pad(
        factors[1:], [(0, 0), (0, 1)]
    )


@dataclasses.dataclass(frozen=True)
class CrossEntropyModel:
    """Target and background language models. ``table`` holds all factor losses, ``frequent`` the broadcast subset.

    ``numbered`` holds ``background`` encoded as word ids, so scoring that same DataFrame skips the vocabulary lookup.
    """

    vocabulary: Vocabulary
    frequent: blocks.Records
    table: DataFrame
    shards: int
    background: DataFrame
    numbered: DataFrame

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        background: DataFrame,
        min_share: float = 1e-6,
        discount: float = 1.0,
    ) -> CrossEntropyModel:
        """Fit both models on all words in ``text``, lowercased and with ASCII punctuation removed.

        The vocabulary contains the words that occur at least twice in the target; all others map to one unknown token.
        ``min_share`` only controls what is broadcast and does not affect scores. The default ``discount`` subtracts a
        full occurrence from each count, so a text gets no advantage just from being in the training data. Empty input
        yields a uniform model. Uses one shard per shuffle partition, or more if the corpus size requires it.
        """
        if not 0 < discount <= 1:
            raise ValueError("discount must be above 0 and at most 1")
        spark = target.sparkSession
        corpora = (
            df if _has_integer_doc_id(df) else df.withColumn("doc_id", F.lit(None))
            for df in (target, background)
        )
        target_texts, background_texts = (
            repartition_if_small(select_texts(corpus)) for corpus in corpora
        )
        vocabulary = Vocabulary.fit(target_texts, min_share)
        with scratch_folder(spark) as scratch:
            encoded_background = store(vocabulary.numbered(background_texts, scratch))
        with scratch_folder(spark) as scratch:
            encoded_corpora = [
                store(vocabulary.numbered(target_texts, scratch), scratch),
                encoded_background,
            ]
            num_shards = _shard_count(encoded_corpora)
            counts = store(_count_bigrams(encoded_corpora, num_shards), scratch)
            bigrams = store(_filter_bigrams_above_discount(counts, discount), scratch)
            word_stats = store(_aggregate_word_stats(counts), scratch)
            losses_df = store(_factor_losses(bigrams, word_stats, vocabulary, discount))
        min_count = max(2, min_share * _word_count(encoded_background))
        frequent_losses = _to_records(
            losses_df.filter(F.col("uses") >= min_count)
            .select("key", *MODELS)
            .toArrow()
        )
        return cls(
            vocabulary,
            frequent_losses,
            losses_df,
            num_shards,
            background,
            encoded_background,
        )

    def _numbered(self, documents: DataFrame) -> DataFrame:
        if documents is self.background and _has_integer_doc_id(documents):
            return self.numbered
        with scratch_folder(documents.sparkSession) as scratch:
            return store(
                self.vocabulary.numbered(
                    repartition_if_small(select_texts(documents)), scratch
                )
            )

    def _ask(self, encoded_df: DataFrame) -> DataFrame:
        """Sum the losses of frequent factors map-side, and emit a lookup request to the shard of every other factor."""
        broadcast_lookup = broadcast_with_classes(
            encoded_df.sparkSession, _build_loss_lookup(self.frequent)
        )
        num_shards = self.shards

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index, factor_losses = broadcast_lookup.value
            partial_sums = []

            def score_and_emit_requests(
                batch: pa.RecordBatch,
            ) -> Iterator[blocks.Records]:
                for id_list, words in zip(
                    batch["doc_ids"], blocks.decompress_batches([batch])
                ):
                    doc_ids = id_list.values.fill_null(0).to_numpy()
                    has_id = np.array(id_list.values.is_valid())
                    doc_indices, right = words.compress(has_id[words[0]], axis=1)
                    left = _previous_word_ids(doc_indices, right)
                    token_counts = np.bincount(doc_indices, minlength=len(doc_ids))
                    keys = np.column_stack(
                        [_context_key(left), _word_key(right), _bigram_key(left, right)]
                    ).ravel()
                    positions, offsets = index.find(
                        mix64(keys.view(np.uint64))
                    ), 3 * counts_to_offsets(token_counts)
                    doc_losses = np.array(
                        [
                            doc_ids,
                            token_counts,
                            *(
                                list_sums(row.take(positions), offsets)
                                for row in factor_losses
                            ),
                        ]
                    )
                    partial_sums.append(doc_losses.compress(has_id, axis=1))
                    misses = np.flatnonzero(positions < 0)
                    yield np.array([keys[misses], doc_ids[doc_indices[misses // 3]]])

            for chunk in blocks.coalesce_records(
                itertools.chain.from_iterable(map(score_and_emit_requests, batches))
            ):
                yield blocks.hash_partition(chunk, num_shards, QUESTIONS)
            yield blocks.hash_partition(
                blocks.total(partial_sums, 4), num_shards, LOSSES
            )

        return encoded_df.mapInArrow(score_partition, blocks.BLOCKS)

    def _answer(self, requests_df: DataFrame) -> DataFrame:
        """Resolve lookup requests into partial losses per document, sharded by ``doc_id``."""
        num_shards = self.shards

        def partition_factors(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                blocks.hash_partition(chunk, num_shards, FACTORS)
                for chunk in blocks.coalesce_records(map(_to_records, batches))
            )

        def lookup_losses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[blocks.Records]:
            index, factor_losses = _build_loss_lookup(np.zeros((3, 0), np.int64))
            tagged_chunks = (
                pair
                for batch in batches
                for pair in zip(
                    batch["kind"].to_pylist(), blocks.decompress_batches([batch])
                )
            )
            for kind, pairs in itertools.groupby(tagged_chunks, lambda pair: pair[0]):
                chunks = (records for _, records in pairs)
                if kind == FACTORS:
                    index, factor_losses = _build_loss_lookup(np.hstack(list(chunks)))
                elif kind == QUESTIONS:
                    for keys, doc_ids in chunks:
                        losses = factor_losses.take(
                            index.find(mix64(keys.view(np.uint64))), axis=1
                        )
                        doc_starts = run_boundaries(doc_ids)[:-1]
                        yield np.vstack(
                            [
                                doc_ids[doc_starts],
                                np.zeros_like(doc_starts),
                                np.add.reduceat(losses, doc_starts, axis=1),
                            ]
                        )
                else:
                    yield from chunks

        def resolve_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                blocks.hash_partition(blocks.sum_by_key(chunk), num_shards, LOSSES)
                for chunk in blocks.coalesce_records(lookup_losses(batches))
            )

        factors_df = self.table.select("key", *MODELS).mapInArrow(
            partition_factors, blocks.BLOCKS
        )
        return blocks.map_shards(
            factors_df.unionByName(requests_df),
            num_shards,
            resolve_requests,
            blocks.BLOCKS,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss`` (in bits per token), and ``score``.

        The score is the target loss minus the background loss, so lower means more similar to the target. Null texts
        and texts with no words get 0 for the token count, losses and score. Rows with the same id are scored as one
        document. Rows with a null id cannot be identified in the output and are dropped. Long texts are not
        truncated, extra columns are ignored, and empty input produces empty output.
        """

        def compute_scores(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_ids, token_counts, *losses = blocks.total(
                blocks.decompress_batches(batches), 4
            )
            target_loss, background_loss = (
                np.array(losses) * LOSS_UNIT / np.maximum(token_counts, 1)
            )
            columns = ["doc_id", "n_tokens", "target_loss", "background_loss", "score"]
            yield pa.record_batch(
                [
                    doc_ids,
                    token_counts,
                    target_loss,
                    background_loss,
                    target_loss - background_loss,
                ],
                columns,
            )

        partial_losses = self._answer(self._ask(self._numbered(documents)))
        schema = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"
        return blocks.map_shards(partial_losses, self.shards, compute_scores, schema)
