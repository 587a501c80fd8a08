"""Synthetic test corpora with words generated from random syllables."""

import random

import pyarrow as pa

from tariffmatch.runtime.workspace import store

SYLLABLES = {
    "aa": "ka ri mo ta ne su lo pi da ve".split(),
    "bb": "sch ung eit ber zwü öff pfl äck ich erz".split(),
    "cc": "во да ре ми ну ка то жи ле сы".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row group number bucket label version score class_id term position count first end spans".split()
EDGE_CASE_TEXTS = [None, "", " \n\t", "!!! ??? 123", "x", "É😀 é", "w" * 5000]


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, num_words, language))


def table(spark, records, **types):
    """Materialize ``records`` as a two-file table with the given Arrow ``types``."""
    schema = pa.schema(types)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, record)) for record in records], schema
    )
    return store(spark.createDataFrame(arrow_table).coalesce(2))


def documents(spark, records, **extra_columns):
    """Build a table of ``doc_id``, ``text`` and ``extra_columns``, followed by columns with conflicting names."""
    records = [(*record, *CONFLICTING_COLUMN_NAMES) for record in records]
    conflicting_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
    return table(
        spark,
        records,
        doc_id=pa.int64(),
        text=pa.string(),
        **extra_columns,
        **conflicting_columns
    )


def make_edge_case_records(first_id: int) -> list[tuple]:
    """Return records for the edge-case texts, a row with a null ID, and a duplicated row."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        (None, "kari mota"),
        *[(first_id - 1, "nesu lopi")] * 2,
    ]
