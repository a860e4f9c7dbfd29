"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

COLUMNS = ["doc_id", "text", "lang", "source"]
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), *((name, pa.string()) for name in COLUMNS[1:])]
)
_SYLLABLES = {
    "aa": "ta ne ri so lu ma ke vo pi da gu fe".split(),
    "bb": "sch ung ölz eit pfa ück ier wäh zum ach hül opf".split(),
    "cc": "ща юн ски ов ели да ру жи пре но ты ве".split(),
}
CONFLICTING_COLUMNS = (
    "row key node path draw epoch Shard slot score spans host count n_lines a.b".split()
)


def prose(seed: int, n_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES[lang], k=3)) for _ in range(n_words))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) tuples with optional lang and source values."""
    records = [
        dict(zip(COLUMNS, (*row, *("aa", "web")[len(row) - 2 :]))) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def edge_case_rows() -> list[tuple]:
    """Cover nulls in every column, empty and very long texts, and duplicate rows, IDs and texts."""
    return [
        (1, None, None, None),
        (2, "", "aa", "web"),
        (3, " \t\n\x0b", "aa", None),
        (4, prose(4), "aa", "web"),
        (4, prose(4), "aa", "web"),
        (5, prose(5), None, "web"),
        (5, prose(6, lang="bb"), "bb", "books"),
        (6, prose(4), "aa", "books"),
        (7, prose(7, 100_000), "aa", "web"),
        (8, "x" * 300_000, None, "web"),
        (-9, "😀 42", "bb", "web"),
        (None, prose(5), "aa", "web"),
        (None, prose(8, lang="bb"), "bb", "web"),
        (None, None, None, None),
    ]


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
