"""Synthetic text generators and document table helpers for tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from voltmere.sources.tables import create_metadata_df

SYLLABLES = "ba be bi do du fa fe ga go ka ki la lo ma mi na no pa po ra ri sa so ta ti ü é".split()

# Synthetic edge cases: no words, unusual whitespace, control characters and multiple scripts.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "?!… — 123",
    "one",
    "One\x0btwo\x0cTHREE\xa0four\x1ffive",
    "nul\x00inside and 😀 emoji 👩‍👩‍👧",
    "ÉCOLE İstanbul ΟΔΟΣ straße",
    "これは日本語の文です。Это русский текст.",
)


def generate_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_metadata_df(spark, rows, "doc_id long, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
