"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import links

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12345 !!!",
    "né 日本語 😀\x00 ß",
    "word " * 40_000,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("mine") for name in column_names})


def stored_rows(data_dir: str, *columns: str, table: str = "documents") -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x20]+", (text or "").lower())


def expected_clusters(
    ids: list[int], edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int, int]]:
    """Return (id, degree, connected component id) per node. Edges are index pairs into ``ids``."""
    neighbours = [set() for _ in ids]
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for root in sorted(range(len(ids)), key=ids.__getitem__):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = ids[root]
                stack.extend(neighbours[node])
    return [
        (ids[node], len(neighbours[node]), component_ids[node])
        for node in range(len(ids))
    ]


def spy_on_tile_row_counts(monkeypatch, module) -> list[int]:
    """Patch ``module.into_tiles`` and return a list that records each call's output row count."""
    row_counts = []

    def spy_into_tiles(*args, **kwargs) -> DataFrame:
        tiles_df = links.into_tiles(*args, **kwargs)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(module, "into_tiles", spy_into_tiles)
    return row_counts
