"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthroll.session import local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  ONE ",
    "Two words\x00 here\x1c",
    "ÉTÉ été 日本語 。 🙂🙂 ▁ ▁▁x",
    "a  <|endoftext|> b\n\n <s> it's 1,5. </s>;\r\n ",
    "x" * 5_000,
    "again " * 3_000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "copies copy count cut grams group host ids key n offset place predicted rank rule score shard"
    " size spans start task"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(
    rng: random.Random, n_words: int, vocabulary: int = 400
) -> list[str]:
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + rng.randrange(2)] = make_random_words(
            rng, rng.randrange(2)
        )
    return edited


def assign_doc_ids(texts: Iterable[str | None], seed: int = 0) -> dict[int, str | None]:
    """Key the texts by random, unordered IDs, some of which are negative or exceed 32 bits."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-50, 10 * len(texts)), len(texts))
    return {
        doc_id << 33 if doc_id % 3 else doc_id: text for doc_id, text in zip(ids, texts)
    }


def make_documents_df(
    spark: SparkSession, rows: dict | Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    rows = rows.items() if isinstance(rows, dict) else rows
    return local_table(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    return local_table(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns({**extra_columns, "a.b": F.create_map(F.lit(1), F.lit(2))})


def with_duplicate_and_null_ids(texts: dict[int, str | None]) -> list[tuple]:
    """Return rows that reduce to ``texts`` when cleaned, with duplicates, null texts and null IDs."""
    rows = list(texts.items())
    return [
        *rows,
        *rows[::2],
        *[(doc_id, None) for doc_id in texts],
        (None, "no id"),
        (None, None),
    ]
