"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.workspace import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def words(count: int, seed: object, letters: str = "abcdefghiklmnoprstu") -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def prose(n_words: int, seed: object, letters: str = "abcdefghiklmnoprstu") -> str:
    tokens = words(n_words, seed, letters)
    return "\n".join(
        " ".join(tokens[start : start + 25]).capitalize() + "."
        for start in range(0, n_words, 25)
    )


def junk(n_words: int, seed: object) -> str:
    return prose(n_words, seed).replace(" ", "### ")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "  Two\twords ",
    "a b c\x1cd\x85e \x00 f",
    "Σίσυφος İstanbul straße é 日本語 🌿🌿 ▁",
    "same line\n\nsame line\nsame line \n \n \nsame line",
    "a b c d e a b c d e f <|endoftext|> g  <|endoftext|>it's 3.14, no?!",
    "x" * 70_000,
    prose(30_000, "long"),
]
# The edge-case texts, plus a duplicate row, an id with two different texts, null ids, and the min and max bigint ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, prose(40, "twice"))] * 2,
    (51, prose(40, "first")),
    (51, prose(40, "second")),
    (None, prose(40, "no id")),
    (None, None),
    (-(2**63), prose(40, "least")),
    (2**63 - 1, prose(40, "greatest")),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text) rows, filling each extra column with its own name."""
    return (
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in extra_columns})
    )


def create_documents_and_labels(
    spark: SparkSession, examples: list[tuple[str, int]], label_column: str
) -> tuple[DataFrame, DataFrame]:
    rows = [(doc_id, *row) for doc_id, row in enumerate(examples)]
    df = create_small_dataframe(spark, rows, f"{DOCUMENTS_SCHEMA}, {label_column} int")
    return df.drop(label_column), df.drop("text")
