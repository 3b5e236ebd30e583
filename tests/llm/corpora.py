"""Small synthetic corpora, including edge cases that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripclock.frames import create_local_df

SYLLABLES = ["an", "ber", "co", "dé", "el", "fu", "Ga", "hi", "ño", "ri", "st", "ü"]

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", " ", "𝄞 \x00 É"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key_id",
    "key_hash",
    "name",
    "count",
    "start",
    "end",
    "position",
    "words",
    "a.b",
    "row",
]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate a text of ``n_words`` random synthetic words."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_overlapping_texts(
    seed: int, n_docs: int, max_chunk_words: int
) -> list[str]:
    """Generate texts that mix random words with arbitrary substrings of a few shared passages."""
    rng = random.Random(seed)
    passages = [prose(rng, max_chunk_words) for _ in range(4)]

    def make_chunk() -> str:
        passage = rng.choice(passages)
        start, end = sorted(rng.sample(range(len(passage) + 1), 2))
        return (
            passage[start:end]
            if rng.random() < 0.5
            else prose(rng, rng.randint(1, max_chunk_words))
        )

    return [
        rng.choice([" ", "\n", "\t "]).join(
            make_chunk() for _ in range(rng.randint(1, 5))
        )
        for _ in range(n_docs)
    ]


def make_docs_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame from (id, text) rows."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def make_docs_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its id."""
    return make_docs_df(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns, all set to ``'mine'``, whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]}
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect rows sorted by ``doc_id``, nulls last."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )
