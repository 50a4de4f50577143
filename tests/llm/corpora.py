"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

type Row = tuple[int | None, str | None]

# Column names that operators use internally, plus one that needs quoting.
CLASHING_NAMES = "doc row digest score node root start length position part group count matches others a.b".split()


def prose(seed: int, n_words: int, n_distinct: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def edge_case_rows(long_text_words: int = 250_000) -> list[Row]:
    """Return rows covering null, blank, non-ASCII and very long texts, a duplicate row, and duplicate and null ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, "One"),
        (905, "Ünï Côde 漢字 🙂 é \x00 end\n"),
        (906, prose(906, long_text_words)),
        (907, prose(907, 70)),
        (907, prose(907, 70)),
        (908, prose(908, 60)),
        (908, prose(909, 65)),
        (None, prose(910, 55)),
    ]


def documents(spark: SparkSession, rows: list[Row]) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame with extra columns to expose name collisions."""
    docs = create_df(spark, "doc_id bigint, text string", rows).repartition(2)
    return docs.select(*(F.lit("extra").alias(name) for name in CLASHING_NAMES), "*")
