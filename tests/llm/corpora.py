"""Small test corpora. All text is synthetic."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block count digest file first hash ids key label lines n_words owner place predicted row "
    "score size spans text_sha256 variant words"
).split()


def generate_words(seed: int, count: int, vocabulary: int = 5_000) -> list[str]:
    """Return ``count`` random words."""
    rng = Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def text_of(*parts: list[str]) -> str:
    """Join lists of words into a space-separated string."""
    return " ".join(word for part in parts for word in part)


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions."""
    rng, words = Random(seed), list(words)
    for _ in range(num_edits):
        position = rng.randrange(max(len(words), 1))
        replacement = [f"e{rng.randrange(3)}"] * rng.randrange(2)
        words[position : position + rng.randrange(2)] = replacement
    return words


def split_words(text: str | None, fold: bool = False) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters if ``fold`` is set."""
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if fold else data).split()]


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return nulls, empty and very long texts, duplicate rows, duplicate ids and extreme ids."""
    passage = generate_words(1, 40)
    long_passage = generate_words(2, 30_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "ONE"),
        (6, "Éa b c \x00 \x1c 😀 漢字 é"),
        (7, text_of(passage)),
        (7, text_of(passage)),
        (7, text_of(generate_words(3, 200))),
        (8, "\n".join(passage).upper()),
        (9, text_of(long_passage)),
        (10, text_of(long_passage[:29_000], passage)),
        (11, "x" * 300_000),
        (12, "again " * 5_000),
        (13, "again " * 20),
        (None, text_of(passage)),
        (None, text_of(generate_words(4, 30))),
        (None, None),
        (-(2**63), text_of(generate_words(3, 100))),
        (2**63 - 1, text_of(generate_words(3, 100))),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build documents from (id, text) rows, adding columns that collide with internal names."""
    documents = make_df(spark, "doc_id long, text string", rows).repartition(partitions)
    return documents.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )
