"""Fuzzy matching of words at edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import semi_join


def find_one_edit_matches(typed_words: DataFrame, known_words: DataFrame) -> DataFrame:
    """Match each typed word to the known words one insertion, deletion or substitution away.

    Each input has a single deduplicated column, ``typed`` and ``known`` respectively. Known words
    are indexed by their single-character deletions, and typed words probe the index with their own.
    The join key is the remaining string and the deletion position, so there are no false positives.
    """
    lengths = known_words.selectExpr(
        "explode(sequence(length(known) - 1, length(known) + 1)) AS length"
    )
    candidates = semi_join(
        typed_words.withColumn("length", F.length("typed")), lengths, "length"
    )

    # Position 0 represents the whole word with no deletion.
    deletion_index = known_words.selectExpr(
        "known", "explode(sequence(0, length(known))) AS position"
    ).selectExpr("known", "position", f"{_delete_character_sql('known')} AS rest")
    substitution_key = f"position, {_delete_character_sql('typed')}"
    insertion_key = f"0, {_delete_character_sql('typed')}"
    deletion_key = "position, typed"
    probes = candidates.selectExpr(
        "typed", "explode(sequence(1, length + 1)) AS position"
    ).selectExpr(
        "typed",
        f"stack(3, {substitution_key}, {insertion_key}, {deletion_key}) AS (position, rest)",
    )

    # Force a sort-merge join, since Spark's size estimate ignores the rows added by explode.
    matches = probes.join(deletion_index.hint("merge"), ["position", "rest"])
    return matches.where("typed != known").select("typed", "known").distinct()


def _delete_character_sql(column: str) -> str:
    return f"concat(left({column}, position - 1), substring({column}, position + 1))"
