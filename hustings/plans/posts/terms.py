"""Term frequencies and collocations for word clouds.

Unless stated otherwise, these functions do not deduplicate their input rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.phrases import Phrases, contains_phrase, phrase_words
from hustings.functions.words import is_term, words
from hustings.operators.joins import skew_join
from hustings.operators.ranking import top_per_group
from hustings.operators.rows import union_all
from hustings.settings import STOPWORDS
from hustings.sources.scratch import materialize, materialize_with

# The log-likelihood ratio above which a bigram is a collocation, the probability floor that
# avoids log(0), and the number of terms in a word cloud.
COLLOCATION_THRESHOLD = 30
_PROBABILITY_FLOOR = 1e-10
WORD_CLOUD_SIZE = 200

# Added to the denominator of a term's share so that very rare terms do not rank highest.
SHARE_SMOOTHING = 20

# Number of intermediate sketches in the two-stage merge, so no single task merges every sketch.
_NUM_PARTIAL_SKETCHES = 1000


def explode_terms(posts: DataFrame, stopwords: Sequence[str] = STOPWORDS) -> DataFrame:
    """Explode posts into one row per ``term`` occurrence, dropping the ``text`` column."""
    occurrences = posts.withColumn("term", F.explode(words("text"))).drop("text")
    return occurrences.where(is_term(F.col("term"), stopwords))


def count_terms(
    posts: DataFrame, stopwords: Sequence[str] = STOPWORDS, by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences (``n``) of each term, grouped by the ``by`` columns.

    Words never contain spaces, so space-delimited tokens are pre-aggregated and the expensive
    regex runs once per distinct token instead of over the full text.
    """
    raw_tokens = posts.select(*by, F.explode(F.split("text", " ")).alias("text"))
    occurrences = explode_terms(raw_tokens.groupBy(*by, "text").count(), stopwords)
    return occurrences.groupBy(*by, "term").agg(F.sum("count").alias("n"))


def count_terms_and_posts(
    posts: DataFrame, stopwords: Sequence[str] = STOPWORDS
) -> DataFrame:
    """Count occurrences and distinct post ids per term, after deduplicating rows."""
    # Packing the row into one column gives both branches the same projection, so they can reuse
    # a shuffle.
    content_expr = "array(text, user_name, string(unix_micros(posted_at))) AS content"
    unique_id_posts, duplicate_id_posts = _split_by_id_uniqueness(
        posts.selectExpr("tweet_id", content_expr)
    )
    post_words = words(F.col("content")[0])
    # Emit each word once for the post count, then once per occurrence for the term count.
    unique_id_counts = (
        unique_id_posts.select(post_words.alias("all"))
        .selectExpr("all", "array_distinct(all) AS different")
        .selectExpr(
            "size(different) AS firsts", "posexplode(different || all) AS (place, term)"
        )
        .selectExpr(
            "term", "bigint(place >= firsts) AS n", "int(place < firsts) AS posts"
        )
    )
    duplicate_id_counts = (
        duplicate_id_posts.distinct()
        .select("tweet_id", F.explode(post_words).alias("term"))
        .groupBy("term", "tweet_id")
        .agg(F.count("*").alias("n"), F.lit(1).alias("posts"))
    )
    return (
        union_all(unique_id_counts, duplicate_id_counts)
        .where(is_term(F.col("term"), stopwords))
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("posts").alias("post_count"))
    )


def merge_plurals(counts: DataFrame) -> DataFrame:
    """Merge the count of each term ending in a single ``s`` into its singular form, if present.

    ``plural_n`` is the portion of ``n`` contributed by the plural.
    """
    is_plural = "endswith(term, 's') AND NOT endswith(term, 'ss')"
    return (
        counts.withColumn(
            "stem", F.expr(f"if({is_plural}, left(term, length(term) - 1), term)")
        )
        .groupBy("stem")
        .agg(F.sum("n").alias("n"), F.expr("sum(if(term = stem, 0, n)) AS plural_n"))
        .selectExpr(
            "if(plural_n < n, stem, stem || 's') AS term",
            "n",
            "if(plural_n < n, plural_n, 0) AS plural_n",
        )
    )


def get_top_weighted_terms(counts: DataFrame, size: int = WORD_CLOUD_SIZE) -> DataFrame:
    """Return the ``size`` most frequent terms, with weights normalized by the maximum count."""
    top_terms = counts.select("term", "n").orderBy(F.desc("n"), "term").limit(size)
    # Collect at most ``size`` terms into one row to get the maximum without recomputing the counts.
    return (
        top_terms.selectExpr(
            "collect_list(struct(term, n)) AS terms", "max(n) AS highest"
        )
        .selectExpr("inline(terms)", "highest")
        .selectExpr("term", "n", "n / highest AS weight")
    )


def count_terms_and_collocations(
    posts: DataFrame,
    stopwords: Sequence[str] = STOPWORDS,
    threshold: float = COLLOCATION_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """Return term counts and collocations (bigrams that occur far more often than by chance).

    Both are computed in one pass over the text. Bigrams are scored by Dunning's log-likelihood
    ratio ("Accurate methods for the statistics of surprise and coincidence", 1993).
    """
    first_term = F.col("first_term")
    second_term = F.col("second_term")
    bigram_counts, total_terms = materialize_with(
        posts.select(words("text").alias("first_term"))
        .withColumn("second_term", F.expr("slice(first_term, 2, size(first_term))"))
        .selectExpr("inline(arrays_zip(first_term, second_term))")
        .where(is_term(first_term, stopwords))
        .groupBy(
            first_term,
            F.when(is_term(second_term, stopwords), second_term).alias("second_term"),
        )
        .agg(F.count("*").alias("n")),
        F.expr("coalesce(sum(n), 0)"),
    )
    term_counts = materialize(
        bigram_counts.groupBy(F.col("first_term").alias("term")).agg(
            F.sum("n").alias("n")
        )
    )
    bigrams = bigram_counts.where("second_term IS NOT NULL")
    for side in ("first", "second"):
        bigrams = skew_join(
            bigrams, term_counts.toDF(f"{side}_term", f"{side}_n"), f"{side}_term"
        )
    n, first_n, second_n = (
        F.col(name).cast("double") for name in ("n", "first_n", "second_n")
    )
    score = _likelihood_ratio(n, first_n, second_n, total_terms).alias("score")
    positively_associated = bigrams.where(n * total_terms > first_n * second_n)
    scored_bigrams = positively_associated.select(
        "first_term", "second_term", "n", score
    )
    return term_counts, scored_bigrams.where(F.col("score") > threshold)


def word_cloud(
    posts: DataFrame, stopwords: Sequence[str] = STOPWORDS, size: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the top weighted unigrams and collocations, with plurals merged into singulars.

    Occurrences within a collocation are subtracted from the counts of its two words.
    """
    term_counts, collocations = count_terms_and_collocations(posts, stopwords)
    collocations = materialize(collocations)
    deductions = collocations.selectExpr(
        "explode(array(first_term, second_term)) AS term", "-n AS n"
    )
    unigrams = (
        union_all(term_counts, deductions)
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
    )
    bigrams = collocations.selectExpr(
        "concat(first_term, ' ', second_term) AS term", "n"
    )
    return get_top_weighted_terms(union_all(merge_plurals(unigrams), bigrams), size)


def estimate_frequent_terms(
    posts: DataFrame, stopwords: Sequence[str] = STOPWORDS, min_share: float = 0.0015
) -> DataFrame:
    """Estimate which terms make up at least ``min_share`` of all occurrences, in bounded memory.

    Each task keeps a frequent-items sketch, so the vocabulary is never shuffled. The error in each
    count is less than a quarter of ``min_share`` times ``total_terms``. ``total_terms`` is exact.
    """
    top_k = int(1 / min_share) + 1
    max_tracked = int(15 / min_share)
    sketches = (
        explode_terms(posts, stopwords)
        .groupBy(F.spark_partition_id() % _NUM_PARTIAL_SKETCHES)
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    combined_sketch = F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch")
    return (
        # Combining fails on empty input, so group by a constant key instead of aggregating globally.
        sketches.groupBy(F.lit("all"))
        .agg(combined_sketch, F.sum("n").alias("total_terms"))
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_terms")
        .selectExpr("item AS term", "count AS estimated_n", "total_terms")
        .where(F.col("estimated_n") >= min_share * F.col("total_terms"))
    )


def suggest_search_terms(
    posts: DataFrame,
    phrases: Phrases,
    stopwords: Sequence[str] = STOPWORDS,
    size: int = 100,
) -> DataFrame:
    """Rank terms not already in ``phrases`` by the share of their posts that match a phrase."""
    matches = contains_phrase("text", phrases).alias("matches")
    term = F.explode(F.array_distinct(words("text"))).alias("term")
    unique_id_terms, duplicate_id_terms = (
        df.select("tweet_id", "text", matches).select("tweet_id", "matches", term)
        for df in _split_by_id_uniqueness(posts)
    )
    duplicate_id_terms = duplicate_id_terms.groupBy("tweet_id", "term").agg(
        F.bool_or("matches").alias("matches")
    )
    return (
        union_all(unique_id_terms, duplicate_id_terms)
        .where(is_term(F.col("term"), [*stopwords, *phrase_words(phrases)]))
        .groupBy("term")
        .agg(
            F.count("*").alias("all_posts"),
            F.count_if("matches").alias("matching_posts"),
        )
        .where("matching_posts > 0")
        .withColumn(
            "score", F.expr(f"matching_posts / (all_posts + {SHARE_SMOOTHING})")
        )
        .orderBy(F.desc("score"), "term")
        .limit(size)
    )


def rank_distinctive_terms(
    posts: DataFrame,
    group_col: str,
    stopwords: Sequence[str] = STOPWORDS,
    size: int = 20,
) -> DataFrame:
    """Rank each group's terms by its share of their occurrences. Intended for a few groups."""
    shares = (
        count_terms(posts, stopwords, by=[group_col])
        .withColumn("n_all", F.sum("n").over(Window.partitionBy("term")))
        .withColumn("score", F.expr(f"n / (n_all + {SHARE_SMOOTHING})"))
    )
    ranked = top_per_group(
        shares, [group_col], [F.desc("score"), "term"], size, rank="term_rank"
    )
    return ranked.select(group_col, "term_rank", "term", "n", "n_all", "score")


def _split_by_id_uniqueness(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts into rows with a unique id (nearly all) and rows with a duplicated id.

    Counting distinct ids per term would shuffle a row for every word of every post. For unique
    ids, a plain row count is enough.
    """
    duplicate_ids = posts.groupBy("tweet_id").count().where("count > 1").drop("count")
    return (
        skew_join(posts, duplicate_ids, "tweet_id", "left_anti"),
        skew_join(posts, duplicate_ids, "tweet_id", "left_semi"),
    )


def _likelihood_ratio(
    n: Column, first_n: Column, second_n: Column, total_terms: int
) -> Column:
    """Compute the log-likelihood ratio testing whether the second word depends on the first."""

    def log_likelihood(successes: Column, trials: Column, rate: Column) -> Column:
        log_success, log_failure = (
            F.log(F.greatest(p, F.lit(_PROBABILITY_FLOOR))) for p in (rate, 1 - rate)
        )
        return successes * log_success + (trials - successes) * log_failure

    def log_ratio(successes: Column, trials: Column) -> Column:
        observed_rate = F.try_divide(successes, trials)
        pooled_rate = F.try_divide(second_n, F.lit(total_terms))
        return log_likelihood(successes, trials, observed_rate) - log_likelihood(
            successes, trials, pooled_rate
        )

    return 2 * (log_ratio(n, first_n) + log_ratio(second_n - n, total_terms - first_n))
