"""Attribute posts to the contacts that own the author's handle, and to groups of contacts.

A single handle can have many posts and many owners, so posts are never joined directly to owners.
Instead, posts are pre-aggregated into buckets and joined to each handle's distinct groups, and
owners are joined only to per-handle summaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.dates import MAX_DAY_NUMBER, utc_day, utc_day_number
from hustings.functions.phrases import Phrases, contains_phrase
from hustings.functions.text import remove_spaces
from hustings.operators.counting import count_ids_by_bucket, sum_bucket_counts
from hustings.operators.intervals import find_covered_intervals
from hustings.operators.joins import skew_join
from hustings.operators.rows import union_all
from hustings.plans.contacts.tags import join_tag_definitions
from hustings.plans.geography.links import get_residence_intervals
from hustings.plans.posts.authors import (
    get_handle_owners,
    filter_posts_by_handles,
    with_handle,
)
from hustings.plans.posts.search import matching
from hustings.sources.scratch import materialize


def aggregate_by_contact_type(
    posts: DataFrame, social_handles: DataFrame, contacts: DataFrame, phrases: Phrases
) -> DataFrame:
    """Count matching posts and posting contacts by month, contact type and subtype."""
    type_cols = ["contact_type", "contact_sub_type"]
    contact_types = contacts.select(
        F.col("id").alias("entity_id"),
        "contact_type",
        remove_spaces("contact_sub_type").alias("contact_sub_type"),
    ).fillna("")
    month = F.trunc(utc_day("posted_at"), "month").alias("month_start")
    matched_posts = materialize(
        with_handle(matching(posts, phrases)).select("handle", "tweet_id", month)
    )
    owners = skew_join(get_handle_owners(social_handles), contact_types, "entity_id")
    return _combine_counts(
        ["month_start", *type_cols],
        *_count_posts_and_contacts(matched_posts, owners, type_cols, ["month_start"]),
    )


def aggregate_by_tag(
    posts: DataFrame,
    social_handles: DataFrame,
    tag_assignments: DataFrame,
    tag_definitions: DataFrame,
    phrases: Phrases,
) -> DataFrame:
    """Compute the share of contacts with a matching post for each defined tag."""
    tagged = join_tag_definitions(tag_assignments, tag_definitions).select(
        "tag_id", "entity_id"
    )
    tagged = materialize(tagged.distinct())
    matched_posts = materialize(
        with_handle(matching(posts, phrases)).select("handle", "tweet_id")
    )
    owners = skew_join(tagged, get_handle_owners(social_handles), "entity_id")
    post_counts, contact_counts = _count_posts_and_contacts(
        matched_posts, owners, ["tag_id"]
    )
    tag_sizes = tagged.groupBy("tag_id").agg(F.count("*").alias("tagged_contacts"))
    return (
        tag_definitions.selectExpr("id AS tag_id", "name")
        .join(
            _combine_counts(["tag_id"], tag_sizes, contact_counts, post_counts),
            "tag_id",
            "left",
        )
        .fillna(0)
        .withColumn(
            "posting_share", F.try_divide("posting_contacts", "tagged_contacts")
        )
    )


def aggregate_by_party(
    posts: DataFrame,
    social_handles: DataFrame,
    memberships: DataFrame,
    phrases: Phrases,
) -> DataFrame:
    """Count total and matching MPs and posts for each party.

    ``memberships`` has one row per ``entity_id`` and ``party_id``, with a ``party_name``.
    """
    memberships = materialize(memberships)
    owners = materialize(
        skew_join(get_handle_owners(social_handles), memberships, "entity_id")
    )
    is_match = contains_phrase("text", phrases).alias("matches")
    mp_posts = materialize(
        filter_posts_by_handles(posts, owners).select("handle", "tweet_id", is_match)
    )
    all_posts, _ = _count_posts_and_contacts(mp_posts, owners, ["party_id"])
    matching_posts, matching_mps = _count_posts_and_contacts(
        mp_posts.where("matches"), owners, ["party_id"]
    )
    counts = _combine_counts(
        ["party_id"],
        matching_mps.toDF("party_id", "matching_mps"),
        all_posts.toDF("party_id", "all_posts"),
        matching_posts,
    )
    parties = memberships.groupBy("party_id").agg(
        F.min("party_name").alias("party_name"), F.count("*").alias("mps")
    )
    return parties.join(counts, "party_id", "left").fillna(0)


def join_posts_to_parties(
    posts: DataFrame, social_handles: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return one row per distinct post and ``party_id`` among the owners of its handle."""
    owners = skew_join(get_handle_owners(social_handles), memberships, "entity_id")
    handle_parties = owners.select("handle", "party_id").distinct()
    return (
        skew_join(with_handle(posts), handle_parties, "handle")
        .drop("handle")
        .distinct()
    )


def aggregate_by_constituency(
    posts: DataFrame, social_handles: DataFrame, links: DataFrame, phrases: Phrases
) -> DataFrame:
    """Count matching posts and their contacts by year and home constituency on the post date."""
    residences = get_residence_intervals(links).withColumnsRenamed(
        {"contact_id_a": "entity_id", "contact_id_b": "constituency_id"}
    )
    residences = find_covered_intervals(residences, ["entity_id", "constituency_id"])
    residences = materialize(
        skew_join(residences, get_handle_owners(social_handles), "entity_id")
    )
    matched_posts = materialize(
        with_handle(matching(posts, phrases)).select(
            "handle",
            "tweet_id",
            utc_day_number("posted_at").alias("day"),
            F.year(utc_day("posted_at")).alias("post_year"),
        )
    )
    group_cols = ["constituency_id", "post_year"]
    bucket_cols = ["handle", "day", "post_year"]
    bucket_counts = count_ids_by_bucket(
        matched_posts, "tweet_id", bucket_cols, matching_posts=F.lit(True)
    )
    handle_residences = find_covered_intervals(
        residences, ["handle", "constituency_id"]
    )
    resident_buckets = skew_join(bucket_counts, handle_residences, "handle").where(
        "start <= day AND day < end"
    )
    post_counts = sum_bucket_counts(resident_buckets, group_cols, "matching_posts")
    posting_days = matched_posts.groupBy("handle", "post_year").agg(
        F.collect_set("day").alias("days")
    )
    contact_counts = (
        skew_join(residences, posting_days, "handle")
        .where("exists(days, day -> start <= day AND day < end)")
        .groupBy(*group_cols)
        .agg(F.count_distinct("entity_id").alias("posting_contacts"))
    )
    return _combine_counts(group_cols, post_counts, contact_counts)


def aggregate_by_job(
    posts: DataFrame, social_handles: DataFrame, jobs: DataFrame, phrases: Phrases
) -> DataFrame:
    """Count the total and matching posts each contact made while holding each job title."""
    job_keys = ["entity_id", "job_title_11"]
    job_intervals = jobs.where("job_title_11 IS NOT NULL").selectExpr(
        *job_keys,
        "unix_date(start_date_12) AS start",
        f"coalesce(unix_date(end_date_13), {MAX_DAY_NUMBER}) AS end",
    )
    tenures = materialize(
        skew_join(
            find_covered_intervals(job_intervals, job_keys),
            get_handle_owners(social_handles),
            "entity_id",
        )
    )
    contact_posts = filter_posts_by_handles(posts, tenures).withColumn(
        "day", utc_day_number("posted_at")
    )
    count_conditions = {
        "all_posts": F.lit(True),
        "matching_posts": contains_phrase("text", phrases),
    }
    bucket_counts = count_ids_by_bucket(
        contact_posts, "tweet_id", ["handle", "day"], **count_conditions
    )
    in_office_buckets = skew_join(bucket_counts, tenures, "handle").where(
        "start <= day AND day < end"
    )
    return sum_bucket_counts(in_office_buckets, job_keys, *count_conditions)


def _count_posts_and_contacts(
    posts: DataFrame,
    owners: DataFrame,
    group: Sequence[str],
    period: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Count distinct posts and distinct posting contacts by ``period`` and ``group``."""
    bucket_counts = count_ids_by_bucket(
        posts, "tweet_id", ["handle", *period], matching_posts=F.lit(True)
    )
    group_buckets = skew_join(
        bucket_counts, owners.select("handle", *group).distinct(), "handle"
    )
    post_counts = sum_bucket_counts(group_buckets, [*period, *group], "matching_posts")
    contact_counts = (
        skew_join(owners, posts.select("handle", *period).distinct(), "handle")
        .groupBy(*period, *group)
        .agg(F.count_distinct("entity_id").alias("posting_contacts"))
    )
    return post_counts, contact_counts


def _combine_counts(key: Sequence[str], *counts: DataFrame) -> DataFrame:
    """Combine count DataFrames into one row per key, filling missing counts with 0."""
    unioned = union_all(*counts)
    count_cols = [name for name in unioned.columns if name not in key]
    return (
        unioned.groupBy(*key)
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .fillna(0, count_cols)
    )
