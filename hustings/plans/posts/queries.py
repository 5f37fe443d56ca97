"""Post monitoring jobs and reports that run on a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hustings.functions.phrases import Phrases
from hustings.plans.contacts.jobs import publish_handles
from hustings.plans.members.careers import get_member_jobs
from hustings.plans.members.directory import get_party_memberships
from hustings.plans.members.roster import get_sitting_members
from hustings.plans.posts import (
    accounts,
    archive,
    attribution,
    jobs,
    parties,
    relevance,
    terms,
    topics,
    trends,
)
from hustings.plans.posts.index import PostIndex
from hustings.settings import RECENT_SINCE, SAVED_SEARCHES, SEARCH_PHRASES, SEARCH_SINCE
from hustings.sources.scratch import new_scratch_path
from hustings.sources.tables import Tables
from hustings.sources.warehouse import Warehouse


def keyword_posts(
    spark: SparkSession,
    data_dir: str,
    phrases: Phrases = SEARCH_PHRASES,
    since: date | None = SEARCH_SINCE,
) -> DataFrame:
    """Store each tracked author's latest posts that contain a search phrase."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    publish_handles(warehouse, tables.social_handles)
    return jobs.collect_matches(warehouse, tables.posts, phrases, since)


def keyword_word_cloud(
    spark: SparkSession,
    data_dir: str,
    phrases: Phrases = SEARCH_PHRASES,
    since: date | None = SEARCH_SINCE,
) -> DataFrame:
    """Store the tracked authors' matching posts and compute their word cloud weights."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return jobs.monitor_posts(
        warehouse, tables.posts, tables.social_handles, phrases, since
    )


def post_search_service(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = SAVED_SEARCHES
) -> DataFrame:
    """Build an inverted index of all posts and run the searches against it."""
    index = PostIndex(spark, new_scratch_path(spark, "index"))
    index.add(Tables(spark, data_dir).posts)
    return index.answer(searches)


def stored_posts_latest(
    spark: SparkSession, data_dir: str, limit: int = 10_000
) -> DataFrame:
    """Write all posts to the warehouse and read back the latest ones."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace("posts", Tables(spark, data_dir).posts)
    return jobs.read_latest_posts(warehouse, "posts", limit)


def post_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all posts to CSV and read them back."""
    path = new_scratch_path(spark, "posts")
    archive.save_csv(Tables(spark, data_dir).posts, path)
    return archive.load_csv(spark, path)


def post_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate and conflicting rows in the posts table."""
    return archive.profile_duplicates(Tables(spark, data_dir).posts)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each term's occurrences and the posts that contain it."""
    return terms.count_terms_and_posts(Tables(spark, data_dir).posts)


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights for the most frequent terms across all posts."""
    return terms.get_top_weighted_terms(
        terms.count_terms(Tables(spark, data_dir).posts.distinct())
    )


def fold_plurals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count terms, merging plurals into their singular forms."""
    return terms.merge_plurals(
        terms.count_terms(Tables(spark, data_dir).posts.distinct())
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations across all posts."""
    _, bigrams = terms.count_terms_and_collocations(
        Tables(spark, data_dir).posts.distinct()
    )
    return bigrams


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms across all posts in a single pass."""
    return terms.estimate_frequent_terms(Tables(spark, data_dir).posts)


def search_term_suggestions(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Suggest additional search terms that are most characteristic of the matching posts."""
    return terms.suggest_search_terms(Tables(spark, data_dir).posts, phrases)


def party_distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the terms that each party's sitting MPs use more than other parties' MPs."""
    tables = Tables(spark, data_dir)
    posts = attribution.join_posts_to_parties(
        tables.posts, tables.social_handles, _get_memberships(tables)
    )
    return terms.rank_distinctive_terms(posts, "party_id")


def keyword_posts_by_party(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Compare parties by how often their sitting MPs post about the search phrases."""
    tables = Tables(spark, data_dir)
    return attribution.aggregate_by_party(
        tables.posts, tables.social_handles, _get_memberships(tables), phrases
    )


def keyword_posts_by_contact_type(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Count matching posts and posting contacts by month and contact type."""
    tables = Tables(spark, data_dir)
    return attribution.aggregate_by_contact_type(
        tables.posts, tables.social_handles, tables.contacts, phrases
    )


def keyword_reach_by_tag(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Count the contacts with a matching post for each tag."""
    tables = Tables(spark, data_dir)
    return attribution.aggregate_by_tag(
        tables.posts,
        tables.social_handles,
        tables.tag_assignments,
        tables.tag_definitions,
        phrases,
    )


def keyword_posts_by_constituency(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Count matching posts by the constituency their author lived in at the time."""
    tables = Tables(spark, data_dir)
    return attribution.aggregate_by_constituency(
        tables.posts, tables.social_handles, tables.links, phrases
    )


def keyword_posts_in_office(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Count the total and matching posts that sitting MPs made during each of their jobs."""
    tables = Tables(spark, data_dir)
    member_jobs = get_member_jobs(
        get_sitting_members(tables.roster, tables.contacts), tables.responses
    )
    return attribution.aggregate_by_job(
        tables.posts, tables.social_handles, member_jobs, phrases
    )


def phrase_weekly_trend(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Count weekly posts for each search phrase and flag spikes."""
    return trends.count_weekly_posts(Tables(spark, data_dir).posts, phrases)


def approx_phrase_authors(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Estimate how many distinct authors have used each search phrase, by month."""
    return trends.estimate_monthly_authors(Tables(spark, data_dir).posts, phrases)


def tracked_handle_activity(
    spark: SparkSession, data_dir: str, quiet_before: date = RECENT_SINCE
) -> DataFrame:
    """Report whether each tracked handle is active, is inactive or has never posted."""
    tables = Tables(spark, data_dir)
    return accounts.summarize_handle_activity(
        tables.social_handles, tables.posts, quiet_before
    )


def untracked_author_leads(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """List the untracked authors who post most about the search phrases."""
    tables = Tables(spark, data_dir)
    return accounts.rank_untracked_authors(tables.posts, tables.social_handles, phrases)


def mention_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by their influence in the mention graph."""
    tables = Tables(spark, data_dir)
    return accounts.score_influence(tables.posts, tables.social_handles)


def post_relevance_model(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Score each post's relevance to surface on-topic posts that contain no search phrase."""
    scores, _ = relevance.score_relevance(Tables(spark, data_dir).posts, phrases)
    return scores


def mp_party_classifier(
    spark: SparkSession, data_dir: str, hold_out_every: int = 4
) -> DataFrame:
    """Predict each sitting MP's party from their posts, holding out some MPs as a test set."""
    tables = Tables(spark, data_dir)
    members = get_sitting_members(tables.roster, tables.contacts)
    mps = parties.label_mps(members, tables.responses, hold_out_every)
    predictions, _ = parties.classify_parties(tables.posts, tables.social_handles, mps)
    return predictions


def keyword_post_topics(
    spark: SparkSession, data_dir: str, phrases: Phrases = SEARCH_PHRASES
) -> DataFrame:
    """Group the matching posts into topics, each with its top terms and share of posts."""
    return topics.discover_topics(Tables(spark, data_dir).posts, phrases)


def _get_memberships(tables: Tables) -> DataFrame:
    return get_party_memberships(
        get_sitting_members(tables.roster, tables.contacts), tables.responses
    )
