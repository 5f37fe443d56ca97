"""Match post authors to contacts. A ``handle`` is lowercased and has no spaces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import remove_spaces
from hustings.operators.joins import bloom_semi_join


def get_handle_owners(social_handles: DataFrame) -> DataFrame:
    """Return the distinct pairs of tracked ``handle`` and owning contact (``entity_id``)."""
    handle = F.lower(remove_spaces("twitter_handle_9")).alias("handle")
    return social_handles.select(handle, "entity_id").where("handle != ''").distinct()


def with_handle(posts: DataFrame) -> DataFrame:
    """Add the ``handle`` of each post's author."""
    return posts.withColumn("handle", F.lower("user_name"))


def filter_posts_by_handles(posts: DataFrame, handles: DataFrame) -> DataFrame:
    """Add a ``handle`` column and keep only the posts whose handle appears in ``handles``."""
    return bloom_semi_join(with_handle(posts), handles, "handle")
