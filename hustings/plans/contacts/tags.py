"""Contact tag assignments and co-occurrence analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.joins import skew_join
from hustings.operators.partitions import repartition_by_key
from hustings.plans.contacts.people import filter_undeleted_contacts
from hustings.sources.scratch import materialize_with


def join_tag_definitions(
    tag_assignments: DataFrame, tag_definitions: DataFrame
) -> DataFrame:
    """Inner join assignments to tag definitions, adding each tag's name and description."""
    return skew_join(
        tag_assignments, tag_definitions.withColumnRenamed("id", "tag_id"), "tag_id"
    )


def get_assigned_tags(
    tag_assignments: DataFrame, tag_definitions: DataFrame
) -> DataFrame:
    """Return the tag ID, name and description for each assignment of a defined tag."""
    assigned_tags = join_tag_definitions(tag_assignments, tag_definitions)
    return assigned_tags.select("tag_id", "name", "description")


def compute_tag_cooccurrence(
    tag_assignments: DataFrame, tag_definitions: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Compute the co-occurrence count and lift of each tag pair across undeleted contacts.

    A contact's tag set is bounded by the number of tag definitions. Contacts are aggregated by tag
    set first, so pairs are generated once per distinct set, without a self-join on contacts.
    """
    tag_sets = (
        join_tag_definitions(tag_assignments, tag_definitions)
        .groupBy(F.col("entity_id").alias("id"))
        .agg(F.sort_array(F.collect_set("tag_id")).alias("tags"))
    )
    tag_sets, tagged_contact_count = materialize_with(
        tag_sets.join(filter_undeleted_contacts(contacts), "id", "left_semi")
        .groupBy("tags")
        .count(),
        F.expr("coalesce(sum(count), 0)"),
    )
    exploded_tags = tag_sets.selectExpr(
        "count", "tags", "posexplode(tags) AS (place, tag_a)"
    )
    pair_candidates = exploded_tags.selectExpr(
        "count", "tag_a", "slice(tags, place + 2, size(tags)) AS later_tags"
    )
    pair_counts = (
        repartition_by_key(pair_candidates, "tag_a", "later_tags")
        .selectExpr("count", "tag_a", "explode(later_tags) AS tag_b")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("contacts_both"))
    )
    tag_counts = (
        exploded_tags.groupBy(F.col("tag_a").alias("id"))
        .agg(F.sum("count").alias("contacts"))
        .join(tag_definitions, "id")
    )
    for side in "ab":
        columns = [
            f"id AS tag_{side}",
            f"name AS name_{side}",
            f"contacts AS contacts_{side}",
        ]
        pair_counts = pair_counts.join(tag_counts.selectExpr(*columns), f"tag_{side}")
    return pair_counts.selectExpr(
        "tag_a",
        "tag_b",
        "name_a",
        "name_b",
        "contacts_a",
        "contacts_b",
        "contacts_both",
        f"double(contacts_both) * {tagged_contact_count} / (double(contacts_a) * contacts_b) AS lift",
    )
