"""Graph analysis of contacts connected by employer, household and other personal links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.graphs import find_nearest_origins
from hustings.operators.joins import skew_join
from hustings.plans.contacts.people import filter_undeleted_contacts, filter_mp_contacts
from hustings.settings import CONSTITUENCY_LINK_TYPE


def find_nearest_mps(
    contacts: DataFrame,
    links: DataFrame,
    ignored_link_type: int = CONSTITUENCY_LINK_TYPE,
) -> DataFrame:
    """Find each contact's nearest MP over active links between undeleted contacts."""
    edges = (
        links.where("is_active = 1")
        .where(F.col("relationship_type_id") != ignored_link_type)
        .selectExpr("contact_id_a AS source", "contact_id_b AS target")
    )
    for endpoint in edges.columns:
        undeleted_ids = filter_undeleted_contacts(contacts).selectExpr(
            f"id AS {endpoint}"
        )
        edges = skew_join(edges, undeleted_ids, endpoint, "left_semi")
    return find_nearest_origins(
        edges, filter_mp_contacts(contacts).selectExpr("id AS node")
    ).selectExpr("node AS contact_id", "hops", "origin AS nearest_mp_id")
