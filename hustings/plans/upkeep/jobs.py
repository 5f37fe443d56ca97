"""Jobs that refresh every derived table, from the postcode lookup to the post search."""

import logging
from collections.abc import Callable
from datetime import date
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hustings.functions.phrases import Phrases
from hustings.operators.joins import semi_join, anti_join
from hustings.operators.rows import union_all
from hustings.plans.contacts.extracts import clean_handles, build_contact_handles
from hustings.plans.contacts.people import filter_mp_contacts
from hustings.plans.contacts.tags import get_assigned_tags
from hustings.plans.geography.links import build_link_upserts
from hustings.plans.geography.postcodes import build_lookup, build_desired_links
from hustings.plans.handles.profiles import extract_mp_handles
from hustings.plans.handles.upsert import upsert_handles
from hustings.plans.members.careers import build_job_table
from hustings.plans.members.directory import contact_entries, flatten_members
from hustings.plans.members.roster import get_sitting_members
from hustings.plans.posts.search import (
    get_latest_posts_per_author,
    find_tracked_matches,
)
from hustings.plans.upkeep.edits import (
    AS_ENTERED_COLUMN,
    get_local_changes,
    replayed_handles,
    replayed_links,
)
from hustings.settings import POSTS_PER_AUTHOR
from hustings.sources.scratch import materialize, scratch_scope
from hustings.sources.tables import Tables
from hustings.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Suffix of the companion table that stores the pipeline's own changes to a table.
_LOCAL_CHANGES = "_own_changes"


class TableChange(NamedTuple):
    """Row counts for one table refresh. An updated row counts as both added and removed."""

    job_name: str
    rows_before: int
    rows_after: int
    rows_added: int
    rows_removed: int


def refresh_all(
    tables: Tables,
    warehouse: Warehouse,
    run_date: date,
    phrases: Phrases,
    since: date | None,
) -> list[TableChange]:
    """Run the ten refresh jobs in order, each overwriting the warehouse table of the same name.

    Downstream jobs read the output of upstream ones, and every run re-reads the input. The baseline
    for the link and handle tables is the input with previous runs' changes replayed, so rows that
    staff have since inserted or deleted count as neither added nor removed. A failed job raises,
    leaving its table unchanged and skipping the remaining jobs. Reruns are idempotent: tables that
    were already refreshed do not change.
    """
    replay_fns = {
        "constituency_history": partial(replayed_links, tables.links),
        "refresh_handles": partial(replayed_handles, tables.whole("social_handles")),
    }

    def read_table(name: str) -> DataFrame | None:
        return warehouse.read(name) if warehouse.has_table(name) else None

    @cache
    def get_baseline(name: str) -> DataFrame | None:
        return (
            replay_fns[name](read_table(name + _LOCAL_CHANGES))
            if name in replay_fns
            else read_table(name)
        )

    def write_table(name: str, df: DataFrame) -> int:
        observation = Observation()
        observed_df = df.drop(AS_ENTERED_COLUMN).observe(
            observation, F.count("*").alias("rows")
        )
        if name in replay_fns:
            warehouse.replace_together(
                {name: observed_df, name + _LOCAL_CHANGES: get_local_changes(df)}
            )
        else:
            warehouse.replace(name, observed_df)
        return observation.get["rows"]

    @cache
    def get_link_upserts() -> DataFrame:
        desired_links = build_desired_links(
            tables.addresses, read_table("postcode_lookup")
        )
        return materialize(
            build_link_upserts(
                desired_links, get_baseline("constituency_history"), F.lit(run_date)
            )
        )

    def build_constituency_history() -> DataFrame:
        links = get_baseline("constituency_history")
        upserts = get_link_upserts()
        return union_all(anti_join(links, upserts, "id"), upserts)

    def build_job_history() -> DataFrame:
        members = materialize(get_sitting_members(tables.roster, tables.contacts))
        return build_job_table(members, tables.responses)

    def build_handles() -> DataFrame:
        mps = materialize(filter_mp_contacts(tables.contacts))
        mp_handles = materialize(extract_mp_handles(mps, tables.responses))
        return materialize(
            upsert_handles(get_baseline("refresh_handles"), mp_handles).drop("outcome")
        )

    def build_keyword_posts() -> DataFrame:
        matches = find_tracked_matches(
            tables.posts, read_table("refresh_handles"), phrases, since
        )
        return get_latest_posts_per_author(matches, POSTS_PER_AUTHOR)

    def refresh_table(name: str, job: Callable[[], DataFrame]) -> TableChange:
        baseline = get_baseline(name)
        rows_after = write_table(name, job())
        if name == "constituency_history":
            # Diff only the upserted links, since all others are identical in both versions.
            upserts = get_link_upserts()
            return _change(
                name, semi_join(baseline, upserts, "id"), upserts, rows_after
            )
        return _change(name, baseline, read_table(name), rows_after)

    jobs: dict[str, Callable[[], DataFrame]] = {
        "postcode_lookup": lambda: build_lookup(
            tables.postcode_directory, tables.area_codes
        ),
        "constituency_history": build_constituency_history,
        "member_directory": lambda: flatten_members(tables.responses),
        "member_contacts": lambda: contact_entries(
            tables.responses, read_table("member_directory")
        ),
        "job_history": build_job_history,
        "refresh_handles": build_handles,
        "handle_extract": lambda: clean_handles(read_table("refresh_handles")),
        "contact_handle_extract": lambda: build_contact_handles(
            tables.contacts, read_table("refresh_handles"), tables.tag_assignments
        ),
        "tag_extract": lambda: get_assigned_tags(
            tables.tag_assignments, tables.tag_definitions
        ),
        "keyword_posts": build_keyword_posts,
    }
    changes = []
    for name, job in jobs.items():
        try:
            with scratch_scope(tables.spark):
                changes.append(refresh_table(name, job))
        except Exception:
            log.exception("%s failed, so the jobs after it were not run", name)
            raise
        log.info("%s: %d rows before, %d after, %d added, %d removed", *changes[-1])
    return changes


def _change(
    name: str, before: DataFrame | None, after: DataFrame, rows_after: int
) -> TableChange:
    """Diff two versions of a table as multisets of rows. Unchanged rows may be omitted from both."""
    if before is None:
        return TableChange(name, 0, rows_after, rows_after, 0)
    before = before.drop(AS_ENTERED_COLUMN)
    after = after.drop(AS_ENTERED_COLUMN)
    signed_rows = union_all(
        before.withColumn("_sign", F.lit(-1)), after.withColumn("_sign", F.lit(1))
    )
    deltas = signed_rows.groupBy(*signed_rows.drop("_sign").columns).agg(
        F.sum("_sign").alias("_gain")
    )
    added, removed = deltas.selectExpr(
        "coalesce(sum(greatest(_gain, 0)), 0)", "coalesce(sum(greatest(-_gain, 0)), 0)"
    ).first()
    return TableChange(name, rows_after - added + removed, rows_after, added, removed)
