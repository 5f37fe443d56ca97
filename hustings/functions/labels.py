"""Readable labels for the codes and names in legislator documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers and prefixes used to identify committee jobs and build their titles.
_COMMITTEE = "Committee"
_CHAIRED = "Chaired"
_MEMBER_PREFIX = "Member of "
_CHAIR_PREFIX = "Chair of "


def house_label(house: Column) -> Column:
    """Map house code 1 to ``Commons`` and any other value, including null, to ``Lords``."""
    return F.when(house == 1, "Commons").otherwise("Lords")


def member_status(membership_end: Column) -> Column:
    """Return ``active`` if the latest membership has no end date, otherwise ``former``."""
    return F.when(membership_end.isNull(), "active").otherwise("former")


def committee_title(name: Column) -> Column:
    """Prefix committee names with ``Member of``, leaving other names unchanged."""
    return F.when(
        name.contains(_COMMITTEE), F.concat(F.lit(_MEMBER_PREFIX), name)
    ).otherwise(name)


def chair_title(title: Column, remark: Column) -> Column:
    """Replace ``Member of`` with ``Chair of`` when the job's remark is ``Chaired``."""
    as_chair = F.replace(title, F.lit(_MEMBER_PREFIX), F.lit(_CHAIR_PREFIX))
    return F.when(remark == _CHAIRED, as_chair).otherwise(title)
