"""Schemas for the input tables and the JSON documents in the crawl log."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BIGINT = LongType()
_INT = IntegerType()
_STRING = StringType()
_DATE, _TIMESTAMP = DateType(), TimestampType()


def build_struct(**fields: DataType) -> StructType:
    """Return a struct type with the given nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CONTACTS = build_struct(
    id=_BIGINT,
    contact_type=_STRING,
    contact_sub_type=_STRING,
    display_name=_STRING,
    first_name=_STRING,
    last_name=_STRING,
    suffix_id=_INT,
    is_deleted=_INT,
)
ADDRESSES = build_struct(
    id=_BIGINT, contact_id=_BIGINT, postal_code=_STRING, entered_at=_TIMESTAMP
)
LINKS = build_struct(
    id=_BIGINT,
    contact_id_a=_BIGINT,
    contact_id_b=_BIGINT,
    relationship_type_id=_INT,
    start_date=_DATE,
    end_date=_DATE,
    is_active=_INT,
    description=_STRING,
    is_permission_a_b=_INT,
    is_permission_b_a=_INT,
    case_id=_BIGINT,
)
AREA_CODES = build_struct(entity_id=_BIGINT, ons_code_7=_STRING)
POSTCODE_DIRECTORY = build_struct(pcd=_STRING, pcon=_STRING)
SOCIAL_HANDLES = build_struct(entity_id=_BIGINT, twitter_handle_9=_STRING, note=_STRING)
TAG_DEFINITIONS = build_struct(id=_BIGINT, name=_STRING, description=_STRING)
TAG_ASSIGNMENTS = build_struct(tag_id=_BIGINT, entity_id=_BIGINT)
ROSTER = build_struct(
    id=_BIGINT,
    entity_id=_BIGINT,
    parliament_api_number_68=_STRING,
    active_or_former_member__64=_STRING,
)
RESPONSES = build_struct(
    response_id=_BIGINT,
    endpoint=_STRING,
    request_key=_STRING,
    fetched_at=_TIMESTAMP,
    status=_INT,
    body=_STRING,
)
POSTS = build_struct(
    tweet_id=_BIGINT, posted_at=_TIMESTAMP, text=_STRING, user_name=_STRING
)
DISK_REPORTS = build_struct(host=_STRING, reported_at=_TIMESTAMP, report=_STRING)

# Schemas for the ``value`` field in each JSON endpoint's response body.
PARTY = build_struct(id=_BIGINT, name=_STRING, abbreviation=_STRING)
MEMBER_DOCUMENT = build_struct(
    id=_BIGINT,
    nameDisplayAs=_STRING,
    latestParty=PARTY,
    latestHouseMembership=build_struct(
        membershipFrom=_STRING,
        house=_INT,
        membershipStartDate=_STRING,
        membershipEndDate=_STRING,
    ),
)
CONTACT_DOCUMENT = ArrayType(
    build_struct(type=_STRING, line1=_STRING, postcode=_STRING, email=_STRING)
)
# Office ids are only used in comparisons, so they are kept as strings, not parsed as numbers.
_JOB_LIST = ArrayType(
    build_struct(
        id=_STRING,
        name=_STRING,
        startDate=_STRING,
        endDate=_STRING,
        additionalInfo=_STRING,
    )
)
BIOGRAPHY_DOCUMENT = build_struct(
    governmentPosts=_JOB_LIST, oppositionPosts=_JOB_LIST, committeeMemberships=_JOB_LIST
)
