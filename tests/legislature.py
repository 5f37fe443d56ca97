"""A synthetic legislature dataset small enough to compute expected results by hand.

Contacts 1 and 2 are active members 11 and 12, and contact 2 has two roster rows. Contact 3 is
active but has no member id, and contact 4, member 14, is incorrectly marked as former.
"""

import json

from tests.odd_tables import MP, make_profile_page
from tests.support import parse_utc

RED = {"id": 1, "name": "Red", "abbreviation": "R"}
BLUE = {"id": 2}
RECENT_TIMESTAMP = parse_utc("2024-01-01")


def make_response(
    endpoint: str, key, payload, status: int | None = 200, time=RECENT_TIMESTAMP
) -> tuple:
    """Build a response. A string payload is the raw body; others go in its JSON ``value`` field."""
    body = payload if isinstance(payload, str) else json.dumps({"value": payload})
    return endpoint, str(key), time, status, body


def member(
    member_id: int, party: dict | None, end: str | None = None, house: int | None = 1
) -> tuple:
    """Build a response containing a member document."""
    membership = {"house": house, "membershipEndDate": end}
    document = {
        "id": member_id,
        "latestParty": party,
        "latestHouseMembership": membership,
    }
    return make_response("member", member_id, document)


def job(
    name: str | None, start: str | None, end: str | None = None, remark=None
) -> dict:
    """Build a biography entry."""
    return {"name": name, "startDate": start, "endDate": end, "additionalInfo": remark}


def make_response_log(*responses: tuple) -> list[tuple]:
    """Assign sequential ids to responses in fetch order."""
    return [(response_id, *response) for response_id, response in enumerate(responses)]


_MINISTER = job("Minister", "2020-01-01T09:00:00", "2024-02-01T00:00:00")
_OFFICE = {"type": "Office", "email": "b@mail.example"}
TABLES = {
    "contacts": [
        (n, "Individual", MP, f"MP {n}", "Mp", str(n), 9, 0) for n in (1, 2, 3, 4)
    ],
    "roster": [
        (1, 1, "011.0", "active "),
        (2, 2, "12", "Active"),
        (3, 2, " 12", "Active"),
        (4, 3, None, "Active"),
        (5, 4, "14", "Former"),
    ],
    "responses": make_response_log(
        member(11, BLUE),
        member(11, RED),
        make_response("member", 11, "", status=503),
        member(12, BLUE, end=""),
        member(14, RED),
        member(15, None, house=None),
        make_response(
            "contact",
            11,
            [_OFFICE, None, _OFFICE, {"email": ""}, {"email": "C@mail.example"}],
        ),
        make_response("contact", 12, [_OFFICE]),
        make_response("contact", 14, [_OFFICE]),
        make_response("contact", 14, '{"value": ['),
        make_response("contact", 15, [], time=parse_utc("2023-10-31 23:59")),
        make_response(
            "biography",
            11,
            {
                "governmentPosts": [_MINISTER, None],
                "oppositionPosts": None,
                "committeeMemberships": [
                    _MINISTER,
                    job("Roads Committee", "2024-02-01", remark="Chaired"),
                    job("Roads Committee", "2024-02-01", remark="chaired"),
                    job(None, "2023-02-30"),
                ],
            },
        ),
        make_response("biography", 12, "", status=404),
        make_response("biography", 14, {"governmentPosts": [_MINISTER]}),
        make_response(
            "profile", "Mp-1", make_profile_page("https://twitter.example/ann")
        ),
        make_response(
            "profile", "Mp-3", make_profile_page("https://twitter.example/cy")
        ),
    ),
}
