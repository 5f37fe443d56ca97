"""Default settings. The jobs take these as parameters, so each deployment can override them."""

from datetime import date

# Codes and labels used in the contact database.
CONSTITUENCY_LINK_TYPE = 16
MP_SUBTYPE = "Member_of_UK_Parliament"
MP_SUFFIX_ID = 9
ACTIVE_ROSTER_STATUS = "Active"
FORMER_ROSTER_STATUS = "Former"

# Postcodes with this prefix are Westminster offices rather than home addresses.
EXCLUDED_POSTCODE_PREFIX = "SW1"

# Base URLs for member documents and profile pages, and how many member numbers are always probed.
MEMBERS_URL = "https://members.example/api/Members/"
PROFILES_URL = "https://profiles.example/mp/"
PROBED_MEMBER_NUMBERS = 5000

# Locators for a profile page's social link: its parent element's CSS class, its 1-based position
# among that element's child nodes, and its URL prefix before the first dot.
PROFILE_LINKS_CLASS = "col-sm-12 text-center mt-0"
PROFILE_LINK_POSITION = 8
SOCIAL_SITE = "https://twitter"

# The recurring post search: phrases, start date and maximum number of matches per author.
SEARCH_PHRASES = (
    "electric vehicles",
    "electric vehicle",
    "electric car",
    "range anxiety",
    "charge point",
    "ev charging",
)
SEARCH_SINCE = date(2021, 9, 27)
POSTS_PER_AUTHOR = 301

# Saved search queries, run against posts from all authors.
SAVED_SEARCHES = (
    "electric vehicle",
    '("charge point" OR "range anxiety") (battery OR grid) since:2021-09-27',
    '"EV charging" (from:zorvel_voltfeed) since:2023-01-01',
    '"of the" (tariff OR (council bus))',
    "from:Zorvel_VoltFeed since:2024-01-01",
    "éclavé OR 7kW",
)

# Words excluded from term counts: common English words, then fragments of URLs and HTML entities.
STOPWORDS = tuple(
    "a and are for in is it of on that the this to we with https t co amp".split()
)

# Disk usage thresholds (percent) at which action is recommended or required.
ACTION_RECOMMENDED_PCT = 60
ACTION_REQUIRED_PCT = 80

# The as-of date for the predefined queries, and the start date for recent activity.
REPORT_DATE = date(2024, 2, 1)
RECENT_SINCE = date(2023, 11, 1)
