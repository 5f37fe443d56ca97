"""Normalize and compare user-entered text from the contact database."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.settings import SOCIAL_SITE

# The characters with the Unicode property White_Space.
_WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
_WHOLE_NUMBER = r"\A *([0-9]{1,18})(?:\.0+)? *\z"


def remove_spaces(text: Column | str) -> Column:
    """Remove every space (U+0020), preserving other whitespace."""
    return F.replace(text, F.lit(" "))


def is_filled(text: Column | str) -> Column:
    """Return whether the text contains any non-space character."""
    return F.rtrim(text) != ""


def loosely_equals(text: Column | str, value: str) -> Column:
    """Compare strings as the contact database does, ignoring case and trailing spaces."""
    return F.lower(F.rtrim(text)) == value.rstrip(" ").lower()


def normalize_postcode(postcode: Column | str) -> Column:
    """Trim surrounding whitespace, remove internal spaces and convert to lowercase."""
    return F.lower(remove_spaces(F.btrim(postcode, F.lit(_WHITE_SPACE))))


def whole_number(text: Column | str) -> Column:
    """Parse text such as ``172``, ``00172`` or ``172.0`` as a bigint; return null otherwise."""
    return F.regexp_extract(text, _WHOLE_NUMBER, 1).try_cast("bigint")


def blank_at_sign(handle: Column | str) -> Column:
    """Replace every ``@`` with a space, which the downstream handle extracts remove."""
    return F.replace(handle, F.lit("@"), F.lit(" "))


def bare_handle(handle: Column | str) -> Column:
    """Remove every ``@`` and every space from a handle."""
    return remove_spaces(blank_at_sign(handle))


def handle_from_url(url: Column | str, site: str = SOCIAL_SITE) -> Column:
    """Extract the text after a URL's last dot or slash, if ``site`` precedes its first dot."""
    last_segment = F.substring_index(F.substring_index(url, ".", -1), "/", -1)
    return F.when(F.substring_index(url, ".", 1) == site, last_segment)


def name_slug(first_name: Column | str, last_name: Column | str) -> Column:
    """Build the ``first-last`` slug used as the profile page key; null if either name is null."""
    return F.concat(first_name, F.lit("-"), last_name)


def unescape_ampersand(text: Column | str) -> Column:
    """Replace ``&amp;`` with ``&`` in a single pass, leaving other HTML entities unchanged."""
    return F.replace(text, F.lit("&amp;"), F.lit("&"))
