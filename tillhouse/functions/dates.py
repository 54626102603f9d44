"""Date parsing and date key conversion.

A layout is a regular expression with the placeholders ``<year>``, ``<month>``, ``<day>``,
``<month name>`` and ``<time>``. Matching text is rewritten to ISO format and cast. Unlike a chain
of ``try_to_date`` calls, this avoids an exception per failed match and does not depend on the
session's time zone or parser policy.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import ascii_lower, strip

# Accepted order date layouts, by priority. The first to yield a valid date is used, so 03/04/2026
# is 3 April while 03/04/2026 10:00 is 4 March.
DATE_LAYOUTS = (
    "<year>-<month>-<day>",
    "<day>/<month>/<year>",
    "<month>/<day>/<year>",
    "<year>/<month>/<day>",
    "<day>-<month>-<year>",
    "<year>-<month>-<day>[ T]<time>",
    "(?=[0-9]{8})<year><month><day>",
    "<month>-<day>-<year>",
    "<month>/<day>/<year> <time>",
    "<month name> <day>, <year>",
)

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

_MONTH_ABBREVIATIONS = [name[:3] for name in MONTH_NAMES]

_PLACEHOLDERS = {
    "<year>": "(?<year>(?!0000)[0-9]{4})",
    "<month>": "(?<month>1[0-2]|0?[1-9])",
    "<day>": "(?<day>3[01]|[12][0-9]|0?[1-9])",
    "<month name>": f"(?<month>(?i:{'|'.join(MONTH_NAMES + _MONTH_ABBREVIATIONS)}))",
    "<time>": "(?:2[0-3]|[01]?[0-9])(?::[0-5]?[0-9]){1,2}",
}


def parse_date(text: Column | str, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Parse stripped text with the first layout that fully matches as a valid date, else null."""
    text = strip(text)
    return F.coalesce(
        *(_to_iso_date_string(text, layout).try_cast("date") for layout in layouts)
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def date_of_key(column: str) -> Column:
    """Convert the named yyyyMMdd key column to a date."""
    return F.expr(
        f"make_date({column} DIV 10000, {column} DIV 100 % 100, {column} % 100)"
    )


def _to_iso_date_string(text: Column, layout: str) -> Column:
    """Reformat text as ``year-month-day``, or return null if it does not match the layout."""
    regex = re.sub(
        "|".join(_PLACEHOLDERS), lambda match: _PLACEHOLDERS[match[0]], layout
    )
    pattern = F.lit(rf"\A{regex}\z")

    def reformat(template: str) -> Column:
        return F.regexp_replace(text, pattern, template)

    if layout == "<year>-<month>-<day>":
        iso = text
    elif "<month name>" in layout:
        abbreviation = ascii_lower(F.substring(reformat("${month}"), 1, 3))
        month = F.find_in_set(abbreviation, F.lit(",".join(_MONTH_ABBREVIATIONS)))
        iso = F.concat_ws("-", reformat("${year}"), month, reformat("${day}"))
    else:
        iso = reformat("${year}-${month}-${day}")
    return F.when(F.rlike(text, pattern), iso)
