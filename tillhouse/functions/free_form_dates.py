"""Lenient parsing of manually entered dates that match no accepted layout.

The text is normalized to date tokens (``Mon, 5th of Jan. '26 9:30pm`` to ``5 jan 2026``), which are
matched against a few layouts. Unknown words, invalid dates and invalid times are never guessed at,
and results do not depend on the job's run date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date
from tillhouse.functions.text import ascii_lower

_TIME_12H_PATTERN = r"(1[0-2]|0?[1-9])(:[0-5]?\d){0,2} ?[ap]\.?m\.?"
_TIME_24H_PATTERN = r"(2[0-3]|[01]?\d)(:[0-5]?\d){1,2}([.,]\d+)?"
_TIMEZONE_PATTERN = r"( ?(z|utc|gmt))?( ?[+-]\d\d(:?\d\d)?)?"
_WEEKDAY_PATTERN = r"\b(mon|tues?|wed(nes)?|thu(rs?)?|fri|sat(ur)?|sun)(day)?\b"

# Regex replacements, applied in order, that leave only the date tokens. Two-digit years
# follow the POSIX rule: 69 to 99 map to the 1900s and the rest to the 2000s.
_NORMALIZATION_RULES = (
    (r"(?U)\s+", " "),
    (
        rf"((?<=\d)t|(?<![\d:]))({_TIME_12H_PATTERN}|{_TIME_24H_PATTERN}){_TIMEZONE_PATTERN}(?![\d:])",
        " ",
    ),
    (rf"{_WEEKDAY_PATTERN}|\b(at|of|on|the)\b|(?<=\d)(st|nd|rd|th)\b", " "),
    (r"[ ,./'-]+|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)", " "),
    (r"^ | $|(?<=\bsep)t\b", ""),
    (r"^((?:\d\d?|[a-z]+) \w+) (69|[7-9]\d)$", "$1 19$2"),
    (r"^((?:\d\d?|[a-z]+) \w+) (\d\d)$", "$1 20$2"),
)

# Layouts for normalized text, most likely first. Ambiguous numeric dates are parsed month first.
_FREE_FORM_LAYOUTS = (
    "<year> <month> <day>",
    "<month> <day> <year>",
    "<day> <month> <year>",
    "<day> <month name> <year>",
    "<month name> <day> <year>",
    "<year> <month name> <day>",
    "(?=[0-9]{8})<year><month><day>",
)

# (precision, pattern, replacement) rules that expand a partial date to the period's first day.
_PARTIAL_DATE_RULES = (
    ("month", r"^(\d{4}) (\w+)$", "$1 $2 1"),
    ("month", r"^(\w+) (\d{4})$", "$2 $1 1"),
    ("year", r"^((?:19|20)\d\d)$", "$1 1 1"),
)


def parse_any_date(text: Column | str) -> Column:
    """Parse a date with the accepted layouts, falling back to lenient parsing, then to null."""
    # Bind the normalized text via a one-element array so that it is evaluated only once.
    lenient_date = F.transform(F.array(normalize_date_text(text)), date_from_words)[0]
    return F.coalesce(parse_date(text), lenient_date)


def normalize_date_text(text: Column | str) -> Column:
    """Lowercase the text and remove times, weekdays, filler words and punctuation."""
    normalized = ascii_lower(text)
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return normalized


def date_from_words(words: Column | str) -> Column:
    """Parse the output of ``normalize_date_text`` as a date, or return null.

    Partial dates resolve to the first day of the month or year.
    """
    for _, pattern, replacement in _PARTIAL_DATE_RULES:
        words = F.regexp_replace(words, pattern, replacement)
    return parse_date(words, _FREE_FORM_LAYOUTS)


def date_precision(words: Column | str) -> Column:
    """Return the precision of normalized date text: ``day``, ``month`` or ``year``."""
    precisions = (
        F.when(F.rlike(words, F.lit(pattern)), name)
        for name, pattern, _ in _PARTIAL_DATE_RULES
    )
    return F.coalesce(*precisions, F.lit("day"))
