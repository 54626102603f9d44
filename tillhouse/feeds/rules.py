"""Options for parsing raw feed values."""

from collections.abc import Sequence
from dataclasses import dataclass

from tillhouse.functions.text import NULL_MARKERS


@dataclass(frozen=True)
class ReadingRules:
    """Feed parsing options. ``missing_words`` overrides the default null markers in every column.

    Empty strings and ``nan`` are always treated as null. With ``free_form_dates``, a date in an
    unsupported format falls back to lenient parsing, and its row is dropped only if that fails too.
    """

    missing_words: Sequence[str] = NULL_MARKERS
    free_form_dates: bool = False


DEFAULT_RULES = ReadingRules()
