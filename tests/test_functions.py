"""Test column expressions on hand-picked and random strings. All inputs are synthetic."""

import csv
import io
import random
import sys
from calendar import monthrange
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext
from itertools import product

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tillhouse.functions.dates import date_key, date_of_key, parse_date
from tillhouse.functions.free_form_dates import (
    date_from_words,
    date_precision,
    normalize_date_text,
)
from tillhouse.functions.numbers import parse_money, parse_integer, ratio
from tillhouse.functions.text import NULL_MARKERS, WHITESPACE, clean_column
from tillhouse.operators.frames import create_local_df


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates an expression over the ``text`` column for each input."""

    def evaluate(expression, texts):
        df = create_local_df(spark, [(text,) for text in texts], "text string")
        return dict(df.repartition(1).select("text", expression).collect())

    return evaluate


def test_whitespace_matches_unicode_definition():
    information_separators = set("\x1c\x1d\x1e\x1f")
    spaces = set(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))
    assert set(WHITESPACE) == spaces - information_separators


def test_clean_column_matches_null_markers_before_trimming(apply):
    cases = dict.fromkeys([*NULL_MARKERS, None, "", WHITESPACE, " nan\t"]) | {
        " NA": "NA",
        "na": "na",
        f"{WHITESPACE}a  b{WHITESPACE}": "a  b",
        "é\xa0": "é",
        "~x": "~x",
        "\N{ZERO WIDTH SPACE}x": "\N{ZERO WIDTH SPACE}x",
    }
    assert apply(clean_column("text"), cases) == cases


def test_parse_money(apply):
    prices = {
        "$1,234.50": "1234.50",
        "$ 7": "7",
        "-$5": "-5",
        "1e3": "1000",
        "2443E-2": "24.43",
        "12,5": "125",
        "1.234,56": "1.23",
        "2.675": "2.68",
        "-0.125": "-0.13",
        "+.5": "0.5",
        "5.": "5",
        "0e99": "0",
        "1e-999999999999": "0",
        "0.004" + "9" * 60: "0",
        "0" * 60 + "1": "1",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid = [
        None,
        "",
        "$",
        ".",
        "(5.00)",
        "inf",
        "nan",
        "1_000",
        "€9",
        "--8",
        "- 8",
        "1d",
        "٣",
    ]
    out_of_range = ["1e17", "1e999999999999", "9999999999999999.995"]
    cases = {text: Decimal(value) for text, value in prices.items()}
    cases |= dict.fromkeys(invalid + out_of_range)
    assert apply(parse_money("text"), cases) == cases


def test_parse_money_matches_python_decimal_on_random_input(apply):
    rng = random.Random(7)
    texts = {"".join(rng.choices("0145599..,$-+e ", k=n % 9)) for n in range(20_000)}

    def parse_with_decimal(text):
        try:
            exact = Decimal(text.replace("$", "").replace(",", "").strip())
            rounded = exact.quantize(Decimal("0.01"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return rounded if abs(rounded) < 10**16 else None

    assert apply(parse_money("text"), texts) == {
        text: parse_with_decimal(text) for text in texts
    }


def test_parse_integer(apply):
    cases = {
        "007": 7,
        "+7.00": 7,
        "7.": 7,
        "-0": 0,
        "-2147483648": -(2**31),
        "0" * 50 + "1": 1,
    }
    cases |= dict.fromkeys(
        [None, "2.5", "2147483648", "1e2", ".0", "1,000", "7\n", "٣"]
    )
    assert apply(parse_integer("text", "int"), cases) == cases


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**20)), min_size=50
    )
)
def test_ratio_is_exact_to_six_decimal_places(spark, pairs):
    just_below_midpoint = (5 * 10**17 - 1, 10**24)
    amounts = [
        (Decimal(a) / 100, Decimal(b) / 100) for a, b in [*pairs, just_below_midpoint]
    ]
    df = create_local_df(spark, amounts, "a decimal(28,2), b decimal(28,2)")
    for a, b, actual in df.select("*", ratio(df.a, df.b)).collect():
        with localcontext(prec=80):
            assert actual == (a / b).quantize(Decimal("1e-6"), ROUND_HALF_UP)


def test_parse_date_uses_first_format_that_yields_valid_date(apply):
    cases = {
        " 2026-1-5\n": date(2026, 1, 5),
        "03/04/2026": date(2026, 4, 3),
        "04/13/2026": date(2026, 4, 13),
        "2026/02/07": date(2026, 2, 7),
        "07-02-2026": date(2026, 2, 7),
        "04-13-2026": date(2026, 4, 13),
        "2026-01-10 14:30:59": date(2026, 1, 10),
        "2026-01-10T4:3": date(2026, 1, 10),
        "20260110": date(2026, 1, 10),
        "03/04/2026 10:00": date(2026, 3, 4),
        "MAY 5, 2026": date(2026, 5, 5),
        "september 30, 2026": date(2026, 9, 30),
        "29/2/2024": date(2024, 2, 29),
    }
    invalid = [
        "29/2/2025",
        "31/04/2026",
        "0000-01-01",
        "2026-01-10 24:00",
        "2026-01-10 1:60",
    ]
    unsupported = [
        None,
        "03/04/26",
        "2026",
        "2026111",
        "2026-01-10 junk",
        "Sept 5, 2026",
    ]
    cases |= dict.fromkeys(invalid + unsupported)
    assert apply(parse_date("text"), cases) == cases


def test_parse_date_prefers_day_first_and_falls_back_to_month_first(apply):
    expected = {}
    for first, second, year, separator in product(
        range(33), range(33), (1900, 2024), "/-"
    ):
        candidates = [(first, second), (second, first)]
        valid = [
            (d, m)
            for d, m in candidates
            if 1 <= m <= 12 and 1 <= d <= monthrange(year, m)[1]
        ]
        text = f"{first}{separator}{second:02}{separator}{year}"
        expected[text] = next((date(year, month, day) for day, month in valid), None)
    assert apply(parse_date("text"), expected) == expected


def test_parse_date_accepts_custom_formats(apply):
    cases = {
        "5.1.2026": date(2026, 1, 5),
        "5 Jan 2026": date(2026, 1, 5),
        "2026-01-05": None,
    }
    formats = [r"<day>\.<month>\.<year>", "<day> <month name> <year>"]
    assert apply(parse_date("text", formats), cases) == cases


def test_date_keys_round_trip(spark):
    dates_df = spark.range(-800, 800).selectExpr(
        "date_add(DATE '2000-01-01', int(id)) AS day"
    )
    keyed_df = dates_df.withColumn("key", date_key("day"))
    assert keyed_df.where(date_of_key("key") != F.col("day")).isEmpty()
    assert keyed_df.where("day = '2000-02-29'").first().key == 20000229


@pytest.mark.filterwarnings("ignore::UserWarning")
def test_free_form_dates_match_pandas(apply):
    formats = [
        "%d %B %Y",
        "%A, %B %d %Y at 9:30pm",
        "%a, %d %b %Y 10:00:00 +0000",
        "%d-%b-%y",
        "%d%b%Y",
        "%m/%d/%y",
        "%d.%m.%Y",
        "%Y.%m.%d",
        "%Y-%m-%dT23:59:59.123Z",
        "%b. %dth, %Y",
        "%B %Y",
        "%Y-%m",
        "%Y",
    ]
    days = pd.date_range("2024-01-01", "2026-12-31", freq="23D")
    texts = {day.strftime(fmt) for day in days for fmt in formats}
    expected = {text: pd.to_datetime(text).date() for text in texts}
    assert apply(date_from_words(normalize_date_text("text")), texts) == expected


def test_free_form_dates_reject_invalid_input_and_report_precision(apply):
    invalid = [
        "soon",
        "today",
        "10:30",
        "5 May",
        "0000-00-00",
        "2025-13-40",
        "2025-03-08 25:10",
    ]
    invalid += ["2025-06-11 tbc", "30 February 2025", "1234", "", None]
    assert apply(
        date_from_words(normalize_date_text("text")), invalid
    ) == dict.fromkeys(invalid)
    precisions = {
        "2025": "year",
        "May 2025": "month",
        "2025-05": "month",
        "5 May 25": "day",
    }
    assert apply(date_precision(normalize_date_text("text")), precisions) == precisions
