"""Fuzz column functions against Python reference implementations, using characters significant to each function."""

import random
import re
import string
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit, md5

from tests.hostile import (
    EDGE_CASE_DATES,
    EDGE_CASE_IDS,
    EDGE_CASE_PRICES,
    EDGE_CASE_QUANTITIES,
)
from tests.support import make_df, collect_rows
from tillhouse.functions import cleaners, parsing, rules
from tillhouse.functions.csv_line import split_cells
from tillhouse.functions.dates import utc_date
from tillhouse.functions.keys import NULL_MARKER, surrogate_key
from tillhouse.functions.money import exact_unit_price, unit_price
from tillhouse.session import settings

WHITESPACE = string.whitespace


def integer(text, bits=64):
    match = re.fullmatch("[+-]?[0-9]+", text.strip(WHITESPACE))
    return (
        int(text)
        if match and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def number(text):
    text = text.strip(WHITESPACE)
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        or abs(float(text)) > 1e11
    ):
        return None
    rounded = (
        Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if float(text)
        else Decimal(0)
    )
    return rounded if abs(rounded) < 10**10 else None


def day(text):
    try:
        return (
            datetime.strptime(text, "%Y/%m/%d" if "/" in text else "%Y-%m-%d").date()
            if " " not in text
            else None
        )
    except ValueError:
        return None


def price_passes(text):
    return (
        number(
            text.replace("USD", "") if text.strip(WHITESPACE).endswith("USD") else text
        )
        or 0
    ) > 0


def cells(line):
    fields = []
    while True:
        if line.startswith('"'):
            value, rest = "", line[1:]
            while rest and (rest.startswith('""') or not rest.startswith('"')):
                value = value + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            if rest[:2] not in ('"', '",'):
                return None
            delimiter, line = rest[1:2], rest[2:]
        else:
            value, delimiter, line = line.partition(",")
        fields.append(value)
        if not delimiter:
            return fields


def generate_random_strings(tokens, max_tokens, count=4000):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


NUMBERS = [
    *EDGE_CASE_IDS,
    *EDGE_CASE_QUANTITIES,
    *EDGE_CASE_PRICES,
    *generate_random_strings([*"0159+-.eE \t\n", "USD", "99999"], 6),
]
DATE_SUFFIXES = generate_random_strings(["-", "/", "-02", "/2", "9", "-29"], 4)
DATES = [
    *EDGE_CASE_DATES,
    *(year + suffix for year in ("1900", "2024") for suffix in DATE_SUFFIXES),
]


@pytest.mark.parametrize(
    ("function", "by_hand", "texts", "for_null"),
    [
        (parsing.readable_id, integer, NUMBERS, None),
        (parsing.readable_quantity, lambda text: integer(text, 32), NUMBERS, None),
        (parsing.readable_number, number, NUMBERS, None),
        (
            parsing.readable_price,
            lambda text: number(text.replace("USD", "")),
            NUMBERS,
            None,
        ),
        (parsing.readable_date, day, DATES, None),
        (rules.valid_date, lambda text: day(text) is not None, DATES, False),
        (
            rules.valid_quantity,
            lambda text: text.strip(WHITESPACE).isdigit() and bool(integer(text, 32)),
            NUMBERS,
            False,
        ),
        (rules.valid_price, price_passes, NUMBERS, False),
        (
            cleaners.strip_currency,
            lambda text: text.replace("USD", "").strip(WHITESPACE),
            NUMBERS,
            None,
        ),
        (
            cleaners.normalize_date,
            lambda text: str(day(text) or text) if "/" in text else text,
            DATES,
            None,
        ),
        (
            split_cells,
            cells,
            generate_random_strings(['"', '"', ",", ",", "a", " ", "\\", "😀"], 9),
            None,
        ),
    ],
)
def test_matches_python_reference(spark, function, by_hand, texts, for_null):
    df = make_df(spark, {"text": "string"}, [(text,) for text in {None, *texts}])
    for text, actual in collect_rows(df.select("text", function("text"))):
        assert actual == (for_null if text is None else by_hand(text)), repr(text)


def test_long_quoted_field_is_not_truncated(spark):
    value = 'a",' * 200_000
    line = '1,"' + value.replace('"', '""') + '",2'
    assert make_df(spark, {"line": "string"}, [(line,)]).select(
        split_cells("line")
    ).first()[0] == ["1", value, "2"]


def test_blank_to_null_matches_only_single_space_unless_given_pattern(spark):
    df = make_df(spark, {"text": "string"}, [("",), (" ",), ("  ",)])
    result_df = df.select(
        "text",
        cleaners.blank_to_null("text"),
        cleaners.blank_to_null("text", r"^\s+\z"),
    )
    assert collect_rows(result_df) == [
        ("", "", ""),
        (" ", None, None),
        ("  ", "  ", None),
    ]


def test_surrogate_keys_are_stable(spark):
    keys_df = spark.range(1).select(
        surrogate_key(lit("Online")),
        surrogate_key(lit(7), lit(None)) == md5(lit(f"7-{NULL_MARKER}")),
    )
    assert tuple(keys_df.first()) == ("54f664c70c22054ea0d8d26fc3997ce7", True)


def test_unit_price_rounds_half_away_from_zero(spark):
    cases = [("-0.01", 2), ("5", 0), ("19.99", 2), ("100", 3), ("100000000", 1)]
    df = make_df(
        spark,
        {"total": "decimal(12,2)", "units": "int"},
        [(Decimal(total), units) for total, units in cases],
    )
    actual = collect_rows(
        df, "total", unit_price("total", "units"), exact_unit_price("total", "units")
    )
    assert [row[1:] for row in actual] == [
        (Decimal("-0.01"), Decimal("-0.005")),
        (None, None),
        (Decimal("10.00"), Decimal("9.995")),
        (Decimal("33.33"), Decimal("33.3333333333333")),
        (None, Decimal(100_000_000)),
    ]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),),
        (datetime(2025, 1, 1, tzinfo=UTC),),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        dates = collect_rows(
            make_df(spark, {"at": "timestamp"}, timestamps), utc_date("at")
        )
    assert dates == [(date(1969, 12, 31),), (date(2025, 1, 1),)]
