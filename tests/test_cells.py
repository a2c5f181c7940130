"""Tests for cell parsing rules. The malformed values are synthetic."""

import math
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stocklane.functions import cells
from stocklane.session import temporary_settings
from tests.tables import create_df

CASES = {
    cells.text: {
        **dict.fromkeys(cells.NULL_STRINGS),
        **{value: value for value in ("007", " NA", "na", "none", " ", "17.0")},
    },
    cells.number: {
        **{
            "12": 12.0,
            "-3.0": -3.0,
            ".9": 0.9,
            "4.": 4.0,
            "1e3": 1000.0,
            "+2E-1": 0.2,
            "\t 7\r\n": 7.0,
        },
        **dict.fromkeys(
            (
                "1,5",
                "1d",
                "2f",
                "inf",
                "NaN",
                "0x1F",
                "0x1p3",
                "1e400",
                "9" * 400,
                "1 200",
            )
        ),
        **dict.fromkeys(
            (
                "",
                " ",
                ".",
                "-",
                "1-2",
                "1..2",
                "e3",
                "1e",
                "１２",
                "\x011",
                "1\x00",
                " 1",
            )
        ),
    },
    cells.money: {
        "19.99": Decimal("19.99"),
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        " 2.5e2 ": Decimal(250),
        "99999999999999.9999": Decimal("99999999999999.9999"),
        **dict.fromkeys(("0.00004", "1e-999999999", "0e999"), Decimal(0)),
        **dict.fromkeys(
            (
                "1e14",
                "-100000000000000",
                "99999999999999.99995",
                "1e999999999",
                "4,02",
                "１２",
            )
        ),
    },
    cells.flag: {
        **dict.fromkeys(("1", "TRUE", "y", "\tYes\t"), 1),
        **dict.fromkeys(("0", " 0", "False", " n ", "NO"), 0),
        **dict.fromkeys(("1.0", "t", "f", "", "yeſ", "yes please", "2")),
    },
    cells.integer: {
        "2025": 2025,
        "2025.9": 2025,
        "-1.9": -1,
        "2147483647.5": 2**31 - 1,
        "3e9": None,
        "FY24": None,
    },
    cells.day: {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys(
            (
                "2025-02-29",
                "2025-3-1",
                "01/03/2025",
                " 2025-03-01",
                "2025-03-01\n",
                "0000-01-01",
            )
        ),
    },
}


def read(spark, reader, texts) -> dict:
    return dict(
        create_df(spark, "cell string", [(text,) for text in texts])
        .select("cell", reader("cell"))
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reader", CASES, ids=lambda reader: reader.__name__)
def test_reader_parses_expected_values(spark, reader, ansi):
    expected = CASES[reader] | {None: None}
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert read(spark, reader, expected) == expected


def test_number_and_money_match_python_parsing_on_random_strings(spark):
    rng = random.Random(3)
    texts = {
        "".join(rng.choices("0123456789.-+eE d", k=rng.randint(1, 7)))
        for _ in range(4000)
    }
    number_pattern = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    numbers = {
        text: float(text) for text in texts if number_pattern.fullmatch(text.strip())
    }
    amounts = {
        text: Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        for text, value in numbers.items()
        if abs(value) < 1e14
    }
    finite_numbers = {
        text: value for text, value in numbers.items() if math.isfinite(value)
    }
    assert read(spark, cells.number, texts) == dict.fromkeys(texts) | finite_numbers
    assert read(spark, cells.money, texts) == dict.fromkeys(texts) | amounts


def test_single_character_parses_as_number_only_if_ascii_digit(spark):
    texts = [chr(code) for code in range(256)]
    assert read(spark, cells.number, texts) == dict.fromkeys(texts) | {
        str(digit): float(digit) for digit in range(10)
    }


def test_null_strings_can_be_overridden(spark):
    df = create_df(spark, "`a ``region.` string", [("NA",), ("n'a\\",)])
    assert [
        row[0] for row in df.select(cells.text("a `region.", ["n'a\\"])).collect()
    ] == ["NA", None]
