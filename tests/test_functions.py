"""Tests for column expressions: strict text casts, JSON values, dates and amounts."""

import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
)

from millrace.functions import amounts, dates
from millrace.functions.text import try_cast_text
from millrace.functions.variant import (
    element_count,
    json_type,
    member_count,
    extract_value,
)


def evaluate_expression(spark, expression, texts):
    """Evaluate `expression` over a `text` column and map each of `texts` to its result."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            DoubleType(),
            {"+1.5": 1.5, "-007": -7.0, "1e3": None, "5.": None, "NaN": None},
        ),
        (
            DoubleType(),
            {" 1": None, "1\n": None, "1\r": None, "": None, "1f": None, ".5": None},
        ),
        (
            LongType(),
            {
                "2.5": 3,
                "-2.5": -3,
                "2.49": 2,
                str(2**63): None,
                str(-(2**63)): -(2**63),
            },
        ),
        (
            DecimalType(10, 2),
            {"-0.005": Decimal("-0.01"), "99999999.995": None, "9" * 50: None},
        ),
        (
            DecimalType(10, 2),
            {"0" * 50 + "1": Decimal(1), "1." + "4" * 60: Decimal("1.44")},
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
        ),
        (
            DateType(),
            {"0000-01-01": None, "2024-01-01 ": None, "2024-01-01T00:00": None},
        ),
    ],
)
def test_try_cast_text_parses_strictly(spark, data_type, expected):
    assert (
        evaluate_expression(spark, try_cast_text(F.col("text"), data_type), expected)
        == expected
    )


def test_try_cast_text_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="boolean"):
        try_cast_text(F.col("text"), BooleanType())


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            StringType(),
            {'" a\\"b"': ' a"b', "7": "7", "true": "true", "[1]": "[1]", "null": None},
        ),
        (
            DoubleType(),
            {"1e2": 100.0, '"1e2"': None, '"0.1"': 0.1, "true": None, "[1]": None},
        ),
        (
            LongType(),
            {"2.5": 3, "-0.5": -1, '"7.5"': 8, "25e-1": 3, "1e19": None, "1e400": None},
        ),
        (
            LongType(),
            {str(2**63 - 1): 2**63 - 1, f"{2**63 - 1}.5": None, "false": None},
        ),
        (
            DateType(),
            {'"2024-03-01"': date(2024, 3, 1), '"01/03/2024"': None, "20240301": None},
        ),
    ],
)
def test_extract_value_casts_or_returns_null(spark, data_type, expected):
    assert (
        evaluate_expression(
            spark, extract_value(F.parse_json("text"), data_type), expected
        )
        == expected
    )


def test_high_precision_numbers_match_python_parsing(spark):
    rng = Random(2)

    def generate_digits():
        return str(rng.randrange(10 ** rng.randrange(1, 21)))

    def parse_with_python(json_text):
        text = json_text.strip('"')
        # A variant stores an unquoted number of more than 38 digits as a double.
        is_double = text == json_text and len(Decimal(text).as_tuple().digits) > 38
        rounded = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
        if abs(rounded) >= 2**63:
            return float(text), None
        return float(text), pytest.approx(rounded, rel=1e-15) if is_double else rounded

    numbers = [
        f"{rng.choice(['', '-'])}{generate_digits()}.{generate_digits()[::-1]}"
        for _ in range(2000)
    ]
    texts = numbers + [f'"{number}"' for number in numbers]
    value = F.parse_json("text")
    casts_col = F.struct(
        extract_value(value, DoubleType()), extract_value(value, LongType())
    )
    assert evaluate_expression(spark, casts_col, texts) == {
        text: parse_with_python(text) for text in texts
    }


def test_json_types_and_sizes(spark):
    value = F.parse_json("text")
    expected = {
        '[null, [1], "x"]': ("array", 3, None),
        '{"a": null, "A": {}}': ("object", None, 2),
        "{}": ("object", None, 0),
        '"[1]"': ("string", None, None),
        "1": ("number", None, None),
        "1.5": ("number", None, None),
        "1e400": ("number", None, None),
        "false": ("boolean", None, None),
        "null": ("null", None, None),
        None: (None, None, None),
    }
    summary_col = F.struct(json_type(value), element_count(value), member_count(value))
    assert evaluate_expression(spark, summary_col, expected) == expected


def test_within_calendar_years_counts_year_boundaries(spark):
    is_within_range = dates.within_calendar_years(
        F.to_date("text"), F.lit(date(2024, 1, 1)), years=0
    )
    expected = {"2023-12-31": False, "2024-01-01": True, "2025-01-01": True, None: None}
    assert evaluate_expression(spark, is_within_range, expected) == expected


def test_month_number_round_trips_to_month_start(spark):
    start = dates.month_start(dates.month_number(F.to_date("text")))
    expected = {"1969-12-31": date(1969, 12, 1), "2024-02-29": date(2024, 2, 1)}
    assert evaluate_expression(spark, start, expected) == expected


def test_total_is_exact_regardless_of_partitioning(spark):
    rng = Random(1)
    cents = [rng.randrange(-(10**11), 10**12) for _ in range(2000)]
    df = spark.createDataFrame([(amount / 100,) for amount in cents], "amount double")
    totals = {
        df.repartition(n).agg(amounts.total("amount")).first()[0] for n in (1, 3, 7)
    }
    assert totals == {sum(cents) / 100}


def test_total_preserves_fractional_cents_and_extreme_values(spark):
    groups = {
        "tiny": [1e-9, 2e-9],
        "huge": [1e300, 1.0],
        "inf": [math.inf, 1.0],
        "none": [None],
    }
    rows = [(name, amount) for name, values in groups.items() for amount in values]
    grouped = spark.createDataFrame(rows, "name string, amount double").groupBy("name")
    totals = dict(grouped.agg(amounts.total("amount")).collect())
    assert totals == {
        "tiny": pytest.approx(3e-9),
        "huge": 1e300,
        "inf": math.inf,
        "none": None,
    }
