"""Test text and numeric expressions on fixed examples and against Python references on generated input.

The malformed inputs are synthetic.
"""

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tagtide.functions import numbers, text
from tests import support

PADDING_CHARS = "".join(map(chr, range(0x21)))
MAX_LONG = 2**63 - 1

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_batch_strategy(*tokens: str) -> st.SearchStrategy[list[str]]:
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=9).map("".join),
        min_size=100,
        max_size=100,
    )


def evaluate_expression(spark, expression, values) -> dict:
    df = support.create_df(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", expression(F.col("value"))).collect())


def decoded(raw):
    return text.parse_tags(text.unescaped(raw))


def test_parses_tag_lists_in_all_encodings(spark):
    expected = {
        "&lt;Python&gt;&lt;C#&gt;": ["python", "c#"],
        "< a ><><b>": ["a", "b"],
        "|a|| B |": ["a", "b"],
        "\t Vue.js ": ["vue.js"],
        "machine learning": ["machine learning"],
        "<a>|b": ["a"],
        "a>b<c": [],
        "<a": ["<a"],
        "<<a>": ["<a"],
        "r&amp;d": ["r&d"],
        "&amp;lt;a&amp;gt;": ["&lt;a&gt;"],
        "|a|a|": ["a", "a"],
        "|": [],
        "": [],
        None: [],
    }
    assert evaluate_expression(spark, decoded, expected) == expected


@batch_settings
@given(
    text_batch_strategy(
        "<",
        ">",
        "|",
        " ",
        "\t",
        "\n",
        "\0",
        "\xa0",
        "a",
        "B",
        "Σ",
        "İ",
        "&lt;",
        "&gt;",
        "&amp;",
        "lt;",
    )
)
def test_tag_parsing_matches_python_reference(spark, values):
    def parse_tags_reference(raw):
        raw = raw.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")
        tokens = (
            re.findall("<([^>]+)>", raw) if {"<", ">"} <= set(raw) else raw.split("|")
        )
        return [tag for token in tokens if (tag := token.strip(PADDING_CHARS).lower())]

    assert evaluate_expression(spark, decoded, values) == {
        value: parse_tags_reference(value) for value in values
    }
    assert evaluate_expression(spark, text.trimmed, values) == {
        value: value.strip(PADDING_CHARS) for value in values
    }


@batch_settings
@given(
    text_batch_strategy(
        ' Id="', '\tId="', 'ParentId="', ' id="', " Id='", '"', '"', "7", " "
    )
)
def test_extract_attribute_returns_first_double_quoted_value_for_exact_name(
    spark, values
):
    expected = {
        value: next(iter(re.findall(r'\sId="([^"]*)"', value)), None)
        for value in values
    }
    assert (
        evaluate_expression(
            spark, lambda line: text.extract_attribute(line, "Id"), values
        )
        == expected
    )


def test_long_lines_are_parsed_without_truncation(spark):
    tag = "x" + " " * 200_000 + "y"
    line = f'<row Body="{"<b " * 100_000}" Tags=" |{tag}|z| " />'
    assert evaluate_expression(
        spark, lambda value: decoded(text.extract_attribute(value, "Tags")), [line]
    ) == {line: [tag, "z"]}


def test_integer_parsing_accepts_only_signed_ascii_digits_within_64_bits(spark):
    valid = {
        "+5": 5,
        "-3": -3,
        "007": 7,
        str(MAX_LONG): MAX_LONG,
        str(-MAX_LONG - 1): -MAX_LONG - 1,
    }
    expected = valid | dict.fromkeys(
        ["1.5", "1e3", "", "-", "٣", "5\x7f", "1 2", str(MAX_LONG + 1), None]
    )
    assert evaluate_expression(spark, numbers.integer, [*expected, " 5\n"]) == {
        **expected,
        " 5\n": None,
    }
    assert evaluate_expression(
        spark, numbers.padded_integer, [*expected, "\0 5\n"]
    ) == {**expected, "\0 5\n": 5}


def test_whole_numbers_are_parsed_without_precision_loss(spark):
    valid = {
        "12.0": 12,
        " 1e2 ": 100,
        "150e-1": 15,
        "-.5e1": -5,
        "0e999999999999": 0,
        f"{MAX_LONG}.000": MAX_LONG,
    }
    invalid = [
        "10.5",
        "1." + "0" * 40 + "1",
        "1e-999999999",
        "1e999999999",
        f"{MAX_LONG + 1}.0",
        "NaN",
        ".",
        "1d",
    ]
    assert evaluate_expression(
        spark, numbers.whole_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


@batch_settings
@given(text_batch_strategy("0", "0", "1", "5", "25", ".", "e", "-", "+", " "))
def test_decimal_parsing_matches_python_reference(spark, values):
    def parse_decimal(value):
        is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", value)
        return (
            Decimal(value.strip())
            if is_number and abs(float(value)) < float("inf")
            else None
        )

    def to_long(number):
        return (
            int(number)
            if number is not None
            and -MAX_LONG <= number <= MAX_LONG
            and number == int(number)
            else None
        )

    decimals = {value: parse_decimal(value) for value in values}
    assert evaluate_expression(spark, numbers.whole_number, values) == {
        value: to_long(decimals[value]) for value in values
    }
    assert evaluate_expression(spark, numbers.real_number, values) == {
        value: None if decimals[value] is None else float(value) for value in values
    }


def test_average_rounds_half_away_from_zero(spark):
    pairs = [
        (total, count) for total in range(-90, 90) for count in (3, 128, 640, 3200)
    ] + [(MAX_LONG, 7)]
    df = support.create_df(spark, [*pairs, (5, 0), (None, 2)], "total bigint, n bigint")
    actual = {
        (row[0], row[1]): row[2]
        for row in df.select("*", numbers.average(df.total, df.n)).collect()
    }
    expected = {
        (t, n): float((Decimal(t) / n).quantize(Decimal("1e-6"), ROUND_HALF_UP))
        for t, n in pairs
    }
    assert actual == {**expected, (5, 0): None, (None, 2): None}
    assert actual[41, 640] == 0.064063


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_sum_raises_on_overflow(spark, ansi):
    with support.settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="64 bits"
    ):
        support.create_df(spark, [(MAX_LONG,), (1,)], "views bigint").agg(
            numbers.checked_sum("views")
        ).collect()
