"""Test the parsers against simple Python reference implementations on valid and synthetically corrupted input."""

import calendar
import csv
import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, floor

from tarnhouse.functions import dates
from tarnhouse.functions.csv_text import header_cells
from tarnhouse.functions.json_text import (
    decode_any_object,
    parse_json_object,
    encode_object,
)
from tarnhouse.functions.numbers import to_int
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.runtime.session import session_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    def run(column_fn, texts):
        with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            df = create_literal_dataframe(
                spark, [(text,) for text in texts], "text STRING"
            ).repartition(2)
            return dict(df.select("text", column_fn(col("text"))).collect())

    return run


def generate_single_edit_variants(texts: list[str], alphabet: str) -> set[str]:
    """Return the input strings and all their single-character insertions, substitutions and deletions."""
    return {
        text[:position] + character + text[position + delete_count :]
        for text in texts
        for position in range(len(text) + 1)
        for character in ["", *alphabet]
        for delete_count in (0, 1)
    }


def parse_date_reference(text: str) -> date | None:
    months = [name.lower() for name in calendar.month_name]
    try:
        if match := re.fullmatch(r"([0-9]{2})/([0-9]{4})", text):
            return date(int(match[2]), int(match[1]), 1)
        if match := re.fullmatch(r"([A-Za-z]+) ([0-9]{4})", text):
            return date(int(match[2]), months.index(match[1].lower()), 1)
        if match := re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text):
            return date(*map(int, match.groups()))
    except ValueError:
        pass
    return None


def parse_int_reference(text: str) -> int | None:
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
        return None
    number = float(text) if "e" in text else Decimal(text)
    return int(number) if -(2**31) - 1 < number < 2**31 else None


def is_json_object(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_date_parsing_matches_reference(evaluate):
    seeds = [
        "03/2020",
        "12/0001",
        "March 2020",
        "MAY 1999",
        "2020-02-29",
        "1582-10-10",
        "0001-01-31",
    ]
    texts = generate_single_edit_variants(
        seeds, "0139 -+/T\n\té٣"
    ) | generate_single_edit_variants(
        sorted(generate_single_edit_variants(["01/2020", "2020-01-01"], " -é")), " -+"
    )
    assert evaluate(dates.parse_date_any, texts) == {
        text: parse_date_reference(text) for text in texts
    }


def test_date_parsing_supports_custom_formats(evaluate):
    texts = ["sep 2020", "5.3.2020", "03/2020"]
    parsed = evaluate(
        lambda text: dates.parse_date_any(text, ["MMM yyyy", "d.M.yyyy"]), texts
    )
    assert parsed == {
        "sep 2020": date(2020, 9, 1),
        "5.3.2020": date(2020, 3, 5),
        "03/2020": None,
    }


def test_to_int_truncates_or_returns_null(evaluate):
    seeds = [
        "12",
        "-12.7",
        " 5 ",
        "1e3",
        "2147483647",
        "-2147483648",
        "0.99999999999999999999",
        "NaN",
        "Infinity",
    ]
    texts = generate_single_edit_variants(seeds, "089 .,+-efd\t\x01٣")
    assert evaluate(to_int, texts) == {
        text: parse_int_reference(text) for text in texts
    }


@pytest.mark.parametrize(
    "decode",
    [
        lambda text: parse_json_object(text, "a INT, b STRUCT<c: STRING>"),
        decode_any_object,
    ],
)
def test_only_well_formed_json_objects_are_decoded(evaluate, decode):
    seeds = [
        '{"a": 1, "b": {"c": "x"}, "z": [1.5, null, {}]}',
        "{}",
        "[{}]",
        "null",
        '{"a": NaN}',
    ]
    seeds += ["{}{}", "{},{}", "{}]}"]
    texts = generate_single_edit_variants(seeds, "{}[]\",:'\\ x0")
    actual = evaluate(lambda text: decode(text).isNotNull(), texts)
    assert actual == {text: is_json_object(text) for text in texts}


def test_type_mismatch_nulls_only_the_affected_field(evaluate):
    text = '{"a": "many", "b": "kept"}'
    assert evaluate(
        lambda line: parse_json_object(line, "a INT, b STRING"), [text]
    ) == {text: (None, "kept")}


def test_json_encoding_preserves_nulls_and_escapes_newlines(evaluate):
    assert evaluate(encode_object, [None, "a\nb"]) == {
        None: '{"text":null}',
        "a\nb": '{"text":"a\\nb"}',
    }


def test_header_cells_follow_csv_quoting(evaluate):
    lines = ["a,b", ",a,,", '"a,b", c ', '"say ""hi""",""', "a\\,b"]
    assert evaluate(header_cells, lines) == {
        line: next(csv.reader([line])) for line in lines
    }


def test_rejects_trailing_text_that_closes_json_wrapper(evaluate):
    # Synthetic, deliberately malformed lines.
    lines = [
        '{"title":"a"}],"closed":true}',
        '{"title":"a"}],"seal":1}',
        '{"title":"a"}],"more":[1',
        '{"title":"a"}]}',
    ]
    assert set(
        evaluate(lambda text: parse_json_object(text, "title STRING"), lines).values()
    ) == {None}
    assert set(evaluate(decode_any_object, lines).values()) == {None}


def test_timestamps_ignore_daylight_saving(evaluate):
    dst_gap_timestamp = "2026-03-08T02:34:56Z"
    timestamps = [dst_gap_timestamp, "1969-12-31T23:59:59Z"]

    def floor_to_five_minutes(text):
        return dates.from_epoch_seconds(
            floor(dates.epoch_seconds(dates.parse_utc_timestamp(text)) / 300) * 300
        )

    floored = evaluate(floor_to_five_minutes, timestamps)
    assert sorted(floored.values()) == [
        datetime(1969, 12, 31, 23, 55),
        datetime(2026, 3, 8, 2, 30),
    ]
