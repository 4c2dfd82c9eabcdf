"""Test column expressions against Python's standard parsers. Malformed inputs are synthetic."""

import csv
import itertools
import json
import math
import random
import re
from datetime import date

from pyspark.sql.functions import col, from_json, transform

from cellgauge.functions import time
from cellgauge.functions.columns import row_bytes
from cellgauge.functions.csv import split_raw_fields, unquote
from cellgauge.functions.measures import floor_to, parse_measure
from cellgauge.functions.text import is_disconnected, mended_postal_code
from cellgauge.operators.records import (
    infer_field_types,
    parse_non_empty_records,
    schema_from_report,
    with_parsed_record,
)
from tests import tables
from tests.comparison import assert_rows_equal, collect_tuples


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        value
        for _, value in sorted(
            collect_tuples(df.select("place", function(col("value"))))
        )
    ]


def make_payloads_df(spark, payloads):
    return spark.createDataFrame([(payload,) for payload in payloads], "payload string")


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parse_measure_accepts_only_finite_ascii_decimals(spark):
    texts = (
        tables.NUMERIC_STRINGS
        + tables.INVALID_NUMERIC_STRINGS
        + ["1.7e308", "-1e309", "1e-400"]
    )
    texts += [
        "".join(chars)
        for size in range(1, 6)
        for chars in itertools.product("1.-e ", repeat=size)
    ]

    def expected(text: str) -> float | None:
        is_decimal = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        )
        return float(text) if is_decimal and math.isfinite(float(text)) else None

    assert apply_column_function(spark, parse_measure, texts) == [
        expected(text) for text in texts
    ]


def test_floor_to_rounds_negative_numbers_down(spark):
    numbers = [-71.0, -1.0, -0.5, 0.0, 4.999999999999999, 5.0]
    assert apply_column_function(
        spark, lambda n: floor_to(n, 5), numbers, "double"
    ) == [-75, -5, -5, 0, 0, 5]


def test_csv_parsing_matches_csv_module(spark):
    raw_fields = [
        "",
        "a",
        " a ",
        "\\",
        'a"b',
        '""',
        '","',
        '""""',
        '"a""b"',
        '"\\"',
        '""","""',
    ]
    lines = [",".join(fields) for fields in itertools.product(raw_fields, repeat=3)]
    lines += ['a,"open, to the end', 'a,"', '"' + 'long "", ' * 50_000 + '",b']
    csv.field_size_limit(10**7)
    actual = apply_column_function(
        spark, lambda line: transform(split_raw_fields(line), unquote), lines
    )
    assert actual == [next(csv.reader([line])) for line in lines]


def test_fuzzed_payload_parsing_matches_json_module(spark):
    rng = random.Random(3)
    seed_payloads = [
        '{"a": "x\\"y\\u00e9", "b": [":", {"c": ""}], "d": -1.5}',
        '{"a": "", "b": [], "d": null}',
    ]
    payloads = set(seed_payloads)
    for _ in range(1500):
        text = rng.choice(seed_payloads)
        offset = rng.randrange(len(text) + 1)
        payloads.add(
            text[:offset]
            + rng.choice(["", *'"\\{}[],: \t1'])
            + text[offset + rng.randrange(3) :]
        )
    objects = {
        text: value
        for text in payloads
        if (value := parse_json_object(text)) is not None
    }
    non_empty = [
        text
        for text, value in objects.items()
        if any(v not in (None, "", [], {}) for v in value.values())
    ]
    df = make_payloads_df(spark, payloads)

    valid_df = with_parsed_record(df, ["a"]).filter("record IS NOT NULL")
    assert_rows_equal(valid_df.select("payload"), [(text,) for text in objects])
    assert_rows_equal(
        parse_non_empty_records(df, ["a"]).select("payload"),
        [(text,) for text in non_empty],
    )
    field_names = {name for value in objects.values() for name in value}
    expected_counts = [
        (name, sum(value.get(name) is not None for value in objects.values()))
        for name in field_names
    ]
    assert_rows_equal(infer_field_types(df).drop("field_type"), expected_counts)


def test_inferred_schema_parses_payloads(spark):
    payloads = [
        '{"n": 1, "x": 1, "s": "1", "l": [1], "o": {"k": 2}, "b": true}',
        '{"x": 2.5, "s": 2, "z": null}',
    ]
    df = make_payloads_df(spark, [*payloads, "not JSON"])
    schema = schema_from_report(infer_field_types(df), [*"blnosxz", "absent"])
    assert schema.simpleString() == (
        "struct<b:boolean,l:array<string>,n:bigint,o:map<string,string>,s:string,x:double,z:string>"
    )
    first_record = (
        make_payloads_df(spark, payloads[:1])
        .select(from_json("payload", schema))
        .first()[0]
    )
    assert tuple(first_record) == (True, ["1"], 1, {"k": "2"}, "1", 1.0, None)


def test_schema_inference_handles_many_distinct_fields(spark):
    report = infer_field_types(
        make_payloads_df(spark, [f'{{"cell_{n}": 1}}' for n in range(600)])
    )
    assert_rows_equal(report, [(f"cell_{n}", "bigint", 1) for n in range(600)])
    assert (
        schema_from_report(report, ["cell_599"]).simpleString()
        == "struct<cell_599:bigint>"
    )


def test_rejects_json_envelope_injection(spark):
    injection_payloads = [
        '{"a":"X"},null]} junk',
        '{"a":1}],"items":[{"a":"Y"}',
        '{"a":1}],"other":[{"a":"Y"}',
        '{}],"items":[{"_seal":"x"},{"a":"Y"},{"_seal":"x"}]} junk',
    ]
    assert (
        with_parsed_record(make_payloads_df(spark, injection_payloads), ["a"])
        .filter("record IS NULL")
        .count()
        == 4
    )


def test_duplicate_json_key_is_counted_once(spark):
    assert_rows_equal(
        infer_field_types(make_payloads_df(spark, ['{"a": 1, "a": 2}'])),
        [("a", "bigint", 1)],
    )


def test_disconnected_ignores_only_ascii_case_and_spaces(spark):
    statuses = [" disCONNECTED ", "Disconnected\n", "Diſconnected", "Connected", None]
    assert apply_column_function(spark, is_disconnected, statuses) == [
        True,
        False,
        False,
        False,
        None,
    ]


def test_postal_codes_are_normalized(spark):
    codes = ["08417", "8417", "8417.0", " 28001 ", "841", "empty_values", None]
    assert (
        apply_column_function(spark, mended_postal_code, codes)
        == ["08417"] * 3 + ["28001"] + [None] * 3
    )


def test_date_parts_use_utc(spark):
    timestamps = [
        tables.at("2025-06-01 23:59:59.999999"),
        tables.at("1969-12-31 23:59:59.5"),
    ]
    assert apply_column_function(spark, time.week_start, timestamps, "timestamp") == [
        date(2025, 5, 26),
        date(1969, 12, 29),
    ]
    assert apply_column_function(
        spark, time.ingest_folder, timestamps, "timestamp"
    ) == [
        "ingest_year=2025/ingest_month=06/ingest_day=01/ingest_hour=23/",
        "ingest_year=1969/ingest_month=12/ingest_day=31/ingest_hour=23/",
    ]


def test_row_size_includes_nested_values(spark):
    df = spark.sql(
        "SELECT 'é' AS `a.b`, array(1, NULL) AS list, map('k', 1D) AS map, "
        "struct(1L, string(NULL)) AS pair, double(NULL) AS nothing"
    )
    assert df.select(row_bytes(df.schema)).first()[0] == 2 + 4 + 9 + 8
