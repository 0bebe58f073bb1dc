import json

import pytest

from tarnhouse.operators.schema_inference import (
    infer_csv_schemas,
    infer_json_schema,
    json_field_drift,
    describe_schema,
)
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.sources.raw_tables import read_raw_table
from tests.rows import create_raw_df
from tests.support import assert_same_rows, on_all_tables


def infer_leaf_fields(values: list, path: str = "") -> list[tuple[str, str]]:
    """Return the (path, type) of each leaf field under `path`, inferred by inspecting every value."""
    non_null = [value for value in values if value is not None]
    value_types = set(map(type, non_null))
    if value_types == {dict}:
        field_names = {name for value in non_null for name in value}
        return [
            leaf
            for name in field_names
            for leaf in infer_leaf_fields(
                [value.get(name) for value in non_null], f"{path}.{name}"
            )
        ]
    if value_types == {list}:
        return infer_leaf_fields(
            [element for value in non_null for element in value], f"{path}[]"
        )
    type_mappings = [
        ({bool}, "boolean"),
        ({int}, "bigint"),
        ({float}, "double"),
        ({int, float}, "double"),
    ]
    return (
        [
            (
                path[1:],
                next(
                    (
                        sql_type
                        for python_types, sql_type in type_mappings
                        if value_types == python_types
                    ),
                    "string",
                ),
            )
        ]
        if path
        else []
    )


def parse_json_objects(lines) -> list[dict]:
    def try_parse(line: str):
        try:
            return json.loads(line)
        except ValueError:
            return None

    return [value for value in map(try_parse, lines) if isinstance(value, dict)]


@on_all_tables
def test_infers_json_schema_from_raw_lines(spark, data_dir):
    lines_df = read_raw_table(spark, data_dir, "work_json_lines")
    assert_same_rows(
        infer_json_schema(lines_df),
        infer_leaf_fields(
            parse_json_objects(row.line_text for row in lines_df.collect())
        ),
    )


@pytest.mark.parametrize(
    "lines",
    [
        [
            '{"a": 1, "b": 1, "c": 1, "d": true, "e": ""}',
            '{"a": 2, "b": 1.0, "c": 1e3, "d": 1, "e": 1}',
        ],
        ['{"a": {"b": 1}}', '{"A": {"b": 1}}', '{"list": [{"x": 1}, {"X": 1}]}'],
        [
            '{"a": [[1], []], "b": [], "c": {}, "d": null, "e": [1, {"f": 1}], "g": [null]}',
            '{"c": {}, "g": {"h": 1}}',
        ],
        [
            '{"a.b": 1, "a b": 1, "a`b": 1, "OBJECT<": {"é": 1}, "": {"": 1}, "1": 1, "select": 1, "1e3": 1}'
        ],
        [
            '{"twice": 1, "twice": true}',
            '[{"listed": 1}]',
            '{"trailed": 1} and more',
            "{}",
        ],
    ],
)
def test_infers_json_schema_from_edge_case_documents(spark, lines):
    lines_df = create_literal_dataframe(
        spark, [(line,) for line in lines], "line_text STRING"
    )
    assert_same_rows(
        infer_json_schema(lines_df), infer_leaf_fields(parse_json_objects(lines))
    )


def test_infers_narrowest_compatible_type_for_csv_columns(spark):
    columns = {
        "int": ["+1", "-2147483648", ""],
        "bigint": ["1", "2147483648", '"3"'],
        "double": ["1", "9223372036854775808", ".5e1"],
        "date": ["2020-02-29", '""', ""],
        "string": ["2020-02-29", "1", ""],
    }
    lines = [",".join([*columns, "padded", "absent"])]
    lines += [",".join([*row, " 1"]) for row in zip(*columns.values(), strict=True)]
    rows = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]
    inferred_df = infer_csv_schemas(
        create_raw_df(spark, "crossing_csv_lines", rows)
    ).select("column_name", "data_type")
    assert dict(inferred_df.collect()) == {
        **{name: name for name in columns},
        "padded": "string",
        "absent": "string",
    }


def test_describe_schema_lists_top_level_and_nested_field_types(spark):
    field_types = dict(describe_schema(create_raw_df(spark, "works_raw", [])).collect())
    assert (
        field_types["ingest_ts"],
        field_types["authorships[].institutions[].country_code"],
    ) == ("timestamp_ntz", "string")


def test_field_drift_counts_duplicate_key_once_using_last_value(spark):
    lines = [
        {
            "file_path": "2026/01/02/a.json",
            "line_no": 1,
            "line_text": '{"id": 1, "ID": [], "id": "W1"}',
        }
    ]
    drift_df = json_field_drift(
        create_raw_df(spark, "work_json_lines", lines).repartition(2)
    )
    assert sorted(row[:4] for row in drift_df.collect()) == [
        ("ID", "list", False, 1),
        ("id", "text", True, 1),
    ]
