"""Schema inference and drift detection for raw files."""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrays_overlap,
    bit_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    from_csv,
    lit,
    posexplode,
    schema_of_variant,
    size,
    substr,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tarnhouse.functions.csv_text import CSV_DIALECT, positional_schema
from tarnhouse.functions.dates import parse_partition_date, parse_date
from tarnhouse.functions.json_text import decode_any_object
from tarnhouse.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER,
    is_full_match,
    narrow_to_int,
    starts_with_digit,
)
from tarnhouse.operators.csv_lines import extract_data_lines, extract_file_headers
from tarnhouse.operators.relational import with_column_once
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.runtime.scratch import materialize, materialize_with_metrics
from tarnhouse.runtime.session import session_settings
from tarnhouse.schemas import WORK_SCHEMA

# Bit flags for the types a CSV cell is compatible with. A column's mask is the bitwise AND of its cells' masks.
_INT, _BIGINT, _DOUBLE, _DATE = 1, 2, 4, 8
_TYPE_BITS_NARROWEST_FIRST = {
    "int": _INT,
    "bigint": _BIGINT,
    "double": _DOUBLE,
    "date": _DATE,
}

# Tokenizes a schema such as OBJECT<a: ARRAY<BIGINT>>: a type with an optional field name and "<", or a closing ">".
_SCHEMA_TOKEN_PATTERN = r"(?:(`(?:[^`]|``)*`|\w+): )?([A-Z]+)(<)?|>"

# Maps Spark types to JSON value kinds. All other types are numbers.
_JSON_KINDS = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "text",
    "ARRAY": "list",
    "OBJECT": "object",
}

# Field names are case-sensitive, and duplicate keys resolve to the last value.
_JSON_KEY_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_FIELD_LIST_SCHEMA = "field_path STRING, data_type STRING"


def describe_schema(df: DataFrame) -> DataFrame:
    """Flatten a DataFrame's schema to one row per leaf field, with paths like ``authorships[].author.display_name``."""
    leaves = [
        (path, data_type.simpleString())
        for path, data_type in _iter_leaf_fields(df.schema)
    ]
    return create_literal_dataframe(df.sparkSession, leaves, _FIELD_LIST_SCHEMA)


def infer_csv_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, without sampling.

    ``lines`` has ``file_name``, ``line_no`` and ``line_text``; a file's first non-blank line is its
    header. All files are inferred in the same job, and a large file is spread over many tasks.
    """
    headers, metrics = materialize_with_metrics(
        extract_file_headers(lines), "csv-headers", width=F.max(array_size("names"))
    )
    row = from_csv("line_text", positional_schema(metrics["width"] or 1), CSV_DIALECT)
    parsed = with_column_once(extract_data_lines(lines, headers), "row", row)
    cells = parsed.select(
        "file_name", posexplode(array("row.*")).alias("index", "cell")
    )
    type_masks = cells.groupBy("file_name", "index").agg(
        bit_and(_compatible_type_mask(col("cell"))).alias("fits")
    )

    candidates = (
        when(col("fits").bitwiseAND(bit) > 0, name)
        for name, bit in _TYPE_BITS_NARROWEST_FIRST.items()
    )
    columns = headers.select(
        "file_name", posexplode("names").alias("index", "column_name")
    )
    return columns.join(type_masks, ["file_name", "index"], "left").select(
        "file_name",
        (col("index") + 1).alias("position"),
        "column_name",
        coalesce(*candidates, lit("string")).alias("data_type"),
    )


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Infer the merged schema of every ``line_text`` that is a complete JSON object, as one row per leaf field.

    The distinct per-line schemas are split into field paths, and each path's type is resolved independently.
    No task holds the full schema, which is unbounded when objects have dynamic keys. Unlike Spark's
    JSON reader, this ignores top-level arrays and objects with trailing text.
    """
    with session_settings(lines.sparkSession, _JSON_KEY_SETTINGS):
        schemas = lines.select(
            schema_of_variant(decode_any_object(col("line_text"))).alias("shape")
        ).distinct()
        paths = schemas.mapInArrow(
            _extract_schema_paths, "steps ARRAY<STRING>, kind STRING"
        )
        paths = materialize(
            paths.groupBy("steps").agg(collect_set("kind").alias("kinds")), "json-paths"
        )

    def has_only_types(*type_names: str) -> Column:
        return (size("kinds") > 0) & (
            size(array_except("kinds", lit(list(type_names)))) == 0
        )

    data_type = when(has_only_types("BOOLEAN"), "boolean").when(
        has_only_types("BIGINT"), "bigint"
    )
    data_type = data_type.when(
        has_only_types("BIGINT", "DECIMAL", "DOUBLE"), "double"
    ).otherwise("string")
    leaves = paths.filter(~has_only_types("OBJECT") & ~has_only_types("ARRAY"))
    ancestor_path = explode(
        transform("steps", lambda _, depth: F.slice("steps", 1, depth))
    ).alias("above")
    mixed_type_paths = leaves.filter(
        arrays_overlap("kinds", lit(["OBJECT", "ARRAY"]))
    ).select(col("steps").alias("above"))
    mixed_type_descendants = leaves.select("steps", ancestor_path).join(
        mixed_type_paths, "above", "semi"
    )
    return leaves.join(mixed_type_descendants, "steps", "anti").select(
        substr(array_join("steps", ""), lit(2)).alias("field_path"),
        data_type.alias("data_type"),
    )


def json_field_drift(lines: DataFrame, declared_schema: str = WORK_SCHEMA) -> DataFrame:
    """Return the line count and the first and last delivery date per top-level ``field`` and value ``kind``.

    This shows when the feed added or dropped a field, which fields change type, and which ones cleaning
    skips because they are not in ``declared_schema``. ``lines`` has ``file_path`` and ``line_text``.
    """
    spark = lines.sparkSession
    with session_settings(spark, _JSON_KEY_SETTINGS):
        records = lines.select(
            parse_partition_date(col("file_path")).alias("day"),
            decode_any_object(col("line_text")).alias("record"),
        )
    fields = records.lateralJoin(spark.tvf.variant_explode(col("record").outer()))
    field_types = fields.select(
        "day", "key", substring_index(schema_of_variant("value"), "<", 1).alias("type")
    )
    kind = coalesce(
        *(when(col("type") == name, kind) for name, kind in _JSON_KINDS.items()),
        lit("number"),
    )
    return field_types.groupBy(col("key").alias("field"), kind.alias("kind")).agg(
        col("key").isin(StructType.fromDDL(declared_schema).names).alias("is_declared"),
        count("*").alias("line_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def _compatible_type_mask(cell: Column) -> Column:
    """Return the bitmask of types compatible with a cell. Empty cells yield null and do not affect inference."""
    bigint_value = cell.try_cast("bigint")
    integer_mask = (
        when(narrow_to_int(bigint_value).isNotNull(), _INT | _BIGINT | _DOUBLE)
        .when(bigint_value.isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    has_numeric_prefix = starts_with_digit(cell) | substring(cell, 1, 1).isin(
        "+", "-", "."
    )
    return when(
        cell != "",
        when(~has_numeric_prefix, 0)
        .when(is_full_match(cell, INTEGER), integer_mask)
        .when(is_full_match(cell, DECIMAL_PATTERN), _DOUBLE)
        .when(parse_date(cell).isNotNull(), _DATE)
        .otherwise(0),
    )


def _extract_schema_paths(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct paths, as ``steps`` like ``.name`` and ``[]``, and their ``kind`` (null for VOID)."""
    output_schema = pa.schema({"steps": pa.list_(pa.string()), "kind": pa.string()})
    for batch in batches:
        paths = set()
        for variant_schema in batch["shape"].drop_null().to_pylist():
            parent_path: tuple[str, ...] = ()
            for name, kind, open_bracket in re.findall(
                _SCHEMA_TOKEN_PATTERN, variant_schema
            )[1:]:
                segment = (
                    "." + name[1:-1].replace("``", "`")
                    if name.startswith("`")
                    else f".{name}" if name else "[]"
                )
                if kind:
                    paths.add(
                        ((*parent_path, segment), None if kind == "VOID" else kind)
                    )
                parent_path = (
                    (*parent_path, segment)
                    if open_bracket
                    else parent_path if kind else parent_path[:-1]
                )
        yield pa.RecordBatch.from_pylist(
            [{"steps": path, "kind": kind} for path, kind in paths], output_schema
        )


def _iter_leaf_fields(
    data_type: DataType, path: str | None = None
) -> Iterator[tuple[str, DataType]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(
                field.dataType, field.name if path is None else f"{path}.{field.name}"
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(data_type.elementType, f"{path}[]")
    else:
        yield path, data_type
