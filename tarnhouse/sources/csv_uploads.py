"""Readers for uploaded CSV files whose columns and column order may vary from file to file."""

import csv
import io
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    floor,
    get,
    lit,
    posexplode,
    sequence,
)

from tarnhouse.functions.csv_text import CSV_DIALECT, positional_schema
from tarnhouse.functions.numbers import to_double, to_int
from tarnhouse.runtime.scratch import materialize
from tarnhouse.runtime.task_files import resolve_arrow_path

# Maps the expected crossing upload headers (lowercase, in their usual order) to raw table columns.
CROSSING_HEADERS = {
    "port name": "port_name",
    "state": "state",
    "port code": "port_code",
    "border": "border",
    "date": "date_text",
    "measure": "measure",
    "value": "value_text",
    "latitude": "latitude",
    "longitude": "longitude",
    "point": "point_text",
}

# Column metadata key that stores the source header.
UPLOAD_NAME = "upload_name"

# Rows are joined to their header by file and chunk of this size, so a large upload does not skew the join.
BYTES_PER_STRETCH = 2**27


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV files that share a header. If ``schema`` is omitted, it is inferred in an extra pass."""
    return spark.read.options(**CSV_DIALECT).csv(
        path, schema, header=True, inferSchema=schema is None
    )


def read_uploads(
    spark: SparkSession, path: str, known: dict[str, str] | None = None
) -> DataFrame:
    """Read CSV files with differing headers into string columns: the ``known`` headers first, then any others.

    Spark's CSV reader applies one header to all files and would misalign reordered columns. Fields are
    therefore read by position and mapped to columns using each file's own header. Header matching is
    case-insensitive, and known headers also match with padding or underscores. Empty and missing fields are null,
    and extra fields are ignored. Spark's warning that a header does not match the positional schema is expected.
    """
    known = known or {}
    headers_df = materialize(
        _scan_file_headers(spark, path, list(known)), "csv-headers"
    )
    header_fields_df = headers_df.select(posexplode("names").alias("index", "name"))
    header_positions = sorted(
        header_fields_df.groupBy("name")
        .agg(F.max("index").alias("index"))
        .select("index", "name")
        .collect()
    )
    column_mapping = known | normalize_column_names(
        [name for _, name in header_positions if name not in known],
        taken=[*known, *known.values()],
    )

    indexes = array(
        *((array_position("names", name) - 1).cast("int") for name in column_mapping)
    )
    chunk_index = explode(sequence(lit(0), floor(col("size") / BYTES_PER_STRETCH)))
    layouts_df = headers_df.select(
        "file", indexes.alias("indexes"), chunk_index.alias("stretch")
    )

    schema = positional_schema(
        header_positions[-1]["index"] + 1 if header_positions else 1
    )
    raw_df = spark.read.options(**CSV_DIALECT, recursiveFileLookup=True).csv(
        path, schema, header=True
    )
    keyed_df = raw_df.select(
        col("_metadata.file_path").alias("file"),
        floor(col("_metadata.file_block_start") / BYTES_PER_STRETCH).alias("stretch"),
        array(*raw_df.columns).alias("cells"),
    )
    return keyed_df.join(layouts_df, ["file", "stretch"]).select(
        *(
            get("cells", col("indexes")[position]).alias(
                name, metadata={UPLOAD_NAME: header}
            )
            for position, (header, name) in enumerate(column_mapping.items())
        )
    )


def read_crossing_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read crossing uploads into the raw table's columns, followed by any unknown columns as strings."""
    coordinate_columns = {
        name: to_double(col(name)) for name in ("latitude", "longitude")
    }
    return read_uploads(spark, path, CROSSING_HEADERS).withColumns(
        {"port_code": to_int(col("port_code"), "bigint"), **coordinate_columns}
    )


def upload_headers(spark: SparkSession, path: str) -> set[str]:
    """Return the distinct lowercase headers across all crossing uploads."""
    names_df = (
        _scan_file_headers(spark, path, list(CROSSING_HEADERS))
        .select(explode("names"))
        .distinct()
    )
    return {name for (name,) in names_df.collect()}


def normalize_column_names(
    headers: Sequence[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each lowercase header to a unique name that needs no SQL quoting: ``lane no.`` becomes ``lane_no``.

    A name that is already taken or collides with another header gets a numeric suffix.
    """
    taken, names = set(taken), {}
    for header in sorted(
        headers, key=lambda header: (header != _snake_case(header), header)
    ):
        base_name = _snake_case(header) or "column"
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        names[header] = next(name for name in candidates if name not in taken)
        taken.add(names[header])
    return {header: names[header] for header in headers}


def _snake_case(header: str) -> str:
    return re.sub(r"[\W_]+", "_", header).strip("_")


def _scan_file_headers(
    spark: SparkSession, path: str, known: Sequence[str]
) -> DataFrame:
    """Return each ``file`` with its ``size`` and header ``names``. Tasks stop reading a file after its header."""
    listing_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    files_df = listing_df.select(
        col("_metadata.file_path").alias("file"), col("length").alias("size")
    )
    return files_df.mapInArrow(
        partial(_read_headers, known=known),
        "file STRING, size BIGINT, names ARRAY<STRING>",
    )


def _read_headers(
    batches: Iterable[pa.RecordBatch], known: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [
            _parse_header_names(_read_header_line(unquote(file)), known)
            for file in batch["file"].to_pylist()
        ]
        yield batch.append_column("names", pa.array(names, pa.list_(pa.string())))


def _read_header_line(uri: str) -> str:
    """Return the line Spark treats as the header: the first that is not only spaces and control characters."""
    fs, path = resolve_arrow_path(uri)
    with io.TextIOWrapper(fs.open_input_stream(path), "utf-8-sig", "replace") as lines:
        return next((line.rstrip("\n") for line in lines if max(line) > " "), "")


def _parse_header_names(line: str, known: Sequence[str]) -> list[str]:
    """Parse a header line into lowercase names, normalizing known headers and numbering duplicates.

    A line with a numeric field and no known header is data. It yields no names, so its file's rows are all null.
    """
    fields = [field.lower() for field in next(csv.reader([line]), [])]
    names: list[str] = []
    for field in fields:
        normalized = re.sub(r"[\s_]+", " ", field).strip()
        name = normalized if normalized in known and normalized not in fields else field
        candidates = (f"{name} ({suffix})" for suffix in count(2))
        names.append(
            next(
                candidate for candidate in candidates if candidate not in names + fields
            )
            if name in names
            else name
        )
    is_data_row = not set(names) & set(known) and any(
        re.fullmatch(r"[-+]?\d+(\.\d+)?", field) for field in fields
    )
    return [] if is_data_row else names
