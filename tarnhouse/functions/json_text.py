"""JSON parsing and serialization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tarnhouse.functions.binding import let

# Include null fields and write timestamps with microsecond precision.
ENCODING_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_CHECKSUM_FIELD = "text_hash"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def is_blank(text: Column) -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return text.rlike(r"^\s*+\z")


def _wrap_in_envelope(text: Column) -> Column:
    """Wrap ``text`` in a JSON envelope so that trailing content can be detected.

    Spark's parsers stop after the first value and would accept ``{"id": 1} trailing text``. The envelope makes the
    input the first of two array elements, so trailing content either causes a syntax error or shifts the second
    element. That element holds a checksum of the input, so the input cannot forge it.
    """
    checksum = xxhash64(text).cast("string")
    return concat(
        lit('{"values":['), text, lit(f',{{"{_CHECKSUM_FIELD}":'), checksum, lit("}]}")
    )


def parse_json_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` into a struct of ``fields_ddl``, or return null unless it is exactly one JSON object.

    Missing fields and type mismatches become null. Unknown fields are skipped without being deserialized.
    """
    envelope = _wrap_in_envelope(text)
    schema = (
        f"values ARRAY<STRUCT<{fields_ddl}, {_CHECKSUM_FIELD} BIGINT>>, fault STRING"
    )

    def extract_object(parsed: Column) -> Column:
        # A corrupt record may be a syntax error or just a type mismatch. Only these few records are reparsed.
        is_well_formed = parsed["fault"].isNull() | try_parse_json(envelope).isNotNull()
        checksum_matches = get(parsed["values"], 1)[_CHECKSUM_FIELD] == xxhash64(text)
        return when(
            checksum_matches & is_well_formed,
            get(parsed["values"], 0).dropFields(_CHECKSUM_FIELD),
        )

    return let(from_json(envelope, schema, _STRICT_JSON_OPTIONS), extract_object)


def decode_any_object(text: Column) -> Column:
    """Parse ``text`` into a variant with all its fields, or return null unless it is exactly one JSON object."""

    def extract_object(parsed: Column) -> Column:
        checksum_matches = try_variant_get(
            parsed, f"$.values[1].{_CHECKSUM_FIELD}", "bigint"
        ) == xxhash64(text)
        return when(
            text.rlike(r"^\s*+\{") & checksum_matches,
            try_variant_get(parsed, "$.values[0]", "variant"),
        )

    return let(try_parse_json(_wrap_in_envelope(text)), extract_object)


def encode_object(*columns: Column | str) -> Column:
    """Serialize the columns as a single-line JSON object."""
    return to_json(struct(*columns), ENCODING_OPTIONS)
