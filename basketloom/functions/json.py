"""Strict JSON Lines parsing.

Spark's JSON functions are permissive: they ignore content after the first value, unpack top-level
arrays and coerce numbers to strings. Quarantining malformed records requires strict validation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    left,
    lit,
    raise_error,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_CHECKSUM_FIELD = "hash of the line"

# Maps each field name to a function that extracts its value from a variant.
FieldReaders = Mapping[str, Callable[[Column], Column]]


def parse_object(line_col: str, field_readers: FieldReaders) -> Column:
    """Parse a line into a struct of the given fields, or null if it is not exactly one JSON object.

    The line is wrapped in an envelope that ends with its checksum. The parser only reaches the
    checksum if the object has no trailing content, and a line cannot spoof its own checksum.
    """
    checksum = xxhash64(line_col)
    envelope = concat(
        lit('{"records":['),
        col(line_col),
        lit('],"seal":'),
        checksum.cast("string"),
        lit("}"),
    )
    fields_ddl = ", ".join(f"`{field}`: variant" for field in field_readers)
    parsed = from_json(
        envelope,
        f"records array<struct<{fields_ddl}>>, seal bigint, fault string",
        {**STANDARD_JSON, "columnNameOfCorruptRecord": "fault"},
    )

    def extract_record(result: Column) -> Column:
        is_valid = (
            result["fault"].isNull()
            & (result["seal"] == checksum)
            & (size(result["records"]) == 1)
        )
        record = get(result["records"], 0)
        values = struct(
            *[
                reader(record[name]).alias(name)
                for name, reader in field_readers.items()
            ]
        )
        return when(is_valid & record.isNotNull(), values)

    # Bind the parsed value to a lambda variable so the line is parsed once rather than per reference.
    return transform(array(parsed), extract_record)[0]


def require_object(line_col: str, schema: StructType) -> Column:
    """Parse a line into a struct. Evaluation fails unless it is exactly one JSON object matching the schema.

    The line is parsed as the first element of an array whose second element holds the line's checksum.
    """
    checksum = xxhash64(line_col)
    envelope = concat(
        lit("["),
        col(line_col),
        lit(f',{{"{_CHECKSUM_FIELD}":'),
        checksum.cast("string"),
        lit("}]"),
    )
    envelope_schema = ArrayType(StructType(list(schema)).add(_CHECKSUM_FIELD, "long"))

    def extract_record(records: Column) -> Column:
        is_valid = (
            (size(records) == 2)
            & get(records, 0).isNotNull()
            & (get(records, 1)[_CHECKSUM_FIELD] == checksum)
        )
        message = concat(
            lit("MALFORMED_RECORD: not exactly one JSON object: "),
            left(col(line_col), lit(500)),
        )
        return when(is_valid, get(records, 0)).otherwise(raise_error(message))

    return transform(
        array(
            from_json(envelope, envelope_schema, {**STANDARD_JSON, "mode": "FAILFAST"})
        ),
        extract_record,
    )[0]


def string_value(variant: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def number_value(variant: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return when(
        schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        variant.try_cast("double"),
    )
