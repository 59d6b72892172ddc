"""Serialize and parse the wire format: one UTF-8 JSON object per reading."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermoscope import schemas

_JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

# Matches a complete or truncated JSON string. Possessive to avoid backtracking on long strings.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

# Maps variant SQL types to JSON types. Unlisted types are numbers.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def encode_reading() -> Column:
    """Serialize ``sensor_id``, ``temperature`` and ``epoch_s`` to a JSON payload."""
    fields = F.struct("sensor_id", "temperature", F.col("epoch_s").alias("timestamp"))
    return F.to_json(fields).cast("binary")


def payload_text(payload_col: str = "payload") -> Column:
    """Decode the payload as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(payload_col).cast("string"))


def decode_reading(payload_col: str = "payload") -> Column:
    """Parse the payload into a struct of its schema fields plus ``unparsed``.

    ``unparsed`` is set for both malformed JSON and valid objects with a type mismatch. The struct
    is null if the payload is blank or has content after the object, which Spark would ignore.
    """
    options = {**_JSON_OPTIONS, "columnNameOfCorruptRecord": "unparsed"}
    schema = f"{schemas.PAYLOAD_SCHEMA}, unparsed STRING"
    reading = F.from_json(F.col(payload_col).cast("string"), schema, options)
    return F.when(
        ~_may_have_trailing_content(payload_col) | is_json_object(payload_col), reading
    )


def is_json_object(payload_col: str = "payload") -> Column:
    """Check whether the payload is exactly one complete JSON object, regardless of its fields."""
    return _fields(F.col(payload_col).cast("string")).isNotNull()


def parse_json_objects(payload_col: str = "payload") -> Column:
    """Parse a JSON object or array of objects into an array of string maps."""
    text = F.col(payload_col).cast("string")
    parsed_array = _parse_complete_json(text, in_array=True)
    return F.coalesce(parsed_array, F.array(_fields(text)))


def infer_field_types(payload_col: str = "payload") -> Column:
    """Return the distinct top-level (``field_name``, ``json_type``) pairs; null for non-objects.

    Flat objects in strict JSON are parsed as variants, which is twice as fast as the lenient
    fallback needed for other payloads, such as objects with an unquoted NaN.
    """
    text = F.col(payload_col).cast("string")
    strict_types = F.when(
        ~_may_have_trailing_content(payload_col), _infer_field_types_strict(text)
    )
    return F.coalesce(strict_types, _infer_field_types_lenient(text))


def _may_have_trailing_content(payload_col: str) -> Column:
    """Check for a closing brace before the last byte, which may indicate trailing content."""
    return (
        F.substring(payload_col, 1, F.length(payload_col) - 1)
        .cast("string")
        .contains("}")
    )


def _infer_field_types_strict(text: Column) -> Column:
    json_types = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )

    def describe_field(field: Column) -> Column:
        sql_type = F.substring_index(F.schema_of_variant(field["value"]), "<", 1)
        json_type = F.coalesce(F.try_element_at(json_types, sql_type), F.lit("number"))
        return F.struct(field["key"].alias("field_name"), json_type.alias("json_type"))

    fields = F.try_variant_get(F.try_parse_json(text), "$", "MAP<STRING, VARIANT>")
    return F.transform(F.map_entries(fields), describe_field)


def _infer_field_types_lenient(text: Column) -> Column:
    """Infer each field's JSON type from the first character of its value.

    The lenient parser returns all values as strings, making ``"7"`` and ``7`` indistinguishable.
    To tell them apart, every JSON string, including keys, is prefixed with ``s`` before parsing.
    """
    prefixed_text = F.regexp_replace(text, _JSON_STRING_PATTERN, '"s$1')

    def describe_field(field: Column) -> Column:
        first_char = F.substring(field["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        name = F.substr(field["key"], F.lit(2))
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    return F.array_distinct(
        F.transform(F.map_entries(_fields(prefixed_text)), describe_field)
    )


def _fields(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a map; return null for any other input."""
    return _parse_complete_json(text, in_array=False)


def _parse_complete_json(text: Column, in_array: bool) -> Column:
    """Parse exactly one JSON object (or array of objects) into string maps; otherwise return null.

    Spark ignores trailing content after a top-level value, but not inside an array. The text is
    therefore wrapped in an array, followed by a sentinel element containing the text's hash.
    Input that closes the array early cannot forge this sentinel.
    """
    checksum = F.md5(text)
    prefix, suffix = ('[{"seal":"', '"}]') if in_array else ('{"seal":"', '"}')
    wrapped_text = F.concat(
        F.lit("["), text, F.lit(f",{prefix}"), checksum, F.lit(f"{suffix}]")
    )
    item_type = "ARRAY<MAP<STRING, STRING>>" if in_array else "MAP<STRING, STRING>"

    def unwrap_if_valid(items: Column) -> Column:
        sentinel = F.get(F.get(items, 1), 0) if in_array else F.get(items, 1)
        return F.when(
            F.try_element_at(sentinel, F.lit("seal")) == checksum, F.get(items, 0)
        )

    parsed = F.from_json(wrapped_text, f"ARRAY<{item_type}>", _JSON_OPTIONS)
    return F.get(F.transform(F.array(parsed), unwrap_if_valid), 0)
