"""Strict parsing of caller-supplied JSON.

`from_json` is lenient: it accepts single quotes, ignores trailing content and coerces numbers to strings.
These helpers reject such input, and distinguish an omitted member from an explicit null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    concat,
    decode,
    from_json,
    get,
    is_variant_null,
    lit,
    map_entries,
    map_values,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillflow.functions.checks import is_not_true, holds

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches an escaped UTF-16 surrogate pair, which is how Spark writes non-BMP characters in nested JSON.
SURROGATE_PAIR_PATTERN = r"\\uD[89AB]\w\w\\uD[C-F]\w\w"

# Resumes at the previous match, skipping strings, integers and punctuation to a number with a fraction or exponent.
NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|-?[0-9]++(?![.eE]))*+)([0-9.eE+-]++)'
)


def _is_single_json_value(text: Column, prefix: str) -> Column:
    """Check whether the text is exactly one JSON value that starts with `prefix`.

    The text is parsed inside an array, followed by its own hash as a sentinel. Any trailing content either causes a
    parse failure or shifts the sentinel's position.
    """
    sentinel = xxhash64(text).cast("string")
    values = from_json(
        concat(lit("["), text, lit(","), sentinel, lit("]")),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return btrim(text, lit(" \t\r\n")).startswith(prefix) & (get(values, 1) == sentinel)


def _variant_struct_schema(names: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{name}: variant' for name in names)}>"


def parse_object_members(text: Column, names: Sequence[str]) -> Column:
    """Parse the named members into a struct of variants, or return null if the text is not a JSON object.

    Other members are ignored. For duplicate keys, the last value is used.
    """
    return when(
        _is_single_json_value(text, "{"),
        from_json(text, _variant_struct_schema(names), STRICT_JSON_OPTIONS),
    )


def parse_array_members(text: Column, names: Sequence[str]) -> Column:
    """Parse a JSON array of objects into an array of structs, with the same rules as `parse_object_members`."""
    return when(
        _is_single_json_value(text, "["),
        from_json(text, f"array<{_variant_struct_schema(names)}>", STRICT_JSON_OPTIONS),
    )


def is_omitted(member: Column) -> Column:
    """Check whether the member is absent from the object, as opposed to an explicit JSON null."""
    return member.isNull()


def has_value(member: Column) -> Column:
    """Check whether the member is present and not JSON null."""
    return member.isNotNull() & ~is_variant_null(member)


def as_string(member: Column) -> Column:
    """Return the member's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(member) == "STRING", member.cast("string"))


def as_integer(member: Column, data_type: str) -> Column:
    """Return the member's value if it is a JSON integer that fits `data_type`, otherwise null."""
    return when(schema_of_variant(member) == "BIGINT", member.try_cast(data_type))


def as_number(member: Column) -> Column:
    """Return the member as a decimal if it is a JSON number with at most ten integer digits, otherwise null."""
    return when(
        schema_of_variant(member).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        member.try_cast("decimal(38,28)"),
    )


def parse_object_entries(text: Column) -> Column:
    """Return all top-level `(key, value)` entries in input order, or null if the text is not a JSON object.

    Strings are decoded. Nested objects and arrays become compact JSON text with non-ASCII characters unescaped.
    Numeric precision is preserved: Spark would round floats to doubles, so they are parsed as strings prefixed
    with the text's hash as a marker.
    """
    marker = md5(text)
    marked_text = regexp_replace(
        text, lit(NEXT_FLOAT_PATTERN), concat(lit('$1"'), marker, lit('$2"'))
    )
    parsed = struct(
        marker.alias("mark"),
        map_entries(
            from_json(marked_text, "map<string, string>", STRICT_JSON_OPTIONS)
        ).alias("entries"),
        map_values(
            from_json(marked_text, "map<string, variant>", STRICT_JSON_OPTIONS)
        ).alias("members"),
    )

    def decode_entries(document: Column) -> Column:
        def decode_entry(entry: Column, index: Column) -> Column:
            unquoted = regexp_replace(
                entry["value"],
                concat(lit('"'), document["mark"], lit('([^"]*)"')),
                "$1",
            )
            value = replace(unquoted, document["mark"])
            member = get(document["members"], index)
            is_escaped = holds(entry["value"].contains("\\uD")) & is_not_true(
                schema_of_variant(member) == "STRING"
            )
            return entry.withField(
                "value",
                when(is_escaped, _unescape_surrogate_pairs(value)).otherwise(value),
            )

        return transform(document["entries"], decode_entry)

    # Wrap the document in a single-element array so it is parsed once rather than once per entry.
    return when(
        _is_single_json_value(text, "{"), transform(array(parsed), decode_entries)[0]
    )


def _unescape_surrogate_pairs(json_text: Column) -> Column:
    def unescape(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.rlike(SURROGATE_PAIR_PATTERN), character).otherwise(token)

    tokens = regexp_extract_all(
        json_text, lit(SURROGATE_PAIR_PATTERN + r"|\\.|[^\\]+"), 0
    )
    return array_join(transform(tokens, unescape), "")
