"""Strict JSON parsing with Spark's built-in parser.

``from_json`` stops after the first value, so it accepts ``{"a": 1} junk``, and it ignores some
syntax errors. The functions here accept exactly one well-formed value, while still parsing a typical
message only once.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    is_valid_utf8,
    isnotnull,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    translate,
    trim,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from kerbside.functions.cleaning import finite_or_null
from kerbside.schema import STRING, layout

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_COLUMN = "_flaw"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([-+.0-9eE]++)'
# Numbers that a round trip through a double reformats: exponents, trailing decimal zeros, many digits, or -0.
_REFORMATTED_NUMBER = r"[:,\[]\s*+(?=[-0-9])(?:-0|-?(?:[\d.]+[eE][-+\d]+|\d+\.\d+0|\d{8,}\.\d+|0\.000\d+|[\d.]{17,}))\s*[,}\]]"
# A Unicode noncharacter, reserved for internal use such as this.
_NUMBER_MARKER = "\ufdd0"
# A number format with enough decimal places for the smallest double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339
_JSON_TYPE_BY_CODE = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "0": "number",
    "n": "null",
}

# JSON whitespace, and the line breaks that JSON allows inside strings.
WHITESPACE = " \t\r\n"
_UNICODE_LINE_BREAKS = "\u0085\u2028\u2029"


def is_valid_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type, in valid UTF-8. Never null.

    The text is valid if ``[<text>,<sentinel>]`` parses as a two-element array ending with the
    sentinel. The sentinel is a hash of the text, so the input cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), try_validate_utf8(text), lit(","), sentinel, lit("]"))
    return F.slice(
        from_json(wrapped, ArrayType(STRING), _STRICT_JSON_OPTIONS), 2, 2
    ).eqNullSafe(array(sentinel))


def starts_with_json_object(text: Column) -> Column:
    """Return whether the text starts with an opening brace, ignoring leading whitespace."""
    return text.rlike(rf"\A[{WHITESPACE}]*\{{")


def _ends_at_first_brace(text: Column) -> Column:
    # Slicing bytes is several times faster than slicing characters or matching a regex.
    prefix = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    return text.endswith("}") & ~prefix.contains("}")


def _reading(json: Column, schema: StructType) -> Column:
    """Parse the first object into ``schema``, plus a corrupt-record field that is set only on a parse error."""
    parse_schema = StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, STRING)])
    return from_json(
        json,
        parse_schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )


def _with_parsed_json(
    df: DataFrame, name: str, text: Column, parsed: Column
) -> DataFrame:
    """Add ``parsed``, a ``_reading`` result, as the column ``name``; null unless the text is one JSON object."""
    parsed_df = df.withColumn("_reading", parsed)
    parsed = col("_reading")
    # Fast path: an object that parsed without errors has no trailing content if its first closing
    # brace ends the text. Only the few remaining texts are parsed again.
    is_simple = (
        parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & text.startswith("{")
        & _ends_at_first_brace(text)
    )
    is_object = when(is_simple, is_valid_utf8(text)).otherwise(
        starts_with_json_object(text) & is_valid_json(text)
    )
    # Unlike a plain column, a generator stops Spark from inlining the parse into every downstream filter.
    return parsed_df.select(
        *df.columns, explode_outer(when(is_object, array(parsed))).alias(name)
    )


def with_json_struct(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Add the struct column ``name`` with the top-level fields in ``schema``; null unless the text is one JSON object.

    Field names are case-sensitive, and a type mismatch nulls only the affected field.
    """
    return _with_parsed_json(df, name, text, _reading(text, schema))


def with_json_fields(
    df: DataFrame,
    text: Column,
    fields: Mapping[str, StructField],
    in_decimals: Collection[str] = (),
) -> DataFrame:
    """Add one column for each of the top-level ``fields``; all are null unless the text is one JSON object.

    This extends ``with_json_struct`` in two ways. A number parsed as a string keeps its original
    formatting, except that exponents are expanded in the ``in_decimals`` columns. For duplicate keys,
    the last value wins even if it has the wrong type. Only the few texts with a number that the
    parser would reformat, or with a type mismatch, are parsed again.
    """
    string_fields = {
        name: field for name, field in fields.items() if field.dataType == STRING
    }
    numeric_fields = {
        name: field for name, field in fields.items() if name not in string_fields
    }
    values = {name: col("_read")[field.name] for name, field in fields.items()}
    parsed_df = with_json_struct(df, "_read", text, StructType(list(fields.values())))

    def with_reparsed(
        name: str, condition: Column, json: Column, target_fields: Iterable[StructField]
    ) -> DataFrame:
        reparsed = _reading(json, StructType(list(target_fields)))
        return parsed_df.withColumn(
            name, explode_outer(when(isnotnull("_read") & condition, array(reparsed)))
        )

    if string_fields:
        parsed_df = with_reparsed(
            "_spelled",
            text.rlike(_REFORMATTED_NUMBER),
            _mark_numbers(text),
            string_fields.values(),
        )
        for name, field in string_fields.items():
            marked = col("_spelled")[field.name]
            unmarked = (
                _unmark_numbers_as_decimals(marked)
                if name in in_decimals
                else _unmark_numbers(marked)
            )
            values[name] = when(marked != values[name], unmarked).otherwise(
                values[name]
            )
    if numeric_fields:
        variant_fields = (
            StructField(field.name, VariantType()) for field in numeric_fields.values()
        )
        parsed_df = with_reparsed(
            "_last",
            col("_read")[_CORRUPT_RECORD_COLUMN].isNotNull(),
            text,
            variant_fields,
        )
        for name, field in numeric_fields.items():
            type_pattern = (
                "^BIGINT"
                if isinstance(field.dataType, IntegralType)
                else "^(BIGINT|DECIMAL|DOUBLE)"
            )
            is_type_mismatch = ~schema_of_variant(col("_last")[field.name]).rlike(
                type_pattern
            )
            values[name] = when(is_type_mismatch, None).otherwise(values[name])
    return parsed_df.withColumns(values).drop("_read", "_spelled", "_last")


def _mark_numbers(json: Column) -> Column:
    """Wrap each number of well-formed JSON in a marked string so the parser does not reformat it."""
    return regexp_replace(json, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"')


def _unmark_numbers(value: Column) -> Column:
    return regexp_replace(
        value, f'"?{_NUMBER_MARKER}([-+.0-9eE]+){_NUMBER_MARKER}"?', "$1"
    )


def _unmark_numbers_as_decimals(value: Column) -> Column:
    """Like ``_unmark_numbers``, but expand scientific notation to a plain decimal if the number fits in a double."""
    number = regexp_extract(
        value, rf"\A{_NUMBER_MARKER}([-.0-9]+[eE][-+0-9]+){_NUMBER_MARKER}\z", 1
    ).try_cast("double")
    return coalesce(
        call_function(
            "format_number", finite_or_null(number), lit(_PLAIN_DECIMAL_FORMAT)
        ),
        _unmark_numbers(value),
    )


def _prefix_strings_with_space(json: Column) -> Column:
    """Prefix every string with a space so that "12" and 12 stay distinguishable when parsed as strings."""
    # Without escape sequences, inserting a space after each quote is sufficient and much faster.
    prefixed = regexp_replace(json, _STRING_LITERAL, '" $1"')
    return when(json.contains("\\"), prefixed).otherwise(
        replace(json, lit('"'), lit('" '))
    )


def _restore_json(marked: Column, spaced: Column) -> Column:
    """Rebuild a value's JSON from two parses: one with marked numbers and one with space-prefixed strings."""
    quoted = regexp_extract(to_json(array(marked)), r"(?s)\[(.*)]", 1)
    return when(spaced.startswith(" "), quoted).otherwise(
        coalesce(_unmark_numbers(marked), lit("null"))
    )


def split_json_array(json: Column) -> Column:
    """Split a well-formed JSON array into one JSON string per element, preserving number formatting."""
    parsed_arrays = (
        from_json(preprocess(json), ArrayType(STRING))
        for preprocess in (_mark_numbers, _prefix_strings_with_space)
    )
    return zip_with(*parsed_arrays, _restore_json)


def members(json: Column) -> Column:
    """Return a well-formed JSON object's members in order as (``name``, ``json``) structs, keeping duplicate keys."""
    map_type = MapType(STRING, STRING)
    marked, spaced = (
        from_json(preprocess(json), map_type)
        for preprocess in (_mark_numbers, _prefix_strings_with_space)
    )

    def build_member(entry: Column, spaced_value: Column) -> Column:
        return struct(
            entry["key"].alias("name"),
            _restore_json(entry["value"], spaced_value).alias("json"),
        )

    return zip_with(map_entries(marked), map_values(spaced), build_member)


def with_json_shape(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add the column ``name`` with the object's top-level keys and a one-character type code for each.

    Objects that differ only in their values have the same shape. The shape is null for non-objects.
    """
    # The parser reports corrupt records only for structs, so the object is wrapped as a struct field.
    envelope = concat(lit('{"entries":'), _prefix_strings_with_space(text), lit("}"))
    parsed_df = _with_parsed_json(
        df, name, text, _reading(envelope, layout(entries=MapType(STRING, STRING)))
    )
    entries = col(name)["entries"]
    first_chars = array_join(
        transform(map_values(entries), lambda value: value.substr(1, 1)), "", "n"
    )
    # A number that overflows a double is parsed as "Infinity", quotes included.
    type_codes = translate(first_chars, 'f"-123456789', "t00000000000")
    shape = struct(map_keys(entries).alias("names"), type_codes.alias("marks"))
    return parsed_df.select(*df.columns, when(entries.isNotNull(), shape).alias(name))


def parse_shape_fields(shape: Column) -> Column:
    """Convert a shape to an array of (field_name, json_type), keeping the last occurrence of a duplicate key."""
    names = shape["names"]
    type_by_code = map_from_arrays(
        lit(list(_JSON_TYPE_BY_CODE)), lit(list(_JSON_TYPE_BY_CODE.values()))
    )

    def build_field(name: Column, index: Column) -> Column:
        field = struct(
            substr(name, lit(2)).alias("field_name"),
            type_by_code[substr(shape["marks"], index + 1, lit(1))].alias("json_type"),
        )
        return when(
            ~array_contains(F.slice(names, index + 2, size(names)), name), field
        )

    return array_compact(transform(names, build_field))


def on_one_line(json: Column) -> Column:
    """Remove or escape line breaks in well-formed JSON. It is not re-serialised, so number formatting is preserved."""
    # Raw CR and LF can only appear between tokens, and Unicode line breaks only inside strings.
    replacements = dict.fromkeys("\r\n", "") | {
        char: f"\\u{ord(char):04x}" for char in _UNICODE_LINE_BREAKS
    }
    single_line, has_line_break = json, lit(False)
    for char, replacement in replacements.items():
        single_line = replace(single_line, lit(char), lit(replacement))
        has_line_break |= json.contains(char)
    return trim(when(has_line_break, single_line).otherwise(json))
