"""Strict, typed and case-sensitive extraction of fields from JSON objects.

Exchange payloads use keys that differ only by case, and a value's JSON type determines whether
it is valid. Each document is parsed once. That pass can coerce any value to a string, so the rare
value whose type or precision is ambiguous as a string is reparsed as a variant.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    from_json,
    get,
    inline,
    is_valid_utf8,
    json_object_keys,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tickloom.functions.numbers import AMOUNT_TYPE, NUMERIC_PATTERN
from tickloom.functions.times import parse_epoch_millis, parse_iso

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# String representations of JSON numbers, booleans, arrays and objects.
_RENDERED_NON_STRING = r'\A(?:[\[{"]|(?:[-.\dE]+|true|false)\z)'
_RENDERED_FALSY = ("false", "0", "0.0", "-0.0", "[]", "{}")

# Amounts that parse to the same value whether encoded as a JSON string or a JSON number.
_PLAIN_AMOUNT = r"\A\d+(?:\.\d{1,8})?\z"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# A token is a string literal, a brace, a bracket, a comma, or the text between them.
_TOKEN = rf'{_STRING}|[^"{{}}\[\],]++|[{{}}\[\],]'
_WITHOUT_BRACES = rf'(?:[^"{{}}]++|{_STRING})*+'
_ONLY_INNER_OBJECT = (
    rf"\A\s*\{{{_WITHOUT_BRACES}(\{{{_WITHOUT_BRACES}\}}){_WITHOUT_BRACES}\}}\s*\z"
)


@dataclass(frozen=True)
class Field:
    """A top-level JSON field. ``convert`` receives the parsed value and the raw document as a fallback."""

    name: str
    wire_type: DataType
    convert: Callable[[Column, Column], Column]


def string(name: str) -> Field:
    """Define a JSON string field that yields null for any other type."""

    def convert(text: Column, document: Column) -> Column:
        verified_string = when(_is_string(document, name), text)
        return when(text.rlike(_RENDERED_NON_STRING), verified_string).otherwise(text)

    return Field(name, StringType(), convert)


def integer(name: str) -> Field:
    return Field(name, LongType(), lambda value, _: value)


def boolean(name: str) -> Field:
    return Field(name, BooleanType(), lambda value, _: value)


def epoch_millis(name: str) -> Field:
    return Field(name, LongType(), lambda millis, _: parse_epoch_millis(millis))


def iso_timestamp(name: str) -> Field:
    """Define a timestamp field parsed from an ISO-8601 JSON string."""

    def convert(text: Column, document: Column) -> Column:
        could_be_number = length(text) == len("20240101")
        return when(~could_be_number | _is_string(document, name), parse_iso(text))

    return Field(name, StringType(), convert)


def amount(name: str) -> Field:
    """Define a decimal(20,8) field from a number or numeric string, rounded half away from zero; null on overflow."""

    def convert(text: Column, document: Column) -> Column:
        numeric_text = when(text.rlike(_PLAIN_AMOUNT), text)
        return numeric_text.when(
            text.rlike(NUMERIC_PATTERN), _as_variant(document, name).cast("string")
        ).try_cast(AMOUNT_TYPE)

    return Field(name, StringType(), convert)


def truthy_text(name: str) -> Field:
    """Define a field that reads any value as a string; null, false, empty values and numeric 0 yield null."""

    def convert(text: Column, document: Column) -> Column:
        verified_string = when(_is_string(document, name), text)
        return when(text.isin(*_RENDERED_FALSY), verified_string).when(text != "", text)

    return Field(name, StringType(), convert)


def raw_object(name: str) -> Field:
    """Define a field that extracts a nested object verbatim to preserve numeric precision; null for other types."""

    def convert(text: Column, document: Column) -> Column:
        # A JSON string can only contain quotes if they are escaped in the document.
        could_be_string = document.contains("\\") | ~text.contains('"')
        single_nested_object = nullif(
            regexp_extract(document, _ONLY_INNER_OBJECT, 1), lit("")
        )
        last_match = try_element_at(
            F.filter(
                _split_members(document), lambda member: _member_has_key(member, name)
            ),
            lit(-1),
        )
        raw_json = coalesce(
            single_nested_object,
            regexp_replace(last_match, rf"\A\s*{_STRING}\s*:\s*", ""),
        )
        return when(
            text.startswith("{") & (~could_be_string | ~_is_string(document, name)),
            raw_json,
        )

    return Field(name, StringType(), convert)


def drop_field(document: Column, name: str) -> Column:
    """Remove all top-level fields called ``name`` from a well-formed JSON object, keeping the rest verbatim."""
    remaining_members = F.filter(
        _split_members(document), lambda member: ~_member_has_key(member, name)
    )
    return concat(lit("{"), array_join(remaining_members, ","), lit("}"))


def is_single_json_value(text: Column) -> Column:
    """Check whether the text is exactly one JSON value.

    Spark stops parsing after the first value, so the text is wrapped in both an array and an object.
    Trailing content can be a valid continuation of either wrapper, but not of both.
    """

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        wrapped_json = concat(
            lit('{"body":' + prefix), text, lit(suffix + ',"closed":true}')
        )
        parsed = from_json(
            wrapped_json, "closed boolean, fault string", _STRICT_JSON_OPTIONS
        )
        return parsed.eqNullSafe(
            struct(lit(True).alias("closed"), lit(None).cast("string").alias("fault"))
        )

    return parses_when_wrapped("[", "]") & parses_when_wrapped('{"":', "}")


def is_present(name: str) -> Field:
    """Define a field that is true if the key exists, even when its value is JSON null."""

    def convert(text: Column, document: Column) -> Column:
        return text.isNotNull() | _as_variant(document, name).isNotNull()

    return Field(name, StringType(), convert)


def parse_json_object(rows: DataFrame, document: Column, **fields: Field) -> DataFrame:
    """Add one column per field, plus an ``is_object`` flag for documents that are valid UTF-8 JSON objects.

    Missing, null or malformed values yield null, as does every value in a malformed document.
    """
    text = document.cast("string")
    wire_types = {field.name: field.wire_type for field in fields.values()}
    aliases = {name: f"field_{index}" for index, name in enumerate(wire_types)}
    aliased_types = {aliases[name]: wire_type for name, wire_type in wire_types.items()}

    # Spark stops parsing after the first value. To detect trailing content, wrap the document
    # in a single-element array followed by a sentinel field.
    wrapped_json = concat(lit('{"body":['), text, lit('],"closed":true}'))
    # The cast renames fields by position, which disambiguates keys such as "e" and "E".
    parse_expr = from_json(
        wrapped_json, _wrapper_schema(wire_types), _STRICT_JSON_OPTIONS
    ).cast(_wrapper_schema(aliased_types))

    parsed, body = col("_parsed"), col("_body")
    # Revalidate when a corrupt record may be just a type mismatch, or a "]" may have closed the wrapper early.
    is_well_formed = (
        parsed["fault"].isNull() & ~text.contains("]")
    ) | is_single_json_value(text)
    field_columns = [
        field.convert(body[aliases[field.name]], text).alias(name)
        for name, field in fields.items()
    ]
    # A generator blocks predicate pushdown, so downstream filters cannot trigger a second parse.
    extracted = inline(
        array(struct(body.isNotNull().alias("is_object"), *field_columns))
    )
    return (
        rows.withColumn("_parsed", when(is_valid_utf8(text), parse_expr))
        .withColumn(
            "_body",
            when(
                parsed["closed"] & (size(parsed["body"]) == 1) & is_well_formed,
                parsed["body"][0],
            ),
        )
        .select(*rows.columns, extracted)
    )


def _wrapper_schema(body_types: dict[str, DataType]) -> StructType:
    body_schema = StructType(
        [StructField(name, data_type) for name, data_type in body_types.items()]
    )
    schema = (
        StructType().add("body", ArrayType(body_schema)).add("closed", BooleanType())
    )
    return schema.add("fault", StringType())


def _split_members(document: Column) -> Column:
    """Split a well-formed JSON object on top-level commas into raw key-value strings."""

    def is_boundary(depth: Column, token: Column) -> Column:
        return (depth == 0) | ((depth == 1) & token.isin(",", "}"))

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        position = state["place"] + 1
        boundaries = state["cuts"]
        depth_delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        boundaries = when(
            is_boundary(depth, token), array_append(boundaries, position)
        ).otherwise(boundaries)
        return struct(
            (depth + depth_delta).alias("depth"),
            position.alias("place"),
            boundaries.alias("cuts"),
        )

    def split_tokens(tokens: Column) -> Column:
        def extract_members(boundaries: Column) -> Column:
            token_slices = transform(
                boundaries,
                lambda start, i: F.slice(
                    tokens, start + 1, get(boundaries, i + 1) - start - 1
                ),
            )
            return transform(
                token_slices, lambda token_slice: array_join(token_slice, "")
            )

        initial_state = expr(
            "cast(struct(0, 0, array()) as struct<depth: int, place: int, cuts: array<int>>)"
        )
        return aggregate(
            tokens,
            initial_state,
            scan_token,
            lambda state: extract_members(state["cuts"]),
        )

    members = flatten(
        transform(array(regexp_extract_all(document, lit(_TOKEN), 0)), split_tokens)
    )
    return F.filter(members, lambda member: member.contains('"'))


def _member_has_key(member: Column, name: str) -> Column:
    return json_object_keys(concat(lit("{"), member, lit("}")))[0] == name


def _as_variant(document: Column, name: str) -> Column:
    return from_json(
        document, StructType().add(name, VariantType()), _STRICT_JSON_OPTIONS
    )[name]


def _is_string(document: Column, name: str) -> Column:
    return schema_of_variant(_as_variant(document, name)).eqNullSafe("STRING")
