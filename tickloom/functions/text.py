"""String cleaning and formatting of subscriber-facing labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    call_function,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    to_json,
    transform,
    upper,
)

# All Unicode whitespace characters; Spark's built-in trim only removes ASCII spaces.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

QUOTE_CURRENCY = "USDT"


def strip(text: Column | str) -> Column:
    return btrim(text, lit(_WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    return coalesce(strip(text) == "", lit(True))


def first_non_empty(*columns: Column) -> Column:
    return coalesce(*(nullif(column, lit("")) for column in columns))


def escape_html(text: Column | str) -> Column:
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def deterministic_uuid(*columns: Column | str) -> Column:
    """Hash ``columns`` into a UUID-formatted ID that is stable across task retries."""
    digest = sha2(to_json(struct(*columns)), 256)
    return regexp_replace(
        digest, r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*$", "$1-$2-$3-$4-$5"
    )


def initials(name: Column | str) -> Column:
    """Return up to two uppercase initials from a space-separated name, or ``?`` if there are none."""
    letters = array_join(
        transform(split(name, " "), lambda word: word.substr(1, 1)), ""
    )
    return first_non_empty(upper(letters).substr(1, 2), lit("?"))


def ticker(symbol: Column | str) -> Column:
    """Remove the first occurrence of the quote currency from the symbol."""
    return regexp_replace(symbol, rf"(?s)\A(.*?){QUOTE_CURRENCY}", "$1")


def price_label(numeral: Column) -> Column:
    """Format a price like ``$1,234.5``, rounding its exact decimal value half up to cents."""
    pattern = lit("$#,##0.##")
    return coalesce(
        call_function("format_number", numeral.try_cast("decimal(38,2)"), pattern),
        call_function("format_number", numeral.try_cast("double"), pattern),
    )
