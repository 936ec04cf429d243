"""Column expressions for strings and arrays. All run in the JVM, in near-linear time in the input length."""

import string
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    explode_outer,
    get,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once, even if ``body`` references it inside a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def let_all(*values: Column, body: Callable[..., Column]) -> Column:
    """Return ``body(*values)``, evaluating each value only once, as in ``let``."""
    if not values:
        return body()
    return let(values[0], lambda first: let_all(*values[1:], body=partial(body, first)))


def once(value: Column) -> Column:
    """Wrap ``value`` in a generator expression so the optimizer does not inline it into downstream filters."""
    return explode_outer(F.array(value))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def find_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sums or maxima of an array of non-negative integers in log2(n) doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda array: aggregate(
            index_range(log2(size(array)).cast("int") + 1), array, scan_step
        ),
    )


def locate_all(found: Column, gaps: Column) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each regex match.

    ``found`` holds the matched strings, and ``gaps`` holds the text split on the same pattern.
    """
    end_offsets = prefix_scan(
        transform(found, lambda value, i: length(gaps[i]) + length(value)),
        lambda a, b: a + b,
    )
    return zip_with(
        found,
        end_offsets,
        lambda value, end: struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        ),
    )
