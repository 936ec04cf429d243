"""Edge-case tests for column functions."""

import json
import random
from contextlib import suppress
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql.functions import col
from tests.support import at, collect_dicts, collect_sorted_tuples
from tickloom.functions import numbers, text, times
from tickloom.functions import json_fields as js


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        row["result"]
        for row in collect_dicts(
            df.orderBy("place").select(column_fn(col("value")).alias("result"))
        )
    ]


def assert_maps(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def assert_extracts(spark, field: js.Field, cases: dict) -> None:
    """Assert that ``field`` parses each raw JSON value in ``cases`` to its expected result."""
    df = spark.createDataFrame(
        [(value, f'{{"X": 0, "x": {value}}}') for value in cases],
        "value string, doc string",
    )
    assert {
        row["value"]: row["read"]
        for row in collect_dicts(js.parse_json_object(df, col("doc"), read=field))
    } == cases


def test_parses_only_well_formed_utf8_objects(spark):
    # Synthetic documents, deliberately malformed.
    invalid_docs = [
        b"",
        b"null",
        b'[{"s": "A"}]',
        b'"text"',
        b'{"s": "A"',
        b'{"s": "A",}',
        b'{"s": "A"} x',
    ]
    invalid_docs += [
        b'{"s": "A"}{"s": "B"}',
        b'{"s": "A"}}',
        b"{'s': 'A'}",
        b'{"s": "\xff"}',
        b'{"s": "A", "n": NaN}',
    ]
    invalid_docs += [b'{"s": "A", "n": 01}', b'{"n": "x", "s": "A", "k": tru}', None]
    invalid_docs += [
        b'{"s": "A"}],"x":[1',
        b'{"s": "A"}],"closed":true} junk',
        b'],"body":[{"s": "A"}',
    ]
    valid_docs = [
        b'{"s": "A"}',
        b' {"n": "x", "s": "A"}\n',
        b'{"s": "B", "s": "A"}',
        b'{"k": {"s": "B"}, "s": "A"}',
    ]
    valid_docs += [b'{"s": "B", "n": [], "s": "A", "k": "]"}']
    df = spark.createDataFrame(
        [(doc,) for doc in invalid_docs + valid_docs], "doc binary"
    )
    parsed_rows = collect_dicts(
        js.parse_json_object(
            df, col("doc"), symbol=js.string("s"), number=js.integer("n")
        )
    )
    assert {row["doc"]: (row["is_object"], row["symbol"]) for row in parsed_rows} == {
        **dict.fromkeys(invalid_docs, (False, None)),
        **dict.fromkeys(valid_docs, (True, "A")),
    }


def test_parser_matches_stdlib_json_on_fuzzed_documents(spark):
    # Fuzz a single synthetic event with random mutations.
    event = r'{"n": 12, "k": {"s": [1.5, null, "\u00e9"]}, "s": "A", "N": true}'
    rng = random.Random(8)
    fragments = ["", "", *'{}[]",:\\ 0e-\t', "},", '},"x":{', event]
    documents = set()
    for _ in range(6_000):
        mutated = event
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:offset]
                + rng.choice(fragments)
                + mutated[offset + rng.choice([0, 1, 1, 5, 99]) :]
            )
        documents.add(mutated)

    def parse_with_stdlib(document: str) -> tuple:
        with suppress(ValueError, AttributeError):
            symbol, number = map(json.loads(document).get, "sn")
            return (
                True,
                symbol if type(symbol) is str else None,
                number if type(number) is int else None,
            )
        return False, None, None

    df = spark.createDataFrame([(document,) for document in documents], "doc string")
    parsed_rows = collect_sorted_tuples(
        js.parse_json_object(
            df, col("doc"), symbol=js.string("s"), number=js.integer("n")
        )
    )
    assert [row for row in parsed_rows if row[1:] != parse_with_stdlib(row[0])] == []


def test_strings_must_be_json_strings(spark):
    strings = {
        '"A "': "A ",
        '""': "",
        '"12"': "12",
        '"true"': "true",
        '"[x"': "[x",
        r'"é"': "é",
    }
    assert_extracts(
        spark,
        js.string("x"),
        {**strings, **dict.fromkeys(["12", "1.5", "true", "null", "[]", "{}"])},
    )


def test_integers_must_be_json_integers(spark):
    invalid_cases = dict.fromkeys(
        ['"7"', "7.0", "7e0", "true", "99999999999999999999", '""']
    )
    assert_extracts(
        spark,
        js.integer("x"),
        {"7": 7, "-9007199254740993": -9007199254740993, **invalid_cases},
    )
    assert_extracts(
        spark,
        js.epoch_millis("x"),
        {"1704067201500": at(1.5), "9000000000000000000": None},
    )
    assert_extracts(spark, js.boolean("x"), {"false": False, '"true"': None, "1": None})


def test_amounts_preserve_precision_and_round_half_away_from_zero(spark):
    amounts = {
        '"1.5"': "1.5",
        "2": "2",
        '"1e3"': "1000",
        '" -0.000000005 "': "-0.00000001",
        "0.000000004999999999999999999": "0",
        "999999999999.99999999": "999999999999.99999999",
    }
    invalid_values = [
        '"NaN"',
        '"x"',
        '""',
        '"1,5"',
        '"1d"',
        '"1000000000000"',
        '"1e-999999999"',
        "true",
        "[1]",
        "1e999",
    ]
    expected = {
        **{raw: Decimal(value) for raw, value in amounts.items()},
        **dict.fromkeys(invalid_values),
    }
    assert_extracts(spark, js.amount("x"), expected)


def test_truthy_text_distinguishes_string_zero_from_numeric_zero(spark):
    falsy = dict.fromkeys(
        ["0", "0.00", "-0", "0e3", "false", "null", '""', "[ ]", "{}"]
    )
    truthy = {'"0"': "0", '"false"': "false", "1.5": "1.5", "[0]": "[0]"}
    assert_extracts(spark, js.truthy_text("x"), {**falsy, **truthy})


def test_raw_object_rejects_json_encoded_strings(spark):
    cases = {
        '{"a": 1.10}': '{"a": 1.10}',
        "{}": "{}",
        '"{}"': None,
        r'"{\"a\": 1}"': None,
        "[{}]": None,
    }
    assert_extracts(spark, js.raw_object("x"), cases)


def test_iso_timestamps_default_to_utc(spark):
    cases = {
        "2024-01-01T00:00:01.000002Z": at(1.000002),
        "2024-01-01T05:30:01+05:30": at(1),
        "2024-01-01T01:00:01+0100": at(1),
        "2023-12-31T23:01-01:00": at(60),
        "2024-01-01 00:00:01.5": at(1.5),
        "2024-01-01T00:02": at(120),
        "2024-01-01": at(0),
        "20240101T000001Z": at(1),
        "2024-01-01T00:00:01,5Z": at(1.5),
        "20240101T02+01": at(3_600),
        "2024-W01-2T00:00": at(86_400),
    }
    invalid_cases = dict.fromkeys(
        ["2024", "12:30:00", "now", "2024-02-30T00:00:00Z", "1704067200", "", None]
    )
    invalid_cases |= dict.fromkeys(["2024-0101", "2024-W53-1", "20240101T25"])
    assert_maps(spark, times.parse_iso, {**cases, **invalid_cases})
    assert_extracts(
        spark, js.iso_timestamp("x"), {'"20240101"': at(0), "20240101": None}
    )


def test_time_labels_are_in_utc(spark):
    after_epoch = datetime(2024, 3, 5, 0, 7, 1, 250, UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    assert_maps(
        spark,
        times.date_label,
        {after_epoch: "Mar 5, 00:07", before_epoch: "Dec 31, 23:59"},
        "timestamp",
    )
    assert_maps(
        spark,
        times.format_iso,
        {ts: ts.isoformat() for ts in (after_epoch, before_epoch)},
        "timestamp",
    )


def test_midpoint_rounds_up():
    assert times.midpoint(at(0), at(0.000003)) == at(0.000002)
    assert times.midpoint(at(0), at(4)) == at(2)


def test_rounded_mean_avoids_double_rounding(spark):
    cases = [
        ("0.00000001", 2),
        ("-0.00000003", 2),
        ("4.99999999", 10**9),
        ("-999999999999999.99999999", 7001),
    ]
    cases = [(Decimal(total), count) for total, count in cases]
    with localcontext(prec=60):
        expected = {
            case: (case[0] / case[1]).quantize(Decimal("1e-8"), ROUND_HALF_UP)
            for case in cases
        }
    data_type = "struct<total:decimal(31,8),size:bigint>"
    assert_maps(
        spark,
        lambda case: numbers.rounded_mean(case["total"], case["size"]),
        expected,
        data_type,
    )


def test_text_formatting_functions(spark):
    names = {
        "ada  vale lee": "AV",
        " ": "?",
        "": "?",
        "a\tb": "A",
        "ßeta x": "SS",
        "𝒜 (x)": "𝒜(",
    }
    assert_maps(spark, text.initials, names)
    assert_maps(
        spark, text.ticker, {"VELQUSDT": "VELQ", "USDTXUSDT": "XUSDT", "ABC": "ABC"}
    )
    prices = {
        "1234.50": "$1,234.5",
        "1.005": "$1.01",
        "0.004": "$0",
        "999.995": "$1,000",
        "1.5E3": "$1,500",
    }
    assert_maps(spark, text.price_label, prices)
    assert_maps(spark, text.escape_html, {'<a> &lt; "': '&lt;a&gt; &amp;lt; "'})
    assert_maps(spark, text.is_blank, {None: True, " \t\r\n\u00a0": True, " x ": False})
