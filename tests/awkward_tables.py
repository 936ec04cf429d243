"""Generate a small synthetic dataset covering the edge cases that the input schemas allow.

It includes near-identical symbols, negative and zero amounts, exact ties, timestamps on window boundaries
and across midnight, corrupted payloads, and lists with null, duplicate and unknown ids.
"""

import json
import random
from decimal import Decimal
from pathlib import Path

from tests.support import (
    QUOTE_TOPIC,
    TRADE_TOPIC,
    append_table_file,
    at,
    quote,
    quote_event,
    topic_record,
    trade,
    trade_event,
)
from tickloom.sources.schemas import INPUT_TABLES

SYMBOLS = ["VELQUSDT"] * 5 + [
    "VELQUSDT ",
    "velqusdt",
    "",
    "ORZAUSDT",
    "USDTØUSDT",
    "1000X",
    "Ａ",
    "\U0001d49c",
]
PRICES = ["10.1", "14.1", "14.1", "10.1", "12.345", "0.00000001", "0", "-3", "25.005"]
QUANTITIES = ["1", "1", "2", "0", "0", "-1", "0.00000001", "99999.5"]
SPREADS = ["0.01", "0.01", "0.05", "0.09", "0.000005", "0", "-0.01"]
TEXTS = ["", " \t", "Belø <b> & 100%", "a_b  c", 'Ünï "q"\n', "Same", "same"]
MALFORMED_VALUES = [None, "x", "", "NaN", "9,9", 7, 2.5, True, False, 0, [], ["1"], {}]
CHANGE_OPERATIONS = [
    "create",
    "create",
    "delete",
    "patch",
    "assign",
    "unassign",
    "subscribe",
    "unsubscribe",
    "Create",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.pick = self.chance.choice

    def moment(self) -> float:
        return (
            86_400
            + 10 * self.chance.randrange(-130, 130)
            + self.pick([0, 0, -0.000001, 0.001, 5, 7.25])
        )

    def ids(self, prefix: str, length_bound: int = 9) -> list:
        return [
            self.pick([None, *(f"{prefix}{i}" for i in range(24))])
            for _ in range(self.chance.randrange(length_bound))
        ]

    def email(self) -> str:
        return self.pick(
            ["{}@desk.test", "{}@DESK.test", " {}@desk.test", "Ø{}", "ø{}"]
        ).format(self.pick("abcd"))

    def event(self, is_trade: bool) -> dict:
        seconds = self.moment()
        event_id = self.chance.randrange(4)
        if is_trade:
            event_type = self.pick(["trade", "trade", "aggTrade", "other"])
            event = trade_event(
                seconds,
                self.pick(PRICES),
                self.pick(QUANTITIES),
                e=event_type,
                t=event_id,
                a=event_id,
                f=1,
            )
        else:
            event = quote_event(
                seconds, self.pick(PRICES), self.pick(PRICES), u=event_id
            )
        event["s"] = self.pick(SYMBOLS)
        if self.chance.random() < 0.3:
            event[self.pick([*event, "symbol", "price"])] = self.pick(MALFORMED_VALUES)
        return event

    def trades(self) -> list[dict]:
        rows = [
            trade(seconds, self.pick(PRICES), self.pick(QUANTITIES), self.pick(SYMBOLS))
            | {
                "ingestion_timestamp": at(seconds + self.pick([0, 0, 10, -10, 400])),
                "event_type": self.pick(["trade", "trade", "aggTrade", "Trade"]),
                "trade_id": self.chance.randrange(-70, 200),
                "first_trade_id": (first_id := self.pick([None, -(2**62), *range(40)])),
                "last_trade_id": self.pick(
                    [None, 2**62, first_id, first_id, (first_id or 0) + 2, 3]
                ),
            }
            for seconds in (self.moment() for _ in range(2_000))
        ]
        return list(
            {
                (row["event_time"], row["symbol"], row["trade_id"]): row for row in rows
            }.values()
        )

    def book_ticker(self) -> list[dict]:
        bids = (Decimal(self.pick(PRICES)) for _ in range(2_000))
        return [
            quote(
                self.moment(),
                bid,
                bid + Decimal(self.pick(SPREADS)),
                self.pick(SYMBOLS),
            )
            for bid in bids
        ]

    def topic_log(self) -> list[dict]:
        rows = []
        for offset in self.chance.sample(range(4_000), 2_000):
            topic = self.pick([TRADE_TOPIC] * 5 + [QUOTE_TOPIC] * 4 + ["Market.Trades"])
            payload = self.pick(
                [self.event(topic != QUOTE_TOPIC)] * 30
                + [None, b"", b"[]", b'{"s": "\xff"}']
            )
            rows.append(
                topic_record(
                    self.moment(),
                    payload,
                    topic,
                    log_offset=offset,
                    partition_no=self.pick([0, 0, 7]),
                )
            )
        return rows + rows[:200]

    def feed_frames(self) -> list[dict]:
        rows = []
        for seq in range(800):
            stream_type = self.pick(
                ["trade", "aggTrade", "bookTicker", "bookTicker", "BOOKTICKER"]
            )
            frame = {
                "stream": f"{self.pick(SYMBOLS).lower()}@{stream_type}",
                "data": self.event("rade" in stream_type),
            }
            frame = self.pick(
                [frame] * 9
                + [
                    frame["data"],
                    {**frame, self.pick(list(frame)): self.pick(MALFORMED_VALUES)},
                ]
            )
            rows.append(
                {
                    "frame_seq": seq,
                    "received_at": at(self.moment()),
                    "frame": json.dumps(frame),
                }
            )
        return rows

    def signal_fields(self) -> dict:
        thresholds = [None, 0.0, 2.0, -1.0, 3.0]
        return {
            **{
                "symbol": self.pick(SYMBOLS),
                "ticker": "T",
                "enabled": self.pick([True, True, False, None]),
            },
            **{
                "threshold_vol": self.pick(thresholds),
                "threshold_spread": self.pick(thresholds),
            },
        }

    def listed(self, entity: str, index: int) -> dict:
        return {
            f"{entity}_id": f"{entity}{index}",
            "seq": -index,
            "name": self.pick(TEXTS),
        }

    def signals(self) -> list[dict]:
        return [self.listed("signal", i) | self.signal_fields() for i in range(16)]

    def members(self) -> list[dict]:
        tags = [None, [], ["a", None, "a"]]
        return [
            self.listed("member", i) | {"email": self.email(), "tags": self.pick(tags)}
            for i in (*range(16), 99)
        ]

    def member_groups(self) -> list[dict]:
        return [
            self.listed("group", i)
            | {"signal_ids": self.ids("signal"), "member_ids": self.ids("member")}
            for i in range(12)
        ]

    def member_uploads(self) -> list[dict]:
        headers = ["name,email", "\ufeffMAIL , Full Name", "email,email", "username"]
        lines = [
            f"{self.email()},{self.pick([*TEXTS, self.email()])}" for _ in range(40)
        ]
        return [
            {
                "upload_id": -i,
                "csv_text": "\r\n".join(
                    [self.pick(headers), *self.chance.sample(lines, i)]
                ),
            }
            for i in range(12)
        ]

    def registry_changes(self) -> list[dict]:
        rows = []
        for seq in self.chance.sample(range(-(2**40), 2**40), 500):
            entity = self.pick(["member", "signal", "group", "group", "Group"])
            operation = self.pick(CHANGE_OPERATIONS)
            payload = {
                "name": self.pick(TEXTS),
                "email": self.email(),
                **self.signal_fields(),
            }
            payload |= {
                "ref_id": f"{'signal' if 'sub' in operation else 'member'}{self.chance.randrange(24)}"
            }
            payload |= {
                f"{ref_type}_ids": self.pick([None, self.ids(ref_type)])
                for ref_type in ("member", "signal")
            }
            payload[self.pick(list(payload))] = None
            target_id = f"{entity}{self.chance.randrange(40)}"
            rows.append(
                {
                    "change_seq": seq,
                    "entity": entity,
                    "verb": operation,
                    "target_id": target_id,
                    **payload,
                }
            )
        return rows

    def dispatch_requests(self) -> list[dict]:
        return [
            {
                "request_id": i,
                "requested_at": at(self.moment()),
                "signal_id": f"signal{i % 20}",
            }
            | {
                "member_ids": self.ids("member") or None,
                "subject": self.pick(TEXTS),
                "message": self.pick(TEXTS),
            }
            for i in range(60)
        ]

    def deliveries(self) -> list[dict]:
        rows = [
            {
                "dispatch_id": i // 3,
                "attempt_no": -i,
                "attempted_at": at(self.moment() + i % 9 * 86_400),
            }
            | {
                "signal_name": self.pick(TEXTS),
                "subject": self.pick(TEXTS),
                "message": self.pick(TEXTS),
            }
            | {
                "email": self.pick([self.email()] * 20 + [None, ""]),
                "error_text": self.pick([None, None, "", "gone"]),
            }
            for i in range(900)
        ]
        return rows + rows[::7]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    generator = _EdgeCaseGenerator(seed)
    for table_name in INPUT_TABLES:
        rows = getattr(generator, table_name)()
        for batch in (rows[::2], rows[1::2]):
            append_table_file(output_dir, table_name, batch)
    return str(output_dir)
