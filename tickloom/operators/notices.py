"""Throttle alert state changes into notices, and render the notices as emails."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    row_number,
    shiftright,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tickloom.functions.text import escape_html
from tickloom.operators.alerts import FIRING
from tickloom.operators.dispatch import render_greeting, render_mail_body
from tickloom.operators.folds import fold_in_order
from tickloom.operators.skew import lookup_join
from tickloom.session import materialize, materialize_as_table
from tickloom.settings import Alerting

Notice = tuple[int, str]

_NOTICE_KEY = ("signal_id", "alert_name", "sent_at")

# A signal's notices are split into pages of 2**6, so one bigint bitmask tracks a subscriber's pending notices per page.
_PAGE_BITS = 6

# Each subscriber can fan out to 64 emails per page, so pages use a lower hot-key threshold than other join keys.
_HOT_PAGE_SUBSCRIBERS = 10_000


@dataclass
class NotificationThrottle:
    """Throttling state for one alert, with times in epoch seconds. Idle while ``next_check`` is None.

    The first check runs ``wait_seconds`` after the alert starts firing, and later ones run every
    ``check_seconds``. State changes that revert between two checks are ignored.
    """

    alerting: Alerting
    firing: bool = False
    next_check: int | None = None
    last_sent: int | None = None

    def observe(self, tick: int, firing: bool) -> list[Notice]:
        """Run the checks due before ``tick``, then record the state change."""
        notices = self.run_checks(until=tick - 1)
        self.firing = firing
        if firing and self.next_check is None:
            self.next_check = tick + self.alerting.wait_seconds
        return notices

    def run_checks(self, until: int) -> list[Notice]:
        notices = []
        while self.next_check is not None and self.next_check <= until:
            now = self.next_check
            if kind := self._notice_due(now):
                notices.append((now, kind))
                self.last_sent = now
            if self.firing:
                self.next_check = now + self.alerting.check_seconds
            else:
                self.next_check = self.last_sent = None
        return notices

    def _notice_due(self, now: int) -> str | None:
        if self.last_sent is None:
            return "firing" if self.firing else None
        if not self.firing:
            return "resolved"
        return (
            "repeat" if now - self.last_sent >= self.alerting.repeat_seconds else None
        )


def is_firing_transition() -> Column:
    return (col("state") == FIRING) != (col("previous_state") == FIRING)


def throttle_notices(
    changes: DataFrame,
    alerting: Alerting = Alerting(),
    keys: Sequence[str] = (),
    until: datetime | None = None,
) -> DataFrame:
    """Convert a history of state changes into throttled notices, with ``sent_at`` and ``kind`` per alert.

    Checks run up to ``until`` or, for a complete history, until the alert is idle. Only transitions
    into or out of the firing state are processed sequentially.
    """
    until_epoch = until and int(until.timestamp())

    def generate_notices(transitions: Iterator[tuple]) -> Iterator[Notice]:
        throttle = NotificationThrottle(alerting)
        for tick, firing in transitions:
            yield from throttle.observe(tick, firing)
        if throttle.next_check is not None:
            yield from throttle.run_checks(until=until_epoch or throttle.next_check)

    transitions = changes.filter(is_firing_transition()).withColumns(
        {"second": unix_seconds("tick"), "firing": col("state") == FIRING}
    )
    notices = fold_in_order(
        transitions,
        generate_notices,
        keys=["alert_name", *keys],
        values=["second", "firing"],
        result="sent_at bigint, kind string",
    )
    return notices.withColumn("sent_at", timestamp_seconds("sent_at"))


def render_notices(notices: DataFrame, alerting: Alerting = Alerting()) -> DataFrame:
    """Add the email ``recipient``, ``subject`` and ``body`` to each notice."""

    def render_rule_template(template: str) -> Column:
        text_by_rule = {
            rule.name: template.format(**vars(rule)) for rule in alerting.rules
        }
        return coalesce(
            *(
                when(col("alert_name") == name, text)
                for name, text in text_by_rule.items()
            )
        )

    body = concat(
        render_rule_template("{name}\n\n{summary}\n{details}\n\nStatus: "),
        "kind",
        lit(f"\nOpen the dashboard: {alerting.dashboard_url}\n"),
    )
    return notices.withColumns(
        {
            "recipient": lit(alerting.recipient),
            "subject": render_rule_template(alerting.subject),
            "body": body,
        }
    )


def render_subscriber_notices(
    notices: DataFrame,
    signals: DataFrame,
    subscribers: DataFrame,
    sender: str,
    written: DataFrame | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Render one HTML email per notice and subscriber of its signal, escaping all user-supplied text.

    Emails far outnumber notices and subscribers, so the fan-out is deferred to the final join, and emails already
    ``written`` are excluded before it. It is a sort-merge join: each task emits emails sorted by the notices' ``order``
    columns, with a subscriber's similar emails adjacent, so they can be written without another shuffle or sort.
    """
    page_key = [*order, "signal_id", "page"]
    notices = materialize_as_table(_assign_page_bits(notices, [*order, "signal_id"]))
    page_masks = notices.groupBy(*page_key).agg(bit_or("bit").alias("owed"))
    pending = lookup_join(
        subscribers, page_masks, ["signal_id"], spread_by=["member_id"]
    )
    if written is not None:
        pending = _exclude_written_mails(pending, written, notices, page_key)

    subject = concat_ws(" - ", "name", "alert_name", "kind")
    message = escape_html(
        format_string("%s on %s: %s.", "alert_name", "symbol", "kind")
    )
    content = lookup_join(
        notices,
        signals.select("signal_id", "symbol", "name"),
        ["signal_id"],
        spread_by=["sent_at"],
    )
    content = content.withColumns(
        {"subject": subject, "heading": escape_html(subject), "message": message}
    ).drop("name")
    recipients = pending.withColumn("greeting", render_greeting("name")).hint("merge")
    body = render_mail_body("heading", col("greeting"), "message")
    return (
        lookup_join(
            recipients,
            content,
            page_key,
            spread_by=["member_id"],
            hot_key_rows=_HOT_PAGE_SUBSCRIBERS,
        )
        .filter(col("owed").bitwiseAND(col("bit")) != 0)
        .withColumns({"recipient": col("email"), "sender": lit(sender), "body": body})
        .drop("page", "bit", "owed", "heading", "greeting", "message")
    )


def _assign_page_bits(notices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each notice a ``page`` within its group and a ``bit`` mask that is unique within that page."""
    row_index = (
        row_number().over(Window.partitionBy(*keys).orderBy("sent_at", "alert_name"))
        - 1
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), row_index % 2**_PAGE_BITS
    )
    return notices.withColumns(
        {"page": shiftright(row_index, _PAGE_BITS), "bit": bit_mask}
    )


def _exclude_written_mails(
    pending: DataFrame, written: DataFrame, notices: DataFrame, page_key: Sequence[str]
) -> DataFrame:
    """Clear the bits of emails already ``written``, and drop subscriber pages with no pending notices left."""
    emails = lookup_join(
        written.select(*_NOTICE_KEY, "member_id"),
        notices,
        _NOTICE_KEY,
        spread_by=["member_id"],
    )
    written_masks = materialize(
        emails.groupBy(*page_key, "member_id").agg(bit_or("bit").alias("served"))
    )
    remaining_mask = col("owed").bitwiseXOR(coalesce("served", lit(0)))
    return (
        pending.join(written_masks, [*page_key, "member_id"], "left")
        .withColumn("owed", remaining_mask)
        .filter("owed != 0")
        .drop("served")
    )
