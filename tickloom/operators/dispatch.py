"""Manually composed alert emails: render requests to an outbox and aggregate delivery attempts into history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    date_add,
    desc,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.text import escape_html, is_blank
from tickloom.functions.times import date_label, floor_time, utc_day
from tickloom.operators.ordered import sum_before, rank_top_n
from tickloom.operators.skew import lookup_join

DEFAULT_SIGNAL_NAME = "Custom Alert"

# A request's recipients are numbered and rendered in pages of 2**10 to distribute long lists across tasks.
_PAGE_BITS = 10

# HyperLogLog sketches with 2**14 registers estimate a distinct count to within about one percent.
_SKETCH_BITS = 14

_MAIL_TEMPLATE = (
    '<!DOCTYPE html><html><body style="font-family:sans-serif">'
    '<h2>%s</h2><p>%s</p><p style="white-space:pre-wrap">%s</p>'
    "</body></html>"
)


def resolve_recipients(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct known members of each request, with their list position."""
    exploded_ids = posexplode(array_distinct("member_ids")).alias(
        "position", "member_id"
    )
    requested_members = requests.select("request_id", exploded_ids)
    member_lookup = members.select("member_id", "name", "email")
    return lookup_join(
        requested_members, member_lookup, ["member_id"], spread_by=["request_id"]
    )


def unsendable_requests(requests: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return requests that produce no email, with the first ``reason``: no recipients, a blank subject or message."""
    with_recipients = recipients.select(
        "request_id", lit(True).alias("addressed")
    ).distinct()
    reason = (
        when(isnull("addressed"), "no_recipients")
        .otherwise(_text_rejection_reason())
        .alias("reason")
    )
    return (
        requests.join(with_recipients, "request_id", "left")
        .select(*requests.columns, reason)
        .dropna(subset="reason")
    )


def render_greeting(name: Column | str) -> Column:
    return concat(lit("Hi "), escape_html(name), lit(","))


def render_mail_body(
    heading: Column | str, greeting: Column, message: Column | str
) -> Column:
    """Render an HTML email body. All three inputs must already be escaped."""
    return format_string(_MAIL_TEMPLATE, heading, greeting, message)


def render_mails(
    requests: DataFrame, recipients: DataFrame, signals: DataFrame, sender: str
) -> DataFrame:
    """Render one personalized HTML email per request and recipient, escaping all user text in the body."""
    signal_names = signals.select("signal_id", col("name").alias("signal_name"))
    pages = sequence(lit(0), shiftright(size("member_ids"), _PAGE_BITS))
    contents = (
        lookup_join(
            requests, signal_names, ["signal_id"], spread_by=["request_id"], how="left"
        )
        .filter(isnull(_text_rejection_reason()))
        .fillna({"signal_name": DEFAULT_SIGNAL_NAME})
        .withColumns(
            {"heading": escape_html("signal_name"), "message": escape_html("message")}
        )
        .withColumn("page", explode(pages))
    )
    page = shiftright("position", _PAGE_BITS)
    numbered_recipients = sum_before(
        recipients,
        "earlier_picks",
        lit(1),
        keys=["request_id"],
        order=["position"],
        slices=page,
    ).withColumn("page", page)
    greeting = render_greeting("name")
    return numbered_recipients.join(contents, ["request_id", "page"]).select(
        "request_id",
        "member_id",
        (col("earlier_picks") + 1).cast("int").alias("pick_no"),
        col("email").alias("recipient"),
        "subject",
        "signal_name",
        greeting.alias("greeting"),
        render_mail_body("heading", greeting, "message").alias("body"),
        lit(sender).alias("sender"),
        "requested_at",
    )


def count_dispatch_attempts(deliveries: DataFrame) -> DataFrame:
    """Return the logged dispatches with their text columns and ``sent`` and ``failed`` attempt counts."""
    attempts = _deduplicate_attempts(deliveries).groupBy("dispatch_id")
    counts = attempts.agg(
        count_if(_was_sent()).alias("sent"), count_if(~_was_sent()).alias("failed")
    )
    return _get_logged_dispatches(deliveries).join(counts, "dispatch_id")


def dispatch_history(deliveries: DataFrame) -> DataFrame:
    """Return one row per logged dispatch, listing successful and failed recipients in attempt order."""
    sent = when(_was_sent(), struct("attempt_no", "email"))
    failed = when(
        ~_was_sent(), struct("attempt_no", struct("email", "error_text").alias("error"))
    )
    attempts = _deduplicate_attempts(deliveries).groupBy("dispatch_id")
    outcomes = attempts.agg(
        sort_array(collect_list(sent))["email"].alias("sent_to"),
        sort_array(collect_list(failed))["error"].alias("errors"),
        count(sent).alias("sent_count"),
    )
    return _get_logged_dispatches(deliveries).join(outcomes, "dispatch_id")


def dispatch_totals(dispatches: DataFrame) -> DataFrame:
    """Count dispatches and emails per signal and overall. The overall row is returned even for empty input."""
    per_signal = dispatches.groupBy("signal_name").agg(
        count("*").alias("dispatches"),
        F.sum("sent").alias("sent"),
        F.sum("failed").alias("failed"),
    )
    zero_row = dispatches.sparkSession.range(1).select(
        lit(None), lit(0), lit(0), lit(0)
    )
    scopes = create_map(lit("signal"), col("signal_name"), lit("all"), lit(""))
    count_cols = ("dispatches", "sent", "failed")
    return (
        per_signal.union(zero_row)
        .select(explode(scopes).alias("scope", "signal_name"), *count_cols)
        .dropna(subset="signal_name")
        .groupBy("scope", "signal_name")
        .agg(*(F.sum(column).alias(column) for column in count_cols))
    )


def recent_dispatches(dispatches: DataFrame, limit: int = 200) -> DataFrame:
    label = date_label("logged_at").alias("date_label")
    summaries = dispatches.select(
        "dispatch_id", "logged_at", label, "signal_name", "subject", "sent", "failed"
    )
    return rank_top_n(summaries, limit, desc("logged_at"), desc("dispatch_id"))


def compute_delivery_health(deliveries: DataFrame, members: DataFrame) -> DataFrame:
    """Count each member's sent and failed emails, and the failures since their last success."""
    sort_key = col("moment")
    attempts = deliveries.dropna(subset="email").select(
        lower("email").alias("address"),
        struct("attempted_at", "dispatch_id", "attempt_no").alias("moment"),
        "error_text",
    )
    sent = attempts.filter(_was_sent()).distinct()
    failed = attempts.filter(~_was_sent()).distinct()
    successes = sent.groupBy("address").agg(
        count("*").alias("sent"), F.max(sort_key).alias("last_success")
    )
    failures = (
        lookup_join(failed, successes, ["address"], spread_by=["moment"], how="left")
        .groupBy("address")
        .agg(
            count("*").alias("failed"),
            count_if(isnull("last_success") | (sort_key > col("last_success"))).alias(
                "failure_streak"
            ),
            max_by("error_text", sort_key).alias("last_error"),
        )
    )
    addresses = members.select("member_id", lower("email").alias("address"))
    health = successes.join(failures, "address", "full")
    return (
        lookup_join(addresses, health, ["address"], spread_by=["member_id"], how="left")
        .select("member_id", "sent", "failed", "failure_streak", "last_error")
        .fillna(0)
    )


def estimate_signal_reach(deliveries: DataFrame, days: int = 7) -> DataFrame:
    """Estimate the distinct addresses reached per signal and day, and over the trailing ``days``.

    Each day is aggregated to one small HyperLogLog sketch, and the trailing estimate unions the daily sketches.
    """
    sent = deliveries.filter(isnotnull("email") & _was_sent())
    # Hash first so the sketch counts an empty address like any other value.
    sketch = hll_sketch_agg(xxhash64(lower("email")), _SKETCH_BITS).alias("sketch")
    daily_sketches = sent.groupBy(
        "signal_name", utc_day("attempted_at").alias("day")
    ).agg(sketch)
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(days)))))
        .groupBy("signal_name", date_add("day", col("age")).alias("day"))
        .agg(
            F.max(daily_estimate).alias("day_reach"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_reach"),
        )
        .dropna(subset="day_reach")
    )


def _text_rejection_reason() -> Column:
    return when(is_blank("subject"), "blank_subject").when(
        is_blank("message"), "blank_message"
    )


def _was_sent() -> Column:
    return isnull("error_text")


def _deduplicate_attempts(deliveries: DataFrame) -> DataFrame:
    """Deduplicate attempts, dropping the dispatch's text columns, which are long and repeat on every row."""
    return deliveries.select(
        "dispatch_id", "attempt_no", "email", "error_text"
    ).distinct()


def _get_logged_dispatches(deliveries: DataFrame) -> DataFrame:
    """Return the timestamp and text columns of each dispatch, except those whose connection failed (a null email)."""
    return (
        deliveries.groupBy("dispatch_id")
        .agg(
            floor_time(F.max("attempted_at"), 1).alias("logged_at"),
            *(
                min_by(column, "attempt_no").alias(column)
                for column in ("signal_name", "subject", "message")
            ),
            bool_and(isnotnull("email")).alias("connected"),
        )
        .filter("connected")
        .drop("connected")
    )
