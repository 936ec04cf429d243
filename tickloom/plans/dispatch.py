"""Jobs that prepare and track manually composed alert emails. They never send any."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import dispatch
from tickloom.session import materialize, run_concurrently
from tickloom.settings import DEFAULTS, Settings
from tickloom.sources.inputs import read_table, read_tables
from tickloom.sources.store import Store


def dispatch_outbox(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Render a personalised HTML email per request and recipient, and quarantine unsendable requests."""
    store = Store.at(spark, out_dir)
    requests, members, signals = read_tables(
        spark, data_dir, "dispatch_requests", "members", "signals"
    )
    recipients = materialize(dispatch.resolve_recipients(requests, members))
    emails = dispatch.render_mails(
        requests, recipients, signals, settings.subscribers.sender
    )
    outbox = store.table("dispatch_outbox")
    run_concurrently(
        spark,
        lambda: outbox.append_new(emails),
        lambda: store.save(
            "unsendable_requests", dispatch.unsendable_requests(requests, recipients)
        ),
    )
    return outbox.read().drop("sender", "requested_at")


def unsendable_dispatch_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every request that cannot be sent, with the reason."""
    requests, members = read_tables(spark, data_dir, "dispatch_requests", "members")
    unsendable = dispatch.unsendable_requests(
        requests, dispatch.resolve_recipients(requests, members)
    )
    quarantine = Store.at(spark, out_dir).save("unsendable_requests", unsendable)
    return quarantine.select("request_id", "requested_at", "reason")


def dispatch_history_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate delivery attempts into the dispatch history, recording successes and errors by recipient.

    A rerun updates the entry of a dispatch that has new attempts, and deletes it if the connection was lost.
    """
    history = Store.at(spark, out_dir).table("dispatch_history")
    deliveries = read_table(spark, data_dir, "deliveries")
    stale_entries = history.read().join(
        deliveries.select("dispatch_id").distinct(), "dispatch_id", "left_semi"
    )
    history.revise(stale_entries, dispatch.dispatch_history(deliveries))
    return history.read()


def dispatch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dispatches, sent emails and failed emails, overall and per signal."""
    return dispatch.dispatch_totals(
        dispatch.count_dispatch_attempts(read_table(spark, data_dir, "deliveries"))
    )


def recent_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 dispatches for the history page, with delivery counts and a date label."""
    return dispatch.recent_dispatches(
        dispatch.count_dispatch_attempts(read_table(spark, data_dir, "deliveries"))
    )


def member_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify unreachable members by counting failures since their last successful delivery."""
    return dispatch.compute_delivery_health(
        *read_tables(spark, data_dir, "deliveries", "members")
    )


def signal_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct recipients reached by each signal, per day and over the trailing week."""
    return dispatch.estimate_signal_reach(read_table(spark, data_dir, "deliveries"))
