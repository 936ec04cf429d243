"""Tests for manual email dispatch and its history. All people, addresses and messages are synthetic."""

import html
from collections import defaultdict
from datetime import timedelta

from tests.support import (
    append_table_file,
    assert_matches_sql,
    at,
    collect_dicts,
    read_dicts,
    collect_sorted_tuples,
)
from tickloom.plans import dispatch
from tickloom.plans.dispatch_sql import DISPATCH_HISTORY_LOG, OUTBOX_ENVELOPES


def test_outbox_is_idempotent_and_escapes_html(spark, data_dir, tmp_path):
    for _ in range(2):
        outbox = dispatch.dispatch_outbox(spark, data_dir, tmp_path)
        assert assert_matches_sql(outbox.drop("body"), OUTBOX_ENVELOPES, data_dir) > 0
    messages = {
        request["request_id"]: request["message"]
        for request in read_dicts(data_dir, "dispatch_requests")
    }
    for email in collect_dicts(outbox):
        escaped_texts = (
            html.escape(text, quote=False)
            for text in (email["signal_name"], messages[email["request_id"]])
        )
        assert all(
            text in email["body"] for text in (email["greeting"], *escaped_texts)
        )


def test_recipients_are_numbered_across_pages_and_unsendable_requests_have_reasons(
    spark, tmp_path
):
    known_ids = [f"m{i}" for i in range(0, 3_000, 7)]
    append_table_file(
        tmp_path,
        "members",
        [{"member_id": key, "name": "100% <b>", "email": key} for key in known_ids],
    )
    append_table_file(tmp_path, "signals", [])
    requested_ids = [None, *(f"m{i}" for i in range(3_000)), "m0"]
    requests = [
        ("s", "%s", requested_ids),
        ("\t\n", "m", ["m0"]),
        ("s", None, ["m0"]),
        ("s", "m", ["x"]),
        ("s", "m", None),
    ]
    rows = [
        {
            "request_id": request_id,
            "requested_at": at(0),
            "subject": subject,
            "message": message,
            "member_ids": ids,
        }
        for request_id, (subject, message, ids) in enumerate(requests)
    ]
    outbox = dispatch.dispatch_outbox(
        spark, append_table_file(tmp_path, "dispatch_requests", rows), tmp_path / "out"
    )
    assert collect_sorted_tuples(outbox, "pick_no", "member_id") == list(
        enumerate(known_ids, 1)
    )
    assert set(collect_sorted_tuples(outbox, "greeting", "signal_name")) == {
        ("Hi 100% &lt;b&gt;,", "Custom Alert")
    }
    reasons = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/unsendable_requests"),
        "request_id",
        "reason",
    )
    assert reasons == list(
        enumerate(["blank_subject", "blank_message", *["no_recipients"] * 2], 1)
    )


def test_no_recipients_reason_takes_precedence_over_blank_fields(spark, tmp_path):
    append_table_file(tmp_path, "members", [{"member_id": "m"}])
    requests = [
        (None, None, ["M", None]),
        ("\u2003", None, ["m"]),
        ("s", "", ["m"]),
        ("s", "m", ["x", "m"]),
    ]
    columns = ("request_id", "subject", "message", "member_ids")
    rows = [
        dict(zip(columns, (request_id, *request)))
        for request_id, request in enumerate(requests)
    ]
    unsendable_df = dispatch.unsendable_dispatch_requests(
        spark, append_table_file(tmp_path, "dispatch_requests", rows)
    )
    reasons = ["no_recipients", "blank_subject", "blank_message"]
    assert collect_sorted_tuples(unsendable_df, "request_id", "reason") == list(
        enumerate(reasons)
    )


def test_history_log_is_idempotent(spark, data_dir, tmp_path):
    dispatch.dispatch_history_log(spark, data_dir, tmp_path)
    assert_matches_sql(
        dispatch.dispatch_history_log(spark, data_dir, tmp_path),
        DISPATCH_HISTORY_LOG,
        data_dir,
    )


def test_history_entry_is_updated_when_new_attempts_arrive(spark, tmp_path):
    common_fields = {
        "dispatch_id": 1,
        "signal_name": "n",
        "subject": "s",
        "message": "m",
    }
    attempts = [
        (86_399, "a@example.com"),
        (86_399.5, "b@example.com"),
        (86_401, "c@example.com"),
        (86_402, None),
    ]
    for attempt_no, (second, email) in enumerate(attempts, 1):
        attempt = {
            **common_fields,
            "attempt_no": attempt_no,
            "attempted_at": at(second),
            "email": email,
        }
        data_dir = append_table_file(tmp_path, "deliveries", [attempt])
        history = dispatch.dispatch_history_log(spark, data_dir, tmp_path / "out")
        assert_matches_sql(history, DISPATCH_HISTORY_LOG, data_dir)
        assert collect_sorted_tuples(history, "logged_at", "sent_count") == (
            [(at(int(second)), attempt_no)] if email else []
        )


def test_reach_estimates_are_within_five_percent(spark, data_dir):
    daily_recipients = defaultdict(set)
    for row in read_dicts(data_dir, "deliveries"):
        if row["email"] is not None and row["error_text"] is None:
            daily_recipients[row["signal_name"], row["attempted_at"].date()].add(
                row["email"].lower()
            )
    estimates = collect_sorted_tuples(dispatch.signal_reach_estimate(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(daily_recipients)
    for name, day, day_reach, week_reach in estimates:
        weekly_recipients = set().union(
            *(
                daily_recipients.get((name, day - timedelta(lag)), ())
                for lag in range(7)
            )
        )
        for estimate, addresses in (
            (day_reach, daily_recipients[name, day]),
            (week_reach, weekly_recipients),
        ):
            assert estimate >= 1 and abs(estimate - len(addresses)) <= max(
                2, 0.05 * len(addresses)
            )
