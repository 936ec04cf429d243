"""Test streaming jobs across micro-batches, restarts, failures and idle periods."""

import json
import time
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    BASE_TIME,
    QUOTE_TOPIC,
    append_table_file,
    at,
    collect_dicts,
    quote_event,
    read_dicts,
    topic_record,
    trade,
    trade_event,
    collect_sorted_tuples,
)
from tickloom.plans import anomalies, dashboards, feed, live, metrics
from tickloom.settings import DEFAULTS, Streams, Thresholds
from tickloom.sources.inputs import stream_table
from tickloom.sources.store import Store
from tickloom.sources.topics import ParquetBroker
from tickloom.streaming.ingest import LandingWriter
from tickloom.streaming.live import start_live_snapshots
from tickloom.streaming.runtime import (
    Pace,
    start,
    await_queries,
    with_heartbeat_watermark,
)


def add_trades(directory, *seconds: float, **fields) -> str:
    return append_table_file(
        directory,
        "topic_log",
        [topic_record(second, trade_event(second, **fields)) for second in seconds],
    )


def fail(*_) -> None:
    raise RuntimeError("made-up failure")


def assert_published_matches_brute_force(spark, data_dir: str, out_dir) -> None:
    frames = {
        frame["frame_seq"]: frame for frame in read_dicts(data_dir, "feed_frames")
    }
    published = {}
    for row in collect_dicts(feed.feed_ingest_stream(spark, data_dir, out_dir)):
        assert (
            row["payload"].count('"ingestion_timestamp"') == 1
            and row["frame_seq"] not in published
        )
        event = json.loads(row["payload"])
        ingested_at = datetime.fromisoformat(event.pop("ingestion_timestamp"))
        assert (
            ingested_at
            == row["ingestion_timestamp"]
            == frames[row["frame_seq"]]["received_at"]
        )
        published[row["frame_seq"]] = (row["topic"], row["msg_key"], event)
    expected = {
        seq: brute_force.publish(frame["frame"]) for seq, frame in frames.items()
    }
    assert published == {seq: message for seq, message in expected.items() if message}
    quarantined_df = ParquetBroker(f"{out_dir}/topics").read(
        spark, [DEFAULTS.topics.unusable]
    )
    assert collect_sorted_tuples(quarantined_df, "log_offset") == [
        (seq,) for seq in sorted(expected) if not expected[seq]
    ]


def test_collector_publishes_all_valid_frames(spark, data_dir, tmp_path):
    assert_published_matches_brute_force(spark, data_dir, tmp_path)


def test_collector_resumes_and_handles_malformed_frames(spark, tmp_path):
    # Synthetic frames, deliberately malformed.
    first_batch = [
        "{}",
        ' { "s" : 5 }',
        '{"stream": "a@b@bookTicker", "data": {}}',
        '{"stream": "bookTicker"}',
        None,
    ]
    second_batch = [
        '{"stream": null, "data": {}}',
        '{"stream": 1}',
        '{"data": null}',
        '{"data": "{}"}',
        '{"data": {',
    ]
    second_batch += [
        '{"data": {"ingestion_timestamp": "old", "n": null, "e": 1, "E": [2.5, {"é": "\\""}], "s": ""}}'
    ]
    for offset, raw_frames in ((0, first_batch), (100, second_batch)):
        frames = [
            {"frame_seq": seq, "received_at": at(seq), "frame": text}
            for seq, text in enumerate(raw_frames, offset)
        ]
        assert_published_matches_brute_force(
            spark, append_table_file(tmp_path, "feed_frames", frames), tmp_path / "out"
        )


def test_collector_preserves_numeric_precision(spark, tmp_path):
    numeric_fields = '"p":123456789012.12345678,"huge":1e400,"tiny":-1.0E-400'
    events = [
        f"{{{numeric_fields}}}",
        f'{{"k":[{{"}}":"\\"}},"}}],"ingestion\\u005ftimestamp":1,{numeric_fields}}}',
    ]
    raw_frames = [f'{{"stream":"a@trade","data":{events[0]}}}']
    raw_frames += [f'{{"data":{{}},"x":{{"data":1}}, "d\\u0061ta" : {events[1]} }}']
    frames = [
        {"frame_seq": seq, "received_at": at(0), "frame": text}
        for seq, text in enumerate(raw_frames + events)
    ]
    data_dir = append_table_file(tmp_path, "feed_frames", frames)
    published = collect_sorted_tuples(
        feed.feed_ingest_stream(spark, data_dir), "frame_seq", "payload"
    )
    for (_, payload), event in zip(published, events * 2, strict=True):
        timestamp_field = {
            "ingestion_timestamp": at(0).isoformat(timespec="microseconds")
        }
        assert (
            json.loads(payload, parse_float=Decimal)
            == json.loads(event, parse_float=Decimal) | timestamp_field
        )


def test_invalid_frames_report_first_matching_rejection_reason(spark, tmp_path):
    # Synthetic frames, deliberately malformed.
    frames_by_reason = {
        "null_frame": [None],
        "broken_json": [
            "",
            " ",
            "{",
            "{} x",
            "1, 2",
            "[1]]",
            '1], "a": [2',
            "{}{}",
            "NaN",
            "'a'",
        ],
        "not_object": ["null", " 7 ", '"text"', '[{"a": 1, "a": 2}]', "true"],
        "bad_payload": [
            '{"data": null}',
            '{"data": "{}", "stream": 1}',
            '{"data": [{}]}',
        ],
        "bad_stream_name": ['{"stream": null}', '{"stream": 1, "data": {}}'],
        None: ["{}", '{"Data": 1, "stream": "?"}'],
    }
    cases = [
        (text, reason)
        for reason, raw_frames in frames_by_reason.items()
        for text in raw_frames
    ]
    frames = [
        {"frame_seq": seq, "received_at": at(0), "frame": text}
        for seq, (text, _) in enumerate(cases)
    ]
    quarantined_df = feed.unusable_frames(
        spark, append_table_file(tmp_path, "feed_frames", frames)
    )
    assert [row[2:] for row in collect_sorted_tuples(quarantined_df)] == [
        case for case in cases if case[1]
    ]


def test_resumed_end_to_end_pipeline_matches_fresh_run(spark, tmp_path):
    def make_frame(seq: int, stream_type: str, event: dict) -> dict:
        return {
            "frame_seq": seq,
            "received_at": at(seq),
            "frame": json.dumps({"stream": f"aaa@{stream_type}", "data": event}),
        }

    batches = (
        [
            make_frame(1, "trade", trade_event(1, "10", t=1)),
            make_frame(2, "bookTicker", quote_event(2)),
        ],
        [
            make_frame(3, "trade", trade_event(1, "20", t=1)),
            make_frame(4, "trade", trade_event(4, "30", t=2)),
        ],
    )
    for batch, run_mode in zip(batches, (Pace.CATCH_UP, Pace.FINAL)):
        data_dir = append_table_file(tmp_path, "feed_frames", batch)
        summary_df = feed.feed_to_metrics_end_to_end(
            spark, data_dir, tmp_path / "out", pace=run_mode
        )
    assert collect_sorted_tuples(summary_df) == [
        ("AAA", at(0), 2, 1, 3, 20.0, True, 1, 0)
    ]
    assert collect_sorted_tuples(
        Store.at(spark, tmp_path / "out").table("trades").read(), "price"
    ) == [(10,), (30,)]


def test_dashboard_refresh_from_metric_tables_includes_open_bars_without_raw_input(
    spark, tmp_path
):
    for price in ("10", "20"):
        metrics.metrics_service(
            spark,
            add_trades(tmp_path, 1, price=price),
            tmp_path / "bars",
            pace=Pace.CATCH_UP,
        )
    panels_df = dashboards.dashboards_from_metric_tables(
        spark, f"{tmp_path}/no files", metrics_dir=f"{tmp_path}/bars"
    )
    assert dict(collect_sorted_tuples(panels_df, "panel", "value")) == {
        **dict.fromkeys(["vwap", "current_vwap"], 15),
        **dict.fromkeys(["volatility", "anomalies"], 5),
        **dict.fromkeys(["volume_spike", "spread_warning"], 0),
        "volatility_alert": 1,
        "trade_count": 2,
    }


def test_late_rows_are_quarantined_and_input_after_final_run_raises(spark, tmp_path):
    out_dir = tmp_path / "out"
    live.message_rate_stream(
        spark, add_trades(tmp_path, 0.1, 9), out_dir, pace=Pace.CATCH_UP
    )
    data_dir = add_trades(tmp_path, 6.9, 7)
    for _ in range(2):
        rates_df = live.message_rate_stream(spark, data_dir, out_dir)
        assert collect_sorted_tuples(rates_df, "second_start") == [
            (at(0),),
            (at(7),),
            (at(9),),
        ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/late_rows/message_rates"), "logged_at"
    ) == [(at(6.9),)]
    with pytest.raises(StreamingQueryException, match="closed all windows"):
        live.message_rate_stream(spark, add_trades(tmp_path, 60), out_dir)


def test_late_records_update_only_open_bars(spark, tmp_path):
    def ingest_and_get_counts(*seconds: float) -> dict:
        bars_df = metrics.trade_metrics_stream(
            spark, add_trades(tmp_path, *seconds), tmp_path / "out"
        )
        return dict(collect_sorted_tuples(bars_df, "window_start", "trade_count"))

    assert ingest_and_get_counts(5, 69.999) == {at(0): 1, at(60): 1}
    assert ingest_and_get_counts(6, 70) == {at(0): 2, at(60): 2}
    assert ingest_and_get_counts(7, 60) == {at(0): 2, at(60): 3}


def test_bar_is_withdrawn_only_while_vwap_is_null(spark, tmp_path):
    store = Store.at(spark, tmp_path / "out")

    def ingest_and_get_counts(quantity: str) -> list:
        bars_df = metrics.trade_metrics_stream(
            spark, add_trades(tmp_path, 1, quantity=quantity), store.root
        )
        return [
            collect_sorted_tuples(df, "trade_count")
            for df in (bars_df, store.table("trade_metrics").read_withdrawn())
        ]

    assert ingest_and_get_counts("0") == [[], [(1,)]]
    assert ingest_and_get_counts("2") == [[(2,)], []]
    assert ingest_and_get_counts("-2") == [[], [(3,)]]


def test_metrics_service_uses_configured_thresholds(spark, tmp_path):
    records = [topic_record(1, trade_event(1, price)) for price in ("10", "12")]
    records += [
        topic_record(1, quote_event(1, "10", ask), QUOTE_TOPIC) for ask in ("11", "13")
    ]
    strict_settings = replace(
        DEFAULTS, thresholds=Thresholds(volatility=0.5, spread_multiplier=1.5)
    )
    bars_df = metrics.metrics_service(
        spark,
        append_table_file(tmp_path, "topic_log", records),
        settings=strict_settings,
    )
    assert collect_sorted_tuples(bars_df, "metric", "flagged") == [
        ("spread", True),
        ("trade", True),
    ]


def test_query_failure_stops_other_queries(spark, tmp_path):
    store = Store.at(spark, tmp_path / "out")
    records_df = stream_table(spark, add_trades(tmp_path, 1), "topic_log")
    healthy_query = start(
        records_df.writeStream.format("noop"), store, "healthy", Pace.LIVE, 1
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_queries(
            healthy_query,
            start(
                records_df.writeStream.foreachBatch(fail),
                store,
                "failing",
                Pace.LIVE,
                1,
            ),
        )
    assert not healthy_query.isActive


def test_heartbeat_watermark_stream_recovers_from_failed_first_batch(spark, tmp_path):
    store = Store.at(spark, tmp_path / "out")
    data_dir = add_trades(tmp_path, 1)
    batch_counts = []

    def run_stream(sink) -> None:
        watermarked_df = with_heartbeat_watermark(
            stream_table(spark, data_dir, "topic_log"), "logged_at", Pace.FINAL, 0
        )
        await_queries(
            start(
                watermarked_df.writeStream.foreachBatch(sink),
                store,
                "job",
                Pace.FINAL,
                1,
            )
        )

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        run_stream(fail)
    run_stream(
        lambda batch_df, _: batch_counts.append(batch_df.dropna(subset="topic").count())
    )
    assert sum(batch_counts) == 1


def test_wall_clock_bars_do_not_require_ingestion_timestamp(spark, tmp_path):
    records = [
        topic_record(
            1, quote_event(1, "10", ask, ingestion_timestamp=None), QUOTE_TOPIC
        )
        for ask in ("11", "13")
    ]
    started_at = datetime.now(UTC)
    (bar,) = collect_dicts(
        metrics.spread_metrics_wall_clock(
            spark, append_table_file(tmp_path, "topic_log", records)
        )
    )
    assert (
        bar["avg_spread"] == 2
        and started_at < bar["window_end"]
        and bar["window_start"] <= datetime.now(UTC)
    )


def test_lag_is_processing_time_minus_ingestion_timestamp(spark, tmp_path):
    records = [
        topic_record(0, trade_event(0)),
        topic_record(0, trade_event(4)),
        topic_record(0, b"", log_offset=10**9),
    ]
    (lag,) = collect_dicts(
        feed.consumer_lag_stream(
            spark, append_table_file(tmp_path, "topic_log", records)
        )
    )
    max_lag = (lag["processed_at"] - BASE_TIME).total_seconds()
    assert (lag["records"], lag["unstamped_records"], lag["next_offset"]) == (
        3,
        1,
        10**9 + 1,
    )
    assert (lag["min_lag_seconds"], lag["max_lag_seconds"]) == pytest.approx(
        (max_lag - 4, max_lag), abs=1e-3
    )


def test_topic_tail_resumes_from_checkpoint_instead_of_latest_offset(spark, tmp_path):
    def ingest_and_get_offsets(*offsets: int) -> list[int]:
        data_dir = append_table_file(
            tmp_path,
            "topic_log",
            [topic_record(offset, b"x", log_offset=offset) for offset in offsets],
        )
        return [
            row[0]
            for row in collect_sorted_tuples(
                feed.topic_tail_stream(spark, data_dir, tmp_path / "out"), "log_offset"
            )
        ]

    assert ingest_and_get_offsets(1, 2, 5, 5) == [5]
    assert ingest_and_get_offsets(2, 5, 6, 900) == [5, 6, 900]


def test_message_rates_count_rows_exactly_once_across_restart(spark, tmp_path):
    out_dir = tmp_path / "out"
    rates_df = live.message_rate_stream(
        spark, add_trades(tmp_path, 0.1, 0.2, 9.1), out_dir, pace=Pace.CATCH_UP
    )
    assert collect_sorted_tuples(rates_df) == [(at(0), "AAA", 2)]
    rates_df = live.message_rate_stream(spark, add_trades(tmp_path, 9.2), out_dir)
    assert collect_sorted_tuples(rates_df) == [(at(0), "AAA", 2), (at(9), "AAA", 2)]


def test_volume_baselines_persist_across_restart(spark, tmp_path):
    out_dir = tmp_path / "out"
    data_dir = add_trades(tmp_path, 1, 61, 62, 63, 135)
    spikes_df = anomalies.volume_spikes_stream(
        spark, data_dir, out_dir, pace=Pace.CATCH_UP
    )
    assert collect_sorted_tuples(spikes_df) == [("AAA", at(60), 3, 1.0)]
    spikes_df = anomalies.volume_spikes_stream(
        spark, add_trades(tmp_path, 140, quantity="4"), out_dir
    )
    assert collect_sorted_tuples(spikes_df) == [
        ("AAA", at(60), 3, 1.0),
        ("AAA", at(120), 5, 2.0),
    ]


def test_snapshot_prices_and_liveness_persist_across_restart(spark, tmp_path):
    store = Store.at(spark, tmp_path / "out")
    events = {
        0.1: {"s": "aaa", "p": "100"},
        0.5: {"s": "AAA", "b": "99"},
        0.7: {"s": "AAA", "p": "x"},
        2: {},
    }
    events[9] = {"symbol": "BBB", "price": 7}
    data_dir = append_table_file(
        tmp_path, "topic_log", [topic_record(*event) for event in events.items()]
    )
    assert (
        live.live_metrics_stream(
            spark, data_dir, store.root, pace=Pace.CATCH_UP
        ).count()
        == 3
    )
    live.live_metrics_stream(spark, add_trades(tmp_path, 10, price="0"), store.root)

    snapshots = collect_dicts(
        store.table("live_snapshots").read().orderBy("second_start")
    )
    assert [row["total_per_sec"] for row in snapshots] == [
        2,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
        1,
        1,
    ]
    assert [row["feed_live"] for row in snapshots] == [True] * 6 + [False] * 3 + [
        True
    ] * 2
    assert [dict(row["prices"]) for row in snapshots] == [{"AAA": 99}] * 9 + [
        {"AAA": 99, "BBB": 7}
    ] * 2
    assert [dict(row["per_symbol"]) for row in snapshots[:3]] == [
        {"AAA": 2},
        {},
        {"UNKNOWN": 1},
    ]


def test_idle_live_feed_is_reported_stale(spark, tmp_path):
    store = Store.at(spark, tmp_path / "out")
    recent_time = datetime.now(UTC) - timedelta(seconds=3)
    data_dir = append_table_file(
        tmp_path, "topic_log", [topic_record(0, trade_event(0), logged_at=recent_time)]
    )
    settings = replace(DEFAULTS, streams=Streams(live_lateness_seconds=0))
    late_rows_query, query = start_live_snapshots(
        stream_table(spark, data_dir, "topic_log"), store, settings, Pace.LIVE
    )
    try:
        deadline = time.monotonic() + 120
        while not (
            stale_snapshots := collect_dicts(
                store.table("live_snapshots").read().filter("NOT feed_live")
            )
        ):
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.5)
    finally:
        query.stop()
        late_rows_query.stop()
    assert stale_snapshots[0]["total_per_sec"] == 0 and dict(
        stale_snapshots[0]["prices"]
    ) == {"AAA": 100}
