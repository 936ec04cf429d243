"""Test sink idempotency and write/read round trips."""

import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    when,
    xxhash64,
)

from tests.support import (
    append_table_file,
    at,
    collect_dicts,
    epoch_millis_at,
    explain_plan,
    topic_record,
    table,
    trade,
    collect_sorted_tuples,
)
from tickloom.operators import bars
from tickloom.plans import dashboards, feed, shared
from tickloom.settings import DEFAULTS, Kafka
from tickloom.sources import json_collections, schemas, topics
from tickloom.sources.inputs import stream_table
from tickloom.sources.revisions import RevisedTable
from tickloom.sources.store import Store

DAY_SECONDS = 86_400
KAFKA_SETTINGS = replace(DEFAULTS, kafka=Kafka("broker.example.com:9092"))


def list_parquet_files(directory) -> set:
    return set(directory.rglob("*.parquet"))


def test_overwriting_day_partition_preserves_other_partitions(spark, tmp_path):
    trades_table = Store.at(spark, tmp_path).table("trades")
    trades_table.replace_days(
        table(
            spark, "trades", [trade(DAY_SECONDS - 0.000001, 1), trade(DAY_SECONDS, 2)]
        )
    )
    first_day_files = list_parquet_files(tmp_path / "trades" / "day=2024-01-01")
    trades_table.replace_days(table(spark, "trades", [trade(DAY_SECONDS + 5, 3)]))
    assert collect_sorted_tuples(trades_table.read(), "price") == [(1,), (3,)]
    assert first_day_files and first_day_files < list_parquet_files(tmp_path)


def test_files_are_sorted_and_skewed_symbol_is_split(spark, tmp_path):
    epoch_seconds = (
        xxhash64("id") % (DAY_SECONDS // 2) + at(DAY_SECONDS // 2).timestamp()
    )
    symbol = when(col("id") % 10 > 0, "HOT").otherwise(F.hex(col("id") % 97))
    df = table(spark, "trades", [trade(0, 1)]).withColumn(
        "id", explode(sequence(lit(1), lit(400_000)))
    )
    df = df.withColumns(
        {
            "event_time": timestamp_seconds(epoch_seconds),
            "symbol": symbol,
            "trade_id": col("id"),
        }
    )
    Store.at(spark, tmp_path).table("trades").replace_days(df)
    arrow_tables = [
        pq.ParquetFile(file).read(["symbol", "event_time"])
        for file in list_parquet_files(tmp_path)
    ]
    assert all(
        rows == rows.sort_by([("symbol", "ascending"), ("event_time", "ascending")])
        for rows in arrow_tables
    )
    assert max(map(len, arrow_tables)) < 200_000


def test_scan_prunes_partitions_and_pushes_down_filters(spark, tmp_path):
    trades_table = Store.at(spark, tmp_path).table("trades")
    rows = [
        trade(day * DAY_SECONDS, day, symbol=symbol)
        for day in range(4)
        for symbol in ("AAA", "AAA ")
    ]
    trades_table.replace_days(table(spark, "trades", rows))
    scan_df = trades_table.scan(at(DAY_SECONDS), at(2 * DAY_SECONDS), ["AAA"])
    assert collect_sorted_tuples(scan_df, "price") == [(1,), (2,)]
    assert {file.split("/")[-3] for file in scan_df.inputFiles()} == {
        "day=2024-01-02",
        "day=2024-01-03",
    }
    assert "GreaterThanOrEqual(event_time" in explain_plan(scan_df)
    assert all(
        pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max
        for file in list_parquet_files(tmp_path)
    )


def test_panel_reads_only_latest_day_partition_from_store(spark, tmp_path):
    trades_table = Store.at(spark, tmp_path).table("trades")
    for second in (0, 2 * DAY_SECONDS - 60, 2 * DAY_SECONDS - 1):
        trades_table.append_new(table(spark, "trades", [trade(second, 7)]))
    trades_table.compact(["2024-01-02"])
    vwap_df = dashboards.vwap_series(spark, str(tmp_path))
    assert collect_sorted_tuples(vwap_df) == [("AAA", at(2 * DAY_SECONDS - 60), 1, 7)]
    assert [file.split("/")[-3] for file in vwap_df.inputFiles()] == ["day=2024-01-02"]


def test_upsert_replaces_whole_rows_and_empty_upsert_is_noop(spark, tmp_path):
    metrics_table = Store.at(spark, tmp_path).table("trade_metrics")
    metrics_table.upsert(
        bars.trade_metrics(
            table(spark, "trades", [trade(0, 10), trade(1, 20), trade(60, 5)])
        )
    )
    updates_df = bars.trade_metrics(
        table(spark, "trades", [trade(0, 10, 0), trade(DAY_SECONDS, 7)])
    )
    for _ in range(2):
        metrics_table.upsert(updates_df)
        assert collect_sorted_tuples(
            metrics_table.read(), "window_start", "vwap", "volatility_alert"
        ) == [
            (at(0), None, False),
            (at(60), 5.0, False),
            (at(DAY_SECONDS), 7.0, False),
        ]
    files_before = list_parquet_files(tmp_path)
    metrics_table.upsert(updates_df.limit(0))
    assert list_parquet_files(tmp_path) == files_before


def make_bars(spark, prices: dict):
    return bars.trade_metrics(
        table(
            spark, "trades", [trade(second, price) for second, price in prices.items()]
        )
    )


def test_upsert_writes_only_incoming_rows_without_rewriting_files(spark, tmp_path):
    metrics_table = Store.at(spark, tmp_path).table("trade_metrics")
    metrics_table.upsert(
        make_bars(spark, dict.fromkeys(range(0, DAY_SECONDS // 2, 60), 1))
    )
    files_before = list_parquet_files(tmp_path)
    metrics_table.upsert(make_bars(spark, {DAY_SECONDS // 2 - 60: 2}))
    assert files_before < list_parquet_files(tmp_path)
    assert [
        pq.read_metadata(file).num_rows
        for file in list_parquet_files(tmp_path) - files_before
    ] == [1]
    assert collect_sorted_tuples(metrics_table.read().groupBy("vwap").count()) == [
        (1, 719),
        (2, 1),
    ]


@pytest.mark.parametrize("write", ["upsert", "replace_days"])
def test_partial_write_failure_does_not_lose_existing_bars(
    spark, tmp_path, monkeypatch, write
):
    metrics_table = Store.at(spark, tmp_path).table("trade_metrics")
    original_write = RevisedTable._write
    metrics_table.upsert(make_bars(spark, {0: 1, 60: 1, 7_200: 1}))

    def write_partially_then_fail(self, df, *args):
        original_write(self, df.filter("vwap = 2"), *args)
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="made-up"):
        patched.setattr(RevisedTable, "_write", write_partially_then_fail)
        getattr(metrics_table, write)(make_bars(spark, {0: 2, 60: 3}))
    assert collect_sorted_tuples(metrics_table.read(), "window_start", "vwap") == [
        (at(0), 2),
        (at(60), 1),
        (at(7_200), 1),
    ]
    getattr(metrics_table, write)(make_bars(spark, {0: 2, 60: 3}))
    assert (
        collect_sorted_tuples(metrics_table.read(), "vwap")
        == [(1,), (2,), (3,)][write == "replace_days" :]
    )


def test_revisions_are_compacted_on_hour_rollover(spark, tmp_path):
    metrics_table = Store.at(spark, tmp_path).table("trade_metrics")
    for prices in ({0: 1, 60: 1}, {60: 2}, {120: 3}, {3_600: 4}):
        metrics_table.upsert(make_bars(spark, prices))
    assert collect_sorted_tuples(metrics_table.read(), "vwap") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert len(
        metrics_table.read().inputFiles()
    ) == 2 and "Exchange" not in explain_plan(metrics_table.read())


def test_append_does_not_read_earlier_slot_partitions(spark, tmp_path):
    trades_table = Store.at(spark, tmp_path).table("trades")
    existing_trade = trade(601, 2)
    trades_table.append_new(table(spark, "trades", [trade(0, 1), existing_trade]))
    # Add corrupt files so that any read of the earlier partition fails.
    for i in range(3_000):
        (tmp_path / f"trades/day=2024-01-01/slot=0/part-{i}.parquet").write_text(
            "not Parquet"
        )
    trades_table.append_new(table(spark, "trades", [existing_trade, trade(602, 3)]))
    assert collect_sorted_tuples(
        trades_table.scan(at(600), at(DAY_SECONDS)), "price"
    ) == [(2,), (3,)]


def test_latest_record_queries_read_only_required_day_partitions(spark, tmp_path):
    rows = [
        trade(day * DAY_SECONDS + 60 * minute, day)
        for day in range(6)
        for minute in range(4)
    ]
    Store.at(spark, tmp_path).table("trades").append(table(spark, "trades", rows))
    for job in (dashboards.latest_trades, dashboards.latest_bars):
        latest_df = job(spark, str(tmp_path))
        assert collect_sorted_tuples(latest_df) == collect_sorted_tuples(
            job(spark, append_table_file(tmp_path / job.__name__, "trades", rows))
        )
        assert {file.split("/")[-3] for file in latest_df.inputFiles()} == {
            "day=2024-01-05",
            "day=2024-01-06",
        }


def test_save_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "members").mkdir()
    (tmp_path / "members" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="something other"):
        Store.at(spark, tmp_path).save("members", spark.range(1))


def test_collections_load_from_json_array_files(spark, tmp_path):
    # Synthetic member.
    members = [
        {
            "member_id": "m",
            "seq": 1,
            "name": ' "É"\n',
            "email": "",
            "tags": ["a", None, "a"],
        }
    ]
    (tmp_path / "members.json").write_text("\n" + json.dumps(members, indent=2))
    assert (
        collect_dicts(
            json_collections.load_collection(
                spark, f"{tmp_path}/members.json", schemas.MEMBERS
            )
        )
        == members
    )


def test_load_collection_maps_ids_and_derives_seq_from_array_order(spark, tmp_path):
    (tmp_path / "groups.json").write_text(
        '[{"id": "b", "name": "B"}, {"id": "a", "name": "A"}]'
    )
    groups_df = json_collections.load_collection(
        spark, f"{tmp_path}/groups.json", schemas.MEMBER_GROUPS
    )
    assert collect_sorted_tuples(groups_df, "seq", "group_id") == [(1, "b"), (2, "a")]


def test_load_collection_detects_format_per_file(spark, tmp_path):
    members = [{"member_id": f"m{i}", "seq": i} for i in range(8)]
    (tmp_path / "an array [1].json").write_text(json.dumps(members[:5], indent=1))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, members[5:])))
    (tmp_path / "nothing.json").write_text("[]")
    members_df = json_collections.load_collection(spark, str(tmp_path), schemas.MEMBERS)
    assert (
        collect_dicts(members_df.select("member_id", "seq").orderBy("seq")) == members
    )


def test_default_signals_are_seeded_only_when_collection_is_missing(spark, tmp_path):
    path = f"{tmp_path}/signals"
    default_signals = DEFAULTS.subscribers.starter_signals
    assert json_collections.load_collection(spark, path, schemas.SIGNALS).isEmpty()
    signals_df = json_collections.load_signals(
        spark, path, default_signals, DEFAULTS.thresholds
    )
    assert collect_sorted_tuples(signals_df, "seq", "ticker", "enabled") == [
        (1, "BTC", True),
        (2, "ETH", True),
        (3, "BNB", True),
    ]
    json_collections.save_collection(signals_df.limit(0), path)
    assert json_collections.load_signals(
        spark, path, default_signals, DEFAULTS.thresholds
    ).isEmpty()


def test_records_round_trip_through_kafka_schema(spark):
    records_df = table(
        spark, "topic_log", [topic_record(1, b"\xff{}", msg_key="AAA", log_offset=42)]
    )
    sent_df = topics.to_kafka(records_df)
    assert collect_dicts(sent_df)[0]["headers"] == [
        {"key": "frame_seq", "value": b"42"}
    ]
    broker_metadata = {"partition": lit(0), "offset": lit(7), "timestamp": lit(at(1))}
    received_df = sent_df.withColumns(
        {"key": col("key").cast("binary"), **broker_metadata}
    )
    assert collect_dicts(
        topics.from_kafka(received_df, in_frame_order=True)
    ) == collect_dicts(records_df)
    assert collect_sorted_tuples(topics.from_kafka(received_df), "log_offset") == [(7,)]
    headerless_df = received_df.withColumn("headers", F.slice("headers", 1, 0))
    assert collect_sorted_tuples(
        topics.from_kafka(headerless_df, in_frame_order=True), "log_offset"
    ) == [(7,)]


def test_collector_consumers_start_from_earliest_offset(spark, tmp_path):
    broker = shared.get_output_broker(Store.at(spark, tmp_path), KAFKA_SETTINGS)
    options = broker.subscribe_options(["a"])
    assert (
        options["startingOffsets"],
        options["includeHeaders"],
        broker.in_frame_order,
    ) == ("earliest", "true", True)


def test_topic_tail_reads_from_configured_broker(spark, tmp_path, monkeypatch):
    def fake_subscribe(broker, *_):
        assert broker.subscribe_options([])["startingTimestamp"] == str(
            epoch_millis_at(5)
        )
        return stream_table(
            spark,
            append_table_file(
                tmp_path, "topic_log", [topic_record(9, b"from the broker")]
            ),
            "topic_log",
        )

    monkeypatch.setattr(topics.KafkaTopics, "subscribe", fake_subscribe)
    tail_df = feed.topic_tail_stream(
        spark, f"{tmp_path}/no files", settings=KAFKA_SETTINGS, started_at=at(5)
    )
    assert collect_sorted_tuples(tail_df, "payload_text") == [("from the broker",)]


def test_kafka_options_can_be_overridden():
    broker = topics.KafkaTopics(
        "broker.example.com:9092", {"startingOffsets": "earliest"}
    )
    options = broker.subscribe_options(["a", "b"])
    assert (
        options["subscribe"],
        options["startingOffsets"],
        options["failOnDataLoss"],
    ) == ("a,b", "earliest", "false")
    assert broker.publish_options()["kafka.acks"] == "all"
