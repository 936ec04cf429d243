"""Tests for the CLI, settings files and dashboard refreshes."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import append_table_file, at, quote, trade, collect_sorted_tuples
from tickloom.cli import main
from tickloom.plans.dashboards import risk_monitor_refresh
from tickloom.settings import DEFAULTS, Dashboard, Rule, load_settings


def test_example_settings_match_defaults():
    assert (
        load_settings(Path(__file__).parents[1] / "settings.example.toml") == DEFAULTS
    )


def test_settings_file_overrides_only_specified_keys(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        '[[alerting.rules]]\nname = "Wide"\nwatches = "spread"\nsummary = "s"\ndetails = "d"\n'
    )
    settings = load_settings(settings_path)
    assert settings.alerting.rules == (Rule("Wide", "spread", "s", "d"),)
    assert (settings.alerting.hold_seconds, settings.thresholds) == (
        60,
        DEFAULTS.thresholds,
    )


def test_rejects_unknown_setting(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("[thresholds]\nvolatilty = 3\n")
    with pytest.raises(ValueError, match="volatilty"):
        load_settings(settings_path)


def test_refresh_overwrites_previous_output_and_excludes_data_after_as_of(
    spark, tmp_path, capsys
):
    append_table_file(
        tmp_path, "trades", [trade(0, 1), trade(60, 2), trade(125, 3), trade(135, 9)]
    )
    data_dir = append_table_file(tmp_path, "book_ticker", [quote(0, 1, 2)])
    (tmp_path / "settings.toml").write_text("[dashboard]\nrange_seconds = 100\n")
    refresh_args = [
        "market_overview_refresh",
        "--data",
        data_dir,
        "--out",
        f"{tmp_path}/out",
    ]
    main(refresh_args)
    assert "6.00" in capsys.readouterr().out
    main(
        [
            *refresh_args,
            "--as-of",
            "2024-01-01T00:02:10",
            "--settings",
            f"{tmp_path}/settings.toml",
        ]
    )
    chart_df = spark.read.parquet(f"{tmp_path}/out/market_overview/vwap")
    assert collect_sorted_tuples(chart_df, "vwap", "as_of") == [
        (2, at(130)),
        (3, at(130)),
    ]


def test_flag_counts_use_five_minute_lookback_when_chart_range_is_shorter(
    spark, tmp_path
):
    append_table_file(tmp_path, "trades", [trade(0, 10), trade(1, 20), trade(200, 10)])
    settings = replace(DEFAULTS, dashboard=Dashboard(range_seconds=60))
    counts_df = risk_monitor_refresh(
        spark,
        append_table_file(tmp_path, "book_ticker", []),
        tmp_path / "out",
        settings,
    )
    assert ("Volatility Alerts", 1, "red") in collect_sorted_tuples(
        counts_df, "panel", "flagged_bars", "status"
    )
    assert spark.read.parquet(f"{tmp_path}/out/risk_monitor/recent_anomalies").isEmpty()


def test_result_option_writes_output_to_parquet(spark, tmp_path):
    # Synthetic member data.
    members = [
        {"member_id": name, "name": name, "email": "x@example.com"}
        for name in ("Øre", "Ore")
    ]
    data_dir = append_table_file(tmp_path, "members", members)
    main(
        [
            "member_search",
            "--data",
            data_dir,
            "--text",
            "øR",
            "--result",
            f"{tmp_path}/found",
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/found"), "member_id"
    ) == [("Øre",)]
