"""Operator-configurable settings, their defaults, and a TOML config loader."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass
from datetime import datetime
from typing import Any, get_args, get_origin


@dataclass(frozen=True)
class Topics:
    """Topic names and the exchange stream types to ingest."""

    trades: str = "market.trades"
    quotes: str = "market.book_ticker"
    unusable: str = "market.unusable_frames"
    partitions: int = 3
    stream_types: tuple[str, ...] = ("trade", "aggTrade", "bookTicker")
    quote_stream_types: tuple[str, ...] = ("bookTicker",)

    @property
    def market(self) -> tuple[str, str]:
        return self.trades, self.quotes


@dataclass(frozen=True)
class Thresholds:
    """Anomaly detection thresholds for bars. ``volatility`` is in price units; the others are multipliers."""

    volatility: float = 2.0
    spread_multiplier: float = 3.0
    volume_multiplier: float = 2.0
    volatility_multiplier: float = 2.0
    trailing_seconds: int = 300


@dataclass(frozen=True)
class Streams:
    """Trigger intervals, allowed lateness and staleness timeout for streaming jobs on a live feed."""

    lateness_seconds: int = 10
    metrics_trigger_seconds: int = 10
    landing_trigger_seconds: int = 2
    live_trigger_seconds: int = 1
    live_lateness_seconds: int = 2
    stale_after_seconds: int = 5


@dataclass(frozen=True)
class Dashboard:
    """Dashboard panel settings. If ``as_of`` is unset, time ranges end at the latest stored row."""

    symbols: tuple[str, ...] = ("VELQUSDT", "ORZAUSDT", "NUMKUSDT")
    as_of: datetime | None = None
    range_seconds: int = 1800
    tile_seconds: int = 120
    flag_count_seconds: int = 300

    def __post_init__(self):
        if self.as_of is not None and self.as_of.tzinfo is None:
            raise ValueError("as_of needs a UTC offset")


@dataclass(frozen=True)
class Rule:
    """An alert rule. ``watches`` selects the type of flagged bar to monitor: volatility or spread."""

    name: str
    watches: str
    summary: str
    details: str

    def __post_init__(self):
        if self.watches not in ("volatility", "spread"):
            raise ValueError(f"Rule {self.name!r} must watch 'volatility' or 'spread'")


@dataclass(frozen=True)
class Alerting:
    """Alert rules, their evaluation schedule and notification throttling."""

    rules: tuple[Rule, ...] = (
        Rule(
            "Volatility Alert",
            "volatility",
            "Prices are swinging more than the volatility threshold allows.",
            "At least one symbol had a volatile trade bar in the last minute.",
        ),
        Rule(
            "Spread Warning",
            "spread",
            "The gap between best bid and best ask has widened.",
            "At least one symbol had a warned spread bar in the last minute.",
        ),
    )
    tick_seconds: int = 30
    # Rules on open bars are evaluated at this offset after each multiple of tick_seconds.
    tick_offset_seconds: int = 20
    lookback_seconds: int = 60
    hold_seconds: int = 60
    wait_seconds: int = 30
    check_seconds: int = 300
    repeat_seconds: int = 3600
    # Subject template for all notifications; {name} is the rule name.
    subject: str = "[Crypto Alert] {name} triggered"
    recipient: str = "risk-desk@example.com"
    dashboard_url: str = "https://dashboards.example.com/risk-monitor"

    def __post_init__(self):
        if min(self.tick_seconds, self.lookback_seconds, self.check_seconds) <= 0:
            raise ValueError(
                "tick_seconds, lookback_seconds and check_seconds must be positive"
            )
        if (
            self.lookback_seconds % self.tick_seconds
            or self.hold_seconds % self.tick_seconds
        ):
            raise ValueError(
                "lookback_seconds and hold_seconds must be whole numbers of ticks"
            )


@dataclass(frozen=True)
class StarterSignal:
    signal_id: str
    symbol: str
    name: str
    ticker: str
    color: str


@dataclass(frozen=True)
class Subscribers:
    """The sender address for manually composed emails and the default signals for a new registry."""

    sender: str = "Crypto Signals <signals@example.com>"
    # ID, symbol, name, ticker and chart color of the three coins monitored by default.
    starter_signals: tuple[StarterSignal, ...] = (
        StarterSignal("sig-btc", "BTCUSDT", "Bitcoin", "BTC", "#F7931A"),
        StarterSignal("sig-eth", "ETHUSDT", "Ethereum", "ETH", "#627EEA"),
        StarterSignal("sig-bnb", "BNBUSDT", "BNB", "BNB", "#F3BA2F"),
    )


@dataclass(frozen=True)
class Storage:
    """Retention of raw trades and quotes in calendar days, including the current day. Unlimited by default."""

    retention_days: int | None = None

    def __post_init__(self):
        if self.retention_days is not None and self.retention_days < 1:
            raise ValueError("retention_days must be at least 1")


@dataclass(frozen=True)
class Kafka:
    """Kafka connection settings for streaming jobs. If ``servers`` is unset, topics are file-backed."""

    servers: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. If ``url`` is set, the landing and metrics jobs also write to the database."""

    url: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


@dataclass(frozen=True)
class Settings:
    topics: Topics = Topics()
    thresholds: Thresholds = Thresholds()
    streams: Streams = Streams()
    dashboard: Dashboard = Dashboard()
    alerting: Alerting = Alerting()
    subscribers: Subscribers = Subscribers()
    storage: Storage = Storage()
    kafka: Kafka = Kafka()
    database: Database = Database()


DEFAULTS = Settings()


def load_settings(path: str) -> Settings:
    """Load settings from a TOML file with one table per section. Omitted settings use their defaults."""
    with open(path, "rb") as file:
        return _parse_setting(Settings, tomllib.load(file))


def _parse_setting(target_type: Any, value: Any) -> Any:
    if is_dataclass(target_type):
        field_types = {f.name: f.type for f in fields(target_type)}
        if unknown_keys := sorted(set(value) - set(field_types)):
            raise ValueError(
                f"Unknown settings in {target_type.__name__}: {', '.join(unknown_keys)}"
            )
        return target_type(
            **{
                name: _parse_setting(field_types[name], raw_value)
                for name, raw_value in value.items()
            }
        )
    if get_origin(target_type) is tuple:
        return tuple(_parse_setting(get_args(target_type)[0], item) for item in value)
    return value
