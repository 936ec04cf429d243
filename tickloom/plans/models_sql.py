"""DuckDB reference queries for the deterministic model outputs."""

from tickloom.plans.shared_sql import SPIKE_BARS_CTE, trade_bars

VOLUME_BASELINE_REGRESSION = f"""
    WITH {trade_bars()}, {SPIKE_BARS_CTE},
    points AS (
        SELECT symbol, ln(baseline_volume) AS x, ln(total_volume) AS y
        FROM spike_bars WHERE total_volume > 0 AND baseline_volume > 0),
    lines AS (
        SELECT symbol, count(*) AS examples, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
        FROM points GROUP BY symbol HAVING count(*) >= 10 AND stddev_pop(x) > 1e-6)
    SELECT symbol, examples, slope, intercept, sqrt(avg((y - intercept - slope * x) ** 2)) AS residual_stddev
    FROM lines JOIN points USING (symbol) GROUP BY ALL"""

# The labelled holdout set that the forecast model must score.
HELD_OUT_BARS = f"""
    WITH {trade_bars()},
    labelled AS (
        SELECT bar.symbol, bar.window_start, following.volatility_alert IS TRUE AS alerts_next,
            dense_rank() OVER (ORDER BY bar.window_start) AS minute_no,
            count(DISTINCT bar.window_start) OVER () AS minutes
        FROM trade_bars AS bar LEFT JOIN trade_bars AS following
            ON following.symbol = bar.symbol AND following.window_start = bar.window_end)
    SELECT symbol, window_start, alerts_next
    FROM labelled WHERE minute_no > 7 * minutes // 10 AND minute_no < minutes"""

LIQUIDITY_PROFILES = """
    SELECT symbol, count(*) AS quote_count,
        avg(20000 * (best_ask_price - best_bid_price) / (best_ask_price + best_bid_price)) AS mean_spread_bps,
        avg(best_bid_price::DOUBLE * best_bid_qty + best_ask_price::DOUBLE * best_ask_qty) AS mean_depth
    FROM book_ticker
    WHERE best_ask_price > best_bid_price AND least(best_bid_price, best_bid_qty, best_ask_qty) > 0
    GROUP BY symbol"""
