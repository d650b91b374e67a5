"""Signal detection and backtesting over each ticker's full history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions import readings
from candlemill.functions.numeric import simple_return
from candlemill.operators.indicators import (
    PRICE,
    Atr,
    Macd,
    MovingAverages,
    PriorHigh,
    Rsi,
    with_basis_price,
    with_indicators,
)
from candlemill.operators.ranking import exact_medians
from candlemill.operators.trade_rules import FirstExit, MacdCrossovers, TrailingStop
from candlemill.operators.windows import DAILY, label_runs
from candlemill.session import materialize


def find_perfect_order_runs(series: DataFrame) -> DataFrame:
    """Find runs of consecutive rows with close > ma25 > ma75 > ma200, flagging ongoing runs."""
    averages = with_indicators(series, MovingAverages((25, 75, 200)))
    runs = label_runs(averages, F.coalesce(readings.is_perfect_order(), F.lit(False)))
    is_current = F.col("next_label").isNull().alias("is_current")
    return runs.filter("label").select(
        "ticker", "start_date", "end_date", "sessions", is_current
    )


def find_momentum_signals(series: DataFrame) -> DataFrame:
    """Find rows where the MACD histogram turned positive or increased while positive."""
    crossovers = with_indicators(series, Macd(), MacdCrossovers())
    previous_hist = F.col("earlier_hist")
    is_accelerating = (F.col("macd_hist") > previous_hist) & (previous_hist > 0)
    signal = F.when(F.col("golden_cross"), "golden_cross").when(
        is_accelerating, "accelerating"
    )
    return crossovers.filter(signal.isNotNull()).select(
        "ticker",
        "date",
        signal.alias("signal"),
        "close",
        "macd_hist",
        previous_hist.alias("previous_hist"),
    )


def rank_momentum_leaders(
    series: DataFrame, top_n: int = 3, lookback: int = 3
) -> DataFrame:
    """Return each date's top rising-volume tickers by MACD histogram gain relative to price."""
    volumes = series.withColumn("earlier_volume", DAILY.lag("volume", lookback - 1))
    crossovers = with_indicators(volumes, Macd(), MacdCrossovers(lookback - 1))
    hist_change = F.col("macd_hist") - F.col("earlier_hist")
    # Each map task shuffles only its local top N rows per date.
    rank = F.row_number().over(
        Window.partitionBy("date").orderBy(F.desc("score"), "ticker")
    )
    leaders = (
        crossovers.filter(
            (hist_change > 0) & (F.col("volume") > F.col("earlier_volume"))
        )
        .withColumn("score", hist_change / F.col("close") * 100)
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
    )
    return leaders.select(
        "date",
        "place",
        "ticker",
        "score",
        "macd_hist",
        "earlier_hist",
        "volume",
        "earlier_volume",
    )


def find_breakouts(series: DataFrame) -> DataFrame:
    """Find rows that closed above the highest high of the preceding 252 rows."""
    levels = with_indicators(
        series.withColumn("position", DAILY.position()), PriorHigh()
    )
    prior_high = F.col("prior_high")
    return levels.filter(_is_breakout()).select(
        "ticker",
        "date",
        "close",
        prior_high,
        ((F.col("close") - prior_high) / prior_high * 100).alias("excess_pct"),
        F.col("prior_high_confidence").alias("confidence"),
        (F.col("position") - DAILY.lag("position"))
        .cast("bigint")
        .alias("sessions_since_last"),
    )


def find_buying_surges(
    series: DataFrame, lookback: int = 20, min_ratio: float = 2
) -> DataFrame:
    """Find rows where the close rose on at least ``min_ratio`` times the trailing mean volume."""
    volume = F.col("volume")
    avg_volume = F.col("usual_volume")
    with_baseline = series.withColumns(
        {
            "usual_volume": F.avg(F.when(volume >= 0, volume)).over(
                DAILY.preceding(lookback)
            ),
            "is_rising": (DAILY.position() > lookback)
            & (F.col("close") > DAILY.lag("close")),
        }
    )
    surges = with_baseline.filter(
        F.col("is_rising") & (avg_volume > 0) & (volume >= min_ratio * avg_volume)
    )
    volume_ratio = (volume / avg_volume).alias("volume_ratio")
    return surges.select("ticker", "date", "close", volume, avg_volume, volume_ratio)


def compute_trailing_stops(series: DataFrame) -> DataFrame:
    """Compute each row's trailing stop, whether it was hit, and its leg number between hits."""
    stops = with_indicators(series, Atr(), TrailingStop()).filter(
        F.col("atr14").isNotNull()
    )
    return stops.select(
        "ticker", "date", "close", "atr14", "stop_price", "stopped", "leg_no"
    )


def evaluate_golden_crosses(series: DataFrame) -> DataFrame:
    """Backtest each golden cross, reporting whether its stop or target was hit first, and when."""
    trades = with_indicators(series, Macd(), MacdCrossovers(), Atr(), FirstExit())
    entries = trades.filter(F.col("golden_cross") & (F.col("atr14") > 0))
    outcome_columns = [
        "stop_price",
        "target_price",
        "outcome",
        "exit_date",
        "sessions_held",
    ]
    return entries.select("ticker", "date", "close", *outcome_columns)


def compute_forward_returns(
    series: DataFrame, horizons: Sequence[int] = (1, 5, 25)
) -> DataFrame:
    """Aggregate forward returns across tickers by signal and horizon, with an ``all`` baseline."""
    forward_prices = {
        f"after{horizon}": DAILY.lead(PRICE, horizon) for horizon in horizons
    }
    indicators = (
        MovingAverages((25, 75, 200)),
        PriorHigh(),
        Rsi(),
        Macd(),
        MacdCrossovers(),
    )
    enriched = with_indicators(
        with_basis_price(series).withColumns(forward_prices), *indicators
    )
    rsi_state = readings.classify_oscillator(F.col("rsi14"), readings.RSI_THRESHOLDS)
    signals = {
        "all": F.lit(True),
        "overheated": rsi_state == "overheated",
        "oversold": rsi_state == "oversold",
        "perfect_order": readings.is_perfect_order(),
        "golden_cross": F.col("golden_cross"),
        "breakout": _is_breakout(),
    }
    returns = {
        str(n): simple_return(F.col(PRICE), F.col(f"after{n}")) for n in horizons
    }
    flagged = materialize(
        enriched.withColumns(signals | returns).select(*signals, *returns)
    )
    observations = (
        flagged.unpivot(list(returns), list(signals), "signal", "holds")
        .filter("holds")
        .unpivot("signal", list(returns), "horizon", "value")
        .filter(F.col("value").isNotNull())
    )
    group_keys = ["signal", "horizon"]
    stats = observations.groupBy(*group_keys).agg(
        F.count("*").alias("cases"),
        F.avg("value").alias("mean_return"),
        (F.count_if(F.col("value") > 0) / F.count("*")).alias("up_share"),
    )
    return stats.join(
        exact_medians(observations, group_keys, "value"), group_keys
    ).select(
        "signal",
        F.col("horizon").cast("int"),
        "cases",
        "mean_return",
        F.col("median").alias("median_return"),
        "up_share",
    )


def compute_max_drawdowns(series: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    price = F.col(PRICE)
    # Each row at the running peak starts a drawdown period, which lasts until the next one starts.
    peak_date = F.max(F.when(price == F.col("peak_price"), F.col("date"))).over(
        DAILY.so_far
    )
    drawdowns = (
        with_basis_price(series)
        .filter(price > 0)
        .withColumn("peak_price", F.max(price).over(DAILY.so_far))
        .withColumns(
            {"peak_date": peak_date, "drawdown": 1 - price / F.col("peak_price")}
        )
    )
    trough_sort_key = F.struct(
        (-F.col("drawdown")).alias("depth"), "date", price, "peak_price"
    )
    periods = drawdowns.groupBy("ticker", "peak_date").agg(
        F.min(trough_sort_key).alias("trough")
    )
    recovery_date = F.lead("peak_date").over(
        Window.partitionBy("ticker").orderBy("peak_date")
    )
    max_drawdowns = (
        periods.withColumn("recovery_date", recovery_date)
        .filter(F.col("trough.depth") < 0)
        .groupBy("ticker")
        .agg(F.min(F.struct("trough", "peak_date", "recovery_date")).alias("worst"))
        .select("ticker", "worst.*")
    )
    return max_drawdowns.select(
        "ticker",
        (-F.col("trough.depth")).alias("max_drawdown"),
        "peak_date",
        "trough.peak_price",
        F.col("trough.date").alias("trough_date"),
        F.col(f"trough.{PRICE}").alias("trough_price"),
        "recovery_date",
    )


def _is_breakout() -> Column:
    return (F.col("prior_high") > 0) & (F.col("close") > F.col("prior_high"))
