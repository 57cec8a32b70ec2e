"""Price threshold checks and alert generation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.ordering import first_per_key

SELL = "sell"
BUY = "buy"


@dataclass(frozen=True)
class Thresholds:
    """Price limits: strictly above ``high`` signals a sell, and strictly below ``low`` a buy."""

    low: float = 1.0
    high: float = 50.0

    def __post_init__(self) -> None:
        if not self.low <= self.high:
            raise ValueError(
                f"the floor {self.low} must not exceed the ceiling {self.high}"
            )

    def side(self) -> Column:
        """Return the alert side for ``price``, or null if no threshold is breached."""
        return F.when(_is_above(self.high), SELL).when(_is_below(self.low), BUY)


@dataclass(frozen=True)
class AlertTemplate:
    """The text of an alert. ``body`` is a format string that takes the ticker, then the price."""

    sell_subject: str = "Sell alert: price above the ceiling"
    buy_subject: str = "Buy alert: price below the floor"
    body: str = "%s is quoted at %s"


def _is_above(high: float) -> Column:
    # Spark treats NaN as greater than any number.
    return (F.col("price") > high) & ~F.isnan("price")


def _is_below(low: float) -> Column:
    return F.col("price") < low


def above_threshold(quotes: DataFrame, high: float) -> DataFrame:
    """Return the quotes priced strictly above ``high``."""
    return quotes.filter(_is_above(high))


def below_threshold(quotes: DataFrame, low: float) -> DataFrame:
    """Return the quotes priced strictly below ``low``, including zero and negative prices."""
    return quotes.filter(_is_below(low))


def threshold_breaches(
    quotes: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return every breaching quote with its ``side`` and its ``excess`` beyond the threshold."""
    price = F.col("price")
    return quotes.filter(
        _is_above(thresholds.high) | _is_below(thresholds.low)
    ).withColumns(
        {
            "side": thresholds.side(),
            "excess": F.greatest(price - thresholds.high, thresholds.low - price),
        }
    )


def extreme_breaches(
    quotes: DataFrame,
    thresholds: Thresholds = Thresholds(),
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the highest quote above the ceiling and the lowest below the floor in each group.

    Ties are broken by ascending ticker, then by the other columns in order. Supports streaming.
    """
    sort_key = F.when(F.col("side") == SELL, -F.col("price")).otherwise(F.col("price"))
    breaches = (
        threshold_breaches(quotes, thresholds)
        .drop("excess")
        .withColumn("mildness", sort_key)
    )
    other_cols = [name for name in quotes.columns if name not in group_by]
    return first_per_key(breaches, [*group_by, "side"], ["mildness", "ticker"]).select(
        *group_by, "side", *other_cols
    )


def highest_breach(
    quotes: DataFrame, high: float, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the highest-priced quote above ``high`` in each group."""
    return extreme_breaches(
        above_threshold(quotes, high), Thresholds(high, high), group_by
    ).drop("side")


def lowest_breach(
    quotes: DataFrame, low: float, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the lowest-priced quote below ``low`` in each group."""
    return extreme_breaches(
        below_threshold(quotes, low), Thresholds(low, low), group_by
    ).drop("side")


def build_price_alerts(
    quotes: DataFrame,
    thresholds: Thresholds = Thresholds(),
    template: AlertTemplate = AlertTemplate(),
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Build at most one sell and one buy alert per group, each for the most extreme quote."""
    subject = F.when(F.col("side") == SELL, template.sell_subject).otherwise(
        template.buy_subject
    )
    return extreme_breaches(
        quotes.select(*group_by, "ticker", "price"), thresholds, group_by
    ).withColumns(
        {"subject": subject, "body": F.format_string(template.body, "ticker", "price")}
    )
