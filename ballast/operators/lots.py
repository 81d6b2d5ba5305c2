"""First-in, first-out matching of sales with the purchases they close.

Quantities are whole thousandths, so sums are exact. A sale closes only what was
bought before it. With S the running sum of purchases minus sales and M the lowest
S so far (at most 0), a sale that lowers M is uncovered by just that much. Laid end to
end, purchases and the covered parts of sales then fill the same line in the same
order. Its borders cut it into stretches that belong to one purchase and one sale each,
so no purchase is ever joined with all sales of its symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballast.functions.columns import as_date, null_if_nan


def usable_trades(trades: DataFrame, as_of) -> DataFrame:
    """Each purchase and sale up to ``as_of`` once, with ``units`` in thousandths."""
    side, symbol = F.lower(F.trim("side")), F.upper(F.trim("symbol"))
    units = F.round(F.round(null_if_nan(F.col("quantity")), 3) * 1000).cast("long")
    return (trades.where(F.to_date("executed_at") <= as_date(as_of)).dropDuplicates(["trade_id"])
            .select("trade_id", "portfolio_id", "executed_at", symbol.alias("symbol"), side.alias("side"), units.alias("units"),
                    null_if_nan(F.col("price")).alias("price"), F.coalesce(null_if_nan(F.col("fee")), F.lit(0.0)).alias("fee"))
            .where(F.col("side").isin("buy", "sell") & (F.col("symbol") != "") & (F.col("units") > 0)))


def cost_basis(trades: DataFrame, as_of) -> DataFrame:
    """One row per purchase and sale that meet, per open rest of a purchase and per uncovered rest of a sale.

    Fees are shared out by quantity. Figures that need a price or a trade that isn't there are NULL.
    """
    held = ["portfolio_id", "symbol"]
    in_order = Window.partitionBy(*held).orderBy("executed_at", "trade_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bought = F.col("side") == "buy"
    balance = usable_trades(trades, as_of).withColumn("sum", F.sum(F.when(bought, F.col("units")).otherwise(-F.col("units"))).over(in_order))
    lowest = balance.withColumn("lowest", F.least(F.min("sum").over(in_order), F.lit(0)))
    before = F.coalesce(F.lag("lowest").over(Window.partitionBy(*held).orderBy("executed_at", "trade_id")), F.lit(0))
    split = lowest.withColumn("uncovered", before - F.col("lowest")).withColumn("covered", F.col("units") - F.col("uncovered"))
    same_side = Window.partitionBy(*held, "side").orderBy("executed_at", "trade_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trade = F.struct("trade_id", "units", "price", "fee")
    borders = (split.where("covered > 0").withColumn("border", F.sum("covered").over(same_side))
               .groupBy(*held, "border").agg(F.max(F.when(bought, trade)).alias("buy"), F.max(F.when(~bought, trade)).alias("sell")))
    # from the last border back, so that the trade ahead is the last one seen and every frame only grows
    back = Window.partitionBy(*held).orderBy(F.desc("border"))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = borders.select(*held, (F.col("border") - F.coalesce(F.lead("border").over(back), F.lit(0))).alias("closed"),
                         *(F.last(c, ignorenulls=True).over(seen).alias(c) for c in ("buy", "sell")))
    rest = split.where("uncovered > 0").select(*held, F.col("uncovered").alias("closed"), trade.alias("sell"))
    share = lambda t: F.col("closed") / F.col(f"{t}.units") * F.col(f"{t}.fee")
    quantity = F.col("closed") / 1000
    cost, proceeds = quantity * F.col("buy.price") + share("buy"), quantity * F.col("sell.price") - share("sell")
    return met.unionByName(rest, allowMissingColumns=True).select(
        *held, F.col("buy.trade_id").alias("buy_id"), F.col("sell.trade_id").alias("sell_id"), quantity.alias("quantity"),
        *(F.round(v, 4).alias(c) for c, v in (("cost", cost), ("proceeds", proceeds), ("gain", proceeds - cost))))
