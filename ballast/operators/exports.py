"""Holdings history from dated broker exports.

Brokers send one file per portfolio and date, sometimes again, sometimes
corrected later and sometimes broken. Only the ids and dates of exports are
compared to find the valid one of each date; the positions are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballast.functions.columns import null_if_nan
from ballast.operators.blueprint import suggestions


def failed_exports(exports: DataFrame) -> DataFrame:
    """Exports that arrived without a list of positions, each once."""
    return (exports.where(F.col("positions").isNull())
            .select("export_id", "portfolio_id", "as_of_date", "received_at").distinct())


def valid_exports(exports: DataFrame) -> DataFrame:
    """(export_id, valid_to): per portfolio and date the export received last, then with the greatest id.

    ``valid_to`` is the date of the portfolio's next valid export, NULL on its newest.
    """
    last = F.max(F.struct("received_at", "export_id")).alias("_last")
    dated = exports.where(F.col("positions").isNotNull()).groupBy("portfolio_id", "as_of_date").agg(last)
    by_date = Window.partitionBy("portfolio_id").orderBy("as_of_date")
    return dated.select(F.col("_last.export_id").alias("export_id"), F.lead("as_of_date").over(by_date).alias("valid_to"))


def exported_positions(exports: DataFrame) -> DataFrame:
    """Every position of the valid exports, cleaned, with ``accepted``: whether it has a symbol and a quantity."""
    def text(name: str, fold) -> Column:
        value = fold(F.trim(F.col(f"_p.{name}")))
        return F.when(value != "", value).alias(name)

    once = exports.select("export_id", "portfolio_id", "as_of_date", "positions").dropDuplicates(["export_id"])
    rows = once.join(valid_exports(exports), "export_id").select(
        "portfolio_id", "as_of_date", "valid_to", "export_id", F.posexplode("positions").alias("_i", "_p"))
    rows = rows.select("portfolio_id", "as_of_date", "valid_to", "export_id", (F.col("_i") + 1).alias("position"),
                       text("symbol", F.upper), null_if_nan(F.col("_p.quantity")).alias("quantity"),
                       null_if_nan(F.col("_p.price")).alias("price"), text("asset_class", F.lower))
    return rows.withColumn("accepted", F.col("symbol").isNotNull() & F.col("quantity").isNotNull())


def portfolio_pnl_history(exports: DataFrame) -> DataFrame:
    """Value of every valid export, and its change split into price moves (``pnl``) and money moved (``flow``).

    ``pnl`` covers symbols that were held before and are held now, at their
    earlier quantity; cash and complete purchases or sales are flow.
    """
    valid = exports.select("export_id", "portfolio_id", "as_of_date").distinct().join(valid_exports(exports), "export_id")
    by_date = Window.partitionBy("portfolio_id").orderBy("as_of_date")
    dates = valid.select("portfolio_id", "as_of_date", F.lag("as_of_date").over(by_date).alias("previous_date"))
    amount = F.col("quantity") * F.col("price")
    units = (exported_positions(exports).where(F.col("accepted") & F.col("price").isNotNull())
             .groupBy("portfolio_id", "as_of_date", "symbol").agg(F.sum("quantity").alias("_units"), F.sum(amount).alias("_amount")))
    held = units.join(dates, ["portfolio_id", "as_of_date"])
    by_symbol = Window.partitionBy("portfolio_id", "symbol").orderBy("as_of_date")
    before = F.lag(F.struct("as_of_date", "_units", "_amount")).over(by_symbol)
    price = F.try_divide(F.col("_amount"), F.col("_units"))
    move = F.when((F.col("symbol") != "CASH") & (F.col("_before.as_of_date") == F.col("previous_date")),
                  F.col("_before._units") * (price - F.try_divide(F.col("_before._amount"), F.col("_before._units"))))
    sums = (held.withColumn("_before", before).groupBy("portfolio_id", "as_of_date")
            .agg(F.sum("_amount").alias("value"), F.sum(move).alias("pnl")))
    zero, later = F.lit(0.0), F.col("previous_date").isNotNull()
    rows = dates.join(sums, ["portfolio_id", "as_of_date"], "left").withColumns(
        {"value": F.coalesce("value", zero), "pnl": F.when(later, F.coalesce("pnl", zero))})
    change = F.col("value") - F.lag("value").over(by_date)
    return rows.select("portfolio_id", "as_of_date", "previous_date", "value", F.round("pnl", 6).alias("pnl"),
                       F.round(change - F.col("pnl"), 6).alias("flow"))


def action_history(exports: DataFrame, plans: DataFrame) -> DataFrame:
    """When each suggestion to a portfolio arose and when it was settled.

    Every valid export is judged on its own under the portfolio's plan, as if it
    were a portfolio. A suggestion goes on as long as the portfolio's next valid
    export repeats it; ``closed_on`` is the first export without it, NULL while it is open.
    """
    positions = exported_positions(exports).where("accepted")
    by_export = positions.select(F.col("position").cast("long").alias("holding_id"), F.col("export_id").alias("portfolio_id"),
                                 "symbol", "quantity", "price", "asset_class")
    files = exports.select("export_id", "portfolio_id", "as_of_date").dropDuplicates(["export_id"])
    plan_of_export = (files.select("export_id", "portfolio_id").join(plans, "portfolio_id").drop("portfolio_id")
                      .withColumnRenamed("export_id", "portfolio_id"))
    found = (suggestions(by_export, plan_of_export).withColumnRenamed("portfolio_id", "export_id")
             .join(files.join(valid_exports(exports), "export_id"), "export_id"))
    item = ["portfolio_id", "kind", "subject"]
    by_date = Window.partitionBy(*item).orderBy("as_of_date")
    goes_on = F.lag("valid_to").over(by_date).eqNullSafe(F.col("as_of_date"))
    runs = found.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_date))
    return runs.groupBy(*item, "_run").agg(
        F.min("as_of_date").alias("opened_on"), F.max_by("valid_to", "as_of_date").alias("closed_on"),
        F.count(F.lit(1)).alias("exports")).drop("_run")
