"""Published portfolio queries: read ``holdings`` from a warehouse folder and
run the portfolio analytics with the standard parameters."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ballast.functions.columns import as_date
from ballast.jobs.common import DEFAULT_AS_OF, new_run, output_root, warehouse_key
from ballast.operators import blueprint as B
from ballast.operators import exports as E
from ballast.operators import factors as R
from ballast.operators import lots as L
from ballast.operators import matching as M
from ballast.operators import portfolio as P
from ballast.sources.batches import BatchTable
from ballast.sources.feeds import write_dated, write_table
from ballast.sources.records import position_records
from ballast.sources.typed_scan import typed_scan


def _holdings(spark: SparkSession, warehouse: str) -> DataFrame:
    return typed_scan(spark, "holdings", warehouse)


def _dated(spark: SparkSession, warehouse: str, df: DataFrame, table: str, as_of: str) -> DataFrame:
    """Write one date of an output table in a new run, and read it back."""
    with new_run(spark, warehouse, table, as_of) as folder:
        write_dated(df, os.path.join(folder, table), as_of)
    written = spark.read.parquet(os.path.join(folder, table, f"as_of={as_of}"))
    return written.withColumn("as_of", as_date(as_of)).select(df.columns)


def typed_scan_holdings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Broker holdings with the declared schema, NaN as NULL."""
    return _holdings(spark, warehouse)


def position_weights(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.position_weights(_holdings(spark, warehouse))


def asset_allocation(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.asset_allocation(_holdings(spark, warehouse))


def top_positions(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.top_positions(_holdings(spark, warehouse), k=5)


def herfindahl_index(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.herfindahl_index(_holdings(spark, warehouse))


def stress_test(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.stress_test(_holdings(spark, warehouse))


def growth_projection(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.growth_projection(_holdings(spark, warehouse), contribution=P.MONTHLY_CONTRIBUTION,
                               months=12)


def rebalance_actions(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.rebalance_actions(_holdings(spark, warehouse))


def concentration_actions(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.concentration_actions(_holdings(spark, warehouse), max_single=P.MAX_SINGLE_POSITION, k=5)


def action_plan(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.action_plan(_holdings(spark, warehouse))


def portfolio_snapshot(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the snapshot of ``as_of`` to the snapshot table, and return what was written."""
    return _dated(spark, warehouse, P.portfolio_snapshot(_holdings(spark, warehouse), as_of), "portfolio_snapshot", as_of)


def portfolio_factor_exposure(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.portfolio_factor_exposure(_holdings(spark, warehouse))


def goal_contribution(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.goal_contribution(_holdings(spark, warehouse), goal=100000.0, months=120)


def broker_holdings_import(spark: SparkSession, warehouse: str) -> DataFrame:
    """Turn the broker exports into the holdings history table, and return that.

    Positions without a symbol or quantity go to the quarantine table, and
    exports without positions to the table of failed exports. All three are
    made from all exports, so importing them again changes nothing.
    """
    exports = typed_scan(spark, "broker_exports", warehouse)
    folder = os.path.join(output_root(spark), "broker_holdings", warehouse_key(warehouse))
    history = os.path.join(folder, "history")
    positions = E.exported_positions(exports).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(positions.where("accepted").drop("accepted"), history)
        write_table(positions.where("not accepted").drop("accepted"), os.path.join(folder, "quarantine"))
    finally:
        positions.unpersist()
    write_table(E.failed_exports(exports), os.path.join(folder, "failed"))
    return spark.read.parquet(history)


IMPORTED = ("file_id long, record int, portfolio_id long, symbol string, quantity double, price double, asset_class string, "
            "reason string, raw string, rejected boolean")


def broker_file_import(spark: SparkSession, warehouse: str) -> DataFrame:
    """Import the uploaded broker files that are new since the last run; return the records of all files.

    Positions go to the part of the table under ``rejected=false``. Records and files that don't fit are
    quarantined under ``rejected=true``, with the reason and their text.
    """
    table = BatchTable(spark, os.path.join(output_root(spark), "broker_files", warehouse_key(warehouse)), IMPORTED)
    files = typed_scan(spark, "broker_files", warehouse).dropDuplicates(["file_id"])
    new = files.join(table.read().select("file_id").distinct(), "file_id", "left_anti")
    table.append(position_records(new), "rejected")
    return table.read().select("file_id", "record", "portfolio_id", "rejected", "symbol", "quantity", "price", "asset_class")


def investor_blueprint(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write every investor's blueprint for ``as_of`` to the blueprint table, and return what was written."""
    positions = E.exported_positions(typed_scan(spark, "broker_exports", warehouse))
    blueprint = B.investor_blueprint(B.holdings_on(positions, as_of), typed_scan(spark, "investor_plans", warehouse), as_of)
    return _dated(spark, warehouse, blueprint, "investor_blueprint", as_of)


def portfolio_pnl_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Value, profit or loss and money moved of every portfolio and export date."""
    return E.portfolio_pnl_history(typed_scan(spark, "broker_exports", warehouse))


def portfolio_historical_risk(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The past year's class returns replayed on every portfolio's holdings."""
    return R.portfolio_historical_risk(_holdings(spark, warehouse), typed_scan(spark, "daily_returns", warehouse),
                                       typed_scan(spark, "universe", warehouse), as_of)


def cost_basis(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cost, proceeds and gain of every lot sold, and the lots still open."""
    return L.cost_basis(typed_scan(spark, "broker_trades", warehouse), as_of)


def duplicate_portfolio_imports(spark: SparkSession, warehouse: str) -> DataFrame:
    return P.duplicate_portfolio_imports(_holdings(spark, warehouse))


def action_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every suggestion to trim, add or reduce, from the export that first raised it to the one that settled it."""
    return E.action_history(typed_scan(spark, "broker_exports", warehouse), typed_scan(spark, "investor_plans", warehouse))


def portfolio_benchmark_match(spark: SparkSession, warehouse: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The index that each portfolio's shares resemble most."""
    return M.closest_benchmark(_holdings(spark, warehouse), typed_scan(spark, "benchmark_constituents", warehouse), as_of)
