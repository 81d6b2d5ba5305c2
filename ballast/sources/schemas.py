"""Declared schemas of the warehouse tables and the parameter tables.

Column names are lower case. Returns, weights, ratios and prices are doubles;
dates are ``DateType``; the USD load time is a UTC ``TimestampType``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, TS, L, I = (T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType(),
                      T.LongType(), T.IntegerType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "benchmark_master": _schema(
        ("benchmark_id", S), ("benchmark_name", S), ("currency", S), ("region", S),
        ("provider", S), ("inception_date", DT)),
    "benchmark_returns": _schema(
        ("trade_date", DT), ("benchmark_id", S), ("total_return_local", D),
        ("fx_rate_to_usd", D), ("vendor_batch_id", S)),
    "benchmark_returns_fx": _schema(
        ("trade_date", DT), ("benchmark_id", S), ("total_return_usd", D),
        ("fx_rate_to_usd", D), ("load_timestamp", TS)),
    "daily_returns": _schema(
        ("as_of_date", DT), ("benchmark_id", S), ("daily_return", D)),
    "universe": _schema(
        ("asset_class", S), ("benchmark_id", S), ("frequency", S), ("max_lag_days", I)),
    "benchmark_constituents": _schema(
        ("as_of_date", DT), ("next_rebalance_date", DT), ("benchmark_id", S), ("ticker", S),
        ("weight", D), ("sector", S), ("country", S), ("currency", S)),
    "constituent_fundamentals": _schema(
        ("ticker", S), ("period_end_date", DT), ("pe_ratio", D), ("pb_ratio", D),
        ("dividend_yield", D), ("revenue_growth", D), ("sector", S), ("country", S),
        ("source", S)),
    "prices_snapshots": _schema(
        ("trade_date", DT), ("ticker", S), ("close_price", D), ("volume", D),
        ("adjusted_close", D), ("fx_rate_to_usd", D), ("vendor_batch_id", S)),
    "holdings": _schema(
        ("holding_id", L), ("portfolio_id", L), ("symbol", S), ("quantity", D), ("price", D),
        ("asset_class", S), ("theme", S), ("beta", D), ("duration", D)),
    "investor_plans": _schema(
        ("portfolio_id", L), ("risk_tolerance", S), ("investment_horizon_years", I), ("objective", S),
        ("policy_targets", T.ArrayType(_schema(("asset_class", S), ("target", D)))),
        ("expected_returns", T.ArrayType(_schema(("asset_class", S), ("annual_return", D)))),
        ("stress_tests", T.ArrayType(_schema(("name", S), ("description", S), ("shocks", T.ArrayType(
            _schema(("asset_class", S), ("shock", D))))))),
        ("rebalance_threshold", D), ("max_single_position", D), ("monthly_contribution", D)),
    "broker_exports": _schema(
        ("export_id", L), ("portfolio_id", L), ("as_of_date", DT), ("received_at", TS),
        ("positions", T.ArrayType(_schema(("symbol", S), ("quantity", D), ("price", D), ("asset_class", S))))),
    "broker_trades": _schema(
        ("trade_id", L), ("portfolio_id", L), ("executed_at", TS), ("side", S), ("symbol", S),
        ("quantity", D), ("price", D), ("fee", D)),
    "broker_files": _schema(
        ("file_id", L), ("portfolio_id", L), ("received_at", TS), ("format", S), ("content", S)),
}

# Declared primary keys of the warehouse tables, in key order.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "benchmark_master": ("benchmark_id",),
    "benchmark_returns": ("benchmark_id", "trade_date"),
    "benchmark_returns_fx": ("benchmark_id", "trade_date"),
    "benchmark_constituents": ("benchmark_id", "ticker", "as_of_date"),
    "constituent_fundamentals": ("ticker", "period_end_date"),
    "prices_snapshots": ("ticker", "trade_date"),
}
