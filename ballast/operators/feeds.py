"""Dashboard feed documents.

Every feed carries the same envelope whatever its name: ``meta.description``
and ``data.{diagnostics, factor_timing, saa}``. Diagnostics come from
universe coverage; the model sections are the configured placeholders
(signals list each class that delivered returns). The per-feed tables that
the names promise are written beside the documents by the scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballast.operators.models import BASE_SAA_ID, HORIZONS, MIN_OBS, MODEL_TYPE, RISK_PROFILES

# The dashboard feeds: cadence, name and description.
FEEDS = (
    ("daily", "cross_asset_heatmap", "Daily performance and volatility snapshot across asset classes."),
    ("daily", "risk_factors_summary", "Key risk factor moves and z-scores."),
    ("weekly", "factor_timing_grid", ""),
    ("weekly", "drawdown_summary", ""),
    ("monthly", "saa_proposals", ""),
)


def _horizons() -> Column:
    return F.array(*[F.lit(int(h)) for h in HORIZONS])


def factor_timing_section(signals: Column) -> Column:
    config = F.struct(F.lit(True).alias("enabled"), _horizons().alias("horizons"),
                      F.lit(MODEL_TYPE).alias("model_type"), F.lit(MIN_OBS).alias("min_obs"))
    return F.struct(config.alias("config"), signals.alias("signals"))


def saa_section() -> Column:
    aversion = F.struct(*[F.lit(float(v)).alias(k) for k, v in RISK_PROFILES])
    return F.struct(F.lit(BASE_SAA_ID).alias("base_saa_id"), aversion.alias("risk_aversion"),
                    F.array().cast("array<string>").alias("proposed_tilts"))


def dashboard_feed(coverage: DataFrame,
                  feeds: tuple[tuple[str, str, str], ...] = FEEDS, cadence: str | None = None,
                  factor_timing: bool = True, saa: bool = True) -> DataFrame:
    """One row per feed: ``cadence, name, description, payload`` (JSON text).

    ``coverage`` is ``universe_coverage`` output, one row per class. Signals
    list the classes with returns, which are those with ``actual`` above 0.
    ``cadence`` keeps only that cadence's feeds; a model section that is
    switched off is written as ``{}``.
    """
    chosen = tuple(f for f in feeds if cadence is None or f[0] == cadence)
    diag_entry = F.struct("asset_class", F.struct("expected", "actual", "coverage"))
    signal_entry = F.struct("asset_class", F.struct(F.lit(0.0).alias("dummy_signal"),
                                                    _horizons().alias("horizons")))
    diagnostics = coverage.agg(
        F.map_from_entries(F.collect_list(diag_entry)).alias("diagnostics"),
        F.map_from_entries(F.collect_list(F.when(F.col("actual") > 0, signal_entry))).alias("signals"))
    off = F.create_map().cast("map<string,string>")
    timing = factor_timing_section(F.col("signals")) if factor_timing else off
    allocation = saa_section() if saa else off
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("cadence"), F.lit(n).alias("name"),
                                       F.lit(d).alias("description")) for c, n, d in chosen]))
    payload = F.to_json(F.struct(
        F.struct(F.col("description")).alias("meta"),
        F.struct(F.col("diagnostics"), timing.alias("factor_timing"),
                 allocation.alias("saa")).alias("data")), {"ignoreNullFields": "false"})
    return (diagnostics.select("diagnostics", "signals", rows)
            .select("cadence", "name", "description", payload.alias("payload")))
