"""Purchase cadence jobs and the churn-threshold study.

Each job takes ``(spark, data_dir)`` and starts from the stored client-day table of its order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.operators import cadence as CA
from lapsekit.operators import folds as FO
from lapsekit.operators import revenue as RV
from lapsekit.plans.daily import client_days
from lapsekit.session import run_dir
from lapsekit.settings import DEFAULT_SETTINGS, Settings
from lapsekit.sources.files import write_results


def _cadence(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return CA.client_cadence(client_days(spark, data_dir, settings))


def _gap_revenue(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    cadence = _cadence(spark, data_dir, settings)
    return CA.gap_revenue(cadence, CA.largest_gap(cadence))


def purchase_gaps(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Days between each client's consecutive purchase days."""
    return CA.purchase_gaps(client_days(spark, data_dir, settings))


def gap_revenue(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Floored mean gap and purchase revenue per purchasing client."""
    return _gap_revenue(spark, data_dir, settings)


def pooled_mean_gap(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Plain mean of all gaps between consecutive purchase days."""
    return CA.pooled_mean_gap(_cadence(spark, data_dir, settings))


def one_time_buyer_share(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Share of purchasing clients who bought on one day only."""
    return CA.one_time_buyer_share(_cadence(spark, data_dir, settings))


def gap_histogram(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """100-bin histogram of repeat buyers' floored mean gaps."""
    return CA.gap_histogram(_cadence(spark, data_dir, settings), settings.histogram_bins)


def client_gap_curve(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cumulative share of repeat buyers by mean gap."""
    return CA.client_gap_curve(_cadence(spark, data_dir, settings))


def revenue_gap_curve(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cumulative revenue and its share by mean gap."""
    return CA.revenue_gap_curve(_gap_revenue(spark, data_dir, settings))


def slow_buyers(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clients whose floored mean gap exceeds the churn threshold."""
    return CA.slow_buyers(_gap_revenue(spark, data_dir, settings), settings.gap_threshold_days)


def threshold_sweep(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clients and revenue beyond several candidate thresholds."""
    return CA.threshold_sweep(_gap_revenue(spark, data_dir, settings))


def churn_threshold_study(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Clients and revenue beyond the churn threshold, with the curves behind the choice.

    Writes ``cadence`` (one row per client, which all else is computed from),
    ``client_gap_curve``, ``revenue_gap_curve`` and ``gap_histogram`` under
    ``out_dir`` and returns the one-row study at the threshold.
    """
    out_dir = out_dir or run_dir(spark, "threshold-study")
    write_results(_cadence(spark, data_dir, settings), f"{out_dir}/cadence")
    cadence = spark.read.parquet(f"{out_dir}/cadence")
    gap_rev = CA.gap_revenue(cadence, CA.largest_gap(cadence))
    write_results(CA.client_gap_curve(cadence).coalesce(1), f"{out_dir}/client_gap_curve")
    write_results(CA.revenue_gap_curve(gap_rev).coalesce(1), f"{out_dir}/revenue_gap_curve")
    write_results(CA.gap_histogram(cadence, settings.histogram_bins).coalesce(1), f"{out_dir}/gap_histogram")
    return CA.threshold_sweep(gap_rev, (settings.gap_threshold_days,))


def at_risk_roster(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Days idle at the last purchase day against each client's cadence."""
    cadence = _cadence(spark, data_dir, settings)
    last_day = cadence.agg(F.max("last_purchase").alias("m")).collect()[0]["m"]
    return CA.at_risk_roster(cadence, last_day, settings.gap_threshold_days)


def approx_gap_quantiles(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate quantiles of repeat buyers' floored mean gaps."""
    from lapsekit.operators.approx import approx_quantiles

    return approx_quantiles(_cadence(spark, data_dir, settings), "avg_time_purchase")


def cohort_retention(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Monthly purchase cohorts and the share of each still buying in every later month."""
    return CA.cohort_retention(client_days(spark, data_dir, settings))


def revenue_bridge(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """How revenue moved between periods: lost, reduced, increased, new and regained clients."""
    days = client_days(spark, data_dir, settings)
    dates = FO.distinct_purchase_days(days)
    if not dates:
        raise FO.HistoryTooShort("the lines hold no purchase")
    return RV.revenue_bridge(days, dates[0], dates[-1], settings.horizon_days)
