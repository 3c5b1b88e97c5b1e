"""Point-in-time client features and churn labels for many anchors in one pass.

Each row of the per client and day table is repeated once per anchor (two per
fold, a handful of literals) whose label window ends after it, and the result
is grouped once by ``(fold, split, anchor_date, client_id)`` with conditional
aggregates; Spark combines map-side, so the shuffle carries one partial row
per anchor and client and map task. Every
feature is guarded by ``day < anchor_date`` and every label count by the label
window, so rows on or after an anchor can never leak into its features.

Derived numbers follow these rules:

* window: ``[anchor - H, anchor)``; history: every day before the anchor;
* ``avg_time_purchase``: ``floor((last - first) / (purchase_days - 1))`` over
  distinct purchase days before the anchor, the closed form of the floored mean
  of consecutive gaps; null for a single purchase day;
* the gap fill value of an anchor is the unfloored mean of those floored gaps
  over every repeat buyer before it, inside the population or not;
* ``ret_pct`` is return lines over purchase lines, so it may exceed 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.functions.lines import channel_columns, count_where, ratio
from lapsekit.operators.daily import SALES_TYPE
from lapsekit.operators.folds import Anchor
from lapsekit.session import checkpoint_dir
from lapsekit.settings import DEFAULT_CHANNELS

ANCHOR_KEYS = ["fold", "split", "anchor_date"]


def floored_mean_gap(first: F.Column, last: F.Column, n_days: F.Column) -> F.Column:
    """Floored mean gap between purchase days; null for fewer than two days."""
    return F.when(
        n_days >= 2, F.floor(F.datediff(last, first).cast("double") / (n_days - 1).cast("double"))
    ).cast("long")


def with_anchors(days: DataFrame, anchors: list[Anchor]) -> DataFrame:
    """Each day row once per anchor whose label window ends after it.

    The anchors are a handful of literal rows (two per fold), so this is a
    narrow explode inside the scan's stage rather than a join.
    """
    if not anchors:
        raise ValueError("no anchors given")
    literal = F.array(*[
        F.struct(
            F.lit(a.fold).cast("int").alias("fold"),
            F.lit(a.split).alias("split"),
            F.lit(a.anchor_date).alias("anchor_date"),
            F.lit(a.window_start).alias("window_start"),
            F.lit(a.label_start).alias("label_start"),
            F.lit(a.label_end).alias("label_end"),
        )
        for a in anchors
    ])
    exploded = days.withColumn("_anchor", F.explode(literal)).select("*", "_anchor.*").drop("_anchor")
    return exploded.where(F.col("day") < F.col("label_end"))


def point_in_time_stats(days: DataFrame, anchors: list[Anchor],
                        channels: tuple[str, ...] = DEFAULT_CHANNELS) -> DataFrame:
    """All per-client aggregates needed by snapshots, for every anchor at once.

    One output row per anchor and client with any line before the anchor's
    label end.
    """
    names = channel_columns(channels)
    joined = with_anchors(days, anchors)
    before = F.col("day") < F.col("anchor_date")
    window = (F.col("day") >= F.col("window_start")) & before
    label = F.col("day") >= F.col("label_start")
    bought = F.col("nr_orders") > 0
    zero = F.lit(0).cast(SALES_TYPE)

    def s(cond, col):
        return F.sum(F.when(cond, F.col(col)).otherwise(F.lit(0)))

    return joined.groupBy("fold", "split", "anchor_date", "client_id").agg(
        F.coalesce(F.sum(F.when(window, F.col("sales_net"))), zero).cast(SALES_TYPE).alias("w_sales"),
        s(window, "quantity").cast("long").alias("w_quantity"),
        *[s(window, n).cast("long").alias(f"w_{n}") for n in names],
        s(window, "nr_orders").cast("long").alias("w_lines"),
        s(window, "return_lines").cast("long").alias("w_returns"),
        F.coalesce(F.sum(F.when(before, F.col("sales_net"))), zero).cast(SALES_TYPE).alias("h_sales"),
        s(before, "quantity").cast("long").alias("h_quantity"),
        s(before, "nr_orders").cast("long").alias("h_lines"),
        s(before, "return_lines").cast("long").alias("h_returns"),
        F.min(F.when(before & bought, F.col("day"))).alias("first_purchase"),
        F.max(F.when(before & bought, F.col("day"))).alias("last_purchase"),
        count_where(before & bought).alias("purchase_days"),
        count_where(label & bought).alias("label_purchase_days"),
    ).withColumn(
        "avg_time_purchase", floored_mean_gap(F.col("first_purchase"), F.col("last_purchase"), F.col("purchase_days"))
    )


def gap_fill_values(stats: DataFrame) -> DataFrame:
    """Per anchor: number of repeat buyers before it and the mean of their floored gaps."""
    return stats.groupBy(*ANCHOR_KEYS).agg(
        count_where(F.col("avg_time_purchase").isNotNull()).alias("repeat_buyers"),
        F.avg(F.col("avg_time_purchase").cast("double")).alias("fill_value"),
    )


def snapshots(stats: DataFrame, channels: tuple[str, ...] = DEFAULT_CHANNELS, store_stats: bool = True) -> DataFrame:
    """Labelled snapshot rows: clients with a purchase in the anchor's window.

    The per-anchor fill value is computed over all clients before filtering
    to the population, then joined back as a broadcast (one row per anchor).

    Both the fill values and the population read the stats, so these are stored
    once rather than running the scan and both aggregations twice. A caller that
    reads few of the columns turns ``store_stats`` off: Spark then reads and adds
    up only what these columns need.
    """
    names = channel_columns(channels)
    if store_stats:
        checkpoint_dir(stats.sparkSession)
        stats = stats.checkpoint(eager=True)
    fill = gap_fill_values(stats).select(*ANCHOR_KEYS, "fill_value")
    population = stats.where(F.col("w_lines") > 0).join(F.broadcast(fill), ANCHOR_KEYS, "left")
    return population.select(
        F.col("fold").cast("int").alias("fold"),
        "split",
        "anchor_date",
        "client_id",
        F.col("w_sales").alias("sales_net"),
        F.col("w_quantity").alias("quantity"),
        *[F.col(f"w_{n}").alias(n) for n in names],
        ratio(F.col("w_sales"), F.col("h_sales")).alias("perc_sales_net"),
        ratio(F.col("w_quantity"), F.col("h_quantity")).alias("perc_quantity"),
        ratio(F.col("w_lines"), F.col("h_lines")).alias("perc_nr_orders"),
        F.coalesce(F.col("avg_time_purchase").cast("double"), F.col("fill_value")).alias("avg_time_purchase"),
        F.col("h_returns").alias("return_count"),
        ratio(F.col("h_returns"), F.col("h_lines")).alias("ret_pct"),
        F.col("w_returns").alias("return_count_now"),
        ratio(F.col("w_returns"), F.col("w_lines")).alias("ret_pct_now"),
        (F.col("label_purchase_days") == 0).alias("churn"),
    )


def snapshot_summary(snaps: DataFrame, anchors: DataFrame) -> DataFrame:
    """Rows, churned rows and churn rate per fold and split; empty splits give 0 rows."""
    counts = snaps.groupBy("fold", "split").agg(
        F.count(F.lit(1)).alias("rows"), count_where(F.col("churn")).alias("churned")
    )
    return (
        anchors.select(F.col("fold").cast("int").alias("fold"), "split", "anchor_date")
        .join(counts, ["fold", "split"], "left")
        .select(
            "fold",
            "split",
            "anchor_date",
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.col("churned"), F.lit(0)).cast("long").alias("churned"),
            ratio(F.col("churned"), F.col("rows")).alias("churn_rate"),
        )
    )


def require_nonempty_splits(summary: DataFrame) -> None:
    """Fail clearly when a fold's train or test split has no client."""
    empty = summary.where(F.col("rows") == 0).select("fold", "split").collect()
    if empty:
        listed = ", ".join(f"fold {r['fold']} {r['split']}" for r in empty)
        raise ValueError(f"empty snapshot split(s): {listed}")


def window_totals(stats: DataFrame, channels: tuple[str, ...] = DEFAULT_CHANNELS) -> DataFrame:
    """Window purchase totals of the population of one anchor."""
    names = channel_columns(channels)
    return stats.where(F.col("w_lines") > 0).select(
        "client_id",
        F.col("w_sales").alias("sales_net"),
        F.col("w_quantity").alias("quantity"),
        *[F.col(f"w_{n}").alias(n) for n in names],
        F.col("w_lines").alias("nr_orders"),
    )


def history_shares(stats: DataFrame) -> DataFrame:
    """History totals and the window's share of them, for the population of one anchor."""
    return stats.where(F.col("w_lines") > 0).select(
        "client_id",
        F.col("h_sales").alias("hist_sales_net"),
        F.col("h_quantity").alias("hist_quantity"),
        F.col("h_lines").alias("hist_lines"),
        ratio(F.col("w_sales"), F.col("h_sales")).alias("perc_sales_net"),
        ratio(F.col("w_quantity"), F.col("h_quantity")).alias("perc_quantity"),
        ratio(F.col("w_lines"), F.col("h_lines")).alias("perc_nr_orders"),
    )


def client_mean_gap(stats: DataFrame) -> DataFrame:
    """Purchase-day span and floored mean gap of clients with a purchase before the anchor."""
    return stats.where(F.col("purchase_days") > 0).select(
        "client_id",
        F.col("first_purchase").alias("first_day"),
        F.col("last_purchase").alias("last_day"),
        "purchase_days",
        "avg_time_purchase",
    )


def client_return_features(stats: DataFrame) -> DataFrame:
    """Return and purchase line counts and their ratio, before the anchor and in its window."""
    return stats.where((F.col("h_lines") > 0) | (F.col("h_returns") > 0)).select(
        "client_id",
        F.col("h_lines").alias("purchase_count"),
        F.col("h_returns").alias("return_count"),
        ratio(F.col("h_returns"), F.col("h_lines")).alias("ret_pct"),
        F.col("w_lines").alias("purchase_count_now"),
        F.col("w_returns").alias("return_count_now"),
        ratio(F.col("w_returns"), F.col("w_lines")).alias("ret_pct_now"),
    )


def churn_labels(days: DataFrame, test: Anchor, train: Anchor) -> DataFrame:
    """Churn flag of every client with any line, for the test and train label windows.

    A client churns when it has no purchase day inside the label window;
    returns and zero-value lines are no activity. One pass over the day table,
    then two rows per client.
    """
    bought = F.col("nr_orders") > 0

    def active(a: Anchor) -> F.Column:
        return bought & (F.col("day") >= F.lit(a.label_start)) & (F.col("day") < F.lit(a.label_end))

    per_client = days.groupBy("client_id").agg(
        (count_where(active(test)) == 0).alias("churn_test"),
        (count_where(active(train)) == 0).alias("churn_train"),
    )
    return per_client.select(
        "client_id",
        F.expr("stack(2, 'test', churn_test, 'train', churn_train) AS (split, churn)"),
    ).select("split", "client_id", "churn")


def horizon_sensitivity(stats: DataFrame) -> DataFrame:
    """Snapshot size and churn rate per horizon (``fold`` holds the horizon in days)."""
    pop = stats.where(F.col("w_lines") > 0)
    return pop.groupBy("fold", "anchor_date").agg(
        F.count(F.lit(1)).alias("rows"), count_where(F.col("label_purchase_days") == 0).alias("churned")
    ).select(
        F.col("fold").cast("int").alias("horizon_days"),
        F.col("anchor_date").alias("test_anchor"),
        F.col("rows").cast("long").alias("rows"),
        F.col("churned").cast("long").alias("churned"),
        ratio(F.col("churned"), F.col("rows")).alias("churn_rate"),
    )


def impute_gap(stats: DataFrame) -> DataFrame:
    """Fill a missing mean gap with its anchor's fill value (mean over repeat buyers)."""
    fill = gap_fill_values(stats).select(*ANCHOR_KEYS, "fill_value")
    return stats.join(F.broadcast(fill), ANCHOR_KEYS, "left").withColumn(
        "avg_time_purchase", F.coalesce(F.col("avg_time_purchase").cast("double"), F.col("fill_value"))
    ).drop("fill_value")


def return_features_history(stats: DataFrame) -> DataFrame:
    """``return_count`` and ``ret_pct`` over all history before the anchor."""
    return client_return_features(stats).select("client_id", "return_count", "ret_pct")


def return_features_recent(stats: DataFrame) -> DataFrame:
    """``return_count_now`` and ``ret_pct_now`` over the anchor's window."""
    return client_return_features(stats).select("client_id", "return_count_now", "ret_pct_now")


def days_since_purchase(days: DataFrame, anchors: list[Anchor]) -> DataFrame:
    """Days from each client's last purchase before an anchor to the anchor: (fold, client_id, days_idle)."""
    before = with_anchors(days.where(F.col("nr_orders") > 0).select("client_id", "day"), anchors).where("day < anchor_date")
    last = before.groupBy("fold", "anchor_date", "client_id").agg(F.max("day").alias("last"))
    return last.select("fold", "client_id", F.datediff("anchor_date", "last").alias("days_idle"))


def labels(stats: DataFrame) -> DataFrame:
    """Churn label of one anchor's population, without features."""
    return stats.where(F.col("w_lines") > 0).select("client_id", (F.col("label_purchase_days") == 0).alias("churn"))
