"""Backward fold schedule and the anchor table every snapshot is built from.

Fold 0 uses all lines. Fold ``k+1`` sees only lines before fold ``k``'s test
anchor and finds its own last purchase day, so the dates depend on the data
and successive folds are at least ``H + 1`` days apart.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANCHOR_SCHEMA = T.StructType(
    [
        T.StructField("fold", T.IntegerType(), False),
        T.StructField("split", T.StringType(), False),
        T.StructField("anchor_date", T.DateType(), False),
        T.StructField("window_start", T.DateType(), False),
        T.StructField("label_start", T.DateType(), False),
        T.StructField("label_end", T.DateType(), False),
    ]
)

SCHEDULE_SCHEMA = T.StructType(
    [
        T.StructField("fold", T.IntegerType(), False),
        T.StructField("cutoff", T.DateType(), True),
        T.StructField("last_purchase", T.DateType(), False),
        T.StructField("test_anchor", T.DateType(), False),
        T.StructField("train_anchor", T.DateType(), False),
        T.StructField("feature_start", T.DateType(), False),
    ]
)


class HistoryTooShort(ValueError):
    """The lines do not reach back far enough for the requested folds."""


@dataclass(frozen=True)
class Fold:
    fold: int
    cutoff: dt.date | None
    last_purchase: dt.date
    test_anchor: dt.date
    train_anchor: dt.date
    feature_start: dt.date


def distinct_purchase_days(days: DataFrame) -> list[dt.date]:
    """Calendar days with at least one purchase; at most one value per day of history."""
    rows = days.where(F.col("nr_orders") > 0).select("day").distinct().collect()
    return sorted(r["day"] for r in rows)


def plan_folds(purchase_dates: list[dt.date], folds: int, horizon_days: int) -> list[Fold]:
    """Walk backwards from the last purchase day, one fold at a time."""
    horizon = dt.timedelta(days=horizon_days)
    ordered = sorted(purchase_dates)
    out: list[Fold] = []
    cutoff: dt.date | None = None
    for k in range(folds):
        seen = [d for d in ordered if cutoff is None or d < cutoff]
        if not seen:
            raise HistoryTooShort(
                f"fold {k} finds no purchase before {cutoff}; the lines cover too little history "
                f"for {folds} folds of {horizon_days} days"
            )
        last = seen[-1]
        test_anchor = last - horizon
        train_anchor = test_anchor - horizon
        out.append(Fold(k, cutoff, last, test_anchor, train_anchor, train_anchor - horizon))
        cutoff = test_anchor
    return out


@dataclass(frozen=True)
class Anchor:
    """One snapshot anchor; the label window ``[label_start, label_end)`` is half-open."""

    fold: int
    split: str
    anchor_date: dt.date
    window_start: dt.date
    label_start: dt.date
    label_end: dt.date


def anchors_for(plan: list[Fold], horizon_days: int) -> list[Anchor]:
    """Two anchors per fold.

    ``test``: anchor ``T``, features over ``[T-H, T)``, churn when no purchase in
    ``[T, M]``. ``train``: anchor ``T-H``, features over ``[T-2H, T-H)``, churn
    when no purchase in ``[T-H, T)``.
    """
    horizon = dt.timedelta(days=horizon_days)
    one = dt.timedelta(days=1)
    out = []
    for f in plan:
        out.append(Anchor(f.fold, "test", f.test_anchor, f.test_anchor - horizon, f.test_anchor, f.last_purchase + one))
        out.append(Anchor(f.fold, "train", f.train_anchor, f.train_anchor - horizon, f.train_anchor, f.test_anchor))
    return out


def horizon_anchors(last_purchase: dt.date, horizons: tuple[int, ...]) -> list[Anchor]:
    """Test anchors of the latest fold for several horizons; ``fold`` holds the horizon."""
    one = dt.timedelta(days=1)
    out = []
    for h in horizons:
        t = last_purchase - dt.timedelta(days=h)
        out.append(Anchor(h, "test", t, t - dt.timedelta(days=h), t, last_purchase + one))
    return out


def anchor_frame(spark: SparkSession, anchors: list[Anchor]) -> DataFrame:
    return spark.createDataFrame(
        [(a.fold, a.split, a.anchor_date, a.window_start, a.label_start, a.label_end) for a in anchors],
        ANCHOR_SCHEMA,
    )


def fold_channels(lines: DataFrame, plan: list[Fold]) -> DataFrame:
    """Distinct non-null channel spellings among each fold's purchase lines, with line counts.

    Each fold sees a prefix of history, so instead of re-reading the lines once
    per fold the counts are taken once per ``(day, channel)`` and then summed
    per fold below its cutoff.
    """
    per_day = (
        lines.where((F.col("sales_net") > 0) & F.col("order_channel").isNotNull())
        .groupBy(F.to_date("date_order").alias("day"), "order_channel")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    folds = F.array(*[
        F.struct(F.lit(f.fold).cast("int").alias("fold"), F.lit(f.cutoff).cast("date").alias("cutoff"))
        for f in plan
    ])
    tagged = per_day.withColumn("_f", F.explode(folds)).select("day", "order_channel", "n", "_f.*")
    seen = tagged.where(F.col("cutoff").isNull() | (F.col("day") < F.col("cutoff")))
    return seen.groupBy("fold", "order_channel").agg(F.sum("n").cast("long").alias("purchase_lines"))


def purchase_dates(lines: DataFrame) -> list[dt.date]:
    """Distinct purchase days of lines with a client; a column-pruned scan, one value per day."""
    rows = (
        lines.where((F.col("sales_net") > 0) & F.col("client_id").isNotNull())
        .select(F.to_date("date_order").alias("day"))
        .distinct()
        .collect()
    )
    return sorted(r["day"] for r in rows)


def split_dates(lines: DataFrame, horizon_days: int) -> tuple[dt.date, dt.date, dt.date]:
    """Last purchase day ``M`` and the anchors ``M - H`` and ``M - 2H`` of the latest fold."""
    f = plan_folds(purchase_dates(lines), 1, horizon_days)[0]
    return f.last_purchase, f.test_anchor, f.train_anchor
