"""Running sums, next-row values and exact quantiles over a global order.

A window without ``partitionBy`` puts every row in one task. Here rows are
first split into range buckets of the sort key, so that every bucket holds a
contiguous slice of the order:

1. range-partition the rows by group and sort key. The key includes a unique
   tie-breaker chosen by the caller, so one heavy value cannot fill a bucket;
2. store them with their partition's number as the bucket, as a second
   evaluation may draw other boundaries;
3. total each bucket and turn the few totals into offsets;
4. a window partitioned by bucket adds the local running sum to the offset.

Group columns (a fold, a column name) restart the sums; they must have few
distinct values, as the offsets table has one row per bucket and group.
Sort keys must not be null; descending keys must be numeric. The session's shuffle
settings decide how many buckets there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsekit.session import checkpoint_dir


@dataclass(frozen=True)
class Key:
    """One sort column; ``descending`` orders larger values first."""

    col: str
    descending: bool = False

    def sort(self) -> Column:
        return F.col(self.col).desc() if self.descending else F.col(self.col).asc()


def _ordered_struct(keys: list[Key]) -> Column:
    return F.struct(*((-F.col(k.col) if k.descending else F.col(k.col)).alias(f"_k{j}") for j, k in enumerate(keys)))


def running_sums(df: DataFrame, keys: list[Key], sum_cols: dict[str, str],
                 group_cols: list[str] | None = None, lead_cols: dict[str, str] | None = None,
                 rank_col: str | None = None) -> DataFrame:
    """Add inclusive running sums in the order of ``keys`` (within each group).

    ``sum_cols`` maps a source column to the name of its running sum;
    ``lead_cols`` maps a source column to the name of its value on the next
    row (null on the last row); ``rank_col`` names a 1-based row position.
    """
    group_cols = list(group_cols or [])
    lead_cols = dict(lead_cols or {})
    sums = dict(sum_cols)
    if rank_col:
        df = df.withColumn("_one", F.lit(1).cast("long"))
        sums["_one"] = rank_col
    part = ["_bucket", *group_cols]
    order = [k.sort() for k in keys]
    key = _ordered_struct(keys)
    checkpoint_dir(df.sparkSession)
    bucketed = df.repartitionByRange(*group_cols, *order).withColumn("_bucket", F.spark_partition_id()).checkpoint()

    totals = bucketed.groupBy(*part).agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sums],
        *[F.min_by(F.col(c), key).alias(f"_f_{c}") for c in lead_cols],
    )
    w_prev = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_next = Window.partitionBy(*group_cols).orderBy("_bucket")
    offsets = totals.select(
        *part,
        *[F.coalesce(F.sum(f"_t_{c}").over(w_prev), F.lit(0)).alias(f"_o_{c}") for c in sums],
        *[F.lead(f"_f_{c}").over(w_next).alias(f"_n_{c}") for c in lead_cols],
    )
    w_run = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_lead = Window.partitionBy(*part).orderBy(*order)
    out = bucketed.join(offsets, part, "left")
    out = out.select(
        *[F.col(c) for c in df.columns],
        *[(F.sum(c).over(w_run) + F.col(f"_o_{c}")).alias(name) for c, name in sums.items()],
        *[F.coalesce(F.lead(c).over(w_lead), F.col(f"_n_{c}")).alias(name) for c, name in lead_cols.items()],
    )
    return out.drop("_one") if rank_col else out


def exact_quantiles(df: DataFrame, value_col: str, quantiles: list[float],
                    group_cols: list[str] | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics, per group.

    Values are first counted per distinct value, so repeated values cost one
    row; the running count over the value order then locates the order
    statistics at positions ``floor(q * (n - 1))`` and ``ceil(q * (n - 1))``.
    Output: ``group_cols, n, q_<i>`` for each quantile. Null values are ignored.
    """
    group_cols = list(group_cols or [])
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    ranked = running_sums(counts, [Key(value_col)], {"_cnt": "_cum"}, group_cols=group_cols)
    # The value at 0-based position r is the smallest value whose running count exceeds r.
    def at(pos: Column) -> Column:
        return F.min(F.when(F.col("_cum") > pos, F.col(value_col)))

    if group_cols:
        per_group = ranked.groupBy(*group_cols).agg(F.max("_cum").alias("n"))
        with_n = ranked.join(per_group, group_cols, "inner")
    else:
        total = ranked.agg(F.max("_cum").alias("n")).collect()[0]["n"]
        if total is None:
            return df.sparkSession.createDataFrame(
                [], "n long, " + ", ".join(f"q_{i} double" for i in range(len(quantiles))))
        with_n = ranked.withColumn("n", F.lit(total).cast("long"))
    aggs = [F.first("n").alias("n")]
    for i, q in enumerate(quantiles):
        pos = F.lit(q) * (F.col("n") - 1).cast("double")
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [at(lo).alias(f"_lo{i}"), at(hi).alias(f"_hi{i}"), F.first(pos - lo).alias(f"_fr{i}")]
    picked = with_n.groupBy(*group_cols).agg(*aggs)
    out_cols = [*group_cols, F.col("n").cast("long").alias("n")]
    for i, _ in enumerate(quantiles):
        lo, hi, fr = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double"), F.col(f"_fr{i}")
        out_cols.append((lo + (hi - lo) * fr).alias(f"q_{i}"))
    return picked.select(*out_cols)
