"""Ordered scans within a group that stay balanced when one group is huge.

A window partitioned by a title key alone sends every record of that key to
one task, and one key may hold a third of a topic.  These operators split
each group into buckets of the order column (offset ranges of a fixed
width, so a bucket never holds more than ``width`` offsets), run the window
inside ``(group, bucket)``, and carry values across bucket boundaries with a
second, small window over one summary row per bucket.  Every shuffle is keyed
by ``(group, bucket)``, so a hot group spreads over as many tasks as it has
buckets, and nothing is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets per bucket; a bucket holds at most this many distinct records.
DEFAULT_BUCKET_WIDTH = 1 << 20


def _bucket_columns(bucket: list[Column]) -> tuple[dict[str, Column], list[str]]:
    names = [f"_bk{i}" for i in range(len(bucket))]
    return dict(zip(names, bucket)), names


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in cols])


def offset_bucket(order_col: str = "offset", width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """The bucket of a non-negative order value: ``value div width``."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def neighbour_values(
    df: DataFrame,
    group: list[str],
    order: list[str],
    bucket: list[Column],
    values: list[str],
    prefix: str = "prev_",
    following: bool = False,
) -> DataFrame:
    """Values of the row just before (or after) each row in its group's order.

    ``order`` must be unique within a group, and ``bucket`` a monotone
    function of it (for example the partition and ``offset div width``).
    Adds ``{prefix}{v}`` for each value and ``{prefix}exists`` (false for the
    first, or last, row of a group).

    The input is shuffled once, by (group, bucket); the per-bucket edge rows
    and the final join both read that shuffle, so the input is computed once.
    """
    bcols, bnames = _bucket_columns(bucket)
    d = df.withColumns(bcols)
    sort = [F.col(c).desc() if following else F.col(c).asc() for c in order]
    back = [F.col(c).asc() if following else F.col(c).desc() for c in order]
    w_in = Window.partitionBy(*group, *bnames).orderBy(*sort)
    w_back = Window.partitionBy(*group, *bnames).orderBy(*back)
    packed = F.struct(*[F.col(v) for v in values])
    d = d.withColumns(
        {
            "_nb": F.lag(packed).over(w_in),
            "_nb_first": F.row_number().over(w_in) == 1,
            "_nb_last": F.row_number().over(w_back) == 1,
        }
    )
    edge = d.where(F.col("_nb_last")).select(*group, *bnames, packed.alias("_edge"))
    bsort = [F.col(c).desc() if following else F.col(c).asc() for c in bnames]
    carry = edge.withColumn("_carry", F.lag("_edge").over(Window.partitionBy(*group).orderBy(*bsort))).drop("_edge")
    d = _null_safe_join(d, carry, group + bnames)
    d = d.withColumn("_nbv", F.when(F.col("_nb_first"), F.col("_carry")).otherwise(F.col("_nb")))
    out = {f"{prefix}{v}": F.col("_nbv")[v] for v in values}
    out[f"{prefix}exists"] = F.col("_nbv").isNotNull()
    return d.withColumns(out).drop("_nb", "_nb_first", "_nb_last", "_carry", "_nbv", *bnames)


def running_max_before(
    df: DataFrame, group: list[str], order: list[str], bucket: list[Column], value: str, out: str
) -> DataFrame:
    """Greatest ``value`` among rows earlier in the group's order (null for the first)."""
    bcols, bnames = _bucket_columns(bucket)
    d = df.withColumns(bcols)
    part = Window.partitionBy(*group, *bnames)
    w_in = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumns(
        {
            "_in_max": F.max(value).over(w_in),
            "_b_max": F.max(value).over(part),
            "_b_first": F.row_number().over(part.orderBy(*order)) == 1,
        }
    )
    per_bucket = d.where(F.col("_b_first")).select(*group, *bnames, "_b_max")
    w_b = Window.partitionBy(*group).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_before", F.max("_b_max").over(w_b)).drop("_b_max")
    d = _null_safe_join(d.drop("_b_max", "_b_first"), carry, group + bnames)
    return d.withColumn(out, F.greatest(F.col("_in_max"), F.col("_before"))).drop("_in_max", "_before", *bnames)


def running_count(
    df: DataFrame, group: list[str], order: list[str], bucket: list[Column], flag: str, out: str
) -> DataFrame:
    """Number of rows with ``flag`` true up to and including each row, in the group's order."""
    bcols, bnames = _bucket_columns(bucket)
    d = df.withColumns(bcols)
    f = F.col(flag).cast("bigint")
    part = Window.partitionBy(*group, *bnames)
    w_in = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns(
        {
            "_in_cnt": F.sum(f).over(w_in),
            "_b_cnt": F.sum(f).over(part),
            "_b_first": F.row_number().over(part.orderBy(*order)) == 1,
        }
    )
    per_bucket = d.where(F.col("_b_first")).select(*group, *bnames, "_b_cnt")
    w_b = Window.partitionBy(*group).orderBy(*bnames).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("_before", F.coalesce(F.sum("_b_cnt").over(w_b), F.lit(0))).drop("_b_cnt")
    d = _null_safe_join(d.drop("_b_cnt", "_b_first"), carry, group + bnames)
    return d.withColumn(out, F.col("_in_cnt") + F.col("_before")).drop("_in_cnt", "_before", *bnames)
