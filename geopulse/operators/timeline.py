"""Ordered per-key scans that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(user).orderBy(ts)`` sends every row of a user to one task; a
broadcast account with a tenth of the log would then be a single straggler. Here each key's
timeline is cut into segments by a value computed from the row itself - by default the
calendar day of its time - so a hot key is spread over as many tasks as it has days. Each
segment is scanned locally, and the only cross-segment information comes from tiny summaries
(one row per key and segment).

Because the segment is a function of the row, every evaluation of the plan cuts the timeline
at the same places, whether or not Spark reuses a shuffle or repeats a lost task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEG = "__seg"


def segment(df: DataFrame, order: Sequence[str], span: Column | None = None) -> DataFrame:
    """Tag rows with their segment: ``span``, which must never decrease as the first ``order``
    column grows; by default that column's calendar day."""
    return df.withColumn(SEG, F.to_date(order[0]) if span is None else span)


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "prev_",
    span: Column | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the same
    key in ``order`` (NULL on a key's first row). ``order`` should be a total order within a
    key, or ties should carry equal values. ``span`` is described at :func:`segment`."""
    key, order, carry = list(key), list(order), list(carry)
    seg = segment(df, order, span)
    local = Window.partitionBy(*key, SEG).orderBy(*order)
    seg = seg.withColumn("__rn", F.row_number().over(local))
    for c in carry:
        seg = seg.withColumn("__lag_" + c, F.lag(c).over(local))
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)] + [F.col(c).alias("c_" + c) for c in carry]
    tail = F.max(F.struct(*fields)).alias("__tail")
    tails = seg.groupBy(*key, SEG).agg(tail)
    tails = tails.withColumn(
        "__prev_tail", F.lag("__tail").over(Window.partitionBy(*key).orderBy(SEG))
    ).select(*key, SEG, "__prev_tail")
    out = seg.join(tails, on=key + [SEG], how="left")
    first = F.col("__rn") == 1
    for c in carry:
        out = out.withColumn(prefix + c, F.when(first, F.col("__prev_tail.c_" + c)).otherwise(F.col("__lag_" + c)))
    return out.drop(SEG, "__rn", "__prev_tail", *["__lag_" + c for c in carry])


def runs(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    span: Column | None = None,
) -> DataFrame:
    """Number the runs of equal ``value`` along each key's ``order``.

    Adds ``prev_<value>`` (the previous row's value, NULL on a key's first row), ``is_start``
    (the value differs from the previous row's) and ``run_no`` (1 for the first run). Rows
    with equal order must carry equal values. One per-segment summary - first and last value
    and the starts inside the segment - supplies everything that crosses a segment border,
    so the scan costs one shuffle, a local window and one small join. ``span`` is described at
    :func:`segment`.
    """
    key, order = list(key), list(order)
    seg = segment(df, order, span)
    local = Window.partitionBy(*key, SEG).orderBy(*order)
    upto = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = (
        seg.withColumn("__rn", F.row_number().over(local))
        .withColumn("__lag", F.lag(value).over(local))
        .withColumn("__ls", F.when((F.col("__rn") > 1) & (F.col("__lag") != F.col(value)), 1).otherwise(0))
        .withColumn("__lcum", F.sum("__ls").over(upto))
    )
    pos = F.struct(*[F.col(c) for c in order])
    summary = seg.groupBy(*key, SEG).agg(
        F.min_by(value, pos).alias("__head"), F.max_by(value, pos).alias("__tail"), F.sum("__ls").alias("__inner")
    )
    by_seg = Window.partitionBy(*key).orderBy(SEG)
    summary = (
        summary.withColumn("__prev_tail", F.lag("__tail").over(by_seg))
        .withColumn(
            "__first",
            F.when(F.col("__prev_tail").isNull() | (F.col("__prev_tail") != F.col("__head")), 1).otherwise(0),
        )
        .withColumn(
            "__offset",
            F.coalesce(
                F.sum(F.col("__inner") + F.col("__first")).over(
                    by_seg.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(*key, SEG, "__prev_tail", "__first", "__offset")
    )
    out = seg.join(summary, on=key + [SEG], how="left")
    first = F.col("__rn") == 1
    return out.select(
        *[c for c in df.columns],
        F.when(first, F.col("__prev_tail")).otherwise(F.col("__lag")).alias("prev_" + value),
        F.when(first, F.col("__first") == 1).otherwise(F.col("__ls") == 1).alias("is_start"),
        (F.col("__offset") + F.col("__first") + F.col("__lcum")).cast("bigint").alias("run_no"),
    )


def as_of(
    facts: DataFrame,
    lookups: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    span: Column | None = None,
) -> DataFrame:
    """Add ``value`` to each row of ``lookups``: that of the last row of ``facts`` with the same key
    at or before its time, the first ``order`` column; NULL where there is none yet.

    Facts of one time are ranked by the further ``order`` columns, which ``lookups`` lacks. Both
    sides form one timeline, cut into segments as at :func:`segment`; a segment without an
    earlier fact of its own takes the last one of the segments before it, so neither side of a
    hot key lands whole in one task. Rows whose key or time is NULL find nothing."""
    key, (time, *ties) = list(key), list(order)
    row = F.struct(*lookups.columns)
    line = facts.select(*key, time, *ties, F.struct(F.col(value).alias("v")).alias("__fact"), F.lit(None).cast(lookups.select(row.alias("r")).schema["r"].dataType).alias("__row"))
    asked = lookups.select(*key, time, *[F.lit(None).cast(facts.schema[t].dataType).alias(t) for t in ties],
                           F.lit(None).cast(line.schema["__fact"].dataType).alias("__fact"), row.alias("__row"))
    line = segment(line.unionByName(asked), [time], span)
    # At one time, facts come before lookups.
    local = Window.partitionBy(*key, SEG).orderBy(time, F.col("__row").isNotNull(), *ties)
    line = line.withColumn("__own", F.last("__fact", ignorenulls=True).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    at = F.struct(time, *ties)
    ends = line.groupBy(*key, SEG).agg(F.max_by("__fact", F.when(F.col("__fact").isNotNull(), at)).alias("__end"))
    before = Window.partitionBy(*key).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(*key, SEG, F.last("__end", ignorenulls=True).over(before).alias("__before"))
    found = line.where(F.col("__row").isNotNull()).join(ends, [*key, SEG], "left")
    return found.select("__row.*", F.coalesce("__own", "__before")["v"].alias(value))
