"""Places of rows in a sorted order, without one task that sees all rows.

A group may hold most of the table: its rows lie in several parts of the
sorted order, and group values reach them by group and part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.tables import written


def placed(rows: DataFrame, *order: str, purpose: str = "order") -> DataFrame:
    """``rows`` with ``__place``, counted from 0 in the given order (nulls
    first), and ``__part``, the part of the order in which a row lies. The
    sorted rows are written, so that every reader sees the same places."""
    row_id = F.monotonically_increasing_id()  # the number of the part, then 33 bits for the row in it
    kept = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__row", row_id), purpose)
    kept = kept.withColumn("__part", F.shiftright("__row", 33))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = kept.groupBy("__part").agg(F.count(F.lit(1)).alias("n")).select(
        "__part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__start"))
    # One row for each part that the sort has written.
    return (kept.join(F.broadcast(starts), "__part")
            .withColumn("__place", F.col("__start") + F.col("__row").bitwiseAND((1 << 33) - 1)).drop("__row", "__start"))


def with_group_values(rows: DataFrame, groups: DataFrame, *group: str) -> DataFrame:
    """Placed ``rows`` joined with ``groups``, one row for each group: a large
    group meets its values in as many tasks as it has parts."""
    parts = rows.select(*group, "__part").distinct().join(groups, list(group), "left")
    return rows.join(parts, [*group, "__part"], "left")


def running(rows: DataFrame, values: dict[str, tuple[Callable[[Column], Column], Column]], *group: str) -> DataFrame:
    """Placed ``rows`` with aggregates over the rows of their group up to and
    with their own, as ``{name: (aggregate, value)}``. The aggregate is
    ``F.sum`` or ``F.bit_xor``. Each part is
    summed on its own; only totals of parts meet in one task."""
    inside = Window.partitionBy(*group, "__part").orderBy("__place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*group, "__part").agg(*[f(value).alias(f"__{name}") for name, (f, value) in values.items()])
    before = totals.select(*group, "__part", F.count(F.lit(1)).over(earlier).alias("__parts"),
                           *[f(F.col(f"__{name}")).over(earlier).alias(f"__{name}") for name, (f, _) in values.items()])
    joined = rows.withColumns({name: f(value).over(inside) for name, (f, value) in values.items()}).join(
        before.where("__parts > 0").drop("__parts"), [*group, "__part"], "left")
    return joined.withColumns({name: _together(f, F.col(name), F.col(f"__{name}")) for name, (f, _) in values.items()}).drop(*[f"__{name}" for name in values])


def _together(aggregate: Callable[[Column], Column], own: Column, earlier: Column) -> Column:
    earlier = F.coalesce(earlier, F.lit(0))
    return own.bitwiseXOR(earlier) if aggregate is F.bit_xor else own + earlier
