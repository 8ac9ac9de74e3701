"""Ranks and running values over groups of any size.

A window function over a group reads all of it in one task.  Here the rows are
dealt by range instead, so a group that holds a third of them spans many tasks.
What each task holds of a group is folded to one row, and the folds of earlier
tasks are added to the running values inside each.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlforge.llm.tables import stored

#: A fold of rows and how two of its results are folded.
SUM, XOR = (F.sum, operator.add), (F.bit_xor, Column.bitwiseXOR)
#: Bits that number the rows of one partition in ``monotonically_increasing_id``.
_WITHIN_PART = 33


def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows``, stored, with ``place``: a number that ascends in the order of ``keys``.

    Rows equal in all keys get places in any order.
    """
    keys = [*keys, "tie"]
    return stored(rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys)
                  .sortWithinPartitions(*keys).drop("tie").withColumn("place", F.monotonically_increasing_id()), "in-order")


def running(ordered: DataFrame, group: list[str], fold: tuple, **values: Column) -> DataFrame:
    """For each value, its fold over the group's rows up to this one, and over the whole group as ``<name>_all``.

    Rows whose group columns are null are left out.
    """
    fold, both = fold
    ordered = ordered.withColumn("part", F.shiftrightunsigned("place", _WITHIN_PART))
    totals = ordered.groupBy("part", *group).agg(*[fold(v).alias(name) for name, v in values.items()])
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", *group, *[fold(F.col(n)).over(earlier).alias(f"{n}_before") for n in values],
                           *[fold(F.col(n)).over(whole).alias(f"{n}_all") for n in values])
    here = Window.partitionBy("part", *group).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.select("*", *[fold(v).over(here).alias(name) for name, v in values.items()])
    return (local.join(totals, ["part", *group])
            .withColumns({n: F.coalesce(both(F.col(n), F.col(f"{n}_before")), n) for n in values})
            .drop("part", *[f"{n}_before" for n in values]))
