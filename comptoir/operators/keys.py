"""Dense, stable numbering of rows in a total order, without a global window.

A window without ``partitionBy`` moves every row to one task.  Instead the rows
are range-partitioned on the ordering columns and sorted within partitions;
``monotonically_increasing_id`` then encodes (partition index, position in the
partition).  The frame is checkpointed so that this layout is fixed, the row
count of each partition is collected (one small row per partition), and each
row's global position is its partition's offset plus its position inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order_cols: list[str], name: str = "position",
                   start: int = 0) -> DataFrame:
    """Adds ``name``: ``start`` plus the 0-based position of the row when all rows
    are sorted by ``order_cols`` (ties in an arbitrary but fixed order)."""
    checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(*order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn("_row_code", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_code"), 33)
    counts = sorted((r["_part"], r["count"]) for r in
                    ordered.groupBy(part.alias("_part")).count().collect())
    if not counts:
        return ordered.drop("_row_code").withColumn(name, F.lit(None).cast("bigint"))
    offsets, total = [], 0
    for p, n in counts:
        offsets.append((p, total))
        total += n
    offset_of = F.create_map(*[F.lit(x) for pair in offsets for x in pair])
    position = offset_of[part] + F.col("_row_code").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)
    return ordered.withColumn(name, position.cast("bigint")).drop("_row_code")


def extend_register(members: DataFrame, key: str, rowid: str, register: DataFrame | None = None) -> DataFrame:
    """The key register ``(rowid, key)`` with the new ``members`` added.

    The register holds every natural key ever numbered and never loses one, so a member that is
    absent from some loads finds its surrogate key again.  New members get the highest number so
    far plus their position in ascending ``key`` order, from 1.
    """
    members = members.select(key).distinct()
    if register is None:
        return with_positions(members, [key], rowid, start=1).select(rowid, key)
    top = register.agg(F.max(rowid)).collect()[0][0] or 0
    fresh = with_positions(members.join(register, key, "left_anti"), [key], rowid, start=int(top) + 1)
    return register.select(rowid, key).unionByName(fresh.select(rowid, key))


def with_keys(members: DataFrame, key: str, rowid: str, register: DataFrame) -> DataFrame:
    """``members`` with their surrogate key from the register as first column."""
    return members.join(register.select(key, rowid), key).select(rowid, *members.columns)
