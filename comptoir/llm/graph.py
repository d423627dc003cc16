"""Connected components of a table of links, and links within large groups.

Both are distributed: no group of rows, list of links or component is held by one task
or by Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.llm.shared import stored

BLOCK_ROWS = 2048


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``, of one ordered type).

    Returns ``node`` and ``component``, the smallest node it can reach.  Each round hangs
    the larger neighbours of every node below its smallest neighbour, then does the same
    with the smaller ones; the trees become stars after a logarithmic number of rounds.
    Links with a null end are ignored; nodes that only link to themselves are not returned.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a <> b").distinct())


def forest(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """Component labels (smallest index) of ``nodes`` nodes linked by ``left[i]`` - ``right[i]``."""
    label = np.arange(nodes)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        while not np.array_equal(new, shorter := new[new]):
            new = shorter
        if np.array_equal(new, label):
            return label
        label = new


def pair_blocks(members: DataFrame, keys: list[str], value: Column, order: Column,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups of ``members`` as bounded arrays in which every two members of a group meet.

    ``members`` with equal ``keys`` form a group.  A group larger than ``block_rows`` is dealt
    by the hash ``order`` into blocks, and every two blocks (and each block with itself) become
    one row, so a row never holds more than about two blocks, whatever the size of the group.
    Returns the keys, ``i <= j`` (the two blocks), and the arrays ``left`` and ``right``
    of ``value``; ``right`` is empty when ``i = j``.  Groups of one member are left out.
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    dealt = members.join(sizes, keys).select(
        *keys, value.alias("_v"), blocks.alias("_k"), F.pmod(order, blocks).cast("int").alias("_b"))
    pairs = dealt.select(*keys, "_v", "_b", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_o"))
    placed = pairs.select(*keys, F.least("_b", "_o").alias("i"), F.greatest("_b", "_o").alias("j"),
                          (F.col("_b") > F.col("_o")).alias("_right"), "_v")
    return placed.groupBy(*keys, "i", "j").agg(
        F.collect_list(F.when(~F.col("_right"), F.col("_v"))).alias("left"),
        F.collect_list(F.when(F.col("_right"), F.col("_v"))).alias("right"))


def map_rows(df: DataFrame, function: Callable[[dict], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Applies ``function`` to each row (as a dict of Arrow scalars' values) of ``df``, giving a record batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}
                made = function(row)
                if made is not None and made.num_rows:
                    yield made

    return df.mapInArrow(run, schema)
