"""Helpers shared by the corpus operators: tables, checkpoints and per-task word caches."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.session import checkpoint_root

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
# ``bytes.split()`` separates at exactly these bytes.
WORD = r"[^\x20\x09-\x0D]+"


BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Sets the session to send Python at most ``BATCH_ROWS`` rows at once.

    Spark's default of 10,000 suits rows of numbers; that many texts take much of an executor's memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``, to be read in small batches."""
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps neither
    compute it again nor depend on executors that held its shuffle files."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def utf8(column: str = "text"):
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def hashed_sample(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """The ``rows`` rows of ``df`` with the smallest hash of ``columns``; about twice as many are sorted, whatever the size of ``df``."""
    share = 2 * (rows + 100) / max(df.count(), 1)
    order = F.xxhash64(*columns)
    # Hashes are spread evenly between the ends of the 64-bit range.
    low = df.where(order <= int(-(1 << 63) + min(share, 1.0) * ((1 << 64) - 2048))) if share < 1 else df
    return low.orderBy(order, *columns).limit(rows)


def fold(id_column: str, folds: int):
    """The fold of a row: crc32 of its id as text, modulo ``folds`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def tidy(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A task's generator function that gives freed memory back to the system when it ends.

    Spark keeps idle Python workers, and what they hold is missing to the executor's next stages.
    """

    @functools.wraps(function)
    def run(batches):
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems only
        if trim:
            trim(0)

    return run


class WordCache(dict):
    """Results of a function of one word, kept for the words a task has met.

    Most words of a corpus repeat, so a task computes a function of a word once and
    looks it up afterwards.  ``trim`` empties the cache when it has grown past
    ``limit`` words, which bounds its memory and changes no result.
    """

    def __init__(self, function, limit: int = 300_000):
        super().__init__()
        self.function = function
        self.limit = limit

    def __missing__(self, word):
        value = self[word] = self.function(word)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()
