"""Exact removal of byte strings that occur more than once in a corpus, by suffix arrays.

A string counts from ``LENGTH`` bytes.  Each such window of a text has a landmark, the place within it whose next
``CONTEXT`` bytes hash lowest, so equal windows have equal landmarks wherever they occur.  Consecutive windows with the
same landmark form a run, and a run's stretch is the text that they cover:

* a landmark that occurs once belongs to windows that occur once;
* where all stretches around a landmark are equal, all their windows are repeated;
* the different stretches around any other landmark go, once each, to the same shard.  The suffix array of a shard and
  its common prefixes tell which of their windows are equal.

Shards hold bounded text.  A landmark with very many different stretches, such as the edge of a passage that a large part
of the corpus quotes, has its windows counted one by one instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.shared import table, tidy, utf8
from comptoir.llm.suffix_arrays import common_prefixes, suffix_array
from comptoir.session import new_run_dir

LENGTH = 200
CONTEXT = 64
PACK_BYTES = 1 << 20
SHARD_BYTES = 2 << 20
#: Landmarks with more different stretches than this are not put into a shard.
SHARD_STRETCHES = 4096
#: Landmarks with more than one in ``HEAVY`` of all runs are joined in ``SPREAD`` tasks each.
HEAVY, SPREAD = 1000, 64

PACK = "pack bigint, doc_ids array<bigint>, sizes array<bigint>, texts binary, n_bytes bigint"
RUN = "pack bigint, first int, windows int, landmark bigint, stretch bigint"

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))
POSITION = np.uint64(0xFFFFFFFF)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (doc_id, bytes) as compressed packs of about ``PACK_BYTES``."""
    number = TaskContext.get().partitionId() << 32
    ids, texts, held = [], [], 0

    def packed():
        data = b"".join(texts)
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
             pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
             pa.array([pa.compress(data, "zstd", asbytes=True)], pa.binary()), pa.array([len(data)], pa.int64())],
            ["pack", "doc_ids", "sizes", "texts", "n_bytes"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(doc_id)
            texts.append(text)
            held += len(text)
            if held >= PACK_BYTES:
                yield packed()
                number += 1
                ids, texts, held = [], [], 0
    if ids:
        yield packed()


def _texts(pack: dict) -> np.ndarray:
    return np.frombuffer(pa.decompress(pack["texts"], pack["n_bytes"], "zstd", asbytes=True), np.uint8)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any substrings of a text, from sums over its prefixes."""

    def __init__(self, text: np.ndarray, seed: int = 7):
        values = np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64)
        powers = np.full(len(text) + 1, BASE, np.uint64)
        powers[0] = 1
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[text] * np.cumprod(powers)[:-1], out=self.sums[1:])
        powers[1:] = UNBASE
        self.scale = np.cumprod(powers)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.scale[starts])


def runs(text: np.ndarray, sizes: np.ndarray, length: int, context: int) -> tuple[np.ndarray, ...]:
    """The runs of the windows of consecutive texts: first window, number of windows, hashes of landmark and stretch."""
    ends = np.cumsum(sizes)
    long = sizes >= length
    if not long.any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    hashes = Hashes(text)
    contexts = hashes.of(slice(0, len(text) - context + 1), slice(context, None))
    # The lowest context of each window: its hash above, its place below, so that the first of equal ones counts.
    lowest = (contexts & ~POSITION) | np.arange(len(contexts), dtype=np.uint64)
    span, width = length - context + 1, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if span > width:
        lowest = np.minimum(lowest[:width - span], lowest[span - width:])
    edges = np.zeros(len(text) + 1, np.int64)
    edges[(ends - sizes)[long]] += 1
    edges[(ends - length + 1)[long]] -= 1  # no two texts end at the same place, except empty ones
    windows = np.flatnonzero(np.cumsum(edges)[:len(lowest)])
    places = (lowest[windows] & POSITION).astype(np.int64)
    heads = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]) | (windows[1:] != windows[:-1] + 1)])
    first, count = windows[heads], np.diff(np.r_[heads, len(windows)])
    return first, count, contexts[places[heads]], hashes.of(first, first + count - 1 + length)


def _runs_of(length: int, context: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in batch.to_pylist():
                first, count, landmark, stretch = runs(_texts(pack), np.array(pack["sizes"]), length, context)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), pack["pack"])), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(landmark.view(np.int64)), pa.array(stretch.view(np.int64))],
                    ["pack", "first", "windows", "landmark", "stretch"])

    return find


def _cut(length: int):
    """The stretches asked of a pack, as bytes."""

    def cut(pack: pa.Table, asked: pa.Table) -> pa.Table:
        data = _texts(pack.to_pylist()[0]).tobytes() if asked.num_rows else b""
        ends = zip(asked["first"].to_pylist(), asked["windows"].to_pylist())
        return pa.table({**{c: asked[c] for c in ("landmark", "stretch", "copies", "windows")},
                         "bytes": pa.array([data[a:a + n - 1 + length] for a, n in ends], pa.binary())})

    return cut


def _hits(landmark: pa.Array, stretch: pa.Array, windows: np.ndarray, repeated: np.ndarray) -> pa.Table:
    """For each stretch with repeated windows, which these are."""
    owner = np.repeat(np.arange(len(windows)), windows)[repeated]
    offset = repeated - (np.cumsum(windows) - windows)[owner]
    kept, counts = np.unique(owner, return_counts=True)
    hits = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(offset.astype(np.int32)))
    return pa.table({"landmark": landmark.take(pa.array(kept)), "stretch": stretch.take(pa.array(kept)), "hits": hits})


def _shard(length: int):
    def compare(rows: pa.Table) -> pa.Table:
        text = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
        windows = rows["windows"].to_numpy()
        starts = np.cumsum(windows + length - 1) - (windows + length - 1)
        places = np.arange(windows.sum()) + np.repeat(starts - (np.cumsum(windows) - windows), windows)
        order = suffix_array(text, length)
        shared = common_prefixes(text, order, length)
        # Suffixes that share a window stand together; those that run on into the next stretch don't count.
        group = np.empty(len(text), np.int64)
        group[order] = np.cumsum(shared[order] < length)
        found = np.bincount(group[places], np.repeat(rows["copies"].to_numpy(), windows))
        return _hits(rows["landmark"].combine_chunks(), rows["stretch"].combine_chunks(), windows, np.flatnonzero(found[group[places]] > 1))

    return compare


def _single_windows(length: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, n = np.frombuffer(row["bytes"], np.uint8), row["windows"]
                codes = [Hashes(text, seed).of(slice(0, n), slice(length, length + n)).view(np.int64) for seed in (7, 8)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.full(n, row[c])) for c in ("landmark", "stretch", "copies")), pa.array(np.arange(n, dtype=np.int32)),
                     *map(pa.array, codes)], ["landmark", "stretch", "copies", "hit", "code", "check"])

    return split


def _finish(length: int):
    """Each document of a pack without the bytes of its repeated windows."""

    def finish(pack: pa.Table, found: pa.Table) -> pa.Table:
        made = []
        for row in pack.to_pylist():
            text = _texts(row)
            edges = np.zeros(len(text) + 1, np.int64)
            for first, windows, hits in zip(found["first"].to_pylist(), found["windows"].to_pylist(), found["hits"]):
                places = first + (hits.values.to_numpy() if hits.is_valid else np.arange(windows))
                edges[places] += 1
                edges[places + length] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            end = 0
            for doc_id, size in zip(row["doc_ids"], row["sizes"]):
                start, end = end, end + size
                out = gone[start:end]
                kept = text[start:end][~out].tobytes()
                spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
                made.append((doc_id, size, size - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        types = [*[pa.int64()] * 4, pa.string(), pa.binary()]
        return pa.table([pa.array([m[i] for m in made], t) for i, t in enumerate(types)], names)

    return finish


def _heavy(keys: DataFrame, names: list[str], rows: str) -> DataFrame:
    """The keys that hold more than one in ``HEAVY`` of all rows; ``rows`` counts each key's.  There are fewer than ``HEAVY``."""
    total = keys.agg(F.sum(rows)).first()[0] or 0
    return F.broadcast(keys.where(F.col(rows) > total / HEAVY).select(*names, F.lit(SPREAD).alias("dealt")))


def _join_spread(rows: DataFrame, keys: DataFrame, names: list[str], heavy: DataFrame) -> DataFrame:
    """Joins ``rows`` with their key's one row in ``keys``; the rows of a heavy key are dealt over ``SPREAD`` tasks."""
    dealt = F.coalesce("dealt", F.lit(1))
    left = rows.join(heavy, names, "left").withColumn("share", F.pmod(F.xxhash64("pack", "first"), dealt).cast("int"))
    right = keys.join(heavy, names, "left").withColumn("share", F.explode(F.sequence(F.lit(0), dealt - 1)))
    return left.drop("dealt").join(right.drop("dealt"), [*names, "share"]).drop("share")


def remove_copied_bytes(docs: DataFrame, length: int = LENGTH, context: int = CONTEXT,
                        shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """One row per row of ``docs``: its bytes, those removed, the runs they formed, and the hash and bytes of the rest.

    A byte of the UTF-8 text is removed if a string of ``length`` bytes around it also starts anywhere else, in another
    document or the same one, overlapping or not.  Strings are judged on the texts as they come and never cross documents;
    a cut may therefore fall inside a character.  A null text has no bytes.  Rows are compared whatever their ids, so
    repeated rows remove each other's text, and null or repeated ids are returned as they are.

    ``context`` (at most ``length``) sets how many bytes make a landmark.  It changes the work, not the result.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "copied-bytes")
    docs.select("doc_id", utf8().alias("text")).mapInArrow(tidy(_pack), PACK).write.parquet(f"{folder}/packs")
    packs = spark.read.schema(PACK).parquet(f"{folder}/packs")

    every = packs.mapInArrow(tidy(_runs_of(length, context)), RUN)
    every.groupBy("landmark").agg(F.count("*").alias("n"), (F.min("stretch") == F.max("stretch")).alias("alike")).where(
        "n > 1").write.parquet(f"{folder}/landmarks")
    common = spark.read.parquet(f"{folder}/landmarks")
    _join_spread(every, common.drop("n"), ["landmark"], _heavy(common, ["landmark"], "n")).write.parquet(f"{folder}/runs")
    met = spark.read.parquet(f"{folder}/runs")

    home = F.min(F.struct("pack", "first", "windows")).alias("home")
    different = met.where("not alike").groupBy("landmark", "stretch").agg(F.count("*").alias("copies"), home)
    asked = different.select("landmark", "stretch", "copies", "home.*")
    packs.groupBy("pack").cogroup(asked.groupBy("pack")).applyInArrow(
        _cut(length), "landmark bigint, stretch bigint, copies bigint, windows int, bytes binary").write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches")
    text_bytes = stretches.agg(F.sum(F.col("windows") + length - 1)).first()[0] or 0
    crowded = stretches.groupBy("landmark").count().where(F.col("count") > shard_stretches).select("landmark")
    shards = F.pmod(F.xxhash64("landmark"), F.lit(1 + text_bytes // SHARD_BYTES))
    hits = "landmark bigint, stretch bigint, hits array<int>"
    compared = stretches.join(crowded, "landmark", "left_anti").groupBy(shards.alias("shard")).applyInArrow(_shard(length), hits)
    single = stretches.join(crowded, "landmark", "left_semi").mapInArrow(
        _single_windows(length), "landmark bigint, stretch bigint, copies bigint, hit int, code bigint, check bigint")
    repeated = single.groupBy("code", "check").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    counted = single.join(repeated, ["code", "check"]).groupBy("landmark", "stretch").agg(F.collect_list("hit").alias("hits"))

    one = ["landmark", "stretch"]
    partly = _join_spread(met.where("not alike"), compared.union(counted), one, _heavy(stretches, one, "copies"))
    wholly = met.where("alike").withColumn("hits", F.lit(None).cast("array<int>"))
    found = partly.select("pack", "first", "windows", "hits").union(wholly.select("pack", "first", "windows", "hits"))
    return packs.groupBy("pack").cogroup(found.groupBy("pack")).applyInArrow(
        _finish(length), "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")


def document_copied_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated strings of 200 bytes in the ``documents`` table."""
    return remove_copied_bytes(table(spark, data_dir, "documents")).drop("kept")
