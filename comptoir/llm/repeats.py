"""Exact removal of repeated word sequences across a corpus.

Every word starts a suffix of its document.  Suffixes matter here up to the length of a window, so
the corpus's suffix tree is cut at that depth, and its deepest nodes are groups of equal windows.
Suffixes are split by the leading digits of a hash of their words into groups of bounded size,
and each group is sorted on its own, which puts the leaves of a node side by side.

Documents are taken in parts of consecutive ids.  A part sends each different window once, as a
number; what comes back is one bit for each: whether an earlier part has the window, too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.shared import WordCache, table, utf8

WINDOW_WORDS = 20
PART_DOCS = 2048
HASH_SEED = 20


def _word_numbers() -> WordCache:
    from xxhash import xxh64_intdigest

    return WordCache(lambda word: xxh64_intdigest(word, HASH_SEED))


def _windows(numbers: np.ndarray, size: int) -> np.ndarray:
    """One number for each window of ``size`` words, by doubling: equal for equal windows."""
    def mix(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))

    made, length, power, width = None, 0, numbers, 1
    while width <= size:
        if size & width:
            made = power if made is None else mix(made[:len(power) - length] * np.uint64(3) + power[length:])
            length += width
        width *= 2
        if width <= size:
            power = mix(power[:-(width // 2)] * np.uint64(3) + power[width // 2:])
    return made


class Part:
    """The windows of a part's documents, which are in order of ``doc_id`` and text."""

    def __init__(self, docs: pa.Table, size: int, known: WordCache):
        docs = docs.take(pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"))
        self.ids = docs["doc_id"].to_pylist()
        self.texts = docs["text"]
        windows = [np.zeros(0, np.uint64)]
        self.sizes = []
        for text in self.texts:
            words = text.as_py().split()
            found = 0
            if len(words) >= size:
                hashes = _windows(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), size)
                windows.append(hashes)
                found = len(hashes)
            self.sizes.append(found)
            known.trim()
        self.windows = np.concatenate(windows)
        self.distinct, self.first, self.of = np.unique(self.windows, return_index=True, return_inverse=True)

    def groups(self, groups: int) -> np.ndarray:
        """Where each group's windows begin among the distinct ones, which are sorted."""
        group = ((self.distinct >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
        return np.searchsorted(group, np.arange(groups + 1).astype(np.uint64))


def _earlier(table: pa.Table) -> pa.Table:
    """For one group of windows: which of each part's windows an earlier part has."""
    table = table.sort_by("part")
    hashes = [np.frombuffer(x.as_py(), np.uint64) for x in table["windows"]]
    every = np.concatenate(hashes)
    order = np.argsort(every, kind="stable")  # equal windows stay in order of their parts
    repeated = np.zeros(len(every), bool)
    repeated[order[1:]] = every[order[1:]] == every[order[:-1]]
    ends = np.cumsum([len(h) for h in hashes])
    bits = [np.packbits(repeated[end - len(h):end]).tobytes() for h, end in zip(hashes, ends)]
    return pa.table({"part": table["part"], "group": table["group"], "bits": pa.array(bits, pa.binary())})


def _part_of(doc_id: Column, splits: np.ndarray) -> Column:
    @F.pandas_udf("int")
    def part(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series(np.searchsorted(splits, ids.to_numpy(np.int64), "right").astype(np.int32))

    return part(F.coalesce(doc_id, F.lit(-(1 << 63))))


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS, part_docs: int = PART_DOCS) -> DataFrame:
    """One row per row of ``docs``: its words, the words removed, and the hash and text of those kept.

    A word is removed if a window of ``window_words`` words around it also starts earlier, in a
    document with a smaller ``doc_id`` or before it in the same one.  Windows are judged on the texts as
    they come.  ``kept`` joins the remaining words with single spaces.  A null text has no words.  Rows
    with equal ids count as documents in order of their texts, and rows without an id come first.
    """
    count = docs.count()
    parts = -(-count // part_docs) or 1
    steps = [k / parts for k in range(1, parts)]
    splits = docs.agg(F.percentile_approx("doc_id", steps, max(10_000, 10 * parts))).first()[0] if steps else None
    splits = np.unique(np.array(splits or [], np.int64))
    groups = len(splits) + 1
    dealt = docs.select(_part_of(F.col("doc_id"), splits).alias("part"), "doc_id", utf8().alias("text"))
    known: list[WordCache] = []  # filled once in each task

    def cache() -> WordCache:
        if not known:
            known.append(_word_numbers())
        return known[0]

    def send(part: tuple, rows: pa.Table) -> pa.Table:
        own = Part(rows, window_words, cache())
        starts = own.groups(groups)
        blobs = [own.distinct[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:])]
        kept = [g for g, blob in enumerate(blobs) if blob]
        return pa.table({"part": pa.array([part[0].as_py()] * len(kept), pa.int32()), "group": pa.array(kept, pa.int32()),
                         "windows": pa.array([blobs[g] for g in kept], pa.binary())})

    def finish(part: tuple, rows: pa.Table, flags: pa.Table) -> pa.Table:
        own = Part(rows, window_words, cache())
        starts = own.groups(groups)
        earlier = np.zeros(len(own.distinct), bool)
        for group, bits in zip(flags["group"].to_pylist(), flags["bits"].to_pylist()):
            a, b = starts[group:group + 2]
            earlier[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        repeated = earlier[own.of] | (own.first[own.of] != np.arange(len(own.of)))
        made, at = [], 0
        for text, size in zip(own.texts, own.sizes):
            words = text.as_py().split()
            total = len(words)
            if size and repeated[at:at + size].any():
                edges = np.zeros(total + 1, np.int64)
                edges[:size] += repeated[at:at + size]
                edges[window_words:window_words + size] -= repeated[at:at + size]
                words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
            at += size
            made.append((total, total - len(words), b" ".join(words)))
        return pa.table({"doc_id": pa.array(own.ids, pa.int64()), "n_words": pa.array([m[0] for m in made], pa.int64()),
                         "n_removed": pa.array([m[1] for m in made], pa.int64()),
                         "kept_sha256": pa.array([hashlib.sha256(m[2]).hexdigest() for m in made], pa.string()),
                         "kept": pa.array([m[2] for m in made], pa.binary())})

    flags = dealt.groupBy("part").applyInArrow(send, "part int, group int, windows binary").groupBy("group").applyInArrow(
        _earlier, "part int, group int, bits binary")
    return dealt.groupBy("part").cogroup(flags.groupBy("part")).applyInArrow(
        finish, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept binary").withColumn("kept", F.col("kept").cast("string"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated sequences of the ``documents`` table."""
    return remove_repeats(table(spark, data_dir, "documents")).drop("kept")
