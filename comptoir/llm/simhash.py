"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Each fingerprint bit gets a random code of ``radius + 1`` bits.  Every non-zero code vector
then defines a mask: the bits whose code has an odd overlap with it.  Up to ``radius``
differing bits always leave one vector that none of their codes overlaps oddly, so two
fingerprints within the radius agree under at least one of the ``2^(radius+1) - 1`` masks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.llm.graph import components, forest, map_rows, pair_blocks
from comptoir.llm.shared import stored, table, tidy, utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """64-bit masks of which at least one avoids any ``radius`` given bits."""
    codes = np.random.default_rng(seed).permutation(np.arange(64) % (1 << (radius + 1)))
    # A zero code would leave its bit out of every mask; that keeps the guarantee but wastes the bit.
    codes[codes == 0] = np.arange((codes == 0).sum()) % ((1 << (radius + 1)) - 1) + 1
    return [sum(1 << bit for bit in range(64) if bin(int(codes[bit]) & v).count("1") % 2)
            for v in range(1, 1 << (radius + 1))]


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text given as UTF-8 bytes, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    @tidy
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from xxhash import xxh64_intdigest

        lower = bytes.maketrans(UPPER, LOWER)

        def one(text: bytes) -> int:
            words = text.translate(lower).split()
            if not words:
                return 0
            line = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            k = min(shingle_words, len(words))
            starts = np.r_[0, ends[:-1] + 1][:len(words) - k + 1].tolist()
            ones = np.zeros(64, np.int64)
            ends = ends[k - 1:].tolist()
            for i in range(0, len(starts), 65536):
                hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED)
                                   for a, b in zip(starts[i:i + 65536], ends[i:i + 65536])], "<u8")
                bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                ones += bits.sum(axis=0, dtype=np.int64)
            packed = np.packbits(ones * 2 > len(starts), bitorder="little")
            return int(packed.view("<i8")[0])

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="int64")

    return simhash(text)


def _hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _near(max_bits: int):
    """Links that join, within one block pair, all fingerprints that differ in few bits."""

    def link(row: dict) -> pa.RecordBatch | None:
        left = row["left"].values.to_numpy(zero_copy_only=False)
        right = row["right"].values.to_numpy(zero_copy_only=False)
        nodes = np.concatenate([left, right])
        columns = right if len(right) else left
        shift = len(left) if len(right) else 0
        a, b = [], []
        for start in range(0, len(left), 256):
            i, j = np.nonzero(np.bitwise_count((left[start:start + 256, None] ^ columns).view(np.uint64)) <= max_bits)
            a.append(i + start)
            b.append(j + shift)
        label = forest(np.concatenate(a), np.concatenate(b), len(nodes))
        tied = np.flatnonzero(label != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[tied]), pa.array(nodes[label[tied]])], ["a", "b"])

    return link


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a`` - ``b`` that connect all distinct values of ``fingerprint`` within ``max_bits`` bits.

    Every pair within the radius is linked directly or through others that also are within it.
    """
    masks = F.array(*[F.lit(m if m < 1 << 63 else m - (1 << 64)) for m in covering_masks(max_bits)])
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key"), "fingerprint")
    blocks = pair_blocks(keyed, ["mask", "key"], F.col("fingerprint"), F.xxhash64("fingerprint"))
    return map_rows(blocks.select("left", "right"), _near(max_bits), "a bigint, b bigint")


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """The ``component`` of each distinct value of ``fingerprint``: the smallest one it reaches."""
    distinct = prints.select("fingerprint").distinct()
    found = components(near_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(found, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id a document reaches.  Null and empty texts have
    fingerprint zero and link like any other.  Repeated rows stay repeated.  A null id is
    never a component's id unless all ids of the component are null.
    """
    prints = stored(docs.select("doc_id", fingerprint(utf8(), shingle_words).alias("fingerprint")))
    grouped = _grouped(prints, max_bits)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    smallest = first.join(grouped, "fingerprint").groupBy("component").agg(F.min("first").alias("component_id"))
    members = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select(
        "doc_id", _hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of ``docs``, with all columns: the one with the smallest id.

    Rows are told apart by id and text, so null and repeated ids lose no text.  A row without an id stays only if its whole
    group has none.  Among rows with one id, that with the smallest fingerprint stays, then that with the smallest text hash.
    """
    text_hash = F.xxhash64(utf8())
    prints = stored(docs.select("doc_id", text_hash.alias("text_hash"), fingerprint(utf8(), shingle_words).alias("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint", "text_hash")).alias("first")
    # Reduced by fingerprint first, so that a large group of copies is one row when it meets its component.
    best = prints.groupBy("fingerprint").agg(first).join(_grouped(prints, max_bits), "fingerprint").groupBy("component").agg(F.min("first").alias("first"))
    kept = best.select("component", F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_hash.alias("hash"))
    same = F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash"))
    order = Window.partitionBy("component").orderBy(F.xxhash64("row"))
    return rows.join(kept.hint("merge"), same).withColumn("nth", F.row_number().over(order)).where("nth = 1").select("row.*")


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of the ``documents`` table."""
    return simhash_groups(table(spark, data_dir, "documents"))
