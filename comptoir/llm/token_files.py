"""Token-id files with random access: directly addressable codes.

Ids are split into chunks of ``CHUNK_BITS`` bits.  Level 0 holds the lowest chunk of every
id and one continuation bit for each; level 1 holds the next chunk of those ids whose bit
is set, and so on.  A rank directory counts the set bits before each block of the bitmap,
so token ``i`` is found by one directory lookup and one small popcount per level, without
decoding its neighbours.

A token folder is a Parquet dataset with one row for each segment: whole consecutive
documents in ascending id order, closed at ``SEGMENT_IDS`` ids.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.llm.shared import table, tidy, utf8
from comptoir.session import new_run_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
CHUNK_BITS = 8
BLOCK_BITS = 512
SEGMENT_IDS = 1 << 18
#: Words of a generation of the cache; a Python process holds at most two.
CACHED_WORDS = 500_000


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable codes of an array of unsigned 32-bit ids."""
    rest = np.asarray(ids, np.uint32)
    levels = []
    while True:
        more = rest >> CHUNK_BITS
        goes_on = more > 0
        bitmap = np.packbits(goes_on, bitorder="little")
        blocks = np.add.reduceat(goes_on, np.arange(0, len(rest), BLOCK_BITS)) if len(rest) else np.zeros(0, int)
        ranks = np.r_[0, np.cumsum(blocks)[:-1]] if len(rest) else blocks
        levels.append(np.uint32(len(rest)).tobytes() + (rest & 255).astype(np.uint8).tobytes()
                      + bitmap.tobytes() + ranks.astype(np.uint32).tobytes())
        rest = more[goes_on]
        if not len(rest):
            return b"".join(levels)


class Codes:
    """Reader of ``pack``'s bytes: single tokens by index, or all of them."""

    def __init__(self, data: bytes):
        self.levels = []
        at = 0
        while at < len(data):
            n = int(np.frombuffer(data, np.uint32, 1, at)[0])
            at += 4
            chunks = np.frombuffer(data, np.uint8, n, at)
            at += n
            bitmap = np.frombuffer(data, np.uint8, -(-n // 8), at)
            at += len(bitmap)
            ranks = np.frombuffer(data, np.uint32, -(-n // BLOCK_BITS), at)
            at += 4 * len(ranks)
            self.levels.append((chunks, bitmap, ranks))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (CHUNK_BITS * depth)
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            first = i // BLOCK_BITS * BLOCK_BITS
            before = np.unpackbits(bitmap[first >> 3:(i >> 3) + 1], bitorder="little")[:i - first]
            i = int(ranks[i // BLOCK_BITS]) + int(before.sum())
        return value

    def all(self) -> np.ndarray:
        """Every id, as unsigned 32-bit integers."""
        values = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            level = chunks.astype(np.uint32)
            goes_on = np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)
            level[goes_on] |= values << CHUNK_BITS
            values = level
        return values


SEGMENT = "part int, segment int, doc_ids array<bigint>, sizes array<bigint>, codes binary"


def _encode_words(tokenizer, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
    """The ids of each word, as bytes.

    The words are encoded as one text with a special token after each, which the library never joins
    with its neighbours; words that hold that token themselves are encoded alone.
    """
    specials = [(number, token.content) for number, token in tokenizer.get_added_tokens_decoder().items() if token.special]
    mark, text = specials[0] if specials else (None, "")
    alone = {w for w in words if not specials or text.encode() in w}
    for word in alone:
        yield word, np.array(tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32).tobytes()
    words = [w for w in words if w not in alone] if alone else words
    groups = [words[i:i + 100] for i in range(0, len(words), 100)]
    joined = [b"".join(w + b" " + text.encode() + b" " for w in group).decode("utf-8", "replace") for group in groups]
    for group, codes in zip(groups, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
        ids = np.array(codes.ids, np.uint32)
        ends = np.flatnonzero(ids == mark)
        data = ids.tobytes()
        for word, start, end in zip(group, np.r_[0, ends[:-1] + 1].tolist(), ends.tolist()):
            yield word, data[4 * start:4 * end]


class _Words:
    """Encoded words in two generations: when the newer one is full, it takes the older one's place.

    Words that return are carried over, so a full cache only loses those that have not been met for a while.
    """

    def __init__(self, limit: int):
        self.limit, self.newer, self.older = limit, {}, {}

    def unknown(self, words: set[bytes]) -> list[bytes]:
        """Those of ``words`` that have to be encoded; the others are in ``newer`` afterwards."""
        missing = []
        for word in words.difference(self.newer):
            ids = self.older.get(word)
            if ids is None:
                missing.append(word)
            else:
                self.newer[word] = ids
        return missing

    def trim(self) -> None:
        if len(self.newer) > self.limit:
            self.newer, self.older = {}, self.newer


@functools.cache
def _known_words(vocabulary: str) -> tuple:
    """The tokenizer and the words encoded so far, kept for all tasks of a Python process: most words return in every task."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary), _Words(CACHED_WORDS)


def _encoder(vocabulary: str, end_id: int):
    """Arrow batches of (doc_id, text) to segments of packed ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs one task on each core; threads of the library would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, known = _known_words(vocabulary)
        end = np.uint32(end_id).tobytes()
        number, segment = TaskContext.get().partitionId(), 0
        ids, sizes, data, held = [], [], [], 0

        def segments():
            codes = pack(np.frombuffer(b"".join(data), np.uint32))
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([segment], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int64())), pa.array([codes], pa.binary())],
                ["part", "segment", "doc_ids", "sizes", "codes"])

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                split = [text.split() for text in rows.column(1).to_pylist()]
                new = known.unknown(set().union(*split))
                # The vocabulary drops white space, so a text's ids are those of its words in turn.
                for i in range(0, len(new), 10_000):
                    known.newer.update(_encode_words(tokenizer, new[i:i + 10_000]))
                for doc_id, words in zip(rows.column(0).to_pylist(), split):
                    coded = b"".join(map(known.newer.__getitem__, words)) + end
                    ids.append(doc_id)
                    sizes.append(len(coded) // 4)
                    data.append(coded)
                    held += sizes[-1]
                    if held >= SEGMENT_IDS:
                        yield segments()
                        segment += 1
                        ids, sizes, data, held = [], [], [], 0
                known.trim()
        if ids:
            yield segments()

    return encode


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encodes every text of ``docs`` and writes the ids to the new token folder ``folder``.

    Documents are written in ascending ``doc_id`` order (null ids first, equal ids by text),
    each followed by ``end_id``.  A null text counts as empty, so it has the end id alone.
    An empty table gives an empty folder.
    """
    ordered = (docs.select("doc_id", utf8().alias("bytes"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "bytes"))
    ordered.mapInArrow(tidy(_encoder(vocabulary, end_id)), SEGMENT).write.parquet(folder)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            data = memoryview(Codes(row["codes"]).all().astype("<u4").tobytes())
            ends = np.cumsum(row["sizes"])
            starts = ends - row["sizes"]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]] * n, pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                 pa.array(row["first"] + starts, pa.int64()), pa.array(row["sizes"], pa.int64()),
                 pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())], pa.int64())],
                ["part", "doc_id", "first", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a token folder, computed from the ids read back.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with the end
    id, ``ids_crc32`` is the crc32 of its ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.schema(SEGMENT).parquet(folder)
    total = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    sizes = segments.select("part", "segment", total.alias("n"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("part", "segment", F.coalesce(F.sum("n").over(within), F.lit(0)).alias("first"))
    # One row per written file: few enough for one ordered window.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    placed = segments.join(firsts, ["part", "segment"]).select("part", "doc_ids", "sizes", "codes", "first")
    documents = placed.mapInArrow(tidy(_summaries), "part int, doc_id bigint, first bigint, n_tokens bigint, ids_crc32 bigint")
    return documents.join(parts.select("part", "before"), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_to_files(docs: DataFrame, vocabulary: str, folder: str | None = None) -> DataFrame:
    """Writes ``docs`` as a token folder (a new run folder by default) and reads it back."""
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token-files")
    write_token_files(docs, folder, vocabulary)
    return read_token_files(spark, folder)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table written as token ids and read back."""
    return tokenize_to_files(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
