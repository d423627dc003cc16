"""Benchmark passages in a corpus, found by latent semantic retrieval.

Texts are cut into overlapping passages and weighted by TF-IDF.  A randomised singular value
decomposition, computed from how often the items' words share a passage anywhere in the corpus,
gives a latent space in which every passage is compared with every benchmark item.  Close pairs
are checked word by word: the longest common subsequence tells a copied or lightly reworded item
from shared vocabulary, and in doubtful cases the item's answer, its last sentence, has to be
there too.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.shared import WordCache, stored, table, tidy, utf8
from comptoir.session import new_run_dir

STRIDE = 32
RANK = 256
#: Items searched together: fewer than the rank, so that the latent space has room for each.
ITEM_BLOCK = 200
#: Item passages weigh as much as this many others, which keeps their directions in the latent space.
ITEM_WEIGHT = 100.0
#: Terms in more than this share of all passages are too common to retrieve by, unless they are among an item's
#: rarest; they count in the checks.
COMMON_SHARE = 0.1
MIN_COSINE = 0.5
#: Share of an item's words, in order: enough alone, and enough together with half of its answer.
SURE_SHARE, LEAST_SHARE, ANSWER_SHARE = 0.8, 0.7, 0.5
MATCHES = "row bigint, doc_id bigint, item_id bigint, cosine double, lcs_share double, answer_share double"

MARKS = string.punctuation + "«»“”„‘’¿¡…–—"


def _term(word: bytes) -> bytes:
    """A word in lower case, without punctuation around it."""
    if word.isascii():
        return word.strip(string.punctuation.encode()).lower()
    return word.decode("utf-8", "replace").strip(MARKS).lower().encode()


class Items:
    """Benchmark items as arrays of term numbers; number 0 stands for all other words."""

    def __init__(self, rows: list[tuple[int, bytes]], terms: dict[bytes, int]):
        self.ids, self.words, self.answers = [], [], []
        for item_id, text in rows:
            parts = text.split()
            codes = [terms.get(_term(w), 0) for w in parts]
            if any(codes):
                closed = [i for i, w in enumerate(parts[:-1]) if w[-1:] in b".?!"]
                answer = [c for c in codes[closed[-1] + 1 if closed else 0:] if c]
                self.ids.append(item_id)
                self.words.append([c for c in codes if c])
                self.answers.append(answer or self.words[-1])


def _pivots(items: Items, rarity: np.ndarray) -> np.ndarray:
    """Which terms are among the rarest of an item: a text that lacks few enough of its words to match has one of them."""
    pivots = np.zeros(len(rarity), bool)
    for words in items.words:
        rarest = sorted(words, key=lambda w: -rarity[w])
        pivots[rarest[:int((1 - LEAST_SHARE) * len(words) + 1e-9) + 1]] = True
    return pivots


def _encoded(texts: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """The rows of ``texts`` with the term number of every word instead of ``text``."""
    shared = texts.sparkSession.sparkContext.broadcast(terms)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        known = WordCache(lambda word: numbers.get(_term(word), 0))
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                codes = []
                for text in rows.column(1).to_pylist():
                    words = text.split()
                    codes.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)).tobytes())
                known.trim()
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(codes, pa.binary())], ["doc_id", "codes"])

    return texts.select("doc_id", "text").mapInArrow(tidy(encode), "doc_id bigint, codes binary")


class Strides:
    """The words of several texts, cut into strides of ``STRIDE`` words; a passage is two strides of one text."""

    def __init__(self, codes: list[bytes]):
        self.codes = np.frombuffer(b"".join(codes), np.uint32)
        lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
        self.starts = np.cumsum(lengths) - lengths
        self.ends = self.starts + lengths
        strides = -(-lengths // STRIDE) + 1  # one more, so that the last stride of a text has an empty neighbour
        self.first = np.cumsum(strides) - strides
        self.shift = self.first * STRIDE - self.starts
        self.lengths = lengths

    def at(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of words whose term is ``wanted``, and their strides."""
        places = np.flatnonzero(wanted[self.codes])
        of = np.searchsorted(self.ends, places, "right")
        return places, (places + self.shift[of]) // STRIDE

    def passages(self, vectors: np.ndarray, places: np.ndarray, strides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first stride and the summed vectors of each passage that starts with a wanted word's stride."""
        starts = np.flatnonzero(np.r_[True, strides[1:] != strides[:-1]])
        sums = np.add.reduceat(vectors[self.codes[places]], starts, axis=0)
        first = strides[starts]
        follows = np.flatnonzero(first[1:] == first[:-1] + 1)
        both = sums.copy()
        both[follows] += sums[follows + 1]
        return first, both


def _batches(batches: Iterator[pa.RecordBatch], column: str, rows_each: int = 256) -> Iterator[tuple[pa.RecordBatch, Strides]]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows_each):
            rows = batch.slice(start, rows_each)
            yield rows, Strides(rows[column].to_pylist())


def _passage_frequencies(encoded: DataFrame, terms: int) -> tuple[np.ndarray, int]:
    """In how many strides each term occurs, and the number of strides."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, known = np.zeros(terms + 1, np.int64), np.arange(terms + 1) > 0
        for _, text in _batches(batches, "codes"):
            places, strides = text.at(known)
            pairs = np.unique(strides * (terms + 1) + text.codes[places])
            seen += np.bincount(pairs % (terms + 1), minlength=terms + 1)
            seen[0] += (-(-text.lengths // STRIDE)).sum()
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(seen[at])], ["term", "n"])

    found = encoded.select("codes").mapInArrow(tidy(count), "term int, n bigint").groupBy("term").agg(F.sum("n")).collect()
    seen = np.zeros(terms + 1, np.int64)
    for term, n in found:
        seen[term] = n
    return seen, int(seen[0])


def _shared_passages(encoded: DataFrame, place: np.ndarray, terms: int) -> np.ndarray:
    """For each pair of the terms numbered from 1 in ``place``, in how many passages of all texts they occur together, repeats counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms * terms, np.int64)
        for _, text in _batches(batches, "codes"):
            places, strides = text.at(place > 0)
            number = place[text.codes[places]] - 1
            for apart in range(len(places)):
                gap = strides[apart:] - strides[:len(strides) - apart]
                near = np.flatnonzero(gap <= 1)
                if not len(near):
                    break
                # Words of one stride share two passages, those of neighbouring strides one.
                one, other, n = number[near], number[near + apart], 2 - gap[near]
                # Both orders of two occurrences of one word lie in one cell.
                np.add.at(total, np.minimum(one, other) * terms + np.maximum(one, other), n * (1 + ((one == other) & (apart > 0))))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["pair", "n"])

    # The benchmark's words bound the rows, however many texts there are.
    found = encoded.select("codes").mapInArrow(tidy(count), "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    shared = np.zeros((terms, terms), np.float32)
    shared.ravel()[found["pair"].to_numpy()] = found["n"].to_numpy()
    return shared + np.triu(shared, 1).T


def _latent_space(encoded: DataFrame, items: Items, idf: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the items' terms in the latent space's basis, and their vectors there.

    A passage's place in the space is the sum of its terms' vectors.  The basis comes from a
    randomised SVD of the TF-IDF matrix of all texts' and the items' passages.
    """
    used = np.unique(np.concatenate(items.words))
    used = used[idf[used] > 0]
    place = np.zeros(len(idf), np.int64)
    place[used] = np.arange(len(used)) + 1
    weight = idf[used]
    own = np.zeros((len(items.ids), len(used)))
    for i, words in enumerate(items.words):
        np.add.at(own[i], [place[w] - 1 for w in words if place[w]], 1)
    own *= weight * ITEM_WEIGHT
    shared = _shared_passages(encoded, place, len(used))

    def gram(basis: np.ndarray) -> np.ndarray:
        """``A' A basis`` for the TF-IDF matrix ``A`` of all these passages."""
        return weight[:, None] * (shared @ (weight[:, None] * basis).astype(np.float32)) + own.T @ (own @ basis)

    basis = np.random.default_rng(3).standard_normal((len(used), min(rank, len(used))))
    basis = np.linalg.qr(gram(basis))[0]
    _, turn = np.linalg.eigh(basis.T @ gram(basis))
    vectors = np.zeros((len(idf), basis.shape[1]), np.float32)
    vectors[used] = weight[:, None] * (basis @ turn)
    return used, vectors


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with one bit of an integer per word of ``item``."""
    places: dict[int, int] = {}
    for i, term in enumerate(item):
        places[term] = places.get(term, 0) | 1 << i
    full = row = (1 << len(item)) - 1
    for term in text:
        if term in places:
            match = row & places[term]
            row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _search(encoded: DataFrame, items: Items, idf: np.ndarray, rarity: np.ndarray, rank: int, min_cosine: float) -> DataFrame:
    """Matches of a block of items in all texts."""
    used, vectors = _latent_space(encoded, items, idf, rank)
    shared = encoded.sparkSession.sparkContext.broadcast((items, used, vectors[used], rarity))
    terms, width = len(idf), vectors.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, used, own, rarity = shared.value
        vectors = np.zeros((terms, width), np.float32)
        vectors[used] = own
        wanted = np.zeros(terms, bool)
        wanted[used] = True
        pivots = _pivots(items, rarity)
        targets = _unit(np.array([vectors[w].sum(axis=0) for w in items.words])).T.copy()
        sets = [set(w) for w in items.words]
        for rows, text in _batches(batches, "codes"):
            _, likely = text.at(pivots)
            near = np.zeros(text.first[-1] + text.lengths[-1] // STRIDE + 4, bool)
            near[likely] = near[likely + 1] = near[np.maximum(likely, 1) - 1] = True
            places, strides = text.at(wanted)
            places, strides = places[near[strides]], strides[near[strides]]
            if not len(places):
                continue
            first, passages = text.passages(vectors, places, strides)
            cosines = _unit(passages) @ targets
            best: dict[tuple[int, int], tuple] = {}
            found, which = np.nonzero(cosines >= min_cosine)
            owners = np.searchsorted(text.first, first[found], "right") - 1
            for passage, k, owner in zip(found.tolist(), which.tolist(), owners.tolist()):
                item, answer = items.words[k], items.answers[k]
                start = int(first[passage] * STRIDE - text.shift[owner])
                # The item may begin before the passage or end after it.
                near = text.codes[max(int(text.starts[owner]), start - len(item)):
                                  min(int(text.ends[owner]), start + 2 * STRIDE + len(item))].tolist()
                if len(sets[k].intersection(near)) < LEAST_SHARE * len(sets[k]):
                    continue
                share = common_subsequence(item, near) / len(item)
                held = common_subsequence(answer, near) / len(answer)
                if share >= SURE_SHARE or share >= LEAST_SHARE and held >= ANSWER_SHARE:
                    best[owner, k] = max(best.get((owner, k), (0.0,)), (share, held, float(cosines[passage, k])))
            if best:
                ids, numbers = rows["doc_id"].to_pylist(), rows["row"].to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([numbers[i] for i, _ in best], pa.int64()), pa.array([ids[i] for i, _ in best], pa.int64()),
                     pa.array([items.ids[k] for _, k in best], pa.int64()),
                     *(pa.array([v[c] for v in best.values()], pa.float64()) for c in (2, 0, 1))],
                    ["row", "doc_id", "item_id", "cosine", "lcs_share", "answer_share"])

    return encoded.select("row", "doc_id", "codes").mapInArrow(tidy(search), MATCHES)


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = RANK, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row for each document and benchmark item it contains, with the evidence.

    ``benchmark`` has ``item_id`` and ``text`` and fits in a task's memory; ``ITEM_BLOCK`` items are searched
    at a time.  ``cosine`` is that of the best passage, ``lcs_share`` the share of the item's words found in
    order, ``answer_share`` the same for its last sentence.  Term frequencies and the latent space are those
    of all documents and items, and every passage is searched.
    Null and empty texts and items match nothing; repeated rows are reported for each; null ids are kept.
    """
    spark = docs.sparkSession
    rows = [(r[0], bytes(r[1])) for r in benchmark.select("item_id", utf8().alias("text")).distinct().orderBy("item_id", "text").collect()]
    terms: dict[bytes, int] = {}
    for _, text in rows:
        for word in map(_term, text.split()):
            if word:
                terms.setdefault(word, len(terms) + 1)
    folder = new_run_dir(spark, "decontamination")
    _encoded(docs.select("doc_id", utf8().alias("text")), terms).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    encoded = spark.read.parquet(folder)
    seen, strides = _passage_frequencies(encoded, len(terms))
    rarity = np.log((strides + 1) / (seen + 1.0))
    idf = np.where(seen <= max(COMMON_SHARE * strides, 1), rarity, 0)
    idf[0] = 0
    blocks = [Items(rows[i:i + ITEM_BLOCK], terms) for i in range(0, len(rows), ITEM_BLOCK)]
    found = spark.createDataFrame([], MATCHES)
    for items in blocks:
        if items.ids:
            # An item that much of the corpus holds has common terms only; its rarest weigh as much as a term at the limit.
            weights = np.where(_pivots(items, rarity) & (idf == 0), np.log(1 / COMMON_SHARE), idf)
            found = found.union(_search(encoded, items, weights, rarity, rank, min_cosine))
    return found.drop("row")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose ``doc_id`` has no row with a benchmark item in its text.

    Rows without an id share one decision, as rows with equal ids do.
    """
    leaked = stored(find_leaks(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct())
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_id"]), "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table in the ``documents`` table."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
