"""Text probabilities by prediction with partial matching (PPM) over a trie of bytes.

The contexts of a byte are all bytes of its word before it, then the last two, the last one and
none.  The trie of the first kind holds every training word; words are sorted over the cluster,
so a trie node lies within one partition unless it is a prefix of a partition's first or last
word, and only those few nodes are put together from several partitions.  How likely a context
escapes to the shorter ones is estimated from what would have been new in contexts of similar
counts, and symbols that the longer context knows are excluded from the shorter one.

A first context is the language of the text.  Each language has its own word counts and escapes to
the trie; a text's probability is the sum over all languages, weighted by how common they
are, so that a text shows its language by its words and no label enters its score.

Words that a text repeats cost the same each time, so the model scores distinct words, and
texts add up the results of theirs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.shared import fold, stored, table, utf8

FOLDS, HELD_OUT_FOLD = 5, 1
MAX_DEPTH = 48
END = 256
SYMBOLS = 257
#: So many of the most frequent words are held by every task; the others are joined.
HEAD_WORDS, HEAD_BYTES = 100_000, 32

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    languages: dict[int, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for language, counts in languages.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array([language] * len(counts), pa.int32()),
                 pa.array(list(counts.values()), pa.int64())], ["word", "language", "n"])
        languages.clear()

    for batch in batches:
        for text, training, language in zip(*(column.to_pylist() for column in batch.columns)):
            words = text.translate(LOWER).split()
            counts = languages.setdefault(language, Counter())
            if training:
                counts.update(words)
                counts[b""] += 1  # the end of a text
            else:
                counts.update(dict.fromkeys(words, 0))
        if sum(map(len, languages.values())) > 1_000_000:
            yield from rows()
    yield from rows()


class Words:
    """Sorted words as one array of symbols, each word closed by ``END``."""

    def __init__(self, words: pa.Array, counts: np.ndarray):
        self.counts = counts
        self.lengths = np.fromiter((len(w) for w in words.to_pylist()), np.int64, len(words))
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.symbols = np.full(int((self.lengths + 1).sum()), END, np.int64)
        inside = np.ones(len(self.symbols), bool)
        inside[self.starts + self.lengths] = False
        self.symbols[inside] = np.frombuffer(b"".join(words.to_pylist()), np.uint8)

    def contexts(self) -> np.ndarray:
        """For each symbol the number of the two before it; ``END`` stands before a word."""
        one = np.r_[END, self.symbols[:-1]]
        two = np.r_[END, one[:-1]]
        two[self.starts[self.lengths > 0] + 1] = END
        two[self.starts] = END
        return two * SYMBOLS + one

    def nodes(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """The trie, level by level.

        Yields the depth, the words that reach it, the first of them in each node, each word's node,
        and the first word and the count of each child (a node's next symbol or its end).
        """
        alive = np.arange(len(self.lengths))
        new = np.zeros(len(alive), bool)
        new[:1] = True
        for depth in range(MAX_DEPTH):
            if not len(alive):
                return
            node = np.cumsum(new) - 1
            symbol = self.symbols[self.starts[alive] + depth]
            child = new | np.r_[True, symbol[1:] != symbol[:-1]]
            firsts = np.flatnonzero(child)
            yield depth, alive, np.flatnonzero(new), node, firsts, np.add.reduceat(self.counts[alive], firsts)
            longer = symbol != END
            alive, new = alive[longer], child[longer]


def _bucket(n: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Contexts of similar total count and number of symbols share an escape estimate."""
    return (2 * np.log2(np.maximum(n, 1))).astype(np.int64) * 64 + (2 * np.log2(np.maximum(kinds, 1))).astype(np.int64)


def _novelty(n: np.ndarray, kinds: np.ndarray, once: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leaving out one occurrence at a time: the bucket, how often it would have been new, and how often not."""
    keep = n > 1
    return _bucket(n[keep] - 1, kinds[keep] - (once[keep] > 0)), once[keep], n[keep]


STATISTICS = "kind string, key binary, symbol int, n bigint, m bigint"


def _short_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many distinct training words have each symbol after each two."""
    keys, sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            words = Words(batch.column(0), np.ones(batch.num_rows))
            new, n = np.unique(words.contexts() * SYMBOLS + words.symbols, return_counts=True)
            keys, at = np.unique(np.r_[keys, new], return_inverse=True)
            sizes = np.bincount(at, np.r_[sizes, n]).astype(np.int64)
    yield _rows("low", [b""] * len(keys), keys, sizes, sizes * 0)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's escape counts, and the children of its outermost nodes."""
    whole = pa.Table.from_batches(list(batches))
    if not len(whole):
        return
    words = Words(whole["word"].combine_chunks(), whole["n"].to_numpy())
    buckets, novel, total = [], [], []
    for depth, alive, starts, node, firsts, counts in words.nodes():
        parent = node[firsts]
        n = np.bincount(parent, counts, len(starts)).astype(np.int64)
        kinds, once = np.bincount(parent, counts > 0, len(starts)), np.bincount(parent, counts == 1, len(starts))
        edge = np.zeros(len(starts), bool)
        for at in {0, len(starts) - 1}:
            word = whole["word"][int(alive[starts[at]])].as_py()
            # Only a prefix of the partition's first or last word can go on next door.
            if word[:depth] in (whole["word"][0].as_py()[:depth], whole["word"][len(whole) - 1].as_py()[:depth]):
                edge[at] = True
                mine = np.flatnonzero((parent == at) & (counts > 0))
                symbols = words.symbols[words.starts[alive[firsts[mine]]] + depth]
                yield _rows("edge", [word[:depth]] * len(mine), symbols, counts[mine], counts[mine] * 0)
        for all_of, part in zip((buckets, novel, total), _novelty(n[~edge], kinds[~edge], once[~edge])):
            all_of.append(part)
    buckets, at = np.unique(np.concatenate(buckets), return_inverse=True)
    yield _rows("escape", [b""] * len(buckets), buckets, np.bincount(at, np.concatenate(novel)), np.bincount(at, np.concatenate(total)))


def _rows(kind: str, keys: list[bytes], symbols: np.ndarray, n: np.ndarray, m: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([kind] * len(keys), pa.string()), pa.array(keys, pa.binary()), pa.array(symbols.astype(np.int32)),
         pa.array(n.astype(np.int64)), pa.array(m.astype(np.int64))], ["kind", "key", "symbol", "n", "m"])


class Model:
    """What every task needs: short contexts, escape estimates, and the nodes that partitions share."""

    def __init__(self, statistics: pa.Table, tokens: int):
        self.tokens = tokens
        kind = np.array(statistics["kind"].to_pylist(), object)
        symbol, n, m = (statistics[c].to_numpy() for c in ("symbol", "n", "m"))
        low = kind == "low"
        # Counts of words, not of their occurrences: a new word resembles rare ones.
        self.contexts, row = np.unique(symbol[low] // SYMBOLS, return_inverse=True)
        counts = np.zeros((len(self.contexts) + 1, SYMBOLS), np.float32)
        np.add.at(counts, (row, symbol[low] % SYMBOLS), n[low])
        one = np.zeros((SYMBOLS, SYMBOLS))
        np.add.at(one, self.contexts % SYMBOLS, counts[:-1])
        none = self._blend(one.sum(axis=0)[None], np.full((1, SYMBOLS), 1 / SYMBOLS))
        self.one = self._blend(one, none)
        self.two = self._blend(counts[:-1], self.one[self.contexts % SYMBOLS]).astype(np.float32)

        edges: dict[bytes, dict[int, int]] = {}
        for key, s, count in zip(*(statistics.filter(pa.array(kind == "edge"))[c].to_pylist() for c in ("key", "symbol", "n"))):
            edges.setdefault(key, {})[s] = count
        self.edges = edges
        sizes = [np.array(list(v.values())) for v in edges.values()]
        more = _novelty(np.array([v.sum() for v in sizes]), np.array([len(v) for v in sizes]), np.array([(v == 1).sum() for v in sizes]))
        self.escapes = np.zeros((64 * 128, 2))
        escape = kind == "escape"
        np.add.at(self.escapes, symbol[escape], np.c_[n[escape], m[escape]])
        np.add.at(self.escapes, more[0], np.c_[more[1], more[2]])

    @staticmethod
    def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        kinds = (counts > 0).sum(axis=1, keepdims=True)
        total = counts.sum(axis=1, keepdims=True)
        return np.where(total > 0, (counts + kinds * shorter) / np.maximum(total + kinds, 1), shorter)

    def escape(self, n: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        novel, total = self.escapes[_bucket(n, kinds)].T
        return (novel + 0.5 * kinds / (n + kinds)) / (total + 1)

    def short(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Probabilities of symbols after the last two."""
        if not len(self.contexts):
            return np.full(len(symbols), 1 / SYMBOLS)
        at = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        return np.where(self.contexts[at] == contexts, self.two[at, symbols], self.one[contexts % SYMBOLS, symbols])

    def score(self, column: pa.Array, counts: np.ndarray) -> np.ndarray:
        """The log10 probability of each of a partition's sorted words."""
        words = Words(column, counts)
        contexts = words.contexts()
        short = self.short(contexts, words.symbols)
        rest = np.r_[0, np.cumsum(np.log10(short))]
        ends = words.starts + words.lengths + 1
        score, open_ = np.zeros(len(counts)), np.ones(len(counts), bool)
        reached = np.full(len(counts), float(self.tokens))
        for depth, alive, starts, node, firsts, child in words.nodes():
            parent, first = node[firsts], words.starts[alive[firsts]] + depth
            n = np.bincount(parent, child, len(starts))
            kinds = np.bincount(parent, child > 0, len(starts))
            excluded = np.bincount(parent, short[first] * (child > 0), len(starts))
            count = child.astype(np.float64)
            for at in {0, len(starts) - 1}:
                held = self.edges.get(column[int(alive[starts[at]])].as_py()[:depth])
                if held:
                    n[at], kinds[at] = sum(held.values()), len(held)
                    here = np.full(len(held), contexts[words.starts[alive[starts[at]]] + depth])
                    excluded[at] = self.short(here, np.array(list(held))).sum()
                    mine = parent == at
                    count[mine] = [held.get(s, 0) for s in words.symbols[first[mine]].tolist()]
            escape = np.clip(self.escape(n, kinds), 1e-9, 1 - 1e-9)
            of = np.cumsum(np.isin(np.arange(len(alive)), firsts)) - 1
            seen = count[of] > 0
            going, leaving = open_[alive] & seen, open_[alive] & ~seen
            score[alive[going]] += np.log10(1 - escape[node[going]])
            reached[alive[going]] = count[of[going]]
            gone, at = alive[leaving], words.starts[alive[leaving]] + depth
            parent = node[leaving]
            # An empty model has no context to escape from.
            score[gone] += np.where(n[parent] > 0, np.log10(escape[parent]) - np.log10(np.maximum(1 - excluded[parent], 1e-6)), 0)
            score[gone] += rest[ends[gone]] - rest[at]
            open_[gone] = False
        longer = open_ & (words.lengths >= MAX_DEPTH)
        score[longer] += rest[ends[longer]] - rest[words.starts[longer] + MAX_DEPTH]
        return score + np.log10(reached / max(self.tokens, 1)) if self.tokens else score


def train(texts: DataFrame) -> tuple[DataFrame, int, int, list[float]]:
    """The words of ``texts``, each with its training count ``n`` and its log10 probabilities ``log_p``.

    ``texts`` has ``text`` (bytes), ``training`` and ``lang``.  Only texts with ``training`` set are learned
    from; words of the others get probabilities, too.  ``log_p`` has one value for the trie alone and one for
    each language.  Also returns the number of training tokens, of distinct ones, and the weights of the
    values of ``log_p``.
    """
    common = texts.where("training and lang is not null").groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").collect()
    names = F.array(*[F.lit(row["lang"]) for row in common]).cast("array<string>")
    language = F.coalesce(F.array_position(names, F.col("lang")) - 1, F.lit(-1)).cast("int")
    own = [f"n{k}" for k in range(len(common))]
    counted = texts.select("text", "training", language.alias("language")).mapInArrow(
        _count_words, "word binary, language int, n bigint").groupBy("word").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col("language") == k, F.col("n")).otherwise(0)).alias(c) for k, c in enumerate(own)])
    words = stored(counted.repartitionByRange("word").sortWithinPartitions("word"))
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    # Every task has a row for nearly every short context, so these are counted in few, long tasks.
    short = words.where("n > 0").select("word").coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    statistics = words.select("word", "n").mapInArrow(_statistics, STATISTICS).union(
        short.mapInArrow(_short_contexts, STATISTICS)).groupBy("kind", "key", "symbol").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    model = texts.sparkSession.sparkContext.broadcast(Model(statistics.toArrow(), tokens))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = pa.Table.from_batches(list(batches))
        if len(whole):
            whole = whole.combine_chunks()
            scores = model.value.score(whole["word"].combine_chunks(), whole["n"].to_numpy())
            yield from whole.append_column("trie", pa.array(scores)).to_batches()

    scored = stored(words.mapInArrow(score, ", ".join(["word binary", "n bigint", *(f"{c} bigint" for c in own), "trie double"])))
    logs = [F.col("trie")]
    if own:
        sums = scored.agg(*[f(c) for c in own for f in (
            lambda c: F.sum(c), lambda c: F.count(F.when(F.col(c) == 1, 1)),
            lambda c: F.sum(F.when(F.col(c) > 0, F.pow(F.lit(10.0), "trie")).otherwise(0.0)))]).first()
        for k, c in enumerate(own):
            total, once, known = sums[3 * k:3 * k + 3]
            # The share of words that would have been new; words known to the language are excluded from the trie's.
            new = (once + 0.5) / (total + 1)
            logs.append(F.when(F.col(c) > 0, F.log10(F.col(c) * ((1 - new) / max(total, 1)))).otherwise(
                F.col("trie") + float(np.log10(new / max(1 - known, 1e-6)))))
    texts_of = [r["n"] for r in common]
    weights = [1 / (sum(texts_of) + 1), *(n / (sum(texts_of) + 1) for n in texts_of)]
    return scored.select("word", "n", F.array(*logs).alias("log_p")), tokens, kinds, weights


def score_texts(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: tokens, known tokens, and the probabilities of the text.

    Texts are lower-cased (A-Z); their tokens are their words and one end.  ``score`` is the model's
    log10 probability, ``base_score`` that of single words with half a count added to each.  Texts of one
    fold of five are held out of the training.  A null text counts as empty and has one token, its end;
    null and repeated ids are kept.  ``lang`` groups the training texts by language and may be null.
    """
    texts = docs.select("doc_id", utf8().alias("text"), (fold("doc_id", FOLDS) != HELD_OUT_FOLD).alias("training"), "lang")
    words, tokens, kinds, weights = train(texts)
    base = F.log10((F.col("n") + 0.5) / (tokens + 0.5 * (kinds + 1)))
    words = words.select("word", "n", F.concat(F.array((F.col("n") > 0).cast("double"), base), "log_p").alias("values"))
    head = words.where(F.length("word") <= HEAD_BYTES).orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow()
    width = 2 + len(weights)
    shared = docs.sparkSession.sparkContext.broadcast(
        (head["word"].to_pylist(), np.r_[np.array(head["values"].to_pylist()).reshape(-1, width), np.zeros((1, width))]))

    class Head(dict):
        def __missing__(self, word: bytes) -> int:
            return -1

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values = shared.value
        head = Head(zip(names, range(len(names))))
        part, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                sums, sizes, rare, owner = [], [], [], []
                for text in rows.column(1).to_pylist():
                    found = text.translate(LOWER).split()
                    found.append(b"")
                    codes = np.fromiter(map(head.__getitem__, found), np.int64, len(found))
                    others = np.flatnonzero(codes < 0).tolist()
                    rare += [found[i] for i in others]
                    owner.append(len(others))
                    sizes.append(len(found))
                    sums.append(values[codes].sum(axis=0).tolist())
                ids = np.arange(row, row + rows.num_rows)
                row += rows.num_rows
                # No word holds a space, so these keys spread the texts' own rows and match nothing.
                keys = [b" %d %d" % (part, i) for i in ids]
                nothing = [None] * len(rare)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * (len(ids) + len(rare)), pa.int32()), pa.array(np.r_[ids, np.repeat(ids, owner)]),
                     pa.array(keys + rare, pa.binary()), pa.array(rows.column(0).to_pylist() + nothing, pa.int64()),
                     pa.array(rows.column(2).to_pylist() + nothing, pa.bool_()), pa.array(sizes + nothing, pa.int64()),
                     pa.array(sums + nothing, pa.list_(pa.float64()))],
                    ["part", "row", "word", "doc_id", "training", "size", "sums"])

    looked_up = texts.select("doc_id", "text", "training").mapInArrow(
        look_up, "part int, row bigint, word binary, doc_id bigint, training boolean, size bigint, sums array<double>")
    found = looked_up.join(words.hint("merge"), "word", "left").withColumn("v", F.coalesce("sums", "values"))
    added = found.groupBy("part", "row").agg(
        F.max("doc_id").alias("doc_id"), (~F.max("training")).alias("held_out"), F.max("size").alias("n_tokens"),
        *[F.sum(F.col("v")[k]).alias(f"v{k}") for k in range(width)])
    # log10 of the weighted sum of probabilities, relative to the largest.
    logs = [F.col(f"v{k + 2}") + float(np.log10(w)) for k, w in enumerate(weights)]
    added = added.withColumn("logs", F.array(*logs)).withColumn("most", F.array_max("logs"))
    score = F.col("most") + F.log10(F.aggregate("logs", F.lit(0.0), lambda total, x: total + F.pow(F.lit(10.0), x - F.col("most"))))
    return added.select("doc_id", "held_out", "n_tokens", F.round("v0").cast("bigint").alias("n_known"),
                        F.lit(tokens).cast("bigint").alias("train_tokens"), F.col("v1").alias("base_score"), score.alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the ``documents`` table."""
    return score_texts(table(spark, data_dir, "documents"))
