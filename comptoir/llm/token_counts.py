"""Token counts of whole texts, by merging all pre-tokens of a batch at the same time.

The words of a batch that the task has not met before are cut into pre-tokens and held
as one ragged array of symbols.  Each round finds the lowest-ranked pair of every
pre-token and merges it in all of them at once; the symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.shared import table, utf8

CONTEXT_TOKENS = 2048
VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 400_000


class RankMerger:
    """Token counts of words for a byte-level BPE vocabulary that drops white space.

    ``path`` names a vocabulary of the ``tokenizers`` library.  Its own normaliser and
    pre-tokeniser cut the words, so only the merging is done here.  Special tokens
    inside a text count as one token each, as the library does by default.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        if model["type"] != "BPE" or "Removed" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError(f"{path}: only BPE vocabularies that drop white space are supported")
        self.tokenizer = Tokenizer.from_file(path)
        specials = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.specials = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.size = len(vocabulary)
        letters = [c for c in vocabulary if len(c) == 1]
        self.inner = np.full(max(map(ord, letters)) + 1, -1, np.int64)
        self.last = self.inner.copy()
        for c in letters:
            self.inner[ord(c)] = vocabulary[c]
            self.last[ord(c)] = vocabulary[c + end]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        keys = left * self.size + right
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.made = made
        # A merged symbol may itself start or end a pair of lower rank.  Then the leftmost
        # occurrence goes first, alone; otherwise all occurrences can merge in one round.
        lowest = np.full(self.size, len(pairs), np.int64)
        np.minimum.at(lowest, left, np.arange(len(pairs)))
        np.minimum.at(lowest, right, np.arange(len(pairs)))
        self.alone = lowest[made] < np.arange(len(pairs))

    def _pretokens(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """Byte-level pre-tokens of ``words`` and the index of each one's word."""
        normal = self.tokenizer.normalizer.normalize_str
        joined = normal(" ".join(words))
        parts = joined.split(" ")
        if len(parts) != len(words):  # a word holds white space beyond ASCII
            parts = [normal(w) for w in words]
            joined = " ".join(parts)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(joined)
        starts = np.fromiter((span[0] for _, span in found), np.int64, len(found))
        return [text for text, _ in found], np.searchsorted(ends, starts, "right")

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word (a word holds no ASCII white space)."""
        total = np.zeros(len(words), np.int64)
        plain, owner = [], []
        for i, word in enumerate(words):
            if self.specials and "<" in word and self.specials.search(word):
                parts = self.specials.split(word)
                total[i] += len(parts) // 2
                plain += parts[::2]
                owner += [i] * len(parts[::2])
            else:
                plain.append(word)
                owner.append(i)
        if not plain:
            return total
        pretokens, of = self._pretokens(plain)
        if pretokens:
            np.add.at(total, np.array(owner)[of], self._merge(pretokens))
        return total

    def _merge(self, pretokens: list[str]) -> np.ndarray:
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        codes = np.frombuffer("".join(pretokens).encode("utf-32-le"), np.uint32)
        row = np.repeat(np.arange(len(lengths)), lengths)
        symbols = self.inner[codes]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[codes[ends]]
        counts = np.zeros(len(lengths), np.int64)
        none = len(self.made)
        while len(symbols):
            # Rank of the pair that starts at each symbol; `none` where there is no such merge.
            rank = np.full(len(symbols), none, np.int64)
            same = np.flatnonzero(row[1:] == row[:-1])
            keys = symbols[same] * self.size + symbols[same + 1]
            at = np.minimum(np.searchsorted(self.keys, keys), none - 1)
            rank[same] = np.where(self.keys[at] == keys, self.rank[at], none)
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            sizes = np.diff(np.r_[starts, len(row)])
            best = np.minimum.reduceat(rank, starts)
            done = best == none
            counts[row[starts[done]]] = sizes[done]
            best = np.repeat(best, sizes)
            hit = np.flatnonzero((rank == best) & (best < none))
            if not len(hit):
                break
            # In a run of overlapping pairs (a a a a) every second one merges.
            first = np.r_[True, (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])]
            run = np.maximum.accumulate(np.where(first, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            leftmost = np.r_[True, row[hit[1:]] != row[hit[:-1]]]
            hit = hit[leftmost | ~self.alone[rank[hit]]]
            symbols[hit] = self.made[rank[hit]]
            keep = best < none
            keep[hit + 1] = False
            symbols, row = symbols[keep], row[keep]
        return counts


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens of a text given as UTF-8 bytes."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merger, known = RankMerger(vocabulary), {}
        for texts in batches:
            counts = []
            for start in range(0, len(texts), 256):
                split = [t.split() for t in texts.iloc[start:start + 256]]
                new = list(set().union(*split).difference(known))
                for i in range(0, len(new), 20_000):
                    part = new[i:i + 20_000]
                    known.update(zip(part, merger.count([w.decode("utf-8", "replace") for w in part]).tolist()))
                counts += [sum(map(known.__getitem__, words)) for words in split]
                if len(known) > CACHED_WORDS:
                    known.clear()
            yield pd.Series(counts, dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """One row per row of ``docs``: its size in bytes and tokens, and whether it exceeds ``limit`` tokens.

    Whole texts are counted, without begin or end tokens.  A null text counts as empty
    (0 bytes, 0 tokens); null and repeated ids are kept as they are; columns other than
    ``doc_id`` and ``text`` are not read.
    """
    sized = docs.select("doc_id", utf8().alias("bytes"))
    counted = sized.select("doc_id", F.length("bytes").cast("long").alias("n_bytes"),
                           token_count(F.col("bytes"), vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table for the vocabulary in ``$TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return count_tokens(table(spark, data_dir, "documents"), vocabulary)
