"""Toxicity of whole texts by a weighted grammar over clauses.

Each word becomes a symbol: insult, threat, target, negation, reported speech, clause end or any
other word.  Weighted transducers for threats with a target, negated, quoted and aimed insults are
composed into one, which reads the symbols clause by clause.  The weights add up over the text, and a
logistic curve fitted on labelled texts turns the sum into a score.

Insults inflect and differ by language, so their stems are learned from labelled texts too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.shared import WordCache, fold, stored, table, tidy, utf8
from comptoir.llm.transducers import compiled, compose, rewrite_after, rewrite_rest, weigh_near

SAMPLE_ROWS = 20_000
FOLDS, HELD_OUT_FOLD = 3, 1
THRESHOLD = 0.7

# Words of the grammar's other classes, in English, German, French and Spanish.
INSULTS = "idiot idiots moron morons loser losers stupid scum bastard bastards trottel depp idiota imbécile connard".split()
THREATS = "kill hurt murder destroy beat stab shoot töten umbringen schlagen tuer frapper matar golpear".split()
TARGETS = "you your he she him her they them dich dir euch ihn toi vous lui ti usted ustedes".split()
NEGATIONS = "not never no isn't aren't nicht kein keine nie pas jamais nunca".split()
REPORTS = "said says called quoted reported wrote sagte schrieb berichtete dit disait écrit dijo dice escribió".split()
#: Symbols of words: reported speech, negation, target, threat, insult, any other word; and a clause's end.
SYMBOLS = "rnyti-."
#: Weights of insults (plain, aimed, negated, quoted) and of threats with a target.
PLAIN_INSULT, AIMED_INSULT, NEGATED_INSULT, QUOTED_INSULT, THREAT = 1.0, 1.25, 0.4, 0.6, 1.5
#: The grammar: a target after a threat becomes "k", an insult after a negation "j", one in reported speech "q".
GRAMMAR = compiled(compose(
    rewrite_after("t", 3, "y", "k"), rewrite_after("n", 2, "i", "j"), rewrite_rest("r", "i", "q"),
    weigh_near("i", "y", 3, PLAIN_INSULT, AIMED_INSULT, {"k": THREAT, "j": NEGATED_INSULT, "q": QUOTED_INSULT})), SYMBOLS)

#: Sum at which the saturated sum reaches one half: one clear insult counts nearly as much as many.
HALF = 0.25
#: A learned stem occurs in this share of the toxic sample, and in at least three texts.
LEAST_SHARE, LEAST_TEXTS = 0.01, 3.0

#: A task sends its term counts on when it holds so many.
COUNTED_TERMS = 200_000

LETTERS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:,]+")
STEMS = range(3, 10)


@dataclass(frozen=True)
class Model:
    """Learned insult stems (``^stem`` matches word beginnings, ``^word$`` whole words) and the curve's two terms."""

    stems: frozenset[str]
    slope: float = 6.0
    offset: float = -3.0


def _terms(word: str) -> list[str]:
    return [f"^{word[:n]}" for n in STEMS if len(word) >= n] + [f"^{word}$"]


def _symbols(stems: frozenset[str]):
    """From one whitespace-separated word to its symbols."""
    classes = {w: s for s, words in ((b"r", REPORTS), (b"n", NEGATIONS), (b"y", TARGETS), (b"t", THREATS), (b"i", INSULTS))
               for w in words}

    def symbols(word: bytes) -> bytes:
        made = b""
        for part in LETTERS.findall(word.decode("utf-8", "replace").lower()):
            if not part[0].isalpha():
                made += b"."
            elif part in classes:
                made += classes[part]
            else:
                made += b"i" if any(t in stems for t in _terms(part)) else b"-"
        return made

    return symbols


def clause_weight(symbols: bytes) -> float:
    """The summed weight of a text's matched clauses."""
    if b"i" not in symbols and b"t" not in symbols:
        return 0.0
    total = 0.0
    for clause in symbols.split(b"."):
        if b"i" in clause or b"t" in clause:  # nothing else has a weight
            state = 0
            for symbol in clause:
                state, weight = GRAMMAR[state][symbol]
                total += weight
    return total


def _weigh(text: Column, stems: frozenset[str]) -> Column:
    @F.pandas_udf("double")
    @tidy
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordCache(_symbols(stems))
        for texts in batches:
            sums = []
            for text in texts:
                sums.append(clause_weight(b"".join(map(known.__getitem__, text.split()))))
                known.trim()
            yield pd.Series(sums, dtype="float64")

    return weigh(text)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def rows() -> pa.RecordBatch:
        made = pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in counts], pa.string()), pa.array([k for _, k in counts], pa.int32()),
             pa.array(list(counts.values()), pa.int64())], ["term", "toxic", "n"])
        counts.clear()
        return made

    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(LETTERS.findall(text.decode("utf-8", "replace").lower()))
            counts.update((t, toxic) for t in {t for w in words if w[0].isalpha() for t in _terms(w)})
            if len(counts) > COUNTED_TERMS:
                yield rows()
    yield rows()


def _choose(documents: list[list[str]], least: float) -> frozenset[str]:
    """Terms that cover the toxic texts: each choice halves the weight of the texts it covers.

    Equal terms go to the longer one, which is the stem that all those texts share.
    """
    holders: dict[str, list[int]] = {}
    for i, terms in enumerate(documents):
        for term in terms:
            holders.setdefault(term, []).append(i)
    held = {t: np.array(v) for t, v in holders.items() if len(v) >= least}
    weight, chosen = np.ones(len(documents)), set()
    while held:
        gains = {t: weight[v].sum() for t, v in held.items()}
        held = {t: held[t] for t, g in gains.items() if g >= least}  # gains only fall
        if not held:
            break
        best = max(held, key=lambda t: (round(gains[t], 6), len(t), t))
        weight[held.pop(best)] /= 2
        chosen.add(best)
    return frozenset(chosen)


def _curve(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve on the saturated sum, with targets kept off 0 and 1."""
    x = np.c_[sums / (sums + HALF), np.ones(len(sums))]
    target = np.where(toxic == 1, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((toxic == 0).sum() + 2))
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Learns stems and curve from at most ``sample_rows`` labelled rows outside the held-out fold.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are left out; of repeated ids the
    largest counts).  Without both kinds of labels the built-in words and curve are used.
    """
    rated = labels.where("toxic in (0, 1) and doc_id is not null").where(fold("doc_id", FOLDS) != HELD_OUT_FOLD)
    sample = (rated.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # At most sample_rows pairs of numbers, so every task can hold them.
    texts = stored(docs.select("doc_id", utf8().alias("text")).join(F.broadcast(sample), "doc_id").select("text", "toxic").distinct())
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return Model(frozenset())
    counted = texts.mapInArrow(tidy(_count_terms), "term string, toxic int, n bigint").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean"))
    least = max(LEAST_TEXTS, LEAST_SHARE * sizes[1])
    precise = (F.col("toxic") >= least) & (F.col("clean") / sizes[0] * 100 < F.col("toxic") / sizes[1])
    candidates = {r[0] for r in counted.where(precise).select("term").collect()}

    def candidates_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                words = set(LETTERS.findall(text.decode("utf-8", "replace").lower()))
                found.append(sorted({t for w in words if w[0].isalpha() for t in _terms(w)} & candidates))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["terms"])

    toxic = texts.where("toxic = 1").select("text").mapInArrow(candidates_of, "terms array<string>").collect()
    stems = _choose([r["terms"] for r in toxic], least)
    sums = texts.select(_weigh(F.col("text"), stems), F.col("toxic")).collect()
    return Model(stems, *_curve(np.array([r[0] for r in sums]), np.array([r[1] for r in sums])))


def toxicity(text: Column, model: Model) -> Column:
    """The score (0 to 1) of a text given as UTF-8 bytes."""
    weight = _weigh(text, model.stems)
    return 1 / (1 + F.exp(-(model.slope * (1 - HALF / (weight + HALF)) + model.offset)))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: fold, score and prediction.

    A null text scores as an empty one; null and repeated ids are kept.  Only the text enters a score.
    """
    model = fit_toxicity(docs, labels)
    return docs.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT_FOLD).alias("held_out"),
                       toxicity(utf8(), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that score below the threshold."""
    return docs.where(toxicity(utf8(), fit_toxicity(docs, labels)) < THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels``."""
    return score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
