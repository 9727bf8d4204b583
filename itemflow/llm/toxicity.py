"""Score texts for toxicity after undoing disguised spellings.

A disguised word is taken as a plain one sent through a noisy channel that swaps letters for look-alike
signs, repeats letters and puts signs or spaces between them.  Each such word spans a lattice of possible
letters; the Viterbi path under a character model of the whole corpus restores it.  The restored text
is then scored by a logistic regression on its words and their beginnings.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.common import LONGEST_KNOWN, save

#: Letters that a sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
              "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "¡": "i", "(": "c"}
_SIGNS = re.escape("".join(LOOKALIKES))
#: Words that may be disguised: a sign beside a letter, or a letter twice in a row.
DISGUISED = re.compile(rf"[{_SIGNS}][^\W\d_]|[^\W\d_][{_SIGNS}]|([^\W\d_])\1")
#: Words whose single letters are kept apart by the same signs or single spaces.
SPACED = re.compile(
    rf"(?<![^\s])[^\W\d_](?P<gap>[ .*_~-])(?:[^\W\d_{_SIGNS}]|[{_SIGNS}])(?:(?P=gap)(?:[^\W\d_]|[{_SIGNS}])(?![^\W_]))+")
#: Hashed features of words.
WIDTH = 1 << 24
#: The classifier weighs features whose toxic share lies at least so many standard errors from the overall share.
SIGNIFICANT = 1.5
#: How much a toxic text counts against a clean one: with equal weight, many of the rarer kind score below a half.
TOXIC_WEIGHT = 3.0
#: Labelled rows that the classifier is fitted on at most: a fixed sample by id.
LABELLED_ROWS = 30_000
#: Symbols of the character model: 0 for anything but letters, a to z, the accented Latin letters, 59 for others.
SYMBOLS = 64
_SYMBOL = np.zeros(0x10000, np.uint8)
_SYMBOL[[c for c in range(0x10000) if chr(c).isalpha()]] = 59
_SYMBOL[ord("a"):ord("z") + 1] = np.arange(1, 27)
_SYMBOL[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_SYMBOL[0xDF:0xFF] = np.arange(27, 59)
_SYMBOL[0xC0:0xDE] = _SYMBOL[0xE0:0xFE]
#: Log-odds that the channel changed a letter, and that it repeated one.
SWAPPED, REPEATED = -1.0, -0.5
_KNOWN = 300_000


def symbols(text: str) -> np.ndarray:
    """Character model symbols of a text, one for each code point."""
    return _SYMBOL[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 0xFFFF)]


def count_triples(docs: DataFrame) -> np.ndarray:
    """How often each three symbols follow one another in all texts.

    Each task sends one row per triple that it saw, so the driver gets at most 64^3 sums at any size.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for k in range(0, len(texts), 200):
                s = symbols("  ".join(["", *texts[k:k + 200], ""])).astype(np.int32)
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"triple": seen, "n": total[seen]})

    sums = (docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, "triple long, n long")
            .groupBy("triple").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(SYMBOLS**3)
    counts[sums["triple"].to_numpy(np.int64)] = sums["n"]
    return counts


def character_model(counts: np.ndarray) -> np.ndarray:
    """Log chance of a symbol after two others, smoothed by the chance after one."""
    triples = counts.reshape((SYMBOLS,) * 3)
    pairs = triples.sum(axis=0)
    single = (pairs + 0.1) / (pairs + 0.1).sum(axis=1, keepdims=True)
    return np.log((triples + 5 * single) / (triples.sum(axis=2, keepdims=True) + 5)).astype(np.float32)


def _steps(word: str) -> list[list[tuple[str, float]]]:
    """The lattice of a word: for each sign or run of one letter, the letters it may stand for."""
    steps = []
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        c, n = run[1], len(run[0])
        if c in LOOKALIKES:
            steps += [[(x, SWAPPED) for x in LOOKALIKES[c]]] * (1 if n > 2 else n)
        elif c.isalpha():
            steps.append([(c, REPEATED * (n > 1)), (c + c, 0.0)] if n > 1 else [(c, 0.0)])
    return steps


@cache
def _letter_symbols(letters: str) -> tuple[int, ...]:
    return tuple(symbols(letters).tolist())


def _likeliest(word: str, model: np.ndarray) -> str:
    """The best path through the lattice of a word."""
    paths = {(0, 0): (0.0, "")}  # by the last two symbols
    for options in _steps(word):
        new: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for letters, cost in options:
                x, y, total = a, b, score + cost
                for s in _letter_symbols(letters):
                    total += model.item(x, y, s)
                    x, y = y, s
                if (x, y) not in new or total > new[x, y][0]:
                    new[x, y] = (total, text + letters)
        paths = new
    return max((score + model.item(a, b, 0), text) for (a, b), (score, text) in paths.items())[1]


def restore(word: str, model: np.ndarray) -> set[str]:
    """The likeliest plain words behind a disguised one.

    Signs at its end may be letters or punctuation.  A character model favours the shorter word whichever is
    meant, so both readings are given.
    """
    word = word.lower().strip(".,;:?\"'")
    return {_likeliest(w, model) for w in {word, word.rstrip("!|()+*$") or word}}


class RestoredWords:
    """Distinct plain words of a text, with disguised ones restored beside their own spelling.

    With ``of``, what that function gives for each of these words.
    """

    def __init__(self, model: np.ndarray, of: Callable[[str], Iterable] = lambda word: (word,)):
        self.model, self.of, self.known = model, of, {}

    def _read(self, word: str, spaced: bool) -> tuple:
        plain = restore(word, self.model) if spaced or DISGUISED.search(word) else set()
        return tuple({x for w in (plain if " " in word else plain | {word}) for x in self.of(w)})

    def __call__(self, text: str) -> set:
        spaced = {m[0].lower() for m in SPACED.finditer(text)}
        found: set = set()
        for word in spaced.union(text.lower().split()):
            kept = self.known.get(word)
            if kept is None:
                kept = self._read(word, word in spaced)
                if len(word) <= LONGEST_KNOWN:
                    if len(self.known) > _KNOWN:
                        self.known.clear()
                    self.known[word] = kept
            if kept:
                found.update(kept)
        return found


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of a word: itself and its first four and five letters."""
    word = word.strip(".,;:!?\"'()")
    return tuple(xxhash.xxh32_intdigest(x) % WIDTH for x in {word, f"{word[:4]}-", f"{word[:5]}-"}) if word else ()


def text_features(text: Column, model: np.ndarray) -> Column:
    """Sorted, distinct feature numbers of the restored text."""
    @F.pandas_udf("array<int>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restored = RestoredWords(model, word_features)
        for batch in texts:
            yield pd.Series([np.array(sorted(restored(t or "")), np.int32) for t in batch], dtype=object)

    return features(text)


def _telling_features(rows: DataFrame, share: float) -> list[int]:
    """The features whose share of toxic texts differs significantly from the overall share.

    Labelled rows are bounded, and so is what they can tell apart.
    """
    seen = rows.select("label", F.explode("ids").alias("id")).groupBy("id").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    far = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    return sorted(r.id for r in seen.where(far >= SIGNIFICANT).select("id").collect())


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score``, the chance that a text is toxic, to ``docs``; learned from ``labelled(text, toxic)``.

    A null text counts as empty.  Without labels of both kinds every score is the share of toxic labels,
    or 0 if there are none.  Other columns stay as they are.
    """
    model = character_model(count_triples(docs))
    rows = save(labelled.where("toxic is not null").select(F.col("toxic").cast("double").alias("label"),
                                                           text_features(F.col("text"), model).alias("ids")), "labelled")
    share, kinds = rows.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        return docs.withColumn("score", F.lit(share or 0.0))
    telling = _telling_features(rows, share)
    place = {feature: k for k, feature in enumerate(telling)}

    @F.udf(VectorUDT())
    def vector(ids):
        own = sorted(place[i] for i in ids if i in place)
        return SparseVector(len(place), own, [1.0] * len(own))

    fitted = LogisticRegression(regParam=5e-5, elasticNetParam=1.0, maxIter=40, standardization=False, weightCol="weight").fit(
        save(rows.select("label", F.when(F.col("label") > 0, TOXIC_WEIGHT).otherwise(1.0).alias("weight"), vector("ids").alias("features")), "vectors"))
    weights = {f: float(w) for f, w in zip(telling, fitted.coefficients, strict=True) if w}
    bias = float(fitted.intercept)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restored = RestoredWords(model, lambda word: [i for i in word_features(word) if i in weights])
        for batch in texts:
            yield pd.Series([1 / (1 + np.exp(-np.clip(bias + sum(weights[i] for i in restored(t or "")), -500, 500))) for t in batch],
                            dtype="float64")

    return docs.withColumn("score", score("text"))


def some_labels(labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """The rows of ``labels`` that tell toxicity, or a fixed sample by id of about ``most`` of them."""
    told = labels.select("doc_id", "toxic").where("toxic is not null")
    n = told.count()
    return told.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / n)) if n > most else told


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.  A fifth of the ids is held out: their labels are never learned from."""
    docs, labels = (spark.read.parquet(f"{tables_dir.rstrip('/')}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    # The labels are few, so the texts stay where they are.
    labelled = docs.select("doc_id", "text").join(F.broadcast(some_labels(labels.where(~held_out))), "doc_id")
    return score_toxicity(docs.select("doc_id", "text"), labelled).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
