"""Grade texts by an ordinal regression on graded ratings.

One set of weights over hashed text features gives every text a single value; ordered thresholds cut the
values into grades.  The chance of a grade of at least g is the logistic function of the value less the
g-th threshold, which gives an expected grade and the tail chance used for selection.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.common import LONGEST_KNOWN

#: Hashed features.
WIDTH = 1 << 14
#: Rated rows that the model is fitted on at most: a fixed sample, so that the driver holds a bounded table.
RATED_ROWS = 12_000
_KNOWN = 300_000


def _shape(word: str) -> str:
    """The word's kinds of characters, each run once: 'Word,' gives 'Aa,'."""
    out = ""
    for c in word:
        kind = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        if not out.endswith(kind):
            out += kind
    return out


class TextFeatures:
    """Sparse features of a text: hashed words, their shapes, and how often a word follows itself."""

    def __init__(self) -> None:
        self.known: dict[str, tuple[int, int]] = {}

    def _ids(self, word: str) -> tuple[int, int]:
        ids = self.known.get(word)
        if ids is None:
            ids = tuple(xxhash.xxh32_intdigest(x) % (WIDTH - 2) + 2 for x in (f"w {word.lower().strip('.,;:!?')}", f"s {_shape(word)}"))
            if len(word) <= LONGEST_KNOWN:
                if len(self.known) > _KNOWN:
                    self.known.clear()
                self.known[word] = ids
        return ids

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers and values: roots of the features' shares of all words."""
        words = text.split()
        if not words:
            return np.array([0]), np.array([1.0])
        counts: Counter[int] = Counter()
        for word, n in Counter(words).items():
            a, b = self._ids(word)
            counts[a] += n
            counts[b] += n
        counts[1] = sum(a == b for a, b in pairwise(words))
        ids = np.fromiter(counts, np.int64, len(counts))
        return ids, np.sqrt(np.fromiter(counts.values(), np.float64, len(counts)) / len(words))


@dataclass
class GradeModel:
    """Weights shared by all grades, and rising thresholds between them."""
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, values: np.ndarray) -> np.ndarray:
        """The chance of at least grade 1, 2, ... for each value."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - values[:, None], -500, 500)))


def fit_grades(features: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, ridge: float = 3e-4,
               steps: int = 200) -> GradeModel:
    """Fit by gradient steps with momentum; grades are 0, 1, ..., and every grade should occur."""
    top = max(1, int(grades.max(initial=0)))
    rows = np.repeat(np.arange(len(features)), [len(f[0]) for f in features])
    ids, values = (np.concatenate([f[k] for f in features]) for k in (0, 1))
    share = np.array([(grades >= g).mean() for g in range(1, top + 1)]).clip(0.01, 0.99)
    first, gaps = -np.log(share[0] / (1 - share[0])), np.log(np.maximum(np.diff(-np.log(share / (1 - share))), 0.1))
    theta = np.concatenate([np.zeros(WIDTH), [first], gaps])  # gaps as logarithms keep the thresholds in order
    moved, squares = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        thresholds = theta[WIDTH] + np.r_[0.0, np.cumsum(np.exp(theta[WIDTH + 1:]))]
        model = GradeModel(theta[:WIDTH], thresholds)
        tail = np.c_[np.ones(len(grades)), model.tails(np.bincount(rows, values * theta[ids], len(grades))), np.zeros(len(grades))]
        # with tails s, the chance of grade g is s[g] - s[g+1]; each tail's slope is s (1 - s)
        at = np.arange(len(grades))
        chance = np.maximum(tail[at, grades] - tail[at, grades + 1], 1e-12)
        slope = tail * (1 - tail)
        by_threshold = np.zeros_like(tail)
        by_threshold[at, grades] -= slope[at, grades] / chance
        by_threshold[at, grades + 1] += slope[at, grades + 1] / chance
        pull = by_threshold[:, 1:-1] / len(grades)  # of the log-likelihood, for each threshold
        grad = np.zeros_like(theta)
        grad[:WIDTH] = np.bincount(ids, values * pull.sum(axis=1)[rows], WIDTH) + ridge * theta[:WIDTH]
        up = -pull.sum(axis=0)
        grad[WIDTH] = up.sum()
        grad[WIDTH + 1:] = np.exp(theta[WIDTH + 1:]) * np.cumsum(up[::-1])[::-1][1:]
        moved, squares = 0.9 * moved + 0.1 * grad, 0.99 * squares + 0.01 * grad**2
        theta -= 0.1 * (moved / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.99**step)) + 1e-8)
    return GradeModel(theta[:WIDTH], theta[WIDTH] + np.r_[0.0, np.cumsum(np.exp(theta[WIDTH + 1:]))])


def train_grades(rated: DataFrame, most: int = RATED_ROWS) -> GradeModel | None:
    """Fit a model to ``rated(doc_id, text, grade)``; None if no row has a grade.

    Of more than ``most`` rated rows a fixed sample by id is used.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        make = TextFeatures()
        for batch in batches:
            made = [make(t) for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "ids": [i.astype(np.int32).tobytes() for i, _ in made],
                                "parts": [v.astype(np.float32).tobytes() for _, v in made]})

    rows = (rated.where("grade is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("grade").cast("int")))
    n = rows.count()
    if n > most:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / n))
    got = rows.select("text", "grade").mapInPandas(features, "grade int, ids binary, parts binary").collect()
    if not got:
        return None
    return fit_grades([(np.frombuffer(r.ids, np.int32), np.frombuffer(r.parts, np.float32)) for r in got], np.array([r.grade for r in got]))


def grade_tails(text: Column, model: GradeModel) -> Column:
    """The chances of at least grade 1, 2, ... of a text column; a null text counts as empty."""
    @F.pandas_udf("array<double>")
    def tails(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        make = TextFeatures()
        for batch in texts:
            made = [make(t or "") for t in batch]
            yield pd.Series(list(model.tails(np.array([model.weights[i] @ v for i, v in made]))), dtype=object)

    return tails(text)


def grade_documents(docs: DataFrame, rated: DataFrame, accept_from: int = 1, least: float = 0.5) -> DataFrame:
    """Add ``expected_grade``, ``tail`` (chance of at least grade ``accept_from``) and ``accepted`` to ``docs``.

    ``rated(doc_id, grade)`` rates some of the documents; each id should occur once there.  Without any
    rating, every document is accepted with null figures.  Other columns stay as they are.
    """
    rated = rated.select("doc_id", "grade").dropDuplicates(["doc_id"])
    model = train_grades(docs.select("doc_id", "text").join(rated, "doc_id"))
    if model is None:
        return docs.withColumns({"expected_grade": F.lit(None).cast("double"), "tail": F.lit(None).cast("double"), "accepted": F.lit(True)})
    tails = docs.withColumn("_tails", grade_tails(F.col("text"), model))
    return (tails.withColumn("expected_grade", F.aggregate("_tails", F.lit(0.0), lambda a, b: a + b))
            .withColumn("tail", F.coalesce(F.get("_tails", F.lit(accept_from - 1)), F.lit(0.0))).drop("_tails")
            .withColumn("accepted", F.col("tail") >= least))


def label_grades(labels: DataFrame) -> DataFrame:
    """Grades from the ``labels`` table: 0 poor, 1 sound but toxic, 2 sound and clean."""
    return labels.where("quality is not null").select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2).alias("grade"))


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade and verdict of every document."""
    docs, labels = (spark.read.parquet(f"{tables_dir.rstrip('/')}/{t}.parquet") for t in ("documents", "labels"))
    return grade_documents(docs.select("doc_id", "text"), label_grades(labels)).drop("text")
