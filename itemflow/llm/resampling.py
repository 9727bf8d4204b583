"""Draw documents so that their words resemble those of a target collection.

Single words and pairs of neighbouring words are hashed into buckets.  A bucket that the target fills more
than the documents do has a positive gain.  A document's weight is the mean gain of its words and pairs, and
the highest weights, each with random noise, are drawn: importance resampling without replacement.

Most words repeat, so each block of text keeps its distinct words and pairs in an open-addressed table.  The
table holds the bucket and count of each, and every occurrence knows its slot.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.llm.common import running_total, save

BUCKETS = 10_000
#: Documents with fewer words are never drawn; of the others this many in a hundred are.
LEAST_WORDS, PERCENT = 20, 25
SEED = 7
#: Bytes of text that share one table.
BLOCK = 1 << 18
#: Each byte of a text: A to Z as a to z, digits, small letters and all beyond ASCII as they are, others as a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def intern(keys: np.ndarray, equal: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Number equal occurrences alike: the number of each one, and the first occurrence behind each number.

    An open-addressed table, filled by all occurrences at once.  ``keys`` give the places where they look first, and
    ``equal`` tells, pair by pair, whether two occurrences are the same.
    """
    size = 1 << max(4, (2 * len(keys)).bit_length())
    slot = (keys & np.uint64(size - 1)).astype(np.int32)
    owner = np.full(size, -1, np.int32)
    left = np.arange(len(keys), dtype=np.int32)
    while len(left):
        at = slot[left]
        free = np.flatnonzero(owner[at] < 0)[::-1]
        owner[at[free]] = left[free]  # the first of several that want a slot is written last
        left = left[~equal(left, owner[at])]
        slot[left] = (slot[left] + 1) & (size - 1)
    used = np.flatnonzero(owner >= 0)
    number = np.empty(size, np.int32)
    number[used] = np.arange(len(used))
    return number[slot], owner[used]


@lru_cache(maxsize=4096)
def _zeros_after(n: int) -> np.ndarray:
    """What ``n`` zero bytes make of a checksum, for each value of each of its four bytes; the parts are XORed."""
    bits = [zlib.crc32(bytes(n), 1 << k ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for k in range(32)]
    made = np.zeros((4, 256), np.uint32)
    for k, changed in enumerate(bits):
        made[k // 8, np.arange(256) >> k % 8 & 1 == 1] ^= np.uint32(changed)
    return made


class SlotTable:
    """The distinct words of a block and its distinct pairs of neighbours, each with a ``bucket`` and a ``count``.

    ``slot`` has the place of each occurrence: first those of the words ``single``, then those of the pairs that begin
    with the words ``pair``.  Word ``k`` is ``data[starts[k]:ends[k]]``.  Words share a place only if all their bytes agree,
    not just their 64-bit keys, and pairs only if both their words do.
    """

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray, single: np.ndarray, pair: np.ndarray):
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        self._bytes, self._starts, self._lengths = np.frombuffer(data, np.uint8), starts, ends - starts
        self._keys = np.fromiter((xxhash.xxh64_intdigest(data[a:b]) for a, b in spans), np.uint64, len(starts))
        word, known = intern(self._keys, self._equal)
        texts = [data[a:b] for a, b in zip(starts[known].tolist(), ends[known].tolist(), strict=True)]
        own = np.array([zlib.crc32(t) for t in texts], np.uint32)
        spaced = np.array([zlib.crc32(t + b" ") for t in texts], np.uint32)

        both = word[pair].astype(np.uint64) << np.uint64(32) | word[pair + 1].astype(np.uint64)
        mixed = both * np.uint64(0x9E3779B97F4A7C15)
        couple, seen = intern(mixed >> np.uint64(24), lambda a, b: both[a] == both[b])
        before, after = word[pair[seen]], word[pair[seen] + 1]
        lengths, kind = np.unique(self._lengths[known][after], return_inverse=True)
        shifted = np.stack([_zeros_after(n) for n in lengths.tolist()]) if len(lengths) else np.zeros((0, 4, 256), np.uint32)
        joined = own[after]  # the checksum of a text and another after it follows from both of theirs
        for k in range(4):
            joined ^= shifted[kind, k, spaced[before] >> np.uint32(8 * k) & np.uint32(255)]

        self.slot = np.r_[word[single], couple + len(known)]
        self.bucket = np.r_[own, joined].astype(np.int64) % BUCKETS
        self.count = np.bincount(self.slot, minlength=len(self.bucket))

    def _equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b`` hold the same bytes, pair by pair."""
        same = (self._keys[a] == self._keys[b]) & (self._lengths[a] == self._lengths[b])
        check = np.flatnonzero(same & (a != b))
        if len(check):
            length = self._lengths[a[check]]
            first = np.cumsum(length) - length
            within = np.arange(length.sum()) - np.repeat(first, length)
            differs = (self._bytes[np.repeat(self._starts[a[check]], length) + within]
                       != self._bytes[np.repeat(self._starts[b[check]], length) + within])
            if differs.any():
                same[check] = ~np.logical_or.reduceat(differs, first)
        return same


def _cut(text: bytes, size: int) -> Iterator[tuple[bytes, bool]]:
    """Pieces of a folded text, cut at spaces, and between them (marked true) the two words at each cut."""
    at, last = 0, b""
    while at < len(text):
        stop = text.find(b" ", at + size)
        piece = text[at:stop if stop >= 0 else len(text)]
        at += len(piece) + 1
        if piece := piece.strip():
            if last:
                yield last + b" " + piece.split(None, 1)[0], True
            yield piece, False
            last = piece.rsplit(None, 1)[-1]


def read_blocks(texts: Iterable[str], size: int = BLOCK) -> Iterator[tuple[SlotTable, np.ndarray, int]]:
    """Tables of the words and pairs of ``texts``, with the text number of each occurrence.

    The third value is how many of the occurrences are single words; they come first.
    """
    held: list[tuple[int, bytes, bool]] = []
    room = size
    for number, text in enumerate(texts):
        for piece, joint in _cut(text.encode().translate(_FOLD), size):
            held.append((number, piece, joint))
            room -= len(piece)
            if room <= 0:
                yield _read(held)
                held, room = [], size
    if held:
        yield _read(held)


def _read(held: list[tuple[int, bytes, bool]]) -> tuple[SlotTable, np.ndarray, int]:
    raw = np.frombuffer(b"".join(piece + b" " for _, piece, _ in held), np.uint8)
    letter = raw != 32
    after_letter = np.r_[False, letter[:-1]]
    piece_ends = np.cumsum([len(piece) + 1 for _, piece, _ in held])
    piece_of = np.searchsorted(piece_ends, np.flatnonzero(letter & ~after_letter), side="right")
    data = raw[letter | after_letter]  # one space after each word
    ends = np.flatnonzero(data == 32)
    starts = np.r_[0, ends[:-1] + 1]
    pair = np.flatnonzero(piece_of[1:] == piece_of[:-1])
    single = np.flatnonzero(~np.array([joint for _, _, joint in held])[piece_of])
    table = SlotTable(data.tobytes(), starts, ends, single, pair)
    number = np.array([number for number, _, _ in held])
    return table, number[piece_of[np.r_[single, pair]]], len(single)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often the words and pairs of all texts fall into each bucket.  The driver gets one sum for each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for table, _, _ in read_blocks(batch["text"]):
                total += np.bincount(table.bucket, table.count, BUCKETS).astype(np.int64)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    sums = (docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, "bucket int, n long")
            .where("n > 0").groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS, np.int64)
    for r in sums:
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket's smoothed shares in target and source, rounded down."""
    s_all, t_all = int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def text_weight(text: Column, gains: np.ndarray) -> Column:
    """``n_features``, ``n_words`` and ``weight`` of a text; all 0 for one without words, or a null text."""
    @F.pandas_udf("n_features long, n_words long, weight long")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            features, words, gained = np.zeros((3, len(batch)), np.int64)
            for table, number, n_single in read_blocks(t or "" for t in batch):
                features += np.bincount(number, minlength=len(batch))
                words += np.bincount(number[:n_single], minlength=len(batch))
                gained += np.bincount(number, gains[table.bucket][table.slot], len(batch)).astype(np.int64)
            yield pd.DataFrame({"n_features": features, "n_words": words, "weight": gained // np.maximum(features, 1)})

    return weigh(text)


def noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel variate that depends only on the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def rank_highest(rows: DataFrame, quota: int) -> DataFrame:
    """Add ``rank`` (1, 2, ...) to the ``quota`` rows with the highest ``score``, ties to the smaller ``doc_id``.

    Rows whose ``may_rank`` is false get none.  Scores are whole numbers within some tens of thousands, so their
    counts are few; inside one score, rows are counted by stretches of ids.
    """
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = (rows.where("may_rank").groupBy("score").agg(F.count("*").alias("n"))
              .withColumn("above", F.coalesce(F.sum("n").over(higher), F.lit(0))).where(F.col("above") < quota).select("score", "above"))
    lowest = scores.agg(F.min("score")).first()[0]
    in_reach = F.col("may_rank") & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    stretch = F.coalesce(F.shiftright("doc_id", 20), F.lit(2**62))
    tied = running_total(rows.where(in_reach).withColumns({"stretch": stretch, "one": F.lit(1)}), "score", "stretch",
                         [F.col("doc_id").asc_nulls_last()], "one", "before").join(scores, "score")
    rank = F.col("above") + F.col("before") + 1
    ranked = tied.withColumn("rank", F.when(rank <= quota, rank)).select(*rows.columns, "rank")
    return ranked.union(rows.where(~in_reach).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Return ``doc_id, n_features, weight, score, rank`` for each row of ``docs(doc_id, text)``.

    ``rank`` tells the drawn documents, best first; the others have none.  ``target(text)`` is the collection to
    resemble.  A null text counts as empty, and an empty target leaves weights that favour rare words.  Rows
    that repeat an id are drawn one by one.  The same rows and seed give the same result.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = save(docs.select("doc_id", text_weight(F.col("text"), gains).alias("w")).select("doc_id", "w.*"), "weights")
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score"),
                            (F.col("n_words") >= LEAST_WORDS).alias("may_rank"))
    return rank_highest(scored, percent * scored.where("may_rank").count() // 100).drop("may_rank")


def document_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, by likeness to the ``benchmark`` texts."""
    docs, target = (spark.read.parquet(f"{tables_dir.rstrip('/')}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(docs, target)
