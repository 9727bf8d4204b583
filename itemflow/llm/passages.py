"""Remove passages that repeat across documents: byte strings that an earlier document also holds.

Any string of ``length`` bytes has an anchor: its 16 bytes with the smallest hash, leftmost of equals.
Equal strings have equal anchors, so only stretches of text around an anchor that several documents
share can repeat.  Such stretches, from all shards of the corpus, are laid out aligned at their anchors and
put in order like the rows of a positional Burrows-Wheeler transform: one byte more at a time, to the left
and to the right, each step refining the order of the step before.  The rows that still stand together
after ``length`` bytes are the repeated intervals.  No suffix is ever sorted from scratch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.common import discard, save

#: Bytes of an anchor.
ANCHOR = 16
#: Two hashes that together name a stretch: 64 bits are too few for those of a very large corpus.
STRETCH_ID = ["id_a", "id_b"]
#: Stretches that one task puts in order; an anchor with more of them is resolved string by string.
ROWS_PER_TASK = 30_000
_U = np.uint64


def _hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the 16 bytes from each position, by doubling the hashed length."""
    h, base = text.astype(_U) + _U(1), 0x9E3779B97F4A7C15
    for n in (1, 2, 4, 8):
        h = h[:-n] * _U(pow(base, n, 2**64)) + h[n:]
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    return h ^ (h >> _U(32))


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position."""
    n = 1
    while 2 * n <= width:
        h, n = np.minimum(h[:-n], h[n:]), 2 * n
    return np.minimum(h[:len(h) - (width - n)], h[width - n:]) if width > n else h


def find_anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: (hash, first start, end of starts, anchor's position)."""
    width = length - ANCHOR + 1
    h = _hashes(text)
    low = _smallest(h, width)
    start = np.flatnonzero(np.r_[True, low[1:] != low[:-1]])
    end = np.r_[start[1:], len(low)]
    found = []
    while len(start):
        at = start + h[start[:, None] + np.arange(width)].argmin(axis=1)
        stop = np.minimum(end, at + 1)
        found.append((low[start], start, stop, at))
        more = stop < end  # the same 16 bytes come again: later strings have that one as their leftmost
        start, end = stop[more], end[more]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``(anchor, doc_id)``: the distinct anchors of each document."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            docs, anchors = [], []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                if len(text) >= length:
                    low = _smallest(_hashes(np.frombuffer(text, np.uint8)), length - ANCHOR + 1)
                    anchors.append(np.unique(low[np.r_[True, low[1:] != low[:-1]]]).view(np.int64))
                    docs.append(np.full(len(anchors[-1]), doc))
            if docs:
                yield pd.DataFrame({"anchor": np.concatenate(anchors), "doc_id": np.concatenate(docs)})

    return docs.select("doc_id", "text").mapInPandas(rows, "anchor long, doc_id long")


def shared_stretches(docs: DataFrame, length: int) -> DataFrame:
    """The stretches around each document's shared anchors: ``(key, doc_id, start, lead, stretch)``.

    ``start`` is the position in the document and ``lead`` the number of bytes before the anchor.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, doc, text, shared in zip(*(batch[c] for c in ("key", "doc_id", "text", "shared")), strict=True):
                anchor, start, end, at = find_anchors(np.frombuffer(text, np.uint8), length)
                for k in np.flatnonzero(np.isin(anchor.view(np.int64), shared)):
                    s, e = int(start[k]), int(end[k])
                    out.append((key, doc, s, int(at[k]) - s, text[s:e + length - 1]))
            yield pd.DataFrame(out, columns=["key", "doc_id", "start", "lead", "stretch"])

    anchors = save(anchor_rows(docs, length), "anchors")
    shared = save(anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor"),
                  "shared")
    of_docs = save(anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("shared")), "shared")
    discard(anchors, shared)
    found = save(docs.join(of_docs, "doc_id").mapInPandas(cut, "key long, doc_id long, start long, lead int, stretch binary"),
                 "stretches")
    discard(of_docs)
    return found


def _finer(order: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Refine classes of rows by one more byte."""
    return np.unique(order * 256 + column, return_inverse=True)[1]


def first_holders(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """For each stretch, the smallest doc_id that holds each of its strings, as runs ``(id_a, id_b, from, to, first)``.

    Runs that no document with a larger id can use are left out.
    """
    size = rows["stretch"].map(len).to_numpy()
    text = np.frombuffer(b"".join(rows["stretch"]) + bytes(length), np.uint8)
    begin = np.cumsum(size) - size
    lead, doc = rows["lead"].to_numpy(np.int64), rows["doc_id"].to_numpy(np.int64)
    strings, anchor, reach = size - length + 1, begin + lead, length - ANCHOR
    words = [text[anchor[:, None] + 8 * k + np.arange(8)].copy().view(_U).ravel() for k in range(2)]
    first_class = np.unique(words[0], return_inverse=True)[1] * (len(rows) + 1) + np.unique(words[1], return_inverse=True)[1]
    first_class = np.unique(first_class, return_inverse=True)[1]
    left, right = [first_class], first_class
    for n in range(1, reach + 1):
        left.append(_finer(left[-1], np.where(n <= lead, text[np.maximum(anchor - n, 0)], 0)))
    first = np.full((len(rows), reach + 1), np.iinfo(np.int64).max)
    for n in range(reach + 1):  # n bytes after the anchor, the rest before it
        if n:
            at = anchor + ANCHOR + n - 1
            right = _finer(right, np.where(at < begin + size, text[at], 0))
        number = lead - (reach - n)
        use = np.flatnonzero((number >= 0) & (number < strings))
        together = np.unique(left[reach - n][use] * (len(rows) + 1) + right[use], return_inverse=True)[1]
        smallest = np.full(len(use), np.iinfo(np.int64).max)
        np.minimum.at(smallest, together, doc[use])
        first[use, number[use]] = smallest[together]
    new = np.c_[np.ones(len(rows), bool), first[:, 1:] != first[:, :-1]] & (np.arange(reach + 1) < strings[:, None])
    row, start = np.nonzero(new)
    end = np.where(np.r_[row[1:] == row[:-1], False], np.r_[start[1:], 0], strings[row])
    useful = first[row, start] < rows["last_doc"].to_numpy()[row]
    ids = {name: rows[name].to_numpy()[row] for name in STRETCH_ID}
    return pd.DataFrame({**ids, "from": start, "to": end, "first": first[row, start]})[useful]


def _string_by_string(stretches: DataFrame, length: int) -> DataFrame:
    """The same runs for anchors with very many different stretches: strings are grouped by their digest."""
    strings = (stretches.withColumn("from", F.explode(F.sequence(F.lit(0), F.octet_length("stretch") - length)))
               .withColumn("string", F.md5(F.expr(f"substring(stretch, from + 1, {length})"))))
    first = strings.groupBy("string").agg(F.min("doc_id").alias("first"))
    return strings.join(first, "string").where("first < last_doc").select(
        *STRETCH_ID, F.col("from").cast("long"), (F.col("from") + 1).cast("long").alias("to"), "first")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Byte spans to remove, ``(doc_id, key, spans array<struct<from,to>>)``, for ``docs(key, doc_id, text)`` with binary texts."""
    found = shared_stretches(docs, length)
    stretch_id = [F.xxhash64(F.lit(k), "lead", "stretch").alias(name) for k, name in enumerate(STRETCH_ID)]
    written = save(found.groupBy("lead", "stretch").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_doc")), "distinct")
    places = save(found.select(*stretch_id, "key", "doc_id", "start"), "places")
    discard(found)
    # hashes don't compress, so they are made anew on each read
    distinct = written.select("*", *stretch_id, F.xxhash64(F.substring("stretch", F.col("lead") + 1, F.lit(ANCHOR))).alias("anchor"))
    crowded = save(distinct.groupBy("anchor").count().where(F.col("count") > ROWS_PER_TASK).select("anchor"), "crowded")
    none_crowded = crowded.isEmpty()  # then the stretches need not be shuffled to tell them apart
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, distinct.count() // ROWS_PER_TASK)
    few = distinct if none_crowded else distinct.join(crowded, "anchor", "left_anti")
    runs = (few.withColumn("shard", F.pmod("anchor", F.lit(shards))).drop("anchor").groupBy("shard")
            .applyInPandas(lambda rows: first_holders(rows, length), "id_a long, id_b long, from long, to long, first long"))
    if not none_crowded:
        runs = runs.unionByName(_string_by_string(distinct.join(crowded, "anchor", "left_semi"), length))
    runs = save(runs, "runs")
    discard(written)
    span = F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to") + length - 1).alias("to"))
    return (places.join(runs, STRETCH_ID).where("first < doc_id")
            .groupBy("doc_id", "key").agg(F.collect_list(span).alias("spans")))


def drop_spans(text: bytes, spans: list) -> tuple[bytes, int]:
    """The text without the given spans, and the number of separate runs removed."""
    kept, at, runs, last = [], 0, 0, -1
    for start, end in sorted((s["from"], s["to"]) for s in spans):
        if start > last:
            kept.append(text[at:start])
            runs += 1
        at = last = max(last, end)
    return b"".join(kept) + text[at:], runs


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Return ``doc_id, n_bytes, kept (binary), n_spans`` for each row of ``docs(doc_id, text)``.

    Every byte is removed that lies in a string of ``length`` bytes which also starts in a document with a
    smaller id.  Texts are UTF-8; null counts as empty.  Texts shorter than ``length`` stay whole.  Rows
    without an id neither lose text nor make others lose it; rows that repeat an id don't affect each other.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must exceed {ANCHOR}")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))

    @F.pandas_udf("kept binary, n_spans long")
    def drop(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t, 0) if s is None else drop_spans(t, s) for t, s in zip(text, spans, strict=True)], columns=["kept", "n_spans"])

    spans = save(repeated_spans(docs.where("doc_id is not null"), length), "spans")
    return (docs.join(spans, ["doc_id", "key"], "left").withColumn("left", drop("text", "spans"))
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "left.kept", "left.n_spans"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes removed as repeats of earlier documents, in how many runs, and the digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
