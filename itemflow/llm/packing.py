"""Pack tokenised documents into sequences of fixed length with harmonic classes.

A piece whose length is at most 1/k of a sequence, but more than 1/(k+1), is of class k, and k pieces of
that class fill one sequence.  Sequences of a class therefore form by counting alone, on all workers at
once.  Documents are cut where that makes the pieces fit their classes closely.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.llm.common import LONGEST_KNOWN, running_total, save

#: Part of a sequence that may stay unused in a class before a piece is cut to fit.
SLACK = 1 / 64
#: Words whose tokens a worker remembers; when it knows so many, it starts anew.
KNOWN_WORDS = 700_000
#: Byte-level vocabularies write each byte as a character: these bytes, which don't print, as later ones.
BYTE_CHARACTERS = {byte: byte + 162 for byte in range(127, 161)} | {173: 323}
_PIECES = "row long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut(tokens: int, capacity: int) -> list[int]:
    """Lengths of the pieces of a document: whole sequences, then pieces that fit a class closely."""
    lengths = [capacity] * (tokens // capacity)
    left = tokens % capacity
    while left:
        k = capacity // left
        if capacity - k * left <= capacity * SLACK:
            lengths.append(left)
            break
        lengths.append(capacity // (k + 1))
        left -= lengths[-1]
    return lengths


class WordTokenizer(dict):
    """Token ids of texts, word by word: this kind of vocabulary never joins text across white space.

    It ignores case and splits letters from signs.  Words of letters, with or without signs after them, are
    therefore looked up in lower case and go straight to the vocabulary's merges; the others, where that
    might give other ids, go through all its steps.  As a dictionary it holds the ids of the words it met.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core; idle threads would spin
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.merges = self.whole.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        core = word.rstrip(punctuation)
        lower = core.lower()
        # A capital sigma's lower case depends on its place; some letters turn into a letter and a mark.
        if not (core.isalpha() and lower.isalpha() and "\u03a3" not in core and is_normalized("NFC", core)):
            ids = array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        elif word != lower:
            ids = self[lower] + (self[word[len(core):]] if len(core) < len(word) else b"")
        else:
            found = self.merges.tokenize(word.encode().decode("latin-1").translate(BYTE_CHARACTERS))
            ids = array("I", [token.id for token in found]).tobytes()
        if len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so that each finds the words of those before it."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise each row of ``docs(doc_id, text)``, add ``end_id`` and cut it: one row per piece."""
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            out = []
            for row, doc, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                ids = words.encode(text)
                data, start, doc = ids.tobytes() + np.uint32(end_id).tobytes(), 0, None if pd.isna(doc) else int(doc)
                for length in cut(len(ids) + 1, capacity):
                    out.append((row, doc, start, length, zlib.crc32(data[4 * start:4 * (start + length)]), len(ids) + 1))
                    start += length
            yield pd.DataFrame(out, columns=["row", "doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(pieces, _PIECES)


def _first_fit(capacity: int):
    """Place few pieces, longest first, each in the first sequence with room."""
    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows, room, at = rows.sort_values(["length", "row", "start"], ascending=[False, True, True]), [], []
        for length in rows["length"]:
            k = next((k for k, free in enumerate(room) if free >= length), len(room))
            if k == len(room):
                room.append(capacity)
            room[k] -= length
            at.append(k)
        return rows.assign(bin=at)

    return place


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Return every piece of ``docs(doc_id, text)`` with its ``sequence_id`` and ``offset`` there.

    Each row is a document of its own, even if it repeats an id; an empty or null text is its end token
    alone.  The last, incomplete sequence of each class is emptied and its pieces placed first-fit:
    a class k has fewer than k of them, so their number has a bound that only the capacity sets.
    """
    pieces = save(token_pieces(docs, tokenizer, end_id, capacity), "pieces")
    groups = max(1, int(pieces.count() ** 0.5))
    pieces = (pieces.withColumn("class", F.floor(capacity / F.col("length")))
              .withColumn("share", F.pmod(F.xxhash64("row", "start"), F.lit(groups))).withColumn("one", F.lit(1)))
    whole = (pieces.groupBy("class").agg((F.floor(F.count("*") / F.col("class")) * F.col("class")).alias("whole")))
    ranked = running_total(pieces, "class", "share", [F.col("row"), F.col("start")], "one", "rank").join(whole, "class")
    ranked = save(ranked.withColumn("bin", F.when(F.col("rank") < F.col("whole"), F.floor(F.col("rank") / F.col("class"))))
                  .drop("one", "share", "whole", "rank"), "ranked")
    rest = ranked.where("bin is null")
    rest = rest.withColumn("class", F.lit(0).cast("long")).groupBy("class").applyInPandas(_first_fit(capacity), ranked.schema)
    placed = ranked.where("bin is not null").unionByName(rest)
    before = Window.partitionBy("class", "bin").orderBy("row", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         (F.col("class") * F.lit(2**48) + F.col("bin")).alias("sequence_id"),
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file in ``tokenizer_dir``, by default the folder in the environment's TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4096 tokens."""
    return pack(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"), vocabulary_path())
