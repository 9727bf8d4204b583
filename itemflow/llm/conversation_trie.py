"""Find the openings that conversations share, as the nodes of a prefix trie.

A prefix is known by a digest of its turns, which can be put together from parts of a conversation.  A
count-min sketch of all digests screens them first: where it estimates one, no other conversation starts that way,
and the rest of that conversation becomes nodes of its own without meeting any other row.  Only prefixes that
may be shared are grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemflow.llm.common import running_total, save

#: Each of the sketch's two rows has some eight cells for each turn, between these limits; the largest takes 16 MB.
FEWEST_CELLS, MOST_CELLS = 1 << 15, 1 << 26
#: Turns of a conversation that one task digests, and ids of one node that are joined at a time, as powers of two.
STRETCH, IDS = 12, 12
_NO_IDS = hashlib.sha256(b"").hexdigest()
#: What a prefix's digest is made of; together 128 bits.
_KEY = ["a", "b"]
_PARENT = ["parent_a", "parent_b"]


def _running(rows: DataFrame, stretch: str, **totals: Column) -> DataFrame:
    """Add the aggregates of each conversation's rows up to each one, in the order of ``position``.

    Each is the pair of what the other stretches before and the stretch itself give; no task holds a whole conversation.
    """
    inner = Window.partitionBy("conv_id", stretch).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    outer = Window.partitionBy("conv_id").orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", stretch).agg(*(c.alias(k) for k, c in totals.items()))
    before = parts.select("conv_id", stretch, *(F.bit_xor(k).over(outer).alias(f"_{k}") for k in totals))
    return (rows.withColumns({f"{k}_within": c.over(inner) for k, c in totals.items()}).join(before, ["conv_id", stretch])
            .withColumns({k: F.col(f"{k}_within").bitwiseXOR(F.coalesce(f"_{k}", F.lit(0))) for k in totals})
            .drop(*(f"_{k}" for k in totals), *(f"{k}_within" for k in totals)))


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id, depth``, the digests ``a, b`` of the turns up to it, and its ``words``.

    ``parent_a, parent_b`` are the digests without this turn.  A digest is the exclusive or of one hash for each turn and
    its position.  Turns are ordered by ``turn``, null first, then by role and text.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    known = save(turns.select("conv_id", "turn", words.alias("words"), F.md5(F.concat(F.char_length(role), F.lit(" "), role, text)).alias("said"),
                              F.coalesce(F.shiftright("turn", STRETCH), F.lit(-2**62)).alias("stretch"), F.lit(1).alias("one")), "turns")
    order = [F.col("turn").asc_nulls_first(), F.col("said")]
    placed = running_total(known, "conv_id", "stretch", order, "one", "position")
    step = lambda k: F.xxhash64(F.lit(k), "position", "said")
    placed = placed.select("conv_id", "position", "words", step(1).alias("step_a"), step(2).alias("step_b"),
                           F.shiftright("position", STRETCH).alias("part"))
    digests = _running(placed, "part", a=F.bit_xor("step_a"), b=F.bit_xor("step_b"))
    return digests.select("conv_id", (F.col("position") + 1).alias("depth"), *_KEY, F.col("a").bitwiseXOR(F.col("step_a")).alias("parent_a"),
                          F.col("b").bitwiseXOR(F.col("step_b")).alias("parent_b"), "words")


def _cells(a: np.ndarray, b: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The digest's cell in each row of the sketch."""
    return a & (cells - 1), cells + (b & (cells - 1))


def sketch(found: DataFrame, turns: int) -> np.ndarray:
    """A count-min sketch of all prefixes, of which only matters whether a cell was hit once or more often.

    Returns one bit for each cell: set if it was hit more than once.
    """
    cells = min(MOST_CELLS, max(FEWEST_CELLS, 1 << (8 * turns).bit_length()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hit, n = np.unique(np.concatenate(_cells(batch["a"].to_numpy(), batch["b"].to_numpy(), cells)), return_counts=True)
            yield pd.DataFrame({"cell": hit, "n": n})

    def pack(block: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << 16, np.uint8)
        bits[rows["cell"].to_numpy() & 0xFFFF] = 1
        return pd.DataFrame({"block": [block[0]], "bits": [np.packbits(bits).tobytes()]})

    often = found.select(*_KEY).mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    blocks = (often.select("cell", F.shiftright("cell", 16).alias("block")).groupBy("block")
              .applyInPandas(pack, "block long, bits binary").collect())
    bits = np.zeros(2 * cells // 8, np.uint8)
    for r in blocks:
        bits[r.block << 13:(r.block + 1) << 13] = np.frombuffer(r.bits, np.uint8)
    return bits


def screen(found: DataFrame, bits: np.ndarray) -> DataFrame:
    """Add ``shared`` and ``parent_shared``: false where the sketch proves that only one conversation has the prefix."""
    held = found.sparkSession.sparkContext.broadcast(bits)
    cells = len(bits) * 4

    @F.pandas_udf("boolean")
    def several(a: pd.Series, b: pd.Series) -> pd.Series:
        hits = [held.value[c >> 3] >> (7 - (c & 7)) & 1 for c in _cells(a.to_numpy(), b.to_numpy(), cells)]
        return pd.Series((hits[0] & hits[1]).astype(bool))

    return found.withColumns({"shared": several(*_KEY), "parent_shared": (F.col("depth") == 1) | several(*_PARENT)})


def _ends(rows: DataFrame) -> DataFrame:
    """The SHA-256 of the ids of the conversations that end at each node, in ascending order, joined by commas.

    Ids are joined in short runs by all tasks; the task that digests a node reads those as a stream.
    """
    runs = (rows.groupBy(*_KEY, F.shiftright("conv_id", IDS).alias("run"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"], strict=True):
                if node == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    return (runs.repartition(*_KEY).sortWithinPartitions(*_KEY, "run").select(*_KEY, "ids")
            .mapInPandas(digest, "a long, b long, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conv_id, turn, role, text)``.

    A node is a sequence of first turns, equal in role and text; null counts as empty.  The root, at depth 0,
    is the opening of all.  ``conversations(conv_id)`` may name conversations without turns.  Rows without a
    ``conv_id`` belong to none and are left out; repeated rows are turns of their own.

    * ``conv_id``: the smallest of the ``n_convs`` conversations that start with the node; ``parent_conv_id`` is that of
      the node one turn shorter, null for the root
    * ``n_children``: nodes one turn longer; ``n_leaves``: nodes at or below this one without children
    * ``saved_tokens``: words of the last turns at or below this node that need not be read again, if each node is
      read once
    * ``ends_sha256``: digest of the ids of the conversations that end here, as decimals joined by commas

    Sums below a node are taken over its conversations: each node belongs to its smallest one, so what a
    conversation owns lies wholly below every other node that it passes.
    """
    turns = turns.where("conv_id is not null")
    found = save(prefixes(turns), "prefixes")
    bits = sketch(found, found.count())
    last = found.groupBy("conv_id").agg(F.max("depth").alias("length"))
    everyone = last if conversations is None else (
        conversations.select("conv_id").where("conv_id is not null").distinct().join(last, "conv_id", "left"))
    everyone = save(everyone.select("conv_id", F.coalesce("length", F.lit(0)).alias("length")), "conversations")
    rows = save(screen(found, bits).join(everyone, "conv_id"), "screened")

    # Openings that may be shared, grouped exactly.  The root has the digest of no turns, 0.
    zero = F.lit(0).cast("long")
    root = everyone.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), F.lit(None).cast("long").alias("parent_a"),
                           F.lit(None).cast("long").alias("parent_b"), zero.alias("words"), "length")
    passed = rows.where("shared").select(*root.columns).union(root)
    ends = F.col("depth") == F.col("length")
    nodes = save(passed.groupBy("depth", *_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if(ends).alias("n_ends"), F.first("words").alias("words"),
        *(F.first(c).alias(c) for c in _PARENT)), "nodes")
    alone = rows.where("not shared")  # the sketch knows these conversations to be the only ones

    # What each conversation owns: words saved at its nodes, and whether the one it ends at has no children.
    saved = (F.col("n_convs") - 1) * F.col("words")
    leaf = F.col("n_ends") == F.col("n_convs")
    own = nodes.select("conv_id", "depth", saved.alias("saved"), leaf.cast("long").alias("leaves"))
    own = own.union(alone.where(ends).select("conv_id", "depth", zero, F.lit(1).cast("long")))
    owned = save(own.where("saved > 0 or leaves > 0").groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")), "owned")
    below = (passed.select("conv_id", *_KEY).join(owned, "conv_id").groupBy(*_KEY)
             .agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("n_leaves")))
    # Of what a node's own conversation owns, the part above the node is taken off again.
    chain = nodes.select("conv_id", "depth", *_KEY, saved.alias("saved"), F.shiftright("depth", STRETCH).alias("stretch"))
    above = running_total(chain, "conv_id", "stretch", [F.col("depth")], "saved", "saved_above").select(*_KEY, "saved_above")

    branches = alone.where("parent_shared").select("conv_id", "depth", *_KEY, *_PARENT)
    children = (nodes.select(*_PARENT).union(branches.select(*_PARENT)).groupBy(*_PARENT).agg(F.count("*").alias("n_children"))
                .toDF(*_KEY, "n_children"))
    owners = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    closed = _ends(passed.where(ends).select("conv_id", *_KEY))
    shared = (nodes.join(below, _KEY, "left").join(above, _KEY).join(children, _KEY, "left").join(closed, _KEY, "left")
              .join(owners, _PARENT, "left")
              .select("conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
                      "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                      "n_leaves", (F.coalesce("saved_below", zero) - F.col("saved_above")).alias("saved_tokens"),
                      F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256")))

    def single(nodes: DataFrame, parent: str) -> DataFrame:
        one = F.lit(1).cast("long")
        return nodes.select("conv_id", "depth", F.col(parent).alias("parent_conv_id"), one.alias("n_convs"),
                            F.when(ends, zero).otherwise(one).alias("n_children"), one.alias("n_leaves"), zero.alias("saved_tokens"),
                            F.when(ends, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(_NO_IDS).alias("ends_sha256"))

    tails = single(alone.where("not parent_shared").withColumn("own", F.col("conv_id")), "own")
    heads = single(alone.where("parent_shared").join(owners, _PARENT), "parent_conv_id")
    return shared.unionByName(heads).unionByName(tails)
