"""A table updated by appending deltas and reduced when read (merge-on-read).

Streaming merges cannot rewrite a large table at every micro-batch.  Instead each batch appends
its rows, already reduced by ``merge``, as a delta ``<root>/delta/batch=<id>/<attempt>``; a
reader unions the latest base with the later deltas and applies ``merge`` again, then
``view``.  Every ``compact_every`` batches the reduced rows are written as a new base
``<root>/base/upto=<id>/<attempt>``, so reads stay bounded.  ``merge`` must be associative
(reducing reduced rows again gives the same result), e.g. a max per key or a sum per key.

A delta counts once its write committed (``_SUCCESS``).  A batch whose delta already committed
is not written again, so a batch replayed after a restart is applied exactly once.  Nothing is
ever deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from itemflow.runtime import list_names, mark_owner, path_exists

Reduce = Callable[[DataFrame], DataFrame]


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The last (by name) attempt folder under ``folder`` whose write committed."""
    done = [a for a in list_names(spark, folder) if path_exists(spark, f"{folder}/{a}/_SUCCESS")]
    return f"{folder}/{done[-1]}" if done else None


class MergeOnReadTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, merge: Reduce,
                 view: Reduce | None = None, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.view = view or (lambda df: df)
        self.compact_every = compact_every

    def _numbered(self, kind: str, prefix: str) -> list[tuple[int, str]]:
        out = []
        folder = f"{self.root}/{kind}"
        for name in list_names(self.spark, folder):
            if name.startswith(prefix):
                path = committed_attempt(self.spark, f"{folder}/{name}")
                if path:
                    out.append((int(name[len(prefix):]), path))
        return sorted(out)

    def base(self) -> tuple[int, str] | None:
        bases = self._numbered("base", "upto=")
        return bases[-1] if bases else None

    def deltas(self) -> list[tuple[int, str]]:
        return self._numbered("delta", "batch=")

    def stored(self) -> DataFrame:
        """Base plus later deltas, reduced (rows in the stored schema)."""
        base = self.base()
        upto = base[0] if base else -1
        paths = ([base[1]] if base else []) + [p for n, p in self.deltas() if n > upto]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*paths))

    def read(self) -> DataFrame:
        return self.view(self.stored())

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Append one batch's rows as a delta; False when that batch was already applied."""
        folder = f"{self.root}/delta/batch={batch_id:012d}"
        if committed_attempt(self.spark, folder):
            return False
        reduced = self.merge(rows.select(*[f.name for f in self.schema.fields]))
        reduced.write.parquet(f"{folder}/{uuid.uuid4().hex}")
        return True

    def compact(self) -> None:
        """Write the reduced rows as a new base covering every committed delta."""
        deltas = self.deltas()
        if not deltas:
            return
        upto = deltas[-1][0]
        base = self.base()
        if base and base[0] >= upto:
            return
        self.stored().write.parquet(f"{self.root}/base/upto={upto:012d}/{uuid.uuid4().hex}")

    def foreach_batch(self, prepare: Reduce | None = None, owner: str = ""):
        """A ``foreachBatch`` function appending each (prepared) batch, compacting periodically.

        ``owner`` is the stream's checkpoint.  Another checkpoint would number its batches anew and have
        them taken for replays, so it is refused.
        """
        mark_owner(self.spark, self.root, owner)

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = prepare(batch) if prepare else batch
            if self.append(rows, batch_id) and (batch_id + 1) % self.compact_every == 0:
                self.compact()

        return write
