"""Find credentials in texts, linking their parts.

Three patterns are certain by themselves: a value assigned to a secret's name, an access key id
and a long run of hexadecimal digits.  Weaker candidates (account names, opaque tokens and
endpoints) are common in harmless text; they are reported only where a part that complements them
stands within reach in the same document, as the parts of one credential do.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.llm.common import read_documents

#: Certain findings, in the order in which kinds are listed at one start.  A match counts only if
#: the given group has the given length; a match that is too short still consumes its text.
CERTAIN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Weak candidates.
WEAK = {
    "account": re.compile(r"""\b(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
                          re.IGNORECASE | re.ASCII),
    "opaque": re.compile(r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}"),
    "endpoint": re.compile(r"""\b(?:https?|ftp|jdbc|postgres(?:ql)?|mysql|redis|amqps?|mongodb)(?::[a-z]+)?://[^\s"'<>]+"""),
}
#: The part of a credential that each kind is.
ROLE = {"assign": "secret", "hex": "secret", "opaque": "secret", "access": "identity", "account": "identity",
        "endpoint": "endpoint"}
#: The parts that must be near before a weak candidate of a role is reported.
NEEDS = {"secret": ("identity",), "identity": ("secret",), "endpoint": ("identity", "secret")}
KINDS = [*CERTAIN, *WEAK]
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _near(starts: list[int], furthest: list[int], start: int, end: int, reach: int) -> bool:
    """Whether a span lies within ``reach`` characters of [start, end).

    ``starts`` are those of the spans in order, and ``furthest`` the greatest end up to each; spans may overlap.
    """
    k = bisect_right(starts, end + reach)
    return k > 0 and furthest[k - 1] >= start - reach


def find_spans(text: str, reach: int) -> list[tuple[str, int, int]]:
    """All findings of one text as (kind, start, end), by start and then kind."""
    found = [(kind, *m.span()) for kind, (pattern, group, least) in CERTAIN.items()
             for m in pattern.finditer(text) if len(m[group]) >= least]
    taken = sorted(s[1:] for s in found)
    weak = [(kind, *m.span()) for kind, pattern in WEAK.items()
            for m in pattern.finditer(text)] if "://" in text or "=" in text or ":" in text or taken else []
    if weak:
        weak = [w for w in weak if not any(s < w[2] and w[1] < e for s, e in taken)]
        parts: dict[str, list[tuple[int, int]]] = {"secret": [], "identity": [], "endpoint": []}
        for kind, start, end in [*found, *weak]:
            parts[ROLE[kind]].append((start, end))
        in_order = {}
        for role, spans in parts.items():
            spans.sort()
            in_order[role] = [s for s, _ in spans], list(accumulate((e for _, e in spans), max))
        found += [w for w in weak if all(_near(*in_order[r], w[1], w[2], reach) for r in NEEDS[ROLE[w[0]]])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column, reach: int = 200) -> Column:
    """Spans of credentials in ``text`` (code points, end exclusive); none for an empty or null text."""
    @F.pandas_udf(SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t or "", reach)]
                             for t in batch], dtype=object)

    return spans(text)


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add ``secrets``, the spans found in each row's ``text``.  Rows and other columns stay as they are.

    One pass over the texts without a shuffle: the parts of a credential are linked within their
    document, by position.
    """
    return docs.withColumn("secrets", secret_spans(F.col("text"), reach))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many certain findings of each kind, their digest, and all spans."""
    found = find_secrets(read_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    certain = F.filter("secrets", lambda s: s.kind.isin(*CERTAIN))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in CERTAIN),
                        F.sha2(_written(certain), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"))
