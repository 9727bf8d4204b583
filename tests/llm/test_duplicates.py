import hashlib
import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from itemflow.llm import exact_dedup, fuse_filter, neighbours, passages, simhash
from itemflow.llm.common import keep_one_each, number_rows
from itemflow.llm.components import connected_components


def by_id(df):
    return {r[0]: r for r in df.collect()}


def groups(links, nodes):
    """Smallest node reachable from each node."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_filters_hold_all_their_keys_and_few_others():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64))
    held = fuse_filter.build(keys[::2])
    assert fuse_filter.contains(keys[::2], *held).all()
    assert fuse_filter.contains(keys[1::2], *held).mean() < 0.02


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = groups(links, {n for link in links for n in link})
    assert {r.node: r.root for r in found.collect()} == want


def test_equal_texts_keep_the_longest_then_the_first(invented, nothing, unkeyed):
    texts = {r.doc_id: r.text or "" for r in invented.collect()}
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t) for i, t in texts.items()}
    for i, r in by_id(exact_dedup.find_copies(invented)).items():
        same = [j for j in texts if bare[j] == bare[i]]
        keep = min(same, key=lambda j: (-len(texts[j]), j))
        assert r[1:] == (keep, len(same), keep == i, hashlib.sha256(bare[i].encode()).hexdigest())
    assert exact_dedup.find_copies(nothing).count() == 0
    assert exact_dedup.find_copies(unkeyed).count() == 5


def test_texts_with_one_digest_are_told_apart_by_their_bytes(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "digest", lambda bare: F.lit("0" * 64))
    texts = ["ab", "a b", "ba", "b a ", "ab", "cd", "abc", "", None, " ", "é"]
    bare = [re.sub(r"\s", "", t or "") for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for i, r in by_id(exact_dedup.find_copies(table)).items():
        same = [j for j in range(len(texts)) if bare[j] == bare[i]]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        assert r[1:4] == (keep, len(same), keep == i)


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(invented, nothing, unkeyed):
    prints = {r.doc_id: _simhash((r.text or "")[:]) for r in invented.collect()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    root = groups(links, prints)
    assert {i: (r.fingerprint, r.component_id) for i, r in by_id(simhash.near_duplicates(invented)).items()} == {
        i: (f"{p:016x}", root[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(nothing).count() == 0 and simhash.near_duplicates(unkeyed).count() == 5


def test_crowded_lists_are_linked_as_exactly_as_short_ones(spark, monkeypatch):
    r = np.random.default_rng(5)
    centre = r.integers(-2**62, 2**62, 4)
    flips = [sum(1 << int(b) for b in r.choice(62, k, replace=False)) for k in r.integers(0, 5, 120)]
    prints = sorted({int(centre[i % 4]) ^ f for i, f in enumerate(flips)})
    links = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fp long")
    for longest in (1, 1000):
        monkeypatch.setattr(simhash, "LONGEST_LIST", longest)
        found = {x.node: x.root for x in connected_components(simhash.link_fingerprints(nodes, 2)).collect()}
        assert found == {n: g for n, g in groups(links, range(len(prints))).items() if any(n in link for link in links)}


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    r = np.random.default_rng(2)
    base = r.normal(size=(40, 24))
    near = [base[k % 8] * (1 + k) + r.normal(size=24) * 0.1 for k in range(60)]
    vectors = [v.tolist() for v in [*base, *near, base[0], base[0]]]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a in range(len(unit)) for b in range(a) if unit[a] @ unit[b] >= 0.9]
    root, n = groups(links, range(len(unit))), len(unit)
    odd = [None, [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12, [float("inf")] + [1.0] * 23]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, links string")
    for largest in (2000, 7):  # the second cuts buckets into parts
        monkeypatch.setattr(neighbours, "LARGEST_BUCKET", largest)
        got = by_id(neighbours.near_neighbours(table))
        assert {i: x[1:] for i, x in got.items() if i < n} == {
            i: (sum(i in link for link in links), root[i], root[i] == i) for i in range(n)}
        assert all(got[i][1:] == (0, i, True) for i in range(n, n + len(odd)))
    assert neighbours.near_neighbours(table.where("vec_id < 0")).count() == 0


def test_vectors_that_share_only_looked_into_buckets_are_linked_once():
    # Two tables of an own bucket and two others; the vectors share 12 and 22, which are neither's own.
    codes = [np.array([10, 11, 12, 20, 21, 22]), np.array([13, 12, 14, 23, 22, 24])]
    rows = pd.DataFrame([{"bucket": c, "code": c, "side": 0, "node": k, "copies": 1, "codes": codes[k], "v": [1.0, 0.1 * k], "probes": 3}
                         for c in (12, 22) for k in (0, 1)])
    assert neighbours.link_entries(rows, 0.9).to_numpy().tolist() == [[0, 1, 0], [1, 1, 0]]


def test_repeated_strings_are_removed_byte_by_byte(invented, nothing, unkeyed, monkeypatch):
    want, seen = {}, set()
    for r in sorted(invented.collect(), key=lambda r: r.doc_id):
        text = (r.text or "").encode()
        strings = [text[k:k + 50] for k in range(len(text) - 49)]
        gone = np.zeros(len(text) + 2, bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k + 1:k + 51] = True
        seen.update(strings)
        want[r.doc_id] = (len(text), bytes(b for b, g in zip(text, gone[1:], strict=False) if not g), int((gone[1:] & ~gone[:-1]).sum()))
    for rows in (30_000, 1):  # the second resolves every anchor string by string
        monkeypatch.setattr(passages, "ROWS_PER_TASK", rows)
        got = {i: (r.n_bytes, bytes(r.kept), r.n_spans) for i, r in by_id(passages.remove_repeats(invented)).items()}
        assert got == want
    assert passages.remove_repeats(nothing).count() == 0
    assert all(r.n_spans == 0 for r in passages.remove_repeats(unkeyed).collect())


def test_one_row_of_each_group_stays_however_large_the_group(spark):
    # Made-up texts: one group holds most rows, some rows stand alone, and ids repeat or are missing.
    rows = [(k % 50 if k % 7 else None, "x" * (k % 11), k % 5 if k > 400 else 9) for k in range(600)] + [(k, "y", 100 + k) for k in range(20)]
    numbered = number_rows(spark.createDataFrame(rows, "doc_id long, text string, mark long"))
    kept = keep_one_each(numbered, numbered.selectExpr("_row", "mark as group"), -F.char_length("text")).collect()
    place = lambda r: (-len(r[1]), r[0] is None, r[0] or 0)
    assert len(kept) == len({r[2] for r in rows})
    assert {r.mark: place(r) for r in kept} == {m: min(place(r) for r in rows if r[2] == m) for m in {r[2] for r in rows}}
