import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from itemflow.llm import resampling


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10000


def brute_force(docs, target, percent=25, seed=7):
    s, t = (Counter(bucket(f) for text in texts for f in features(text)[1]) for texts in ([x for _, x in docs], target))
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    rows, able = {}, []
    for i, text in docs:
        words, all_features = features(text)
        weight = sum(gain(bucket(f)) for f in all_features) // max(1, len(all_features))
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(all_features), weight, score, None]
        able += [i] * (len(words) >= 20)
    for rank, i in enumerate(sorted(able, key=lambda i: (-rows[i][2], i))[:percent * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


def test_draws_equal_a_plain_reading(spark, invented, nothing):
    docs = [(r.doc_id, r.text) for r in invented.collect()]
    target = [docs[3][1], "It isn't 5 o'clock; ré KA lo-mi", None]
    found = resampling.resample(invented, spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    want = brute_force(docs, target)
    assert {r.doc_id: list(r[1:]) for r in found.collect()} == want and any(r[3] for r in want.values())
    assert resampling.resample(nothing, nothing).count() == 0


def test_rows_without_or_with_repeated_ids_are_drawn_one_by_one(spark):
    text = "some twenty words or more are needed before a text can be drawn at all so this one goes on a bit"  # made up
    docs = spark.createDataFrame([(None, text)] * 3 + [(5, text)] * 4 + [(6, None)], "doc_id long, text string")
    drawn = resampling.resample(docs, docs.limit(0), percent=100)
    assert sorted(r["rank"] for r in drawn.where("rank is not null").collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_blocks_of_any_size_hold_the_same_features():
    texts = ["", "one two  three, two", "x" * 50, "É é É é one two", "a b " * 40, "  ", "two"]
    for size in (1, 7, 64, 1 << 20):
        got = Counter()
        for table, number, _ in resampling.read_blocks(texts, size):
            got.update(zip(number.tolist(), table.bucket[table.slot].tolist(), strict=True))
        assert got == Counter((i, bucket(f)) for i, text in enumerate(texts) for f in features(text)[1]), size


def test_equal_keys_with_other_bytes_get_their_own_slots(monkeypatch):
    monkeypatch.setattr(resampling.xxhash, "xxh64_intdigest", lambda _: 11)
    none = np.zeros(0, np.int64)
    table = resampling.SlotTable(b"ab cd ab ef", np.array([0, 3, 6, 9]), np.array([2, 5, 8, 11]), np.arange(4), none)
    assert len(set(table.slot.tolist())) == 3 and table.slot[0] == table.slot[2]
    assert table.count[table.slot].tolist() == [2, 1, 2, 1]
