"""Importance resampling against a plain version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from cyclewise.llm import importance

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall((text or "").encode().lower())
    return words, [zlib.crc32(f) % 10_000 for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]


def plain(docs, target):
    features = [plain_features(t) for _, t in docs]
    s = Counter(b for _, found in features for b in found)
    t = Counter(b for text in target for b in plain_features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    rows = []
    for (key, _), (words, found) in zip(docs, features):
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[: len(able) * 25 // 100])}
    return [(*r, ranks.get(id(r))) for r in rows]


def in_order(rows):
    return sorted(map(tuple, rows), key=str)


def test_features_hash_like_zlib():
    rng = random.Random(1)
    pieces = ["a", "B", "é", "漢", " ", "  ", "\n", "9", "_", "{", "x" * 200, "y" * 255, "z" * 256, "q" * 257, "r" * 1500]
    for _ in range(200):
        texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(rng.randint(1, 5))]
        n_words, crcs, owners = importance.features([t.encode() for t in texts])
        for i, text in enumerate(texts):
            words, buckets = plain_features(text)
            assert n_words[i] == len(words)
            assert sorted((crcs[owners == i] % 10_000).tolist()) == sorted(buckets)


def test_draw_equals_plain_version(spark, odd_docs):
    rng = random.Random(2)
    words = ["the", "of", "Naïve", "42", "river", "stone", "cloud", "tax", "law"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]
    target = ["river stone, cloud", "River of stone", None, ""]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = importance.resampled(df, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert in_order(got.collect()) == in_order(plain(docs, target))

    odd = [(r.doc_id, r.text) for r in odd_docs.collect()]
    got = importance.resampled(odd_docs, odd_docs)
    assert in_order(got.collect()) == in_order(plain(odd, [t for _, t in odd]))


def test_empty_tables(spark, no_docs, odd_docs):
    assert importance.resampled(no_docs, odd_docs).count() == 0
    assert importance.resampled(odd_docs, no_docs).count() == odd_docs.count()
