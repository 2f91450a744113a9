"""SimHash groups against a brute-force version."""

import random

import xxhash
from pyspark.sql import functions as F

from cyclewise.llm import simhash
from cyclewise.operators.components import components


def plain_fingerprint(text, n=3):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance):
    """Smallest id reachable over links of at most ``distance`` bits, by trying all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= distance and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_brute_force(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(50)]
    texts = []
    for _ in range(25):
        base = draw.choices(words, k=draw.choice([1, 2, 3, 200, 400]))
        for _ in range(draw.randint(1, 6)):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += ["A b C", "a B c", None, ""]
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = groups_of(prints, 2)
    out = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["fingerprint"] for r in out} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in out} == expected
    assert len(set(expected.values())) < len(texts) - 10


def test_links_connect_all_within_the_distance(spark):
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    values = {draw.getrandbits(64) for _ in range(40)}
    for _ in range(80):  # a dense cloud and a chain with steps of two bits
        values.add(centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
    step = 0
    for i in range(0, 40, 2):
        step ^= 3 << i
        values.add(step)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = {signed(v): v for v in values}
    frame = spark.createDataFrame([(s,) for s in prints], "fingerprint long")
    for distance, crowd in [(0, 32), (1, 32), (1, 2), (2, 1000), (2, 8), (2, 0), (3, 1000), (3, 8)]:
        expected = groups_of(prints, distance)
        rows = components(spark, simhash.links(frame, distance, crowd)).collect()
        roots = {r["node"]: r["root"] for r in rows}
        found = {}
        for v in prints:
            found.setdefault(roots.get(v, v), set()).add(v)
        wanted = {}
        for v, g in expected.items():
            wanted.setdefault(g, set()).add(v)
        assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_links_join_only_values_within_the_distance(spark):
    draw = random.Random(6)
    values = {0}
    for _ in range(150):
        values.add(draw.choice(sorted(values)) ^ (1 << draw.randrange(63)))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for crowd in (4, 1000):
        rows = simhash.links(frame, 3, crowd).collect()
        assert rows and all(1 <= (r["a"] ^ r["b"]).bit_count() <= 3 for r in rows)


def test_odd_rows(odd_docs, no_docs):
    out = simhash.near_duplicates(odd_docs).collect()
    assert len(out) == odd_docs.count()
    group = {r["doc_id"]: r["component_id"] for r in out}
    assert group[0] == group[1] == group[2] == 0 and group[9] == group[4] == 4
    assert all(r["fingerprint"] == "0" * 16 for r in out if r["doc_id"] in (0, 1, 2))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_chain_of_links_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert components(spark, links).select("root").distinct().count() == 1
