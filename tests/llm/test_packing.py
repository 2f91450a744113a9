"""Packing rules, and the whole pipeline on the smallest tables."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from cyclewise.llm import jobs, packing
from cyclewise.sources.tables import load


def test_each_document_takes_the_tightest_compatible_bin():
    draw = random.Random(11)
    for _ in range(30):
        n = draw.randint(1, 120)
        sizes = sorted((draw.randint(1, 100) for _ in range(n)), reverse=True)
        sources = [draw.choice([None, "a", "b", "c", "d", "e"]) for _ in range(n)]
        clusters = [draw.choice([None, *range(20)]) for _ in range(n)]
        got = packing.best_fit(sizes, sources, clusters, 100)
        bins = []  # room, sources, clusters
        for size, source, cluster, mine in zip(sizes, sources, clusters, got):
            fits = [
                (room, i) for i, (room, s, c) in enumerate(bins)
                if room >= size and (source is None or source not in s) and (cluster is None or cluster not in c)
            ]
            best = min(fits)[1] if fits else len(bins)
            assert mine == best
            if not fits:
                bins.append((100, set(), set()))
            room, s, c = bins[best]
            bins[best] = (room - size, s | {source}, c | {cluster})


def check(docs, out, capacity):
    """Every character is in exactly one place, bins don't overflow, and no bin repeats a source or text."""
    known = {r["doc_id"]: r for r in docs.collect()}
    bins, sizes = defaultdict(list), defaultdict(int)
    for r in out.collect():
        sizes[r["doc_id"]] += r["size"]
        if r["bin_id"]:
            bins[r["bin_id"]].append(r)
    assert dict(sizes) == {i: len(r["text"] or "") for i, r in known.items()}
    for rows in bins.values():
        at = 0
        for r in sorted(rows, key=lambda r: r["bin_start"]):
            assert r["bin_start"] == at
            at += r["size"]
        assert at <= capacity
        for column in ("source", "text"):
            values = [known[r["doc_id"]][column] for r in rows if known[r["doc_id"]][column] is not None]
            assert len(values) == len(set(values))


def test_documents_are_packed_whole(spark, medium, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 300)
    docs = load(spark, medium, "documents")
    check(docs, jobs.packed_sequences(docs), jobs.SEQUENCE)


def test_near_copies_share_no_sequence(spark):
    draw = random.Random(12)
    words = [f"w{i}" for i in range(500)]
    rows, group_of = [], {}
    for group in range(6):
        text = draw.choices(words, k=100)
        for copy in range(5):
            group_of[len(rows)] = group
            rows.append((len(rows), f"source {group}-{copy}", " ".join(text) + " " * copy))
    docs = spark.createDataFrame([*rows, (None, None, None), (99, "other", "")], "doc_id long, source string, text string")
    bins = defaultdict(list)
    for r in jobs.packed_apart(docs).collect():
        if r["bin_id"]:
            bins[r["bin_id"]].append(group_of[r["doc_id"]])
    assert sum(map(len, bins.values())) == len(rows) and max(map(len, bins.values())) > 1
    assert all(len(set(groups)) == len(groups) for groups in bins.values())


def test_odd_rows(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    check(docs, jobs.packed_sequences(docs), jobs.SEQUENCE)
    pieces = jobs.packed_sequences(odd_docs)
    total = odd_docs.select(F.sum(F.length("text"))).first()[0]
    assert pieces.select(F.sum("size")).first()[0] == total
    assert jobs.packed_sequences(no_docs).count() == 0


def test_one_row_of_each_group_stays(spark, small):
    import corpus_pipeline

    text = "the ship left the harbour at dawn with forty sailors and a cargo of salt for the northern islands"
    rows = [(None, "a text of its own without an id"), (None, text), (7, text), (7, text), (9, text), (None, "two copies"), (None, "two copies"), (3, "another one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, small).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted({(rows[0][1], None), (text, 7), ("two copies", None), ("another one", 3)})


def test_odd_rows_keep_one_of_each_text(spark, small, odd_docs):
    import corpus_pipeline

    kept = [r["text"] for r in corpus_pipeline.keep_one_of_each_group(spark, odd_docs, small).collect()]
    assert "no id here" in kept and len(kept) == len(set(kept))


def test_pipeline_stages_return_document_columns_as_they_were(spark, small):
    """Columns named like those that the operators add."""
    import corpus_pipeline

    named = {"kept": F.lit("yes"), "Score": F.lit(7), "masked_text": F.lit("m"), "lang_pred": F.lit(1.5), "component_id": F.lit("c")}
    docs = load(spark, small, "documents").withColumns(named).persist()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small)
        assert out.schema.simpleString() == docs.schema.simpleString()
        same = [c for c in docs.columns if name != "personal_data" or c not in ("text", "n_chars")]
        assert out.count() > 0 and out.select(same).exceptAll(docs.select(same)).isEmpty()


def test_pipeline_keeps_clean_documents_once(spark, small, odd_docs, no_docs):
    import corpus_pipeline

    docs = load(spark, small, "documents")
    labels = load(spark, small, "labels")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.5 * sizes[0]
    packed = corpus_pipeline.run(spark, small)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
    bad = labels.where("quality = 0").join(packed, "doc_id", "left_semi").count()
    assert bad <= 0.2 * labels.where("quality = 0").count()
    for table in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, table, small).count()
