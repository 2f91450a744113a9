"""Repetition rules against plain code; quality and language on held-out texts."""

import random
from collections import Counter

import pytest

from cyclewise.llm import language, quality, repetition
from cyclewise.sources.tables import load


def plain_repetition(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words by definition."""
    split = lambda t: [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in t).split(" ") if w]
    words = split(text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    inside = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 5)}
    lines = text.split("\n")
    again = sum(bool(split(x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(inside)


def test_counts_equal_plain_code():
    draw = random.Random(8)
    for _ in range(1500):
        text = "".join(draw.choices(["a", "b", "é", " ", " ", " ", "\n", "\t", "#", "<", "\x1c", " "], k=draw.randint(0, 80)))
        out = repetition.measure(text.encode())
        expected = plain_repetition(text)
        assert out[:5] == expected, repr(text)
        assert out[5] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


def test_repetitive_texts_are_not_kept():
    words = [f"w{i}" for i in range(400)]
    kept = lambda t: repetition.measure(t.encode())[6]
    assert kept(" ".join(words))
    assert not kept(" ".join(words[:200] + words[:50]))
    assert not kept("\n".join(" ".join(words[i : i + 4]) for i in (0, 4, 8, 12) for _ in range(9)))


def test_votes_reveal_which_labellers_are_right():
    """Votes drawn with known accuracies: the estimates come close without any labels."""
    draw = random.Random(9)
    right = [0.95, 0.9, 0.85, 0.9, 0.95, 0.8, 0.9, 0.85]
    truth = [draw.random() < 0.8 for _ in range(6000)]
    votes = [tuple((1 if good else -1) * (1 if draw.random() < p else -1) for p in right) for good in truth]
    counts = Counter(votes)
    model = quality.VoteModel(list(counts), list(counts.values()))
    assert all(abs(a - b) < 0.04 for a, b in zip(model.accuracies.values(), right))
    assert sum((model.good(v) > 0.5) == t for v, t in zip(votes, truth)) > 0.97 * len(truth)


def test_quality_agrees_with_labels_it_never_saw(spark, medium):
    scored = quality.quality(load(spark, medium, "documents"))
    known = load(spark, medium, "labels").where("quality is not null")
    rows = scored.join(known, "doc_id").select("kept", "quality").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.1 * len(bad)


#: Clean sentences, made up for the test.
UNSPACED = {
    "。": ["春天来了", "孩子们在公园里跑步", "老师给学生讲了一个故事", "我们明天去北京看朋友", "图书馆里有许多新书", "火车在下午三点到达", "昨天晚上下了一场大雨", "科学家发现了一种新的植物"],
    "": ["เด็กเล่นในสวน", "วันนี้อากาศดีมาก", "ครูสอนนักเรียนที่โรงเรียน", "เราไปตลาดตอนเช้า", "แม่ทำอาหารอร่อย", "รถไฟมาถึงตอนบ่าย", "เขาอ่านหนังสือทุกวัน", "ฝนตกหนักเมื่อคืน"],
}


@pytest.mark.parametrize("share", [0.02, 0.3, 0.8])
def test_clean_texts_without_spaces_are_good(spark, medium, share):
    draw = random.Random(12)
    docs = load(spark, medium, "documents").select("doc_id", "text")
    n = int(docs.count() * share / (1 - share))
    clean = []
    for i in range(n):
        mark, sentences = draw.choice(list(UNSPACED.items()))
        lines = ["".join(s + mark for s in draw.sample(sentences, 4)) for _ in range(draw.randint(3, 30))]
        clean.append((-1 - i, "\n".join(lines)))
    scored = quality.quality(docs.union(spark.createDataFrame(clean, docs.schema))).cache()
    new = [r["label_chance"] > 0.5 and r["kept"] for r in scored.where("doc_id < 0").collect()]
    assert len(new) == n and sum(new) >= 0.95 * n
    known = scored.join(load(spark, medium, "labels").where("quality is not null"), "doc_id").collect()
    right = [(r["label_chance"] > 0.5) == (r["quality"] == 1) for r in known]
    assert sum(right) >= 0.97 * len(right)


@pytest.mark.parametrize("module", [quality, language])
def test_samples_are_bounded_without_ids(spark, monkeypatch, module):
    """Rows without an id are drawn like others, and many copies of one row count once."""
    monkeypatch.setattr(quality, "SAMPLE", 50)
    monkeypatch.setattr(language, "PER_LANGUAGE", 50)
    fitted = []
    fit = module.hashed.fit
    monkeypatch.setattr(module.hashed, "fit", lambda texts, *rest: fitted.append(len(texts)) or fit(texts, *rest))
    texts = [f"number {i} of many plain sentences" for i in range(2000)] + ["the same sentence again"] * 500
    module.train(spark.createDataFrame([(None, t, "en") for t in texts], "doc_id long, text string, lang string"))
    assert 2 * 20 <= fitted[0] <= 2 * 100  # each text and one line of it


def test_words_are_measured_in_characters():
    word_length = quality.LABELLERS.index("word_length")
    assert quality.votes("достопримечательность предпринимательство".encode())[word_length] == quality.ABSTAIN
    assert quality.votes("собака бежит домой".encode())[word_length] == quality.GOOD
    assert quality.votes(("x" * 40).encode())[word_length] == quality.BAD


def test_languages_of_held_out_documents(spark, medium):
    docs = load(spark, medium, "documents")
    out = language.languages(docs).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert len(out) > 150 and sum(r["lang_pred"] == r["lang"] for r in out) >= 0.95 * len(out)
    assert all(0 <= r["score"] <= 1 for r in out)


def test_many_languages_share_the_sample(spark, monkeypatch):
    """Each of 300 made-up languages has its own letters; one has only very long texts."""
    rng = random.Random(8)
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 900)]
    words = lambda i: "".join(rng.choices([*letters[3 * i : 3 * i + 3], " "], k=rng.randint(20, 60)))
    rows = [(i * 100 + j, words(i) * (2000 if i == 7 else 1), f"l{i}") for i in range(300) for j in range(40 if i else 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(8)
    fitted, fit = [], language.hashed.fit
    monkeypatch.setattr(language.hashed, "fit", lambda texts, *rest: fitted.extend(texts) or fit(texts, *rest))
    model = language.train(df)
    assert model.languages == sorted({f"l{i}" for i in range(300)})
    assert len(fitted) <= 2 * language.SAMPLE and max(map(len, fitted)) <= 4 * language.EXCERPT


def test_odd_rows(odd_docs, no_docs):
    n = odd_docs.count()
    rows = {r["doc_id"]: r for r in language.languages(odd_docs).collect()}
    assert [rows[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and rows[3]["lang_pred"] == "en"
    assert language.languages(no_docs).count() == 0
    scored = quality.quality(odd_docs).collect()
    assert len(scored) == n and not any(r["kept"] for r in scored if r["doc_id"] in (0, 1, 2))
    assert quality.quality(no_docs).count() == 0
    counted = {r["doc_id"]: r for r in repetition.repetition(odd_docs).collect()}
    assert counted[0]["n_words"] == counted[2]["n_words"] == 0 and counted[6]["n_words"] == 40_001
    assert repetition.repetition(no_docs).count() == 0


@pytest.mark.parametrize("add", [lambda d: language.with_language(d, language.LanguageModel([], None)), lambda d: quality.with_quality(d, quality.train(d))])
def test_columns_named_like_results_are_replaced(add, odd_docs):
    names = [c.lower() for c in add(odd_docs).columns]
    assert len(names) == len(set(names)) and {"doc_id", "text", "lang", "source"} <= set(names)
