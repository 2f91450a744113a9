"""Personal data and secrets: patterns against plain regular expressions, and what the models add.

All addresses, numbers and keys below are made up for the tests.
"""

import hashlib
import random
import re
import string

import pytest

from cyclewise.llm import personal_data, secret_scan

BASE62 = string.ascii_letters + string.digits
PIECES = ["a", "b.", "@", "1", "22", "255.", "0.", "4111111111111111", "-", " ", "+", "(", ")", "_", "x.y", "9", "é", "AKIA", "Z9", "deadbeef01", "token", "API_KEY", "=", '"', ":", "/"]


def digits(text):
    return re.sub("[^0-9]", "", text)


def luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        value = int(c) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def matches(kind, pattern, text, accept, flags=0):
    return [(kind, m.start(), m.end()) for m in re.finditer(pattern, text, flags) if accept(m)]


def plain_personal(text):
    return (
        matches("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, lambda m: True)
        + matches("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: max(map(int, m[0].split("."))) <= 255)
        + matches("card", r"[0-9]([\x20-]?[0-9])+", text, lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0])))
        + matches("phone", r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 10 <= len(digits(m[0])) <= 15)
    )


def plain_secrets(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return (
        matches("assign", assign, text, lambda m: len(m[2]) >= 6, re.I | re.A)
        + matches("access", r"AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 20)
        + matches("hex", r"[0-9a-f]+", text, lambda m: len(m[0]) >= 24)
    )


@pytest.fixture(scope="module")
def model():
    return personal_data.train()


def test_patterns_equal_plain_expressions():
    draw = random.Random(6)
    for _ in range(8000):
        text = "".join(draw.choices(PIECES, k=draw.randint(0, 25)))
        assert sorted(personal_data.patterns(text)) == sorted(plain_personal(text)), text
        assert sorted(secret_scan.find(text)[0]) == sorted(plain_secrets(text)), text


@pytest.mark.parametrize("text, found", [
    ("Ring (269) 555-3296 tonight.", [("phone", "(269) 555-3296")]),
    ("mail bob @ example.com now", [("email", "bob @ example.com")]),
    ("version 4.0 of 1999 has 12 parts and costs 7.50", []),
    ("no numbers at all, only words", []),
])
def test_model_finds_other_ways_of_writing(model, text, found):
    base, more = personal_data.find([text], model)[0]
    assert base == [] and [(k, text[a:b]) for k, a, b in more] == found


def test_numbers_that_only_look_like_cards_are_left_alone(model):
    """Numbers of sixteen digits, drawn at random for the test, in sentences that suggest a card."""
    draw = random.Random(8)
    cards = right = 0
    for _ in range(2000):
        groups = ["".join(draw.choices(string.digits, k=4)) for _ in range(4)]
        number = draw.choice(["", " ", "-", "."]).join(groups)
        text = draw.choice(["card {} and more", "pay with {} today", "order {} was sent", "from {} to the end"]).format(number)
        base, more = personal_data.find([text], model)[0]
        found = [text[a:b] for kind, a, b in base + more if kind == "card"]
        assert all(luhn(digits(f)) for f in found), text
        cards += len(found)
        right += number in found
    assert cards > 100 and right >= 0.95 * cards


def test_labels_are_learned(model):
    """Labelled sentences come back as they were labelled, apart from a few."""
    right = 0
    for line in personal_data.LABELLED:
        text = personal_data.MARKED.sub(r"\2", line)
        wanted = [m[2] for m in personal_data.MARKED.finditer(line)]
        right += [text[a:b] for _, a, b in sorted(personal_data.learned([text], model)[0], key=lambda s: s[1])] == wanted
    assert right >= 0.9 * len(personal_data.LABELLED)


def test_masking_keeps_columns_and_other_text(spark, model, odd_docs):
    docs = spark.createDataFrame([(1, "write to ann@example.org or +1 (269) 555-3296."), (2, None)], "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in personal_data.masked(docs, model=model).collect()}
    assert out == {1: "write to <EMAIL> or <PHONE>.", 2: None}
    assert personal_data.masked(odd_docs, model=model).schema == odd_docs.schema


def test_random_strings_are_found_and_public_ones_are_not():
    key = "xK9vQ2mLp7RtZ4wBn8YcD3fG"
    base, more = secret_scan.find(f"use {key} here")
    assert base == [] and more == [("entropy", 4, 4 + len(key))]
    for text in (
        "123e4567-e89b-12d3-a456-426614174000", "internationalisierungen", "2024-05-17_12-30-00-000000", "some/long/path/to/a-file_v2",
        "a" * 100_000, "ab" * 50_000, "12" * 5_000, "0123456789" * 4,
    ):
        assert secret_scan.find(text)[1] == [], text[:40]


@pytest.mark.parametrize("alphabet, length, least", [
    (BASE62, 20, 0.95), (BASE62, 24, 0.98), (BASE62, 40, 0.99), (BASE62 + "+/", 20, 0.95), (BASE62 + "+/", 40, 0.99),
    (BASE62 + "-_", 20, 0.95), (BASE62 + "-_", 32, 0.99), (BASE62 + "-_", 43, 0.99), (string.ascii_letters, 24, 0.97), (string.ascii_lowercase, 40, 0.9),
])
def test_random_tokens_are_found_without_a_key_word(alphabet, length, least):
    """Tokens drawn at random for the test, with or without digits."""
    draw = random.Random(11)
    texts = ["".join(draw.choices(alphabet, k=length)) for _ in range(2000)]
    assert sum(any(secret_scan.find(f"see {t} there")) for t in texts) >= least * len(texts)


def test_words_and_paths_are_not_random():
    for text in (
        "Geschwindigkeitsbegrenzung", "Rechtsschutzversicherungsgesellschaften", "getUserAccountBalanceFromDatabase", "anticonstitutionnellement",
        "src/main/java/org/apache/commons/lang3/StringUtils", "the-quick-brown-fox-jumps-over-the-lazy-dog", "MAX_CONNECTION_RETRY_TIMEOUT_SECONDS",
        "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    ):
        assert secret_scan.find(text)[1] == [], text
    key = "xK9vQ2mLp7RtZ4wBn8YcD3fG"  # made up
    (_, start, end), = secret_scan.find(f"services/incoming/{key}")[1]
    assert start <= 18 and end == 18 + len(key)


def test_entropy_by_counts_equals_entropy_by_definition():
    from collections import Counter
    from math import log2

    draw = random.Random(7)
    n = secret_scan.WINDOW
    for _ in range(50):
        run = "".join(draw.choices("abcdef0123", k=60))
        covered = set()
        for i in range(len(run) - n + 1):
            part = run[i : i + n]
            entropy = -sum(c / n * log2(c / n) for c in Counter(part).values())
            odd = sum(a + b in secret_scan.ODD for a, b in zip(part, part[1:]))
            if entropy >= 2.9 - 1e-9 and odd >= secret_scan.LEAST_ODD:
                covered |= set(range(i, i + n))
        assert {i for a, b in secret_scan.random_parts(run, 2.9) for i in range(a, b)} == covered


@pytest.mark.parametrize("job", [personal_data.personal_data, secret_scan.secrets])
def test_odd_rows(job, odd_docs, no_docs):
    out = job(odd_docs).collect()
    assert len(out) == odd_docs.count()
    assert all(r["base_sha256"] == hashlib.sha256(b"").hexdigest() for r in out if r["doc_id"] in (0, 1, 2))
    assert job(no_docs).count() == 0
