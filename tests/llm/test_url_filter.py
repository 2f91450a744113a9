"""The URL automaton against regular expressions."""

import random
import re

from cyclewise.llm import jobs, url_filter
from cyclewise.llm.url_filter import Automaton

SCHEMA = "page_id long, url string, html string, Host string, rule int"


def plain(rule: str) -> re.Pattern:
    """The regular expression of a rule over host, boundary and path."""
    host, slash, path = rule.partition("/")
    part = lambda s: "".join({"*": "[^#]*", "?": "[^#]"}.get(c, re.escape(c)) for c in s)
    return re.compile(rf"(?s)[^#]*\.{part(host)}#{part(slash + path)}.*")


def test_automaton_equals_regular_expressions():
    rng = random.Random(3)
    piece = lambda letters, most: "".join(rng.choice(letters) for _ in range(rng.randint(0, most)))
    rules = [piece("ab.*?é", 5) + rng.choice(["", "/" + piece("ab/*?é", 4)]) for _ in range(60)]
    urls = ["." + piece("ab.é漢", 8) + "#" + rng.choice(["", "/" + piece("ab/é\n漢", 300 if i % 9 == 0 else 9)]) for i in range(400)]
    found = Automaton.of(rules).matches([u.encode() for u in urls])
    for i, rule in enumerate(rules):
        expected = plain(rule)
        assert found[:, i].tolist() == [bool(expected.fullmatch(u)) for u in urls], rule


def test_verdicts_by_rule_and_pattern(spark):
    cases = {
        "http://Example.NET/en/1?x": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/EN/1": ("a.example.net", "/EN/1", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
        "http://m.example.com/de": ("m.example.com", "/de", None, "allow"),
        "http://big-casino.example.com/en/": ("big-casino.example.com", "/en/", None, "block"),
        "http://big-casino.org/fr/#a": ("big-casino.org", "/fr/", "org/fr/", "allow"),
        "http://news.example.com/casino": ("news.example.com", "/casino", None, "allow"),
        "http://uploads-x.example.com/": ("uploads-x.example.com", "/", None, "allow"),
        "x://y://z?q": ("y:", "//z", None, "allow"),
        "no scheme/net/": ("", "", None, "allow"),
        "http://?http://a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://a.org/fr/" + "x" * 300_000: ("a.org", "/fr/" + "x" * 300_000, "org/fr/", "allow"),
    }
    rows = [(i, u, None, "h", 1) for i, u in enumerate(cases)]
    rows += [rows[0], (None, "http://a.net/", None, None, None)]
    got = url_filter.judged(spark.createDataFrame(rows, SCHEMA).repartition(3), jobs.URL_RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        expected = ("a.net", "/", "net/", "block") if r.page_id is None else list(cases.values())[r.page_id]
        assert (r.host, r.path, r.rule, r.verdict) == expected
        assert r.pattern == ("*casino*" if r.page_id == 6 else None)
    assert url_filter.judged(spark.createDataFrame([], SCHEMA), jobs.URL_RULES).count() == 0
    assert {r.verdict for r in url_filter.judged(spark.createDataFrame(rows, SCHEMA), [], []).collect()} == {"allow"}


def test_longest_rule_wins_then_the_first(spark):
    rules = [("block", "a.b/"), ("allow", "*.b/"), ("block", "b/xy")]
    pages = spark.createDataFrame([(1, "http://a.b/"), (2, "http://c.b/"), (3, "http://b/xyz"), (4, "http://a.b/xyz")], "page_id long, url string")
    got = {r.page_id: r.rule for r in url_filter.judged(pages, rules, []).collect()}
    assert got == {1: "a.b/", 2: "*.b/", 3: "b/xy", 4: "a.b/"}
