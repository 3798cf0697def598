import itertools
import math

from votedelta.llm import url_filter as uf

RULES = [uf.Rule("net/", "block"), uf.Rule("example.net/en/", "allow"), uf.Rule("example.com/de/", "block"), uf.Rule("org/fr/", "allow")]


def test_segmentation_is_the_best_of_all():
    word = {w: math.log(p) for w, p in {"a": .1, "news": .2, "new": .1, "paper": .2, "spa": .1, "per": .1, "sp": .05}.items()}
    for name in ("newspaper", "anewspaperx", "q", "newnew"):
        splits = [[name[i:j] for i, j in itertools.pairwise([0, *cut, len(name)])]
                  for k in range(len(name)) for cut in itertools.combinations(range(1, len(name)), k)]
        value = lambda parts: sum(word.get(p, -9.0 * len(p)) for p in parts)
        found = uf.segment(name, word, -9.0)
        assert "".join(found) == name and value(found) == max(map(value, splits))


def test_rules_and_odd_urls(spark):
    # Made-up addresses.
    cases = {
        "http://Sub.Example.NET/en/x?q": ("sub.example.net", "/en/x", "example.net/en/", "allow"),
        "https://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
        "http://a.net?x": ("a.net", "", None, None),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, None),
        "x://b.org/fr/1://y": ("b.org", "/fr/1://y", "org/fr/", "allow"),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://É.net/a": ("É.net", "/a", "net/", "block"),
    }
    rows = [(i, u, "<p>news paper</p>", "clash") for i, u in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    out = uf.judge(pages, RULES).collect()
    assert len(out) == len(rows)
    for r in out:
        host, path, rule, verdict = list(cases.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert uf.judge(pages.where("false"), RULES).count() == 0


def test_words_of_blocked_hosts_decide_elsewhere(spark):
    rows = [(i, f"http://{w}shop.{end}/{p}/{i}", "casino shop garden news", ) for i, (w, end, p) in enumerate(
        [("casino", "net", "play")] * 20 + [("garden", "org", "fr")] * 20 + [("casino", "info", "play"), ("garden", "info", "fr")])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in uf.judge(pages, RULES).collect()}
    assert found[40] == "block" and found[41] == "allow"
