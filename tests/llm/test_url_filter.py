import math
import re
from collections import Counter

import pytest
import xxhash

from mercato.llm.url_filter import ALPHABET, ORDER, judge


def verdicts(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host", "1 as score")
    return {r.page_id: r for r in judge(pages).collect()}


def test_hosts_paths_and_rules(spark):
    cases = [
        (None, "", "", None), ("", "", "", None), ("no scheme/en/", "", "", None),
        ("http://WWW.Example.COM/en/1?q#f", "www.example.com", "/en/1", "www.example.com/en/"),
        ("x://a.example.com/en/", "a.example.com", "/en/", "example.com/en/"),
        ("x://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("x://example.com", "example.com", "", None), ("x://a.com?x=/", "a.com", "", None),
        ("x://a.net/es/b://c", "a.net", "/es/b://c", "net/es/"), ("x://É.net/fr/\n", "É.net", "/fr/\n", "net/fr/"),
        ("x://com/EN", "com", "/EN", "com/"), ("x://a.net/es", "a.net", "/es", None),
    ]
    found = verdicts(spark, [c[0] for c in cases])
    for k, (_, host, path, rule) in enumerate(cases):
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        if rule:
            assert found[k].verdict == ("block" if rule in ("example.com/en/", "net/es/", "net/fr/") else "allow")
        assert found[k].verdict in ("allow", "block")


def test_model_judges_by_spelling(spark):
    learnt = [f"https://news{k}.site.com/weather/{k}" for k in range(60)] + [f"https://bets{k}.site.net/es/casino-{k}" for k in range(60)]
    new = [f"https://news.site.org/weather/{k}" for k in range(9)] + [f"https://bets.site.org/es/casino-{k}" for k in range(9)]
    found = verdicts(spark, learnt + new)
    assert [found[k].verdict for k in range(120, 138)] == ["allow"] * 9 + ["block"] * 9
    assert all(math.isfinite(r.score) for r in found.values())


def plain_scores(urls, sides):
    """Mean log ratio per character of each URL by a plain recursive model, for URLs with their rule's verdict or None."""
    def places(url):
        text = " " * ORDER + re.sub("[^!-~]", "~", re.sub("[0-9]", "0", url.lower()))
        return [text[k: k + ORDER + 1] for k in range(len(text) - ORDER)]

    counts = {"allow": Counter(), "block": Counter()}
    for url, side in zip(urls, sides):
        if side and not held_out(url):
            for place in places(url):
                for k in range(ORDER + 1):
                    counts[side][place[-k - 1:]] += 1
                    counts[side]["after", place[-k - 1:-1]] += 1

    def probability(side, gram):
        below = probability(side, gram[1:]) if len(gram) > 1 else 1 / ALPHABET
        return (counts[side][gram] + 5 * below) / (counts[side]["after", gram[:-1]] + 5)

    ratio = lambda place: math.log(probability("allow", place) / probability("block", place))
    return [sum(map(ratio, places(url))) / len(places(url)) for url in urls]


def held_out(url):
    digest = xxhash.xxh64(url.encode(), seed=42).intdigest()
    return (digest - (digest >> 63 << 64)) % 5 == 0


def test_scores_are_those_of_a_plain_markov_model(spark):
    urls = [f"https://news{k}.site.com/Weather/{k * k}" for k in range(30)]
    urls += [f"https://bets{k}.site.net/es/casino-{k}" for k in range(30)] + ["https://b\u00e9ts.org/\U0001F600?x", "x"]
    found = verdicts(spark, urls + urls[:1])
    for k, score in enumerate(plain_scores(urls, ["allow"] * 30 + ["block"] * 30 + [None] * 2)):
        assert found[k].score == pytest.approx(score, abs=1e-9)
    assert found[len(urls)].score == found[0].score


def test_a_very_long_url_is_judged(spark):
    found = verdicts(spark, ["https://a.org/" + "weather-" * 125_000, "https://a.com/weather", "https://a.net/es/casino"])
    assert found[0].verdict == "allow" and math.isfinite(found[0].score)


def test_without_examples_all_is_allowed(spark):
    assert {r.verdict for r in verdicts(spark, ["x://a.org/", "x://b.org/", "x://b.org/"]).values()} == {"allow"}
    assert verdicts(spark, []) == {}
