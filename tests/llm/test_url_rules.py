import itertools
import re
from collections import Counter

from sanitas.llm.url_rules import judge_urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("example.com", "/de/ok", "allow"), ("a.example.com", "/", "block"), ("ample.com", "/", "block"), ("example.com", "/de/", "block"),
]


def judged(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
    path = m[2] if m else ""
    fit = [r for r in RULES if host and (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fit, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_equals_trying_every_rule(spark):
    hosts = ["net", "example.net", "EXAMPLE.net", "x.example.net", "xample.net", "example.com", "a.example.com", "b.a.example.com",
             "a-b.example.com", "a.exampleX.com", "fr.org", "org", "example.com.", "example.com:80", "", "a..net", "É.net", "net-a"]
    paths = ["", "/", "/en/1", "/de/x", "/de/ok?x=/en/", "/fr/#a", "?a://b.net/", "/en"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "example.net/en/", "://net/", "a\nb://x.net/\n", "mailto:x@y.net", "http://net/" + "x" * 100_000]
    urls += ["http://many.example.net/en/"] * 500
    rows = [(None if i == 5 else i, u, "x", "y") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string, key string").repartition(7)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    want = Counter((r[0], *judged(r[1])) for r in rows)
    assert Counter(map(tuple, judge_urls(pages, rules, "allow").collect())) == want
    assert judge_urls(pages.limit(0), rules, "allow").count() == 0
    assert judge_urls(pages, rules.limit(0), "allow").where("rule is not null or verdict != 'allow'").count() == 0
