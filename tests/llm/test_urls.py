"""Rules by host and path, and decisions that follow redirects."""

from __future__ import annotations

from vigilo.llm import urls

PAGES = "page_id long, url string, html string, verdict string, component string"


def judged(spark, pages, aliases):
    rows = [(i, url, "", "x", "y") for i, url in enumerate(pages)]
    got = urls.judge(spark.createDataFrame(rows, PAGES), spark.createDataFrame(aliases, "a string, b string")).collect()
    return [tuple(r)[1:] for r in sorted(got, key=lambda r: r.page_id)]


def test_rules(spark):
    pages = {
        "http://Sub.Example.NET/x?q=/en/": ("sub.example.net", "/x", "net/", "block"),
        "https://example.net/en/1#top": ("example.net", "/en/1", "example.net/en/", "allow"),
        "x://a.example.com/de/": ("a.example.com", "/de/", "example.com/de/", "block"),
        "x://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://a.org/fr/?x": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://É.org?x=http://b.net/": ("É.org", "", None, "allow"),
        "b.net/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "line\nbreak://h\n.net/p\nq#": ("h\n.net", "/p\nq", "net/", "block"),
    }
    assert judged(spark, pages, []) == list(pages.values())


def test_decisions_follow_aliases(spark):
    pages = ["http://a.x/1", "http://a.x/2", "http://a.x/3", "http://b.org/fr/1", "http://a.x/4", "http://a.x/1"]
    aliases = [
        ("http://a.x/1", "http://hub.x/"), ("http://hub.x/", "http://bad.net/"),  # a blocked alias two steps on
        ("http://a.x/2", "http://bad.net/2"), ("http://bad.net/2", "http://example.net/en/2"),  # blocked and allowed
        ("http://b.org/fr/1", "http://bad.net/9"), (None, "http://a.x/3"), ("http://a.x/4", "http://a.x/4"),
    ]
    assert [r[3] for r in judged(spark, pages, aliases)] == ["block", "allow", "allow", "allow", "allow", "block"]


def test_links_in_pages(spark):
    html = [
        '<LINK href="http://c/1" rel="canonical">', "<link rel=canonical href=http://c/2><p>", "<meta http-equiv='refresh' content='0; url=http://c/3'>",
        '<link rel="icon" href="http://c/4">', None, "",
    ]
    pages = spark.createDataFrame([(i, f"u{i}", h, "", "") for i, h in enumerate(html)] + [(9, None, html[0], "", "")], PAGES)
    assert sorted(map(tuple, urls.canonical_links(pages).collect())) == [("u0", "http://c/1"), ("u1", "http://c/2"), ("u2", "http://c/3")]


def test_copies_of_an_article_share_their_verdict(spark):
    pages = [  # made up for this test
        ("http://bad.net/1", "<p>One</p>"), ("http://a.x/2", "<p>Two</p>"), ("http://a.x/3", "<article> </article>"), ("http://a.x/4", None),
        ("http://bad.net/5", "<article>Same</article>"), ("http://a.x/6", "<article>Same</article>"), ("http://example.net/en/7", ""),
    ]
    table = spark.createDataFrame([(i, *page) for i, page in enumerate(pages, 1)], "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in urls.judge(table, urls.shared_articles(table)).collect()}
    assert verdicts == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "block", 6: "block", 7: "allow"}
