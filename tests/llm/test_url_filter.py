from lakecurate.llm.url_filter import PAGE_RULES, judge_urls


def by_hand(url, rules):
    """One URL against every rule, as plain string tests."""
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fit = [(len(h + p), v, h + p) for h, p, v in rules
           if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fit, default=(0, "allow", None))
    return host, path, best[2], best[1]


def test_matches_plain_string_tests(spark):
    rules = [*PAGE_RULES, ("deep.site.org", "/a/b", "block"), ("org", "/a", "allow"), ("", "", "allow")]
    urls = ["http://www.Example.com/en/1", "https://example.com/en/x?q=/en/", "http://badexample.com/en/1",
            "http://example.com", "http://example.com#/en/", "http://x.net/es/", "http://x.net/esp/", "net/es/1",
            "ftp://deep.site.org/a/bc", "http://site.org/a", "http://a.net/fr/?x://y.com/", None, "", "://",
            "http://É.COM/", "http://example.com/en/1\n2", "http://.com/", "http://com/en/"]
    rows = [(i, url, "other") for i, url in enumerate(urls)] + [(0, urls[0], "repeated"), (None, urls[1], "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    for chosen in (PAGE_RULES, rules):
        frame = spark.createDataFrame(chosen, "host string, path string, verdict string")
        got = sorted((tuple(row) for row in judge_urls(pages, frame).collect()), key=repr)
        assert got == sorted(((i, *by_hand(url, chosen)) for i, url, _ in rows), key=repr)


def test_without_rules_or_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/b")], "page_id long, url string")
    assert [tuple(row) for row in judge_urls(pages, rules).collect()] == [(1, "a.com", "/b", None, "allow")]
    assert judge_urls(pages.limit(0), rules).count() == 0
