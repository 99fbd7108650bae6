from lakecurate.llm import page_text as p

MENU = "<nav><ul><li><a href='/'>Home</a></li></ul></nav>"


def page(body, menu=MENU):
    return f"<!DOCTYPE html><html><head><title>T</title><script>if (a<b) 'x</p>'</script></head><body>{menu}{body}"


def texts(spark, pages, **options):
    rows = [(i, url, html, "host") for i, (url, html) in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {row.page_id: row for row in p.main_text(frame, **options).collect()}
    assert all(row.n_chars == len(row.text) and row.url == rows[i][1] for i, row in got.items())
    return [got[i].text for i in range(len(rows))]


def host_texts(*bodies):
    """Texts of pages that share a wrapper."""
    pages = [p.parse(page(body)) for body in bodies]
    wrapper = p.infer(pages)
    return [p.extract(found, wrapper) for found in pages]


def test_articles_without_their_surroundings(spark):
    article = ("<div class='ad'>Buy</div><article><h1>One &amp; two</h1><p><b>First\n  line<br>next"
               "<p>Second&nbsp;&lt;b&gt; &am</p><aside>See also</aside><ul><li>a<li>b</ul><form>Mail <input></form>"
               "<div class='user-comments'><p>Nice!</p></div></article><footer>&copy; us</footer></body></html>")
    want = "One & two\nFirst line next\nSecond <b> &am\na\nb"
    cut = page(article)[:page(article).index("Second") + 3]
    found = texts(spark, [("http://a.com/1", page(article)), ("http://a.com/2", page(article)), ("http://a.com/3", cut),
                          ("http://A.com/4", page("<article>Short</article>")), ("http://a.com/5", ""), (None, None),
                          ("http://b.com/1", page(article))])
    assert found == [want, want, "One & two\nFirst line next\nSec", "Short", "", "", want]


def test_region_of_pages_without_an_article_element(spark):
    body = "<div id='top'>Our site</div><div class='box'><h2>Head {0}</h2><p>Text {0} goes on and on here.</p>{1}</div>"
    pages = [(f"http://c.com/{i}", page(body.format(i, "<p>More.</p>" * i))) for i in range(5)]
    found = texts(spark, pages, group_pages=50)
    assert found == [f"Head {i}\nText {i} goes on and on here." + "\nMore." * i for i in range(5)]


def test_wrapper_has_slots_repeats_and_options():
    pages = [p.parse(f"<ul>{items}</ul>{rest}") for items, rest in
             (("<li>a</li>", ""), ("<li>b</li><li>c</li>", "<p>x</p>"), ("<li>a</li>", ""))]
    assert p.infer(pages).pattern() == "<#page><ul>(<li>*</li>)+</ul>(<p>x</p>)?</#page>"


def test_deep_long_and_unbalanced_pages(spark):
    deep = "<div>" * 3000 + "core" + "</div>" * 3000
    long = "<p>" + "word " * 200_000 + "</p>"
    stray = "<article><p class=\"x>a < b</p></i></article>"
    found = texts(spark, [("http://d.com/", deep), ("http://e.com/", long), ("http://f.com/", stray)])
    assert found[0] == "core" and len(found[1]) == 999_999
    assert texts(spark, [("http://g.com/", "<article>a < b</article>")]) == ["a < b"]


def test_host_with_two_templates():
    assert host_texts("<article><p>One.</p></article>", "<div><p>Two.</p></div>", "<main><p>Three.</p></main>") == [
        "One.", "Two.", "Three."]


def test_text_beside_the_largest_part_stays():
    long = "<h2>Lead</h2><div><p>" + "Much text. " * 500 + "</p></div>"
    assert host_texts(long, "<section><p>Short page.</p></section>") == [
        "Lead\n" + ("Much text. " * 500).strip(), "Short page."]


def test_class_names_that_only_mention_asides():
    text = "<p>Text of the page.</p>"
    assert host_texts(
        f"<div class='content has-sidebar'>{text}</div>", f"<div id='page' class='no-sidebar'>{text}</div>",
        f"<div class='article-header'><h1>Head</h1></div><div>{text}</div>", f"<div class='sidebar'>{text}</div>",
        f"<article><header><h1>Head</h1></header>{text}</article>",
        f"<div class='site-header'>Site</div><div>{text}</div><div class='sidebar-left'>More</div>") == [
        "Text of the page.", "Text of the page.", "Head\nText of the page.", "Text of the page.",
        "Head\nText of the page.", "Text of the page."]


def test_fixed_text_of_a_site_needs_no_telling_name():
    body = "<div class='x'><ul><li>Home<li>About us</ul></div><div class='y'><h3>Facts</h3><p>Text {0}.</p></div><p>Made here</p>"
    assert host_texts(*[body.format(i) for i in range(6)]) == [f"Facts\nText {i}." for i in range(6)]
    assert host_texts(*[body.format(1)] * 6) == ["Home\nAbout us\nFacts\nText 1.\nMade here"] * 6


def test_text_beside_an_article_stays_and_site_text_inside_goes():
    body = "<p>Lead {0}.</p><article><h1>Head {0}</h1><p>Much text {0}.</p><div class='x'>Printed in {1}</div></article>"
    assert host_texts(*[body.format(i, "Lisbon") for i in range(6)]) == [
        f"Lead {i}.\nHead {i}\nMuch text {i}." for i in range(6)]
    assert host_texts(*[body.format(i, i) for i in range(6)])[5] == "Lead 5.\nHead 5\nMuch text 5.\nPrinted in 5"
