"""The pages in these tests are made up."""

from rollcall.llm.main_text import main_text
from rollcall.llm.url_filter import judge_urls

PAGES = "page_id bigint, url string, html string, text string, host string, bad boolean"


def pages(spark, rows):
    return spark.createDataFrame([(k, r[0], r[1], "x", "y", r[2] if len(r) > 2 else None) for k, r in enumerate(rows)], PAGES)


def test_main_text_leaves_out_the_rest_of_the_page(spark):
    shell = (
        '<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href="/">Home</a><li><a>News</a></ul></nav>'
        "<div class=ad>Buy one now.</div><article><h1>A &amp; B</h1>{}</article><div class=comments><p>I liked it a lot.</p></div>"
        "<footer>&copy; all rights.</footer><script>var t='</p>';</script></body></html>"
    )
    body = "<p><b>First  <i>words</i>\n of it.<br><p>Second part &lt;here&gt; with some more words.</p>"
    long = "".join(f"<p>Part {k} of a long story goes on.</p>" for k in range(3000))
    found = main_text(pages(spark, [("u", shell.format(body)), ("u", shell.format(long)), (None, None), ("v", ""), ("w", "<p"), ("u", shell.format(body))])).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[0] == texts[5] == "A & B\nFirst words of it.\nSecond part <here> with some more words."
    assert texts[1].count("\n") == 3000
    assert texts[2] == texts[3] == ""
    assert all(r.n_chars == len(r.text) for r in found)
    assert main_text(pages(spark, [])).count() == 0


def test_a_head_without_end_tag_hides_no_text(spark):
    article = "<article><h1>Some title</h1><p>First words of it, and some more of them.</p><p>Second part with some more words.</p></article>"
    starts = ["<html><head><title>T</title><body>", "<head><meta charset=utf-8><style>p{}</style>", "<html><head><title>T</title></head><body>"]
    found = main_text(pages(spark, [("u", start + article) for start in starts])).collect()
    assert {r.text for r in found} == {"Some title\nFirst words of it, and some more of them.\nSecond part with some more words."}


def test_longest_rule_wins_and_odd_urls_are_allowed(spark):
    urls = ["http://A.NET/x?q", "https://b.example.net/en/1", "http://xnet/", "ftp://example.com/de/#a", "http://example.com/dex", "no scheme", None, "http://m.org/fr/", "x://h?a/b", "http://h#/a"]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages(spark, [(u, "") for u in urls])).collect()}
    assert [found[k] for k in range(len(urls))] == [
        ("a.net", "/x", "net/", "block"),
        ("b.example.net", "/en/1", "example.net/en/", "allow"),
        ("xnet", "/", None, "allow"),
        ("example.com", "/de/", "example.com/de/", "block"),
        ("example.com", "/dex", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("m.org", "/fr/", "org/fr/", "allow"),
        ("h", "", None, "allow"),
        ("h", "", None, "allow"),
    ]
    assert judge_urls(pages(spark, [])).count() == 0


def test_templates_learn_from_labelled_pages(spark):
    rows = [(f"http://h.info/win/{k}", "", True) for k in range(30)] + [(f"http://h.info/news/{k}", "", False) for k in range(30)]
    rows += [(f"http://h.info/tags/{chr(97 + k // 26)}{chr(97 + k % 26)}/x", "", True) for k in range(80)]
    rows += [("http://h.info/win/999", "", None), ("http://h.info/news/999", "", None), ("http://h.info/tags/zz/x", "", None), ("http://h.info/about", "", None)]
    found = {r.path: r.verdict for r in judge_urls(pages(spark, rows), rules=(), label="bad").collect()}
    assert [found[p] for p in ("/win/999", "/news/999", "/tags/zz/x", "/about")] == ["block", "allow", "block", "allow"]


def test_without_labels_templates_learn_from_words_in_urls(spark):
    # In one section most names hold an unwanted word, in the other one few do.
    word = lambda k, every: "Casino-" if k % every else ""
    name = lambda k: f"{chr(97 + k // 26)}{chr(97 + k % 26)}x"
    urls = [f"http://h.info/win/{word(k, 10)}{name(k)}" for k in range(60)]
    urls += [f"http://h.info/news/{'' if word(k, 10) else 'casino-'}{name(k)}" for k in range(60)]
    urls += [f"http://free-bets.info/{k}" for k in range(20)] + [f"http://alphabets.info/{k}" for k in range(20)]
    found = judge_urls(pages(spark, [(u, "") for u in urls])).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {*range(60), *range(120, 140)}
    assert {r.verdict for r in judge_urls(pages(spark, [(u, "") for u in urls]), unwanted=()).collect()} == {"allow"}


def test_rules_speak_for_their_own_branch_alone(spark):
    urls = [f"http://example.com/de/{k}" for k in range(40)] + [f"http://example.com/{chr(97 + k // 26)}{chr(97 + k % 26)}x/{k}" for k in range(80)]
    found = judge_urls(pages(spark, [(u, "") for u in urls])).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(40))


def test_wildcards_do_not_depend_on_the_number_of_pages(spark):
    for names in (20, 80):
        # Each section has many pages, so its name tells something; only one of them is blocked.
        rows = [(f"http://h.info/s{chr(97 + k // 26)}{chr(97 + k % 26)}/{page}", "", k > 0 or None) for k in range(names) for page in range(10)]
        found = judge_urls(pages(spark, rows), rules=(), label="bad").collect()
        assert {r.page_id for r in found if r.verdict == "allow"} == set(range(10))
