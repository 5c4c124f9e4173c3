"""Main texts of small made-up pages."""

from cardmill.llm.main_text import extract, main_texts

SHELL = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body class="menu-open">
<nav><ul><li><a href="/">Home page link</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy &amp; buy</div>
<div id="cookie-notice">We use cookies</div>{}<aside>Side</aside><div class="sidebar-2">More side text</div>
<section class="comments"><p>{}</p></section><form><p>Your name</p></form><footer>&copy; us</footer></body></html>"""


def test_article_with_odd_markup():
    html = SHELL.format("<article><h1>Head &amp;\n line</h1><p><b>Bold<br><p>One &lt;two&gt;\t three</p><p>a <i>b</i>c"
                        "<div class='share'>Tweet</div><ul><li>x<li>y</ul></article>", "First! " * 90)
    assert extract(html) == "Head & line\n\nBold\n\nOne <two> three\n\na bc\n\nx\n\ny"
    assert extract(html[:html.index("</article>")]) == extract(html)


def test_pages_cut_off_inside_a_tag():
    for end in ("<a href=http://example.com/" + "a" * 10_000, '<a title="' + "b" * 10_000, "<script " + "c " * 10_000, "<!" * 10_000,
                "<a " * 100_000, "<b '" * 99_999):
        assert extract("<p>Hello</p>" + end) == "Hello"
    assert extract('<p>One <b title="x>two</b></p><p>three</p>') == "One two\n\nthree"
    assert extract("<div>" * 50_000 + "<p>deep</p>") == "deep"


def test_wrappers_that_look_like_boilerplate_keep_the_article():
    story = "<h1>Head</h1><p>{}</p><div class='share'>Tweet</div>".format("story " * 20)
    text = "Head\n\n" + ("story " * 20).strip()
    beside = "<div class='sidebar'><p>Side text</p></div><div class='related'><article><p>Another story</p></article></div>"
    for tag in ("article", "main", "div"):
        post = f"<{tag}>{story}</{tag}>"
        page = SHELL.format(f"<div class='layout has-sidebar'>{post}{beside}</div>", "First! " * 90)
        assert extract(page) == text
        assert extract(page.replace("<nav>", "<form id='page'><nav>").replace("<form><p>Your name</p></form>", "")
                       .replace("</body>", "</form></body>")) == text
        assert extract(SHELL.format(post + beside, "First! " * 90)) == text


def test_articles_split_over_containers_stay_whole(spark):
    first, second = ("first " * 30).strip(), ("second " * 17).strip()
    split = f"<section class='intro'><p>{first}</p></section><section class='more'><p>{second}</p></section>"
    titled = f"<div class='post-title'><h1>Head</h1></div><div class='post-body'><p>{first}</p></div>"
    pages = {
        "split": (SHELL.format(f"<div class='post'>{split}</div>", "c"), f"{first}\n\n{second}"),
        "titled": (SHELL.format(titled, "c"), f"Head\n\n{first}"),
        "articles": (SHELL.format(split.replace("section", "article"), "c"), f"{first}\n\n{second}"),
        "declared": (SHELL.format(f"<div><article><p>{first}</p></article></div><div class='x'><h2>Topics</h2><p>{second}</p></div>", "c"), first),
    }
    expected = {f"http://{host}.example.com/{i}": text for host, (_, text) in pages.items() for i in range(3)}
    rows = [(url, pages[url.split("/")[2].split(".")[0]][0]) for url in expected]
    # Most posts of this host have one part.
    for i in range(9):
        parts = split if i == 0 else split[:split.index("<section class='more'>")]
        rows.append((f"http://short.example.com/{i}", SHELL.format(f"<div class='post'>{parts}</div><div>May 3</div>", "c")))
        expected[rows[-1][0]] = f"{first}\n\n{second}" if i == 0 else first
    got = main_texts(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.url: r.text for r in got} == expected


def test_pages_agree_per_host(spark):
    post = SHELL.format('<div class="box-{}"><div class="post"><h2>T</h2><p>{}</p></div></div><div class="extra"><p>{}</p></div>', "c")

    def page(*parts):
        head, *rest = post.replace("p{}", "p{ }").split("{}")
        return head + "".join(str(a) + b for a, b in zip(parts, rest, strict=True))

    rows = [(i, "https://A.example.com/x", page(i, "story " * 20, "other " * 3), "old") for i in range(5)]
    rows.append((5, "http://a.example.com:80/y", page(9, "tiny", "other " * 30), "old"))
    rows += [(6, None, None, "old"), (7, "nonsense", "", "old"), (8, "http://b.example.com", "just text < 3 &eacute;", "old")]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id int, url string, html string, text string")).collect()}
    assert got == {**{i: "T\n\n" + ("story " * 20).strip() for i in range(5)}, 5: "T\n\ntiny", 6: "", 7: "", 8: "just text < 3 é"}
