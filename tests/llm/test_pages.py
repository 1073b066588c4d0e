"""Extraction from made-up pages whose main text is known."""

import pytest

from cellar.llm.pages import extracted_pages, main_slot, page_templates

SHELL = """<!doctype html><html><head><title>T {i}</title><style>p{{}}</style></head><body class="home"><header><h2>Site</h2></header>
<nav><ul><li><a href="/a">Menu {i}</a></li></ul></nav><div class="cookie-notice">We use cookies</div>{main}
<aside>Popular</aside><form><label>Mail</label></form><footer>&copy; Site {i}</footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_known_texts(spark):
    body = "<h1>Title&nbsp;{i}</h1><p>First   <b>bo</b>ld &amp; more</p><ul><li>one<li>two</ul><div class='comments'><p>Nice!</p></div><p>Last {i}"
    rows, want = [], {}
    for i in range(12):
        main = (f"<article>{body}</article>" if i % 2 else f'<div class="wrap"><div class="post">{body}</div></div>').format(i=i)
        rows.append((i, f"https://{'a' if i % 2 else 'b'}.example/p{i}", SHELL.format(i=i, main=main), "x"))
        want[i] = f"Title {i}\nFirst bold & more\none\ntwo\nLast {i}"
    rows += [(20, None, None, ""), (21, "no url", "", ""), (22, "http://c.example", "just < text &lt;3", ""), (23, "http://a.example/",
             "<article><p>cut off &amp", ""), (24, "http://d.example/", "<article>" + "<p>word</p>" * 20_000, ""),
             (25, "http://a.example/", "<nav>never closed<article>kept</article>", "")]
    want |= {20: "", 21: "", 22: "just < text <3", 23: "cut off &", 24: "\n".join(["word"] * 20_000), 25: "kept"}
    out = extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(2))
    assert {r.page_id: r.text for r in out.collect()} == want


def test_no_pages(spark):
    assert extracted_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def texts_of(spark, htmls, host="host.example"):
    rows = [(i, f"https://{host}/{i}", page) for i, page in enumerate(htmls)]
    out = extracted_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    return [r.text for r in sorted(out, key=lambda r: r.page_id)]


def words(i, n):
    return " ".join(f"w{(i * 7919 + k * k) % 997}" for k in range(n))


@pytest.mark.parametrize("n", [1, 12])
@pytest.mark.parametrize("shell", [
    '<article class="post has-sidebar">{}</article>', '<main class="content no-comments">{}</main>', '<main id="sidebar-layout">{}</main>',
    '<div class="with-sidebar"><div class="post">{}</div></div>', '<div class="widget"><div><article id="post-{i}">{}</article></div></div>'])
def test_a_name_does_not_lose_the_article(spark, n, shell):
    pages = [f"<body><nav>Menu {i}</nav>{shell.replace('{i}', str(i)).format(f'<h1>T{i}</h1><p>{words(i, 60)}')}<div>end {i}</div></body>" for i in range(n)]
    assert texts_of(spark, pages) == [f"T{i}\n{words(i, 60)}" for i in range(n)]


def test_text_on_every_page_belongs_to_the_template(spark):
    offer = "<div class='x1'><p>Get our letter every week</p></div>"
    pages = [f"<div id=a><p>{words(i, 30)}</p>{offer}<p>{words(i + 50, 5)}</p></div><div id=b><p>{words(i, 3)}</p></div>" for i in range(20)]
    assert texts_of(spark, pages) == [f"{words(i, 30)}\n{words(i + 50, 5)}" for i in range(20)]
    # Few pages can't tell what is repeated, and copies of one article don't repeat anything.
    assert texts_of(spark, pages[:5])[0] == f"{words(0, 30)}\nGet our letter every week\n{words(50, 5)}"
    assert texts_of(spark, [f"<nav>{i}</nav>{pages[0]}" for i in range(20)])[3] == f"{words(0, 30)}\nGet our letter every week\n{words(50, 5)}"


def test_comments_may_outweigh_the_article(spark):
    pages = [f"<div id=top>{words(i, 2)}</div><div class=post><h1>T{i}</h1><p>{words(i, 40)}</div>"
             f"<div class=comments>{''.join(f'<div class=comment><p>{words(i + k, 30)}</div>' for k in range(5))}</div>" for i in range(12)]
    assert texts_of(spark, pages) == [f"T{i}\n{words(i, 40)}" for i in range(12)]


def test_template_of_a_host(spark):
    pages = [(f"{h}.example", f"<body><div class=ad>{words(i, 3)}</div><article><p>{words(i, 20)}</article><footer>&copy; {h}</footer>", i)
             for h in "ab" for i in range(15)]
    found = page_templates(spark.createDataFrame(pages, "host string, html string, page_id long")).collect()
    assert {r.host: r.slot for r in found} == {"a.example": ["body", "article"], "b.example": ["body", "article"]}
    assert [len(r.repeated) for r in found] == [1, 1]


def test_slots_of_nested_elements():
    sizes = {(): 100, ("div",): 97, ("div", "div.lead"): 40, ("div", "div.rest"): 57, ("section",): 3}
    assert main_slot(sizes) == ("div",)
    assert main_slot({(): 10}) == () and main_slot({}) == ()
