import re

from sparkwright.llm.html_text import main_text, page_main_text, page_texts

PROSE = "This is the story of a man who was in the town and it had been with them for all of the years"


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar">
      <header><p>{PROSE}</p></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
      <div class="cookie-notice">{PROSE}</div><div class="page sidebar-left"><main>
      <article><header><h1>Title &amp; more</h1></header><p>Short.</p><p><b>{PROSE}<br>next&nbsp;line
      <p>%%% junk ### &amp;amp;</p><table><tr><td>cell<td>two</table>
      <p class="advert">{PROSE}</p><form>{PROSE}</form><aside>{PROSE}</aside>
      <p>See <a href="x">this longer linked title</a></p>
      <ul><li><a href=1>one</a><li><a href=2>two</a><li><a href=3>three</a></ul><p>End.</p></article>
      <section id="comments"><article><p>{PROSE}</p></article></section></main></div>
      <footer>&copy; {PROSE}</footer></body></html>"""
    assert main_text(page).split("\n") == ["Title & more", "Short.", PROSE + " next line", "%%% junk ### &amp;", "cell", "two",
                                           "See this longer linked title", "End."]


def test_block_rules_without_article_element():
    page = (f"<div><a href=1>Home</a> <a href=2>News</a></div><div>Login now</div><h1>Heading</h1><p>{PROSE}</p><p>Brief.</p>"
            f"<p>{PROSE}</p><div>x</div><div><a href=3>Next story about something else</a></div><div>Contact</div>")
    assert main_text(page).split("\n") == ["Heading", PROSE, "Brief.", PROSE, "x"]


def test_pages_in_languages_without_known_stop_words():
    russian = "Старый дом стоял на берегу реки, и каждое лето туда приезжали дети из соседнего города"
    chinese = "老房子坐落在河边，每年夏天孩子们都会从邻近的城市来到这里，" * 3
    for prose in (russian, chinese):
        page = f"<div><a href=1>{prose}</a></div><p>{prose}</p><p>{prose}</p><div><a href=2>{prose}</a></div>"
        assert main_text(page).split("\n") == [prose, prose]


def test_rules_find_the_article_without_its_tag(spark, sf001):
    pages = [r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").select("html").collect()]
    same = [main_text(re.sub(r"(</?)(article|main)\b", r"\1div", page)) == main_text(page) for page in pages]
    assert sum(same) >= 0.9 * len(pages)


def test_long_blocks_without_stop_words_are_no_prose():
    keywords = "Shoes Boots Sandals Trainers Slippers Loafers Brogues Clogs Moccasins Pumps Heels Wellingtons Espadrilles"
    assert main_text(f"<div>{keywords}</div><div><h1>Title</h1><p>{PROSE}</p></div>") == f"Title\n{PROSE}"


def test_broken_markup_and_empty_pages():
    assert main_text(None) == main_text("") == main_text("<p>  </p>") == main_text("<script>x") == ""
    assert main_text(f'<article><p title="a>b">{PROSE}<!-- gone --></article>') == PROSE
    assert main_text(f"<article>a < b &lt; c {PROSE}") == f"a < b < c {PROSE}"
    assert main_text("<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000 + "</article>") == "deep"


def test_rows_of_pages(spark, sf0001):
    rows = [(1, None, None, 5), (2, "u", f"<article>{PROSE} é</article>", 6), (2, "u", f"<article>{PROSE} é</article>", 6)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, n_chars int")
    got = sorted(tuple(r) for r in page_texts(pages).fillna("-", ["url"]).collect())
    assert got == [(1, "-", "", 0)] + [(2, "u", PROSE + " é", len(PROSE) + 2)] * 2
    assert page_texts(pages.limit(0)).count() == 0
    assert page_main_text(spark, sf0001).where("n_chars > 0").count() == spark.read.parquet(f"{sf0001}/pages.parquet").count()
