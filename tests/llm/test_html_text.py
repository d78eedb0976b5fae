"""Main text of made-up pages."""

from lakeforge.llm.html_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="with-sidebar">
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies. Accept, or leave.</div>
<article><h1>Fish &amp; chips</h1><p><b>First   line
goes on.<br><p>Short.</p><p>A <a href="#">link</a> inside, caf&eacute;.</p><form>Your mail: <input></form>
<section id="comments"><p>Great article, thanks a lot, I liked it very much!</p></section></article>
<aside>Read this too.</aside><footer>&copy; someone, somewhere.</footer>"""


def test_article_without_what_lies_beside_it():
    assert main_text(PAGE) == "Fish & chips\nFirst line goes on.\nShort.\nA link inside, café."


def test_page_without_a_marked_article():
    page = "<body><ul><li>x</li><li>y</li></ul><div>" + "<p>" + "A long sentence, with much to say. " * 9 + "</p>" * 1 + "<p>Then less, though.</p></div></body>"
    text = main_text(page)
    assert text.startswith("A long sentence") and text.endswith("Then less, though.") and "x" not in text.split("\n")


STORY = "A long sentence, with much to say, and then some more of it. " * 5


def test_story_beside_a_small_article():
    page = f"<body><div><p>{STORY}</p><p>{STORY}</p></div><article><p>Read on</p></article></body>"
    assert main_text(page) == "\n".join([STORY.strip()] * 2)


def test_short_blocks_of_an_article():
    page = f"<body><div>Some other text.</div><article><h1>Title</h1><section><p>{STORY}</p></section><ul><li>one</li></ul></article></body>"
    assert main_text(page) == f"Title\n{STORY.strip()}\none"


def test_class_words_lower_but_do_not_remove():
    for name in ("content with-sidebar", "widget", "story social"):
        page = f"<body><div class='{name}'><p>{STORY}</p></div></body>"
        assert main_text(page) == STORY.strip()
    page = f"<body><div class='content with-sidebar'><p>{STORY}</p><div class='share'>Share, like.</div><p>{STORY}</p></div><div class='sidebar'><p>{STORY}</p></div></body>"
    assert main_text(page) == "\n".join([STORY.strip()] * 2)


def test_short_blocks_between_those_of_a_story():
    page = f"<body><ul><li>Home</li></ul><div><p>{STORY}</p><ul><li>one thing without any marks</li><li>two</li></ul><p>{STORY}</p></div><ol><li>Imprint</li></ol></body>"
    assert main_text(page) == f"{STORY.strip()}\none thing without any marks\ntwo\n{STORY.strip()}"


COMMENT = "I read this twice, and I must say, it is great! " * 20


def test_long_comments_beside_or_inside_a_short_story():
    for name in ("comments", "commentList", "reader-comments"):
        comments = f"<section class='{name}'><article><p>{COMMENT}</p></article><p>{COMMENT}</p></section>"
        for page in (f"<article><h1>Fire</h1><p>It is out.</p></article>{comments}", f"<article><h1>Fire</h1><p>It is out.</p>{comments}</article>",
                     f"<div><h1>Fire</h1><p>It is out.</p></div>{comments}"):
            assert main_text(f"<body>{page}</body>") == "Fire\nIt is out."


def test_notices_and_adverts_by_class():
    for name in ("adBox", "cookieNotice", "ad-slot", "site-notice", "adbox"):
        assert main_text(f"<body><div class='{name}'><p>{COMMENT}</p></div><article><p>It is out.</p></article></body>") == "It is out."
    assert main_text(f"<body><div class='shadow-box adapted'><p>{STORY}</p></div></body>") == STORY.strip()


def test_headline_in_the_header_of_an_article():
    page = f"<body><header><h2>Site name</h2></header><article><header><h1>Fire</h1></header><p>{STORY}</p></article></body>"
    assert main_text(page) == f"Fire\n{STORY.strip()}"
    page = f"<body><article><div class='entry-header'><h1>Fire</h1></div><p>{STORY}</p></article></body>"
    assert main_text(page) == f"Fire\n{STORY.strip()}"


def test_teasers_in_further_articles():
    teaser = "<article><h3>Flood</h3><p>Read on, it is wet.</p></article>"
    assert main_text(f"<body><main>{teaser}<article><h1>Fire</h1><p>{STORY}</p></article>{teaser}</main></body>") == f"Fire\n{STORY.strip()}"


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p>only <i>text"), (3, "u", "<p>only <i>text")], "page_id long, url string, html string")
    assert sorted((r.page_id, r.text) for r in extract_main_text(pages).collect()) == [(1, ""), (2, ""), (3, "only text"), (3, "only text")]
    assert extract_main_text(pages.limit(0)).count() == 0
