"""Main text of pages whose parts are known. All pages are made up."""

import random
from html import escape

import pytest

from kirastat.llm.main_text import extract_main_text, main_text
from tests.llm.samples import words

PARAGRAPHS = [" ".join(words(n, n)) + ", and so on." for n in (40, 3, 90, 25)]
AROUND = ["<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li></ul></nav>", "<header><p>Site name, slogan</p></header>",
          "<aside><p>Read this too, and that, and that</p></aside>", "<div class='sidebar wide'><p>Popular, now, here</p></div>",
          "<div class=\"ad\">Buy this, now, here, for less</div>", "<div id=cookie-notice><p>We use cookies, many.</p></div>",
          "<form><label>Your name, please</label><input><select><option>one, two</select></form>",
          "<section class='comments'><article class='comment'><p>First comment, great, nice, good.</p></article></section>",
          "<script>var t = '</p><p>no, text, here';</script>", "<style>p { color: red }</style>", "<!-- <p>a comment, in, markup</p> -->",
          "<footer><p>&copy; Some company, some street, some town</p></footer>", "<div><a href='/x'>Link, one</a> <a href='/y'>Link, two</a></div>"]


@pytest.mark.parametrize("seed", range(40))
@pytest.mark.parametrize("container", ["<article>{}</article>", "<div class='post-body'>{}</div>", "<main><div>{}</div></main>"])
def test_only_the_article_is_left(seed, container):
    r = random.Random(seed)
    around = r.sample(AROUND, len(AROUND))
    cut = r.randint(0, len(around))
    title = "A title & more <here>"
    body = f"<h1>{escape(title)}</h1>" + "".join(f"<p>{escape(x)}" + "</p>" * r.randint(0, 1) for x in PARAGRAPHS)
    inner = r.choice(["", AROUND[2], AROUND[4], AROUND[8]])
    page = "<!DOCTYPE html><html><head><title>No</title></head><body class='has-sidebar'>" + "".join(around[:cut]) + \
           container.format(body + inner) + "".join(around[cut:]) + "</body></html>" * r.randint(0, 1)
    assert main_text(page) == "\n\n".join([title, *PARAGRAPHS])


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("  \n ", ""), ("no markup at all", "no markup at all"), ("3 < 5 &amp; 6 &gt; 5", "3 < 5 & 6 > 5"),
    ("<article><p>a&nbsp;&#98;\n\t c<br>d</p><p> </p><p><b>e<p>f</article>", "a b c d\n\ne\n\nf"),
    ("<article><ul><li>one<li>two</ul><table><tr><td>x<td>y</table></article>", "one\n\ntwo\n\nx\n\ny"),
    ("<P CLASS='lead'>Upper <A HREF='x'>case</A> tags, here</P>", "Upper case tags, here"),
    ("<article><p>cut off<scr", "cut off"), ("<article><p>kept</p><script>never closed <p>x</p>", "kept"),
    ("<nav><p>only a menu</p></nav>", "")])
def test_odd_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<", "<a ", "<!--", "<div>x", "<p>x", "<b>", "<li><b>", "&", "<a href=\"", "</b>", "<table><p>", "<script>", "=\"'>"])
def test_long_broken_pages_take_linear_time(piece):
    main_text(piece * 200_000)


def test_other_columns_stay(spark):
    rows = [(1, "<p>some words</p>", "old", 5), (None, None, None, None), (1, "<p>some words</p>", "old", 5)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string, n_chars int")
    got = extract_main_text(pages)
    assert got.columns == pages.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(1, rows[0][1], "some words", 5)] * 2 + [(None, None, "", None)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
