import time

from monthwise.llm.main_text import extracted, main_text
from tests.llm.rows import prose

BODY = [prose(i, 40) + "." for i in range(4)]


def test_article_without_the_rest():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies &amp; more</div><article><h1>Head &amp;\n line</h1><p>" + BODY[0] + "<p>Short.</p>"
        "<aside>See also</aside><script>var x = '</p>';</script><form><label>Mail</label></form><p>" + BODY[1] + "</p>"
        "<div id=comments><p>" + BODY[2] + "</p></div></article><footer>&copy;</footer></body></html>"
    )
    assert main_text(page) == "\n".join(["Head & line", BODY[0], "Short.", BODY[1]])


def test_page_without_article_element():
    menu = "<ul>" + "".join(f"<li><a href=/{i}>item {i}</a></li>" for i in range(12)) + "</ul>"
    page = f"<body>{menu}<div><h2>Head</h2><p>{BODY[0]}</p><p>{BODY[1]}</p></div>{menu}</body>"
    assert main_text(page) == "\n".join(["Head", BODY[0], BODY[1]])


def test_article_split_over_sibling_elements():
    menu = "<ul>" + "".join(f"<li><a href=/{i}>item {i}</a></li>" for i in range(12)) + "</ul>"
    first = "".join(f"<p>{text}</p>" for text in BODY[:3])
    page = f"<body>{menu}<div><h2>Head</h2>{first}</div>{menu}<div><p>{BODY[3]}</p><p><a href=/x>A linked line of the article</a></p></div>{menu}</body>"
    assert main_text(page) == "\n".join(["Head", *BODY, "A linked line of the article"])


def test_wrappers_named_like_a_sidebar_keep_the_article():
    article = f"<article><h1>Head</h1><p>{BODY[0]}</p><div class=related><p>{BODY[1]}</p></div></article>"
    for start, end in (("<div class='layout right-sidebar'>", "</div>"), ("<form id=page>", "</form>"), ("<form><div id=social>", "</div></form>")):
        assert main_text(f"<body>{start}{article}<div class=comments><p>{BODY[2]}</p></div>{end}</body>") == f"Head\n{BODY[0]}"
    assert main_text(f"<body><form><div><p>{BODY[0]}</p><p>{BODY[1]}</p></div></form></body>") == f"{BODY[0]}\n{BODY[1]}"


def test_named_phrases_inside_a_line_are_left_out():
    assert main_text(f"<body><article><p>{BODY[0]} <span class=share>Share</span></p></article></body>") == BODY[0]


def test_equal_parts_all_stay():
    for start, end in (("<div>", "</div>"), ("<article>", "</article>"), ("<section>", "</section>")):
        for texts in (BODY[:2], BODY[:3], [BODY[0], BODY[1][:120]]):
            page = "<body><ul><li><a href=/>Home</a></ul>" + "".join(f"{start}<p>{text}</p>{end}" for text in texts) + "</body>"
            assert main_text(page).removeprefix("Home\n") == "\n".join(texts)


def test_teasers_beside_an_article_are_left_out():
    teasers = "".join(f"<article><a href=/{i}>Read more {i}</a></article>" for i in range(5))
    assert main_text(f"<body><article><p>{BODY[0]}</p><p>{BODY[1]}</p></article>{teasers}</body>") == f"{BODY[0]}\n{BODY[1]}"


def test_paragraphs_under_a_doubtful_name_stay():
    page = "<body><article><p>{}</p><div class='{}'><p>{}</p></div></article></body>"
    for name, left in (("social-history", True), ("notice-of-motion", True), ("social", False), ("cookie-notice", False), ("user-comments", False)):
        assert main_text(page.format(BODY[0], name, BODY[1])) == (f"{BODY[0]}\n{BODY[1]}" if left else BODY[0])
    assert main_text(page.format(BODY[0], "social-bar", "Follow us")) == BODY[0]


def test_elements_without_end_tags_take_linear_time():
    def seconds(n):
        start = time.process_time()
        assert main_text("<table>" + "<tr><td>some words<td>and more" * n).count("\n") == 2 * n - 1
        main_text("<a " * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(20_000) < 20 * max(seconds(2000), 0.05)


def test_odd_pages(spark):
    pages = [None, "", "   ", "plain words", "<p", "<![foo[x]]><p>a", "<nav>open " + BODY[0], "&#0;&bogus;<p>&nbsp;b  c", "<b>" * 3000 + "deep", "<p>" + prose(1, 50_000)]
    table = spark.createDataFrame([(i, None, page, "x") for i, page in enumerate(pages)], "page_id bigint, url string, html string, text string")
    found = {r.page_id: r for r in extracted(table).collect()}
    assert len(found) == len(pages)
    assert [found[i].text for i in (0, 1, 2, 3, 6)] == ["", "", "", "plain words", ""]
    assert found[8].text == "deep" and found[9].n_chars == len(prose(1, 50_000))
    assert extracted(table.limit(0)).count() == 0
