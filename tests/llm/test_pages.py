"""Main text of made-up web pages."""

from weir.llm.html_blocks import text_blocks
from weir.llm.page_text import extract_page_text


def test_blocks_of_broken_markup():
    html = "<p>a <b>b<p>c&amp;d\n e<br>f</b></i><script>x='</p>'</script><ul><li>g<li>h</ul><!-- <p>no</p> --> 1 < 2 <img src='>'>end"
    assert [b.text for b in text_blocks(html)] == ["a b", "c&d e f", "g", "h", "1 < 2", "end"]


def test_marked_and_deduced_page_parts(spark):
    page = "<html><head><title>t</title></head><body><div class='top'>Our site</div><div class='links'>One</div><div class='text'><p>Own {0}</p><p>Always</p></div><div class='comments'>Bad</div><footer>f</footer></body>"
    marked = "<nav>n</nav><article><header><h1>T&eacute;</h1></header><p>x  y</p><div class='ad'>buy</div></article><p>after</p>"
    rows = [(i, "http://a.example/%d" % i, page.format("word " * (i + 5)), 1) for i in range(6)]
    rows += [(10, "http://b.example", marked, 1), (11, None, None, 1), (12, "bad url", "", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in extract_page_text(pages).collect()}
    for i in range(6):
        assert got[i] == f"Own {('word ' * (i + 5)).strip()}\nAlways"
    assert (got[10], got[11], got[12]) == ("Té\nx y", "", "")
    assert extract_page_text(pages.limit(0)).count() == 0


def test_layout_names_do_not_hide_the_article(spark):
    article = "<h1>Title</h1><h2 id='related-work'>Related work</h2><h2 id='comments'>Comments</h2><p>Text</p>"
    pages = [
        f"<body class='single-post has-sidebar'><article>{article}</article></body>",
        f"<body class='sidebar'><article class='post comments-open'>{article}</article></body>",
        f"<main><div class='widget'><article>{article}</article></div></main>",
        f"<div class='widget'>w<main class='comments'>{article}<div class='comments'>c</div></main></div>",
    ]
    rows = [(i, f"http://{i}.example", html) for i, html in enumerate(pages)]
    got = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["Title\nRelated work\nComments\nText"] * 4


def test_only_the_exact_name_marks_the_main_part(spark):
    pages = [
        "<header class='main-header'>Site</header><div class='content'><p>Own</p></div>",
        "<header id='main'>Site</header><ul class='main-menu-items'><li>Own</ul>",
        "<div>Site</div><div role='main'><p>Own</p></div>",
    ]
    rows = [(i, f"http://{i}.example", html) for i, html in enumerate(pages)]
    got = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in got] == ["Own"] * 3


def test_template_inside_articles(spark):
    page = "<body class='postid-{0}'><div>Our site</div><article id='post-{0}'><h1>Title {1}</h1><p>Own {1}</p><div class='x'>Join our club</div></article></body>"
    # Six articles and ten copies of a seventh.
    rows = [(i, f"http://a.example/{i}", page.format(i, min(i, 6))) for i in range(16)]
    got = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Title {min(i, 6)}\nOwn {min(i, 6)}" for i in range(16)}


def test_template_of_a_part_that_few_pages_have(spark):
    page = "<body class='postid-{0}'><div class='top'>Our site</div><div class='links'>One</div><div class='text'>Own {0}</div>{1}</body>"
    extra = "<div class='x'>Join our club</div><div class='y'>Win a prize</div>"
    rows = [(i, f"http://a.example/{i}", page.format(i, extra if i < 4 else "")) for i in range(30)]
    got = extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Own {i}" for i in range(30)}


def _texts(spark, rows):
    return {r.page_id: r.text for r in extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_comments_teasers_and_compound_names(spark):
    # Made-up pages; comments and teasers are articles of their own.
    asides = [
        "<div id='comments'><article class='comment-body'><p>First!</p></article></div>",
        "<section class='comments-area'><article><p>First!</p></article></section>",
        "<div class='related'><article><h3>Teaser</h3></article></div>", "<div class='related-posts'><article><h3>Teaser</h3></article></div>",
        "<div class='cookie-banner'>We use cookies</div>", "<div class='comment_list'><p>First!</p></div>",
    ]
    rows = [(i, f"http://{i}.example", f"<body><article><h1>Title</h1><p>Text</p></article>{aside}</body>") for i, aside in enumerate(asides)]
    rows += [(i + 10, f"http://{i}.test", f"<body><div class='post has-comments comments-open'><h1>Title</h1><p>Text</p></div>{aside}</body>") for i, aside in enumerate(asides)]
    assert set(_texts(spark, rows).values()) == {"Title\nText"}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div class='text'><h1>Title</h1><p>Some text</p></div></body>"
    assert set(_texts(spark, [(i, f"http://a.example/{i}", page) for i in range(8)]).values()) == {"Title\nSome text"}


def test_a_single_text_on_all_pages_is_template(spark):
    page = "<body><div class='x'>The Daily Example</div><div class='text'><h1>Title {0}</h1><p>Own {0}</p></div></body>"
    got = _texts(spark, [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)])
    assert got == {i: f"Title {i}\nOwn {i}" for i in range(8)}
