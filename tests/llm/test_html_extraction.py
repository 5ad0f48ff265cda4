from tableferry.llm.html_extraction import extract_main_text
from tests.helpers import assert_rows
from tests.llm.corpus import documents, random_text

BODY = random_text("body", 60)
# Synthetic HTML pages mapped to their expected main text.
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "<html><head><title>T</title></head><body> </body>": "",
    "plain  text < 3 &amp more": "plain text < 3 & more",
    "<p>a&nbsp;&lt;b&gt;\n &#233;&#x1F600; <b>bo</b>ld": "a <b> é😀 bold",
    f"&#{'9' * 5000};&#{'0' * 5000}65;&#xD800;": "\ufffdA\ufffd",
    "<p><b>first<br><p>next<p>cut <a href='x": "first\nnext\ncut",
    '<p title="a > b">one<script>x="</p><p>no"</script><!-- <p>no -->two<style>p{}': "onetwo",
    "<ul><li>1<li>2<ul><li>inner</ul><li>3</ul><table><tr><td>a<td>b": "1\n2\ninner\n3\na\nb",
    "<P>a <span class=ad>buy <span>now</span></span>b<button>Go</button> <i hidden>x</i>c": "a b c",
    f"""<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id=cookieNotice>We use</div>
    <div class="layout sidebar-left"><main><article class="post tag-social"><header><h1>Title</h1>
    </header><p>{BODY}</p><div class="ad-slot"><p>Buy</p></div><h2 id=related-work>Work</h2>
    <ul><li><a href=/x>A source</a></ul><form><p>Subscribe</p><textarea><p>no</textarea></form>
    <footer>Tags</footer></article><section id=comments><article>{random_text("comment", 200)}</article>
    </section></main><aside>More</aside></div><footer>Imprint""": f"Title\n{BODY}\nWork\nA source",
    f"""<form><div><a href=/a>One</a> | <a href=/b>Second menu entry</a></div><div><h1>Title</h1>
    <div>{BODY}</div><p style="display: none">no</p></div><div>Weather</form>""": f"Title\n{BODY}",
    f"<div class='content sidebar-right'><p>{BODY}</div><div class=sidebar>Links</div>": BODY,
    "<div class=ad>Buy</div><article></article><footer>Imprint</footer>": "",
    f"<p>Short<div id=comments><article>{BODY}</article></div>": "Short",
    f"<h1>Title</h1><p>Date<article><p>{BODY}<p>End</article>": f"Title\n{BODY}\nEnd",
    f"<div><h1>Title</h1><p>{BODY}</div><article>Teaser</article>": f"Title\n{BODY}",
    f"<div><h1>Title</h1><p>{BODY}</div>"
    + f"<div><p>Al<p>{BODY[:99]}</div>" * 9: f"Title\n{BODY}",
    f"<div><div><h1>Title</h1><p>Lead</div><div><p>{BODY}</div></div>": f"Title\nLead\n{BODY}",
    f"<section><h1>Title</h1><p>{BODY}</section><section>End</section>": f"Title\n{BODY}\nEnd",
    "<pre>x <span class=comment># why</span></pre><video><p>No video</p></video>": "x # why",
    "<div>" * 20_000 + "deep" + "</b></p>" * 20_000: "deep",
    "<p>word" * 100_000 + "<a b='" * 20_000: "\n".join(["word"] * 100_000),
}


def assert_extracts(spark, pages):
    """Check the extracted text for each (URL, HTML, expected text) tuple in ``pages``."""
    rows = [(n, url, markup) for n, (url, markup, _) in enumerate(pages)]
    result_df = extract_main_text(
        documents(spark, rows, "page_id bigint, url string, html string")
    )
    expected = [(n, text, len(text)) for n, (_, _, text) in enumerate(pages)]
    assert_rows(result_df.select("page_id", "text", "n_chars"), expected)


def test_extracts_from_markup_alone_when_url_is_null(spark):
    assert_extracts(
        spark, [(None, markup, text) for markup, text in SINGLE_PAGE_CASES.items()]
    )


def test_removes_per_host_boilerplate_without_markup_hints(spark, either_join):
    def make_page(host, n, expected_fmt=""):
        markup = f"<div id=x{n}><p>Welcome <b>here</b></div><p>{random_text(n, 9)}<div>All rights</div>"
        return (
            f"https://{host}/{n}",
            markup,
            expected_fmt.format(random_text(n, 9)) or random_text(n, 9),
        )

    pages = [make_page("BIG.example" if n % 2 else "big.example", n) for n in range(4)]
    pages += [
        make_page("small.example", n, "Welcome here\n{}\nAll rights") for n in range(2)
    ]
    assert_extracts(spark, pages)


def test_removes_article_blocks_only_if_repeated_on_nearly_all_pages(spark):
    pages = []
    for n in range(10):
        blocks = [random_text(n, 9), *["A popular quotation."] * (n < 6)]
        markup = "<article>" + "".join(
            f"<p>{block}</p>" for block in [*blocks, "Like this page!"]
        )
        pages.append((f"http://a.example/{n}", markup, "\n".join(blocks)))
    assert_extracts(spark, pages)


def test_article_duplicated_across_urls_is_not_boilerplate(spark):
    duplicates = [
        (f"http://a.example/?{n}", f"<p>{BODY}<div class=ad>{n}", BODY)
        for n in range(9)
    ]
    assert_extracts(
        spark,
        [*duplicates, duplicates[0], ("http://a.example/other", "<p>Other", "Other")],
    )
