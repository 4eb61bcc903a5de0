"""Tests for HTML and URL parsing. The markup is synthetic, and much of it is intentionally malformed."""

import random
from urllib.parse import urljoin

from pyspark.sql.functions import array, col, transform

from flatlake.functions import markup, urls
from flatlake.functions.outline import Outline, outline
from tests.brute_force import tree
from tests.support import check_cases


def hrefs(page):
    return transform(
        markup.extract_start_tags(page, "a"),
        lambda tag: markup.extract_attribute(tag, "href"),
    )


def describe_elements(spark, pages):
    """Return each element's tag, class, space-joined text, parent tag and next sibling tag, keyed by page."""
    page = Outline("outline")
    element_summaries = transform(
        page.elements,
        lambda element: array(
            element["tag"],
            element["attributes"]["class"],
            page.spaced_text(element),
            page.parent(element)["tag"],
            page.next_sibling(element)["tag"],
        ),
    )
    df = spark.createDataFrame([(text,) for text in pages], "html string")
    return dict(
        df.withColumn("outline", outline(col("html"), ["class"]))
        .select("html", element_summaries)
        .collect()
    )


def test_extracts_attributes_across_syntax_variants(spark):
    cases = {
        '<a href="1"><A HREF=\'2\'><a\nhref = 3 class=x><a href><a name="top">': [
            "1",
            "2",
            "3",
            "",
            None,
        ],
        """<a data-href="no" title="href='no' >" hreflang=no href="yes" href="later">""": [
            "yes"
        ],
        '<abbr href="no"><img alt="<a href=no>"> a < b <a href="?a=1&amp;b=2&copy=3">': [
            "?a=1&b=2&copy=3"
        ],
        "": [],
    }
    check_cases(spark, hrefs, cases)


def test_ignores_links_in_comments_scripts_and_truncated_tags(spark):
    cases = {
        '<!-- <a href="no"> --><script>"<a href=no>"</script><style><a href=no></STYLE><a href=yes>': [
            "yes"
        ],
        '<a href="yes"><!-- <a href="no">': ["yes"],
        '<a href="yes"><a href="cut': ["yes"],
    }
    check_cases(spark, hrefs, cases)


def test_entities_are_decoded_once_and_only_when_complete(spark):
    cases = {
        "a&amp;amp;b": "a&amp;b",
        "&#1044;&#x1F3E0;&nbsp;&apos;&sol;": "Д🏠\N{NO-BREAK SPACE}'/",
        "&#0;&#xD800;&#99999999999;&#xFFFFFFFFFFFFFFFFFF;": "\N{REPLACEMENT CHARACTER}"
        * 4,
        "&numero;&Dcy;&#150;&#x80;&#129;&#x00000000041;": "№Д\N{EN DASH}€\x81A",
        # Inside an attribute, the HTML standard doesn't treat the "&not" in "&nothing;" as an entity.
        "& &; &nothing; &#; &#xZ;": "& &; &nothing; &#; &#xZ;",
    }
    check_cases(spark, markup.decode_entities, cases)


def test_extracts_script_texts_by_attribute(spark):
    cases = {
        '<script>a</script><script id="x">"<b>"</script><p id="x">b</p><script id=x>cut': [
            '"<b>"',
            "cut",
        ]
    }
    check_cases(spark, lambda page: markup.extract_script_texts(page, "id", "x"), cases)


def test_only_strict_json_is_parsed(spark):
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} more',
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        "",
        "[1]",
        None,
    ]
    cases = {
        ' {"a": 1} ': "1",
        '{"a": "\\u0414"}': "Д",
        '{"a": null}': None,
    } | dict.fromkeys(invalid_inputs)
    check_cases(
        spark,
        lambda text: markup.extract_json_text(markup.parse_json(text), "a"),
        cases,
    )


def test_very_long_pages_do_not_overflow_the_regex_stack(spark):
    page = f'<p title="{"x" * 200_000}" {"a=b " * 20_000}>{"<b>t</b>" * 50_000}<a {"c=d " * 20_000}href=end>'
    check_cases(spark, hrefs, {page: ["end"]})


def test_outline_matches_stdlib_parser_on_malformed_html(spark):
    fragments = [
        *"<div> </div> <P> </p> <span> </SPAN> <br> <img/> <b/> </i> <!--<p>--> &amp; &nbsp; text 1<2".split(),
        *[
            " ",
            " два слова ",
            '<div class="a>b">',
            "<p CLASS='x &lt; y'>",
            "<script>if (a<b) '</p>'</script>",
        ],
        *["<STYLE>p>b{}</script></style>", "<styled>"],
    ]
    rng = random.Random(7)
    pages = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]

    def summarize_element(element):
        sibling_tag = next((sibling.tag for sibling in element.later_siblings()), None)
        return [
            element.tag,
            element.attributes.get("class"),
            element.text(" "),
            element.parent.tag,
            sibling_tag,
        ]

    assert describe_elements(spark, pages) == {
        page: [summarize_element(element) for element in tree.parse(page).inside()]
        for page in pages
    }


def test_outline_handles_deep_nesting_and_truncated_tag(spark):
    page = "<div>" * 5_000 + 'deep<span class="cu'
    elements = describe_elements(spark, [page])[page]
    assert len(elements) == 5_000
    assert {element[2] for element in elements} == {"deep"}


def test_outline_handles_oversized_numeric_character_reference(spark):
    text = f"&#{'9' * 5_000};"
    page = f'<p class="{text}">{text}</p>'
    assert describe_elements(spark, [page])[page] == [["p", text, text, None, None]]


def test_resolve_url_matches_urljoin(spark):
    origin = "https://site.example"
    links = [
        "/a/b/",
        "a/b",
        "//other.example/a",
        "http://other.example/a",
        "./a/../b/.",
        "/../a/..",
        "/a/.b#c/../d",
    ]
    check_cases(
        spark,
        lambda href: urls.resolve_url(href, origin),
        {link: urljoin(origin, link) for link in links},
    )


def test_extracts_ids_from_urls(spark):
    check_cases(
        spark,
        urls.token_id,
        {"/f-IDa1.html-IDb2.html": "a1", "/f-ID.html": "/f-ID.html", None: None},
    )
    check_cases(
        spark,
        urls.slug_id,
        {"https://x.example/a/b//?c=/d#e/f": "b", "https://x.example": ""},
    )
