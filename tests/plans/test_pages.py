"""Tests for the page parsers. Each case pairs a synthetic page with its expected listing values."""

import json

import pytest

from flatlake.plans.pages.site_a.listing import parse_site_a
from flatlake.plans.pages.site_b import is_apartment, parse_site_b
from tests.support import DAY, detail_pages, executed_plan

SAMPLE_DESCRIPTION = (
    "Светлая квартира с видом на сад, после ремонта, рядом школа и тихий двор."
)


def make_embedded_ad_html(ad, body=""):
    return f'{body}<script id="__NEXT_DATA__">{json.dumps({"props": {"pageProps": {"ad": ad}}})}</script>'


def make_breadcrumbs_html(*names):
    return f"<ol>{''.join(f'<li><a>{name}</a></li>' for name in names)}</ol>"


def make_jsonld_html(**fields):
    return f'<script type="application/ld+json">{json.dumps({"@type": "RealEstateListing", **fields})}</script>'


def make_attribute_html(label, value, css_class="flex"):
    return f'<div class="{css_class}"><p>{label}</p><span>{value}</span></div>'


SITE_A_CASES = {
    "empty page": (
        "",
        {
            "listing_id": "https://x.example/p",
            "currency": "USD",
            "negotiable": 0,
            "date_scraped": DAY,
        },
    ),
    "value after the label": (
        "<p>Этаж: 4 из 9</p><p>Этажность дома:9</p>",
        {"floor": 4, "total_floors": 9},
    ),
    "value beside the label": (
        "<dt>Этаж:</dt><dd><b>1</b><b>2</b></dd>",
        {"floor": 12},
    ),
    "value beside the label's wrapper": (
        "<div><b>Ремонт</b></div><div>Свой</div>",
        {"renovation": "Свой"},
    ),
    "a lone label hides the other form": (
        "<p>Этаж: 4</p><div><p>Этаж</p></div>",
        {"floor": None},
    ),
    "next label when one can't be read": (
        "<p>Год сдачи: 2020</p><p>Год постройки: давно</p>",
        {"build_year": 2020},
    ),
    "ceiling in centimetres": ("<p>Высота потолков: 270</p>", {"ceiling_height": 2.7}),
    "ceiling in decimetres": ("<p>Высота потолков: 30,5</p>", {"ceiling_height": 3.05}),
    "implausible ceiling": ("<p>Высота потолков: 8</p>", {"ceiling_height": None}),
    "unclear answers": (
        "<p>Меблирована: частично</p><p>Комиссионные: 3%</p>",
        {"furnished": 0, "commission": 1},
    ),
    "local currency": ("<p>889 000 000 СУМ</p>", {"price": 889e6, "currency": "UZS"}),
    "currency sign first": ("<p>€ 1 200,5</p>", {"price": 1_200.5, "currency": "EUR"}),
    "dots between digit groups": ("<p>1.234.567 сум</p>", {"price": 1.234}),
    "no-break space between digits": (
        "<p>70&nbsp;000 руб</p>",
        {"price": None, "currency": "RUB"},
    ),
    "known region": (
        make_breadcrumbs_html("Главная", "Продажа - Столица", "Пызмазар", "Foo"),
        {"region": "Capital City", "district": "Foo"},
    ),
    "region is the last crumb": (
        make_breadcrumbs_html("Foo", "Столица"),
        {"region": "Capital City", "district": None},
    ),
    "unknown region": (
        make_breadcrumbs_html("O’z", "Foo") + make_breadcrumbs_html("A", "B", "C"),
        {"region": "B", "district": "C"},
    ),
    "district without crumbs": (
        "<span>Тихий РАЙОН</span>",
        {"region": None, "district": "Тихий РАЙОН"},
    ),
    "today by the fetch in UTC": (
        "<p>Опубликовано<b>Сегодня в 13:26</b></p>",
        {"published_date": "02/05/2026"},
    ),
    "yesterday": ("<p>published Yesterday</p>", {"published_date": "01/05/2026"}),
    "impossible day": (
        "<p>Опубликовано 31 апреля 2026 г.</p>",
        {"published_date": "31/04/2026"},
    ),
    "unknown month": ("<p>Published 3 foo 2026</p>", {"published_date": "03/01/2026"}),
    "no date": ("<p>Опубликовано Недавно\nвчера</p>", {"published_date": "Недавно"}),
    "tags": (
        "<li>Рядом есть: парковка, Парк,, Озеро\nкафе</li>",
        {"nearby": "Park, , Озеро", "amenities": None},
    ),
    "badges": (
        "<h4>Бизнес-пользователь</h4><p>ДОГОВОРНАЯ</p>",
        {"seller_type": "private", "negotiable": 1},
    ),
    "words in prose are no badges": (
        f"<p>{SAMPLE_DESCRIPTION} Агент, договорная</p>",
        {"seller_type": None, "negotiable": 0},
    ),
    "short marked description": (
        f'<p data-cy="ad_description">Коротко</p><p id="adDescription">{SAMPLE_DESCRIPTION[:30]}</p><p>{SAMPLE_DESCRIPTION}</p>',
        {"description": SAMPLE_DESCRIPTION[:30]},
    ),
    "longest plain block": (
        f"<div>{SAMPLE_DESCRIPTION * 3}<ul></ul></div><p>70000 {SAMPLE_DESCRIPTION * 2}</p><p>A{SAMPLE_DESCRIPTION}</p><p>B{SAMPLE_DESCRIPTION}</p>",
        {"description": f"A{SAMPLE_DESCRIPTION}"},
    ),
    "embedded values come first": (
        make_embedded_ad_html(
            {
                "id": 17,
                "price": {"value": 5},
                "params": [{"key": "Этаж", "value": {"label": "2"}}],
            },
            "<p>9 сум</p><p>Этаж: 4</p>",
        ),
        {"listing_id": "17", "price": 5.0, "currency": "USD", "floor": 2},
    ),
    "the page fills embedded gaps": (
        make_embedded_ad_html(
            {
                "price": {"value": None, "currency": "EUR"},
                "description": " ",
                "params": [
                    {"key": "Этаж", "value": {"label": "2"}},
                    {"key": "Этаж", "value": None},
                ],
                "location": {"district": {"name": ""}, "city": {"name": "Пызмазар"}},
            },
            f"<p>Этаж: 4</p><p>{SAMPLE_DESCRIPTION}</p>{make_breadcrumbs_html('Столица')}",
        ),
        {
            "currency": "USD",
            "description": SAMPLE_DESCRIPTION,
            "floor": 4,
            "region": "Capital City",
            "district": "Pyzmazar",
        },
    ),
    "embedded values of the wrong shape": (
        make_embedded_ad_html(
            {"price": "free", "params": {"a": 1}, "location": [7]}, "<p>9 сум</p>"
        ),
        {"price": 9.0, "currency": "UZS", "region": None},
    ),
    "broken JSON": (
        '<p>9 сум</p><script id="__NEXT_DATA__">{"props": {</script>',
        {"price": 9.0},
    ),
}

SITE_B_CASES = {
    "empty page": ("", {"listing_id": "p", "currency": None, "negotiable": None}),
    "first valid listing block": (
        '<script type="application/ld+json">[{</script><script type="application/ld+json">[]</script>'
        + make_jsonld_html(offers={"price": "64 000"}, datePosted="5 Iyun 2026")
        + make_jsonld_html(offers={"price": 1, "priceCurrency": "USD"}),
        {"price": 64_000.0, "currency": None, "published_date": "05/06/2026"},
    ),
    "address": (
        make_jsonld_html(
            address={
                "addressRegion": " POYTAXT  shahri",
                "addressLocality": "Foo  tumani",
            }
        ),
        {"region": "Capital City", "district": "Foo tumani"},
    ),
    "unknown month": (
        make_jsonld_html(datePosted="5 kuz 2026"),
        {"published_date": None},
    ),
    "visible fallbacks": (
        make_jsonld_html(
            offers={"price": "1.250.000", "priceCurrency": "USD"}, description=""
        )
        + '<meta content=" a &amp; b" name="description"><h2>1 250 000 <b>so\'m</b></h2>',
        {"price": 1_250_000.0, "currency": "UZS", "description": " a & b"},
    ),
    "the last fact with a value wins": (
        make_attribute_html("Xonalar soni:", "2")
        + make_attribute_html("Xonalar soni", "3", "inline-flex")
        + make_attribute_html("Xonalar soni", " "),
        {"rooms": 3},
    ),
    "not a fact row": (
        make_attribute_html("Xonalar soni", "2", "flexible"),
        {"rooms": None},
    ),
    "unit in the label": (
        make_attribute_html("Maydoni: (m²)", "54,5 m²"),
        {"total_area_m2": 54.5},
    ),
    "list under its heading": (
        "<section><div><h3><b>Sharoitlari</b></h3></div><p>Wi-Fi,, wifi, Sauna</p></section>",
        {"amenities": "Internet, Sauna"},
    ),
    "list too far from its heading": (
        "<section><div><div><h3><b>Sharoitlari</b></h3></div></div><p>Wi-Fi</p></section>",
        {"amenities": None},
    ),
}


def parse_cases(parser, pages_df, vocabulary, cases):
    return dict(
        zip(cases, parser(pages_df, vocabulary).coalesce(1).collect(), strict=True)
    )


@pytest.fixture(scope="module")
def site_a_rows(spark, vocabulary):
    pages_df = detail_pages(
        spark, "site_a", *(html for html, _ in SITE_A_CASES.values())
    )
    return parse_cases(parse_site_a, pages_df, vocabulary, SITE_A_CASES)


@pytest.fixture(scope="module")
def site_b_rows(spark, vocabulary):
    pages_df = detail_pages(
        spark, "site_b", *(html for html, _ in SITE_B_CASES.values())
    )
    return parse_cases(parse_site_b, pages_df, vocabulary, SITE_B_CASES)


@pytest.mark.parametrize("case", SITE_A_CASES)
def test_parses_site_a(site_a_rows, case):
    _, expected = SITE_A_CASES[case]
    assert {name: site_a_rows[case][name] for name in expected} == expected


@pytest.mark.parametrize("case", SITE_B_CASES)
def test_parses_site_b(site_b_rows, case):
    _, expected = SITE_B_CASES[case]
    assert {name: site_b_rows[case][name] for name in expected} == expected


def test_filtering_parsed_pages_evaluates_udf_once_without_shuffle(spark, vocabulary):
    plan = executed_plan(
        parse_site_b(detail_pages(spark, "site_b", ""), vocabulary).filter(
            is_apartment()
        )
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_duplicate_json_keys_use_last_value_in_new_session(spark, vocabulary):
    ad_html = make_embedded_ad_html({"id": "first"}).replace(
        '"first"', '"first", "i18n": {"k": 1, "k": 2}, "id": "last"'
    )
    assert (
        parse_site_a(detail_pages(spark.newSession(), "site_a", ad_html), vocabulary)
        .first()
        .listing_id
        == "last"
    )
    jsonld_html = make_jsonld_html(description="first").replace(
        '"first"', '"first", "image": 1, "image": 2, "description": "last"'
    )
    assert (
        parse_site_b(
            detail_pages(spark.newSession(), "site_b", jsonld_html), vocabulary
        )
        .first()
        .description
        == "last"
    )


def test_decodes_all_html_entities_in_meta_description(spark, vocabulary):
    html = '<meta name="description" content="&Dcy;ом &numero;5 &#150; 3 xona">'
    assert (
        parse_site_b(detail_pages(spark, "site_b", html), vocabulary)
        .first()
        .description
        == "Дом №5 – 3 xona"
    )
