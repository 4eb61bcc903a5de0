"""Reference page parsers over an element tree. Each public parser method produces one query's rows for one page."""

import datetime
import json
import re
from urllib.parse import urlsplit

from flatlake.schema import LISTING
from tests.brute_force.tree import parse

COUNT_FIELDS = ("rooms", "floor", "total_floors")
AREA_FIELDS = ("living_area_m2", "kitchen_area_m2", "total_area_m2")
WORD_FIELDS = (
    "seller_type",
    "housing_type",
    "building_type",
    "layout",
    "bathroom",
    "renovation",
)


def first(values, default=None):
    return next((value for value in values if value is not None), default)


def find(pattern, text, group=0):
    return first(match[group] for match in re.finditer(pattern, text or ""))


def number(pattern, text):
    digits = (find(pattern, text) or "").strip().replace(" ", "").replace(",", ".")
    return float(digits) if re.fullmatch(r"\d+\.?\d*|\.\d+", digits) else None


def grouped_number(text):
    return number(r"[0-9]+([\s.,][0-9]+)*", text)


def count(text):
    value = number("[0-9]+", text)
    return int(value) if value is not None and value < 2**31 else None


def height(text):
    value = number("[0-9.,]+", text) or 0
    metres = value / first((divisor for divisor in (100, 10) if value >= divisor), 1)
    return round(metres * 100) / 100 if 2 <= metres <= 6 else None


def get_nested(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def script_json(script):
    try:
        return json.loads("".join(script.children))
    except ValueError:
        return None


def url_id(source, url):
    if source == "site_a":
        return find(r"-ID([A-Za-z0-9]+)\.html", url, 1) or url
    return urlsplit(url).path.rstrip("/").rpartition("/")[2]


class Words:
    def __init__(self, rows):
        self.rows = sorted(rows, key=lambda row: row["term_id"])

    def entries(self, list_name):
        return [row for row in self.rows if row["list_name"] == list_name]

    def hits(self, list_name, text):
        return [
            row["maps_to"]
            for row in self.entries(list_name)
            if row["term"] == text
            or (row["match_kind"] == "contains" and row["term"] in text)
        ]

    def translate(self, list_name, text):
        return [*self.hits(list_name, text.lower()), text][0]

    def translate_all(self, list_name, items):
        return ", ".join(
            dict.fromkeys(self.translate(list_name, item) for item in items)
        )


class Page:
    def __init__(self, row, words):
        self.row = row
        self.words = words
        self.root = parse(row["html"])
        self.day = row["fetched_at"].astimezone(datetime.UTC).date()

    def _blank_listing(self):
        source, url = self.row["source"], self.row["url"]
        metadata = {
            "listing_id": url_id(source, url),
            "source": source,
            "url": url,
            "date_scraped": self.day,
        }
        return dict.fromkeys(LISTING.names) | metadata

    def _short_text(self, tags, max_length, pattern, separator=""):
        texts = self.root.texts(tags, separator)
        return first(
            text
            for text in texts
            if len(text) <= max_length and re.search(pattern, text.lower())
        )


class SiteAPage(Page):
    def _ad(self):
        scripts = self.root.having("id", "__NEXT_DATA__", "script")
        ad = (
            get_nested(script_json(scripts[0]), "props.pageProps.ad")
            if scripts
            else None
        )
        return ad if isinstance(ad, dict) else None

    def _place(self, text):
        normalized = " ".join((text or "").split()).strip(" ,")
        normalized = re.sub(
            r"(?i)^(продажа|аренда( долгосрочная)?|посуточно)\s*-\s*", "", normalized
        )
        key = re.sub("[’`]", "'", normalized.lower())
        return (
            [*self.words.hits("a_place", key), normalized][0]
            if key and not self.words.hits("a_skip", key)
            else None
        )

    def _typed(self, raw_fields):
        parsers = {
            **dict.fromkeys(COUNT_FIELDS, count),
            **dict.fromkeys(AREA_FIELDS, lambda text: number("[0-9.,]+", text)),
            **{
                name: lambda text, name=name: self.words.translate(f"a_{name}", text)
                for name in WORD_FIELDS
            },
            "ceiling_height": height,
            "furnished": lambda text: int(
                text.lower() in {"да", "yes", "есть", "мебелирована"}
            ),
            "commission": lambda text: int(
                text.lower() not in {"нет", "no", "без комиссии", "0"}
            ),
            "build_year": lambda text: max(
                (
                    int(token)
                    for token in re.split(r"\W", text)
                    if re.fullmatch("(19|20)[0-9]{2}", token)
                ),
                default=None,
            ),
        }
        return {
            name: first(
                parser(entry["raw_value"])
                for entry in raw_fields
                if entry["field"] == name
            )
            for name, parser in parsers.items()
        }

    def parse_embedded_ad(self):
        if (ad := self._ad()) is not None:
            offer = ad["price"] if isinstance(ad.get("price"), dict) else {}
            yield {
                "ad_id": None if ad.get("id") is None else str(ad["id"]),
                "price": None if offer.get("value") is None else float(offer["value"]),
                "currency": offer.get("currency", "USD") if offer else None,
                "description": (ad.get("description") or "").strip()[:1000] or None,
                "region": self._place(get_nested(ad, "location.region.name")),
                "district": self._place(
                    get_nested(ad, "location.district.name")
                    or get_nested(ad, "location.city.name")
                ),
            }

    def embedded_ad_params(self):
        last_value_by_field = {
            field: (get_nested(entry, "value.label") or "").strip()
            for entry in get_nested(self._ad(), "params") or []
            for field in self.words.hits("a_label", entry["key"])[:1]
        }
        return [
            {"field": field, "raw_value": value}
            for field, value in last_value_by_field.items()
        ]

    def page_label_values(self):
        nodes = self.root.nodes()
        for entry in self.words.entries("a_label"):
            label = entry["term"]
            if label_element := first(
                parent for text, parent in nodes if text in (label, f"{label}:")
            ):
                value = first(
                    sibling.text()
                    for element in label_element.and_ancestors()[:2]
                    for sibling in element.later_siblings()
                )
            else:
                value = first(
                    text[len(label) + 1 :].strip()
                    for text, _ in nodes
                    if text.startswith(f"{label}:")
                )
            if value:
                yield {"label": label, "field": entry["maps_to"], "raw_value": value}

    def page_characteristics(self):
        yield self._typed(list(self.page_label_values()))

    def page_prices(self):
        price_pattern = r"[$€£][\d\s.,]|[\d\s.,](у\.е\.|сум|uzs|usd|eur|rub|руб|[$€£])"
        text = self._short_text("strong span div p", 39, price_pattern)
        currency_patterns = [
            ("сум|uzs", "UZS"),
            ("rub|руб", "RUB"),
            ("eur|€", "EUR"),
            ("gbp|£", "GBP"),
        ]
        currency = first(
            (
                code
                for pattern, code in currency_patterns
                if find(f"(?i){pattern}", text)
            ),
            "USD",
        )
        yield {
            "price_text": text,
            "price": number(r"[0-9\s]+([.,][0-9]+)?", text),
            "currency": currency,
        }

    def page_locations(self):
        def iter_location_candidates():
            for breadcrumb in self.root.inside("nav ol ul"):
                names = list(filter(None, map(self._place, breadcrumb.texts("a"))))
                for index, name in enumerate(names):
                    if self.words.hits("a_region", name.lower()):
                        yield name, first(reversed(names[index + 1 :]))
                if len(names) > 1:
                    yield names[-2:]
            yield None, self._short_text("p span div", 79, "район")

        yield dict(zip(("region", "district"), first(iter_location_candidates())))

    def page_descriptions(self):
        def find_description_elements(attribute, tags=""):
            return [
                e
                for e in self.root.inside(tags)
                if "description" in e.attributes.get(attribute, "").lower()
            ]

        text_blocks = [
            block
            for block in self.root.inside("div section article p")
            if len(block.text(" ")) in range(61, 5000)
            and not block.inside("nav ul ol table")
            and not find(r"[0-9]{5}|USD|UZS|у\.е\.", block.text(" ")[:50])
        ]
        strategies = [
            self.root.having("data-cy", "ad_description")[:1],
            self.root.having("itemprop", "description")[:1],
            find_description_elements("id"),
            find_description_elements("class", "div section article"),
            sorted(text_blocks, key=lambda block: -len(block.text(" "))),
        ]
        results = (
            {"strategy": strategy, "description": element.text(" ")[:2000]}
            for strategy, elements in enumerate(strategies, 1)
            for element in elements
            if len(element.text(" ")) > 20
        )
        yield first(results, {"strategy": None, "description": None})

    def page_seller_negotiable(self):
        badge = self._short_text(
            "span p div strong h3 h4", 60, "пользователь|частное лицо|бизнес|агент"
        )
        yield {
            "seller_type": badge
            and (
                "private"
                if find("(?i)пользователь|частное лицо", badge)
                else "business"
            ),
            "negotiable": int(
                bool(self._short_text("span p div strong", 59, "договорн"))
            ),
        }

    def page_published_dates(self):
        date_text = first(
            find("(?i)(опубликовано|published)(.*)", text, 2)
            for text in self.root.texts("span div p")
        )
        date_text = date_text and date_text.strip()
        dates = [
            f"{self.day - datetime.timedelta(days_ago):%d/%m/%Y}"
            for days_ago, pattern in enumerate(["сегодня|today", "вчера|yesterday"])
            if find(f"(?i){pattern}", date_text)
        ]
        for day, month_name, year in re.findall(
            r"(\d{1,2})\s+([а-яa-z]+)\s+(\d{4})", (date_text or "").lower()
        ):
            dates.append(
                f"{day:0>2}/{first(self.words.hits('a_month', month_name)[:1], '1'):0>2}/{year}"
            )
        yield {"raw_text": date_text, "published_date": first(dates, date_text)}

    def page_tag_lists(self):
        def extract_list(label, list_name):
            line = first(
                find(f"(?is)^{label}(.+)", text, 1)
                for text in self.root.texts("li p span div")
            )
            return line and self.words.translate_all(
                list_name, map(str.strip, line.split("\n")[0].split(","))
            )

        yield {
            "amenities": extract_list("в квартире есть:", "a_amenity"),
            "nearby": extract_list("рядом есть:", "a_nearby"),
        }

    def assemble_site_a(self):
        ad = first(self.parse_embedded_ad(), {})
        offer = ad if ad.get("price") is not None else first(self.page_prices())
        locations = (
            [ad]
            if ad.get("region") and ad.get("district")
            else [first(self.page_locations()), ad]
        )
        sources = [
            {"listing_id": ad.get("ad_id"), "description": ad.get("description")},
            {"price": offer["price"], "currency": offer["currency"]},
            *(
                {"region": location.get("region"), "district": location.get("district")}
                for location in locations
            ),
            self._typed([*self.embedded_ad_params(), *self.page_label_values()]),
            *self.page_descriptions(),
            *self.page_seller_negotiable(),
            *self.page_tag_lists(),
            *self.page_published_dates(),
            self._blank_listing(),
        ]
        yield {
            name: first(source.get(name) for source in sources)
            for name in LISTING.names
        }


class SiteBPage(Page):
    def _date(self, text):
        try:
            return f"{datetime.datetime.fromisoformat(text):%d/%m/%Y}"
        except ValueError:
            return first(
                month and f"{day:0>2}/{month:0>2}/{year}"
                for day, month_name, year in re.findall(
                    r"(\d{1,2})\s+([A-Za-z']+)\s+(\d{4})", text
                )[:1]
                for month in self.words.hits("b_month", month_name.lower())[:1]
            )

    def parse_jsonld_listing(self):
        blocks = map(
            script_json, self.root.having("type", "application/ld+json", "script")
        )
        if block := first(
            block
            for block in blocks
            if get_nested(block, "@type") == "RealEstateListing"
        ):
            region, district = (
                " ".join((get_nested(block, f"address.address{part}") or "").split())
                for part in ("Region", "Locality")
            )
            yield {
                "description": block.get("description") or None,
                "price": grouped_number(str(get_nested(block, "offers.price"))),
                "currency": get_nested(block, "offers.priceCurrency") or None,
                "published_date": self._date(block.get("datePosted") or ""),
                "region": self.words.translate("b_region", region) or None,
                "district": self.words.translate("b_district", district) or None,
            }

    def page_flex_facts(self):
        parsers = {
            **dict.fromkeys(COUNT_FIELDS, count),
            "total_area_m2": grouped_number,
            "building_type": lambda text: self.words.translate("b_building_type", text),
            "renovation": lambda text: self.words.translate("b_renovation", text),
        }
        rows = [
            div
            for div in self.root.inside("div")
            if "flex" in re.split(r"\W", div.attributes.get("class", ""))
        ]
        last_value_by_field = {
            field: value
            for row in rows
            for label, value in zip(row.texts("p", " ")[:1], row.texts("span", " "))
            for field in self.words.hits(
                "b_label", label.replace(":", "").replace("(m²)", "").strip()
            )[:1]
            if value
        }
        yield {
            name: (
                parser(last_value_by_field[name])
                if name in last_value_by_field
                else None
            )
            for name, parser in parsers.items()
        }

    def page_heading_lists(self):
        def extract_list(heading, list_name):
            heading_elements = [
                parent for text, parent in self.root.nodes() if text == heading
            ]
            ancestor_texts = [
                element.text(" ")
                for heading_element in heading_elements[:1]
                for element in heading_element.and_ancestors()[:4]
            ]
            before, _, after = first(
                (text for text in ancestor_texts if text != heading), ""
            ).partition(heading)
            items = [item.strip(" ") for item in (before + after).split(",")]
            return self.words.translate_all(list_name, filter(None, items)) or None

        yield {
            "amenities": extract_list("Sharoitlari", "b_amenity"),
            "nearby": extract_list("Yaqin manzillar", "b_nearby"),
        }

    def page_visible_offer(self):
        text = self._short_text(
            "h1 h2 h3 p span div", 79, r"[\d\s](sh\.b|so'm|сум|usd|uzs)", " "
        )
        meta = first(self.root.having("name", "description", "meta"))
        yield {
            "price_text": text,
            "price": grouped_number(text),
            "currency": text and ("UZS" if find("(?i)so'm|сум", text) else "USD"),
            "meta_description": meta and meta.attributes.get("content"),
        }

    def assemble_site_b(self):
        row = self._blank_listing()
        for fields in (
            *self.parse_jsonld_listing(),
            *self.page_flex_facts(),
            *self.page_heading_lists(),
        ):
            row |= fields
        visible_offer = first(self.page_visible_offer())
        offer = visible_offer if row["price"] is None else row
        yield row | {
            "price": offer["price"],
            "currency": offer["currency"],
            "description": first(
                [row["description"], visible_offer["meta_description"]]
            ),
            "is_apartment": None not in (row["total_area_m2"], row["floor"]),
        }


def filter_usable_pages(rows, source):
    return [
        row
        for row in rows
        if row["source"] == source
        and row["http_status"] == 200
        and row["html"] is not None
    ]


def expected_rows(query_name, page_rows, words):
    """Return the expected rows of the named page query for the given fetched pages."""
    source, parser_cls = (
        ("site_a", SiteAPage)
        if hasattr(SiteAPage, query_name)
        else ("site_b", SiteBPage)
    )
    return [
        {"page_id": row["page_id"], **result}
        for row in filter_usable_pages(page_rows, source)
        for result in getattr(parser_cls(row, words), query_name)()
    ]
