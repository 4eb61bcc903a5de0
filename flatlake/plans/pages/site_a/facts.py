"""Extract and parse facts (label-value pairs) from a site A page, such as "Этаж: 4"."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    least,
    length,
    lit,
    substr,
    transform,
    when,
)

from flatlake.functions.arrays import bind, find_first
from flatlake.functions.numbers import first_decimal, first_int, latest_year
from flatlake.functions.outline import Outline
from flatlake.functions.text import trim
from flatlake.functions.words import Vocabulary
from flatlake.plans.pages import fields


def extract_labelled_facts(page: Outline, vocabulary: Vocabulary) -> Column:
    """Return an array of (label, field, raw_value) for labels with a non-empty value, in order of precedence.

    A standalone label takes its value from the adjacent element. If the page has no standalone label,
    the value is read from an inline "label: value" text node instead.
    """

    def get_adjacent_text(label_element: Column) -> Column:
        sibling = coalesce(
            page.next_sibling(label_element),
            bind(page.parent(label_element), page.next_sibling),
        )
        return bind(sibling, page.text)

    def to_fact(entry: Column, inline_texts: Column) -> Column:
        label = entry["label"]
        label_prefix = concat(label, lit(":"))
        inline_text = bind(
            label_prefix,
            lambda prefix: find_first(
                inline_texts, lambda text: text.startswith(prefix)
            ),
        )
        value = bind(
            least(page.find_node(label), page.find_node(label_prefix)),
            lambda label_node: when(
                label_node.isNotNull(),
                bind(page.node_parent(label_node), get_adjacent_text),
            ).otherwise(trim(substr(inline_text, length(label_prefix) + 1))),
        )
        return entry.withField("raw_value", value)

    facts = bind(
        F.filter(page.nodes, lambda text: text.contains(":")),
        lambda inline_texts: transform(
            fields.labels_by_precedence(vocabulary["a_label"]),
            lambda entry: to_fact(entry, inline_texts),
        ),
    )
    return F.filter(facts, lambda fact: fact["raw_value"] != "")


def parse_characteristics(facts: Column, vocabulary: Vocabulary) -> dict[str, Column]:
    """Parse an array of (field, raw_value) structs into sixteen typed listing fields."""
    return fields.parse_facts(
        facts,
        {
            "seller_type": fields.make_translator(vocabulary["a_seller_type"]),
            "housing_type": fields.make_translator(vocabulary["a_housing_type"]),
            "rooms": first_int,
            "living_area_m2": first_decimal,
            "kitchen_area_m2": first_decimal,
            "total_area_m2": first_decimal,
            "floor": first_int,
            "total_floors": first_int,
            "building_type": fields.make_translator(vocabulary["a_building_type"]),
            "layout": fields.make_translator(vocabulary["a_layout"]),
            "build_year": latest_year,
            "ceiling_height": fields.ceiling_height,
            "bathroom": fields.make_translator(vocabulary["a_bathroom"]),
            "furnished": fields.furnished_flag,
            "renovation": fields.make_translator(vocabulary["a_renovation"]),
            "commission": fields.commission_flag,
        },
    )
