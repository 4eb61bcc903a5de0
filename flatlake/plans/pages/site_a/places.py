"""Extract the region and district from a site A page."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    btrim,
    coalesce,
    element_at,
    lit,
    lower,
    nullifzero,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from flatlake.functions.arrays import bind, first_non_null_result, find_first
from flatlake.functions.outline import Outline
from flatlake.functions.text import collapse_spaces
from flatlake.functions.words import Vocabulary

# The deal type prefix that the site adds to place names, as in "Продажа - <place>".
_DEAL_PREFIX = "(?iu)^(?:Продажа|Аренда(?: долгосрочная)?|Посуточно) ?- ?"
_DISTRICT_WORD = "район"
_MAX_DISTRICT_TEXT_LENGTH = 79


def normalize_place_name(text: Column, vocabulary: Vocabulary) -> Column:
    """Return the canonical place name, falling back to the cleaned text. Site navigation headings become null."""

    def standardize(cleaned_text: Column) -> Column:
        return bind(
            translate(lower(cleaned_text), "’`", "''"),
            lambda key: when(
                (key != "") & ~vocabulary["a_skip"].matches(key),
                vocabulary["a_place"].lookup(key, default=cleaned_text),
            ),
        )

    return bind(
        regexp_replace(btrim(collapse_spaces(text), lit(" ,")), _DEAL_PREFIX, ""),
        standardize,
    )


def location(page: Outline, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``region`` and ``district`` from the first list of links that parses as breadcrumbs.

    If there is none, the first short text that mentions a district is used verbatim as the district.
    """

    def extract_breadcrumbs(container: Column) -> Column:
        links = F.filter(
            page.descendants(container), lambda element: element["tag"] == "a"
        )
        return array_compact(
            transform(
                links, lambda link: normalize_place_name(page.text(link), vocabulary)
            )
        )

    def parse_location(names: Column) -> Column:
        region_flags = transform(
            names, lambda name: vocabulary["a_region"].matches(lower(name))
        )
        last_pos = size(names)
        # If no known region matches, assume the last two breadcrumbs are the region and district.
        region_pos = coalesce(
            nullifzero(array_position(region_flags, True)).cast("int"), last_pos - 1
        )
        return bind(
            region_pos,
            lambda pos: when(
                pos > 0,
                _place(
                    element_at(names, pos), when(pos < last_pos, element_at(names, -1))
                ),
            ),
        )

    breadcrumb_location = first_non_null_result(
        page.tagged("nav", "ol", "ul"),
        lambda container: bind(extract_breadcrumbs(container), parse_location),
    )
    district_text = find_first(
        page.short_texts(("p", "span", "div"), _MAX_DISTRICT_TEXT_LENGTH),
        lambda text: lower(text).contains(_DISTRICT_WORD),
    )
    return coalesce(
        breadcrumb_location, _place(lit(None).cast("string"), district_text)
    )


def _place(region: Column, district: Column) -> Column:
    return struct(region.alias("region"), district.alias("district"))
