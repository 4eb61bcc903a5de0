"""Price cleaning steps: USD conversion, sale/rent classification and price per square metre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from flatlake.functions.arrays import bind
from flatlake.functions.listings import RENT, SALE, is_sale
from flatlake.functions.numbers import round_half_even
from flatlake.functions.words import Vocabulary, WordList
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules

# Weight of a keyword match in the description relative to one in the URL.
_DESCRIPTION_WEIGHT = 3


def price_usd(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return the price in USD. Only ``UZS`` is converted; all other currencies are treated as 1:1 with USD."""
    price = col("price")
    return when(
        col("currency") == "UZS", round_half_even(price / rules.uzs_per_usd, 1)
    ).otherwise(price)


def filter_priced(
    listings: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Drop listings without a price and add ``price_usd``."""
    return listings.filter(isnotnull("price")).withColumn("price_usd", price_usd(rules))


def keyword_scores(vocabulary: Vocabulary) -> Column:
    """Return a struct of ``rent_score`` and ``sale_score``: weighted counts of the distinct keywords matched."""

    def compute_score(texts: Column, keywords: WordList) -> Column:
        return keywords.count_in(
            texts["description"]
        ) * _DESCRIPTION_WEIGHT + keywords.count_in(texts["url"])

    return bind(
        struct(lower("description").alias("description"), lower("url").alias("url")),
        lambda texts: struct(
            compute_score(texts, vocabulary["rent_word"]).alias("rent_score"),
            compute_score(texts, vocabulary["sale_word"]).alias("sale_score"),
        ),
    )


def listing_type(scores: Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Classify a listing as sale or rent. Scores are evaluated only for the few rows with an ambiguous price."""
    price = col("price_usd")
    has_higher_sale_score = bind(
        scores, lambda score: score["sale_score"] > score["rent_score"]
    )
    return (
        when(price >= rules.certain_sale_usd, SALE)
        .when((price >= rules.lowest_sale_usd) & has_higher_sale_score, SALE)
        .otherwise(RENT)
    )


def classify_listing_type(
    listings: DataFrame, vocabulary: Vocabulary, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the priced listings with ``price_usd``, both keyword scores and ``listing_type``."""
    scored_df = filter_priced(listings, rules).withColumn(
        "_scores", keyword_scores(vocabulary)
    )
    type_expr = listing_type(col("_scores"), rules).alias("listing_type")
    return scored_df.select("*", "_scores.*", type_expr).drop("_scores")


def with_price_columns(
    listings: DataFrame, vocabulary: Vocabulary, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``price_usd``, ``listing_type`` and, for sales with an area, ``price_per_sqr``."""
    area = col("total_area_m2")
    price_per_m2 = round_half_even(try_divide("price_usd", area), 2)
    return (
        listings.withColumn("price_usd", price_usd(rules))
        # Use a generator (explode) so the type is evaluated once instead of in every filter that depends on it.
        .withColumn(
            "listing_type",
            explode(array(listing_type(keyword_scores(vocabulary), rules))),
        ).withColumn("price_per_sqr", when(is_sale() & (area > 0), price_per_m2))
    )


def price_checks(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the price checks by name, in the order they apply. A null price per m² passes."""
    return {
        "price_present": isnotnull("price"),
        "price_cap": coalesce(
            col("price_per_sqr") <= rules.max_price_per_sqr, lit(True)
        ),
    }


def filter_valid_prices(
    listings: DataFrame, vocabulary: Vocabulary, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add the price columns, and drop listings that have no price or exceed the cap per square metre."""
    checks = price_checks(rules)
    priced_df = listings.filter(checks["price_present"])
    return with_price_columns(priced_df, vocabulary, rules).filter(checks["price_cap"])
