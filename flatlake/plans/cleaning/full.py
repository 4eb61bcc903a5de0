"""The full cleaning job, from the raw store to the analysis and database extracts.

Step order matters. Prices are validated before deduplication, so a listing whose first row has no
price can be retained from a later row. The area limit is computed from the deduplicated rows.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flatlake.functions.words import Vocabulary
from flatlake.operators.dedup import keep_first
from flatlake.plans.cleaning.features import with_features
from flatlake.plans.cleaning.funnel import compute_funnel
from flatlake.plans.cleaning.labels import (
    with_standard_categories,
    with_standard_district,
)
from flatlake.plans.cleaning.prices import filter_valid_prices
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from flatlake.plans.cleaning.sizes import (
    SIZE_COLUMNS,
    compute_area_limit,
    filter_valid_sizes,
)
from flatlake.plans.cleaning.tags import with_tag_flags
from flatlake.schema import (
    ANALYSIS_EXTRACT,
    CLEAN_LISTING,
    DATABASE_EXTRACT,
    RAW_LISTING,
    require_columns,
)
from flatlake.session import run_concurrently
from flatlake.sources.extracts import write_extract
from flatlake.sources.parts import Parts
from flatlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# The output subdirectory for published versions, and the datasets in each version.
VERSIONS = "cleaned"
CLEAN_TABLE = "listing_extract.parquet"
ANALYSIS_CSV = "analysis_extract"
DATABASE_CSV = "database_extract"


class FullCleaningResult(NamedTuple):
    """The cleaned listings as written, the number of rows each step removed, and this version's directory."""

    listings: DataFrame
    rows_removed: dict[str, int]
    folder: str


def run_full_cleaning(
    raw: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> FullCleaningResult:
    """Clean the raw listings and publish the result as Parquet and as both CSV extracts.

    All three outputs are published atomically as a new version, so a failed run changes nothing.

    The raw store is scanned twice. The first pass computes the report and the area limit without shuffling
    text; the second shuffles full rows once to deduplicate them, then writes them directly.
    """
    require_columns(raw, RAW_LISTING.names, "the raw store")
    spark = raw.sparkSession
    funnel = compute_funnel(raw, vocabulary, rules)

    valid_df = filter_valid_sizes(
        first_priced_rows(raw, vocabulary, rules), funnel.area_limit, rules
    )
    with Parts(spark, f"{output_dir}/{VERSIONS}").adding() as version_dir:
        _standardize(valid_df, vocabulary, rules).write.parquet(
            f"{version_dir}/{CLEAN_TABLE}"
        )
        listings = spark.read.schema(CLEAN_LISTING).parquet(
            f"{version_dir}/{CLEAN_TABLE}"
        )
        steps, *_ = run_concurrently(
            spark,
            funnel.steps.collect,
            lambda: write_extract(
                listings, ANALYSIS_EXTRACT, f"{version_dir}/{ANALYSIS_CSV}"
            ),
            lambda: write_extract(
                listings, DATABASE_EXTRACT, f"{version_dir}/{DATABASE_CSV}"
            ),
        )
    for step in steps:
        log.info(
            "%s: removed %d of %d rows", step.step, step.rows_removed, step.rows_before
        )
    return FullCleaningResult(
        listings, {step.step: step.rows_removed for step in steps}, version_dir
    )


def get_latest_extract_path(
    spark: SparkSession, output_dir: str, name: str
) -> str | None:
    """Return the path of the named output in the latest version, or None if no version has been published."""
    version_dir = Parts(spark, f"{output_dir}/{VERSIONS}").newest()
    return version_dir and f"{version_dir}/{name}"


def read_clean_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest cleaned listings published in ``output_dir``."""
    path = get_latest_extract_path(spark, output_dir, CLEAN_TABLE)
    if path is None:
        raise FileNotFoundError(f"no cleaned listings were published in {output_dir}")
    return spark.read.schema(CLEAN_LISTING).parquet(path)


def select_retained_rows(
    raw: DataFrame,
    vocabulary: Vocabulary,
    columns: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Select raw or price columns from the rows that full cleaning retains, scanning the raw store once."""
    required_cols = dict.fromkeys([*columns, *SIZE_COLUMNS])
    deduped_df = materialize(
        first_priced_rows(raw, vocabulary, rules).select(*required_cols),
        "first-priced-rows",
    )
    return filter_valid_sizes(
        deduped_df, compute_area_limit(deduped_df, rules), rules
    ).select(*columns)


def first_priced_rows(
    raw: DataFrame, vocabulary: Vocabulary, rules: CleaningRules
) -> DataFrame:
    """Return the first row with a valid price for each listing."""
    # Exact duplicates need no separate step: they share a listing ID, so this removes them too.
    return keep_first(filter_valid_prices(raw, vocabulary, rules), ["listing_id"])


def _standardize(
    listings: DataFrame, vocabulary: Vocabulary, rules: CleaningRules
) -> DataFrame:
    return (
        listings.transform(with_standard_categories, vocabulary)
        .transform(with_standard_district, vocabulary)
        .transform(with_features, rules)
        .transform(with_tag_flags)
        .select(*CLEAN_LISTING.names)
    )
