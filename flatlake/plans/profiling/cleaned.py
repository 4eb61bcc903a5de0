"""Profile the output of the full cleaning pipeline to evaluate its area and floor thresholds."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from flatlake.functions.arrays import all_of
from flatlake.functions.words import Vocabulary
from flatlake.operators.reshape import to_long
from flatlake.plans.cleaning.features import building_age
from flatlake.plans.cleaning.full import first_priced_rows
from flatlake.plans.cleaning.rules import DEFAULT_RULES, CleaningRules
from flatlake.plans.cleaning.sizes import SIZE_COLUMNS, compute_area_limit, size_checks
from flatlake.plans.profiling.audits import compute_log_histograms
from flatlake.plans.profiling.columns import describe, null_counts
from flatlake.session import run_concurrently
from flatlake.sources.scratch import materialize

# These columns are profiled before the floor filters, so the profile shows what those filters remove.
_SIZE_COLUMNS = ("total_area_m2", "floor")
_FLOOR_CHECKS = ("floor", "total_floors")

_DETAIL_COLUMNS = ("build_year", "age", "ceiling_height")


def profile_cleaned(
    raw: DataFrame, vocabulary: Vocabulary, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return summary statistics (in bin 0) and size histograms as one ``value`` per column, ``statistic`` and ``bin``.

    The store is scanned once; all statistics come from a narrow, materialized table of the deduplicated rows.
    """
    columns = [
        *SIZE_COLUMNS,
        "build_year",
        building_age(rules).alias("age"),
        "ceiling_height",
    ]
    deduplicated = materialize(
        first_priced_rows(raw, vocabulary, rules).select(*columns), "first-priced-rows"
    )
    checks = size_checks(compute_area_limit(deduplicated, rules), rules)
    before_floor_filters = deduplicated.filter(
        all_of(check for name, check in checks.items() if name not in _FLOOR_CHECKS)
    )
    profiles = run_concurrently(
        raw.sparkSession,
        partial(_log_bins, before_floor_filters),
        partial(_compute_summary_stats, before_floor_filters, _SIZE_COLUMNS),
        partial(
            _compute_summary_stats,
            deduplicated.filter(all_of(checks.values())),
            _DETAIL_COLUMNS,
        ),
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), profiles)


def _log_bins(rows: DataFrame) -> DataFrame:
    return compute_log_histograms(rows, _SIZE_COLUMNS).select(
        col("measure").alias("column_name"),
        lit("log_bin").alias("statistic"),
        "bin",
        "bin_low",
        "bin_high",
        col("listings").cast("double").alias("value"),
    )


def _compute_summary_stats(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    null_stats = null_counts(rows, columns).select(
        "column_name", col("null_rows").alias("nulls")
    )
    stats = null_stats.join(describe(rows, columns), "column_name")
    return to_long(
        stats, ["column_name"], stats.columns[1:], "double", "statistic"
    ).withColumn("bin", lit(0))
