"""Configuration for the cleaning jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class CleaningRules:
    """Exchange rate and thresholds for a cleaning run. The year is configured so that ages are reproducible."""

    uzs_per_usd: float = 12_700
    current_year: int = 2026
    earliest_build_year: int = 1900

    # Prices below the first threshold are rentals; at or above the second, sales. Keyword scores classify the rest.
    lowest_sale_usd: float = 2_000
    certain_sale_usd: float = 10_000
    max_price_per_sqr: float = 50_000

    # Room and floor limits are exclusive; area limits are inclusive.
    room_limit: int = 7
    floor_limit: int = 100
    min_area_m2: float = 10
    max_area_m2: float = 400


DEFAULT_RULES = CleaningRules()
