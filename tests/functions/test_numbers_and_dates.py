import datetime
import random

import numpy as np

from flatlake.functions import dates, numbers
from tests.support import check_cases

NBSP = "\N{NO-BREAK SPACE}"


def test_round_half_even_matches_numpy(spark):
    rng = random.Random(1)
    values = [
        2.675,
        0.125,
        -0.375,
        *(rng.randrange(10**7) / rng.choice([8, 40, 1000]) for _ in range(500)),
    ]
    cases = {value: float(np.round(value, 2)) for value in values}
    check_cases(spark, lambda col: numbers.round_half_even(col, 2), cases, "double")


def test_to_double_accepts_only_finite_decimals(spark):
    valid = {"5": 5.0, " -2.5e1 ": -25.0, ".5": 0.5, "5.": 5.0}
    invalid = ["NaN", "Infinity", "1e999", "1f", "0x1p3", "1.2.3", ".", "", None]
    check_cases(spark, numbers.to_double, valid | dict.fromkeys(invalid))


def test_to_int_accepts_only_whole_numbers(spark):
    check_cases(
        spark,
        numbers.to_int,
        {"3": 3, "3.0": 3, "-1": -1, "2.5": None, "2147483648": None, "два": None},
    )


def test_first_int(spark):
    check_cases(
        spark,
        numbers.first_int,
        {"-1": 1, "7/9": 7, "99999999999": None, "цоколь": None},
    )


def test_first_decimal(spark):
    check_cases(
        spark,
        numbers.first_decimal,
        {"54,5 м²": 54.5, "кв.м 66": None, "1.054,5": None, "нет": None},
    )


def test_first_grouped_number(spark):
    cases = {
        "1 250 000 so'm": 1_250_000.0,
        "54,5": 54.5,
        "83.500": 83.5,
        "1.250.000": None,
        f"1{NBSP}250": None,
    }
    check_cases(spark, numbers.first_grouped_number, cases)


def test_latest_year(spark):
    check_cases(
        spark,
        numbers.latest_year,
        {"1985-2010": 2010, "2023 г.": 2023, "2012г": None, "1700": None},
    )


def test_parse_day_first_is_strict(spark):
    invalid = [
        "29/02/2026",
        "00/01/2026",
        "1/2/2026",
        "01/02/2026\n",
        "2026-02-01",
        "01/01/0000",
        "вчера",
        None,
    ]
    check_cases(
        spark,
        dates.parse_day_first,
        {"29/02/2024": datetime.date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_written_iso_date_ignores_utc_offset(spark):
    valid = [
        "2026-04-29",
        "2026-04-29T23:30:00-08:00",
        "2026-04-29 00:10",
        "2026-04-29T22:15:09.250Z",
    ]
    invalid = ["2026-02-30", "2026-04-29 or later", "2026-04-29T25:00", ""]
    check_cases(
        spark,
        dates.written_iso_date,
        dict.fromkeys(valid, datetime.date(2026, 4, 29)) | dict.fromkeys(invalid),
    )


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        "2026-05-02T23:59:59Z": datetime.date(2026, 5, 2),
        "1969-12-31T23:00:00Z": datetime.date(1969, 12, 31),
    }
    check_cases(spark, lambda col: dates.utc_date(col.cast("timestamp")), cases)
