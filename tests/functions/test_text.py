import sys

from pyspark.sql.functions import lit, regexp_replace, struct

from flatlake.functions import text
from flatlake.functions.words import Term, Vocabulary, WordList
from tests.support import check_cases

NBSP = "\N{NO-BREAK SPACE}"


def test_whitespace_set_matches_regex(spark):
    candidates = "".join(
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    )
    check_cases(
        spark,
        lambda col: regexp_replace(col, f"[^{text.SPACE}]", ""),
        {candidates: text.WHITE_SPACE},
    )


def test_fold_trims_unicode_whitespace(spark):
    check_cases(
        spark, text.fold, {f"{NBSP}\tКирПИЧ дом\n": "кирпич дом", " ": "", None: None}
    )


def test_collapse_spaces(spark):
    check_cases(spark, text.collapse_spaces, {f" a{NBSP} \n b ": "a b", "": ""})


def test_title_case_capitalizes_after_any_non_letter(spark):
    cases = {
        "zumo-ota o'rda 2b": "Zumo-Ota O'Rda 2B",
        "и\N{COMBINING BREVE}ord": "И\N{COMBINING BREVE}Ord",
        "": "",
        None: None,
    }
    check_cases(spark, text.title_case, cases)


def test_transliterate_expands_keeps_and_drops_letters(spark):
    char_map = {"щ": "shch", "а": "a", "ь": ""}
    check_cases(
        spark,
        lambda col: text.transliterate(col, char_map),
        {"щаь-я": "shcha-я", None: None},
    )


def test_comma_items_keeps_empty_items(spark):
    check_cases(
        spark, text.comma_items, {f" a b ,,{NBSP}c,": ["a b", "", "c", ""], None: None}
    )


def test_lookup_respects_precedence_and_distinguishes_null_from_no_match(spark):
    words = WordList(
        (Term("css", None, True), Term("ab", "whole"), Term("a", "part", True))
    )
    cases = {
        "a css": None,
        "ab": "whole",
        "abc": "part",
        "A": "default",
        None: "default",
    }
    check_cases(spark, lambda col: words.lookup(col, default=lit("default")), cases)


def test_exact_match_lookup_uses_first_duplicate_term(spark):
    words = WordList(
        (
            Term("a", "first"),
            Term("a", "second"),
            Term("junk", None),
            Term('"\\%', "odd"),
        )
    )
    cases = {"a": "first", "junk": None, '"\\%': "odd", "other": "other"}
    check_cases(spark, lambda col: words.lookup(col, default=col), cases)


def test_count_in_counts_overlapping_terms_and_ignores_duplicates(spark):
    words = WordList(
        tuple(
            Term(word, substring=True) for word in ("sell", "selling", "sell", "lease")
        )
    )
    check_cases(
        spark, words.count_in, {"selling, selling": 2, "please": 1, "": 0, None: 0}
    )


def test_missing_word_list_matches_nothing(spark):
    words = Vocabulary()["absent"]
    check_cases(
        spark,
        lambda col: struct(words.lookup(col), words.matches(col)),
        {"a": (None, False)},
    )
