"""Extract tags, attributes and embedded JSON from HTML using only built-in Spark functions.

These helpers ignore element nesting. Use ``outline`` when the tree structure matters.
"""

from html.entities import html5

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    get,
    json_array_length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

from flatlake.functions.arrays import bind, typed_literal

# Regex fragments for HTML syntax, compatible with both Java and Python.
TAG_NAME_END = r"(?=[\s/>])"
TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
COMMENT = r"<!--.*?(?:-->|\Z)"
RAW_TEXT_ELEMENT = "|".join(
    rf"<{tag}{TAG_NAME_END}{TAG_BODY}>.*?(?=</{tag}{TAG_NAME_END}|\Z)"
    for tag in ("script", "style")
)
_ATTRIBUTE = r"""[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""

# All named HTML entities. Spark map lookups are linear scans, so the common, short entities come first.
_ENTITIES = {
    f"&{name}": html5[name]
    for name in sorted(html5, key=lambda name: (not html5[name].isascii(), len(name)))
}

# HTML decodes numeric character references 128 to 159 as Windows-1252 bytes, where that encoding defines them.
_CP1252_CODE_POINTS = [
    ord(bytes([code]).decode("cp1252", "ignore") or chr(code))
    for code in range(128, 160)
]


def extract_start_tags(html: Column, tag: str) -> Column:
    """Return the raw start tags named ``tag`` in document order, skipping comments, scripts and styles."""
    return _extract_tag_matches(html, tag, rf"<{tag}{TAG_BODY}>")


def extract_raw_attribute(start_tag: Column, name: str) -> Column:
    """Return the undecoded value of a start tag's attribute, or null if it is missing."""
    name_pattern = rf"{name}(?![^\s/>=])"
    value_pattern = r"""\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = rf"(?i)^<[^\s/>]++(?:[\s/]++|(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}(?:{value_pattern})?"
    return when(start_tag.rlike(pattern), regexp_extract(start_tag, pattern, 1))


def extract_attribute(start_tag: Column, name: str) -> Column:
    """Return the value of a start tag's attribute with entities decoded, or null if it is missing."""
    return bind(extract_raw_attribute(start_tag, name), decode_entities)


def extract_script_texts(html: Column, name: str, value: str) -> Column:
    """Return the content of every script whose attribute ``name`` equals ``value``, in document order."""
    scripts = when(
        html.contains(value), _extract_tag_matches(html, "script", RAW_TEXT_ELEMENT)
    ).otherwise(array())
    matching_scripts = F.filter(
        scripts, lambda script: extract_raw_attribute(script, name) == value
    )
    return transform(
        matching_scripts, lambda script: regexp_replace(script, f"^{TAG_BODY}>", "")
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value as browsers do. Spark only supports this as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parse_json(text: Column) -> Column:
    """Parse strict JSON into a variant, returning null if it is malformed. See ``allow_duplicate_json_keys``."""
    # The parser stops after the first value. Wrap the text in an array to detect trailing content.
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(is_single_value, try_parse_json(text))


def extract_json_text(variant: Column, path: str) -> Column:
    """Return the value at a dotted path in a variant as a string, or null if the path doesn't exist."""
    return try_variant_get(variant, f"$.{path}", "string")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in an attribute value, leaving unknown entities unchanged."""
    entity_map = typed_literal(_ENTITIES, "map<string,string>")

    def decode_token(token: Column) -> Column:
        hex_digits = regexp_extract(token, r"0*(\p{XDigit}{1,8})", 1)
        return (
            when(~token.startswith("&"), token)
            .when(
                token.rlike(r"^&#\d"),
                _decode_code_point(regexp_extract(token, r"\d+", 0)),
            )
            .when(token.rlike("^&#[xX]"), _decode_code_point(conv(hex_digits, 16, 10)))
            .otherwise(coalesce(entity_map[token], token))
        )

    tokens = regexp_extract_all(
        text, lit(r"[^&]++|&#\d++;?|&#[xX]\p{XDigit}++;?|&\w++[;=]?|&"), 0
    )
    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def _decode_code_point(digits: Column) -> Column:
    def encode_utf32(code: Column) -> Column:
        is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        mapped_code = coalesce(
            get(typed_literal(_CP1252_CODE_POINTS, "array<int>"), code - 128), code
        )
        return unhex(lpad(F.hex(when(is_valid, mapped_code).otherwise(0xFFFD)), 8, "0"))

    return decode(bind(digits.try_cast("int"), encode_utf32), "UTF-32")


def _extract_tag_matches(html: Column, tag: str, wanted: str) -> Column:
    skip_pattern = rf"[^<]++|(?!<{tag}{TAG_NAME_END})(?:{COMMENT}|{RAW_TEXT_ELEMENT}|<[a-z/!?]{TAG_BODY}>?|<)"
    return array_remove(
        regexp_extract_all(html, lit(f"(?is)(?:{skip_pattern})*+({wanted})?"), 1), ""
    )
