"""Two-stage language identification: predict the language family, then the language within it."""

from flatlake.llm.language_id.model import (
    UNDETERMINED,
    LanguageIdentifier,
    identify_languages,
    keep_identified,
)
from flatlake.llm.language_id.training import FAMILIES, fit_language_identifier

__all__ = [
    "FAMILIES",
    "UNDETERMINED",
    "LanguageIdentifier",
    "fit_language_identifier",
    "identify_languages",
    "keep_identified",
]
