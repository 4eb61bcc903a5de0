"""Train support vector machines, one per task, on a bounded sample of each language."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    map_from_arrays,
    row_number,
    size,
    xxhash64,
)

from flatlake.llm.arrays import to_list_array
from flatlake.llm.language_id.model import (
    UNDETERMINED,
    LanguageIdentifier,
    OneVsOneClassifier,
)
from flatlake.llm.language_id.profiles import BUCKETS, SLICE_BYTES, has_letter, profiles
from flatlake.llm.parcels import get_group_address, group_by_address
from flatlake.llm.texts import map_texts
from flatlake.sources.scratch import materialize

# ISO 639-1 codes of closely related languages. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tk", "tr", "uz"),
}

_MAX_EPOCHS = 60
_TOLERANCE = 0.05


def fit_language_identifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_per_language: int = 2_000,
    cost: float = 10.0,
    max_languages: int = 100,
) -> LanguageIdentifier:
    """Train on the full ``text`` and ``lang`` label of up to ``sample_per_language`` distinct texts per language.

    Sampling uses a hash of the id and text, so it is independent of partitioning. For family-level classifiers, the
    same limit is split among the family's languages. ``cost`` is the SVM C parameter, which trades training error
    against margin width. The model takes 64 KB per class pair and is sent to every task, so more than
    ``max_languages`` labels raise an error.

    Rows whose ``lang`` is null or ``und``, or whose text is null or has no letters, are skipped. Other columns are
    ignored. Empty input produces a model with no languages.
    """
    if sample_per_language < 1 or cost <= 0:
        raise ValueError("sample_per_language and cost must be above 0")
    sample_df = materialize(
        _sample_by_language(docs, sample_per_language, max_languages), "language-sample"
    )
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for (language,) in sorted(sample_df.select("lang").distinct().collect()):
        languages_by_family[family_by_language.get(language, language)].append(language)

    class_groups = [
        languages_by_family,
        *(
            {language: [language] for language in languages}
            for languages in languages_by_family.values()
        ),
    ]
    class_pairs = [
        pair for classes in class_groups for pair in combinations(classes.values(), 2)
    ]
    weights = _fit_svms(sample_df, class_pairs, sample_per_language, cost)
    group_weights = np.split(
        weights, np.cumsum([math.comb(len(classes), 2) for classes in class_groups])
    )
    family_classifier, *language_classifiers = (
        OneVsOneClassifier(tuple(classes), coefs)
        for classes, coefs in zip(class_groups, group_weights)
    )
    return LanguageIdentifier(family_classifier, tuple(language_classifiers))


def _sample_by_language(
    docs: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Return the ``lang``, sample rank (``place``) and sparse profile of each sampled text.

    Each language is first downsampled to about twice ``sample_size``, so only those texts are shuffled and ranked.
    """
    labelled_df = docs.select("doc_id", "text", col("lang").cast("string")).filter(
        col("lang") != UNDETERMINED
    )
    counts = labelled_df.groupBy("lang").count().take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    fractions = map_from_arrays(
        lit([language for language, _ in counts]).cast("array<string>"),
        lit([2 * sample_size / count for _, count in counts]).cast("array<double>"),
    )
    profile = map_texts(
        "text",
        _build_sparse_profiles,
        "struct<buckets: array<short>, values: array<float>>",
        SLICE_BYTES,
    )
    return (
        labelled_df.withColumn("draw", xxhash64("doc_id", "text") / 2.0**64 + 0.5)
        .filter(col("draw") < fractions[col("lang")])
        .groupBy("lang", "text")
        .agg(F.min("draw").alias("draw"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= sample_size)
        .select("lang", "place", inline(array(profile)))
        .filter(size("buckets") > 0)
    )


def _build_sparse_profiles(texts: pa.Array) -> pa.StructArray:
    dense = profiles(texts) * has_letter(texts)[:, None]
    rows, buckets = np.nonzero(dense)
    counts = np.bincount(rows, minlength=len(texts))
    columns = [
        to_list_array(buckets.astype(np.int16), counts),
        to_list_array(dense[rows, buckets], counts),
    ]
    return pa.StructArray.from_arrays(columns, ["buckets", "values"])


def _fit_svms(
    sample_df: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    sample_size: int,
    cost: float,
) -> np.ndarray:
    """Fit a binary SVM per class pair and return one row of weights for each. A class is a list of languages."""
    weights = np.zeros((len(class_pairs), BUCKETS), np.float32)
    if not class_pairs:
        return weights
    assignments = [
        {
            "lang": language,
            "address": address,
            "sign": sign,
            "places": math.ceil(sample_size / len(languages)),
        }
        for address, pair in enumerate(class_pairs)
        for sign, languages in zip((1.0, -1.0), pair)
        for language in languages
    ]
    assignments_df = sample_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )
    examples_df = sample_df.join(broadcast(assignments_df), "lang").filter(
        col("place") <= col("places")
    )
    grouped_examples = group_by_address(
        examples_df.withColumn("address", col("address").cast("int")), len(class_pairs)
    )
    weights_df = grouped_examples.applyInArrow(
        lambda group: _fit_svm(cost, group), "address long, weights binary"
    )
    for address, weight_bytes in weights_df.collect():
        weights[address] = np.frombuffer(weight_bytes, np.float32)
    return weights


def _fit_svm(cost: float, examples: pa.Table) -> pa.Table:
    """Minimize the hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    order = pc.sort_indices(
        examples, [("lang", "ascending"), ("place", "ascending")]
    ).to_numpy()
    signs = examples["sign"].to_pylist()
    buckets = [row.values.to_numpy() for row in examples["buckets"]]
    values = [row.values.to_numpy() for row in examples["values"]]
    weights = np.zeros(BUCKETS, np.float32)
    duals = [0.0] * len(signs)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(order).tolist():
            margin = signs[row] * float(weights.take(buckets[row]) @ values[row])
            if step := min(max(duals[row] + 1 - margin, 0), cost) - duals[row]:
                duals[row] += step
                weights[buckets[row]] += step * signs[row] * values[row]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {"address": [get_group_address(examples)], "weights": [weights.tobytes()]}
    )
