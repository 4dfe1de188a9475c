"""Hierarchical language identification: predict the language family, then the language within that family.

Both levels use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. The classifier for two
similar languages is trained on those two only, so its weights capture discriminative features rather than shared ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import inf, tanh

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lakesteward.frames import create_local_df
from lakesteward.llm.tables import add_struct_fields, to_utf8_bytes, workspace
from lakesteward.sources.scratch import materialize

UNDETERMINED = "und"

# Training limits: the maximum number of distinct texts per language, and the maximum number of languages.
TEXTS_PER_LANGUAGE = 1_000
MAX_LANGUAGES = 64

# ISO 639-1 codes by family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Finnic": ("et", "fi"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "ur"),
    "Malayic": ("id", "ms"),
}

_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 4
_EPOCHS = 12
_PENALTY = 10.0
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "family_pred": pa.string()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Classes and weights (one column per class pair) for the family classifier (key None) and for each family."""

    choices: dict[str | None, tuple[list[str], np.ndarray]]


def fit_language_model(
    train_df: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a model on up to `texts_per_language` distinct, untruncated texts per label, sampled by hash.

    Rows with a null label or no letters in their text are ignored. Each SVM is fitted in its own Spark task and
    takes 128 KiB, so `max_languages` bounds the model size. Raises ValueError if there are more labels than that.
    """
    spark = train_df.sparkSession
    valid_df = train_df.select(
        F.col(label).cast("string").alias("lang"), F.col(text).alias("text")
    )
    valid_df = valid_df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    with workspace(spark):
        hashed_df = valid_df.withColumn("draw", F.xxhash64("text"))
        hashes = materialize(hashed_df.select("lang", "draw").distinct())
        counts = dict(hashes.groupBy("lang").count().take(max_languages + 1))
        if len(counts) > max_languages:
            raise ValueError(
                f"column {label} has more than {max_languages} different labels"
            )
        sample_keys = materialize(
            _sample_per_language(hashes, counts, texts_per_language)
        )
        sample = hashed_df.join(
            F.broadcast(sample_keys), ["lang", "draw"], "left_semi"
        ).dropDuplicates(["lang", "draw"])
        tree = _build_class_hierarchy(list(counts), families)
        class_pairs = [
            (node, pair)
            for node, classes in tree.items()
            for pair in combinations(classes.values(), 2)
        ]
        weights = _fit_pairwise_svms(sample, [pair for _, pair in class_pairs])
    columns = {
        node: [i for i, (parent, _) in enumerate(class_pairs) if parent == node]
        for node in tree
    }
    return LanguageModel(
        {
            node: (list(tree[node]), np.ascontiguousarray(weights[columns[node]].T))
            for node in tree
        }
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `family_pred`, using the full text as the only input. Does not shuffle.

    The score ranges from 0 to 1 and increases with the predicted class's minimum margin at each level; it is not a
    calibrated probability. Ties go to the class that sorts first. Text that is null or has no letters gets `und` with
    score 0, as does every text if the model has no languages.
    """
    classifiers = docs.sparkSession.sparkContext.broadcast(model.choices)

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _predict(classifiers.value, doc.as_py().decode(errors="replace"))
                for doc in texts
            ],
            _PREDICTION_TYPE,
        )

    return add_struct_fields(docs, predict_language(to_utf8_bytes(text)))


def _sample_per_language(
    hashes: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Keep the `sample_size` smallest hashes per language.

    Hashes are uniformly distributed, so only those below a conservative threshold need to be ranked.
    """
    thresholds = [
        (language, ((2 * sample_size + 100) / count - 0.5) * 2**64)
        for language, count in counts.items()
    ]
    thresholds_df = F.broadcast(
        create_local_df(hashes.sparkSession, thresholds, "lang string, limit double")
    )
    candidates = hashes.join(thresholds_df, "lang").where(
        F.col("draw") < F.col("limit")
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("place", row_number).where(
        F.col("place") <= sample_size
    )


def _build_class_hierarchy(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str | None, dict[str, list[str]]]:
    """Map each hierarchy node (None for the root) to its classes, and each class to the languages it covers."""
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    tree: dict[str | None, dict[str, list[str]]] = {}
    for family, language in sorted(
        (family_by_language.get(language, language), language) for language in languages
    ):
        tree.setdefault(None, {}).setdefault(family, []).append(language)
        tree.setdefault(family, {})[language] = [language]
    return tree


def _fit_pairwise_svms(
    sample: DataFrame, class_pairs: Sequence[tuple[list[str], list[str]]]
) -> np.ndarray:
    """Fit an SVM per class pair and return one row of weights for each. The pair's first class is the positive one."""
    assignments = [
        (language, svm_id, label)
        for svm_id, pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), pair)
        for language in languages
    ]

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
        vectors = [
            _extract_features(doc.as_py().decode(errors="replace"))
            for doc in examples["text"]
        ]
        weights = _fit_svm(vectors, examples["sign"].to_pylist())
        return pa.table(
            {
                "machine": examples["machine"][:1],
                "weights": [weights.astype(np.float32).tobytes()],
            }
        )

    labels_df = F.broadcast(
        create_local_df(
            sample.sparkSession, assignments, "lang string, machine int, sign int"
        )
    )
    examples = sample.withColumn("text", to_utf8_bytes("text")).join(labels_df, "lang")
    fitted = (
        examples.groupBy("machine")
        .applyInArrow(fit, "machine int, weights binary")
        .collect()
    )
    return np.frombuffer(
        b"".join(row.weights for row in sorted(fitted)), np.float32
    ).reshape(-1, 1 << _FEATURE_BITS)


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lowercased text's 1- to 4-byte n-grams into a sparse unit vector of sqrt(relative frequency) values."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    ngrams = [data]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append((ngrams[-1][:-1] << 8) | data[length:])
    hashed = (np.concatenate(ngrams) * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS)
    features, counts = np.unique(hashed, return_counts=True)
    return features.astype(np.intp), np.sqrt(counts / len(hashed), dtype=np.float32)


def _fit_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int]
) -> np.ndarray:
    """Fit a linear SVM on unit vectors by dual coordinate descent with squared hinge loss (Hsieh et al., 2008)."""
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = np.zeros(len(vectors))
    ridge = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(vectors)):
            features, values = vectors[i]
            gradient = labels[i] * (weights[features] @ values) - 1 + ridge * duals[i]
            delta = max(-duals[i], -gradient / (1 + ridge))
            if delta:
                duals[i] += delta
                weights[features] += delta * labels[i] * values
    return weights


def _predict(
    classifiers: Mapping[str | None, tuple[list[str], np.ndarray]], text: str
) -> tuple[str, float, str | None]:
    if not classifiers or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, None
    vector = _extract_features(text)
    family, family_score = _vote(*classifiers[None], *vector)
    language, language_score = _vote(*classifiers[family], *vector)
    return language, family_score * language_score, family


def _vote(
    classes: list[str], weights: np.ndarray, features: np.ndarray, values: np.ndarray
) -> tuple[str, float]:
    """Return the class with the most one-vs-one votes and a score from its minimum margin. Total margin breaks ties."""
    margins: dict[str, list[float]] = {name: [] for name in classes}
    for (positive, negative), margin in zip(
        combinations(classes, 2), (values @ weights.take(features, 0)).tolist()
    ):
        margins[positive].append(margin)
        margins[negative].append(-margin)
    predicted = max(
        classes,
        key=lambda name: (
            sum(margin > 0 for margin in margins[name]),
            sum(margins[name]),
        ),
    )
    return predicted, (1 + tanh(2 * min(margins[predicted], default=inf))) / 2
