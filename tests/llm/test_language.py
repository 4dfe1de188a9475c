"""Test language identification accuracy on held-out data. The small cases use synthetic languages."""

from __future__ import annotations

import random
import zlib

import pytest

from lakesteward.frames import create_local_df
from lakesteward.llm.language import fit_language_model, identify_language
from lakesteward.llm.queries import predict_languages
from lakesteward.queries.inputs import read
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, generate_text

LABELLED = "lang string, text string"
SYLLABLES = {
    "da": "sk ng ør hv et en ig",
    "sv": "sk ng ör hv et en ig",
    "it": "zi one gli cc ia to",
    "other": "ku wa mb ny oo",
}


def generate_examples(seed: int, count: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (language, generate_text(rng, 40, syllables))
        for language, syllables in SYLLABLES.items()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "no label"), ("digits", "123"), ("blank", None)]
    return fit_language_model(
        create_local_df(spark, generate_examples(1, 60) + invalid_examples, LABELLED),
        texts_per_language=40,
    )


def test_model_classifies_by_family_then_by_language(model):
    assert {
        node: (classes, weights.shape[1])
        for node, (classes, weights) in model.choices.items()
    } == {
        None: (["Germanic", "Romance", "other"], 3),
        "Germanic": (["da", "sv"], 1),
        "Romance": (["it"], 0),
        "other": (["other"], 0),
    }


def test_distinguishes_languages_that_differ_by_one_letter(spark, model):
    predictions = identify_language(
        create_local_df(spark, generate_examples(2, 25), LABELLED), model
    ).collect()
    assert all(
        row["lang_pred"] == row["lang"] and row["score"] > 0.5 for row in predictions
    )


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = (
        generate_text(rng, 2_000, SYLLABLES["it"])
        + " "
        + generate_text(rng, 60_000, SYLLABLES["sv"])
    )
    assert (
        identify_language(make_corpus(spark, [text]), model).first()["lang_pred"]
        == "sv"
    )


def test_only_texts_without_a_letter_are_undetermined(spark, model):
    for row in identify_language(
        make_corpus(spark, [*EDGE_CASE_TEXTS, "²Ⅷ_"]), model
    ).collect():
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
        assert 0 <= row["score"] <= 1


def test_duplicate_training_examples_do_not_change_weights(spark, model):
    rows = generate_examples(1, 60)
    model_with_duplicates = fit_language_model(
        create_local_df(spark, rows[::-1] + rows[:1] * 500, LABELLED),
        texts_per_language=40,
    )
    assert all(
        (model_with_duplicates.choices[node][1] == weights).all()
        for node, (_, weights) in model.choices.items()
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = fit_language_model(create_local_df(spark, [], LABELLED))
    assert (
        identify_language(make_corpus(spark, ["words"]), empty_model).first()[
            "lang_pred"
        ]
        == "und"
    )


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_model(
            create_local_df(spark, generate_examples(1, 1), LABELLED), max_languages=3
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = read(spark, medium_dir, "documents")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in docs.collect()
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    masked_docs = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'leaked', lang) AS lang"
    )
    masked_docs.write.parquet(f"{tmp_path}/documents.parquet")
    held_out = predict_languages(spark, str(tmp_path)).where("held_out").collect()
    assert {row["doc_id"] for row in held_out} == true_labels.keys()
    assert sum(
        row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(true_labels)
