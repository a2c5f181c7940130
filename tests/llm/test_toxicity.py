"""Tests for the toxicity classifier. The abusive sentences are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stocklane.llm.queries import toxicity_scores
from stocklane.llm.toxicity.boosting import BoostedTrees, IsotonicCalibrator
from stocklane.llm.toxicity.classifier import drop_toxic, score_toxicity, train_toxicity
from stocklane.llm.toxicity.features import extract_text_features
from stocklane.llm.toxicity.lexicon import Term
from tests.llm.corpus import documents, generate_text, create_documents_df


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def extract_feature_dicts(*texts: str, lexicon=()) -> list[dict[str, float]]:
    columns = extract_text_features(pa.array(texts), lexicon)
    return [dict(zip(columns, values)) for values in zip(*columns.values())]


def test_features_match_hand_computed_values():
    targeted, distant, pronoun_only, empty = extract_feature_dicts(
        "YOU are an 1d10t!", "idiot a b c d e f you", "you", ""
    )
    assert (
        targeted["insult_density"]
        == targeted["obfuscation_rate"]
        == targeted["shouted_rate"]
        == 0.25
    )
    assert (
        targeted["exclamation_rate"] == 0.25
        and targeted["disguised_suspect_count"] == 1
    )
    assert (targeted["aimed_suspect_count"], targeted["second_person_closeness"]) == (
        1,
        pytest.approx(1 / 3),
    )
    assert (distant["aimed_suspect_count"], distant["second_person_closeness"]) == (
        0,
        pytest.approx(1 / 7),
    )
    assert pronoun_only["second_person_closeness"] == 0 and not any(empty.values())


@pytest.mark.parametrize(
    "word", ["Stupid,", "s.t.u.p.i.d", "stuuuupid", "$tupid", "stup1d", "(STUPID)"]
)
def test_detects_obfuscated_insults(word):
    assert extract_feature_dicts(word)[0]["insult_count"] == 1


@pytest.mark.parametrize(
    "word",
    [
        "\u0456di\u043et",
        "IDIO\u0422!",
        "m\u03bfr0n",
        "id\u200biot",
        "ｉｄｉｏｔ！",
        "𝐢𝐝𝐢𝐨𝐭",
        "foooool",
        "wooorthlessss",
    ],
)
def test_homoglyphs_and_elongated_double_letters_count_as_obfuscation(word):
    (features,) = extract_feature_dicts(word)
    assert (
        features["insult_count"]
        == features["disguised_suspect_count"]
        == features["obfuscation_rate"]
        == 1
    )


def test_detects_obfuscated_learned_terms():
    (features,) = extract_feature_dicts(
        "zoooorg z\u043eorg zorg", lexicon=[Term("zoorg", 0.5, True)]
    )
    assert features["leading_term_count"] == 2


def test_non_latin_scripts_and_accents_do_not_count_as_obfuscation():
    (features,) = extract_feature_dicts(
        "сор хор και ποιος größer señor 日本語 👩\u200d💻 looser"
    )
    assert features["obfuscation_rate"] == features["insult_count"] == 0


def test_stem_matches_unseen_words():
    assert (
        extract_feature_dicts(
            "zorgle zorgish zora", lexicon=[Term("zorg*", 0.5, True)]
        )[0]["leading_term_count"]
        == 2
    )


def test_trees_learn_feature_interaction_and_calibration_pools_adjacent_violators():
    features = np.random.default_rng(0).random((2000, 4))
    y_true = (
        (features[:, 0] > 0.3) & (features[:, 1] > 0.6) | (features[:, 2] > 0.8)
    ).astype(int)
    assert (
        np.mean(
            (BoostedTrees(features[:1500], y_true[:1500]).margins(features[1500:]) > 0)
            == y_true[1500:]
        )
        > 0.95
    )
    calibrate = IsotonicCalibrator(np.array([1.0, 2, 3, 4]), np.array([0, 1, 0, 1]))
    assert calibrate(np.array([-9, 1, 2.5, 4, 9])).tolist() == [0, 0, 0.5, 1, 1]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(i, 30 + i % 47)
        + (f" zorg{generate_text(i, 1).lower()}" if i % 4 == 0 else "")
        for i in range(200)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(202)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    return train_toxicity(
        documents(spark, [*texts, None, ""]).withColumn("label", F.lit(1)),
        labels(spark, label_rows),
    )


def test_trained_model_handles_edge_case_rows(spark, model):
    toxic_text = generate_text(900, 60) + " zorgnew"
    long_text_with_toxic_suffix = generate_text(901, 100_000) + " zorgnew"
    rows = [
        (None, None),
        (1, ""),
        (2, generate_text(902, 60)),
        (3, toxic_text),
        (3, toxic_text),
        (4, long_text_with_toxic_suffix),
    ]
    documents_df = create_documents_df(spark, rows).withColumn("score", F.lit("mine"))
    scored = score_toxicity(documents_df, model).collect()
    assert [row.predicted for row in scored] == [0, 0, 0, 1, 1, 1]
    assert scored[0].score == scored[1].score and all(
        0 <= row.score <= 1 for row in scored
    )
    assert drop_toxic(documents_df, model).collect() == documents_df.collect()[:3]
    assert score_toxicity(documents_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("known", "score"), [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1)], 1)]
)
def test_single_class_or_empty_labels_give_constant_score(spark, known, score):
    documents_df = documents(spark, ["one text", "another"])
    assert {
        row.score
        for row in score_toxicity(
            documents_df, train_toxicity(documents_df, labels(spark, known))
        ).collect()
    } == {score}


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_root, tmp_path
):
    data_dir = sample_root / "sf0.01"
    true_labels = dict(
        spark.read.parquet(str(data_dir / "labels.parquet"))
        .select("doc_id", "toxic")
        .collect()
    )
    rows = toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    assert (
        np.mean(
            [predicted == true_labels[doc_id] for doc_id, predicted in held_out.items()]
        )
        >= 0.93
    )

    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out else toxic)
        for doc_id, toxic in true_labels.items()
    ]
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    repartitioned_df = spark.read.parquet(
        str(data_dir / "documents.parquet")
    ).repartition(5)
    repartitioned_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(toxicity_scores(spark, tmp_path).collect()) == sorted(rows)
