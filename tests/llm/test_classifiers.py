"""Tests for toxicity scoring and language identification on held-out rows. The abusive sentences are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import jobs
from reelrank.llm.abuse_features import FEATURE_NAMES, extract_abuse_features
from reelrank.llm.calibrated_trees import (
    BoostingParams,
    CalibratedTrees,
    fit_isotonic_regression,
)
from reelrank.llm.corpus import read_corpus_table
from reelrank.llm.language_id import LanguageIdentifier, LanguageParams
from reelrank.llm.toxicity import ToxicityModel
from tests.llm.support import (
    documents,
    generate_random_words,
    colliding_columns_preserved,
    add_colliding_columns,
)
from tests.support import append_table_file, table


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def copy_with_corrupted_holdout_labels(spark, source_dir, target_dir):
    """Copy a corpus with corrupted holdout labels and languages to expose leakage, and return the true values."""
    docs, labels = (
        read_corpus_table(spark, source_dir, name).toArrow().to_pylist()
        for name in ("documents", "labels")
    )
    for name, rows, overrides in (
        ("documents", docs, {"lang": "xx"}),
        ("labels", labels, {"toxic": 1}),
    ):
        append_table_file(
            target_dir,
            name,
            pa.Table.from_pylist(
                [r | overrides if is_held_out(r["doc_id"]) else r for r in rows]
            ),
        )
    return {row["doc_id"]: row["lang"] for row in docs}, {
        row["doc_id"]: row["toxic"] for row in labels
    }


def test_abuse_features_match_hand_computed_values():
    texts = pa.array(
        ["YOU utter id1ot!! Damn, sloozy i.d.i.o.t.s", "idiot", None, "", "you"]
    )
    sentence, single_word, null, empty, _ = (
        dict(zip(FEATURE_NAMES, row)) for row in extract_abuse_features(texts, ["sloo"])
    )
    assert sentence == pytest.approx(
        {
            "insult_density": 2 / 6,
            "profanity_density": 1 / 6,
            "threat_density": 0,
            "learned_density": 1 / 6,
            "abuse_density": 4 / 6,
            "abusive_words": 4,
            "distinct_abusive_words": 4,
            "abuse_in_worst_passage": 4,
            "second_person_density": 1 / 6,
            "second_person_proximity": 1 - 2 / 50,
            "capitals_rate": 1 / 6,
            "exclamation_rate": 2 / 6,
            "punctuation_rate": 3 / 6,
            "obfuscation_rate": 2 / 6,
            "obfuscated_abuse_rate": 2 / 6,
            "words": 6,
        }
    )
    assert (
        single_word["abuse_in_worst_passage"],
        single_word["second_person_proximity"],
    ) == (1, 0)
    assert not any(null.values()) and not any(empty.values())


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = fit_isotonic_regression(
        np.array([1, 2, 3, 3, 4, 5.0]), np.array([0, 1, 0, 1, 0, 1.0])
    )
    assert np.interp([1, 2, 3, 4, 5], knots, probabilities).tolist() == [
        0,
        0.5,
        0.5,
        0.5,
        1,
    ]


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.random((6000, 3))
    probabilities = np.where((features[:, 0] > 0.5) & (features[:, 1] < 0.6), 0.8, 0.1)
    model = CalibratedTrees.fit(
        features[:5000],
        (rng.random(5000) < probabilities[:5000]) * 1.0,
        BoostingParams(),
    )
    assert np.abs(model.predict(features[5000:]) - probabilities[5000:]).mean() < 0.04


def test_toxicity_model_learns_new_slurs_and_detects_them_anywhere_in_text(spark):
    rng = random.Random(1)

    def make_text(num_words, *slurs):
        return " ".join([*generate_random_words(rng, num_words), *slurs])

    rows = [
        (n, make_text(rng.randint(5, 200), *[f"zoggle{n}"] * 3 * (n % 4 == 0)))
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
        (300, 0),
    ]
    train_df = add_colliding_columns(
        documents(spark, [*rows, rows[0], (None, "zoggle"), (300, None)]),
        "toxic",
        "features",
    )
    model = ToxicityModel.fit(
        train_df, table(spark, "doc_id bigint, toxic int", labels)
    )
    assert len(model.stems) == 1 and "zoggle".startswith(model.stems[0])

    clean_texts = [None, "", make_text(50), make_text(50_000)]
    toxic_texts = [
        make_text(30, "Z0GGLES!", "zoggled", "z.o.g.g.l.e"),
        make_text(50_000, *["zoggle"] * 3),
    ]
    docs_df = add_colliding_columns(
        documents(
            spark, [(None, text) for text in [*clean_texts, *toxic_texts, *clean_texts]]
        ),
        "score",
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and colliding_columns_preserved(
        filtered_rows := filtered_df.collect()
    )
    assert [row.text for row in filtered_rows] == clean_texts * 2
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 1)], 1)])
def test_toxicity_score_is_constant_without_both_label_classes(spark, labels, score):
    docs_df = documents(spark, [(1, "you idiot"), (2, None)])
    model = ToxicityModel.fit(docs_df, table(spark, "doc_id bigint, toxic int", labels))
    assert [row.score for row in model.score(docs_df).collect()] == [score, score]


def test_toxicity_and_language_jobs_are_accurate_on_holdout_set(
    spark, small_data, tmp_path
):
    languages, labels = copy_with_corrupted_holdout_labels(spark, small_data, tmp_path)
    toxicity_rows = jobs.toxicity_scores(spark, str(tmp_path)).collect()
    language_rows = jobs.document_languages(spark, str(tmp_path)).collect()
    for rows in (toxicity_rows, language_rows):
        assert len(rows) == len(languages)
        assert all(
            row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
            for row in rows
        )
    holdout_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in toxicity_rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred = np.array(holdout_pairs).T
    assert y_pred[y_true == 1].mean() >= 0.6 and y_pred[y_true == 0].mean() <= 0.03
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in language_rows
                if row.held_out
            ]
        )
        > 0.97
    )


def test_identifies_multi_script_languages_and_rejects_unknown_languages(spark):
    rng = random.Random(2)
    scripts = [
        ("one", ["ka", "li", "mo", "tu"]),
        ("one", ["жа", "ли", "мо"]),
        ("two", ["sch", "ei", "en", "au"]),
    ]

    def make_text(num_words, syllables):
        return " ".join(generate_random_words(rng, num_words, syllables))

    rows = [
        (None, make_text(rng.randint(3, 80), syllables), lang)
        for lang, syllables in scripts * 60
    ]
    rows += [
        rows[0],
        (1, None, "one"),
        (2, "123", "digits"),
        (3, make_text(9, "qxz"), None),
    ]
    params = LanguageParams(sample_per_language=50)
    model = LanguageIdentifier.fit(
        add_colliding_columns(documents(spark, rows, "lang string"), "slots"), params
    )
    assert set(model.languages) == {"one", "two"}

    mixed_language_text = (
        f"{make_text(300, scripts[2][1])} {make_text(40_000, scripts[0][1])}"
    )
    uppercase_texts = [make_text(20, syllables).upper() for _, syllables in scripts]
    texts = [
        *uppercase_texts,
        mixed_language_text,
        make_text(40, "qxz"),
        None,
        "",
        "4 !",
    ]
    predictions = model.predict(
        add_colliding_columns(
            documents(spark, [(1, text) for text in texts]), "language"
        )
    ).collect()
    assert [row.language for row in predictions] == [
        "one",
        "one",
        "two",
        "one",
        *["und"] * 4,
    ] and colliding_columns_preserved(predictions)
    assert predictions[4].rejected and predictions[4].nearest_language in ("one", "two")
    assert [(row.nearest_language, row.similarity) for row in predictions[5:]] == [
        ("und", 0)
    ] * 3


def test_language_is_undetermined_without_training_data(spark):
    model = LanguageIdentifier.fit(documents(spark, [], "lang string"))
    assert model.predict(documents(spark, [])).collect() == []
    assert tuple(model.predict(documents(spark, [(1, "word")])).first()) == (
        1,
        "word",
        "und",
        "und",
        0,
        True,
    )
