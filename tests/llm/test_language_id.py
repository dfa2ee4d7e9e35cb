"""Test language span detection on synthetic languages and accuracy on held-out documents."""

import zlib
from itertools import product

import pytest

from basketry.llm import jobs
from basketry.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_sorted_by_id, documents, prose
from tests.support import make_df, load, to_pandas

SYLLABLES = {
    "ka": ("ka", "lo", "mi", "ren", "tu"),
    "zu": ("zü", "sch", "pf", "ei", "mi"),
    "ru": ("ра", "но", "сти", "жё"),
}


def generate_text(lang, n_words, seed=0):
    return prose(n_words, seed, SYLLABLES[lang])


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        (n, generate_text(lang, 150, n), lang)
        for n, lang in enumerate([*SYLLABLES] * 4)
    ]
    model = fit_language_model(
        make_df(
            spark, DOCUMENTS_SCHEMA, [*rows, (50, "unlabelled", None), (51, None, "ka")]
        )
    )
    return lambda *texts, **options: collect_sorted_by_id(
        identify_languages(documents(spark, texts), model, **options)
    )


def test_splits_mixed_text_into_spans_with_code_point_offsets(identify):
    segments = [
        ("zu", generate_text("zu", 20)),
        ("ka", generate_text("ka", 90)),
        ("ru", generate_text("ru", 15)),
    ]
    text = " ".join(segment for _, segment in segments)
    _, row = identify(generate_text("ru", 5), text)
    assert [(s["lang"], text[s["start"] : s["end"]]) for s in row["spans"]] == segments
    assert row["lang_pred"] == "ka"
    letter_fraction = sum(map(str.isalpha, segments[1][1])) / sum(
        map(str.isalpha, text)
    )
    assert row["score"] == pytest.approx(letter_fraction, abs=1e-3)


def test_switch_penalty_controls_single_word_spans(identify):
    text = f"{generate_text('ka', 20)} zü {generate_text('ka', 20, 1)}"
    assert [span["lang"] for span in identify(text)[0]["spans"]] == ["ka"]
    assert "zu" in [
        span["lang"] for span in identify(text, switch_penalty=1.0)[0]["spans"]
    ]


def test_unseen_words_are_classified_by_script(identify):
    [row] = identify(f"{generate_text('ka', 20)} щ {generate_text('ka', 20, 1)}")
    assert [span["lang"] for span in row["spans"]] == ["ka", "ru", "ka"]


def test_only_text_without_letters_is_undetermined(identify):
    *non_alphabetic, unknown_script = identify(None, "", "12 + 3 = 15 😀 ×", "λόγος")
    assert all(
        (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])
        for row in non_alphabetic
    )
    assert unknown_script["lang_pred"] in SYLLABLES


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words"], lang=None)
    assert (
        collect_sorted_by_id(identify_languages(docs, fit_language_model(docs)))[0][
            "lang_pred"
        ]
        == "und"
    )


def test_learns_all_labels_with_many_rare_languages(spark):
    # Each of these 343 synthetic languages has one word, which is also its label.
    labels = ["".join(letters) for letters in product("bdfgklm", "aeiouyä", "nprstvz")]
    rows = [
        (n, f"{label} " * 20, label) for n, label in enumerate(labels + labels[:300])
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).coalesce(1)
    model = fit_language_model(docs)
    assert sorted(model.languages) == sorted(labels)
    predictions = collect_sorted_by_id(identify_languages(docs, model))
    assert [row["lang_pred"] for row in predictions] == [label for _, _, label in rows]


def test_held_out_accuracy(spark, sample_dir):
    predictions = to_pandas(jobs.document_languages(spark, sample_dir)).merge(
        load(sample_dir, "documents")
    )
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id
    ]
    assert predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98
