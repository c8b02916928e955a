import numpy as np
import pytest

from linkmail.llm import viterbi
from linkmail.llm.language import LanguageModel, identify_languages, filter_by_language
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_docs_df,
    edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages: two in Latin script and one in Cyrillic.
SYLLABLES = {
    "ka": "ka lo mi nu re sa",
    "sch": "sch ung ei ö ber te",
    "ру": "ра то ми ну ск ов",
}


def generate_text(lang: str, num_words: int, seed: int = 99) -> str:
    return prose(seed, num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    word_counts = {"ka": 400, "sch": 200, "ру": 100}
    docs = [
        (i, generate_text(lang, word_counts[lang], i), lang)
        for lang in word_counts
        for i in range(5)
    ]
    invalid_docs = [
        (1, "text", None),
        (2, None, "xx"),
        (3, "123", "yy"),
        (4, "text", "und"),
    ]
    return LanguageModel.fit(
        add_conflicting_columns(
            create_docs_df(spark, docs + invalid_docs, LABELLED_SCHEMA)
        )
    )


def predict_languages(spark, model, *texts) -> list[tuple]:
    predictions_df = identify_languages(create_docs_df(spark, enumerate(texts)), model)
    return [row[1:] for row in rows(predictions_df.orderBy("doc_id"))]


@pytest.mark.parametrize("penalty", [0, 3, 40])
def test_decoded_path_score_matches_reference_viterbi(monkeypatch, penalty):
    monkeypatch.setattr(viterbi, "LANE_WORDS", 8)
    offsets = np.cumsum([0, 0, 1, 7, 8, 0, 300, 2, 90])
    scores = (
        np.random.default_rng(penalty)
        .integers(-6, 1, (4, offsets[-1]))
        .astype(np.float32)
    )
    scores[:, 100:180] = 0
    spans = viterbi.decode_best_spans(scores, offsets, penalty)
    labels = np.repeat(spans.label, spans.last - spans.first + 1)
    for start, end in zip(offsets, offsets[1:]):
        best_scores = np.zeros(4)
        for word_scores in scores.T[start:end]:
            best_scores = (best_scores[:, None] - penalty * (1 - np.eye(4))).max(
                axis=0
            ) + word_scores
        path = labels[start:end]
        num_switches = np.count_nonzero(np.diff(path))
        path_score = scores[path, np.arange(start, end)].sum() - penalty * num_switches
        assert path_score == best_scores.max()


def test_splits_mixed_text_at_language_boundaries(spark, model):
    parts = [
        ("sch", generate_text("sch", 30)),
        ("ру", " рато"),
        ("ka", " " + generate_text("ka", 90)),
    ]
    text = "".join(part for _, part in parts)
    _, (lang, score, spans) = predict_languages(spark, model, "öö 🙂", text)
    assert [
        (span["lang"], text[span["start"] : span["end"]]) for span in spans
    ] == parts
    letter_counts = [sum(map(str.isalpha, part)) for _, part in parts]
    assert (lang, score) == ("ka", pytest.approx(letter_counts[2] / sum(letter_counts)))


def test_single_foreign_word_in_same_script_does_not_switch_language(spark, model):
    text = f"{generate_text('ka', 9)} schungöber {generate_text('ka', 9)}"
    expected_span = {"start": 0, "end": len(text), "lang": "ka"}
    assert predict_languages(spark, model, text) == [("ka", 1.0, [expected_span])]


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    assert model.languages == ["ka", "sch", "ру"]
    *undetermined, greek = predict_languages(
        spark, model, None, "", " 12 ½ 🙂 …", "αβγ δε"
    )
    assert undetermined == [("und", 0.0, [])] * 3
    assert greek[:2] == ("ka", 0.0)


def test_spans_cover_full_text_of_edge_case_rows(spark, model):
    predictions = rows(
        identify_languages(
            add_conflicting_columns(create_docs_df(spark, edge_case_rows())), model
        )
    )
    for (doc_id, text), (actual_id, lang, score, spans) in zip(
        edge_case_rows(), predictions, strict=True
    ):
        assert doc_id == actual_id and 0 <= score <= 1
        assert (lang != "und") == any(map(str.isalpha, text or "")) == bool(spans)
        if spans:
            starts, ends = ([span[key] for span in spans] for key in ("start", "end"))
            assert [*starts, len(text)] == [0, *ends]


def test_filter_keeps_rows_in_selected_languages_unchanged(spark, model):
    mixed_text = " ".join(generate_text(lang, 50) for lang in SYLLABLES)
    texts = [generate_text("ka", 20), generate_text("ру", 20), mixed_text, "αβγ", None]
    docs_df = add_conflicting_columns(create_docs_df(spark, enumerate(texts)))
    assert rows(filter_by_language(docs_df, model)) == rows(docs_df)[:2]
    assert rows(filter_by_language(docs_df, model, ["ру"])) == rows(docs_df)[1:2]
    assert filter_by_language(docs_df, model).columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
    ]


def test_model_size_is_bounded_with_hundreds_of_languages(spark):
    docs = [(i, " ".join([chr(0x4E00 + i) * 4] * 9), f"l{i}") for i in range(300)]
    multilingual_model = LanguageModel.fit(create_docs_df(spark, docs, LABELLED_SCHEMA))
    assert multilingual_model.log_likelihood.size <= 2**23
    _, texts, languages = zip(*docs)
    assert (
        tuple(row[0] for row in predict_languages(spark, multilingual_model, *texts))
        == languages
    )


def test_untrained_model_predicts_undetermined(spark):
    empty_df = create_docs_df(spark, [], LABELLED_SCHEMA)
    untrained_model = LanguageModel.fit(empty_df)
    assert predict_languages(spark, untrained_model, "some text")[0][:2] == ("und", 0.0)
    assert rows(identify_languages(empty_df, untrained_model)) == []


def test_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    input_rows = [
        (1, generate_text("ka", 20), None),
        (2, "12 34", None),
        (3, None, None),
    ]
    docs_df = create_docs_df(spark, input_rows, LABELLED_SCHEMA)
    untrained_model = LanguageModel.fit(docs_df)
    assert rows(filter_by_language(docs_df, untrained_model)) == input_rows[:1]
    assert rows(filter_by_language(docs_df, untrained_model, ["ka"])) == []
