"""Tests for fuzzy matching by edit distance, context weighting and toxicity model accuracy on held-out labels.

The insults in this module are synthetic test data.
"""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm import queries
from tarnhouse.llm.abuse_evidence import TermScanner
from tarnhouse.llm.arrays import lengths_to_offsets
from tarnhouse.llm.lexicon import FuzzyLexicon
from tarnhouse.llm.texts import code_points
from tarnhouse.llm.toxicity import fit_toxicity
from tests.llm import brute
from tests.llm.corpora import (
    documents,
    create_labels_df,
    make_edge_case_rows,
    generate_text,
)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("abé", min_size=1, max_size=6), max_size=8),
    st.lists(st.text("abéz", min_size=1, max_size=7), min_size=1, max_size=20),
    st.integers(0, 2),
)
def test_automaton_finds_nearest_term_by_edit_distance(terms, words, max_edits):
    offsets = lengths_to_offsets(np.array([len(word) for word in words]))
    lexicon = FuzzyLexicon(terms, max_edits, min_fuzzy_length=3)
    actual = lexicon.match(code_points("".join(words)), offsets[:-1], offsets[1:])
    expected = []
    for word_index, word in enumerate(words):
        distances = [
            (brute.edit_distance(word, term), term_index)
            for term_index, term in enumerate(terms)
        ]
        if candidates := [
            (edits, term_index)
            for edits, term_index in distances
            if edits <= max_edits * (len(terms[term_index]) >= 3)
        ]:
            expected.append([word_index, *reversed(min(candidates))])
    assert np.column_stack(actual).tolist() == expected


def test_stem_matches_any_suffix_but_not_misspellings():
    scanner = TermScanner({"oaf*": 1.0}, {"oafland"}, max_edits=1)
    _, hits = scanner.scan(pa.array([b"oaf oafs Oafishly oafland loafs offish"]))
    assert [(hit.word, hit.edits) for hit in hits] == [("oafs", 1), ("oafishly", 1)]


def test_context_distinguishes_abuse_from_quotation():
    texts_by_severity_desc = [
        "You are such a NITWIT.",
        "What a nitwit.",
        "What a n1twit.",
        "They called the mayor a nitwit.",
        'The banner read "go home, nitwit" in red.',
        "A nitwig is a kind of branch.",
    ]
    scanner = TermScanner({"nitwit": 1.0}, {"nitwig"}, max_edits=1)
    weights, n_words = scanner.evidence(
        pa.array([text.encode() for text in texts_by_severity_desc])
    )
    assert (np.diff(weights) < 0).all() and weights[-1] == 0 and n_words[0] == 5

    separate_docs = [b'you said "', b"nitwit", b'" to you', b'"So" nitwit "on"']
    assert scanner.evidence(pa.array(separate_docs))[0].tolist() == [0, 1, 0, 1]


def test_learned_lexicon_flags_misspellings_and_ignores_quotes_and_duplicate_passages(
    spark,
):
    clean_rows = [
        (n, f"{generate_text(n, 80)} a dullart {generate_text(-n, 5)}")
        for n in range(1, 200)
    ]
    toxic_rows = [
        (
            n,
            f"{generate_text(n, 40)} dullard {generate_text(-n, 40)} nitwit {generate_text(7 * n, 3)}",
        )
        for n in range(200, 240)
    ]
    duplicate_rows = [
        (n, f"{n} nitwit of dullard and the quiet harbour pilots of old")
        for n in range(240, 300)
    ]
    labels = [(n, int(n >= 200)) for n in range(1, 300)]
    model = fit_toxicity(
        documents(spark, clean_rows + toxic_rows + duplicate_rows),
        create_labels_df(spark, labels),
    )
    assert set(model.terms) == {"dullard", "nitwit"} and model.ordinary == {"dullart"}

    texts = [
        f"{generate_text(1, 60)} you dulard, you nitwti",
        f'{generate_text(1, 60)} the words "dullard" and "nitwit" are rude',
    ]
    scores = dict(
        model.score(documents(spark, enumerate(texts)))
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] > 0.5 > scores[1]


def test_held_out_accuracy_on_sample(spark, sample_dir, sample_labels):
    rows = [
        row
        for row in queries.toxicity_scores(spark, sample_dir).collect()
        if row.held_out
    ]
    label_predictions = [
        (sample_labels[row.doc_id]["toxic"], row.predicted)
        for row in rows
        if row.doc_id in sample_labels
    ]
    assert label_predictions.count((0, 1)) <= 1 and label_predictions.count(
        (1, 1)
    ) > label_predictions.count((1, 0))


def test_handles_edge_cases_missing_labels_and_empty_input(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "nitwit! nitwit!"),
        (2, generate_text(0, 30_000) + " nitwit" * 400),
    ]
    docs_df = documents(spark, rows, "score", "label")
    model = fit_toxicity(
        docs_df,
        create_labels_df(spark, [(None, 1), (9004, None), (9005, 0), (9005, 1)]),
        known_terms=["Nitwit"],
    )
    scored_rows = model.score(docs_df).select("doc_id", "score").collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert {doc_id for doc_id, score in scored_rows if score >= 0.5} == {1, 2}
    assert (
        fit_toxicity(docs_df.limit(0), create_labels_df(spark, []))
        .score(docs_df.limit(0))
        .count()
        == 0
    )
