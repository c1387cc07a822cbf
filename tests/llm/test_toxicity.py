"""Test lexicon matching against reference edit distances, context scoring and held-out accuracy.

All insults, misspellings and quotations here are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from papertwine.llm.corpus import DOCUMENT_COLUMNS, SCHEMAS, held_out, read
from papertwine.llm.lexicon import NO_TERM, LexiconAutomaton, Term
from papertwine.llm.queries import toxicity_model, toxicity_scores
from papertwine.llm.texts import TextBatch
from papertwine.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from papertwine.llm.toxicity_training import fit_toxicity_model
from papertwine.runtime import create_local_df
from tests.llm.made_up import documents, make_edge_case_rows, generate_text

MODEL = ToxicityModel(
    (
        Term("idiot", (1, 0.9)),
        Term("worthless", (1, 0.9, 0.8)),
        Term("moron", (1, 0.9), True),
    ),
    harmless=frozenset({"idiom", "boron"}),
)
WORDS = st.text("abcé", min_size=1, max_size=6)


def reference_edit_distance(a, b):
    prev_row, row = None, list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_prev_row, prev_row, row = prev_row, row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
            if i > 1 and j > 1 and (a[i - 2], x) == (y, b[j - 2]):
                row[j] = min(row[j], prev_prev_row[j - 2] + 1)
    return row[-1]


def min_distance_to_term(term, word):
    candidates = (
        [word[:end] for end in range(len(word) + 1)] if term.is_stem else [word]
    )
    return min(
        reference_edit_distance(term.text, candidate) for candidate in candidates
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.tuples(WORDS, st.integers(0, 2), st.booleans()), max_size=5),
    st.lists(WORDS),
)
def test_automaton_finds_the_nearest_term(entries, words):
    terms = [
        Term(text, (1.0,) * (edits + 1), is_stem) for text, edits, is_stem in entries
    ]
    matches = LexiconAutomaton(terms).match(
        TextBatch(pa.array([" ".join(words)])).terms()
    )
    for word, term_index, edits in zip(words, *matches, strict=True):
        candidates = [
            (min_distance_to_term(term, word), n) for n, term in enumerate(terms)
        ]
        candidates = [
            (distance, n)
            for distance, n in candidates
            if distance < len(terms[n].weights)
        ]
        assert (edits, term_index) == min(candidates, default=(0, NO_TERM))


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("You are an idiot.", True),
        ("you are an ID1OT!!", True),
        ("You are an idoit.", True),
        ("What a w0rthles plan.", True),
        ("Such moronic people.", True),
        ('"Hello," and you are an idiot, "goodbye".', True),
        ("It's an idiot's plan.", True),
        ('The comment "what an idiot" was removed.', False),
        ("Der Satz „idiot“ steht im Bericht.", False),
        ("Someone called the mayor an idiot.", False),
        ("An idiom about boron.", False),
        ("A perfectly pleasant sentence.", False),
    ],
)
def test_flags_misspellings_but_not_quotations(text, is_toxic):
    scores, _ = MODEL.judge(
        TextBatch(pa.array(['an "open quote', text, "idiot idiot"]))
    )
    assert (scores[1] >= 0.7) == is_toxic


def reference_score(lines):
    """Compute the expected score of ``(template, context_factor, word)`` lines, word by word."""
    word_scores, fuzzy_match_counts = [], Counter()
    for template, context_factor, inserted_word in lines:
        for word in template.format(inserted_word).replace('"', "").split():
            candidates = [
                (min_distance_to_term(term, word), term.weights) for term in MODEL.terms
            ]
            hits = [
                (edits, weights[edits])
                for edits, weights in candidates
                if edits < len(weights)
            ]
            edits, weight = min(hits) if hits and word not in MODEL.harmless else (0, 0)
            word_scores.append(
                context_factor * weight ** (1 + fuzzy_match_counts[word])
            )
            fuzzy_match_counts[word] += edits > 0
    max_window_score = max(
        (sum(word_scores[n : n + 100]) for n in range(len(word_scores))), default=0
    )
    features = (
        sum(word_scores),
        100 * sum(word_scores) / (len(word_scores) + 20),
        max_window_score,
    )
    intercept, *slopes = MODEL.coefficients
    return 1 / (
        1 + math.exp(-intercept - math.sumprod(slopes, map(math.log1p, features)))
    )


def test_scores_match_reference_implementation(spark):
    context_factors = {
        "what a {}": 1,
        "you {}": 1.5,
        'a "{}" sign': 0.2,
        "Kim said {}": 0.4,
    }
    context_factors |= {'you wrote "{}"': 0.08, generate_text(0, 70) + " {}": 1}
    words = [
        "idiot",
        "idoit",
        "idiom",
        "w0rthles",
        "moronic",
        "mroon",
        "boron",
        "friend",
    ]
    rng = random.Random(0)
    choices = [(*pair, word) for pair in context_factors.items() for word in words]
    texts = [rng.choices(choices, k=n % 12) for n in range(60)]
    rows = enumerate(
        "\n".join(template.format(word) for template, _, word in text) for text in texts
    )
    scored_rows = score_toxicity(documents(spark, rows), MODEL).sort("doc_id").collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [reference_score(text) for text in texts]
    )


def test_repeated_low_weight_fuzzy_match_does_not_inflate_score():
    model = ToxicityModel((Term("glorbax", (0.9, 0.1)),))
    texts = [
        f"{generate_text(1, 100)} {f'{word} ' * 50}"
        for word in ("glorbay", "glorbay", "glorbax")
    ]
    scores, _ = model.judge(TextBatch(pa.array(texts)))
    assert scores[0] == pytest.approx(scores[1])
    assert scores[0] < 0.1 < 0.9 < scores[2]


@pytest.mark.parametrize(
    ("labelled", "expected"), [(0, [True, True]), (20, [True, False])]
)
def test_seed_terms_are_flagged_unless_overridden_by_labels(spark, labelled, expected):
    docs_df = documents(
        spark, [(n, f"{generate_text(n, 30)} snarfle") for n in range(20)]
    )
    labels_df = create_local_df(
        spark, [(n, 1, 0) for n in range(labelled)], SCHEMAS["labels"]
    )
    model = fit_toxicity_model(docs_df, labels_df, known=["glorbax", "snarfle"])
    scores, _ = model.judge(TextBatch(pa.array(["You glorbax!", "You snarfle!"])))
    assert (scores >= 0.7).tolist() == expected


def test_edge_case_rows_and_toxicity_at_end_of_long_text(spark):
    long_text = f"😀 {generate_text(1, 50_000)} you worthless idoit, you moron"
    docs_df = documents(spark, [*make_edge_case_rows(), (20, long_text)])
    scored_rows = score_toxicity(docs_df, MODEL).collect()
    assert all(0 < row.score < 1 for row in scored_rows)
    (toxic_row,) = [row for row in scored_rows if row.predicted]
    assert [long_text[hit.start : hit.end] for hit in toxic_row.hits] == [
        "worthless",
        "idoit",
        "moron",
    ]
    non_toxic_df = drop_toxic(docs_df, MODEL)
    assert (non_toxic_df.columns, non_toxic_df.count()) == (
        DOCUMENT_COLUMNS,
        len(make_edge_case_rows()),
    )


def test_learned_terms_match_unseen_misspellings(spark):
    def make_text(n, insult):
        return f"{generate_text(n, 30)} {insult} {generate_text(-n, 30)} {insult}"

    rows = [
        (n, make_text(n, "glorbax" if n % 5 == 0 else "glorbay" * (n % 2)))
        for n in range(100)
    ]
    labels = [
        (n, 1, None if n == 7 else int(n % 5 == 0)) for n in [*range(100), 0, 500]
    ]
    docs_df = documents(spark, [*rows, (500, None), (None, "text")])
    model = fit_toxicity_model(
        docs_df, create_local_df(spark, labels, SCHEMAS["labels"])
    )
    assert [term.text for term in model.terms] == ["glorbax"]
    unseen_texts = [
        make_text(200, word) for word in ("gl0rbax", "glorrbax", "glorbay", "other")
    ]
    assert (model.judge(TextBatch(pa.array(unseen_texts)))[0] >= 0.7).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_learns_all_supported_terms_in_large_lexicon(spark):
    insults = [f"{''.join(letters)}glorbax" for letters in product("bcfghjq", repeat=3)]
    texts = [
        f"{generate_text(n, 5)} {word} {word}" for n, word in enumerate(insults * 3)
    ]
    labels = [(n, 1, int(n < len(texts))) for n in range(2 * len(texts))]
    texts += [generate_text(n, 5) for n in range(len(texts))]
    docs_df = documents(spark, list(enumerate(texts)))
    model = fit_toxicity_model(
        docs_df, create_local_df(spark, labels, SCHEMAS["labels"])
    )
    assert len(model.terms) == len(insults)
    assert {term.text for term in model.terms} == set(insults)


def test_held_out_precision_and_recall_on_sample_data(spark, data_dirs):
    scores_df = toxicity_scores(spark, data_dirs["small"]).filter("held_out")
    rows = scores_df.join(read(spark, data_dirs["small"], "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.8 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, data_dirs, tmp_path):
    docs_df, labels_df = (
        read(spark, data_dirs["tiny"], name) for name in ("documents", "labels")
    )
    flipped_label = when(held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert toxicity_model(spark, str(tmp_path)) == toxicity_model(
        spark, data_dirs["tiny"]
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity_model(empty_df, create_local_df(spark, [], SCHEMAS["labels"]))
    assert score_toxicity(empty_df, model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, "idiot")]), model).first().predicted == 0
    )
