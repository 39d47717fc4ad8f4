"""The quality and the toxicity classifier. All texts, junk and insults here are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from netkiln.llm.boosting import BoostingConfig
from netkiln.llm.documents import sample_labelled_documents
from netkiln.llm.levenshtein import LevenshteinTrie
from netkiln.llm.quality import fit_quality, quality_score
from netkiln.llm.text_statistics import compute_text_statistics
from netkiln.llm.toxicity import fit_toxicity, toxicity_score
from netkiln.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose

INSULTS = ("dimwit", "blockhead", "nincompoop", "crétin")


def make_labelled_dfs(spark, examples: list[tuple[str, int]]):
    """Build the documents and labels DataFrames, both including duplicate rows and nulls."""
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    edge_case_labels = [(None, 1), (-1, None), (-2, 7), (10**9, 1)]
    documents_df = make_documents_df(
        spark, rows + rows[:3] + [(None, "no id"), (-1, None), (-2, "")]
    )
    return documents_df, create_small_df(
        spark, labels + labels[:3] + edge_case_labels, "doc_id long, label int"
    )


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    documents_df = spark.range(3000).selectExpr("id AS doc_id", "'text' AS text")
    labels_df = spark.range(1000, 9000).selectExpr("id AS doc_id", "id % 2 AS label")
    first, second = (
        sorted(
            sample_labelled_documents(
                documents_df, labels_df.repartition(n), 50
            ).collect()
        )
        for n in (1, 5)
    )
    assert first == second and len(first) == 50


def test_boosted_trees_learn_xor_and_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.5)).astype(int)
    model = BoostingConfig(trees=30, depth=3, feature_share=1).fit(
        features[:3000], labels[:3000]
    )
    assert ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    def predict_margin(row, tree, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return predict_margin(row, tree, 2 * node + (2 if goes_right else 1))

    margins = np.array(
        [
            model.prior + sum(predict_margin(row, tree) for tree in range(30))
            for row in features[:40]
        ]
    )
    np.testing.assert_allclose(
        model.probabilities(features[:40]), 1 / (1 + np.exp(-margins))
    )


def test_text_statistics_match_expected_values():
    actual = {
        name: values[0]
        for name, values in compute_text_statistics(
            pa.array(["Go go go go go.\n#1\n#1"])
        ).items()
    }
    expected = {
        "bytes": 21,
        "words": 7,
        "upper_case_share": 1 / 21,
        "digit_share": 2 / 21,
        "symbol_share": 2 / 21,
    }
    expected |= {
        "echoed_word_share": 3 / 7,
        "repeated_word_share": 3 / 7,
        "top_word_share": 3 / 7,
    }
    expected |= {
        "repeated_triple_share": 0,
        "finished_line_share": 1 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a a a",
        "a a a",
        generate_prose(0, 50),
        "",
    ]
    batch_stats = compute_text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        assert all(
            values[0] == batch_stats[name][i]
            for name, values in compute_text_statistics(pa.array([text])).items()
        )


def generate_junk_text(seed: int) -> str:
    words = generate_prose(seed, 60).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:6] * 10)),
    ][seed % 3]


def test_quality_classifier_separates_held_out_junk_from_prose(spark):
    examples = [(generate_prose(seed, 20 + seed), 1) for seed in range(150)] + [
        (generate_junk_text(seed), 0) for seed in range(45)
    ]
    model = fit_quality(*make_labelled_dfs(spark, examples))
    held_out = [(1, generate_prose(seed, 80)) for seed in range(500, 520)] + [
        (0, generate_junk_text(seed)) for seed in range(500, 520)
    ]
    held_out += [(0, generate_prose(0, 2000) + generate_junk_text(1) * 3000)]
    scored_rows = (
        make_documents_df(spark, held_out)
        .select("doc_id", quality_score(spark, model))
        .collect()
    )
    assert all(
        (score > 0.5) == is_high_quality for is_high_quality, score in scored_rows
    )


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, quality_score), (fit_toxicity, toxicity_score)]
)
@pytest.mark.parametrize(
    "examples",
    [[], [("one kind", 1)], [(text, len(text or "") % 2) for text in EDGE_CASE_TEXTS]],
)
def test_classifiers_handle_degenerate_training_sets_edge_cases_and_empty_input(
    spark, fit, score, examples
):
    score_col = score(spark, fit(*make_labelled_dfs(spark, examples)))
    texts_df = make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS * 2))).select(
        "doc_id", "text"
    )
    invalid_utf8_df = spark.range(99, 100).select(
        "id", F.unhex(F.lit("61FFC2")).cast("string")
    )
    scores = [
        value
        for _, value in sorted(
            texts_df.union(invalid_utf8_df).select("doc_id", score_col).collect()
        )
    ]
    assert all(0 <= value <= 1 for value in scores) and scores[0] == scores[1]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) : -1]
    assert make_documents_df(spark, []).select(score_col).collect() == []


@settings(max_examples=200, deadline=None, database=None)
@given(
    limits=st.dictionaries(
        st.text("abé😀", min_size=1, max_size=9), st.integers(0, 3), max_size=6
    ),
    words=st.lists(st.text("abcé😀", max_size=12), max_size=12),
)
def test_levenshtein_trie_matches_brute_force(limits, words):
    actual = LevenshteinTrie(list(limits), list(limits.values())).matches(
        pa.array(words, pa.string())
    )
    expected = [
        [word_idx, term_idx, brute_force.edit_distance(word, term)]
        for word_idx, word in enumerate(words)
        for term_idx, term in enumerate(limits)
        if brute_force.edit_distance(word, term) <= limits[term]
    ]
    assert sorted(actual.T.tolist()) == expected


def test_levenshtein_trie_matches_max_length_terms():
    assert LevenshteinTrie(["ab" * 28], [7]).matches(
        pa.array(["ab" * 31 + "a", "ab" * 32])
    ).T.tolist() == [[0, 0, 7]]


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(0)
    toxic = [
        f"{generate_prose(seed, 20)} {rng.choice(INSULTS)} {generate_prose(-seed, 20)}"
        for seed in range(1, 81)
    ]
    clean = [
        generate_prose(seed, 40) + " a blockheat" * (seed % 50 == 0)
        for seed in range(100, 700)
    ]
    duplicates = [f"{toxic[0]} bystander says hello"] * 30
    return fit_toxicity(
        *make_labelled_dfs(
            spark,
            [(text, 1) for text in toxic + duplicates] + [(text, 0) for text in clean],
        )
    )


def test_toxicity_model_learns_insults_and_ignores_spurious_cooccurrences(toxicity):
    assert set(np.array(toxicity.finder.terms)[toxicity.strengths > 0]) == set(INSULTS)
    assert "bystander" not in toxicity.finder.terms


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("What a dimwit.", True),
        ("You—BLOCKHEAD!", True),
        ("Quel CRÉTIN", True),
        ("such a d1mwit", True),
        ("such a dim*it", True),
        ("that nincommpop again", True),
        ("quel cretin", True),
        ('An unclosed " does not excuse a dimwit', True),
        ('"Fine," he muttered, dimwit that he is, "fine."', True),
        (generate_prose(0, 60_000) + " dimwit", True),
        (generate_prose(0, 60_000), False),
        ("the blockheat engine", False),
        ("a dim light", False),
        ('The sign read "dimwit" in red.', False),
        ("Il a écrit « crétin » au mur.", False),
        ("The word “blockhead” is rude.", False),
    ],
    ids=lambda value: str(value)[-30:],
)
def test_flags_misspelled_insults_but_not_quoted_insults(toxicity, text, is_toxic):
    scores = toxicity.scores(pa.array(['you said "', text, '" word you']))
    assert (scores[1] >= 0.5) == is_toxic and scores[1] == toxicity.scores(
        pa.array([text])
    )[0]


def test_toxicity_score_decreases_with_mitigating_context(toxicity):
    texts = [
        "you dimwit",
        "a dimwit",
        "he is not a dimwit",
        "she called him a dimwit",
        'she said "dimwit" once',
    ]
    assert (np.diff(toxicity.scores(pa.array(texts))) < 0).all()


def test_flags_known_terms_without_training_labels(spark):
    model = fit_toxicity(*make_labelled_dfs(spark, []), known_terms=["Dimwit"])
    assert (model.scores(pa.array(["a dimmwit", "a summit"])) >= 0.5).tolist() == [
        True,
        False,
    ]
