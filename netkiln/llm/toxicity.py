"""Toxicity scoring based on a learned lexicon, fuzzy matching and the context of each match.

Each mention of a term gets a probability of being abusive from the term's strength and its context window. Quoted
or reported insults are down-weighted, while those aimed at the reader or near other insults are up-weighted. A text
is scored by its highest-scoring mention, so low-confidence mentions do not accumulate in long texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.llm.arrays import lengths_to_segment_ids, run_starts
from netkiln.llm.boosting import sigmoid
from netkiln.llm.documents import sample_labelled_documents, sanitized_text
from netkiln.llm.levenshtein import MAX_TERM_LENGTH, LevenshteinTrie
from netkiln.llm.mentions import (
    CONTEXT_PRIORS,
    MentionFinder,
    Mentions,
    TokenizedTexts,
    max_edit_distance,
    unpack_context_flags,
)
from netkiln.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    compute_text_metric,
    rebatch_by_text_size,
)
from netkiln.runtime import materialize

# Prior on the number of abusive words in a corpus, and the minimum vocabulary size used to turn it into a rate.
_EXPECTED_TERMS, _SMALLEST_VOCABULARY = 10, 1000
# Thresholds on the probability that a mention with no context flags is abusive.
_WEAKEST = 0.05
_BYSTANDER = 0.25
_PROVEN = 0.85
_STRONGEST = 0.95

_ORDINARY_WORDS_PER_TERM = 20
# Limits the data collected to fit the context weights. Texts with more distinct mentions are unambiguous anyway.
_MAX_FIT_MENTIONS = 64
_BACKGROUND_PRIOR = -3.0
_FIT_STEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity log-odds: a strength per term, an additive weight per context, and a baseline for no mentions."""

    finder: MentionFinder
    strengths: np.ndarray
    context_weights: np.ndarray
    background: float

    def worst(self, mentions: Mentions) -> tuple[Mentions, np.ndarray]:
        """Return the highest-scoring mention and its log-odds for each text that has mentions."""
        logits = (
            self.strengths[mentions.terms]
            + unpack_context_flags(mentions.contexts) @ self.context_weights
        )
        order = np.lexsort((-logits, mentions.texts))
        top_indices = order[run_starts(mentions.texts[order])]
        return mentions.select(top_indices), logits[top_indices]

    def probabilities(self, mentions: Mentions, num_texts: int) -> np.ndarray:
        top_mentions, logits = self.worst(mentions)
        evidence = np.bincount(top_mentions.texts, np.logaddexp(0, logits), num_texts)
        return -np.expm1(-evidence - np.logaddexp(0, self.background))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.probabilities(self.finder.find(texts), len(texts))


def _emit_word_usage(batches: Batches) -> Iterator[Columns]:
    """Yield each word's count of clean texts and its adjacent words in each toxic text, ignoring quoted uses."""
    for batch in rebatch_by_text_size(batches):
        tokens = TokenizedTexts(batch["text"])
        positions = np.flatnonzero(~tokens.is_quoted(np.arange(len(tokens.codes))))
        positions = positions[
            np.unique(
                tokens.owners[positions] << 32 | tokens.codes[positions],
                return_index=True,
            )[1]
        ]
        is_toxic = batch["label"].to_numpy()[tokens.owners[positions]] == 1
        nulls = pa.nulls(len(tokens.distinct))
        yield tokens.distinct, np.bincount(
            tokens.codes[positions[~is_toxic]], minlength=len(nulls)
        ), nulls, nulls
        codes = (
            tokens.neighbours(positions[is_toxic], offset) for offset in (-1, 0, 1)
        )
        before, word, after = (
            tokens.distinct.take(pa.array(code, mask=code < 0)) for code in codes
        )
        yield word, pa.nulls(len(word)), before, after


def _count_words(examples: DataFrame) -> DataFrame:
    """Count ``clean`` and ``toxic`` texts per ``word``. Toxic uses are deduplicated by their adjacent words."""
    word_usage = map_batches(
        examples,
        _emit_word_usage,
        "word string, clean long, before string, after string",
    )
    context_hash = F.when(F.isnull("clean"), F.xxhash64("before", F.lit(0), "after"))
    valid_usage = word_usage.filter(F.length("word").between(1, MAX_TERM_LENGTH))
    aggregations = F.zeroifnull(F.sum("clean")).alias("clean"), F.count_distinct(
        context_hash
    ).alias("toxic")
    return valid_usage.groupBy("word").agg(*aggregations)


def _learn_terms(word_counts: DataFrame, max_terms: int) -> dict[str, float]:
    """Return words that indicate toxicity, scored by toxic rate times the probability that it is not due to chance."""
    toxic, clean = F.col("toxic"), F.col("clean")
    vocab_size, total_toxic, total_clean = word_counts.agg(
        F.count("*"), F.sum(toxic), F.sum(clean)
    ).first()
    if not total_toxic or not total_clean:
        return {}
    base_rate = total_toxic / (total_toxic + total_clean)
    toxic_rate = (toxic + 1) / (toxic + clean + 2)
    log_likelihood_ratio = toxic * F.log(toxic_rate / base_rate) + clean * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    strength = toxic_rate / (
        1
        + F.exp(
            -log_likelihood_ratio
            - math.log(_EXPECTED_TERMS / max(vocab_size, _SMALLEST_VOCABULARY))
        )
    )
    scored_terms = word_counts.filter(
        (toxic > 1) & (toxic_rate > (1 + base_rate) / 2)
    ).select("word", strength.alias("strength"))
    ranked_terms = scored_terms.filter(F.col("strength") >= _WEAKEST).orderBy(
        F.desc("strength"), "word"
    )
    return dict(ranked_terms.limit(max_terms).collect())


def _build_mention_finder(word_counts: DataFrame, terms: list[str]) -> MentionFinder:
    """Build a finder from the terms and similar benign words, searching one edit beyond each term's match limit."""
    max_edits = np.array([max_edit_distance(term) for term in terms], np.int64)
    relaxed_trie = LevenshteinTrie(terms, (max_edits + 1).tolist())

    def find_similar_words(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            word_idx, term_idx, edits = relaxed_trie.matches(batch["word"])
            is_non_term = ~np.isin(word_idx, word_idx[edits == 0])
            yield *batch.take(word_idx[is_non_term]).columns, term_idx[is_non_term], (
                edits <= max_edits[term_idx]
            )[is_non_term]

    benign_words = word_counts.filter(F.col("clean") > F.col("toxic")).select(
        "word", "clean"
    )
    similar_words = materialize(
        map_batches(
            benign_words,
            find_similar_words,
            "word string, clean long, term long, matches boolean",
        )
    )
    has_similar_words = np.isin(
        np.arange(len(terms)),
        [row.term for row in similar_words.select("term").distinct().collect()],
    )
    # Leave words seen only once off the allowlist, so the fit learns how often an unknown fuzzy match is benign.
    common_words = (
        similar_words.filter(F.col("matches") & (F.col("clean") > 1))
        .select("word", "clean")
        .distinct()
    )
    allowlist = (
        common_words.orderBy(F.desc("clean"), "word")
        .limit(_ORDINARY_WORDS_PER_TERM * len(terms))
        .collect()
    )
    return MentionFinder(terms, has_similar_words, [row.word for row in allowlist])


def _collect_mentions(
    examples: DataFrame, finder: MentionFinder
) -> tuple[Mentions, np.ndarray]:
    """Collect the examples' mentions and labels to the driver."""

    def find_mentions(batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            text_idx, *mention_fields = finder.find(batch["text"])
            offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1)).astype(
                np.int32
            )
            yield batch["doc_id"], batch["label"], *(
                pa.ListArray.from_arrays(offsets, values) for values in mention_fields
            )

    mentions_df = map_batches(
        examples,
        find_mentions,
        "doc_id long, label int, terms array<long>, contexts array<long>",
    )
    by_document = mentions_df.filter(F.size("terms") <= _MAX_FIT_MENTIONS).groupBy(
        "doc_id", "label"
    )
    sample = (
        by_document.agg(F.max(F.struct("terms", "contexts")).alias("own"))
        .select("doc_id", "label", "own.*")
        .toArrow()
    )
    labels, terms, contexts = (
        column.combine_chunks() for column in sample.sort_by("doc_id").columns[1:]
    )
    example_idx = lengths_to_segment_ids(terms.value_lengths().to_numpy())
    return (
        Mentions(
            example_idx, terms.flatten().to_numpy(), contexts.flatten().to_numpy()
        ),
        labels.to_numpy(),
    )


def _compute_term_log_odds(
    confidence: np.ndarray, mentions: Mentions, labels: np.ndarray
) -> np.ndarray:
    """Return each term's log-odds.

    A low-confidence term seen only alongside high-confidence terms is capped so that it cannot flag a text alone.
    """
    text_idx, term_idx, _ = mentions.select(
        ~mentions.are("misspelled") & (labels[mentions.texts] == 1)
    )
    is_decisive = confidence >= _PROVEN
    is_decisive[term_idx[~np.isin(text_idx, text_idx[is_decisive[term_idx]])]] = True
    probability = np.minimum(confidence, np.where(is_decisive, _STRONGEST, _BYSTANDER))
    return np.log(probability / (1 - probability))


def _fit_weights(
    finder: MentionFinder, strengths: np.ndarray, mentions: Mentions, labels: np.ndarray
) -> ToxicityModel:
    """Fit MAP weights under unit-variance normal priors using Rprop (Riedmiller and Braun 1993)."""
    priors = np.array([*CONTEXT_PRIORS.values(), _BACKGROUND_PRIOR])
    weights = priors
    step_sizes = np.full(len(priors), 0.1)
    direction = np.zeros(len(priors))
    for _ in range(_FIT_STEPS):
        model = ToxicityModel(finder, strengths, weights[:-1], weights[-1])
        top_mentions, logits = model.worst(mentions)
        residuals = labels / model.probabilities(top_mentions, len(labels)) - 1
        context_gradient = (
            residuals[top_mentions.texts]
            * sigmoid(logits)
            @ unpack_context_flags(top_mentions.contexts)
        )
        gradient = (
            np.append(context_gradient, residuals.sum() * sigmoid(model.background))
            + priors
            - weights
        )
        step_sizes = np.minimum(
            step_sizes * np.where(np.sign(gradient) * direction < 0, 0.5, 1.2), 1
        )
        direction = np.sign(gradient)
        weights = weights + step_sizes * direction
    return ToxicityModel(finder, strengths, weights[:-1], float(weights[-1]))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    max_terms: int = 2_000,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Learn a lexicon and context weights from ``labels`` with columns ``doc_id`` and ``label`` (1 is toxic).

    Training uses only the full text of at most ``max_examples`` labelled documents, sampled by id hash. The lexicon
    contains ``known_terms``, which must be single words, and up to ``max_terms`` learned words that indicate
    toxicity. Context weights are fitted on examples with at most 64 distinct mentions. Null ids and labels are
    ignored. If either class has no examples, only the known terms are used.
    """
    examples = sample_labelled_documents(documents, labels, max_examples)
    word_counts = materialize(_count_words(examples))
    lexicon = _learn_terms(word_counts, max_terms) | dict.fromkeys(
        map(str.lower, known_terms), _STRONGEST
    )
    finder = _build_mention_finder(word_counts, list(lexicon))
    mentions, targets = _collect_mentions(examples, finder)
    return _fit_weights(
        finder,
        _compute_term_log_odds(np.array(list(lexicon.values())), mentions, targets),
        mentions,
        targets,
    )


def toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    """Return the probability that a row's full ``text`` is toxic, without shuffling or reading other columns.

    Null and empty texts get the low baseline score of a text with no mentions, and identical texts get identical
    scores. Scores are not normalized by length, so an insult has the same weight in long and short texts.
    """
    return compute_text_metric(spark, sanitized_text(), model.scores, "double")
