"""A quality classifier using gradient-boosted trees on document-level text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.llm.boosting import BoostingConfig, TreeEnsemble
from netkiln.llm.documents import sample_labelled_documents, sanitized_text
from netkiln.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    compute_text_metric,
    rebatch_by_text_size,
)
from netkiln.llm.text_statistics import compute_text_statistics
from netkiln.nn.arrow import lists_from_matrix

FEATURE_NAMES = tuple(compute_text_statistics(pa.array([""])))


def _features(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))


def _extract_feature_batches(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_text_size(batches):
        yield batch["doc_id"], batch["label"], lists_from_matrix(
            _features(batch["text"])
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> TreeEnsemble:
    """Train the classifier on ``labels`` with columns ``doc_id`` and ``label`` (1 for high quality, 0 for low).

    Up to ``max_examples`` labelled documents are sampled by a hash of the id. Their features, which depend only on the
    text, are computed on the cluster and collected to the driver for training. Null ids and labels are ignored, and
    ids are deduplicated. With no training examples, the model scores every text 0.5.
    """
    examples_df = sample_labelled_documents(documents, labels, max_examples)
    features_df = map_batches(
        examples_df,
        _extract_feature_batches,
        "doc_id long, label int, features array<double>",
    )
    sample = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return boosting.fit(feature_matrix, sample["label"].to_numpy())


def quality_score(spark: SparkSession, model: TreeEnsemble) -> Column:
    """Return a column with the probability that each row's full ``text`` is high quality.

    Scoring requires no shuffle and reads no other column. Null text is treated as empty, and identical texts get
    identical scores.
    """
    return compute_text_metric(
        spark,
        sanitized_text(),
        lambda texts: model.probabilities(_features(texts)),
        "double",
    )
