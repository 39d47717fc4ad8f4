"""Test that queries whose round count grows with the data train in multi-round segments, not one Spark job per round."""

import math

import pytest
from pyspark.sql import functions as F

from netkiln.jobs.regression import train_tabular_regressor
from netkiln.plans import training
from netkiln.training.averaging import Trainer
from netkiln.training.lockstep import BarrierTrainer


class SegmentTrained(Exception):
    pass


@pytest.fixture
def first_stretch_only(monkeypatch):
    """Force small inputs onto the large-input code path and stop the run after the first segment has trained."""
    original_train_stretch = BarrierTrainer.train_stretch

    def train_and_stop(*args):
        rounds, _ = original_train_stretch(*args)
        assert rounds and all(
            math.isfinite(summary.loss) and summary.moved > 0 for summary in rounds
        )
        raise SegmentTrained

    monkeypatch.setattr("netkiln.training.shares.FEWEST_STRETCH_ROUNDS", 1)
    monkeypatch.setattr(BarrierTrainer, "train_stretch", train_and_stop)
    monkeypatch.delattr(Trainer, "train_round")


@pytest.mark.parametrize(
    "query",
    [
        training.exported_set_training,
        training.image_holdout_classifier,
        training.language_classifier,
        training.ngram_text_classifier,
        training.text_model_refresh,
        training.text_train_and_serve_job,
        training.fixed_worker_training_job,
        training.text_holdout_classifier,
        training.text_classifier_job,
        training.image_holdout_job,
        training.early_stopping_job,
        training.image_classifier_job,
        training.training_stats_feed,
    ],
)
def test_query_trains_in_segments(spark, tiny_dir, first_stretch_only, query):
    with pytest.raises(SegmentTrained):
        query(spark, tiny_dir)


def test_tabular_regressor_trains_in_segments(spark, tmp_path, first_stretch_only):
    df = spark.range(200).selectExpr("id", "sin(id) AS x", "3 * sin(id) AS y")
    with pytest.raises(SegmentTrained):
        train_tabular_regressor(df, ["x"], "y", F.col("id") % 5 == 0, str(tmp_path))
