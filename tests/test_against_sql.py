"""Test that every query expressible in SQL matches DuckDB on the sample, edge-case and empty datasets."""

from concurrent.futures import wait
from functools import cache, partial

import pytest

from netkiln.plans import (
    examples,
    examples_sql,
    runs,
    runs_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from netkiln.runtime import run_in_background
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query

REFERENCE_SQL_BY_QUERY = {
    text.corpus_folder_read: text_sql.LABELED_LINES,
    text.corpus_validation_report: text_sql.REJECTED_LINES_PER_FILE,
    text.text_tokenize: text_sql.DOCUMENT_TOKENS,
    text.stop_word_removal: text_sql.TOKENS_WITHOUT_STOP_WORDS,
    text.token_ngrams: text_sql.NGRAMS_UP_TO_THREE,
    text.custom_tokenizer_counts: text_sql.CHARACTER_COUNTS,
    text.word_vocabulary: text_sql.WORD_VOCABULARY,
    text.pruned_vocabulary: text_sql.PRUNED_VOCABULARY,
    text.label_vocabulary: text_sql.LABEL_VOCABULARIES,
    text.vocabulary_merge: text_sql.MERGED_VOCABULARY,
    text.corpus_dimensions: text_sql.CORPUS_DIMENSIONS,
    text.vocabulary_coverage: text_sql.VOCABULARY_COVERAGE,
    text.encode_tokens: text_sql.ENCODED_TEXTS,
    text.encode_labels: text_sql.ENCODED_LABELS,
    text.pad_and_mask: text_sql.PADDED_TEXTS,
    text.sequence_examples: text_sql.SEQUENCE_RECORDS,
    text.holdout_ngram_encoding: text_sql.HELD_OUT_TERM_IDS,
    examples.idx_decode: examples_sql.DECODED_IMAGES,
    examples.idx_shard_audit: examples_sql.SHARD_STATUS,
    examples.image_store_roundtrip: examples_sql.IMAGE_SET_CHECKSUMS,
    examples.image_examples: examples_sql.NESTED_IMAGES,
    examples.dense_example_validation: examples_sql.DENSE_ROW_STATUS,
    examples.line_numbering: examples_sql.LINE_NUMBERS,
    examples.positional_join: examples_sql.PAIRS_BY_POSITION,
    examples.minibatch_assignment: examples_sql.MINIBATCH_ASSIGNMENT,
    examples.padded_minibatches: examples_sql.PADDED_MINIBATCHES,
    scoring.predict_values: scoring_sql.PREDICTED_VALUES,
    scoring.predict_vector_classes: scoring_sql.PREDICTED_CLASSES,
    scoring.regression_errors: scoring_sql.REGRESSION_ERRORS,
    scoring.model_summary: scoring_sql.LAYER_SUMMARY,
    scoring.model_save_load: scoring_sql.TENSOR_CHECKSUMS,
    runs.confusion_matrix: runs_sql.CONFUSION_MATRIX,
    runs.epoch_accuracy: runs_sql.EPOCH_ACCURACY,
    runs.classification_report: runs_sql.CLASSIFICATION_REPORT,
    runs.best_epoch: runs_sql.BEST_EPOCH,
    runs.worst_mistakes: runs_sql.WORST_MISTAKES,
    runs.prediction_changes: runs_sql.PREDICTION_CHANGES,
    runs.loss_history: runs_sql.LOSS_HISTORY,
    runs.learning_curves: runs_sql.LEARNING_CURVES,
    runs.diverged_runs: runs_sql.DIVERGED_RUNS,
    runs.worker_throughput: runs_sql.WORKER_THROUGHPUT,
    runs.averaging_wait_report: runs_sql.ROUND_WAITS,
    runs.parameter_averaging: runs_sql.AVERAGED_PARAMETERS,
    runs.worker_drift: runs_sql.WORKER_DRIFT,
    runs.parameter_stats: runs_sql.TENSOR_STATISTICS,
    runs.update_stats: runs_sql.UPDATE_STATISTICS,
    runs.parameter_histograms: runs_sql.TENSOR_HISTOGRAMS,
    streams.stream_token_counts: streams_sql.TOKEN_AND_EXAMPLE_COUNTS,
    streams.stream_unknown_word_rate: streams_sql.UNKNOWN_WORD_RATES,
    streams.stream_image_ingest: streams_sql.INGESTED_SHARDS,
    streams.stream_loss_windows: streams_sql.LOSS_WINDOWS,
    streams.stream_run_status: streams_sql.RUN_STATUS,
    streams.stream_latest_weights: streams_sql.LATEST_WEIGHTS,
}


@pytest.fixture(scope="module")
def results_of(spark, sample_dir, odd_dir, empty_dir):
    """Run a query on all three datasets concurrently, each in its own session, since tiny jobs are mostly idle."""

    def run_query(query, data_dir):
        return collect_rows(query(spark.newSession(), data_dir))

    @cache
    def run_on_all_datasets(query):
        data_dirs = sample_dir, odd_dir, empty_dir
        futures = {
            data_dir: run_in_background(spark, partial(run_query, query, data_dir))
            for data_dir in data_dirs
        }
        wait(futures.values())
        return futures

    return run_on_all_datasets


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"], indirect=True)
@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(results_of, query, tables):
    assert_same_rows(
        results_of(query)[tables].result(),
        run_duckdb_query(tables, REFERENCE_SQL_BY_QUERY[query]),
    )
