"""Streaming text jobs: scoring, token counting and out-of-vocabulary monitoring.

No watermark is set, because texts must be counted however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkiln.functions.text import words
from netkiln.operators.corpus import labeled_examples
from netkiln.operators.encoding import TokenLookup, count_unknown, encode_tokens
from netkiln.operators.scoring import TextClassifier, predict_text
from netkiln.operators.vocabulary import token_and_text_counts
from netkiln.sources.commits import KeyedTable, append_once
from netkiln.streaming.repeats import deduplicate_by_key
from netkiln.streaming.sinks import (
    StreamJob,
    upsert_running_totals,
    upsert_aggregate,
    write_micro_batches,
)

_HOUR, _DAY = 3600, 86400


def _utc_period_index(period_seconds: int) -> Column:
    """Return the index of the UTC hour or day in which a text was sent, regardless of the session time zone."""
    return F.floor(
        F.unix_seconds(F.coalesce("sent_at", "received_at")) / period_seconds
    )


def score_text_stream(
    texts: DataFrame, output_at: str, classifier: TextClassifier
) -> StreamJob:
    """Append each text's prediction to ``predictions`` exactly once, and upsert hourly label counts into ``hourly``."""
    hourly_table = KeyedTable(
        texts.sparkSession, f"{output_at}/hourly", ["hour_start", "prediction"]
    )

    def write_batch(batch_df: DataFrame, commit_tag: str) -> None:
        hour_start = F.timestamp_seconds(_utc_period_index(_HOUR) * _HOUR).alias(
            "hour_start"
        )
        tokenized_df = batch_df.select(
            "text_id", hour_start, classifier.analyzer("body").alias("tokens")
        )
        scored_df = predict_text(classifier, tokenized_df).filter(
            F.col("confidence").isNotNull()
        )
        committed_df = append_once(scored_df, f"{output_at}/predictions", commit_tag)
        grouped = committed_df.groupBy(*hourly_table.keys)
        increments_df = grouped.agg(
            F.count("*").alias("texts"), F.sum("confidence").alias("confidence_sum")
        )
        upsert_running_totals(
            hourly_table,
            increments_df,
            commit_tag,
            {"mean_confidence": F.col("confidence_sum") / F.col("texts")},
        )

    deduped_df = deduplicate_by_key(
        texts.filter(F.col("body").isNotNull()), ["text_id"]
    )
    return StreamJob(
        write_micro_batches(deduped_df, output_at, write_batch),
        lambda: hourly_table.read().drop("confidence_sum"),
    )


def count_token_stream(lines: DataFrame, output_at: str) -> StreamJob:
    """Upsert each token's occurrence count and the number of examples containing it into ``token_counts``."""
    counts_df = token_and_text_counts(labeled_examples(lines), name="examples")
    return upsert_aggregate(counts_df, output_at, "token_counts", ["token"])


def watch_unknown_words(
    texts: DataFrame, output_at: str, vocabulary: DataFrame
) -> StreamJob:
    """Upsert the out-of-vocabulary token rate per UTC day and channel into ``daily``."""
    daily_table = KeyedTable(
        texts.sparkSession, f"{output_at}/daily", ["day", "channel"]
    )
    token_lookup = TokenLookup(vocabulary)

    def write_batch(batch_df: DataFrame, commit_tag: str) -> None:
        day = F.date_from_unix_date(_utc_period_index(_DAY).cast("int")).alias("day")
        encoded_df = encode_tokens(
            batch_df.select(day, "channel", words("body").alias("tokens")), token_lookup
        )
        increments_df = encoded_df.groupBy(*daily_table.keys).agg(
            F.count("*").alias("texts"),
            F.sum(F.size("token_ids")).alias("n_tokens"),
            F.sum(count_unknown("token_ids")).alias("n_unknown"),
        )
        upsert_running_totals(
            daily_table,
            increments_df,
            commit_tag,
            {"unknown_rate": F.try_divide("n_unknown", "n_tokens")},
        )

    return StreamJob(
        write_micro_batches(
            deduplicate_by_key(texts, ["text_id"]), output_at, write_batch
        ),
        daily_table.read,
    )
