"""Predefined queries over a directory containing the ``documents``, ``labels``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.llm.mixing import SourceMix, Source, mix_sources
from netkiln.llm.neighbours import find_nearest_neighbours
from netkiln.llm.packing import pack_documents
from netkiln.llm.quality import fit_quality, quality_score
from netkiln.llm.repeats import find_repeats, deduplicated_bytes
from netkiln.llm.simhash import find_near_duplicate_groups
from netkiln.llm.token_files import read_token_files, write_token_files
from netkiln.llm.tokens import TOKEN_DTYPE, TokenEncoder
from netkiln.llm.top_k import exact_top_k, quantize
from netkiln.llm.toxicity import fit_toxicity, toxicity_score
from netkiln.llm.vector_index import build_index
from netkiln.llm.warc import resolve_page_records, read_warc, write_warc
from netkiln.runtime import scratch_folder
from netkiln.sources.tables import repartition_if_tiny, table_path

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_REPEAT_BYTES = 100
MAX_SEQUENCE_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
NUM_NEIGHBOURS = 20

_VOCABULARY_FILE = "word_bpe_49k.json"


def read_input(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a table, repartitioning it by its first column if it is too small to be scanned in parallel."""
    df = spark.read.parquet(table_path(sf_dir, table_name))
    return repartition_if_tiny(df, table_path(sf_dir, table_name), df.columns[0])


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(
    spark: SparkSession, sf_dir: str, label_column: str
) -> DataFrame:
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def load_word_encoder(end_id: int, tokenizer_dir: str | None = None) -> TokenEncoder:
    """Load the word-level encoder from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _VOCABULARY_FILE)
    return TokenEncoder.from_file(path, end_id, by_words=True)


def build_standard_mix(documents: DataFrame) -> SourceMix:
    """Mix sources with weights cycling through 5, 2 and 1, a budget of 1.5x the corpus, and at most two epochs each."""

    def assign_weights(sources: list[Source]) -> list[int]:
        return list(itertools.islice(itertools.cycle((5, 2, 1)), len(sources)))

    return mix_sources(documents, assign_weights, budget=1.5, max_epochs=2)


def _classify_documents(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _read_queries_and_candidates(
    spark: SparkSession, sf_dir: str, vector: Column
) -> tuple[DataFrame, DataFrame]:
    embeddings = spark.read.parquet(table_path(sf_dir, "embeddings"))
    vectors = embeddings.select(F.col("vec_id").alias("id"), vector.alias("vector"))
    return vectors.filter(F.col("id") % 20 == 0), vectors


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    return find_near_duplicate_groups(
        read_input(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact top 20 neighbours of every 20th embedding, by inner product of the quantized vectors."""
    queries, candidates = _read_queries_and_candidates(
        spark, sf_dir, quantize("embedding", 64)
    )
    return exact_top_k(queries, candidates, NUM_NEIGHBOURS).withColumnRenamed(
        "id", "vec_id"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, from a model trained without the held-out labels."""
    documents = read_input(spark, sf_dir, "documents")
    model = fit_toxicity(documents, read_training_labels(spark, sf_dir, "toxic"))
    return _classify_documents(
        documents, toxicity_score(spark, model), TOXICITY_THRESHOLD
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    return build_standard_mix(read_input(spark, sf_dir, "documents")).report()


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files with payload deduplication, then read them back and return the records."""
    output_dir = scratch_folder(spark, "archives")
    write_warc(read_input(spark, sf_dir, "pages"), output_dir, min_revisit_bytes=100)
    return resolve_page_records(read_warc(spark, output_dir)).drop("url")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(
        read_input(spark, sf_dir, "documents"),
        load_word_encoder(end_id=0),
        MAX_SEQUENCE_TOKENS,
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back and return each one's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        spark.read.parquet(table_path(sf_dir, "documents")),
        load_word_encoder(end_id=2),
        output_dir,
    )
    n_tokens = (F.length("ids") / TOKEN_DTYPE.itemsize).cast("long")
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th embedding, with the recall measured on a sample."""
    queries, candidates = _read_queries_and_candidates(
        spark, sf_dir, F.col("embedding")
    )
    result = find_nearest_neighbours(build_index(candidates), queries, NUM_NEIGHBOURS)
    return result.rows.withColumnRenamed("id", "vec_id").withColumn(
        "measured_recall", F.lit(result.recall)
    )


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a SHA-256 digest of the deduplicated text."""
    repeats_df = find_repeats(
        read_input(spark, sf_dir, "documents").select("doc_id", "text"),
        MIN_REPEAT_BYTES,
    )
    deduplicated_df = repeats_df.select(
        "document.doc_id",
        F.zeroifnull(F.octet_length("document.text")).cast("long").alias("n_bytes"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.coalesce(deduplicated_bytes(spark), F.lit(b"")).alias("kept"),
    )
    n_removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        n_removed,
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model trained without the held-out labels."""
    documents = read_input(spark, sf_dir, "documents")
    model = fit_quality(documents, read_training_labels(spark, sf_dir, "quality"))
    return _classify_documents(
        documents, quality_score(spark, model), QUALITY_THRESHOLD
    )
