"""Turn raw documents into packed training sequences: filter, deduplicate, remove repeated substrings, mix and pack.

Each stage takes the Spark session, the previous stage's documents and the input table directory. Every stage except
the last returns documents. See the operators in ``netkiln.llm`` for how null, empty and duplicate rows are handled.

Usage: ``python corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.llm import plans
from netkiln.llm.packing import pack_documents
from netkiln.llm.quality import fit_quality, quality_score
from netkiln.llm.repeats import find_repeats, remove_repeats
from netkiln.llm.simhash import drop_near_duplicates
from netkiln.runtime import build_session, scratch_folder
from netkiln.sources.commits import last_commit, read_table, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and filter out documents scoring below the threshold.

    Rows are scored on their text only, and null text is treated as empty. If there are no labels, all rows are kept.
    """
    model = fit_quality(docs, plans.read_training_labels(spark, sf_dir, "quality"))
    return docs.filter(quality_score(spark, model) >= plans.QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_HAMMING_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long substrings that already occur earlier in the corpus, and recompute ``n_chars``.

    Returns exactly one row per document, even if its text is null or ends up empty.
    """
    deduped_df = remove_repeats(find_repeats(docs, plans.MIN_REPEAT_BYTES))
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by the mixture weights into shuffled shards. Documents with no words are never sampled."""
    return (
        plans.build_standard_mix(docs)
        .shards()
        .sortWithinPartitions("shard", "position")
        .select("document.*")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the chunks of every row, including duplicates, to sequences. Null or empty text encodes to the EOS id."""
    return pack_documents(
        docs, plans.load_word_encoder(end_id=0), plans.MAX_SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_at: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet and reading it back for the next stage.

    Results are written under ``output_at``, which defaults to a new shared scratch directory. Stages already
    committed there are skipped, so an interrupted pipeline resumes where it stopped.
    """
    output_dir = output_at or scratch_folder(spark, "pipeline")
    docs = plans.read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not last_commit(spark, f"{output_dir}/{name}"):
            write_table(
                stage(spark, docs, sf_dir), f"{output_dir}/{name}", overwrite=True
            )
        docs = read_table(spark, f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    run(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(f"{name}: {read_table(spark, f'{args.output}/{name}').count()} rows")


if __name__ == "__main__":
    main()
