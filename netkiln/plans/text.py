"""Queries for reading, tokenizing, indexing and encoding text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.functions.arrays import one_hot_labels
from netkiln.functions.text import (
    Analyzer,
    characters,
    has_words,
    remove_stop_words,
    strip_digits,
    words,
)
from netkiln.operators import corpus, encoding, sketches, vocabulary
from netkiln.plans import inputs
from netkiln.runtime import materialize, scratch_folder, union_all
from netkiln.sources.corpus import read_labeled_text
from netkiln.sources.tables import load_table
from netkiln.sources.vocabularies import (
    load_vocabulary,
    merge_into_vocabulary,
    save_vocabulary,
)

# Common function words of English, French, German and Spanish.
STOP_WORDS = ("the", "of", "and", "is", "le", "la", "de", "der", "und", "el")


def corpus_folder_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the corpus to text files and read back the raw labels and texts, quarantining malformed lines."""
    folder = inputs.export_corpus_files(spark, sf_dir)
    return read_labeled_text(spark, folder, scratch_folder(spark, "quarantine")).select(
        "label", "text"
    )


def corpus_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines that would be rejected before training, by corpus file and reason."""
    return corpus.validation_report(load_table(spark, sf_dir, "corpus_lines"))


def text_tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and tokenize each document, using its language as the label."""
    labeled = corpus.select_labeled_text(
        load_table(spark, sf_dir, "documents"), "doc_id", "lang", "text"
    )
    tokenized = labeled.select(
        F.col("id").alias("doc_id"), "label", words("text").alias("tokens")
    )
    return tokenized.withColumn("n_tokens", F.size("tokens"))


def stop_word_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove stop words from each document's tokens and count how many were removed."""
    docs = inputs.tokenized_documents(spark, sf_dir).withColumn(
        "kept", remove_stop_words("tokens", STOP_WORDS)
    )
    return docs.select(
        "doc_id",
        F.col("kept").alias("tokens"),
        (F.size(docs.tokens) - F.size("kept")).alias("removed"),
    )


def token_ngrams(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the unigrams, bigrams and trigrams of each incoming text."""
    ngrams = inputs.tokenized_incoming(
        spark, sf_dir, Analyzer(longest_ngram=3)
    ).withColumnRenamed("tokens", "grams")
    return ngrams.withColumn("n_grams", F.size("grams"))


def custom_tokenizer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count character frequencies in the incoming texts using a custom cleaner and tokenizer."""
    analyzer = Analyzer(cleaner=strip_digits, tokenizer=characters)
    return vocabulary.token_and_text_counts(
        inputs.tokenized_incoming(spark, sf_dir, analyzer)
    )


def word_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save a vocabulary of every word in the corpus, and return the reloaded copy."""
    location = scratch_folder(spark, "words")
    save_vocabulary(
        vocabulary.build_vocabulary(inputs.corpus_examples(spark, sf_dir)), location
    )
    return load_vocabulary(spark, location)


def pruned_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the documents' 20,000 most frequent words with a minimum count of five, to fit in an embedding table."""
    return vocabulary.build_vocabulary(
        inputs.tokenized_documents(spark, sf_dir), min_count=5, max_size=20_000
    )


def label_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and save vocabularies of the normalized and raw corpus labels to show which spellings are merged."""
    examples = materialize(
        corpus.labeled_examples(load_table(spark, sf_dir, "corpus_lines")).select(
            "written_label"
        )
    )
    variants = []
    for variant in ("first_token", "verbatim"):
        labels = vocabulary.label_vocabulary(
            examples, first_token=variant == "first_token", label="written_label"
        )
        save_vocabulary(labels, scratch_folder(spark, f"labels-{variant}"))
        variants.append(labels.select(F.lit(variant).alias("variant"), "*"))
    return union_all(variants)


def vocabulary_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the corpus word counts into a stored copy of the saved vocabulary, preserving existing token IDs."""
    saved_vocab = inputs.saved_vocabulary(spark, sf_dir, "word")
    location = scratch_folder(spark, "words")
    save_vocabulary(saved_vocab, location)
    merge_into_vocabulary(
        corpus.labeled_examples(load_table(spark, sf_dir, "corpus_lines")), location
    )
    is_new = (
        F.col("token_id") > saved_vocab.agg(F.zeroifnull(F.max("token_id"))).scalar()
    )
    return load_vocabulary(spark, location).select(
        "token", "freq", is_new.alias("is_new"), "token_id"
    )


def corpus_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the vocabulary size, class count and maximum sequence length that size the text network's tensors."""
    return corpus.corpus_dimensions(inputs.corpus_examples(spark, sf_dir))


def vocabulary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report vocabulary size and document coverage at increasing minimum word counts."""
    return vocabulary.vocabulary_coverage(
        inputs.tokenized_documents(spark, sf_dir), min_counts=(1, 2, 5, 10, 100)
    )


def encode_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode incoming texts as saved token IDs, both with out-of-vocabulary words marked unknown and without them."""
    saved_vocab = inputs.saved_vocabulary(spark, sf_dir, "word")
    return encoding.encode_tokens(
        inputs.tokenized_incoming(spark, sf_dir), saved_vocab
    ).select(
        "text_id",
        "token_ids",
        encoding.known_ids("token_ids").alias("known_ids"),
        encoding.count_unknown("token_ids").alias("n_unknown"),
    )


def encode_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each example's label as its saved class index and one-hot target; both are null for unknown labels."""
    labels = inputs.saved_vocabulary(spark, sf_dir, "label")
    encoded = encoding.encode_labels(inputs.corpus_examples(spark, sf_dir), labels)
    target = one_hot_labels("label_id", vocabulary.vocabulary_size(labels))
    return encoded.select(
        F.col("id").alias("line_id"), "label", "label_id", target.alias("one_hot")
    )


def pad_and_mask(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pad or truncate encoded incoming texts to 32 tokens, with masks for the non-padding tokens and the last token."""
    texts = load_table(
        spark, sf_dir, "incoming_texts", where=has_words("body")
    ).withColumn("tokens", words("body"))
    padded = encoding.pad_and_mask(
        encoding.encode_tokens(texts, inputs.saved_vocabulary(spark, sf_dir, "word")),
        32,
    )
    return padded.select(
        "text_id", "length", "token_ids", "feature_mask", "label_mask", "truncated"
    )


def sequence_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert raw lines to training records: token IDs padded to the maximum length, a label grid and both masks."""
    examples = materialize(inputs.corpus_examples(spark, sf_dir))
    return encoding.sequence_examples(
        examples, *vocabulary.build_vocabularies(examples)
    ).select(
        F.col("id").alias("line_id"),
        "length",
        "label_id",
        "token_ids",
        "feature_mask",
        "label_mask",
        "label_grid",
    )


def holdout_ngram_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode held-out documents with a unigram and bigram vocabulary fitted on the training split only."""
    documents = inputs.tokenized_documents(spark, sf_dir, Analyzer(longest_ngram=2))
    is_holdout = inputs.is_held_out("doc_id")
    train_vocab = vocabulary.build_vocabulary(
        documents.filter(~is_holdout), min_count=2
    )
    encoded = encoding.encode_tokens(
        documents.filter(is_holdout), train_vocab, output="term_ids"
    )
    return encoded.select(
        "doc_id", "term_ids", encoding.count_unknown("term_ids").alias("n_unknown")
    )


def approx_vocabulary_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the documents' distinct unigram, bigram and trigram counts without building a vocabulary."""
    return sketches.distinct_ngram_estimates(
        inputs.tokenized_documents(spark, sf_dir), longest=3
    )


def approx_length_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of sequence length per class, to choose a padding width."""
    lengths = inputs.corpus_examples(spark, sf_dir).withColumn(
        "length", F.size("tokens")
    )
    return sketches.percentile_estimates(
        lengths, ["label"], "length", (50, 90, 95, 99), count="examples"
    )


def approx_frequent_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stop word candidates: words that account for at least 0.1% of the documents' tokens."""
    return sketches.frequent_tokens(
        inputs.tokenized_documents(spark, sf_dir), share=0.001
    )
