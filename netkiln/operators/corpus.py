"""Parse raw ``label<TAB>text`` lines into labelled examples and compute the statistics that size a text network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkiln.functions.columns import ColumnLike, as_column
from netkiln.functions.text import Analyzer, has_words, words


def _split_fields(line: ColumnLike) -> Column:
    """Split a line into label, text and remainder, after dropping trailing empty fields."""
    return F.split(F.rtrim(line, F.lit("\t")), "\t", 3)


def is_malformed(line: ColumnLike = "line") -> Column:
    """Return whether a line lacks a second field: it is empty, has no tab, or has only tabs after its label."""
    return ~F.rtrim(line, F.lit("\t")).contains("\t")


def line_rejection_reason(line: ColumnLike = "line") -> Column:
    """Return why a line is rejected (``malformed``, ``no_label`` or ``no_tokens``), or null if it is valid."""
    fields = _split_fields(line)
    return (
        F.when(is_malformed(line), "malformed")
        .when(~has_words(F.substring_index(line, "\t", 1)), "no_label")
        .when(~has_words(F.get(fields, 1)), "no_tokens")
    )


def parse_labeled_lines(lines_df: DataFrame, on_error: str = "fail") -> DataFrame:
    """Replace ``line`` with its first two fields, ``label`` and ``text``, both verbatim.

    A malformed line fails the job, or is dropped with ``on_error="drop"``.
    """
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    on_malformed = (
        F.raise_error(F.concat(F.lit("malformed line: "), "line"))
        if on_error == "fail"
        else F.lit(False)
    )
    fields = _split_fields("line")
    valid_df = lines_df.filter(F.when(is_malformed(), on_malformed).otherwise(True))
    return valid_df.withColumns(
        {"label": F.get(fields, 0), "text": F.get(fields, 1)}
    ).drop("line")


def labeled_examples(
    lines_df: DataFrame, analyzer: Analyzer | None = None
) -> DataFrame:
    """Parse lines with words in both label and text into ``written_label``, ``label``, ``text`` and ``tokens``.

    ``label`` is the first word of the raw label, so ``POS`` and ``pos.`` map to the same class. If given,
    ``analyzer`` replaces ``words`` as the tokenizer and may produce an empty token array.
    """
    parsed_df = parse_labeled_lines(
        lines_df.filter(line_rejection_reason().isNull()), on_error="drop"
    )
    derived_cols = {
        "label": F.get(words("written_label"), 0),
        "tokens": (analyzer or words)("text"),
    }
    return parsed_df.withColumnRenamed("label", "written_label").withColumns(
        derived_cols
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that ``labeled_examples`` filters out, with a ``reason`` column."""
    return lines_df.withColumn("reason", line_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def select_labeled_text(
    df: DataFrame, id_col: ColumnLike, label_col: ColumnLike, text_col: ColumnLike
) -> DataFrame:
    """Project any table into the corpus schema ``id``, ``label``, ``text``."""
    return df.select(
        as_column(id_col).alias("id"),
        as_column(label_col).cast("string").alias("label"),
        as_column(text_col).alias("text"),
    )


def validation_report(lines_df: DataFrame, by: str = "file_name") -> DataFrame:
    """Count each file's valid lines, rejected lines by reason, and lines with ignored extra fields."""
    flagged_df = lines_df.select(
        by,
        line_rejection_reason().alias("defect"),
        (F.size(_split_fields("line")) > 2).alias("extra"),
    )
    return flagged_df.groupBy(by).agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("defect") == reason).alias(reason)
            for reason in ("malformed", "no_label", "no_tokens")
        ),
        F.count_if(F.col("defect").isNull()).alias("examples"),
        F.count_if("extra").alias("extra_fields"),
    )


def max_sequence_length(examples_df: DataFrame, tokens_col: str = "tokens") -> int:
    """Return the maximum token count per example (the padded length), or 0 if there are no examples."""
    return examples_df.agg(F.zeroifnull(F.max(F.array_size(tokens_col)))).first()[0]


def count_classes(examples_df: DataFrame, label_col: str = "label") -> int:
    """Return the exact number of distinct labels."""
    return examples_df.agg(F.count_distinct(label_col)).first()[0]


def corpus_dimensions(examples_df: DataFrame) -> DataFrame:
    """Compute one row of exact statistics in a single pass over examples with ``label`` and non-empty ``tokens``."""
    tokens_df = examples_df.select(
        "label", F.posexplode_outer("tokens").alias("position", "token")
    )
    # Keep the label only on each example's first token, so the same aggregation by token also counts examples.
    counts_df = tokens_df.groupBy(
        "token", F.when(F.col("position") == 0, F.col("label")).alias("label")
    ).agg(F.count("*").alias("freq"), (F.max("position") + 1).alias("reach"))
    totals_df = counts_df.agg(
        F.zeroifnull(F.sum(F.when(F.col("label").isNotNull(), F.col("freq")))).alias(
            "examples"
        ),
        F.zeroifnull(F.sum("freq")).alias("n_tokens"),
        F.count_distinct("token").alias("words"),
        F.count_distinct("label").alias("classes"),
        F.max("reach").alias("max_length"),
    )
    padded_size = F.col("examples").cast("double") * F.col("max_length")
    return totals_df.withColumn(
        "padding_share", 1 - F.try_divide("n_tokens", padded_size)
    )
