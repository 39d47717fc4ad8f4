"""Encode tokens and labels as the indices, padded arrays and masks that a sequence network expects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkiln.functions.arrays import (
    feature_mask,
    label_mask,
    one_hot_labels,
    pad_sequences,
)
from netkiln.operators.corpus import max_sequence_length
from netkiln.operators.joins import lookup_join, measure_size_bytes, salted_join
from netkiln.runtime import materialize, ship_package

# Word id 0 is reserved for padding and 1 for out-of-vocabulary words.
UNKNOWN_ID = 1
FIRST_WORD_ID = 2

# Size limit for a broadcast vocabulary. Every Python worker holds its own copy.
TOKEN_BROADCAST_BYTES = 64 << 20

# Size of the Bloom filter bitmap that is broadcast in place of the tokens that exceed the limit.
_BITMAP_BITS = 1 << 26


def _hashes(tokens: pa.Array) -> np.ndarray:
    return hash_array(
        tokens.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def _token_bitmap(df: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the tokens, as an array of 64-bit words."""
    num_bits = _BITMAP_BITS

    def hash_to_bit_index(tokens: pa.Array) -> pa.Array:
        return pa.array((_hashes(tokens) % num_bits).astype(np.int32))

    bit_indices = df.select(F.arrow_udf(hash_to_bit_index, "int")("token").alias("bit"))
    words = (
        bit_indices.groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return bitmap.view(np.uint64)


def _rewrap_lists(lists: pa.Array, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        pc.subtract(lists.offsets, lists.offsets[0]), values
    )


def _fill_list_nulls(lists: pa.Array, fillings: pa.Array) -> pa.Array:
    """Replace the nulls in each list with that row's values from ``fillings``, in order."""
    values = lists.flatten()
    return _rewrap_lists(
        lists, pc.replace_with_mask(values, values.is_null(), fillings.flatten())
    )


class _TokenIndex:
    """Token-to-value index, sorted by hash so that lookups use binary search instead of scanning the vocabulary.

    A token that is not in the index maps to the default, or to null if its bit is set in ``overflow_bitmap``,
    the Bloom filter of the tokens that were not broadcast.
    """

    def __init__(
        self, entries: pa.Table, default: int, overflow_bitmap: np.ndarray | None = None
    ):
        tokens, values = (column.combine_chunks() for column in entries.columns)
        order = np.argsort(hashes := _hashes(tokens))
        self._hashes = hashes[order]
        self._tokens = tokens.take(order)
        self._values = values.to_numpy()[order]
        self._default = default
        self._elsewhere = overflow_bitmap

    def look_up(self, texts: pa.Array) -> pa.Array:
        batch = pc.dictionary_encode(texts.flatten(), null_encoding="encode")
        hashes = _hashes(batch.dictionary)
        values = np.full(len(batch.dictionary), self._default, np.int32)
        unresolved = np.zeros(len(hashes), bool)
        if self._elsewhere is not None:
            unresolved = (
                self._elsewhere[hashes // 64 % len(self._elsewhere)] >> hashes % 64
            ) % 2 == 1
        positions, ends = (
            np.searchsorted(self._hashes, hashes, side) for side in ("left", "right")
        )
        while len(pending := np.flatnonzero(positions < ends)):
            is_match = pc.equal(
                batch.dictionary.take(pending), self._tokens.take(positions[pending])
            ).fill_null(False)
            matched = pending[is_match.to_numpy(zero_copy_only=False)]
            values[matched], unresolved[matched] = (
                self._values[positions[matched]],
                False,
            )
            positions += 1
        return _rewrap_lists(
            texts, pa.array(values, mask=unresolved).take(batch.indices)
        )


def _split_for_broadcast(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split into the lowest-valued entries that fit the broadcast limit and the overflow, or None if all fit."""
    head, overflow = df, None
    while (size_bytes := measure_size_bytes(head)) > TOKEN_BROADCAST_BYTES:
        (cutoff,) = head.agg(
            F.percentile_approx("_value", 0.9 * TOKEN_BROADCAST_BYTES / size_bytes)
        ).first()
        head = df.where(F.col("_value") < cutoff)
        overflow = df.where(F.col("_value") >= cutoff)
    return head, overflow


class TokenLookup:
    """Reusable lookup from each ``token`` in a table to its integer ``value``.

    A table within the broadcast limit is indexed and broadcast, which avoids a shuffle. For a larger table, the
    entries with the lowest values (a vocabulary's most frequent words) are broadcast with a Bloom filter of the rest.
    Only tokens that the filter cannot rule out are joined, with salting to avoid skew from frequent words.
    """

    def __init__(
        self, table: DataFrame, value: str = "token_id", default: int = UNKNOWN_ID
    ):
        ship_package(table.sparkSession)
        head, self._rest = _split_for_broadcast(
            table.select("token", F.col(value).alias("_value"))
        )
        bitmap = None if self._rest is None else _token_bitmap(self._rest)
        self._shared = table.sparkSession.sparkContext.broadcast(
            _TokenIndex(head.toArrow(), default, bitmap)
        )
        self._default = default

    def apply(self, df: DataFrame, tokens: str, output: str) -> DataFrame:
        """Add an ``output`` array with each token's value, in order, using the default for unknown tokens."""
        broadcast_index = self._shared

        def look_up(texts: pa.Array) -> pa.Array:
            return broadcast_index.value.look_up(texts)

        values = F.arrow_udf(look_up, "array<int>")(tokens)
        if self._rest is None:
            return df.withColumn(output, values)
        rows = materialize(
            df.withColumns({"_values": values, "_row": F.monotonically_increasing_id()})
        )
        misses = rows.select(
            "_row", tokens, F.posexplode("_values").alias("_position", "_found")
        ).where("_found IS NULL")
        unresolved = misses.select(
            "_row", "_position", F.get(tokens, "_position").alias("token")
        )
        resolved = salted_join(
            unresolved, self._rest, ["token"], "_row", "left"
        ).fillna({"_value": self._default})
        fill_values = F.sort_array(F.collect_list(F.struct("_position", "_value")))[
            "_value"
        ].cast("array<int>")
        joined = rows.join(
            resolved.groupBy("_row").agg(fill_values.alias("_fillings")), "_row", "left"
        )
        filled = F.arrow_udf(_fill_list_nulls, "array<int>")("_values", "_fillings")
        return joined.withColumn(output, filled).drop("_row", "_values", "_fillings")

    def release(self) -> None:
        """Destroy the broadcast. Call this only after all results that use the lookup have been computed."""
        self._shared.destroy()


def encode_tokens(
    df: DataFrame,
    vocabulary: DataFrame | TokenLookup,
    use_unk: bool = True,
    tokens: str = "tokens",
    output: str = "token_ids",
) -> DataFrame:
    """Add token ids. Out-of-vocabulary tokens map to ``UNKNOWN_ID``, or are dropped if ``use_unk`` is false."""
    encoded = (
        vocabulary if isinstance(vocabulary, TokenLookup) else TokenLookup(vocabulary)
    ).apply(df, tokens, output)
    return encoded if use_unk else encoded.withColumn(output, known_ids(output))


def known_ids(token_ids: str) -> Column:
    return F.array_remove(token_ids, UNKNOWN_ID)


def count_unknown(token_ids: str) -> Column:
    return F.size(token_ids) - F.size(known_ids(token_ids))


def encode_labels(df: DataFrame, labels: DataFrame, identity: str = "id") -> DataFrame:
    """Add each row's ``label_id``, which is null for an unknown label."""
    return lookup_join(
        df,
        labels.select("label", "label_id"),
        ["label"],
        spread_by=identity,
        how="left",
    )


def encode_examples(
    examples: DataFrame,
    vocabulary: DataFrame | TokenLookup,
    labels: DataFrame,
    use_unk: bool = True,
) -> DataFrame:
    """Convert rows of ``id``, ``label`` and ``tokens`` to the training schema: ``id``, ``features`` and ``label``.

    Examples with an unknown label are dropped.
    """
    labeled = encode_labels(examples.select("id", "label", "tokens"), labels).where(
        F.col("label_id").isNotNull()
    )
    encoded = encode_tokens(labeled, vocabulary, use_unk, output="features")
    return encoded.select("id", "features", F.col("label_id").alias("label"))


def pad_and_mask(encoded: DataFrame, width: int) -> DataFrame:
    """Pad or truncate non-empty ``token_ids`` to ``width``, and add ``length``, both masks and ``truncated``."""
    num_tokens = F.size("token_ids")
    with_lengths = encoded.withColumns(
        {"length": F.least(num_tokens, F.lit(width)), "truncated": num_tokens > width}
    )
    return with_lengths.withColumns(
        {
            "token_ids": pad_sequences("token_ids", width),
            "feature_mask": feature_mask("length", width),
            "label_mask": label_mask("length", width),
        }
    )


def sequence_examples(
    examples: DataFrame,
    vocabulary: DataFrame,
    labels: DataFrame,
    width: int | None = None,
) -> DataFrame:
    """Build fixed-width records with padded token ids, feature and label masks, and a one-hot ``label_grid``.

    The width defaults to the longest example's length, so nothing is truncated. Rows without tokens are dropped.
    """
    examples = examples.where(F.size("tokens") > 0)
    width = max_sequence_length(examples) if width is None else width
    records = pad_and_mask(
        encode_tokens(encode_labels(examples, labels), vocabulary), width
    )
    return records.withColumn(
        "label_grid", one_hot_labels("label_id", labels.count(), "length", width)
    )
