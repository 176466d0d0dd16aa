"""Bloom filter pre-filtering for joins whose other side is too large to broadcast.

The other side's keys are summarised as a blocked Bloom filter: a table of 64-bit words in which
each key sets three bits of one word. Its size is bounded, so it can always be broadcast. False
positives increase as the filter fills, which adds work but never changes the join result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ratemill.operators.skew import is_auto_broadcast

_WORDS = 1 << 20
# The low bits of a key's hash select the word; the six bits at each offset select a bit within it.
_HASH_BIT_OFFSETS = (40, 46, 52)


def bloom_semi_join(df: DataFrame, other_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the rows of `df` that match `other_df` on the SQL expressions `by`.

    The result may include false positives. `df` is not shuffled.
    """
    return _join_bloom_filter(df, other_df, by, "left_semi")


def bloom_anti_join(
    df: DataFrame, other_df: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Run an exact anti join on `key`, shuffling only the candidates from `bloom_semi_join`.

    `by` must be derived from the key. Coarser expressions fill the filter more slowly.
    """
    keys_df = other_df.select(*key)
    if is_auto_broadcast(keys_df):
        return df.join(keys_df, [*key], "left_anti")
    false_positives_df = bloom_semi_join(df, keys_df, by).join(
        keys_df, [*key], "left_anti"
    )
    return false_positives_df.unionByName(
        _join_bloom_filter(df, keys_df, by, "left_anti")
    )


def _join_bloom_filter(
    df: DataFrame, other_df: DataFrame, by: Sequence[str], how: str
) -> DataFrame:
    # Cast both sides to the same types, since equal values of different types can hash differently.
    fields = df.selectExpr(*by).schema
    key_hash = xxhash64(
        *(expr(sql).try_cast(field.dataType) for sql, field in zip(by, fields))
    )
    word_index = pmod(key_hash, lit(_WORDS))
    positions = (
        shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom_df = other_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseOR(mask) == col("_bits")
    )
    return df.join(broadcast(bloom_df), might_contain, how)
