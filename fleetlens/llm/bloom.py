"""Blocked Bloom filters of bounded size, built by Spark and tested in Arrow batches.

Every key sets eight bits inside one block of 512 bits, so a test reads one
cache line. The filter never misses a key it holds; what it lets through by
mistake has to be removed by an exact join.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64
BITS_PER_KEY = 16
WORDS = 8

#: Largest filter sent to the executors. Beyond it, filters let more keys through but stay correct.
MAX_BYTES = 64 << 20


def block_hash(*key: Column) -> Column:
    """The hash that chooses a key's block."""
    return F.xxhash64(F.lit("block"), *key)


def bit_hash(*key: Column) -> Column:
    """The hash that chooses a key's bits within its block."""
    return F.xxhash64(F.lit("bits"), *key)


class BlockedBloomFilter:
    """The keys of a table, as a filter that every executor holds."""

    def __init__(self, keys: DataFrame, *key: Column, max_bytes: int = MAX_BYTES):
        needed = math.ceil(max(1, keys.count()) * BITS_PER_KEY / 8 / BLOCK_BYTES)
        blocks = max(1, min(needed, max_bytes // BLOCK_BYTES))
        hashed = keys.select(F.pmod(block_hash(*key), F.lit(blocks)).alias("block"), bit_hash(*key).alias("bits"))
        words = [
            F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(bits, {6 * i}) & 63 AS INT)))").alias(f"w{i}")
            for i in range(WORDS)
        ]
        filled = hashed.groupBy("block").agg(*words).toPandas()
        table = np.zeros((blocks, WORDS), "i8")
        table[filled["block"].to_numpy()] = filled.drop(columns="block").to_numpy("i8")
        self._shared = keys.sparkSession.sparkContext.broadcast(table.view("u8"))

    def may_hold(self, *key: Column) -> Column:
        """Whether a row's key may be in the table; false is certain."""
        shared = self._shared

        @F.pandas_udf("boolean")
        def tested(block: pd.Series, bits: pd.Series) -> pd.Series:
            return pd.Series(_test(shared.value, block.to_numpy(), bits.to_numpy()))

        return tested(block_hash(*key), bit_hash(*key))

    def may_hold_each(self, blocks: Column, bits: Column) -> Column:
        """The same for arrays of hashes, one array of answers per row."""
        shared = self._shared

        @F.pandas_udf("array<boolean>")
        def tested(blocks: pd.Series, bits: pd.Series) -> pd.Series:
            if not len(blocks):
                return pd.Series([], dtype="O")
            found = _test(shared.value, np.concatenate(blocks.to_list()), np.concatenate(bits.to_list()))
            return pd.Series(np.split(found, np.cumsum(blocks.map(len))[:-1]))

        return tested(blocks, bits)


def _test(table: np.ndarray, block: np.ndarray, bits: np.ndarray) -> np.ndarray:
    words, bits = table[block.astype("i8") % len(table)], bits.astype("i8").view("u8")
    found = np.ones(len(bits), bool)
    for i in range(WORDS):
        place = (bits >> np.uint64(6 * i)) & np.uint64(63)
        found &= (words[:, i] >> place) & np.uint64(1) == 1
    return found
