"""Blocked Bloom filters as DataFrames of ``(block, cells)``, built and probed with SQL functions alone.

A 64-bit hash marks one cell in each of the four 8-cell sectors of one block. A block with an empty sector holds no
hash and has no row. The number of blocks is a power of two, so a filter can be folded onto fewer blocks; that adds
false alarms and never loses a member.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
)

from coppice.functions.columns import all_of
from coppice.llm.columns import unique_column_name
from coppice.session import checkpoint

MAX_BLOCKS = 1 << 23
_SECTORS, _HASHES_PER_BLOCK = range(4), 2


def _required_block_count(hash_count: int) -> int:
    return 1 << (hash_count // _HASHES_PER_BLOCK).bit_length()


def _bit_mask(hashed: Column) -> Column:
    """The hash's cells as a bit mask. They come from its top bits, and its block from the lowest."""
    numbers = (
        8 * sector + shiftrightunsigned(hashed, 61 - 3 * sector).bitwiseAND(7)
        for sector in _SECTORS
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), number.cast("int"))
        for number in numbers
    )
    return reduce(operator.add, masks)


def _compute_block_masks(rows: DataFrame, hashed: Column, blocks: int) -> DataFrame:
    value = col("value")
    return rows.select(hashed.alias("value")).select(
        pmod(value, blocks).alias("block"), _bit_mask(value).alias("cells")
    )


@dataclass(frozen=True)
class BloomFilter:
    """A filter of at most ``blocks`` rows of 16 bytes, which is what bounds its broadcast."""

    rows: DataFrame
    blocks: int

    @classmethod
    def _folded(cls, marks: DataFrame, blocks: int, max_blocks: int) -> "BloomFilter":
        blocks = min(blocks, 1 << max_blocks.bit_length() - 1)
        merged = marks.groupBy(pmod("block", blocks).alias("block")).agg(
            bit_or("cells").alias("cells")
        )
        return cls(checkpoint(merged), blocks)

    @classmethod
    def of_all(
        cls, rows: DataFrame, hashed: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """A filter that holds the hash of every row."""
        blocks = _required_block_count(rows.count())
        return cls._folded(
            _compute_block_masks(rows, hashed, blocks), blocks, max_blocks
        )

    @classmethod
    def of_repeated(
        cls, rows: DataFrame, hashed: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """A filter that holds every hash that several rows have.

        Tasks count the marks per cell, and their counters are added up in a counting filter that is sized for all
        rows and stays distributed. Only the cells marked twice are kept.
        """
        blocks = _required_block_count(rows.count())
        twice = (
            expr(f"IF(sum(getbit(cells, {cell})) > 1, {1 << cell}L, 0L)")
            for cell in range(8 * len(_SECTORS))
        )
        counted = (
            _compute_block_masks(rows, hashed, blocks)
            .groupBy("block")
            .agg(reduce(operator.add, twice).alias("cells"))
        )
        holds_a_hash = all_of(
            col("cells").bitwiseAND(0xFF << 8 * sector) != 0 for sector in _SECTORS
        )
        return cls._folded(counted.filter(holds_a_hash), blocks, max_blocks)

    def split(self, rows: DataFrame, hashed: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose hash may be in the filter, and those whose hash certainly isn't. Nothing is shuffled."""
        value, block, cells = (
            unique_column_name(rows, name) for name in ("value", "block", "cells")
        )
        probed = rows.withColumn(value, hashed).join(
            broadcast(self.rows.toDF(block, cells)),
            pmod(value, self.blocks) == col(block),
            "left",
        )
        wanted = _bit_mask(col(value))
        is_hit = coalesce(cells, lit(0)).bitwiseAND(wanted) == wanted
        return probed.filter(is_hit).drop(value, block, cells), probed.filter(
            ~is_hit
        ).drop(value, block, cells)
