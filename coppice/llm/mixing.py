"""Temperature mixing of sources, with SQL functions alone.

A source with a share ``p`` of the tokens gets a weight in proportion to ``p ** exponent``: 1 keeps the natural shares
and 0 weighs all sources alike. Its part of the token budget is then a number of epochs over its documents.

Documents are hashed into blocks, about as many as each holds documents, and every epoch reads its source's blocks in a
permutation of its own. The last epoch stops where the budget runs out. That point is found from block totals and then
within one block, so no task sorts more than about the root of a source's rows, and texts are never sorted.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from coppice.functions.columns import named
from coppice.llm.columns import unique_column_name
from coppice.operators.skew import salted_join
from coppice.session import checkpoint

_BISECTION_STEPS = 50
_MAX_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixTarget:
    """What the weights must meet; None leaves a rule out.

    ``entropy`` is the least entropy of the weights, as a share of that of equal weights. ``max_epochs`` limits how
    often any source is read, and wins where the two conflict. With only the limit, the weights are as equal as it
    allows. ``budget_tokens`` is the corpus's own size unless given, and shrinks if even the natural shares would
    break the limit.
    """

    entropy: float | None = 0.95
    max_epochs: float | None = 4.0
    budget_tokens: int | None = None

    def __post_init__(self) -> None:
        if self.entropy is not None and not 0 <= self.entropy <= 1:
            raise ValueError("entropy must lie in [0, 1]")
        if any(
            limit is not None and not limit > 0
            for limit in (self.max_epochs, self.budget_tokens)
        ):
            raise ValueError("max_epochs and budget_tokens must be positive")

    def budget(self, corpus_tokens: int) -> float:
        wanted = self.budget_tokens or corpus_tokens
        return (
            wanted
            if self.max_epochs is None
            else min(wanted, self.max_epochs * corpus_tokens)
        )


def word_count(text: Column) -> Column:
    """The number of words between ASCII whitespace, a stand-in for tokens before a tokenizer has run."""
    return regexp_count(text, lit(r"\S+"))


def _bisect(is_met: Callable[[float], bool], safe: float, wanted: float) -> float:
    """The exponent closest to ``wanted`` that meets a rule which gets easier towards ``safe``."""
    if is_met(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        middle = (safe + wanted) / 2
        safe, wanted = (middle, wanted) if is_met(middle) else (safe, middle)
    return safe


def _sum_of_powers(sizes: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in sizes.items())


def choose_exponent(sizes: Mapping[int, int], target: MixTarget) -> float:
    """The exponent for ``target``; ``sizes`` tells how many sources have each positive number of tokens."""
    if len(sizes) < 2 or (target.entropy is None and target.max_epochs is None):
        return 1.0
    budget = target.budget(sum(size * count for size, count in sizes.items()))

    def is_diverse(exponent: float) -> bool:
        total = _sum_of_powers(sizes, exponent)
        weights = ((size**exponent / total, count) for size, count in sizes.items())
        entropy = -math.fsum(
            count * weight * math.log(weight) for weight, count in weights
        )
        return entropy >= target.entropy * math.log(sum(sizes.values()))

    def is_within_limit(exponent: float) -> bool:
        return (
            budget * min(sizes) ** (exponent - 1) / _sum_of_powers(sizes, exponent)
            <= target.max_epochs
        )

    exponent = (
        0.0 if target.entropy is None else _bisect(is_diverse, safe=0.0, wanted=1.0)
    )
    return (
        exponent
        if target.max_epochs is None
        else _bisect(is_within_limit, safe=1.0, wanted=exponent)
    )


def _permuted_block_position(
    draw: Column, source_key: Column, epoch: Column, blocks: Column
) -> Column:
    """Where a document's block comes in an epoch: an odd stride and a shift permute a power of two of blocks."""
    stride, shift = (
        pmod(xxhash64(source_key, epoch.cast("long"), lit(part)), blocks)
        for part in (0, 1)
    )
    return pmod(stride.bitwiseOR(1) * pmod(draw, blocks) + shift, blocks)


def _join_sources(
    rows: DataFrame, per_source: DataFrame, source_count: int
) -> DataFrame:
    """Join a table of one narrow row per source, which is broadcast only if there are few."""
    if source_count <= _MAX_BROADCAST_SOURCES:
        return rows.join(broadcast(per_source), "source_key")
    return salted_join(rows, per_source, ["source_key"], "inner", "draw")


def _compute_token_budgets(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Each source's ``weight``, its ``full_epochs`` and the tokens that remain for its last epoch."""
    sources = sources.filter(col("source_tokens") > 0)
    # Distinct sizes that add up to T tokens number under sqrt(2 T), however many sources there are.
    sizes = dict(sources.groupBy("source_tokens").count().collect())
    exponent = choose_exponent(sizes, target)
    budget = target.budget(sum(size * count for size, count in sizes.items()))
    weight = F.pow("source_tokens", exponent) / (_sum_of_powers(sizes, exponent) or 1.0)
    return sources.select(
        "*", weight.alias("weight"), F.round(weight * budget).cast("long").alias("due")
    ).selectExpr(
        "source_key",
        "weight",
        f"{exponent!r}D AS exponent",
        "due / source_tokens AS epochs",
        "due DIV source_tokens AS full_epochs",
        "due % source_tokens AS remaining",
        "shiftleft(1L, CAST(ceil(log2(documents) / 2) AS int)) AS blocks",
    )


def _find_last_epoch_cutoffs(
    counted: DataFrame, budgets: DataFrame, source_count: int
) -> DataFrame:
    """For each source, the first ``(slot, draw)`` that its last epoch no longer reads."""

    def running_out(rows: DataFrame, position: str, *carried: str) -> DataFrame:
        """The one position of each source that holds the first token beyond ``remaining``."""
        totals = rows.groupBy("source_key", "remaining", position, *carried).agg(
            F.sum("tokens").alias("tokens")
        )
        before = F.sum("tokens").over(
            Window.partitionBy("source_key").orderBy(position)
        ) - col("tokens")
        return totals.withColumn("remaining", col("remaining") - before).filter(
            "remaining BETWEEN 0 AND tokens - 1"
        )

    slot = _permuted_block_position(
        *map(col, ("draw", "source_key", "full_epochs", "blocks"))
    )
    slotted = _join_sources(counted, budgets, source_count).withColumn("slot", slot)
    last_blocks = running_out(slotted, "slot").selectExpr(
        "source_key", "slot AS last_slot", "remaining"
    )
    in_last_block = _join_sources(
        slotted.drop("remaining"), last_blocks, source_count
    ).filter("slot = last_slot")
    stop = "named_struct('slot', slot, 'draw', draw + IF(2 * remaining >= tokens, 1, 0)) AS stop"
    return running_out(in_last_block, "draw", "slot").selectExpr("source_key", stop)


def _build_mixture(
    documents: DataFrame,
    target: MixTarget,
    tokens: Column,
    source: Column,
    key: Column,
    seed: int,
) -> DataFrame:
    """One row per reading of a document: the whole ``document`` and its ``place`` in the mixture."""
    source_key = sha2(concat_ws(":", lit(seed), source.cast("string")), 256).alias(
        "source_key"
    )
    draw = shiftrightunsigned(xxhash64(lit(seed), key), 2).alias("draw")
    counted = checkpoint(
        documents.select(
            source_key, draw, greatest(tokens.cast("long"), lit(0)).alias("tokens")
        )
    )
    sources = checkpoint(
        counted.groupBy("source_key").agg(
            F.sum("tokens").alias("source_tokens"), F.count("*").alias("documents")
        )
    )
    source_count = sources.count()
    budgets = _compute_token_budgets(sources, target)
    stops = _find_last_epoch_cutoffs(
        counted, budgets.filter(col("remaining") > 0), source_count
    )
    plan = checkpoint(budgets.join(stops, "source_key", "left"))

    keyed = documents.select(
        struct(*map(named, documents.columns)).alias("document"), source_key, draw
    )
    readings = (
        _join_sources(keyed, plan, source_count)
        .withColumn("epoch", explode(expr("sequence(0L, full_epochs)")))
        .withColumn(
            "slot",
            _permuted_block_position(
                *map(col, ("draw", "source_key", "epoch", "blocks"))
            ),
        )
        .filter("epoch < full_epochs OR (slot, draw) < stop")
    )
    position = expr(
        "(epoch + slot / blocks) / (full_epochs + coalesce((stop.slot + 1) / blocks, 0))"
    )
    return readings.select(
        "document",
        struct(
            "epoch", position.alias("position"), "weight", "epochs", "exponent"
        ).alias("place"),
    )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    source_column: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
    place_column: str | None = "place",
) -> DataFrame:
    """Each document once for every epoch that reads it, so that each source's tokens meet its weight.

    ``place_column``, unless None, is added as a struct: the ``epoch`` from 0; the block's ``position`` in [0, 1),
    sorting by which interleaves all sources at their weights; the source's ``weight`` and ``epochs``; and the
    ``exponent``. A source misses its budget by at most half a document. ``tokens`` defaults to the words of ``text``.

    Null is a source of its own. A null or empty text has no tokens and goes where its block goes, and a source without
    any tokens is left out. Rows with the same id, or without one, all count and are taken or left together. Sources
    of equal size get equal weights. An empty table gives an empty result.
    """
    tokens = word_count(col("text")) if tokens is None else tokens
    mixed = _build_mixture(
        documents, target, tokens, named(source_column), named(id_column), seed
    )
    if place_column is None:
        return mixed.select("document.*")
    place = unique_column_name(documents, f"{place_column}_")
    placed = mixed.select("document.*", col("place").alias(place))
    return placed.drop(place_column).withColumnRenamed(place, place_column)
