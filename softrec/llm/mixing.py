"""Temperature-based source mixing, sampled in permuted blocks. Uses only DataFrame operations.

A source's weight is its token share raised to an exponent and normalised: 1 keeps the original proportions, and 0 gives
uniform weights. Each source is hash-partitioned into blocks. Every epoch reads the blocks in a new seeded order until
the source's token quota is reached. Within an epoch, documents are sampled without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from softrec.llm.frames import skew_safe_left_join, deduplicate_by_id
from softrec.runtime import store

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 6
_PASSES = 4
# Cumulative sums over a source's blocks are computed in two levels: within sort key ranges, then across ranges.
_RANGE_BITS = 8


@dataclass(frozen=True)
class MixTarget:
    """Targets and limits for a source mix.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the entropy of uniform weights. ``max_epochs``
    caps how often a source may repeat and takes precedence if the two conflict. ``budget_tokens`` is the size of the
    mix. It defaults to the corpus size and is capped at ``max_epochs`` times the corpus size.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None

    def __post_init__(self) -> None:
        if (
            not 0 <= self.entropy <= 1
            or self.max_epochs <= 0
            or (self.budget_tokens or 0) < 0
        ):
            raise ValueError(
                "entropy must be from 0 to 1, max_epochs positive and budget_tokens not negative"
            )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    block_tokens: int = 2**15,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so the token share of each ``source`` matches its weight. Tokens are whitespace-delimited.

    Returns one row each time a document is sampled: ``doc_id``, ``source``, ``n_tokens``, ``epoch`` (zero-based),
    ``token_offset`` (its start in the source's token stream), ``progress`` (the offset as a fraction of the quota;
    sorting by it interleaves the sources evenly), the source's ``weight`` and the ``exponent``. A document is included
    if its midpoint is within the quota, so a source is off by at most half a document. Other input columns are ignored.

    Null is treated as a separate source. Null and empty texts have no tokens and are never sampled, and long texts
    are never truncated. Ties in the seeded order are broken by id. Rows with a null id are dropped and the rest are
    deduplicated by id. Empty input produces empty output.
    """
    n_tokens = F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    token_counts = store(
        deduplicate_by_id(docs).select("doc_id", source_key, n_tokens.alias("n_tokens"))
    ).filter("n_tokens > 0")
    source_weights = compute_source_weights(
        store(
            token_counts.groupBy("origin").agg(F.sum("n_tokens").alias("source_tokens"))
        ),
        target,
    )

    n_blocks = F.ceil(F.col("source_tokens") / block_tokens)
    weighted_docs = skew_safe_left_join(
        token_counts, source_weights, "origin", "doc_id"
    )
    weighted_docs = store(
        weighted_docs.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), n_blocks)
        )
    )
    sampled = weighted_docs.join(
        _permute_blocks(weighted_docs, seed), ["origin", "block"]
    )
    offset_in_block = _token_offset(
        ["origin", "block", "epoch"],
        F.xxhash64("doc_id", "epoch", F.lit(seed)),
        "doc_id",
    )
    with_offsets = sampled.withColumn(
        "token_offset", F.col("block_offset") + offset_in_block
    )
    return with_offsets.filter("token_offset + n_tokens / 2 <= quota").selectExpr(
        "doc_id",
        "origin.source",
        "n_tokens",
        "epoch",
        "token_offset",
        "token_offset / quota AS progress",
        "weight",
        "exponent",
    )


def compute_source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``quota``. Expects one row per source with positive ``source_tokens``.

    Lowering the exponent increases both the entropy and the epoch count of the smallest source. Selects the largest
    exponent that meets the target entropy or the smallest that satisfies ``max_epochs``, whichever is greater.
    """
    tokens = F.col("source_tokens")
    n_sources, total_tokens, min_tokens = sources.agg(
        F.count("*"), F.sum(tokens), F.min(tokens)
    ).first()
    if not n_sources:
        return sources.withColumns(
            dict.fromkeys(("exponent", "weight", "quota"), F.lit(1.0))
        )
    budget = min(
        total_tokens if target.budget_tokens is None else target.budget_tokens,
        target.max_epochs * total_tokens,
    )

    def can_increase_exponent(candidate: Row) -> bool:
        epochs = (
            budget
            * (min_tokens / total_tokens) ** candidate.exponent
            / candidate.mass
            / min_tokens
        )
        return (
            candidate.entropy >= target.entropy * math.log(n_sources)
            or epochs >= target.max_epochs
        )

    solution = _bisect(
        sources.select((tokens / total_tokens).alias("share")), can_increase_exponent
    )
    weight = F.pow(tokens / total_tokens, solution.exponent) / solution.mass
    quota = F.least(weight * budget, tokens * float(target.max_epochs))
    return sources.withColumns(
        {"exponent": F.lit(solution.exponent), "weight": weight, "quota": quota}
    )


def _bisect(shares: DataFrame, predicate: Callable[[Row], bool]) -> Row:
    """Find the largest exponent in [0, 1] satisfying ``predicate``, with its ``entropy`` and normaliser ``mass``."""
    n_steps = 2**_BISECTIONS_PER_PASS
    raw_weight = F.pow("share", "exponent")
    mass = F.sum(raw_weight)
    entropy = F.log(mass) - F.sum(raw_weight * F.log(raw_weight)) / mass
    low, step = 0.0, 1.0
    for _ in range(_PASSES):
        step /= n_steps
        grid = shares.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(n_steps)))
        )
        grid = grid.withColumn("exponent", low + F.col("point") * step).filter(
            "exponent <= 1"
        )
        candidates = sorted(
            grid.groupBy("exponent")
            .agg(mass.alias("mass"), entropy.alias("entropy"))
            .collect()
        )
        best = max(filter(predicate, candidates), default=candidates[0])
        low = best.exponent
    return best


def _permute_blocks(docs: DataFrame, seed: int) -> DataFrame:
    """Permute the blocks for each epoch and return those starting within the source's quota, with token offsets."""
    blocks = docs.groupBy("origin", "block", "source_tokens", "quota").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("quota") / F.col("source_tokens")).cast("int")
    )
    sort_key = F.xxhash64("origin", "block", "epoch", F.lit(seed))
    epoch_blocks = blocks.withColumn("epoch", F.explode(epochs)).withColumn(
        "turn", sort_key
    )
    epoch_blocks = store(
        epoch_blocks.withColumn("range", F.shiftright("turn", 64 - _RANGE_BITS))
    )

    epoch_keys = ["origin", "epoch"]
    ranges = epoch_blocks.groupBy(*epoch_keys, "range").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    ranges = ranges.select(
        *epoch_keys, "range", _token_offset(epoch_keys, "range").alias("range_offset")
    )
    offset_in_range = _token_offset([*epoch_keys, "range"], "turn", "block")
    offset = (
        F.col("epoch") * F.col("source_tokens")
        + F.col("range_offset")
        + offset_in_range
    )
    with_offsets = epoch_blocks.join(ranges, [*epoch_keys, "range"]).withColumn(
        "block_offset", offset
    )
    return with_offsets.filter("block_offset < quota").select(
        "origin", "block", "epoch", "block_offset"
    )


def _token_offset(partition_cols: list[str], *order_cols: Column | str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("n_tokens").over(window) - F.col("n_tokens")
