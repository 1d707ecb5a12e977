"""Resample the sources of a corpus to target weights using capped water-filling.

The word budget is allocated by weight. Sources that would exceed the maximum number of epochs are capped, and their
excess is redistributed to the others until none exceeds its cap. Each document is then repeated once per full epoch
of its source, and the fractional epoch is sampled in a seeded order until the source reaches its target. This needs
no global sort: a histogram locates each source's cutoff, and each document compares its random draw with that cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, least, lit, when

from pitchledger.distributed.ordered import OrderedGroups
from pitchledger.distributed.sizing import broadcast_if_small
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns, with_columns
from pitchledger.llm.documents import CheckpointStore, pack_with_key, unpack_rows

# Structs with null fields compare equal, so wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY_TEMPLATE = "named_struct('name', string({}))"
_BIN_BITS = 53


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources_df = (
        docs.select("source")
        .distinct()
        .selectExpr("source", "source IS NULL AS missing", "'' AS corpus")
    )
    numbered_df = (
        OrderedGroups.of(sources_df, ["corpus"], ["missing", "source"])
        .with_running_totals(number="1")
        .rows
    )
    weight = get(
        lit([float(value) for value in cycle]),
        expr(f"int((number - 1) % {len(cycle)})"),
    )
    return numbered_df.select("source", weight.alias("weight"))


def plan_mix(docs: DataFrame, weights_df: DataFrame, **options) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its ``repeats``.

    ``weights_df`` has a ``weight`` per ``source``. Multiple weights for a source are summed, and a source without a
    positive weight gets no repeats. Null is treated as a regular source. Options: ``scale`` (1.0), the budget as a
    multiple of the total word count; ``max_epochs`` (2.0), whose ceiling is the maximum number of repeats; and
    ``seed``. Any budget that remains once every source is capped is left unused.

    Each source is within half a document of its target, and the result is deterministic for a given seed regardless
    of row order or partitioning. Null and empty texts have size 0. Duplicate rows all count and are sampled together.
    """
    planned_df = _build_mix_plan(docs, weights_df, **options)
    return unpack_rows(
        planned_df,
        size="size",
        source_size="source_size",
        target="target",
        repeats="repeats",
    )


def mix_sources(docs: DataFrame, weights_df: DataFrame, **options) -> DataFrame:
    """Return each row ``repeats`` times, as computed by ``plan_mix``."""
    return unpack_rows(
        _build_mix_plan(docs, weights_df, **options).selectExpr(
            "row", "explode(array_repeat(0, repeats))"
        )
    )


def _build_mix_plan(
    docs: DataFrame,
    weights_df: DataFrame,
    *,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    if scale < 0 or max_epochs <= 0:
        raise ValueError("scale must not be negative, and max_epochs must be positive")
    packed_df = with_columns(
        pack_with_key(docs),
        source=_SOURCE_KEY_TEMPLATE.format("row.source"),
        size=r"bigint(regexp_count(coalesce(row.text, ''), '[^\\x20\\x09-\\x0D]+'))",
        draw=f"shiftrightunsigned(xxhash64({int(seed)}L, doc, mark), 1)",
    )
    source_weights_df = weights_df.groupBy(
        *named_columns(source=_SOURCE_KEY_TEMPLATE.format("source"))
    ).agg(*named_columns(weight="sum(double(weight))"))
    with CheckpointStore(docs.sparkSession, "mixing") as checkpoints:
        draws_df = checkpoints.keep(
            packed_df.select(
                "source",
                "size",
                "draw",
                *named_columns(bin=f"shiftright(draw, {_BIN_BITS})"),
            )
        )
        histogram_df = checkpoints.keep(
            draws_df.groupBy("source", "bin").agg(*named_columns(words="sum(size)"))
        )
        sources_df = (
            histogram_df.groupBy("source")
            .agg(*named_columns(source_size="sum(words)"))
            .join(source_weights_df, "source", "left")
        )
        sources_df = checkpoints.keep(
            with_columns(sources_df, weight="greatest(nanvl(weight, 0), 0)")
        )
        targets_df = with_columns(
            _water_fill_targets(sources_df, scale, max_epochs),
            epochs="int(coalesce(try_divide(target, source_size), 0))",
        )
        plan_df = targets_df.join(
            _compute_sampling_cutoffs(draws_df, histogram_df, targets_df, checkpoints),
            "source",
            "left",
        )
        plan_df = broadcast_if_small(
            *CheckpointStore(docs.sparkSession, "mix").keep_and_count(plan_df)
        )
    return with_columns(
        packed_df.join(plan_df, "source"), repeats="epochs + IF(draw <= cut, 1, 0)"
    )


def _water_fill_targets(
    sources_df: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Add ``target``. Each iteration raises the words per unit weight to redistribute the excess of capped sources."""
    size = col("source_size")
    weight = col("weight")
    cap = when(weight > 0, size * float(max_epochs)).otherwise(0.0)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget, uncapped_weight = sources_df.agg(
            F.sum(size) * float(scale) - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources_df.withColumn(
                "target", least(cap, weight * words_per_weight)
            )
        words_per_weight = remaining_budget / uncapped_weight


def _compute_sampling_cutoffs(
    draws_df: DataFrame,
    histogram_df: DataFrame,
    targets_df: DataFrame,
    checkpoints: CheckpointStore,
) -> DataFrame:
    """For each source with a fractional epoch, return ``cut``, the highest draw that gets an extra repeat."""
    cumulative_df = with_columns(
        histogram_df,
        before="sum(words) OVER (PARTITION BY source ORDER BY bin) - words",
    )
    shortfall_df = with_columns(
        cumulative_df.join(targets_df, "source"),
        missing="target - epochs * source_size - before",
    )
    cutoff_bins_df = checkpoints.keep(
        shortfall_df.where("0 < missing AND missing <= words").select(
            "source", "bin", "missing"
        )
    )
    candidates = skew_join(draws_df, cutoff_bins_df, ["source", "bin"]).groupBy(
        "source", "draw", "missing"
    )
    candidates = checkpoints.keep(candidates.agg(*named_columns(words="sum(size)")))
    ordered_df = (
        OrderedGroups.of(candidates, ["source"], ["draw"])
        .with_running_totals(up_to="words")
        .rows
    )
    cutoff_expr = (
        "coalesce(max(IF(up_to - words / 2 <= missing, draw, NULL)), min(draw) - 1)"
    )
    return ordered_df.groupBy("source").agg(*named_columns(cut=cutoff_expr))
