"""Curriculum data mixing: sample sources with weights that change over the course of training.

A schedule lists a source's weights at evenly spaced points from the start of training to its end, linearly
interpolated in between. Its integral up to a point is the source's cumulative demand. The source's words are
distributed in proportion to that demand, so inverting it gives each document's position in training.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.frames import (
    Lookup,
    pack_docs,
    get_shuffle_partitions,
    text_hash,
    unpack_docs,
)
from wickline.operators.slices import with_position
from wickline.session import materialize

# A decaying, a constant and a late-ramping schedule. Their integrals are 1, 2 and 3.
DEFAULT_SCHEDULE_CYCLE = ((1.5, 1.0, 0.5), (2.0,), (2.0, 2.5, 5.0))
MAX_EPOCHS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_round_robin_schedules(
    docs: DataFrame, cycle: Sequence[Sequence[float]] = DEFAULT_SCHEDULE_CYCLE
) -> DataFrame:
    """Assign each source its ``weights`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = materialize(docs.select("source", _source_key().alias("key")).distinct())
    schedules = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in cycle)
    )
    schedule_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return with_position(sources, [], ["key"]).select(
        "source", F.get(schedules, schedule_index).alias("weights")
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and when each document is sampled during training.

    ``schedules`` has one row per ``source``, with non-negative ``weights``. A total of ``budget`` times the corpus
    word count is allocated to the sources in proportion to the integrals of their weights. Each source is capped at
    ``max_epochs`` times its own size; the excess is redistributed to the others, up to their caps. A null source is
    treated like any other, and a source without a schedule is not sampled.

    Each source cycles through its documents in a pseudorandom order derived from ``seed``, ``doc_id`` and text. A
    document is sampled whole if its midpoint falls within the target, so the target is met to within half a
    document. Documents without words are never sampled.

    Adds ``size`` and ``source_size`` in words, the source's ``target``, the number of words ``taken``, and
    ``positions``: the points in training, from 0 to 1, at which the document is scheduled.
    """
    plan_df = _build_plan(docs, schedules, budget, max_epochs, seed)
    return unpack_docs(
        plan_df,
        {
            name: F.col(name)
            for name in ("size", "source_size", "target", "taken", "positions")
        },
    )


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    added: Sequence[str] = ("epoch", "position"),
) -> DataFrame:
    """Return the documents sampled by ``plan_curriculum``, one row per ``epoch``, range-sorted by ``position``.

    ``added`` selects which of these two columns to include in the output.
    """
    exploded_positions = F.posexplode("positions").alias("epoch", "position")
    sorted_df = (
        _build_plan(docs, schedules, budget, max_epochs, seed)
        .select("doc", "key", exploded_positions)
        .orderBy("position", "key")
    )
    return unpack_docs(sorted_df, {name: F.col(name) for name in added})


def _build_plan(
    docs: DataFrame, schedules: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    """Return the documents, packed by ``pack_docs``, with the columns that ``plan_curriculum`` adds."""
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    shuffle_hash = text_hash("doc_id", F.lit(seed))
    # The hash's leading bits range-partition each source into even slices, so no task sorts a whole source.
    # Only rows with identical source, id and text cannot be split across slices.
    slice_id = F.shiftright(
        shuffle_hash, 63 - get_shuffle_partitions(docs).bit_length()
    )
    packed_df = pack_docs(
        docs, key=_source_key(), slice=slice_id, draw=shuffle_hash, size=size
    )

    slice_sizes = materialize(
        packed_df.groupBy("key", "slice").agg(F.sum("size").alias("words"))
    )
    target_lookup = _build_target_lookup(slice_sizes, schedules, budget, max_epochs)
    slice_offset = F.sum("words").over(
        Window.partitionBy("key").orderBy("slice")
    ) - F.col("words")
    offset_lookup = Lookup(
        slice_sizes.select("key", "slice", slice_offset.alias("words_before")),
        ["key", "slice"],
    )

    running_window = (
        Window.partitionBy("key", "slice")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined_df = target_lookup.join(
        offset_lookup.join(
            packed_df.withColumn("words_so_far", F.sum("size").over(running_window)),
            "draw",
        ),
        "draw",
    )
    midpoint = F.col("words_before") + F.col("words_so_far") - F.col("size") / 2
    epoch_midpoints = F.transform(
        F.lit(list(range(max_epochs))),
        lambda epoch: epoch * F.col("source_size") + midpoint,
    )
    sampled_midpoints = F.filter(
        epoch_midpoints, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    plan_columns = {
        "taken": F.size(sampled_midpoints) * F.col("size"),
        "positions": F.transform(
            sampled_midpoints,
            lambda offset: _progress_at_share(offset / F.col("target")),
        ),
    }
    return joined_df.withColumns(plan_columns)


def _source_key() -> Column:
    """Return a non-null string key that preserves the sort order of ``source``, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def _build_target_lookup(
    slice_sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> Lookup:
    """Build a lookup of each source's size, ``weights``, cumulative ``demand`` at each knot, and ``target``."""
    if not schedules.groupBy("source").count().filter("count > 1").isEmpty():
        raise ValueError("a source must not have more than one schedule")
    weights = F.col("weights").cast("array<double>")
    knots = F.when(F.size(weights) == 1, F.concat(weights, weights)).otherwise(weights)
    is_valid = F.forall(knots, lambda weight: weight.between(0, 1e300))
    validated_knots = F.when(is_valid, knots).otherwise(
        F.raise_error("the weights of a schedule must be zero or more")
    )
    curves = schedules.filter(F.size("weights") > 0).select(
        _source_key().alias("key"), validated_knots.alias("weights")
    )
    source_sizes = slice_sizes.groupBy("key").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        source_sizes.join(
            curves.withColumn("demand", _cumulative_integrals(F.col("weights"))),
            "key",
            "left",
        )
    )

    weight = F.coalesce(F.try_element_at("demand", F.lit(-1)), F.lit(0.0))
    capacity = max_epochs * F.col("source_size")
    target = F.least(
        capacity, weight * _solve_words_per_weight(sources, weight, capacity, budget)
    )
    return Lookup(
        sources.withColumn("target", target),
        ["key"],
        F.greatest(F.size("weights"), F.lit(1)),
    )


def _solve_words_per_weight(
    sources: DataFrame, weight: Column, capacity: Column, budget: float
) -> float:
    """Find the words per unit of weight by water-filling: raise it until unsaturated sources cover the remaining budget."""
    words_per_weight = 0.0
    while True:
        is_saturated = capacity <= weight * words_per_weight
        remaining_budget, unsaturated_weight = sources.agg(
            budget * F.sum("source_size")
            - F.sum(F.when(is_saturated, capacity).otherwise(0)),
            F.sum(F.when(~is_saturated, weight)),
        ).first()
        if (
            not unsaturated_weight
            or remaining_budget / unsaturated_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = remaining_budget / unsaturated_weight


def _cumulative_integrals(weights: Column) -> Column:
    """Integrate the schedule from the start of training to each knot, using the trapezoidal rule."""
    num_segments = F.size(weights) - 1

    def append_integral(areas: Column, segment: Column) -> Column:
        return F.array_append(
            areas,
            areas[segment]
            + (weights[segment] + weights[segment + 1]) / (2 * num_segments),
        )

    return F.aggregate(
        F.sequence(F.lit(0), num_segments - 1), F.array(F.lit(0.0)), append_integral
    )


def _progress_at_share(share: Column) -> Column:
    """Return the training progress at which a source reaches ``share`` of its demand, solving a quadratic in one segment."""
    demand = F.col("demand")
    weights = F.col("weights")
    num_segments = F.size(weights) - 1
    target_demand = share * demand[num_segments]
    segment = (
        F.least(
            F.size(F.filter(demand, lambda area: area <= target_demand)), num_segments
        )
        - 1
    )
    residual = (target_demand - demand[segment]) * num_segments
    weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    weight_at_root = F.sqrt(
        F.greatest(weight * weight + 2 * slope * residual, F.lit(0.0))
    )
    return (
        segment
        + F.coalesce(F.try_divide(2 * residual, weight + weight_at_root), F.lit(0.0))
    ) / num_segments
