"""Source mixing to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates between 0 and a cap that meet every source's token target, entropy balancing selects those
that minimise the relative entropy to sampling each document once. The dual problem is convex with one Lagrange
multiplier per source, and its solution is an exponential tilt of the rates::

    rate = min(max_copies, exp(multiplier * size ** length_tilt))

The gradient of the dual is each source's expected token count minus its target. Sources are disjoint, so the Hessian
is diagonal and one aggregation computes a Newton step for all sources. No per-source table is collected to the driver.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.columns import unpack_row, pack_row
from lakestar.llm.executors import prepare_workers
from lakestar.operators.joins import lookup_join
from lakestar.operators.ordered import with_running_totals
from lakestar.sources.scratch import materialize, materialize_with_metrics

# Newton's method stops at this relative error in a source's expected token count. Rounding corrects the residual.
TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100
# Hash buckets (lanes) used to rank the documents in each (source, size) cell, so no cell has to fit in a single task.
LANES = 4096

_CELL_KEYS = ["stratum", "size"]


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, ordering sources by code point, nulls last."""
    sources = (
        docs.select(F.col(source).alias("source"))
        .distinct()
        .withColumn("sources", F.lit(1))
    )
    ranked = with_running_totals(sources, [], [F.asc_nulls_last("source")], ["sources"])
    cycle_index = (F.col("sources_before") % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    source: str = "source",
    identity: Sequence[str] = ("doc_id",),
    max_copies: int = 3,
    length_tilt: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that the corpus's total ``size`` is split across sources by ``weights``.

    Adds ``size``, ``source_size``, ``target`` (per source), ``rate`` and ``copies`` (the rate rounded down or up).
    ``weights`` has the columns ``source`` and ``weight``. Each target is capped at ``max_copies`` times the source's
    size, and the excess is redistributed to the other sources by weight. With ``length_tilt=1``, the classical form,
    long documents absorb most of the adjustment; with 0, entropy is measured per token and the rate is uniform within
    a source. Which documents of equal size get an extra copy depends only on ``seed`` and the ``identity`` columns.
    The allocation uses only sizes and hashes; full documents just join to one lookup row on source and size.

    Null is treated as a regular source, and sources without a positive weight get no copies. Null or negative sizes
    count as 0. Duplicate rows are treated as separate documents. Empty input returns an empty result, and existing
    columns with the same names as the added ones are overwritten.
    """
    if max_copies < 1 or not 0 <= length_tilt <= 1:
        raise ValueError(
            "max_copies must be at least 1, and length_tilt between 0 and 1"
        )
    prepare_workers(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), *identity).alias("draw")
    sized_docs = docs.select(
        pack_row(),
        _stratum_key(source),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        draw,
    )
    draws = materialize(sized_docs.drop("row"))
    lane_counts = materialize(
        draws.groupBy(*_CELL_KEYS, _lane()).agg(F.count("*").alias("in_lane"))
    )
    cells = materialize(
        lane_counts.groupBy(_CELL_KEYS).agg(F.sum("in_lane").alias("documents"))
    )

    feature = F.pow("size", F.lit(length_tilt))
    sources = _solve_dual(
        cells, _allocate_token_targets(cells, weights, max_copies), feature, max_copies
    )
    cell_rates = lookup_join(cells, sources, "stratum", "size").withColumn(
        "rate", _sampling_rate(feature, max_copies)
    )
    schema = cell_rates.withColumn("quota", F.lit(0).cast("bigint")).schema.toNullable()
    quotas = materialize(
        cell_rates.groupBy("stratum").applyInArrow(_round_rates_to_quotas, schema)
    )
    mixed = _allocate_copies(
        sized_docs,
        quotas.join(
            _find_remainder_cutoffs(draws, lane_counts, quotas), _CELL_KEYS, "left"
        ),
    )
    return unpack_row(mixed, "size", "source_size", "target", "rate", "copies")


def repeat_rows(rows: DataFrame, copies_column: str = "copies") -> DataFrame:
    """Repeat each row the number of times given in ``copies_column``."""
    return unpack_row(
        rows.select(
            pack_row(), F.explode(F.array_repeat(F.lit(0), F.col(copies_column)))
        )
    )


def _stratum_key(source: str) -> Column:
    """Wrap the source column in a struct to make it a null-safe join key."""
    return F.struct(F.col(source).alias("source")).alias("stratum")


def _lane() -> Column:
    return F.pmod("draw", F.lit(LANES)).alias("lane")


def _sampling_rate(feature: Column, max_copies: int) -> Column:
    capped_rate = F.least(
        F.lit(float(max_copies)), F.exp(F.col("multiplier") * feature)
    )
    return F.when(F.col("target") > 0, capped_rate).otherwise(0.0)


def _allocate_token_targets(
    cells: DataFrame, weights: DataFrame, max_copies: int
) -> DataFrame:
    """Allocate token targets by water-filling: raise tokens per unit weight until uncapped sources absorb the excess."""
    source_sizes = cells.groupBy("stratum").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    source_weights = weights.groupBy(_stratum_key("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = source_sizes.join(source_weights, "stratum", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources, budget, uncapped_weight = materialize_with_metrics(
        weighted, F.sum("source_size"), F.sum("weight")
    )

    capacity = F.col("source_size") * float(max_copies)
    tokens_per_weight = 0.0
    n_capped = 0
    capped_tokens = 0.0
    while uncapped_weight:
        tokens_per_weight = (budget - capped_tokens) / uncapped_weight
        is_capped = F.col("weight") * tokens_per_weight > capacity
        metrics = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        prev_n_capped, (n_capped, capped_tokens, uncapped_weight) = (
            n_capped,
            sources.agg(*metrics).first(),
        )
        if n_capped <= prev_n_capped:
            break
    return sources.select(
        "stratum",
        "source_size",
        F.least(F.col("weight") * tokens_per_weight, capacity).alias("target"),
    )


def _solve_dual(
    cells: DataFrame, targets: DataFrame, feature: Column, max_copies: int
) -> DataFrame:
    """Add the ``multiplier`` at which each source's expected token count matches its target.

    The expected count is nearly exponential in the multiplier, so Newton steps are taken on its logarithm. Each step
    narrows a bracket around the root, falling back to bisection when the Newton step would leave the bracket.
    """
    target = F.col("target")
    multiplier = F.col("multiplier")
    expected = F.col("expected")
    max_multiplier = math.log(max_copies)
    state = targets.select(
        "*",
        F.when(target >= max_copies * F.col("source_size"), max_multiplier)
        .otherwise(0.0)
        .alias("multiplier"),
        F.least(F.log(F.try_divide(target, "source_size")), F.lit(0.0)).alias("low"),
        F.lit(max_multiplier).alias("high"),
    )
    rate = _sampling_rate(feature, max_copies)
    tokens = F.col("documents") * F.col("size") * rate
    derivatives = F.sum(tokens).alias("expected"), F.sum(
        F.when(rate < max_copies, tokens * feature)
    ).alias("hessian")
    has_converged = F.abs(expected - target) <= TOLERANCE * target
    low = F.when(expected < target, multiplier).otherwise(F.col("low"))
    high = F.when(expected > target, multiplier).otherwise(F.col("high"))
    newton_estimate = multiplier - F.log(F.try_divide(expected, target)) * F.try_divide(
        expected, "hessian"
    )
    in_bracket = newton_estimate.between(low - 1e-12, high + 1e-12)
    next_multiplier = (
        F.when(has_converged, multiplier)
        .when(in_bracket, newton_estimate)
        .otherwise((low + high) / 2)
    )

    for _ in range(MAX_NEWTON_STEPS):
        source_totals = (
            lookup_join(cells, state, "stratum", "size")
            .groupBy(state.columns)
            .agg(*derivatives)
        )
        evaluated, n_unconverged = materialize_with_metrics(
            source_totals, F.count_if(~has_converged)
        )
        state = evaluated.select(
            *targets.columns,
            next_multiplier.alias("multiplier"),
            low.alias("low"),
            high.alias("high"),
        )
        if not n_unconverged:
            return state.drop("low", "high")
    raise ArithmeticError(
        f"{n_unconverged} sources miss their targets after {MAX_NEWTON_STEPS} Newton steps"
    )


def _round_rates_to_quotas(cells: pa.Table) -> pa.Table:
    """Add an integer copy ``quota`` to each cell of one source, carrying rounding error from long to short documents.

    The group has one row per distinct size, so a source with ``n`` tokens has fewer than ``sqrt(2 n) + 1`` rows.
    """
    cells = cells.sort_by([("size", "descending")])
    rows = list(
        zip(
            *(cells[name].to_pylist() for name in ("size", "documents", "rate")),
            strict=True,
        )
    )
    residual_tokens = cells["target"][0].as_py() - math.fsum(
        size * n_docs * rate for size, n_docs, rate in rows
    )
    quotas = []
    for size, n_docs, rate in rows:
        fractional_quota = n_docs * rate + (residual_tokens / size if size else 0)
        # Floating-point sums vary slightly between runs; the epsilon makes exact halves round deterministically.
        rounded_quota = math.floor(fractional_quota + 0.500001)
        quotas.append(
            min(max(rounded_quota, n_docs * math.floor(rate)), n_docs * math.ceil(rate))
        )
        residual_tokens += (n_docs * rate - quotas[-1]) * size
    return cells.append_column("quota", pa.array(quotas, pa.int64()))


def _find_remainder_cutoffs(
    draws: DataFrame, lane_counts: DataFrame, quotas: DataFrame
) -> DataFrame:
    """For each cell with a quota remainder, find the ``last_draw`` that gets an extra copy, in (lane, draw) order.

    Cumulative counts locate the lane that contains the cutoff, so only that lane is sorted. Duplicate rows share a
    draw: ``tied`` is the number of rows at the cutoff, and ``tied_winners`` is how many of them get an extra copy.
    """
    remainder = F.col("odd")
    lane_size = F.col("in_lane")
    n_tied = F.col("tied")
    remainders = quotas.select(
        *_CELL_KEYS, (F.col("quota") % F.col("documents")).alias("odd")
    ).filter(remainder > 0)
    lane_offset = (
        F.sum(lane_size).over(Window.partitionBy(_CELL_KEYS).orderBy("lane"))
        - lane_size
    )
    cutoff_lanes = (
        lane_counts.join(remainders, _CELL_KEYS)
        .withColumn("odd", remainder - lane_offset)
        .filter(remainder.between(1, lane_size))
    )

    candidates = draws.select("*", _lane()).join(cutoff_lanes, [*_CELL_KEYS, "lane"])
    draw_counts = candidates.groupBy(*_CELL_KEYS, "odd", "draw").agg(
        F.count("*").alias("tied")
    )
    draw_offset = (
        F.sum(n_tied).over(Window.partitionBy(_CELL_KEYS).orderBy("draw")) - n_tied
    )
    cutoffs = draw_counts.withColumn("odd", remainder - draw_offset).filter(
        remainder.between(1, n_tied)
    )
    return cutoffs.select(
        *_CELL_KEYS,
        F.col("draw").alias("last_draw"),
        n_tied,
        remainder.alias("tied_winners"),
    )


def _allocate_copies(sized_docs: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``copies`` to each document. Row numbering is only needed where the cutoff splits a group of duplicates."""
    cell_key = F.struct(*_CELL_KEYS)
    draw = F.col("draw")
    last_draw = F.col("last_draw")
    has_split_tie = F.col("tied_winners") < F.col("tied")
    cells, n_split_ties = materialize_with_metrics(
        cells.withColumn("cell", cell_key).drop(*_CELL_KEYS), F.count_if(has_split_tie)
    )
    joined = lookup_join(sized_docs.withColumn("cell", cell_key), cells, "cell", "draw")

    def with_copies(rows: DataFrame, gets_extra_copy: Column) -> DataFrame:
        return rows.withColumn(
            "copies",
            (
                F.expr("quota div documents") + F.when(gets_extra_copy, 1).otherwise(0)
            ).cast("int"),
        )

    within_cutoff = F.array(_lane(), draw) <= F.array(
        F.pmod(last_draw, F.lit(LANES)), last_draw
    )
    gets_extra_copy = last_draw.isNotNull() & within_cutoff
    if not n_split_ties:
        return with_copies(joined, gets_extra_copy)
    needs_tiebreak = draw.eqNullSafe(last_draw) & has_split_tie
    tie_rank = F.row_number().over(Window.partitionBy("cell").orderBy(draw))
    tied_docs = with_copies(
        joined.filter(needs_tiebreak), tie_rank <= F.col("tied_winners")
    )
    return with_copies(joined.filter(~needs_tiebreak), gets_extra_copy).union(tied_docs)
