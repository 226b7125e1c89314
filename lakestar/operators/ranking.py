"""Top-N selection and deduplication, per table or per group."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.sizing import BROADCAST_BYTES, is_broadcastable

# Maximum number of words in a Bloom filter. Each takes 16 bytes including its index.
FILTER_WORDS = BROADCAST_BYTES // 16


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    position_column: str = "list_position",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    Spark also applies the limit within each task before the shuffle, so at most ``limit`` rows per group
    are shuffled from each task, regardless of group size.
    """
    ranked = rows.withColumn(
        position_column, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(position_column) <= limit)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``.

    The key is prefixed with its hash, because Spark sorts fastest on the first eight bytes, which IDs often share.
    """
    return _first_with_key_hash(rows, key, order_by).drop("_key_hash")


def first_per_matching_key(
    rows: DataFrame, keys_df: DataFrame, order_by: Sequence[Column]
) -> DataFrame:
    """Apply ``first_per_key`` to the rows that match ``keys_df``, which must contain distinct keys.

    If the keys are too large to broadcast, they are joined after deduplication, reusing its partitioning. Joining
    first would shuffle every row, whereas this way each task shuffles only its top row per key.
    """
    key = keys_df.columns
    if is_broadcastable(keys_df):
        return first_per_key(
            rows.join(F.broadcast(keys_df), key, "left_semi"), key, order_by
        )
    # Use an inner join, because Spark would push a semi-join below the window.
    hashed_keys = keys_df.withColumn("_key_hash", F.xxhash64(*key))
    return (
        _first_with_key_hash(rows, key, order_by)
        .join(hashed_keys, ["_key_hash", *key])
        .drop("_key_hash")
    )


def _first_with_key_hash(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    hashed = rows.withColumn("_key_hash", F.xxhash64(*key))
    return top_per_group(hashed, ["_key_hash", *key], order_by, 1, "_position").drop(
        "_position"
    )


def nullify_unused_tie_breaker(
    rows: DataFrame, by: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Reduce shuffle size by setting a large ``tie_breaker`` column to null in rows that are unique on ``by``.

    A first pass over ``rows`` adds the duplicate hashes of ``by`` to a size-bounded Bloom filter. Tied rows always keep
    their value. So do false positives, which increase as the filter fills and add bytes but never affect the ranking.
    """
    word_index = F.pmod(F.shiftright("_tie_hash", 18), F.lit(FILTER_WORDS))
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_tie_hash, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
    hashed = rows.withColumn("_tie_hash", F.xxhash64(*by))
    duplicate_hashes = hashed.groupBy("_tie_hash").count().filter(F.col("count") > 1)
    bloom_filter = duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = hashed.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_be_tied = F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    return joined.withColumn(
        tie_breaker, F.when(may_be_tied, F.col(tie_breaker))
    ).select(rows.columns)


def top_rows(
    rows: DataFrame,
    order_by: Sequence[Column],
    limit: int,
    position_column: str = "list_position",
) -> DataFrame:
    """Return the top ``limit`` rows overall, numbered from 1. Each task emits only its local top rows."""
    top_df = rows.orderBy(*order_by).limit(limit)
    return top_df.withColumn(
        position_column, F.row_number().over(Window.orderBy(*order_by))
    )


def rollup_with_modes(
    rows: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, tuple[Callable[[Column], Column], Column]],
    modes: Mapping[str, str],
) -> DataFrame:
    """Aggregate each group and find its most frequent values, in one pass over ``rows``.

    ``measures`` maps an output name to a function that can re-aggregate its partial results (``F.sum``, ``F.min``
    or ``F.max``) and its input. ``modes`` maps an output name to the column whose most frequent non-null value
    is returned; ties go to the smallest value. A group's values are never all held in memory at once.
    """
    mode_columns = list(modes.values())
    partial_aggregates = rows.groupingSets(
        [[*by, column] for column in mode_columns], *by, *mode_columns
    ).agg(
        (F.grouping(mode_columns[0]) == 0).alias("_in_first_set"),
        (-F.count("*")).alias("_rarity"),
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()),
    )
    measure_exprs = [
        agg_fn(F.when(F.col("_in_first_set"), F.col(name))).alias(name)
        for name, (agg_fn, _) in measures.items()
    ]
    mode_exprs = [
        F.min(F.when(F.col(column).isNotNull(), F.struct("_rarity", column)))[
            column
        ].alias(name)
        for name, column in modes.items()
    ]
    return partial_aggregates.groupBy(*by).agg(*measure_exprs, *mode_exprs)
