"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of bits needed to represent every date in the years 1 to 9999.
_DATE_BITS = 22

# Broadcast size threshold, and the estimated overhead per row on top of its string length.
BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 96

# Maximum Bloom filter size in 64-bit words, regardless of the number or length of the keys.
_BLOOM_FILTER_WORDS = 1 << 19


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *conditions: Column,
) -> DataFrame:
    """Join `df`, which may be skewed, to `lookup_df`, which has few rows per key.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise, adaptive query execution splits
    a hot key over many tasks, but only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A table that was just grouped by the key would
    skip its shuffle and leave the hot key in one task. Casting string keys to binary gives the same
    matches with a partitioning unique to this join. Matches must also satisfy any `conditions`.
    """
    dtypes = dict(df.dtypes)
    aliases = {key: f"_lookup_{key}" for key in keys}

    def match_key(key: str) -> Column:
        if dtypes[key] == "string":
            return F.expr(f"CAST({key} AS binary) = CAST({aliases[key]} AS binary)")
        return F.expr(f"{key} = {aliases[key]}")

    joined = df.join(
        lookup_df.withColumnsRenamed(aliases), [*map(match_key, keys), *conditions], how
    )
    return joined.drop(*aliases.values())


def semi_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` whose key occurs in `other_df`. Both may have duplicate keys."""
    return lookup_join(df, other_df.select(key).distinct(), [key], "left_semi")


def range_pruned_semi_join(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Apply `semi_join` without shuffling all of `stored_df`. `batch_df` is read more than once.

    The batch's key range is pushed down to the scan. Its keys are broadcast if their estimated size
    is small enough; otherwise, the stored rows are prefiltered with a Bloom filter before the join.
    """
    keys = batch_df.select(key)
    min_key, max_key, is_small = keys.agg(
        F.min(key), F.max(key), _fits_broadcast(keys)
    ).first()
    in_range = stored_df.filter(F.col(key).between(min_key, max_key))
    if is_small:
        return lookup_join(in_range, F.broadcast(keys), [key], "left_semi")
    return semi_join(bloom_filter_by_key(in_range, keys, key), keys, key)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. The size check evaluates `df` an extra time."""
    (is_small,) = df.agg(_fits_broadcast(df)).first()
    return F.broadcast(df) if is_small else df


def bloom_filter_by_key(
    df: DataFrame, other_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key may occur in `other_df`, or the complement with 'left_anti'.

    Each key of `other_df` sets two bits in one word of a Bloom filter. The filter is bounded in
    size and broadcast, so `df` is not shuffled. The false positive rate grows with the key count.
    """
    key_hash = f"xxhash64(try_cast({key} AS {dict(df.dtypes)[key]}))"
    word_index = F.expr(f"{key_hash} & {_BLOOM_FILTER_WORDS - 1}")
    bit_positions = (f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (32, 38))
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = other_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def as_of_join(
    df: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    day: str,
    effective_date: Column,
) -> DataFrame:
    """Join each row to the latest `timeline` entry effective on or before its `day`.

    Ties on `effective_date` go to the greatest entry, comparing the timeline's columns in order.
    Rows with no matching entry or a null `day` get nulls.

    Rows are never joined to every entry of their key. Both sides are first reduced to one row per
    key and day, so each window partition is bounded by the number of days, even for a hot key.
    """
    value_cols = [name for name in timeline.columns if name not in keys]
    entries = timeline.select(
        *keys, effective_date.alias(day), F.struct(*value_cols).alias("_entry")
    )
    daily_entries = (
        entries.unionByName(df.select(*keys, day), allowMissingColumns=True)
        .filter(F.isnotnull(day))
        .groupBy(*keys, day)
        .agg(F.max("_entry").alias("_entry"))
    )
    window = Window.partitionBy(*keys).orderBy(day)
    forward_filled = daily_entries.withColumn(
        "_entry", F.last("_entry", ignorenulls=True).over(window)
    )
    return lookup_join(df, forward_filled, [*keys, day]).select(*df.columns, "_entry.*")


def covering_period_join(
    df: DataFrame, periods: DataFrame, key: str, day: str, start: str, end: str
) -> DataFrame:
    """Join each row to the latest-starting period of its key that covers its `day`, or to nulls.

    Periods are inclusive and may overlap, but must be unique per key and start date. The matching
    period changes only where a period starts or ends inside an earlier one, so it is computed for
    those dates and applied with an as-of join. This avoids joining each row to every period of its
    key. `periods` is read several times.
    """
    value_cols = [name for name in periods.columns if name not in (key, start)]
    valid_periods = periods.filter(F.col(end) >= F.col(start)).select(
        key, start, end, F.struct(start, *value_cols).alias("_period")
    )
    period_starts = valid_periods.select(key, "_period", F.col(start).alias("_since"))
    timeline = period_starts.unionByName(
        _find_resumed_periods(valid_periods, key, start, end)
    )
    matched = as_of_join(df, timeline, [key], day, F.col("_since"))
    covering_period = F.when(F.col(day) <= F.col(f"_period.{end}"), F.col("_period"))
    return matched.withColumn("_period", covering_period).select(
        *df.columns, "_period.*"
    )


def _fits_broadcast(df: DataFrame) -> Column:
    """Return an aggregate that checks whether the estimated size is within `BROADCAST_BYTES`."""
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    return (
        F.coalesce(F.sum(F.octet_length(row_text) + _ROW_BYTES), F.lit(0))
        <= BROADCAST_BYTES
    )


def _find_resumed_periods(
    periods: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Find the period in effect on the day (`_since`) after a period ends inside an earlier one.

    As in a segment tree, each period is split into aligned blocks with power-of-two lengths, at
    most two per size, and each block keeps only its latest-starting period. Each date then looks
    up the block that contains it at each size.
    """
    running_max_end = F.max(end).over(Window.partitionBy(key).orderBy(start))
    resume_dates = (
        periods.withColumn("_reach", running_max_end)
        .filter(f"_reach > {end}")
        .select(key, F.date_add(end, 1).alias("_since"))
    )
    block_size = F.explode(F.lit([2**power for power in range(_DATE_BITS)])).alias(
        "_size"
    )
    first = f"ceil(unix_date({start}) / _size)"
    last = f"floor((unix_date({end}) + 1) / _size) - 1"
    blocks = (
        semi_join(periods, resume_dates, key)
        .select("*", block_size)
        .filter(f"{first} <= {last}")
        .withColumn("_block", F.expr(f"explode(array({first}, {last}))"))
        .groupBy(key, "_size", "_block")
        .agg(F.max("_period").alias("_period"))
    )
    probes = resume_dates.select("*", block_size).withColumn(
        "_block", F.expr("floor(unix_date(_since) / _size)")
    )
    matched = lookup_join(probes, blocks, [key, "_size", "_block"], "inner")
    return matched.groupBy(key, "_since").agg(F.max("_period").alias("_period"))
