"""Replay archived feeds in `sent_at` order for backfills."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from tillworks.functions.dates import timestamp_literal

REPLAY_BATCHES = 2


def split_into_batches(
    *feeds: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[list[DataFrame]]:
    """Split `feeds` into batches of similar size at shared `sent_at` boundaries.

    Each batch contains one DataFrame per feed.
    """
    sent_at = col("sent_at")
    timestamps = reduce(DataFrame.union, (feed.select(sent_at) for feed in feeds))
    quantiles = [i / num_batches for i in range(num_batches)]
    boundaries = (
        timestamps.agg(percentile_approx(sent_at, quantiles, 100)).first()[0] or []
    )
    boundary_filters = [
        lit(True),
        *(sent_at >= timestamp_literal(ts) for ts in boundaries[1:]),
        lit(False),
    ]
    return [
        [feed.filter(lower & ~upper) for feed in feeds]
        for lower, upper in pairwise(boundary_filters)
    ]
