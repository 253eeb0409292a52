"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import cut_lineage

# Largest size, measured as JSON text, of a side that may be copied to every executor. A side above it
# is joined by a shuffle join, whose hot keys AQE's skew-join handling splits.
BROADCAST_BYTES = 100_000_000


def bounded_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a side expected to be small and mark it for broadcast if it is.

    The side is checkpointed once (cutting its lineage, so its source is not rescanned)
    and measured; it is broadcast only when its size is within `max_bytes`.
    """
    small = cut_lineage(df)
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= max_bytes:
        return F.broadcast(small)
    return small
