"""Zone enrichment: two left joins of the trips to the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

UNKNOWN = "Unknown"

# Largest lookup sent whole to every task; a bigger one is joined by shuffle.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a frame, from file sizes; runs no job."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast only when the frame's estimated size is bounded.

    Beyond the bound the frame is returned unhinted and the join runs as a
    shuffle join, with AQE splitting skewed keys.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def enrich_zones(trips: DataFrame, zones: DataFrame, pu_col: str = "pu_location_id",
                 do_col: str = "do_location_id", checked_zones: DataFrame | None = None) -> DataFrame:
    """Add pu_zone, pu_borough, do_zone, do_borough.

    Every matching zone line gives a row, so an id with two identical lines
    doubles its trips; no match, a NULL id or a NULL name gives 'Unknown'.
    ``zones`` is the conformed lookup (locationid, borough, zone, ...).
    """
    z = checked_zones if checked_zones is not None else broadcast_if_small(
        zones.select("locationid", "zone", "borough"))
    pu = z.select(F.col("locationid").alias("_pu_id"), F.col("zone").alias("_pu_zone"),
                  F.col("borough").alias("_pu_borough"))
    do = z.select(F.col("locationid").alias("_do_id"), F.col("zone").alias("_do_zone"),
                  F.col("borough").alias("_do_borough"))
    joined = (trips.join(pu, F.col(pu_col) == F.col("_pu_id"), "left")
                   .join(do, F.col(do_col) == F.col("_do_id"), "left"))
    keep = [c for c in trips.columns if c not in ("pu_zone", "pu_borough", "do_zone", "do_borough")]
    return joined.selectExpr(
        *[f"`{c}`" for c in keep],
        *[f"COALESCE(_{c}, '{UNKNOWN}') AS {c}" for c in ("pu_zone", "pu_borough", "do_zone", "do_borough")])
