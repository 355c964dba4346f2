"""How many trips start and end where, for all trip families together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregate.operators.schema import col
from faregate.plans.cleaning import FHV, GREEN, YELLOW, YELLOW_EARLY
from faregate.sources.tables import load, stack_by_name

#: Pickup zone and time, then drop-off zone and time, of each trip table.
_YELLOW_ENDS = ("PULocationID", "tpep_pickup_datetime", "DOLocationID", "tpep_dropoff_datetime")
TRIP_ENDS = {
    YELLOW_EARLY: _YELLOW_ENDS,
    YELLOW: _YELLOW_ENDS,
    GREEN: ("PULocationID", "lpep_pickup_datetime", "DOLocationID", "lpep_dropoff_datetime"),
    FHV: ("PUlocationID", "pickup_datetime", "DOlocationID", "dropOff_datetime"),
}


def zone_activity(trips: DataFrame, pickup_zone: str, pickup: str, dropoff_zone: str, dropoff: str) -> DataFrame:
    """One row per known trip end: ``dataset, zone, day`` and 1 in ``n_pickups`` or ``n_dropoffs``.

    An end without a zone (NULL or NaN) or time gives no row; the trip's other end still does.
    """
    def end(zone: str, time: str, is_pickup: bool):
        return F.struct(
            col(zone).try_cast("bigint").alias("zone"), col(time).cast("date").alias("day"),
            F.lit(int(is_pickup)).alias("n_pickups"), F.lit(int(not is_pickup)).alias("n_dropoffs"))

    ends = F.array(end(pickup_zone, pickup, True), end(dropoff_zone, dropoff, False))
    return trips.select(F.substring_index("source_path", "/", 1).alias("dataset"), F.inline(ends)).filter(
        "zone IS NOT NULL AND day IS NOT NULL")


def daily_zone_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups and drop-offs of every family per zone and calendar day.

    One partial aggregate per partition shrinks busy zones before the only shuffle.
    """
    ends = stack_by_name([zone_activity(load(spark, tables_dir, name), *columns) for name, columns in TRIP_ENDS.items()])
    return ends.groupBy("dataset", "zone", "day").agg(
        F.sum("n_pickups").alias("n_pickups"), F.sum("n_dropoffs").alias("n_dropoffs"))


def _ends_sql() -> str:
    parts = []
    for table, (pickup_zone, pickup, dropoff_zone, dropoff) in TRIP_ENDS.items():
        for zone, time, counts in ((pickup_zone, pickup, "1 AS p, 0 AS d"), (dropoff_zone, dropoff, "0 AS p, 1 AS d")):
            parts.append(f"SELECT split_part(source_path, '/', 1) AS dataset, TRY_CAST(trunc({zone}) AS BIGINT) AS zone, "
                         f"CAST({time} AS DATE) AS day, {counts} FROM {table}")
    return "\nUNION ALL\n".join(parts)


DAILY_ZONE_ACTIVITY_SQL = f"""
SELECT dataset, zone, day, sum(p)::BIGINT AS n_pickups, sum(d)::BIGINT AS n_dropoffs
FROM ({_ends_sql()})
WHERE zone IS NOT NULL AND day IS NOT NULL
GROUP BY dataset, zone, day
"""
