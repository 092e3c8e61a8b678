"""Bicycle thefts near dock stations, as a distance join over map cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.columns import parse_month

EARTH_M = 6_371_000.0


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres."""
    a = (F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
         + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2))
    return 2 * EARTH_M * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def station_places(stations: DataFrame) -> DataFrame:
    """Where each station stands by its latest snapshot with both coordinates."""
    newest = F.struct("snapshot_date", "ingested_at", -F.col("lat"), -F.col("lon"))
    return (stations.filter("lat is not null and lon is not null")
            .groupBy("station_id").agg(F.max_by(F.struct("lat", "lon"), newest).alias("at"))
            .select("station_id", "at.lat", "at.lon"))


def station_bike_thefts(crimes: DataFrame, stations: DataFrame, metres: float = 500.0) -> DataFrame:
    """Distinct bicycle thefts within ``metres`` of each station, per month.

    Thefts and stations meet in map cells at least ``metres`` wide and high: a
    theft lies in one, a station looks into its own and the eight around it,
    so only neighbours are compared.  Cells don't reach across the date line
    or beyond 89 degrees of latitude.
    """
    height = math.degrees(metres / EARTH_M) * 1.01

    def column_of(lon: Column, row: Column) -> Column:
        """The cell's number from west to east; cells are wider in degrees where meridians are closer."""
        farthest = F.least((F.abs(row) + 2) * height, F.lit(89.0))
        return F.floor(lon * F.cos(F.radians(farthest)) / height)

    thefts = (crimes.filter("category = 'bicycle-theft' and month is not null and lat is not null and lon is not null")
              .select("crime_id", "month", F.col("lat").alias("theft_lat"), F.col("lon").alias("theft_lon")).distinct()
              .withColumn("row", F.floor(F.col("theft_lat") / height))
              .withColumn("column", column_of(F.col("theft_lon"), F.col("row"))))
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    looks = (station_places(stations)
             .withColumn("down", F.explode(around)).withColumn("row", F.floor(F.col("lat") / height) + F.col("down"))
             .withColumn("across", F.explode(around)).withColumn("column", column_of(F.col("lon"), F.col("row")) + F.col("across")))
    near = distance_m(F.col("lat"), F.col("lon"), F.col("theft_lat"), F.col("theft_lon")) <= metres
    return (looks.join(thefts, ["row", "column"]).filter(near)
            .groupBy("station_id", parse_month(F.col("month")).alias("month_date"))
            .agg(F.count_distinct("crime_id").alias("bike_thefts")))


STATION_BIKE_THEFTS_SQL = """
with places as (
  select station_id, lat, lon from raw_tfl_bikepoints
  where lat is not null and lon is not null
  qualify row_number() over (partition by station_id order by snapshot_date desc, ingested_at desc, lat, lon) = 1),
thefts as (
  select distinct crime_id, month, lat, lon from raw_crime
  where category = 'bicycle-theft' and month is not null and lat is not null and lon is not null)
select station_id, strptime(month, '%Y-%m')::date as month_date, count(distinct crime_id) as bike_thefts
from places p join thefts t on 2 * 6371000 * asin(sqrt(least(1,
  pow(sin(radians(t.lat - p.lat) / 2), 2)
  + cos(radians(p.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lon - p.lon) / 2), 2)))) <= 500
group by all
"""
