"""Declared tables: schema, key, quality rules and write mode, each stated once.

A ``TableSpec`` drives everything that touches a table: reading by declared
schema, conforming a batch before a write, the quality gate, the merge key
and the partition column of the write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _schema(ddl: str) -> T.StructType:
    """Read ``name type [NOT NULL], ...`` into a StructType with nullability."""
    fields = []
    for part in ddl.split(","):
        words = part.split()
        name, type_text = words[0], words[1]
        nullable = not (len(words) >= 4 and words[2].upper() == "NOT" and words[3].upper() == "NULL")
        fields.append(T.StructField(name, _TYPES[type_text], nullable))
    return T.StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    """One keyed table.

    ``required`` are the columns the quality gate checks for nulls, in rule
    order; ``not_null`` are the columns the table itself declares NOT NULL.
    The two lists differ on purpose (a gated column may be nullable in the
    table and the other way round).  ``ranges`` are inclusive bounds checked
    by the gate.  ``write_mode`` is ``insert`` (insert-if-absent) or
    ``upsert``.  ``partition_source`` is the timestamp whose UTC date
    partitions the stored table.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    ranges: tuple[tuple[str, float, float], ...] = ()
    write_mode: str = "insert"
    partition_source: str = "ingested_at"
    source_tag: str | None = None
    partition_column: str = field(default="ingest_date")

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def not_null(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if not f.nullable)

    def data_type(self, column: str) -> T.DataType:
        return self.schema[column].dataType


RAW_WEATHER = TableSpec(
    name="raw_weather",
    schema=_schema(
        "ingested_at timestamp NOT NULL, location_city string NOT NULL, temperature_2m double, "
        "windspeed_10m double, weathercode bigint, forecast_date timestamp NOT NULL, _source string NOT NULL"
    ),
    key=("forecast_date", "location_city"),
    required=("forecast_date", "location_city", "temperature_2m"),
    ranges=(("temperature_2m", -50, 60), ("windspeed_10m", 0, 300), ("weathercode", 0, 99)),
    source_tag="open-meteo",
)

RAW_AIR_QUALITY = TableSpec(
    name="raw_air_quality",
    schema=_schema(
        "ingested_at timestamp NOT NULL, location_city string NOT NULL, location_id bigint NOT NULL, "
        "parameter string NOT NULL, value double, unit string, measured_at timestamp NOT NULL, "
        "_source string NOT NULL"
    ),
    key=("location_id", "parameter", "measured_at"),
    required=("parameter", "value", "measured_at"),
    ranges=(("value", 0, 10000),),
    source_tag="open-meteo-aq",
)

RAW_NEWS = TableSpec(
    name="raw_news",
    schema=_schema(
        "ingested_at timestamp NOT NULL, article_id string NOT NULL, title string, description string, "
        "url string, published_at timestamp, source_name string, _source string NOT NULL"
    ),
    key=("article_id",),
    required=("article_id", "title", "url"),
    source_tag="newsapi",
)

RAW_COUNTRIES = TableSpec(
    name="raw_countries",
    schema=_schema(
        "ingested_at timestamp NOT NULL, country_code string NOT NULL, country_name string, capital string, "
        "population bigint, area_km2 double, region string, languages array<string>, "
        "currencies array<string>, _source string NOT NULL"
    ),
    key=("country_code",),
    required=("country_code", "country_name"),
    write_mode="upsert",
    source_tag="restcountries",
)

RAW_TFL_BIKEPOINTS = TableSpec(
    name="raw_tfl_bikepoints",
    schema=_schema(
        "ingested_at timestamp NOT NULL, snapshot_date date NOT NULL, station_id string NOT NULL, "
        "station_name string, lat double, lon double, nb_bikes bigint, nb_empty_docks bigint, "
        "nb_docks bigint, _source string NOT NULL"
    ),
    key=("station_id", "snapshot_date"),
    required=("station_id", "snapshot_date", "nb_docks"),
    ranges=(("lat", 51, 52), ("lon", -1, 0.5), ("nb_bikes", 0, 100), ("nb_docks", 1, 100)),
    source_tag="tfl-bikepoint",
)

RAW_BANK_HOLIDAYS = TableSpec(
    name="raw_bank_holidays",
    schema=_schema(
        "ingested_at timestamp NOT NULL, division string NOT NULL, title string NOT NULL, "
        "holiday_date string NOT NULL, notes string, bunting boolean, _source string NOT NULL"
    ),
    key=("division", "holiday_date", "title"),
    required=("division", "title", "holiday_date"),
    source_tag="gov-uk-bank-holidays",
)

RAW_CRIME = TableSpec(
    name="raw_crime",
    schema=_schema(
        "ingested_at timestamp NOT NULL, crime_id bigint NOT NULL, persistent_id string, category string, "
        "location_type string, lat double, lon double, street_name string, outcome_status string, "
        "month string, _source string NOT NULL"
    ),
    key=("crime_id",),
    required=("crime_id", "category", "month"),
    source_tag="uk-police",
)

PIPELINE_RUNS = TableSpec(
    name="pipeline_runs",
    schema=_schema(
        "run_id string NOT NULL, table_name string NOT NULL, rows_extracted bigint, rows_inserted bigint, "
        "duplicate_keys bigint, quality_passed boolean, null_violations array<string>, "
        "range_violations array<string>, started_at timestamp NOT NULL, finished_at timestamp, status string"
    ),
    key=("run_id",),
    partition_source="started_at",
    partition_column="run_date",
)

FEED_PAYLOADS = TableSpec(
    name="feed_payloads",
    schema=_schema(
        "payload_id bigint NOT NULL, source string NOT NULL, request_id string NOT NULL, attempt bigint NOT NULL, "
        "params string NOT NULL, http_status bigint, body string, error string, fetched_at timestamp NOT NULL"
    ),
    key=("payload_id",),
    partition_source="fetched_at",
    partition_column="fetch_date",
)

FEED_REQUESTS = TableSpec(
    name="feed_requests",
    schema=_schema(
        "request_id bigint NOT NULL, source string NOT NULL, city string, location_id bigint, latitude double, "
        "longitude double, start_date date, end_date date, past_days bigint, keywords string, country_code string"
    ),
    key=("request_id",),
)

RAW_TABLES: tuple[TableSpec, ...] = (
    RAW_WEATHER, RAW_AIR_QUALITY, RAW_NEWS, RAW_COUNTRIES, RAW_TFL_BIKEPOINTS, RAW_BANK_HOLIDAYS, RAW_CRIME,
)

ALL_TABLES: dict[str, TableSpec] = {s.name: s for s in RAW_TABLES + (PIPELINE_RUNS, FEED_PAYLOADS, FEED_REQUESTS)}
