"""Declared schemas and keys of the deliveries and of the tables built from them.

Nothing is inferred: deliveries are read with these types and tables are
written and read back with them, so a round trip keeps every type.
"""

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
BIGINT = T.LongType()
FLOAT = T.FloatType()
DOUBLE = T.DoubleType()
TIMESTAMP = T.TimestampType()
STRINGS = T.ArrayType(T.StringType())


def struct(*fields: tuple) -> T.StructType:
    """Build a nullable ``StructType`` from ``(name, type)`` pairs."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def with_line_no(schema: T.StructType) -> T.StructType:
    """The delivery form of a table: its columns plus the line position ``line_no``."""
    return T.StructType(list(schema.fields) + [T.StructField("line_no", BIGINT, True)])


# Music catalog.
PERFORMERS = struct(
    ("name", STRING), ("country", STRING), ("gender", STRING), ("type", STRING),
    ("born", STRING), ("died", STRING), ("styles", STRINGS),
)
ALBUMS = struct(
    ("performer", STRING), ("title", STRING), ("year", INT), ("country", STRING),
    ("quality", STRING), ("status", STRING),
)
COUNTRIES = struct(("name", STRING))
PERFORMERS_DELIVERY = with_line_no(PERFORMERS)
ALBUMS_DELIVERY = with_line_no(ALBUMS)

PERFORMERS_BY_STYLE = struct(("style", STRING), ("performer", STRING))
STYLE_COUNTS = struct(("type", STRING), ("style", STRING), ("count", BIGINT))
TOP_STYLES = struct(("type", STRING), ("rank", INT), ("style", STRING), ("count", BIGINT))
DECADE_COUNTRY_COUNTS = struct(("decade", STRING), ("country", STRING), ("album_count", BIGINT))

QUARANTINE_REPORT = struct(("last_line", BIGINT), ("reason", STRING), ("albums", BIGINT))

# Weather.
WEATHER_STATION = struct(
    ("id", STRING), ("name", STRING), ("country_code", STRING), ("state_code", STRING),
    ("call_sign", STRING), ("lat", FLOAT), ("long", FLOAT), ("elevation", FLOAT),
)
WEATHER_STATIONS_DELIVERY = with_line_no(WEATHER_STATION)
READING_KEY = ["weather_station", "year", "month", "day", "hour"]
READINGS_DELIVERY = with_line_no(struct(
    ("weather_station", STRING), ("year", INT), ("month", INT), ("day", INT), ("hour", INT),
    ("temperature", FLOAT), ("dewpoint", FLOAT), ("pressure", FLOAT), ("wind_direction", FLOAT),
    ("wind_speed", FLOAT), ("sky_condition", FLOAT), ("one_hour_precip", FLOAT),
    ("six_hour_precip", FLOAT),
))
RAW_WEATHER_DATA = struct(
    ("weather_station", STRING), ("year", INT), ("month", INT), ("day", INT), ("hour", INT),
    ("temperature", FLOAT), ("dewpoint", FLOAT), ("pressure", FLOAT), ("wind_direction", INT),
    ("wind_speed", FLOAT), ("sky_condition", INT), ("sky_condition_text", STRING),
    ("one_hour_precip", FLOAT), ("six_hour_precip", FLOAT),
)
SKY_CONDITION_LOOKUP = struct(("code", INT), ("condition", STRING))

# Labor statistics.
LABOR_LINES = struct(("line_no", BIGINT), ("line", STRING))
US_UNEMPLOYMENT_STATS = struct(
    ("year", INT), ("civil_non_institutional_count", INT), ("civil_labor_count", INT),
    ("labor_population_percentage", DOUBLE), ("employed_count", INT),
    ("employed_percentage", DOUBLE), ("agriculture_part_count", INT),
    ("non_agriculture_part_count", INT), ("unemployed_count", INT),
    ("unemployed_percentage_to_labor", DOUBLE), ("not_labor_count", INT), ("footnotes", STRING),
)

# Messages.
MESSAGES = struct(
    ("msg_id", BIGINT), ("created_at", TIMESTAMP), ("received_at", TIMESTAMP), ("text", STRING),
)
KEYWORD_COUNTS = struct(("keyword", STRING), ("interval", STRING), ("count", BIGINT))

# Table name -> primary key columns.
TABLE_KEYS = {
    "performers": ["name"],
    "albums": ["title"],
    "countries": ["name"],
    "performers_by_style": ["style", "performer"],
    "performers_distribution_by_style": ["type", "style"],
    "top10_styles": ["type", "rank"],
    "albums_by_decade_and_country": ["decade", "country"],
    "albums_by_decade_and_country_sql": ["decade", "country"],
    "albums_by_country": ["country", "year", "title"],
    "us_unemployment_stats": ["year"],
    "weather_station": ["id"],
    "raw_weather_data": READING_KEY,
    "sky_condition_lookup": ["code"],
    "keyword_counts": ["keyword", "interval"],
}

# Delivery name -> (schema, key) for the raw inputs read by the jobs.
DELIVERIES = {
    "performers": (PERFORMERS_DELIVERY, ["name"]),
    "albums": (ALBUMS_DELIVERY, ["title"]),
    "countries": (COUNTRIES, ["name"]),
    "weather_stations": (WEATHER_STATIONS_DELIVERY, ["id"]),
    "readings": (READINGS_DELIVERY, READING_KEY),
    "sky_codes": (SKY_CONDITION_LOOKUP, ["code"]),
    "labor_lines": (LABOR_LINES, ["line_no"]),
    "messages": (MESSAGES, ["msg_id"]),
}
