"""Weather jobs: loading stations, sky codes and hourly readings, and the
time-series reports over them.

Means are computed from sums and counts. Readings are first reduced to one
row per (station, year, month) or (station, day), and only that small result
meets the station table: the station join never sees individual readings, and
a very busy station is reduced by partial aggregation before any shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom import schemas
from keyloom.functions.labels import day_label, truncate_to_int, utc_seconds_label, year_month_label
from keyloom.operators.conflicts import key_conflicts
from keyloom.operators.ranking import top_k_per_group
from keyloom.operators.upsert import latest_per_key
from keyloom.sources import deliveries
from keyloom.sources.csv import read_csv, with_file_order
from keyloom.sources.store import Layout, TableStore

READING_KEY = schemas.READING_KEY
RAW_COLUMNS = [f.name for f in schemas.RAW_WEATHER_DATA.fields]
STATION_COLUMNS = [f.name for f in schemas.WEATHER_STATION.fields]
READING_VALUES = [
    "temperature", "dewpoint", "pressure", "wind_direction", "wind_speed", "sky_condition",
    "one_hour_precip", "six_hour_precip",
]
CONTINUOUS_MEASURES = ["temperature", "dewpoint", "pressure", "wind_speed"]

# Report defaults: one country's stations, March to June.
DEFAULT_COUNTRY = "FR"
DEFAULT_MONTHS = (3, 6)
LATEST_READINGS = 24
# Size parameter of the KLL quantile sketches: rank error about 0.3% of a
# group's size (well inside 1%), a few tens of kilobytes per sketch.
QUANTILE_SKETCH_K = 1000
# Default station and hour range of the per-station range read.
DEFAULT_RANGE_STATION = "010000:99999"
DEFAULT_RANGE_START = (2013, 6, 1, 0)
DEFAULT_RANGE_END = (2013, 8, 31, 23)

# Readings are stored in one directory per (year, month), dealt over files by station and
# sorted newest hour first: a station's month lies in one file, or two, and a time range
# prunes whole directories.
READINGS_LAYOUT = Layout(
    partition_by=("year", "month"), cluster_by=("weather_station",), sort_by=("-day", "-hour")
)


# ---------------------------------------------------------------- loading

def load_stations(delivery: DataFrame, columns=None) -> DataFrame:
    """The station table: one row per id from its latest line, values unchanged
    (the id plus ``columns`` when given)."""
    keep = STATION_COLUMNS if columns is None else ["id"] + [c for c in STATION_COLUMNS if c in columns]
    return latest_per_key(delivery, ["id"], "line_no", keep)


def load_sky_codes(delivery: DataFrame) -> DataFrame:
    """The sky condition lookup: (code, condition) rows as given."""
    return delivery.select("code", "condition")


def latest_readings(delivery: DataFrame, columns=None) -> DataFrame:
    """One delivered reading per key (the latest line), with the delivered types.

    ``columns`` restricts the measures carried along, so the scan reads only
    the key, ``line_no`` and those measures.
    """
    values = [c for c in delivery.columns if c not in READING_KEY and c != "line_no"]
    if columns is not None:
        values = [c for c in values if c in columns]
    return latest_per_key(delivery, READING_KEY, "line_no", READING_KEY + values)


def label_sky_conditions(readings: DataFrame, sky_codes: DataFrame) -> DataFrame:
    """Truncate the delivered sky code to INT and add its label from the lookup
    (null for a null code or a code without a lookup row)."""
    typed = readings.withColumn("sky_condition", truncate_to_int("sky_condition"))
    labels = sky_codes.select(F.col("code"), F.col("condition").alias("sky_condition_text"))
    labelled = typed.join(labels, typed["sky_condition"] == labels["code"], "left")
    return labelled.drop("code")


def load_readings(delivery: DataFrame, sky_codes: DataFrame) -> DataFrame:
    """The raw_weather_data table: latest line per key, coded fields truncated to
    INT and the sky label added (null for a null or unknown code)."""
    typed = latest_readings(delivery).withColumn("wind_direction", truncate_to_int("wind_direction"))
    return label_sky_conditions(typed, sky_codes).select(*RAW_COLUMNS)


# The readings CSV: the delivery's columns without line_no, in that order.
# Wind direction and sky code arrive as floats such as 290.0.
READINGS_CSV = schemas.struct(
    *[(f.name, f.dataType) for f in schemas.READINGS_DELIVERY.fields if f.name != "line_no"]
)


def read_readings_csv(spark, path: str) -> DataFrame:
    """Headerless reading lines typed by position, ordered by their place in the files."""
    return with_file_order(read_csv(spark, path, READINGS_CSV))


# ---------------------------------------------------------------- means

def _mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def measure_sums(readings: DataFrame, group: list, measures: list) -> DataFrame:
    """Per group: reading count plus the sum and count of each measure's non-null values."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in measures:
        aggs += [F.sum(F.col(m).cast("double")).alias(f"{m}__sum"), F.count(m).alias(f"{m}__n")]
    return readings.groupBy(*group).agg(*aggs)


def _merge_sums(sums: DataFrame, group: list, measures: list) -> DataFrame:
    aggs = [F.sum("readings").cast("long").alias("readings")]
    for m in measures:
        aggs += [F.sum(f"{m}__sum").alias(f"{m}__sum"), F.sum(f"{m}__n").alias(f"{m}__n")]
    return sums.groupBy(*group).agg(*aggs)


def _means(sums: DataFrame, keys: list, measures: list, with_count: bool) -> DataFrame:
    out = [*keys] + (["readings"] if with_count else [])
    return sums.select(*out, *[_mean(f"{m}__sum", f"{m}__n").alias(m) for m in measures])


def station_monthly_means(readings: DataFrame) -> DataFrame:
    """Per (station, year, month): reading count and the mean of each continuous measure."""
    sums = measure_sums(readings, ["weather_station", "year", "month"], CONTINUOUS_MEASURES)
    return _means(sums, ["weather_station", "year", "month"], CONTINUOUS_MEASURES, True)


def _country_stations(stations: DataFrame, country: str | None) -> DataFrame:
    c = F.col("country_code")
    kept = stations.where(c.isNotNull() if country is None else c == F.lit(country))
    return kept.select(F.col("id"), F.col("country_code"))


def monthly_weather_means_by_country(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per (country_code, year_month): readings and mean temperature and pressure,
    pooled over the country's stations; readings of unknown stations drop."""
    measures = ["temperature", "pressure"]
    per_station = measure_sums(readings, ["weather_station", "year", "month"], measures)
    located = per_station.join(
        _country_stations(stations, None), per_station["weather_station"] == F.col("id"), "inner"
    )
    pooled = _merge_sums(located, ["country_code", "year", "month"], measures)
    labelled = pooled.withColumn("year_month", year_month_label("year", "month"))
    return _means(labelled, ["country_code", "year_month"], measures, True)


def monthly_weather_means(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY,
    months: tuple[int, int] = DEFAULT_MONTHS, load=None,
) -> DataFrame:
    """Per year_month of the month range: mean temperature and pressure over every
    reading of the ``country``'s stations, ordered by year_month.

    ``readings`` are loaded readings, or delivered ones together with
    ``load`` (for example :func:`latest_readings`): the month and station
    filters touch key columns only, so they run before the latest line per key
    is picked and shrink that shuffle.
    """
    return _country_period_means(readings, stations, country, months, ["year", "month"],
                                 year_month_label("year", "month").alias("year_month"), load)


def daily_weather_means(
    readings: DataFrame, stations: DataFrame, country: str = DEFAULT_COUNTRY,
    months: tuple[int, int] = DEFAULT_MONTHS, load=None,
) -> DataFrame:
    """Per calendar day of the month range: mean temperature and pressure over the
    ``country``'s stations, ordered by day (``load`` as in
    :func:`monthly_weather_means`)."""
    return _country_period_means(readings, stations, country, months, ["year", "month", "day"],
                                 day_label("year", "month", "day").alias("day_label"), load)


def _country_period_means(readings, stations, country, months, period, label, load):
    measures = ["temperature", "pressure"]
    ids = _country_stations(stations, country).select("id")
    in_range = readings.where(F.col("month").between(months[0], months[1]))
    located = in_range.join(ids, in_range["weather_station"] == ids["id"], "left_semi")
    if load is not None:
        located = load(located)
    # The station filter already ran, so readings go straight to their period.
    pooled = measure_sums(located, period, measures).select(label, *[
        c for m in measures for c in (f"{m}__sum", f"{m}__n")
    ])
    name = pooled.columns[0]
    return _means(pooled, [name], measures, False).orderBy(name)


# ---------------------------------------------------------------- other reports

def station_monthly_extremes(readings: DataFrame) -> DataFrame:
    """Per (station, year, month): lowest and highest temperature and the number of
    readings with a temperature; extremes are null when none has one."""
    return readings.groupBy("weather_station", "year", "month").agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.count("temperature").alias("temperature_readings"),
    )


def latest_readings_per_station(readings: DataFrame, k: int = LATEST_READINGS) -> DataFrame:
    """Each station's ``k`` newest readings, ``recency`` 1 for the newest."""
    order = [F.desc("year"), F.desc("month"), F.desc("day"), F.desc("hour")]
    top = top_k_per_group(readings, ["weather_station"], order, k, "recency")
    return top.select("weather_station", F.col("recency").cast("int"), "year", "month", "day",
                      "hour", "temperature")


def readings_by_sky_condition(weather: DataFrame) -> DataFrame:
    """(sky_condition, sky_condition_text, readings) over the loaded readings; a null
    code is its own group and codes without a lookup row keep a null label."""
    return weather.groupBy("sky_condition", "sky_condition_text").agg(
        F.count(F.lit(1)).alias("readings")
    )


def station_code_anomalies(stations: DataFrame) -> DataFrame:
    """Stations whose country code is null or not two ASCII capital letters."""
    ok = F.coalesce(F.col("country_code").rlike(r"\A[A-Z]{2}\z"), F.lit(False))
    return stations.where(~ok).select("id", "country_code")


def station_daily_coverage(readings: DataFrame) -> DataFrame:
    """Per (station, day): hours with a reading and hours with a temperature."""
    return readings.groupBy("weather_station", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("hours"), F.count("temperature").alias("temperature_hours")
    )


def orphan_readings(readings: DataFrame, station_ids: DataFrame) -> DataFrame:
    """(weather_station, readings) for station ids missing from the station list."""
    per_station = readings.groupBy("weather_station").agg(F.count(F.lit(1)).alias("readings"))
    ids = station_ids.select("id").distinct()
    return per_station.join(ids, per_station["weather_station"] == ids["id"], "left_anti")


def reading_key_conflicts(delivery: DataFrame) -> DataFrame:
    """Reading keys delivered on more than one line: lines, versions, winning line."""
    return key_conflicts(delivery, READING_KEY, READING_VALUES).select(
        *READING_KEY, "lines", "versions", "winner_line"
    )


def _hour_ordinal(y, m, d, h) -> Column:
    return ((F.lit(y) if isinstance(y, int) else y) * 1_000_000
            + (F.lit(m) if isinstance(m, int) else m) * 10_000
            + (F.lit(d) if isinstance(d, int) else d) * 100
            + (F.lit(h) if isinstance(h, int) else h))


def in_range(weather: DataFrame, station: str, start: tuple, end: tuple) -> DataFrame:
    """The rows of one station with (year, month, day, hour) between ``start`` and ``end``."""
    ordinal = _hour_ordinal(F.col("year"), F.col("month"), F.col("day"), F.col("hour"))
    return weather.where(
        (F.col("weather_station") == F.lit(station))
        & F.col("year").between(start[0], end[0])
        & ordinal.between(_hour_ordinal(*start), _hour_ordinal(*end)))


def station_readings_range(weather: DataFrame, station: str, start: tuple, end: tuple) -> DataFrame:
    """One station's readings with (year, month, day, hour) between ``start`` and
    ``end`` inclusive, in calendar order. The year bounds prune partitions."""
    return in_range(weather, station, start, end).select(*RAW_COLUMNS)


def station_gaps(readings: DataFrame) -> DataFrame:
    """(weather_station, first_missing, last_missing, hours): runs of hours without a reading.

    A run lies between two readings of a station. Readings whose date or hour is
    not in the calendar are ignored. A station's distinct hours are few enough
    for one task, however often its lines are delivered.
    """
    when = F.expr("try_make_timestamp_ntz(year, month, day, hour, 0, 0)")
    hours = readings.select("weather_station", when.alias("at")).where("at IS NOT NULL").distinct()
    later = F.lead("at").over(Window.partitionBy("weather_station").orderBy("at"))
    gaps = hours.withColumn("next", later).withColumn(
        "hours", F.expr("timestampdiff(HOUR, at, next) - 1").cast("long")).where("hours > 0")
    shape = "yyyy-MM-dd HH:00:00"
    return gaps.select(
        "weather_station", F.date_format(F.expr("at + INTERVAL 1 HOUR"), shape).alias("first_missing"),
        F.date_format(F.expr("next - INTERVAL 1 HOUR"), shape).alias("last_missing"), "hours")


def station_yearly_rain(readings: DataFrame) -> DataFrame:
    """(weather_station, year, total_rain, measured_hours, heaviest_24h, last_hour).

    ``heaviest_24h`` is the most rain within 24 hours that end at one of the year's
    readings, ``last_hour`` such a reading. Readings whose date or hour is not in the
    calendar are ignored. Each window holds one station's hours.
    """
    at = F.expr("try_make_timestamp_ntz(year, month, day, hour, 0, 0)")
    rain = readings.select("weather_station", "year", at.alias("at"),
                           F.col("one_hour_precip").cast("double").alias("rain")).where("at IS NOT NULL")
    hour = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01 00:00:00', at)")
    day = Window.partitionBy("weather_station").orderBy(hour).rangeBetween(-23, 0)
    return rain.withColumn("day_rain", F.sum("rain").over(day)).groupBy("weather_station", "year").agg(
        F.sum("rain").alias("total_rain"), F.count("rain").alias("measured_hours"),
        F.max("day_rain").alias("heaviest_24h"),
        F.date_format(F.max_by("at", "day_rain"), "yyyy-MM-dd HH:00:00").alias("last_hour"))


def hourly_temperature_series(readings: DataFrame) -> DataFrame:
    """(weather_station, hour, temperature, gap_hours): every hour from a station's first measured
    temperature to its last, so that means don't depend on when it reports.

    An hour without one lies on the straight line between the nearest measured hours;
    ``gap_hours`` is their distance, and 0 for measured hours. Readings whose date or
    hour is not in the calendar are ignored. Each window holds one station's hours.
    """
    at = F.expr("try_make_timestamp_ntz(year, month, day, hour, 0, 0)")
    measured = readings.where("temperature IS NOT NULL AND NOT isnan(temperature)").select(
        "weather_station", at.alias("at"), F.col("temperature").cast("double").alias("value")).where("at IS NOT NULL")
    measured = measured.withColumn("h", F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01 00:00:00', at)"))
    in_order = Window.partitionBy("weather_station").orderBy("h")
    steps = measured.withColumns({"next_h": F.lead("h").over(in_order), "next_value": F.lead("value").over(in_order)})
    gap = F.coalesce(F.col("next_h") - F.col("h"), F.lit(1))
    hours = steps.withColumn("gap", gap).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("gap") - 1)).alias("i"))
    between = F.col("value") + (F.col("next_value") - F.col("value")) * F.col("i") / F.col("gap")
    return hours.select(
        "weather_station", utc_seconds_label((F.col("h") + F.col("i")) * 3600).alias("hour"),
        F.when(F.col("i") == 0, F.col("value")).otherwise(between).alias("temperature"),
        F.when(F.col("i") == 0, 0).otherwise(F.col("gap")).cast("long").alias("gap_hours"))


def approx_monthly_temperature_quantiles(
    readings: DataFrame, stations: DataFrame, k: int = QUANTILE_SKETCH_K
) -> DataFrame:
    """Approximate median and 90th percentile of temperature per (country_code,
    year_month), from mergeable KLL sketches.

    One sketch is built per (station, year, month) with partial aggregation,
    so a busy station is summarised before any shuffle; only those sketches
    meet the station table, and they are merged per country and month. The
    quantiles are values of the group; both are null when no temperature is
    known.
    """
    per_station = readings.groupBy("weather_station", "year", "month").agg(
        F.kll_sketch_agg_float("temperature", k).alias("sketch")
    )
    located = per_station.join(
        _country_stations(stations, None), per_station["weather_station"] == F.col("id"), "inner"
    )
    merged = located.groupBy("country_code", year_month_label("year", "month").alias("year_month")).agg(
        F.kll_merge_agg_float("sketch", k).alias("sketch")
    )
    known = F.kll_sketch_get_n_float("sketch") > 0

    def quantile(q: float) -> Column:
        return F.when(known, F.kll_sketch_get_quantile_float("sketch", F.lit(q))).cast("double")

    return merged.select("country_code", "year_month",
                         quantile(0.5).alias("median_temperature"),
                         quantile(0.9).alias("p90_temperature"))


# ---------------------------------------------------------------- runners

def loaded_stations(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return load_stations(deliveries.weather_stations(spark, folder), columns)


def loaded_readings(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    """Latest delivered reading per key, typed as delivered (floats for codes),
    carrying only ``columns`` among the measures when given."""
    return latest_readings(deliveries.readings(spark, folder), columns)


def loaded_weather(spark: SparkSession, folder: str) -> DataFrame:
    return load_readings(deliveries.readings(spark, folder), deliveries.sky_codes(spark, folder))


def _store(spark, folder, store):
    return store or TableStore.for_folder(spark, folder)


def run_load_weather_dimensions(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the ``weather_station`` and ``sky_condition_lookup`` tables; return stations."""
    store = _store(spark, folder, store)
    store.overwrite(loaded_stations(spark, folder), "weather_station")
    store.overwrite(load_sky_codes(deliveries.sky_codes(spark, folder)), "sky_condition_lookup")
    return store.read(spark, "weather_station", schemas.WEATHER_STATION)


def run_load_weather(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Upsert the readings delivery into ``raw_weather_data`` (never emptied)."""
    store = _store(spark, folder, store)
    store.upsert(spark, loaded_weather(spark, folder), "raw_weather_data", READING_KEY,
                 schemas.RAW_WEATHER_DATA, READINGS_LAYOUT)
    return store.read(spark, "raw_weather_data", schemas.RAW_WEATHER_DATA)


def _two_measures(delivery: DataFrame) -> DataFrame:
    return latest_readings(delivery, ["temperature", "pressure"])


def run_monthly_weather_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per year_month of the month range: mean temperature and pressure over every reading
    of the ``country``'s stations, ordered by year_month, over the deliveries in
    ``folder``."""
    return monthly_weather_means(deliveries.readings(spark, folder),
                                 loaded_stations(spark, folder, ["country_code"]), load=_two_measures)


def run_daily_weather_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day of the month range: mean temperature and pressure over the
    ``country``'s stations, ordered by day (``load`` as in :func:`monthly_weather_means`),
    over the deliveries in ``folder``."""
    return daily_weather_means(deliveries.readings(spark, folder),
                               loaded_stations(spark, folder, ["country_code"]), load=_two_measures)


def run_monthly_weather_means_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per (country_code, year_month): readings and mean temperature and pressure, pooled
    over the country's stations; readings of unknown stations drop, over the deliveries in
    ``folder``."""
    return monthly_weather_means_by_country(loaded_readings(spark, folder, ["temperature", "pressure"]),
                                            loaded_stations(spark, folder, ["country_code"]))


def run_station_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per (station, year, month): reading count and the mean of each continuous measure,
    over the deliveries in ``folder``."""
    return station_monthly_means(loaded_readings(spark, folder, CONTINUOUS_MEASURES))


def run_station_monthly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per (station, year, month): lowest and highest temperature and the number of
    readings with a temperature; extremes are null when none has one, over the deliveries
    in ``folder``."""
    return station_monthly_extremes(loaded_readings(spark, folder, ["temperature"]))


def run_latest_readings_per_station(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's ``k`` newest readings, ``recency`` 1 for the newest, over the
    deliveries in ``folder``."""
    return latest_readings_per_station(loaded_readings(spark, folder, ["temperature"]))


def run_readings_by_sky_condition(spark: SparkSession, folder: str) -> DataFrame:
    """(sky_condition, sky_condition_text, readings) over the loaded readings; a null code
    is its own group and codes without a lookup row keep a null label, over the deliveries
    in ``folder``."""
    return readings_by_sky_condition(label_sky_conditions(
        loaded_readings(spark, folder, ["sky_condition"]), deliveries.sky_codes(spark, folder)))


def run_station_code_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Stations whose country code is null or not two ASCII capital letters, over the
    deliveries in ``folder``."""
    return station_code_anomalies(loaded_stations(spark, folder, ["country_code"]))


def run_station_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per (station, day): hours with a reading and hours with a temperature, over the
    deliveries in ``folder``."""
    return station_daily_coverage(loaded_readings(spark, folder, ["temperature"]))


def run_station_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's outages: runs of consecutive hours without a reading."""
    return station_gaps(deliveries.readings(spark, folder))


def run_hourly_temperature_series(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's complete hourly temperatures, with gaps filled by straight lines."""
    return hourly_temperature_series(loaded_readings(spark, folder, ["temperature"]))


def run_station_yearly_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's yearly rain and its heaviest 24 hours, over the deliveries in ``folder``."""
    return station_yearly_rain(loaded_readings(spark, folder, ["one_hour_precip"]))


def run_orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """(weather_station, readings) for station ids missing from the station list, over the
    deliveries in ``folder``."""
    return orphan_readings(loaded_readings(spark, folder, []), deliveries.weather_stations(spark, folder))


def run_reading_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Reading keys delivered on more than one line: lines, versions, winning line, over
    the deliveries in ``folder``."""
    return reading_key_conflicts(deliveries.readings(spark, folder))


def run_station_readings_range(spark: SparkSession, folder: str,
                               station: str = DEFAULT_RANGE_STATION,
                               start: tuple = DEFAULT_RANGE_START,
                               end: tuple = DEFAULT_RANGE_END) -> DataFrame:
    """One station's loaded readings between two hours, from the folder's deliveries.

    Station and hour are the readings' key, so the delivery is filtered before
    the latest line of each key is picked.
    """
    delivery = in_range(deliveries.readings(spark, folder), station, start, end)
    return load_readings(delivery, deliveries.sky_codes(spark, folder))


def run_approx_monthly_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of temperature per (country_code,
    year_month), from mergeable quantile sketches in one pass, over the deliveries in
    ``folder``."""
    return approx_monthly_temperature_quantiles(loaded_readings(spark, folder, ["temperature"]),
                                                loaded_stations(spark, folder, ["country_code"]))


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements over the raw deliveries that state what each job returns.

LOADED_STATIONS_DUCKDB_SQL = """
SELECT id, name, country_code, state_code, call_sign, lat, long, elevation FROM weather_stations
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
"""

LOADED_READINGS_DUCKDB_SQL = """
SELECT * EXCLUDE (line_no) FROM readings
QUALIFY row_number() OVER (PARTITION BY weather_station, year, month, day, hour ORDER BY line_no DESC) = 1
"""

STATION_GAP_REPORT_DUCKDB_SQL = """
WITH hours AS (
  SELECT DISTINCT weather_station,
         try_strptime(printf('%04d-%02d-%02d %02d', year, month, day, hour), '%Y-%m-%d %H') AS seen FROM readings),
gaps AS (
  SELECT weather_station, seen, lead(seen) OVER (PARTITION BY weather_station ORDER BY seen) AS later
  FROM hours WHERE seen IS NOT NULL)
SELECT weather_station, strftime(seen + INTERVAL 1 HOUR, '%Y-%m-%d %H:00:00') AS first_missing,
       strftime(later - INTERVAL 1 HOUR, '%Y-%m-%d %H:00:00') AS last_missing,
       date_diff('hour', seen, later) - 1 AS hours
FROM gaps WHERE date_diff('hour', seen, later) > 1
"""

LOAD_WEATHER_DIMENSIONS_DUCKDB_SQL = LOADED_STATIONS_DUCKDB_SQL

LOAD_WEATHER_DUCKDB_SQL = f"""
SELECT r.weather_station, r.year, r.month, r.day, r.hour, r.temperature, r.dewpoint, r.pressure,
       CAST(trunc(r.wind_direction) AS INTEGER) AS wind_direction, r.wind_speed,
       CAST(trunc(r.sky_condition) AS INTEGER) AS sky_condition, s.condition AS sky_condition_text,
       r.one_hour_precip, r.six_hour_precip
FROM ({LOADED_READINGS_DUCKDB_SQL}) r
LEFT JOIN sky_codes s ON s.code = CAST(trunc(r.sky_condition) AS INTEGER)
"""

MONTHLY_WEATHER_MEANS_DUCKDB_SQL = f"""
SELECT printf('%d-%02d', r.year, r.month) AS year_month,
       avg(CAST(r.temperature AS DOUBLE)) AS temperature, avg(CAST(r.pressure AS DOUBLE)) AS pressure
FROM ({LOADED_READINGS_DUCKDB_SQL}) r
WHERE r.month BETWEEN 3 AND 6
  AND r.weather_station IN (SELECT id FROM ({LOADED_STATIONS_DUCKDB_SQL}) WHERE country_code = 'FR')
GROUP BY 1 ORDER BY 1
"""

DAILY_WEATHER_MEANS_DUCKDB_SQL = f"""
SELECT printf('%04d-%02d-%02d', r.year, r.month, r.day) AS day_label,
       avg(CAST(r.temperature AS DOUBLE)) AS temperature, avg(CAST(r.pressure AS DOUBLE)) AS pressure
FROM ({LOADED_READINGS_DUCKDB_SQL}) r
WHERE r.month BETWEEN 3 AND 6
  AND r.weather_station IN (SELECT id FROM ({LOADED_STATIONS_DUCKDB_SQL}) WHERE country_code = 'FR')
GROUP BY 1 ORDER BY 1
"""

MONTHLY_WEATHER_MEANS_BY_COUNTRY_DUCKDB_SQL = f"""
SELECT s.country_code, printf('%d-%02d', r.year, r.month) AS year_month, count(*) AS readings,
       avg(CAST(r.temperature AS DOUBLE)) AS temperature, avg(CAST(r.pressure AS DOUBLE)) AS pressure
FROM ({LOADED_READINGS_DUCKDB_SQL}) r JOIN ({LOADED_STATIONS_DUCKDB_SQL}) s ON r.weather_station = s.id
WHERE s.country_code IS NOT NULL
GROUP BY 1, 2
"""

STATION_MONTHLY_MEANS_DUCKDB_SQL = f"""
SELECT weather_station, year, month, count(*) AS readings,
       avg(CAST(temperature AS DOUBLE)) AS temperature, avg(CAST(dewpoint AS DOUBLE)) AS dewpoint,
       avg(CAST(pressure AS DOUBLE)) AS pressure, avg(CAST(wind_speed AS DOUBLE)) AS wind_speed
FROM ({LOADED_READINGS_DUCKDB_SQL}) GROUP BY 1, 2, 3
"""

STATION_MONTHLY_EXTREMES_DUCKDB_SQL = f"""
SELECT weather_station, year, month, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, count(temperature) AS temperature_readings
FROM ({LOADED_READINGS_DUCKDB_SQL}) GROUP BY 1, 2, 3
"""

LATEST_READINGS_PER_STATION_DUCKDB_SQL = f"""
SELECT weather_station,
       CAST(row_number() OVER (PARTITION BY weather_station ORDER BY year DESC, month DESC, day DESC, hour DESC) AS INTEGER) AS recency,
       year, month, day, hour, temperature
FROM ({LOADED_READINGS_DUCKDB_SQL})
QUALIFY recency <= 24
"""

READINGS_BY_SKY_CONDITION_DUCKDB_SQL = f"""
SELECT sky_condition, sky_condition_text, count(*) AS readings FROM ({LOAD_WEATHER_DUCKDB_SQL}) GROUP BY 1, 2
"""

STATION_CODE_ANOMALIES_DUCKDB_SQL = f"""
SELECT id, country_code FROM ({LOADED_STATIONS_DUCKDB_SQL})
WHERE country_code IS NULL OR NOT regexp_full_match(country_code, '[A-Z]{{2}}')
"""

STATION_DAILY_COVERAGE_DUCKDB_SQL = f"""
SELECT weather_station, year, month, day, count(DISTINCT hour) AS hours,
       count(temperature) AS temperature_hours
FROM ({LOADED_READINGS_DUCKDB_SQL}) GROUP BY 1, 2, 3, 4
"""

ORPHAN_READINGS_DUCKDB_SQL = f"""
SELECT weather_station, count(*) AS readings FROM ({LOADED_READINGS_DUCKDB_SQL})
WHERE weather_station NOT IN (SELECT id FROM weather_stations)
GROUP BY 1
"""

READING_KEY_CONFLICTS_DUCKDB_SQL = """
SELECT weather_station, year, month, day, hour, count(DISTINCT line_no) AS lines,
       count(DISTINCT (temperature, dewpoint, pressure, wind_direction, wind_speed, sky_condition,
                       one_hour_precip, six_hour_precip)) AS versions,
       max(line_no) AS winner_line
FROM readings GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT line_no) > 1
"""

STATION_READINGS_RANGE_DUCKDB_SQL = f"""
SELECT * FROM ({LOAD_WEATHER_DUCKDB_SQL})
WHERE weather_station = '{DEFAULT_RANGE_STATION}'
  AND year * 1000000 + month * 10000 + day * 100 + hour
      BETWEEN {DEFAULT_RANGE_START[0] * 1000000 + DEFAULT_RANGE_START[1] * 10000 + DEFAULT_RANGE_START[2] * 100 + DEFAULT_RANGE_START[3]}
          AND {DEFAULT_RANGE_END[0] * 1000000 + DEFAULT_RANGE_END[1] * 10000 + DEFAULT_RANGE_END[2] * 100 + DEFAULT_RANGE_END[3]}
"""

HOURLY_TEMPERATURE_SERIES_DUCKDB_SQL = f"""
WITH m AS (
  SELECT weather_station, CAST(temperature AS DOUBLE) AS v,
         try_strptime(printf('%04d-%02d-%02d %02d', year, month, day, hour), '%Y-%m-%d %H') AS t
  FROM ({LOADED_READINGS_DUCKDB_SQL}) WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
s AS (SELECT *, coalesce(date_diff('hour', t, lead(t) OVER w), 1) AS gap, lead(v) OVER w AS later
      FROM m WHERE t IS NOT NULL WINDOW w AS (PARTITION BY weather_station ORDER BY t)),
e AS (SELECT *, unnest(range(gap)) AS i FROM s)
SELECT weather_station, strftime(t + i * INTERVAL 1 HOUR, '%Y-%m-%d %H:00:00') AS hour,
       CASE WHEN i = 0 THEN v ELSE v + (later - v) * i / gap END AS temperature,
       CASE WHEN i = 0 THEN 0 ELSE gap END AS gap_hours FROM e
"""
