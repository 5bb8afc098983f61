"""Weather lake, warehouse rollups and serving snapshots.

Each weather-service fetch lands as one bundle row holding arrays of
current and historical observations and forecast periods. Consecutive
fetches repeat the same hourly observations, so the warehouse keeps one
row per ``<station>_<epoch seconds>`` id: the element from the latest
fetch. Hourly, daily and monthly rollups are built over those rows, and
daily and monthly rollups are published as keyed JSON snapshots.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fieldflow.functions.times import parse_zoned_instant
from fieldflow.operators import retrieval, rollups, serving
from fieldflow.operators.quality import completeness_status
from fieldflow.session import scratch_dir
from fieldflow.sources import tables
from fieldflow.sources.keyed import stored_table
from fieldflow.sources.layout import cluster_for_write
from fieldflow.sources.sinks import log_load, read_partitions, replace_partitions

OBS_COLUMNS = ["observation_id", "station_id", "ts", "temperature_c", "rainfall_mm", "humidity_percent",
               "wind_speed_ms", "pressure_pa", "source_timestamp", "api_request_id", "etl_batch_id",
               "ingest_time_utc"]
DAILY_COLUMNS = ["date", "avg_temperature_c", "total_rainfall_mm", "avg_humidity_percent",
                 "max_temperature_c", "min_temperature_c", "observation_count"]
MONTHLY_COLUMNS = ["year", "month", "avg_temperature_c", "total_rainfall_mm", "avg_humidity_percent",
                   "max_temperature_c", "min_temperature_c", "observation_count", "days"]
RANK_COLUMNS = ["bundle_id", "is_current", "position"]
STORED_COLUMNS = OBS_COLUMNS + RANK_COLUMNS + ["day"]
BUNDLE_COLUMNS = ["bundle_id", "etl_batch_id", "api_request_id", "fetched_at", "observations",
                  "historical_observations", "forecast_periods"]


def bundles(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "weather_bundles", BUNDLE_COLUMNS)


# --- unit normalisation -------------------------------------------------------

def temperature_c(value: Column, unit: Column) -> Column:
    """Kelvin (declared, or guessed when undeclared and above 100) to °C;
    declared °C as is; declared °F converted. A declared unit always wins."""
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(unit == "wmoUnit:K", value - 273.15)
            .when(unit == "wmoUnit:degC", value)
            .when(unit == "wmoUnit:degF", (value - 32) * 5 / 9)
            .when(unit.isNull() & (value > 100), value - 273.15)
            .otherwise(value))


def rainfall_mm(value: Column, unit: Column) -> Column:
    """Metres (declared, or guessed when undeclared and below 1) to mm."""
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(unit == "wmoUnit:m", value * 1000)
            .when(unit == "wmoUnit:mm", value)
            .when(unit.isNull() & (value < 1), value * 1000)
            .otherwise(value))


def fahrenheit_to_c(value: Column) -> Column:
    return (value - 32) * 5 / 9


def station_of(url: Column) -> Column:
    tail = F.substring_index(url, "/", -1)
    return F.when(url.isNotNull() & (F.length(tail) > 0), tail).otherwise(F.lit("unknown"))


# --- observation elements -------------------------------------------------------

def observation_elements(b: DataFrame, parseable_only: bool = True) -> DataFrame:
    """One row per element of the current and historical observation lists,
    with list name, 0-based position, the bundle's ids and converted values.
    With ``parseable_only`` elements whose time is not an ISO instant are
    dropped."""
    def unpack(list_col: str, name: str) -> DataFrame:
        return b.select("bundle_id", "etl_batch_id", "api_request_id", "fetched_at",
                        F.lit(name).alias("list"),
                        F.posexplode(list_col).alias("position", "e"))

    elems = unpack("observations", "current").unionByName(unpack("historical_observations", "historical"))
    e = F.col("e")
    ts = parse_zoned_instant(e["obs_time"])
    station = station_of(e["station"])
    out = elems.select(
        "bundle_id", "etl_batch_id", "api_request_id", "fetched_at", "list", "position",
        ts.alias("ts"), station.alias("station_id"),
        F.concat(station, F.lit("_"), F.unix_seconds(ts).cast("string")).alias("observation_id"),
        e["temperature"]["value"].alias("raw_temperature"),
        e["temperature"]["unit_code"].alias("temperature_unit"),
        temperature_c(e["temperature"]["value"], e["temperature"]["unit_code"]).alias("temperature_c"),
        rainfall_mm(e["precipitation_last_hour"]["value"], e["precipitation_last_hour"]["unit_code"]).alias("rainfall_mm"),
        e["relative_humidity"]["value"].alias("humidity_percent"),
        e["wind_speed"]["value"].alias("wind_speed_ms"),
        e["sea_level_pressure"]["value"].alias("pressure_pa"),
    )
    return out.filter(F.col("ts").isNotNull()) if parseable_only else out


def observations(b: DataFrame, load_time: Column | None = None, dates: DataFrame | None = None) -> DataFrame:
    """Warehouse rows: one per observation id, the element from the latest
    fetch (ties to the larger bundle id, then current before historical).

    ``max_by`` keeps one candidate per id in each task before the shuffle,
    so the heavy repetition across consecutive fetches is removed map-side.
    ``dates`` (a column ``date``) restricts the elements before they are
    grouped; the id holds the time, so no id is split by that.
    """
    elems = observation_elements(b)
    if dates is not None:
        elems = elems.join(dates, F.to_date("ts") == dates["date"], "left_semi")
    rank = F.struct(F.col("fetched_at"), F.col("bundle_id"),
                    (F.col("list") == "current").alias("is_current"), (-F.col("position")).alias("p"))
    fields = ["station_id", "ts", "temperature_c", "rainfall_mm", "humidity_percent", "wind_speed_ms",
              "pressure_pa", "fetched_at", "api_request_id", "etl_batch_id"]
    best = (elems.groupBy("observation_id")
                 .agg(F.max_by(F.struct(*fields), rank).alias("w"))
                 .select("observation_id", "w.*"))
    ingest = load_time if load_time is not None else F.current_timestamp()
    return best.select(
        "observation_id", "station_id", "ts", "temperature_c", "rainfall_mm", "humidity_percent",
        "wind_speed_ms", "pressure_pa", F.col("fetched_at").alias("source_timestamp"),
        "api_request_id", "etl_batch_id", ingest.alias("ingest_time_utc"))


def observation_rows(spark: SparkSession, base: str) -> DataFrame:
    """Deduplicated observation rows over all bundles (not written)."""
    return observations(bundles(spark, base))


# --- landing and loading ----------------------------------------------------------

def bundle_metrics_of(b: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per bundle, without a shuffle (array functions only): mean
    temperature over observations plus the first 7 forecast periods, rain
    total and mean, humidity mean and counts. Empty lists give nulls.
    ``keep`` names further columns to carry along."""
    elems = F.concat(F.coalesce(F.col("observations"), F.array()),
                     F.coalesce(F.col("historical_observations"), F.array()))
    obs_t = F.filter(F.transform(elems, lambda e: temperature_c(e["temperature"]["value"],
                                                                e["temperature"]["unit_code"])),
                     lambda v: v.isNotNull())
    fc_t = F.filter(F.transform(F.slice(F.coalesce(F.col("forecast_periods"), F.array()), 1, 7),
                                lambda p: fahrenheit_to_c(p["temperature"])),
                    lambda v: v.isNotNull())
    temps = F.concat(obs_t, fc_t)
    rains = F.filter(F.transform(elems, lambda e: rainfall_mm(e["precipitation_last_hour"]["value"],
                                                              e["precipitation_last_hour"]["unit_code"])),
                     lambda v: v.isNotNull())
    hums = F.filter(F.transform(elems, lambda e: e["relative_humidity"]["value"]), lambda v: v.isNotNull())

    def total(a: Column) -> Column:
        return F.when(F.size(a) > 0, F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v))

    def mean(a: Column) -> Column:
        return F.try_divide(total(a), F.size(a).cast("double"))

    staged = b.select("bundle_id", *keep, elems.alias("_e"), temps.alias("_t"), rains.alias("_r"), hums.alias("_h"))
    return staged.select(
        "bundle_id",
        mean(F.col("_t")).alias("avg_temperature_c"),
        total(F.col("_r")).alias("total_rainfall_mm"),
        mean(F.col("_r")).alias("avg_rainfall_mm"),
        mean(F.col("_h")).alias("avg_humidity_percent"),
        F.size("_e").cast("int").alias("observation_count"),
        F.size("_t").cast("int").alias("temperature_count"),
        F.size("_r").cast("int").alias("rainfall_count"),
        F.size("_h").cast("int").alias("humidity_count"),
        *keep,
    )


def bundle_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per-bundle temperature, rain and humidity metrics."""
    return bundle_metrics_of(bundles(spark, base))


def land_raw_and_enriched(b: DataFrame, raw_path: str, enriched_path: str, load_id: str) -> None:
    """Land each bundle unchanged with a raw id, and its enriched form (the
    bundle metrics) linked to the raw id. Both are partitioned by fetch date.
    Bundles that have landed before are left out, for which only the ids of the
    days at hand are read."""
    raw = (b.withColumn("raw_id", F.sha2(F.concat_ws("|", "bundle_id", F.col("fetched_at").cast("string")), 256))
            .withColumn("load_batch_id", F.lit(load_id)).withColumn("fetch_date", F.to_date("fetched_at")))
    keys = ["raw_id", "load_batch_id", "fetch_date"]
    enriched = bundle_metrics_of(raw, tuple(keys)).select(
        "*", F.lit("NWS_API").alias("record_source"), F.lit("enriched").alias("transform_status"),
        F.lit("full").alias("sync_type"), F.current_timestamp().alias("ingest_time_utc"))
    for rows, path in ((raw, raw_path), (enriched, enriched_path)):
        landed = stored_table(b.sparkSession, path)
        if landed is not None:
            rows = rows.join(landed.select("fetch_date", "raw_id"), ["fetch_date", "raw_id"], "left_anti")
        cluster_for_write(rows, ["fetch_date"]).write.mode("append").partitionBy("fetch_date").parquet(path)


def land_weather_bundles(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Land all bundles raw and enriched; returns each enriched record with what
    its raw record says about the source."""
    root = out_root or scratch_dir(spark, "weather-landing")
    paths = f"{root}/raw_bundles", f"{root}/enriched_bundles"
    land_raw_and_enriched(bundles(spark, base), *paths, f"load-{uuid.uuid4().hex}")
    raw, enriched = (spark.read.parquet(path) for path in paths)
    source = raw.select("fetch_date", "raw_id", "bundle_id", "etl_batch_id", "api_request_id", F.col("fetched_at").alias("source_timestamp"))
    return enriched.drop("bundle_id").join(source, ["fetch_date", "raw_id"]).select(
        "raw_id", "bundle_id", "etl_batch_id", "api_request_id", "source_timestamp", "record_source", "transform_status",
        "sync_type", "ingest_time_utc", "avg_temperature_c", "total_rainfall_mm", "avg_rainfall_mm", "avg_humidity_percent",
        "observation_count", "temperature_count", "rainfall_count", "humidity_count")


def stored_elements(elems: DataFrame) -> DataFrame:
    """Observation elements as rows of the stored observation table, which keeps
    the columns that rank them."""
    return elems.select(
        "observation_id", "station_id", "ts", "temperature_c", "rainfall_mm", "humidity_percent", "wind_speed_ms",
        "pressure_pa", F.col("fetched_at").alias("source_timestamp"), "api_request_id", "etl_batch_id",
        F.current_timestamp().alias("ingest_time_utc"), "bundle_id",
        (F.col("list") == "current").alias("is_current"), F.col("position").cast("int").alias("position"),
        F.to_date("ts").alias("day"))


def merge_observations(elems: DataFrame, path: str) -> None:
    """Merge ``stored_elements`` into the observation table at ``path``, which is
    partitioned by day: per observation id the element from the latest fetch wins.
    Only the days of the new elements are read and replaced."""
    candidates = elems
    stored = stored_table(elems.sparkSession, path)
    if stored is not None:
        # At most one row per day.
        days = F.broadcast(elems.select("day").distinct())
        candidates = stored.join(days, "day", "left_semi").select(*STORED_COLUMNS).unionByName(elems)
    rank = F.struct("source_timestamp", "bundle_id", "is_current", (-F.col("position")).alias("p"))
    fields = [c for c in STORED_COLUMNS if c != "observation_id"]
    winners = (candidates.groupBy("observation_id").agg(F.max_by(F.struct(*fields), rank).alias("w"))
                         .select("observation_id", "w.*"))
    (cluster_for_write(winners, ["day"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(path))


def load_observations(b: DataFrame, root: str, load_id: str) -> DataFrame:
    """Land raw and enriched bundles, then merge their observations into the
    warehouse; returns the warehouse. A load reads its own bundles and the stored
    days they touch, not the whole history."""
    spark = b.sparkSession
    land_raw_and_enriched(b, f"{root}/raw_bundles", f"{root}/enriched_bundles", load_id)
    elems = stored_elements(observation_elements(b))
    merge_observations(elems, f"{root}/observations")
    log_load(spark, f"{root}/load_log", "weather_observations", "merge", b.count())
    return spark.read.schema(elems.schema).parquet(f"{root}/observations").select(*OBS_COLUMNS)


def load_weather_observations(spark: SparkSession, base: str, out_root: str | None = None,
                              load_id: str | None = None) -> DataFrame:
    """Land bundles and load unit-normalised, deduplicated observation rows.
    Loading a bundle again changes nothing."""
    root = out_root or scratch_dir(spark, "weather-load")
    return load_observations(bundles(spark, base), root, load_id or f"load-{uuid.uuid4().hex}")


def normalize_weather_units(spark: SparkSession, base: str) -> DataFrame:
    """Every observation element and forecast period converted to °C and mm."""
    b = bundles(spark, base)
    obs = observation_elements(b, parseable_only=False).select(
        "bundle_id", "list", "position", F.col("raw_temperature").alias("raw_value"),
        F.col("temperature_unit").alias("unit"), "temperature_c", "rainfall_mm")
    fc = b.select("bundle_id", F.lit("forecast").alias("list"),
                  F.posexplode("forecast_periods").alias("position", "p"))
    p = F.col("p")
    fc_temp = (F.when(p["temperature_unit"] == "F", fahrenheit_to_c(p["temperature"]))
               .when(p["temperature_unit"] == "C", p["temperature"]))
    fc_rows = fc.select("bundle_id", "list", "position", p["temperature"].alias("raw_value"),
                        p["temperature_unit"].alias("unit"), fc_temp.alias("temperature_c"),
                        F.lit(None).cast("double").alias("rainfall_mm"))
    return obs.unionByName(fc_rows).withColumn("position", F.col("position").cast("int"))


# --- rollups ------------------------------------------------------------------------

def hourly_of(obs: DataFrame) -> DataFrame:
    return rollups.rollup_hourly(obs)


def daily_of(obs: DataFrame) -> DataFrame:
    return rollups.rollup_daily(rollups.rollup_hourly(obs)).select(*DAILY_COLUMNS)


def monthly_of(daily: DataFrame) -> DataFrame:
    return rollups.rollup_monthly(daily).select(*MONTHLY_COLUMNS)


def rollup_weather_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly aggregates pooled over stations."""
    return hourly_of(observation_rows(spark, base)).select(
        "hour", "date", "avg_temperature_c", "max_rainfall_mm", "avg_humidity_percent",
        "max_temperature_c", "min_temperature_c", F.col("observation_count").cast("long"))


def rollup_weather_daily_by_station(spark: SparkSession, base: str) -> DataFrame:
    """Daily rollup per station instead of pooled: the same two levels
    (hourly means and rain maxima, then their daily mean and sum), keyed by
    station id."""
    hourly = rollups.rollup_hourly(observation_rows(spark, base), by=["station_id"])
    return rollups.rollup_daily(hourly, by=["station_id"]).select("station_id", *DAILY_COLUMNS)


def write_rollup(df: DataFrame, path: str, mode: str, partition_by: list[str], log_path: str, table: str,
                 touched: DataFrame | None = None) -> None:
    """Write a rollup table with load time and load mode on every row, and
    log the rows loaded. With ``touched`` (the partition columns of the
    periods to refresh) exactly these periods are replaced, including those
    that have no row any more; else the whole table is."""
    obs = Observation(f"rollup_{table}")
    stamped = (df.withColumn("load_time", F.current_timestamp()).withColumn("load_mode", F.lit(mode))
                 .observe(obs, F.count(F.lit(1)).alias("rows")))
    if touched is not None:
        replace_partitions(stamped, touched.select(*partition_by), path)
    else:
        stamped.withColumn("present", F.lit(True)).write.mode("overwrite") \
               .option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    log_load(df.sparkSession, log_path, table, mode, int(obs.get.get("rows", 0)))


def rollup_weather_daily(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Daily rollup (mean of hourly means, sum of hourly rain maxima),
    written with load metadata and read back."""
    root = out_root or scratch_dir(spark, "weather-daily")
    daily = daily_of(observation_rows(spark, base))
    write_rollup(daily, f"{root}/daily", "full", ["date"], f"{root}/load_log", "daily_weather")
    return spark.read.parquet(f"{root}/daily").select(*DAILY_COLUMNS)


def rollup_weather_monthly(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Monthly rollup over the daily rollup, written with load metadata."""
    root = out_root or scratch_dir(spark, "weather-monthly")
    monthly = monthly_of(daily_of(observation_rows(spark, base)))
    write_rollup(monthly, f"{root}/monthly", "full", ["year", "month"], f"{root}/load_log", "monthly_weather")
    return spark.read.parquet(f"{root}/monthly").select(*MONTHLY_COLUMNS)


def refresh_rollups(all_bundles: DataFrame, new_bundles: DataFrame, daily_path: str, monthly_path: str,
                    log_path: str) -> DataFrame:
    """Incremental refresh: recompute every date and month that has an
    observation from a new bundle, over all bundles, and replace only those
    periods of the stored daily and monthly tables.

    Dates are found from the new bundles' elements, and only elements of
    these dates are deduplicated and rolled up, so a late element in a new
    bundle corrects its old day.
    """
    spark = all_bundles.sparkSession
    touched = observation_elements(new_bundles).select(F.to_date("ts").alias("date")).distinct()
    write_rollup(daily_of(observations(all_bundles, dates=touched)), daily_path, "incremental", ["date"], log_path,
                 "daily_weather", touched)
    daily = read_partitions(spark, daily_path).select(*DAILY_COLUMNS)
    months = touched.select(F.year("date").alias("year"), F.month("date").alias("month")).distinct()
    fresh_monthly = monthly_of(daily.join(
        months, (F.year("date") == months["year"]) & (F.month("date") == months["month"]), "left_semi"))
    write_rollup(fresh_monthly, monthly_path, "incremental", ["year", "month"], log_path, "monthly_weather", months)
    return daily


def period_overview(spark: SparkSession, base: str, n: int = 12) -> DataFrame:
    """Dashboard overview of the latest n months with data."""
    return rollups.period_overview(monthly_of(daily_of(observation_rows(spark, base))), n)


def last_days_with_data(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    """The latest n days that have data, newest first."""
    daily = daily_of(observation_rows(spark, base))
    return retrieval.last_periods(daily, "date", n).select("rank", *DAILY_COLUMNS)


def lineage_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Observations from the ETL batches of the earliest fetch's day, with
    their request and bundle ids."""
    b = bundles(spark, base)
    first = b.agg(F.min_by("etl_batch_id", F.struct("fetched_at", "bundle_id")).alias("_first"))
    prefix = first.select(F.regexp_extract("_first", r"^(etl-\d{8}-)", 1).alias("_prefix"))
    chosen = (b.crossJoin(F.broadcast(prefix))
               .filter((F.length("_prefix") > 0) & F.col("etl_batch_id").startswith(F.col("_prefix")))
               .drop("_prefix"))
    elems = observation_elements(chosen)
    return elems.select("etl_batch_id", "bundle_id", "api_request_id", "list",
                        F.col("position").cast("int"), "observation_id", "ts")


def completeness_by_day(spark: SparkSession, base: str, start: str = "2025-09-01",
                        end: str = "2025-11-30") -> DataFrame:
    """Per calendar day in [start, end]: rows, rows with a null metric and a
    full / partial / out-of-sync status."""
    obs = observation_rows(spark, base).withColumn("date", F.to_date("ts"))
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                       F.lit(end).cast("date"))).alias("date"))
    return completeness_status(obs, ["temperature_c", "rainfall_mm", "humidity_percent"], ["date"], spine)


# --- serving snapshots ------------------------------------------------------------------

def row_json(cols: list[str]) -> Column:
    """JSON object of the named columns, nulls written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def weather_snapshot_payloads(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """``(key, payload, date)`` rows: ``weather:daily:<date>`` and
    ``weather:monthly:<YYYY-MM>`` with the rollup row as JSON."""
    d = daily.select(F.concat(F.lit("weather:daily:"), F.date_format("date", "yyyy-MM-dd")).alias("key"),
                     row_json(DAILY_COLUMNS).alias("payload"), F.col("date"))
    m = monthly.select(F.concat(F.lit("weather:monthly:"), F.format_string("%04d-%02d", "year", "month")).alias("key"),
                       row_json(MONTHLY_COLUMNS).alias("payload"), F.lit(None).cast("date").alias("date"))
    return d.unionByName(m)


def weather_snapshots(b: DataFrame, as_of: str, ttl: int) -> DataFrame:
    daily = daily_of(observations(b))
    payloads = weather_snapshot_payloads(daily, monthly_of(daily))
    return serving.snapshot_rows(payloads, as_of, ttl)


def publish_weather_snapshots(spark: SparkSession, base: str, as_of: str = "2025-12-01T00:00:00Z",
                              ttl: int = 3600, out_path: str | None = None) -> DataFrame:
    """Daily and monthly rollups as keyed JSON snapshots, written and read back."""
    path = out_path or scratch_dir(spark, "weather-snapshots")
    return serving.write_snapshots(weather_snapshots(bundles(spark, base), as_of, ttl), path)


def decode_daily_payload(snapshot: DataFrame) -> DataFrame:
    """Daily snapshot payloads back to rollup columns."""
    schema = ("date date, avg_temperature_c double, total_rainfall_mm double, avg_humidity_percent double, "
              "max_temperature_c double, min_temperature_c double, observation_count long")
    return snapshot.select(F.from_json("payload", schema).alias("p")).select("p.*")


def serve_daily_with_fallback(snapshot: DataFrame, daily: DataFrame, as_of: str) -> DataFrame:
    """Daily rows from live snapshot keys, recomputed from the rollup for
    keys that are missing or expired, tagged by origin."""
    keyed = daily.withColumn("key", F.concat(F.lit("weather:daily:"), F.date_format("date", "yyyy-MM-dd")))
    daily_keys = snapshot.filter(F.col("key").startswith("weather:daily:"))
    out = serving.read_with_fallback(daily_keys, keyed, "key", as_of, decode_daily_payload)
    return out.select(*DAILY_COLUMNS, "origin")


# --- the same results stated as DuckDB SQL (tables registered as views) ------

_ELEMENTS_CTE = """
elements AS (
  SELECT bundle_id, etl_batch_id, api_request_id, fetched_at, 'current' AS list, i - 1 AS position,
         observations[i] AS e
  FROM (SELECT *, unnest(generate_series(1, len(observations))) AS i FROM weather_bundles)
  UNION ALL
  SELECT bundle_id, etl_batch_id, api_request_id, fetched_at, 'historical', i - 1, historical_observations[i]
  FROM (SELECT *, unnest(generate_series(1, len(historical_observations))) AS i FROM weather_bundles
        WHERE historical_observations IS NOT NULL)
),
converted AS (
  SELECT *,
    CASE WHEN regexp_matches(e.obs_time,
              '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d+)?)?(Z|[+-]\\d{2}:?\\d{2})$')
         THEN try_cast(e.obs_time AS TIMESTAMPTZ) END AS ts,
    CASE WHEN e.station IS NULL OR string_split(e.station, '/')[-1] = '' THEN 'unknown'
         ELSE string_split(e.station, '/')[-1] END AS station_id,
    CASE WHEN e.temperature.value IS NULL THEN NULL
         WHEN e.temperature.unit_code = 'wmoUnit:K' THEN e.temperature.value - 273.15
         WHEN e.temperature.unit_code = 'wmoUnit:degC' THEN e.temperature.value
         WHEN e.temperature.unit_code = 'wmoUnit:degF' THEN (e.temperature.value - 32) * 5 / 9
         WHEN e.temperature.unit_code IS NULL AND e.temperature.value > 100 THEN e.temperature.value - 273.15
         ELSE e.temperature.value END AS temperature_c,
    CASE WHEN e.precipitation_last_hour.value IS NULL THEN NULL
         WHEN e.precipitation_last_hour.unit_code = 'wmoUnit:m' THEN e.precipitation_last_hour.value * 1000
         WHEN e.precipitation_last_hour.unit_code = 'wmoUnit:mm' THEN e.precipitation_last_hour.value
         WHEN e.precipitation_last_hour.unit_code IS NULL AND e.precipitation_last_hour.value < 1
              THEN e.precipitation_last_hour.value * 1000
         ELSE e.precipitation_last_hour.value END AS rainfall_mm,
    e.relative_humidity.value AS humidity_percent, e.wind_speed.value AS wind_speed_ms,
    e.sea_level_pressure.value AS pressure_pa
  FROM elements
),
parsed AS (
  SELECT *, station_id || '_' || epoch(ts)::BIGINT::VARCHAR AS observation_id FROM converted WHERE ts IS NOT NULL
),
observation_rows AS (
  SELECT observation_id, station_id, ts, temperature_c, rainfall_mm, humidity_percent, wind_speed_ms, pressure_pa,
         fetched_at AS source_timestamp, api_request_id, etl_batch_id
  FROM (SELECT *, row_number() OVER (PARTITION BY observation_id
                                     ORDER BY fetched_at DESC, bundle_id DESC, list = 'current' DESC, position) AS rn
        FROM parsed)
  WHERE rn = 1
),
hourly AS (
  SELECT date_trunc('hour', ts) AS hour, CAST(date_trunc('hour', ts) AS DATE) AS date,
         avg(temperature_c) AS avg_temperature_c, max(rainfall_mm) AS max_rainfall_mm,
         avg(humidity_percent) AS avg_humidity_percent, max(temperature_c) AS max_temperature_c,
         min(temperature_c) AS min_temperature_c, count(*) AS observation_count
  FROM observation_rows WHERE temperature_c IS NOT NULL GROUP BY 1, 2
),
daily AS (
  SELECT date, avg(avg_temperature_c) AS avg_temperature_c, sum(max_rainfall_mm) AS total_rainfall_mm,
         avg(avg_humidity_percent) AS avg_humidity_percent, max(max_temperature_c) AS max_temperature_c,
         min(min_temperature_c) AS min_temperature_c, sum(observation_count)::BIGINT AS observation_count
  FROM hourly GROUP BY 1
),
monthly AS (
  SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, avg(avg_temperature_c) AS avg_temperature_c,
         sum(total_rainfall_mm) AS total_rainfall_mm,
         CASE WHEN avg(avg_humidity_percent) > 100 THEN 100.0 ELSE avg(avg_humidity_percent) END
           AS avg_humidity_percent,
         max(max_temperature_c) AS max_temperature_c, min(min_temperature_c) AS min_temperature_c,
         sum(observation_count)::BIGINT AS observation_count, count(*) AS days
  FROM daily GROUP BY 1, 2
)"""

ROLLUP_WEATHER_HOURLY_SQL = "WITH" + _ELEMENTS_CTE + " SELECT * FROM hourly"

ROLLUP_WEATHER_DAILY_SQL = "WITH" + _ELEMENTS_CTE + " SELECT * FROM daily"

ROLLUP_WEATHER_MONTHLY_SQL = "WITH" + _ELEMENTS_CTE + " SELECT * FROM monthly"

LAST_DAYS_WITH_DATA_SQL = "WITH" + _ELEMENTS_CTE + """
SELECT (row_number() OVER (ORDER BY date DESC))::INTEGER AS rank, * FROM daily ORDER BY date DESC LIMIT 7
"""

COMPLETENESS_BY_DAY_SQL = "WITH" + _ELEMENTS_CTE + """,
per_day AS (
  SELECT CAST(ts AS DATE) AS date, count(*) AS n,
         count(*) FILTER (WHERE temperature_c IS NULL OR rainfall_mm IS NULL OR humidity_percent IS NULL) AS nulls
  FROM observation_rows GROUP BY 1
)
SELECT d.date::DATE AS date, coalesce(n, 0) AS rows, coalesce(nulls, 0) AS null_metrics,
       CASE WHEN coalesce(n, 0) = 0 THEN 'out-of-sync' WHEN nulls > 0 THEN 'partial' ELSE 'full' END AS status
FROM generate_series(DATE '2025-09-01', DATE '2025-11-30', INTERVAL 1 DAY) d(date)
LEFT JOIN per_day p ON p.date = d.date::DATE
"""

LINEAGE_LOOKUP_SQL = "WITH" + _ELEMENTS_CTE + """,
first_fetch AS (
  SELECT regexp_extract(etl_batch_id, '^(etl-\\d{8}-)', 1) AS prefix
  FROM weather_bundles ORDER BY fetched_at, bundle_id LIMIT 1
)
SELECT etl_batch_id, bundle_id, api_request_id, list, position::INTEGER AS position, observation_id, ts
FROM parsed, first_fetch
WHERE prefix <> '' AND starts_with(etl_batch_id, prefix)
"""

PERIOD_OVERVIEW_SQL = "WITH" + _ELEMENTS_CTE + """,
last_months AS (SELECT * FROM monthly ORDER BY year DESC, month DESC LIMIT 12),
totals AS (
  SELECT count(*) AS months, coalesce(sum(total_rainfall_mm), 0.0) AS total_rainfall_mm,
         coalesce(sum(avg_temperature_c), 0.0) / nullif(count(*), 0) AS c,
         coalesce(sum(avg_humidity_percent), 0.0) / nullif(count(*), 0) AS h
  FROM last_months
)
SELECT months, total_rainfall_mm, c AS avg_temperature_c, h AS avg_humidity_percent,
       c * 9 / 5 + 32 AS avg_temperature_f, c * 9 / 5 + 32 + 8 AS est_high_f, c * 9 / 5 + 32 - 8 AS est_low_f,
       CASE WHEN c * 9 / 5 + 32 > 75 THEN 'Sunny' WHEN c * 9 / 5 + 32 > 60 THEN 'Partly Cloudy'
            WHEN c * 9 / 5 + 32 > 45 THEN 'Cloudy' ELSE 'Cool' END AS label
FROM totals
"""

ROLLUP_WEATHER_DAILY_BY_STATION_SQL = "WITH" + _ELEMENTS_CTE + """,
station_hourly AS (
  SELECT station_id, date_trunc('hour', ts) AS hour, CAST(date_trunc('hour', ts) AS DATE) AS date,
         avg(temperature_c) AS t, max(rainfall_mm) AS r, avg(humidity_percent) AS h,
         max(temperature_c) AS hi, min(temperature_c) AS lo, count(*) AS n
  FROM observation_rows WHERE temperature_c IS NOT NULL GROUP BY 1, 2, 3
)
SELECT station_id, date, avg(t) AS avg_temperature_c, sum(r) AS total_rainfall_mm, avg(h) AS avg_humidity_percent,
       max(hi) AS max_temperature_c, min(lo) AS min_temperature_c, sum(n)::BIGINT AS observation_count
FROM station_hourly GROUP BY 1, 2
"""

NORMALIZE_WEATHER_UNITS_SQL = "WITH" + _ELEMENTS_CTE + """
SELECT bundle_id, list, position::INTEGER AS position, e.temperature.value AS raw_value,
       e.temperature.unit_code AS unit, temperature_c, rainfall_mm
FROM converted
UNION ALL
SELECT bundle_id, 'forecast', (i - 1)::INTEGER, forecast_periods[i].temperature, forecast_periods[i].temperature_unit,
       CASE WHEN forecast_periods[i].temperature_unit = 'F' THEN (forecast_periods[i].temperature - 32) * 5 / 9
            WHEN forecast_periods[i].temperature_unit = 'C' THEN forecast_periods[i].temperature END,
       NULL::DOUBLE
FROM (SELECT *, unnest(generate_series(1, len(forecast_periods))) AS i FROM weather_bundles)
"""

BUNDLE_METRICS_SQL = """
WITH e AS (
  SELECT bundle_id, coalesce(observations, []) || coalesce(historical_observations, []) AS els,
         coalesce(forecast_periods, []) AS fc
  FROM weather_bundles
), v AS (
  SELECT bundle_id, len(els) AS n,
    list_filter(list_transform(els, lambda x:
      CASE WHEN x.temperature.value IS NULL THEN NULL
           WHEN x.temperature.unit_code = 'wmoUnit:K' THEN x.temperature.value - 273.15
           WHEN x.temperature.unit_code = 'wmoUnit:degC' THEN x.temperature.value
           WHEN x.temperature.unit_code = 'wmoUnit:degF' THEN (x.temperature.value - 32) * 5 / 9
           WHEN x.temperature.unit_code IS NULL AND x.temperature.value > 100 THEN x.temperature.value - 273.15
           ELSE x.temperature.value END), lambda t: t IS NOT NULL)
    || list_filter(list_transform(fc[1:7], lambda p: (p.temperature - 32) * 5 / 9), lambda t: t IS NOT NULL) AS temps,
    list_filter(list_transform(els, lambda x:
      CASE WHEN x.precipitation_last_hour.value IS NULL THEN NULL
           WHEN x.precipitation_last_hour.unit_code = 'wmoUnit:m' THEN x.precipitation_last_hour.value * 1000
           WHEN x.precipitation_last_hour.unit_code = 'wmoUnit:mm' THEN x.precipitation_last_hour.value
           WHEN x.precipitation_last_hour.unit_code IS NULL AND x.precipitation_last_hour.value < 1
                THEN x.precipitation_last_hour.value * 1000
           ELSE x.precipitation_last_hour.value END), lambda r: r IS NOT NULL) AS rains,
    list_filter(list_transform(els, lambda x: x.relative_humidity.value), lambda h: h IS NOT NULL) AS hums
  FROM e
)
SELECT bundle_id, CASE WHEN len(temps) > 0 THEN list_sum(temps) / len(temps) END AS avg_temperature_c,
       CASE WHEN len(rains) > 0 THEN list_sum(rains) END AS total_rainfall_mm,
       CASE WHEN len(rains) > 0 THEN list_sum(rains) / len(rains) END AS avg_rainfall_mm,
       CASE WHEN len(hums) > 0 THEN list_sum(hums) / len(hums) END AS avg_humidity_percent,
       n::INTEGER AS observation_count, len(temps)::INTEGER AS temperature_count,
       len(rains)::INTEGER AS rainfall_count, len(hums)::INTEGER AS humidity_count
FROM v
"""
