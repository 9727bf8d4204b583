"""Reports over the trip feed (``trip_feed``): trips as they landed, with corrections and late records.

A record is one version of a trip; a higher ``feed_seq`` is a later version.  Records may be delivered
more than once, so copies of a ``feed_seq`` count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.functions.times import parse_datetime_utc, utc_date
from itemflow.plans.trips import duck_timestamp_sql
from itemflow.runtime import new_run_dir
from itemflow.sources.tables import create_database, read_table

_DUCK_FEED = f"""
WITH feed AS (SELECT DISTINCT ON (feed_seq) feed_seq, tripid, landed_at, coalesce(total_amount, 0) AS amount,
                     CAST(timezone('UTC', landed_at) AS DATE) AS landed_day,
                     {duck_timestamp_sql("lpep_pickup_datetime")} AS pickup
              FROM trip_feed)"""

# Reference SQL (DuckDB): per landing day, records far behind trips that had already landed.
TRIP_LATE_ARRIVALS_SQL = _DUCK_FEED + """,
marks AS (SELECT landed_at, max(max(pickup) FILTER (WHERE pickup <= landed_at)) OVER (
            ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM feed GROUP BY landed_at),
seen AS (SELECT *, landed_at = min(landed_at) OVER (PARTITION BY tripid) AS is_new FROM feed JOIN marks USING (landed_at)),
tagged AS (SELECT *, coalesce(mark - pickup > INTERVAL 24 HOURS, false) AS late FROM seen)
SELECT landed_day, count(*) AS n_landed, count(*) FILTER (WHERE pickup IS NULL) AS n_unreadable,
       count(*) FILTER (WHERE late) AS n_late, count(*) FILTER (WHERE late AND is_new) AS n_late_new,
       max((epoch_us(mark) - epoch_us(pickup)) // 1000000) FILTER (WHERE late) AS max_late_seconds
FROM tagged GROUP BY landed_day
"""

# Reference SQL (DuckDB): each change of a pick-up day's current trips, from every version's time as the current one.
TRIP_DAY_REVISIONS_SQL = _DUCK_FEED + """,
spans AS (SELECT *, (SELECT min(n.landed_day) FROM feed n WHERE n.tripid = f.tripid AND n.feed_seq > f.feed_seq) AS until
          FROM feed f),
held AS (SELECT CAST(timezone('UTC', pickup) AS DATE) AS pickup_day, landed_day, until, amount FROM spans
         WHERE pickup IS NOT NULL AND (until IS NULL OR until > landed_day)),
days AS (SELECT pickup_day, landed_day FROM held UNION SELECT pickup_day, until FROM held WHERE until IS NOT NULL)
SELECT d.pickup_day, d.landed_day, row_number() OVER (PARTITION BY d.pickup_day ORDER BY d.landed_day) AS revision,
       count(h.landed_day) AS n_trips, coalesce(sum(h.amount), 0) AS total_amount
FROM days d LEFT JOIN held h ON h.pickup_day = d.pickup_day AND h.landed_day <= d.landed_day
     AND (h.until IS NULL OR h.until > d.landed_day)
GROUP BY d.pickup_day, d.landed_day
"""

# Reference SQL (DuckDB): trips under way at each moment when one starts, and at the start of each day.
TRIP_FLEET_PEAK_SQL = f"""
WITH latest AS (SELECT * FROM trip_feed QUALIFY row_number() OVER (PARTITION BY tripid ORDER BY feed_seq DESC) = 1),
trips AS (SELECT timezone('UTC', {duck_timestamp_sql("lpep_pickup_datetime")}) AS a, timezone('UTC', {duck_timestamp_sql("lpep_dropoff_datetime")}) AS b
          FROM latest),
sound AS (SELECT * FROM trips WHERE b > a),
days AS (SELECT DISTINCT unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM sound),
moments AS (SELECT day AS t FROM days UNION SELECT a FROM sound),
counted AS (SELECT t, count(*) AS n FROM moments JOIN sound ON a <= t AND b > t GROUP BY t),
peaks AS (SELECT date_trunc('day', t) AS day, max(n) AS peak, arg_min(t, (-n, t)) AS peak_at FROM counted GROUP BY ALL)
SELECT CAST(day AS DATE) AS day, (SELECT count(*) FROM sound WHERE a < day + INTERVAL 1 DAY AND b > day) AS n_trips, peak,
       timezone('UTC', peak_at) AS peak_at
FROM peaks
"""


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's records, copies once, with ``pickup`` as an instant and the UTC ``landed_day``."""
    return read_table(spark, tables_dir, "trip_feed").select(
        "feed_seq", "tripid", "landed_at", "total_amount", parse_datetime_utc(F.col("lpep_pickup_datetime")).alias("pickup"),
        utc_date(F.col("landed_at")).alias("landed_day")).dropDuplicates(["feed_seq"])


def with_marks(records: DataFrame) -> DataFrame:
    """Add ``mark``: the latest pick-up among records that landed earlier.

    A pick-up after its own landing never sets a mark.  The running maximum goes over landing times inside
    each day, and over days before it, so no task sees more than one day's landing times or one row a day.
    """
    sets_mark = F.when(F.col("pickup") <= F.col("landed_at"), F.col("pickup"))
    batches = records.groupBy("landed_day", "landed_at").agg(F.max(sets_mark).alias("latest"))
    earlier = lambda window: F.max("latest").over(window.rowsBetween(Window.unboundedPreceding, -1))
    days = (batches.groupBy("landed_day").agg(F.max("latest").alias("latest"))
            .select("landed_day", earlier(Window.orderBy("landed_day")).alias("before")))
    within = batches.withColumn("within", earlier(Window.partitionBy("landed_day").orderBy("landed_at")))
    marks = within.join(days, "landed_day").select("landed_at", F.greatest("before", "within").alias("mark"))
    return records.join(marks, "landed_at")


def trip_late_arrivals(spark: SparkSession, tables_dir: str, *, threshold_hours: float = 24,
                       table: str | None = None) -> DataFrame:
    """Per UTC landing day: trip records, and those picked up long before trips that had already landed.

    The late records, each with its mark, are written to the new catalog table ``table`` (``database.name``).
    """
    records = feed_records(spark, tables_dir)
    behind = F.unix_micros("mark") - F.unix_micros("pickup")
    late = with_marks(records).where(behind > int(threshold_hours * 3_600_000_000))
    firsts = records.groupBy("tripid").agg(F.min("landed_at").alias("first_landed"))
    late = late.join(firsts, "tripid").withColumn("is_new", F.col("landed_at") == F.col("first_landed")).drop("first_landed")
    table = table or f"{create_database(spark, 'feed')}.late_trips"
    late.write.format("parquet").option("path", new_run_dir(spark, "late_trips")).saveAsTable(table)

    landed = records.groupBy("landed_day").agg(F.count("*").alias("n_landed"),
                                               F.count_if(F.col("pickup").isNull()).alias("n_unreadable"))
    late_days = spark.table(table).groupBy("landed_day").agg(
        F.count("*").alias("n_late"), F.count_if("is_new").alias("n_late_new"),
        F.floor(F.max(behind) / 1_000_000).alias("max_late_seconds"))
    return landed.join(late_days, "landed_day", "left").select(
        "landed_day", "n_landed", "n_unreadable", F.coalesce("n_late", F.lit(0)).alias("n_late"),
        F.coalesce("n_late_new", F.lit(0)).alias("n_late_new"), "max_late_seconds")


def trip_day_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each pick-up day's trip count and revenue were restated as late trips and corrections landed.

    Each version that becomes its trip's current one adds to its pick-up day when it lands and takes itself
    away when a later one replaces it; running totals of these steps give every revision.  Amounts are summed
    as decimals, so that what is taken away leaves no rounding behind.
    """
    amount = F.coalesce(F.col("total_amount").try_cast("decimal(28,8)"), F.lit(0))
    version = F.struct("feed_seq", utc_date(F.col("pickup")).alias("pickup_day"), amount.alias("amount"))
    latest = (feed_records(spark, tables_dir).groupBy("tripid", "landed_day")
              .agg(F.max_by(version, "feed_seq").alias("v")).select("tripid", "landed_day", "v.*"))
    trip = Window.partitionBy("tripid").orderBy("landed_day")
    newest_before = F.max("feed_seq").over(trip.rowsBetween(Window.unboundedPreceding, -1))
    current = latest.withColumn("newest", newest_before).where("newest is null or feed_seq > newest")
    current = current.withColumn("replaced", F.lead("landed_day").over(trip)).where("pickup_day is not null")
    steps = current.select("pickup_day", F.explode(F.array(
        F.struct("landed_day", F.lit(1).alias("n"), "amount"),
        F.struct(F.col("replaced").alias("landed_day"), F.lit(-1).alias("n"), (-F.col("amount")).alias("amount")))).alias("s"))
    per_day = (steps.select("pickup_day", "s.*").where("landed_day is not null")
               .groupBy("pickup_day", "landed_day").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount")))
    day = Window.partitionBy("pickup_day").orderBy("landed_day")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("pickup_day", "landed_day", F.row_number().over(day).cast("long").alias("revision"),
                          F.sum("n").over(so_far).alias("n_trips"),
                          F.sum("amount").over(so_far).cast("double").alias("total_amount"))


def trip_fleet_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each UTC day, the most trips under way at one moment, and when that was first so.

    Starts and ends are summed per moment, and days carry over what is under way at their end, so a task sees the moments
    of one day, or one row a day.
    """
    times = F.struct(*(parse_datetime_utc(F.col(f"lpep_{c}_datetime")).alias(c) for c in ("pickup", "dropoff")))
    trips = (read_table(spark, tables_dir, "trip_feed").groupBy("tripid").agg(F.max_by(times, "feed_seq").alias("t"))
             .select("t.*").where("dropoff > pickup"))
    steps = trips.select(F.explode(F.array(F.struct(F.col("pickup").alias("at"), F.lit(1).alias("n")),
                                           F.struct(F.col("dropoff").alias("at"), F.lit(-1).alias("n")))).alias("s")).select("s.*")
    midnight = lambda day: F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)
    moments = (steps.groupBy("at").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("started"), F.count_if(F.col("n") < 0).alias("ended"))
               .withColumn("day", utc_date(F.col("at"))))
    at_midnight = F.col("at") == midnight(F.col("day"))
    sums = moments.groupBy("day").agg(F.sum("n").alias("n"), F.sum("started").alias("started"),
                                      F.coalesce(F.sum(F.when(at_midnight, F.col("ended"))), F.lit(0)).alias("ended_at_start"))
    every_day = sums.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0)
    days = every_day.join(sums, "day", "left").select(
        "day", F.coalesce(F.sum("n").over(before), none).alias("carried"), F.coalesce("started", none).alias("started"),
        F.coalesce("ended_at_start", none).alias("ended_at_start"))
    days = days.withColumn("n_trips", F.col("carried") - F.col("ended_at_start") + F.col("started")).where("n_trips > 0")
    starts = days.select("day", midnight(F.col("day")).alias("at"), none.cast("long").alias("n"))
    so_far = Window.partitionBy("day").orderBy("at")  # moments that are equal count together
    under_way = moments.select("day", "at", "n").union(starts).withColumn("within", F.sum("n").over(so_far))
    peaks = under_way.groupBy("day").agg(F.max("within").alias("within"), F.min_by("at", F.struct(-F.col("within"), "at")).alias("peak_at"))
    return days.join(peaks, "day").select("day", "n_trips", (F.col("carried") + F.col("within")).alias("peak"), "peak_at")
