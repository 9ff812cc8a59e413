"""Fleet reports over typed readings and parsed records.

Every function here expects distinct records (landing copies already
removed) and is a grouped aggregation that combines map-side before its
exchange, so a vehicle that sends a third of all rows costs one partial
row per task, not a hot task.  Top-k reports use a distributed ``limit``
over an ordered aggregate; totals use a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.functions.device_time import DATE_ONLY, HAS_ZONE
from fleetstream.functions.message_json import is_non_finite
from fleetstream.functions.time_buckets import seconds_between, utc_date, window_start
from fleetstream.schema import leaf_paths
from fleetstream.session import materialize

WINDOW_SECONDS = 5


def _window_id(ts_col: str = "record_ts", seconds: int = WINDOW_SECONDS):
    """An integer id of the epoch-aligned window holding the time."""
    return F.floor(F.unix_micros(F.col(ts_col)) / F.lit(seconds * 1_000_000)).cast("long")


def vehicle_activity(readings: DataFrame) -> DataFrame:
    """Per vehicle: readings, first and last record time, active 5-second windows."""
    return readings.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("record_ts").alias("first_seen"),
        F.max("record_ts").alias("last_seen"),
        F.count_distinct(_window_id()).alias("active_windows"),
    )


def messages_per_window(records: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window of record time: records received, accepted and rejected.

    ``records`` are distinct parsed records with a ``reason`` column.
    """
    accepted = F.col("reason").isNull()
    return records.groupBy(window_start(F.col("record_ts"), window_seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
    )


def _ranked_top(counts: DataFrame, order, k: int) -> DataFrame:
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hot_vehicles(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicles sending the most readings, with their share of all readings."""
    counts = readings.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("readings"))
    # The total comes from the per-vehicle counts: the same aggregate, so its
    # exchange is reused and the readings are computed once.
    total = counts.agg(F.sum("readings")).scalar()
    ranked = _ranked_top(counts, [F.desc("readings"), F.asc("vehicle_id")], k)
    return ranked.select("rank", "vehicle_id", "readings", (F.col("readings") / total).cast("double").alias("share"))


def top_speed_vehicles(readings: DataFrame, k: int = 10, min_readings: int = 60) -> DataFrame:
    """The ``k`` fastest vehicles on average among those with enough readings."""
    stats = (
        readings.groupBy("vehicle_id")
        .agg(F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("readings"))
        .filter(F.col("readings") >= min_readings)
    )
    ranked = _ranked_top(stats, [F.desc("avg_speed"), F.asc("vehicle_id")], k)
    return ranked.select("rank", "vehicle_id", "avg_speed", "readings")


def odometer_span(readings: DataFrame) -> DataFrame:
    """Odometer extremes per vehicle over readings with a positive odometer."""
    agg = readings.filter(F.col("odometer") > 0).groupBy("vehicle_id").agg(
        F.min("odometer").alias("min_odometer"), F.max("odometer").alias("max_odometer")
    )
    return agg.withColumn(
        "span", F.col("max_odometer").cast("double") - F.col("min_odometer").cast("double")
    )


def dtc_code_counts(messages: DataFrame) -> DataFrame:
    """Per trouble code: messages listing it (once per list) and distinct vehicles.

    ``messages`` are distinct accepted records with ``vehicle_id`` and ``msg``.
    """
    codes = messages.select(
        "vehicle_id",
        F.explode(F.array_distinct(F.col("msg.diagnostics.dtcCodes"))).alias("code"),
    ).filter(F.col("code").isNotNull())
    return codes.groupBy("code").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("vehicle_id").alias("vehicles")
    )


def speed_histogram(readings: DataFrame, bin_width: int = 10) -> DataFrame:
    """Readings per speed bin of ``bin_width`` (absent speed is 0).  Speeds beyond
    the INT range fall into its outermost whole bins."""
    most = (2**31 - 1) // bin_width * bin_width
    speed = F.greatest(F.lit(float(-most)), F.least(F.lit(float(most)), F.col("speed").cast("double")))
    b = (F.floor(speed / F.lit(bin_width)) * F.lit(bin_width)).cast("int")
    return readings.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("readings"))


def last_known_position(messages: DataFrame) -> DataFrame:
    """Each vehicle's latest GPS fix: greatest record time, then greatest (partition, offset)."""
    fixes = messages.filter(
        F.col("msg.gps.latitude").isNotNull() & F.col("msg.gps.longitude").isNotNull()
    )
    order = F.struct("record_ts", "partition", "offset")
    latest = fixes.groupBy("vehicle_id").agg(
        F.max_by(
            F.struct(
                F.col("msg.gps.latitude").alias("latitude"),
                F.col("msg.gps.longitude").alias("longitude"),
                "record_ts",
                "payload_ts",
            ),
            order,
        ).alias("p")
    )
    return latest.select("vehicle_id", "p.latitude", "p.longitude", "p.record_ts", "p.payload_ts")


def clock_offset_estimate(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of (record time - device time) in seconds per vehicle.

    ``percentile_approx`` keeps a bounded sketch per vehicle and merges
    partial sketches, so a vehicle's rank error is at most readings/accuracy.
    """
    d = seconds_between(F.col("record_ts"), F.col("payload_ts"))
    return readings.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(d, 0.5, accuracy).alias("median_offset_s"),
    )


def approx_vehicles_per_minute(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per minute of record time: HyperLogLog++ estimate of distinct vehicles, and readings."""
    return readings.groupBy(window_start(F.col("record_ts"), 60).alias("minute")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles_est"),
        F.count(F.lit(1)).alias("readings"),
    )


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected records per topic partition and reason."""
    return rejected.groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("records"))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Messages published more than once: equal value text and record time at
    several offsets.  ``records`` may still hold landing copies; both steps
    (one row per record, then one per payload) are aggregates that combine
    map-side, so a payload repeated very many times is not a hot task."""
    rec = records.filter(F.col("value").isNotNull()).select("partition", "offset", "record_ts", "value")
    rec = rec.dropDuplicates(["partition", "offset"])
    groups = rec.groupBy("value", "record_ts").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset")).alias("first")
    )
    return groups.filter(F.col("copies") >= 2).select(
        "value", "record_ts", "copies",
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
    )


def vehicle_id_variants(readings: DataFrame) -> DataFrame:
    """Ids that differ only in letter case or surrounding white space."""
    per_id = readings.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("n"))
    normal = F.upper(F.regexp_replace(F.col("vehicle_id"), r"^\s+|\s+$", ""))
    grouped = per_id.groupBy(normal.alias("normal_id")).agg(
        F.sort_array(F.collect_list("vehicle_id")).alias("variants"), F.sum("n").alias("readings")
    )
    return grouped.filter(F.size("variants") >= 2)


def field_presence(messages: DataFrame) -> DataFrame:
    """Share of accepted messages in which each of the 27 message fields is set."""
    paths = [p for p, _ in leaf_paths()]
    counts = messages.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(f"msg.{p}")).alias(f"c{i}") for i, p in enumerate(paths)],
    )
    stacked = F.inline(F.array(*[
        F.struct(F.lit(p).alias("field"), F.col(f"c{i}").alias("present")) for i, p in enumerate(paths)
    ]))
    return counts.select("_total", stacked).select(
        "field", "present", F.try_divide("present", "_total").cast("double").alias("share")
    )


def window_zscores(rollups: DataFrame) -> DataFrame:
    """How far each window's engine temperature mean lies from the vehicle's own.

    Per-vehicle mean and population standard deviation come from a grouped
    aggregate joined back on ``vehicle_id``; adaptive execution turns that
    join into a broadcast when the per-vehicle table is small at run time and
    splits a skewed vehicle otherwise.
    """
    x = F.col("avg_engine_temp").cast("double")
    rollups = materialize(rollups)  # read twice: the per-vehicle summary and the windows
    stats = rollups.groupBy("vehicle_id").agg(
        F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_sd"), F.count(F.lit(1)).alias("_k")
    )
    joined = rollups.select("vehicle_id", "window_start", "avg_engine_temp").join(stats, "vehicle_id")
    z = F.when((F.col("_k") > 1) & (F.col("_sd") > 0), (x - F.col("_mean")) / F.col("_sd"))
    return joined.select("vehicle_id", "window_start", "avg_engine_temp", z.cast("double").alias("z"))


def vehicle_daily_summary(readings: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: readings, active windows, four means and top speed."""
    return readings.groupBy("vehicle_id", utc_date(F.col("record_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_distinct(_window_id()).alias("windows"),
        F.avg("speed").alias("avg_speed"),
        F.avg("rpm").alias("avg_rpm"),
        F.avg("fuel_level").alias("avg_fuel_level"),
        F.avg("engine_temp").alias("avg_engine_temp"),
        F.max("speed").alias("max_speed"),
    )


def _by_trip(rows: DataFrame, gap_seconds: int, columns: dict) -> DataFrame:
    """Aggregates of each vehicle's trips, which silences longer than ``gap_seconds`` part.

    ``columns`` maps a name to an aggregate of rows and the function that merges
    such aggregates.  Rows in one aligned block of ``gap_seconds`` always share a
    trip, so each vehicle's rows are first summed up by block, which combines
    map-side.  Only the blocks are put in order: a vehicle has one for each
    minute it drove, however many readings it sent.
    """
    gap_us = gap_seconds * 1_000_000
    blocks = rows.groupBy("vehicle_id", F.floor(F.unix_micros("record_ts") / F.lit(gap_us)).alias("_block")).agg(
        F.min("record_ts").alias("_first"), F.max("record_ts").alias("trip_end"),
        *(found.alias(name) for name, (found, _) in columns.items()),
    )
    in_order = Window.partitionBy("vehicle_id").orderBy("_block")
    silence = F.unix_micros("_first") - F.unix_micros(F.lag("trip_end").over(in_order))
    starts = blocks.withColumn("_start", F.when(F.coalesce(silence > F.lit(gap_us), F.lit(True)), F.col("_first")))
    # Trip starts ascend, so the latest one so far is the largest.
    trips = starts.withColumn("trip_start", F.max("_start").over(in_order))
    return trips.groupBy("vehicle_id", "trip_start").agg(
        F.max("trip_end").alias("trip_end"), *(merge(name).alias(name) for name, (_, merge) in columns.items())
    )


def trip_sessions(readings: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Split each vehicle's readings into trips at silences longer than ``gap_seconds``."""
    trips = _by_trip(readings, gap_seconds, {
        "readings": (F.count(F.lit(1)), F.sum), "_speed": (F.sum("speed"), F.sum),
    })
    return trips.select(
        "vehicle_id", "trip_start", "trip_end", "readings", (F.col("_speed") / F.col("readings")).alias("avg_speed")
    )


def trip_logbook(messages: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """What happened on each trip: first and last position, distance by the
    odometer, top speed, hardest braking, readings without a fastened seat belt,
    and the distinct trouble codes."""
    gps, behavior = F.col("msg.gps"), F.col("msg.driverBehavior")
    place = F.when(
        gps.latitude.isNotNull() & gps.longitude.isNotNull(),
        F.struct("record_ts", "partition", "offset", gps.latitude.alias("latitude"), gps.longitude.alias("longitude")),
    )
    odometer = F.col("msg.telemetry.odometer").cast("double")
    driven = F.when(odometer > 0, odometer)
    zero = F.lit(0.0).cast("float")
    braking = F.coalesce(behavior.deceleration, zero)
    belted = F.coalesce(behavior.seatbeltFastened, F.lit(False))
    trips = _by_trip(messages, gap_seconds, {
        "_from": (F.min(place), F.min),
        "_to": (F.max(place), F.max),
        "_low": (F.min(driven), F.min),
        "_high": (F.max(driven), F.max),
        "max_speed": (F.max(F.coalesce("msg.telemetry.speed", zero)), F.max),
        "max_deceleration": (F.max(F.when(behavior.isNotNull() & ~is_non_finite(braking), braking)), F.max),
        "unbelted": (F.count_if(behavior.isNotNull() & ~belted), F.sum),
        "dtc_codes": (_all_codes(F.collect_set("msg.diagnostics.dtcCodes")), lambda name: _all_codes(F.collect_set(name))),
    })
    return trips.select(
        "vehicle_id", "trip_start", "trip_end",
        *(F.col(f"{end}.{x}").alias(f"{name}_{x}") for end, name in (("_from", "start"), ("_to", "end")) for x in ("latitude", "longitude")),
        (F.col("_high") - F.col("_low")).alias("distance"), "max_speed", "max_deceleration", "unbelted", "dtc_codes",
    )


def _all_codes(lists):
    return F.array_sort(F.array_distinct(F.array_compact(F.flatten(lists))))


def event_time_repair(messages: DataFrame, step_minutes: int = 15) -> DataFrame:
    """Each reading's true device time in UTC, ``event_ts``.

    Most devices send local time without a zone.  ``shift_minutes`` is what has to
    be added to it: the vehicle's median distance between record time and device
    time, rounded to a multiple of ``step_minutes``, as time zones are.  Text
    with a zone is true already; a bare date names no time, so both are null.
    """
    text = F.col("msg.timestamp")
    kind = F.when(text.rlike(DATE_ONLY), "date").when(text.rlike(HAS_ZONE), "zoned").otherwise("local")
    step = step_minutes * 60_000_000
    # Rounding keeps order, so the median of rounded distances is the rounded
    # median; there are few of them, however many readings a vehicle sends.
    apart = F.unix_micros("record_ts") - F.unix_micros("payload_ts") + F.lit(step // 2)
    rows = materialize(messages.select(
        "partition", "offset", "vehicle_id", "payload_ts", kind.alias("kind"),
        ((apart - F.pmod(apart, F.lit(step))) / F.lit(step)).cast("long").alias("steps"),
    ))
    shifts = rows.where("kind = 'local'").groupBy("vehicle_id").agg(
        (F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY steps)").cast("long") * step_minutes).alias("shift")
    )
    minutes = F.when(F.col("kind") == "local", F.col("shift")).when(F.col("kind") == "zoned", F.lit(0).cast("long"))
    event = F.timestamp_micros(F.unix_micros("payload_ts") + minutes * 60_000_000)
    return rows.join(shifts, "vehicle_id", "left").select(
        "partition", "offset", "vehicle_id", event.alias("event_ts"), minutes.alias("shift_minutes")
    )
