"""Compare units with their peers, and field data with the data models learnt from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplewatch.functions.display import utc_day
from ripplewatch.functions.sensors import output_power, temp_rise_per_watt
from ripplewatch.operators.baseline import baseline_stats
from ripplewatch.operators.quantiles import group_medians


def _peer_features() -> dict[str, Column]:
    """What units are compared by."""
    sensors = {c: F.col(c) for c in ("V_out", "I_load", "V_ripple_pkpk", "Temp_heatsink")}
    return sensors | {"P_out": output_power(), "Temp_Rise_per_Watt": temp_rise_per_watt()}


def peer_deviation(readings: DataFrame, units: DataFrame) -> DataFrame:
    """How far each unit's daily median of a feature lies from those of its peers.

    ``units`` names each unit's ``model_code``. Peers are the units of that product
    with a value on the same UTC day; the distance is in median absolute deviations,
    NULL where the peers do not differ."""
    cells = F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in _peer_features().items()])
    long = readings.select("unit_id", utc_day("event_time").alias("day"), F.inline(cells))
    values = group_medians(long, ["unit_id", "day", "feature"], "value").join(units, "unit_id")
    # One value for each unit from here on.
    peers = ["model_code", "day", "feature"]
    centres = values.groupBy(*peers).agg(F.count(F.lit(1)).alias("n_peers"), F.median("value").alias("centre"))
    placed = values.join(centres, peers)
    spreads = placed.groupBy(*peers).agg(F.median(F.abs(F.col("value") - F.col("centre"))).alias("spread"))
    deviation = F.try_divide(F.col("value") - F.col("centre"), F.col("spread"))
    return placed.join(spreads, peers).select(
        "unit_id", "day", "feature", "model_code", "n_peers", "value", "centre", deviation.alias("deviation")
    )


def value_ranges(field: DataFrame, training: DataFrame, groups: list[str]) -> DataFrame:
    """What counts alone tell about the drift of each group and feature.

    Both inputs hold cells (``feature``, ``bucket``, ``value``). For each bucket with
    field rows: the rows of both inputs before it (``seen``, ``learnt``) and in it
    (``n_seen``, ``n_learnt``), the largest difference at any bucket's ends
    (``known``), and the most that the difference can be inside (``most``)."""
    place = ["feature", "bucket"]
    seen = field.groupBy(*groups, *place).agg(F.count(F.lit(1)).alias("n_seen"))
    learnt = training.groupBy(*place).agg(F.count(F.lit(1)).alias("n_learnt"))
    learnt = learnt.unionByName(seen.select(*place, F.lit(0).cast("long").alias("n_learnt")))
    learnt = learnt.groupBy(*place).agg(F.sum("n_learnt").alias("n_learnt"))
    one, many = Window.partitionBy("feature"), Window.partitionBy(*groups, "feature")
    before = lambda rows, n: F.sum(n).over(rows.orderBy("bucket")) - F.col(n)
    learnt = learnt.select("*", before(one, "n_learnt").alias("learnt"), F.sum("n_learnt").over(one).alias("n_training"))
    ranges = seen.select("*", before(many, "n_seen").alias("seen"), F.sum("n_seen").over(many).alias("n_field"))
    ranges = ranges.join(learnt, place)
    starts, ends = ("seen", "learnt"), (F.col("seen") + F.col("n_seen"), F.col("learnt") + F.col("n_learnt"))
    at_ends = F.greatest(F.abs(_apart(*starts)), F.abs(_apart(*ends)))
    inside = F.greatest(_apart(ends[0], "learnt"), -_apart("seen", ends[1]))
    return ranges.select("*", F.max(at_ends).over(many).alias("known"), inside.alias("most"))


def _apart(seen: Column | str, learnt: Column | str) -> Column:
    """The share of the field rows less that of the training rows."""
    seen, learnt = (F.col(c) if isinstance(c, str) else c for c in (seen, learnt))
    return seen / F.col("n_field") - F.try_divide(learnt, F.col("n_training"))


def distribution_drift(field: DataFrame, training: DataFrame, groups: list[str], names: list[str]) -> DataFrame:
    """Largest difference between the cumulative shares of each group's ``field``
    rows and of all ``training`` rows (the Kolmogorov-Smirnov distance), for each
    feature of ``names``; NULL without training rows.

    Rows are counted by value range first. Single values are compared only in the few
    ranges where the difference can exceed what the counts at their ends show, so
    most values are never shuffled. Both inputs are read more than once."""
    stats = {r.feature: (r["mean"] or 0.0, r.scale or 1.0) for r in baseline_stats(training, names).collect()}

    def bucket(name: str) -> Column:
        mean, scale = stats[name]
        place = (F.col(name) - F.lit(mean)) / F.lit(scale) * F.lit(50.0)
        return F.floor(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), place)))

    cells = F.array(
        *[F.struct(F.lit(c).alias("feature"), bucket(c).alias("bucket"), F.col(c).alias("value")) for c in names]
    )
    field, training = field.select(*groups, F.inline(cells)), training.select(F.inline(cells))
    # At most a thousand rows for each group and feature.
    ranges = value_ranges(field, training, groups).checkpoint()
    unsure = ranges.where(F.col("most") > F.col("known")).drop("n_seen", "n_learnt", "known", "most")

    place, value = ["feature", "bucket"], ["feature", "bucket", "value"]
    seen = field.join(F.broadcast(unsure), [*groups, *place])
    seen = seen.groupBy(*groups, *value, "seen", "learnt", "n_field", "n_training").agg(F.count(F.lit(1)).alias("n_seen"))
    learnt = training.join(F.broadcast(unsure.select(*place).distinct()), place)
    learnt = learnt.groupBy(*value).agg(F.count(F.lit(1)).alias("n_learnt"))
    # Every field value needs its place among the training values, whether they hold it or not.
    learnt = learnt.unionByName(seen.select(*value, F.lit(0).cast("long").alias("n_learnt")))
    learnt = learnt.groupBy(*value).agg(F.sum("n_learnt").alias("n_learnt"))
    running = lambda n, *keys: F.sum(n).over(Window.partitionBy(*keys, *place).orderBy("value"))
    learnt = learnt.withColumn("_learnt", running("n_learnt"))
    rows = seen.withColumn("_seen", running("n_seen", *groups)).join(learnt, value)
    now = (F.col("seen") + F.col("_seen"), F.col("learnt") + F.col("_learnt"))
    apart = F.greatest(F.abs(_apart(*now)), F.abs(_apart(now[0] - F.col("n_seen"), now[1] - F.col("n_learnt"))))
    inside = rows.groupBy(*groups, "feature").agg(F.max(apart).alias("_inside"))

    drift = ranges.groupBy(*groups, "feature", "n_field", "n_training").agg(F.max("known").alias("_known"))
    return drift.join(inside, [*groups, "feature"], "left").select(
        *groups, "feature", "n_field", "n_training", F.greatest("_known", "_inside").alias("drift")
    )
