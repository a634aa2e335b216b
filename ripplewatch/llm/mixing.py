"""Mix sources into one training order by weights that change over time.

A curriculum gives each source a weight at several times between 0 (start) and
1 (end), linear in between. The integral of a source's weight is its share of
the run, and sets how many words the mix takes from it. Its documents are laid
end to end in a random but fixed order, repeated if the mix needs more words
than the source has. A document stands where the source's cumulative demand
reaches it: inverting the integral of the weight gives its training position.

Everything is DataFrame functions. Running totals go over buckets of documents
first, so a source with a third of all rows is never summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_REPEATS = 2
BUCKET_ROWS = 20_000  # documents summed one after the other by one task
WORD = r"[^\x20\x09-\x0D]+"
ADDED = ["size", "source_size", "target", "taken", "positions"]  # columns of a plan
KNOTS = "array<struct<at:double,weight:double>>"


def cycled_curriculum(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), source: str = "source") -> DataFrame:
    """Weights dealt in turn to the sources by code point, null last.

    Every second source starts at half its weight and ends at one and a half,
    the others the reverse; each keeps its weight on average."""
    ranks = docs.select(F.col(source).alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") % len(weights)).cast("int") + 1)
    start = F.when(F.col("rank") % 2 == 0, 0.5).otherwise(1.5)
    knot = lambda at, factor: F.struct(F.lit(at).cast("double").alias("at"), (weight * factor).alias("weight"))
    return ranks.withColumn("rank", rank).select("source", F.array(knot(0, start), knot(1, 2 - start)).alias("knots"))


def _pieces(knots: Column) -> Column:
    """The curriculum's straight pieces with the weight spent before each."""
    count = F.size(knots)
    ends = F.slice(knots, F.lit(2), F.greatest(count - 1, F.lit(0)))
    pairs = F.arrays_zip(F.slice(knots, F.lit(1), F.greatest(count - 1, F.lit(0))).alias("a"), ends.alias("b"))
    area = lambda p: (p["b"]["at"] - p["a"]["at"]) * (p["a"]["weight"] + p["b"]["weight"]) / 2
    return F.transform(
        pairs,
        lambda p, i: F.struct(
            p["a"]["at"].alias("at"),
            (p["b"]["at"] - p["a"]["at"]).alias("span"),
            p["a"]["weight"].alias("from"),
            p["b"]["weight"].alias("to"),
            F.aggregate(F.slice(pairs, F.lit(1), i), F.lit(0.0), lambda total, q: total + area(q)).alias("before"),
            area(p).alias("area"),
        ),
    )


def _time_of(spent: Column, pieces: Column) -> Column:
    """When the integral of the weight reaches ``spent``: the inverse of a quadratic piece."""
    piece = F.element_at(F.filter(pieces, lambda p: (p["before"] <= spent) & (p["area"] > 0)), -1)
    rest = F.least(spent - piece["before"], piece["area"])
    slope = (piece["to"] - piece["from"]) / piece["span"]
    root = F.sqrt(F.greatest(piece["from"] * piece["from"] + 2 * slope * rest, F.lit(0.0)))
    # 2r / (w + root) solves w*x + slope*x*x/2 = r without dividing by a slope of zero.
    return piece["at"] + F.when(rest > 0, 2 * rest / (piece["from"] + root)).otherwise(0.0)


def source_targets(sizes: DataFrame, curriculum: DataFrame, share: float, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words the mix takes from each source: ``share`` of all words by
    weight, at most ``max_repeats`` times a source's own, the excess going to
    the other sources by weight. ``sizes`` has ``source`` and ``source_size``."""
    known = sizes.join(curriculum.withColumnRenamed("source", "__named"), F.col("source").eqNullSafe(F.col("__named")), "left")
    pieces = F.coalesce(_pieces(F.col("knots").cast(KNOTS)), F.array().cast("array<struct<at:double,span:double,from:double,to:double,before:double,area:double>>"))
    weighed = known.select("source", "source_size", pieces.alias("pieces")).withColumns(
        {
            "weight": F.aggregate("pieces", F.lit(0.0), lambda total, p: total + p["area"]),
            "most": F.col("source_size") * max_repeats,
        }
    )
    # Sources fill up in order of room per weight; the level that the rest can reach is the highest one met.
    order = Window.orderBy(F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).asc_nulls_last(), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = F.when(F.sum("weight").over(after) > 0, left / F.sum("weight").over(after))
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0)))
    return levelled.select("source", "source_size", "weight", "pieces", target.alias("target"))


def _plan(
    docs: DataFrame,
    curriculum: DataFrame,
    share: float = 1.5,
    max_repeats: int = MAX_REPEATS,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> tuple[DataFrame, dict[str, str]]:
    """The plan of a mix, and the names that the columns of ``docs`` have in it:
    names of its own, so that none can clash with what is added."""
    own = {name: f"__own{i}" for i, name in enumerate(docs.columns)}
    docs = docs.toDF(*own.values())
    text, source, doc_id = own[text], own[source], own[doc_id]
    buckets = max(1, -(-docs.count() // BUCKET_ROWS))
    sized = docs.withColumns(
        {
            "size": F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"),
            "__order": F.xxhash64(doc_id, text),
            "__source": F.col(source),
        }
    ).withColumn("__bucket", F.pmod("__order", F.lit(buckets)))
    # A null source is a source of its own; joins need a key that is never null.
    key = F.when(F.col("__source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col("__source").cast("string")))
    sized = sized.withColumn("__source", key)
    sums = sized.groupBy("__source", "__bucket").agg(F.sum("size").alias("words"), F.first(source, True).alias("source")).checkpoint()
    sizes = sums.groupBy("__source").agg(F.sum("words").alias("source_size"), F.first("source", True).alias("source"))
    targets = source_targets(sizes.select("source", "source_size"), curriculum, share, max_repeats)
    targets = targets.withColumn("__source", F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), F.col("source").cast("string"))))
    earlier = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("__source", "__bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("__start"))
    starts = starts.join(targets.drop("source"), "__source")

    inside = Window.partitionBy("__source", "__bucket").orderBy("__order", doc_id, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("__inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["__source", "__bucket"])
    middle = F.col("__start") + F.col("__inside") + F.col("size") / 2
    copies = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: k * F.col("source_size") + middle),
        lambda at: (at < F.col("target")) & (F.col("size") > 0),
    )
    positions = F.transform("__copies", lambda at: _time_of(at / F.col("target") * F.col("weight"), F.col("pieces")))
    planned = placed.withColumn("__copies", copies).withColumns(
        {"taken": F.size("__copies") * F.col("size"), "positions": positions}
    )
    return planned.select(*docs.columns, *ADDED), own


def plan_mix(docs: DataFrame, curriculum: DataFrame, **options) -> DataFrame:
    """All documents with what the mix takes of them.

    Options are ``share`` (of all words, 1.5), ``max_repeats`` (2) and the names of
    the columns ``text``, ``source`` and ``doc_id``. Adds ``size`` (words),
    ``source_size``, ``target`` (words wanted from the source), ``taken`` (words
    taken, repeats counted) and ``positions`` (one training time between 0 and 1
    for each copy taken, possibly none); input columns of those names are replaced,
    all others stay. Documents are taken whole, so a source misses its target by at
    most half a document. A null text has size 0; a document of size 0 is never
    taken. Sources that the curriculum lacks, or gives no weight, have target 0.
    Reruns agree, and equal rows change places with no effect on the result.
    """
    planned, own = _plan(docs, curriculum, **options)
    kept = [F.col(inner).alias(name) for name, inner in own.items() if name.lower() not in ADDED]
    return planned.select(*kept, *ADDED)


def mix_sources(docs: DataFrame, curriculum: DataFrame, **options) -> DataFrame:
    """The training order: a row for each copy that the mix takes, sorted by
    ``position`` over all partitions, with the columns of ``docs``; one named
    ``position`` is replaced. Options are those of ``plan_mix``."""
    planned, own = _plan(docs, curriculum, **options)
    own = {name: inner for name, inner in own.items() if name.lower() != "position"}
    copies = planned.select(*own.values(), F.explode("positions").alias("position"))
    copies = copies.orderBy("position", F.xxhash64(*own.values()))
    return copies.select(*[F.col(inner).alias(name) for name, inner in own.items()], "position")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, in training order: its words, its source's words and
    target, and the words the mix takes of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    planned = plan_mix(docs, cycled_curriculum(docs))
    return planned.drop("text").orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
