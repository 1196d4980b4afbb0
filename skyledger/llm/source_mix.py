"""Mix documents of many sources to target sizes by pivotal dependent rounding.

Every source gets a target size.  Each of its documents is then wanted
``target / source size`` times, usually not a whole number.  The whole part is
taken as is.  The fractions are rounded together: two documents trade chance,
weighted by their sizes, until one of them is surely in or out, so the words
taken stay the same at every trade and each document keeps its fair chance.
Documents trade within small groups, the one left over in each group trades
again in a group of left-overs, and so on up to one per source.  A source thus
ends within one document of its target.

Everything here is DataFrame functions; no group ever holds more than about
``GROUP`` documents, however large a source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.plans.storage import materialize

GROUP = 64
BROADCAST_SOURCES = 10_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   limit: float = 2.0) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``documents`` and its ``target`` size.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all sizes.  No target exceeds ``limit`` times its source's
    size; the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    # One row per source from here on, so one ordered pass over them is small.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1
    sources = (totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
               .withColumn("most", F.col("source_size") * F.lit(float(limit))))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    # Sources fill up in order of room per weight; the first that does not fill sets the size per weight for the rest.
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - full) / open_weight
    return (sources.withColumn("_level", F.when(level <= F.col("most") / F.col("weight"), level))
            .withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size", "documents",
                    F.least("most", F.col("_level") * F.col("weight")).alias("target")))


def _chance(*parts: Column | str) -> Column:
    """A number in [0, 1) that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2**53))


def _trade(state: Column, one: Column) -> Column:
    """Let the document held so far and ``one`` trade chance until one of them is decided."""
    held = state["held"]
    rise = F.least((1 - held["part"]) * held["size"], one["part"] * one["size"])
    fall = F.least(held["part"] * held["size"], (1 - one["part"]) * one["size"])
    up = F.coalesce(_chance(F.lit("trade"), held["key"], one["key"]) < fall / F.nullif(rise + fall, F.lit(0.0)), F.lit(False))
    moved = F.when(up, rise).otherwise(-fall)
    held_done = F.when(up, (1 - held["part"]) * held["size"] <= one["part"] * one["size"]) \
        .otherwise(held["part"] * held["size"] <= (1 - one["part"]) * one["size"])

    def after(x: Column, change: Column) -> Column:
        return F.struct(x["key"].alias("key"), x["size"].alias("size"),
                        F.greatest(F.lit(0.0), F.least(F.lit(1.0), x["part"] + change / x["size"])).alias("part"))

    decided = F.when(held_done, F.struct(held["key"].alias("key"), up.alias("taken"))) \
        .otherwise(F.struct(one["key"].alias("key"), (~up).alias("taken")))
    left = F.when(held_done, after(one, -moved)).otherwise(after(held, moved))
    return F.when(held.isNull(), F.struct(one.alias("held"), state["done"].alias("done"))) \
        .otherwise(F.struct(left.alias("held"), F.array_append(state["done"], decided).alias("done")))


def round_parts(parts: DataFrame, most: int) -> DataFrame:
    """Decide every fraction: ``(source, key, size, part)`` to ``(source, key, taken)``.

    ``most`` is the number of rows of the largest source; it only sets how
    many levels of groups there are.
    """
    item = "struct<key: struct<doc_id: {0}, source: {1}>, size: double, part: double>".format(
        *[f.dataType.simpleString() for f in parts.schema["key"].dataType])
    done = "array<struct<key: struct<doc_id: {0}, source: {1}>, taken: boolean>>".format(
        *[f.dataType.simpleString() for f in parts.schema["key"].dataType])
    results, level = [], 0
    left = parts.select("source", F.struct("key", "size", "part").alias("item"))
    while True:
        groups = -(-most // GROUP)
        traded = (left.groupBy("source", F.pmod(F.xxhash64(F.lit(level), "item.key"), F.lit(groups)).alias("group"))
                  .agg(F.sort_array(F.collect_list(F.struct(F.xxhash64("item.key").alias("order"), "item"))).alias("items"))
                  .select("source", F.aggregate(
                      F.transform("items", lambda x: x["item"]),
                      F.struct(F.lit(None).cast(item).alias("held"), F.array().cast(done).alias("done")),
                      _trade).alias("state")))
        traded = materialize(traded, "mix-groups")
        results.append(traded.select("source", F.explode("state.done").alias("d")).select("source", "d.key", "d.taken"))
        left = traded.select("source", F.col("state.held").alias("item"))
        if groups <= 1:
            break
        most, level = groups, level + 1
    last = left.select("source", "item.key", (_chance(F.lit("last"), "item.key") < F.col("item.part")).alias("taken"))
    for r in results:
        last = last.unionByName(r)
    return last


def mix_plan(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
             limit: float = 2.0) -> DataFrame:
    """How often to take each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``size`` is the document's number of words (0 for a null or empty text) and
    ``taken`` is ``size * copies``.  Rows that repeat a ``doc_id`` within a source are
    taken or left together; a null ``doc_id`` or ``source`` is a value like any other.
    Reruns give the same plan.  Only these columns of ``documents`` are read: ``doc_id``,
    ``source`` and ``text``.
    """
    sizes = materialize(documents.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
                                         .cast("bigint").alias("size")), "mix-sizes")
    targets = materialize(source_targets(sizes, weights, share, limit), "mix-targets")
    found = targets.agg(F.count(F.lit(1)).alias("sources"), F.max("documents").alias("most")).first()
    # Few sources are sent to every task; more are joined by a shuffle.
    targets = F.broadcast(targets) if found["sources"] <= BROADCAST_SOURCES else targets
    wanted = (sizes.join(targets.drop("documents").withColumnRenamed("source", "_source"),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_rate", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
              .withColumn("_whole", F.floor("_rate")))
    parts = (wanted.filter((F.col("size") > 0) & (F.col("_rate") > F.col("_whole")))
             .groupBy("source", F.struct("doc_id", "source").alias("key"))
             .agg(F.sum("size").cast("double").alias("size"), F.first(F.col("_rate") - F.col("_whole")).alias("part")))
    extra = (round_parts(parts, found["most"] or 0).filter("taken")
             .select(F.col("key.doc_id").alias("_id"), F.col("key.source").alias("_source"), "taken"))
    copies = F.col("_whole") + F.coalesce(F.col("taken"), F.lit(False)).cast("int")
    return (wanted.join(extra, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, copies).otherwise(F.lit(0)).cast("int").alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def mix_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: every row of ``documents``, all columns, as many times as the plan takes it."""
    plan = (mix_plan(documents, **settings).filter("copies > 0").groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
            .select(F.struct("doc_id", "source", "copies").alias("_mix")))
    rows = documents.join(plan, documents["doc_id"].eqNullSafe(F.col("_mix.doc_id")) & documents["source"].eqNullSafe(F.col("_mix.source")))
    return (rows.withColumn("_mix", F.explode(F.sequence(F.lit(1), F.col("_mix.copies")))).select(*[documents[c] for c in documents.columns]))
