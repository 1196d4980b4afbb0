"""A trie of conversations: what they share from their first turn on, and what caching it would save.

Each distinct start of a conversation is a node, from the root, which is the start of all, to
whole conversations.  A node is named by its depth and the smallest ``conv_id`` among
its members, the conversations that start with it.

Sums over subtrees come from a centroid decomposition of the parent-edge forest.  A round
splits every large component at its centroid: the nodes that hold more than half of the
component's turns are a path from the top, and the deepest of them is the centroid.  The sum of
what lies below is added to that path, and each child of the centroid becomes the top of a
component of its own.  The number of rounds grows with the logarithm of the number of turns, however
deep the trie is.  Components that fit into a task are summed there.

Turns are ordered by ``turn``, null first, then by a hash of what they say.  A null role or
text is empty.  Rows without a ``conv_id`` belong to no conversation and are left out.  No
conversations give no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.sizing import checked_broadcast
from skyledger.plans.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Turns that a component may hold to be summed in one task.
TASK_TURNS = 1 << 16
#: Ids that are written together before they are hashed.
IDS_TOGETHER = 8192

_TOP = ["top_conv", "top_depth"]


def conversation_starts(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every conversation's path through the trie, and the nodes.

    The path has a row for each turn: ``conv``, ``depth``, ``length`` (the conversation's turns), ``node`` and ``parent``
    (smallest members).  A node's key is made of hashes of its turns, each with its place, so a
    running aggregate finds the keys of all starts of a conversation of any length.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv"), "turn", *[F.xxhash64(F.lit(i), *said).alias(f"said{i}") for i in (0, 1)],
        F.regexp_count(said[1], F.lit(WORD)).cast("bigint").alias("words"))
    whole = Window.partitionBy("conv")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "said0", "said1")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("bigint")).withColumn("length", F.count(F.lit(1)).over(whole))
    keys = ["depth", "key0", "key1"]
    starts = rows.select("conv", "depth", "length", "words", *[
        F.bit_xor(F.xxhash64("depth", f"said{i}")).over(order).alias(f"key{i}") for i in (0, 1)])
    starts = materialize(starts, "conversation-starts")
    nodes = starts.groupBy(*keys).agg(F.min("conv").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("node_words"),
                                      F.sum(F.col("length") - F.col("depth") + 1).alias("turns"))
    root = conversations.agg(F.min("conv").alias("node"), F.count(F.lit(1)).alias("n_convs")).filter("node is not null")
    root = root.crossJoin(starts.agg(F.count(F.lit(1)).alias("all_turns")))  # one row and one row
    first = checked_broadcast(root.select(F.col("node").alias("root"), F.lit(1).alias("depth")))
    above = F.lag("node").over(whole.orderBy("depth"))
    paths = starts.drop("words").join(nodes, keys).drop("key0", "key1").withColumn("parent", above)
    paths = paths.join(first, "depth", "left").withColumn("parent", F.coalesce("parent", "root")).drop("root")
    paths = materialize(paths, "conversation-paths")
    owned = paths.filter("conv = node").select("conv", "depth", "parent", "n_convs", "node_words", "turns")
    top = root.select(F.col("node").alias("conv"), F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("bigint").alias("parent"), "n_convs",
                      F.lit(0).cast("bigint").alias("node_words"), (F.col("all_turns") + F.col("n_convs")).alias("turns"))
    return paths, owned.unionByName(top)


def _sums(values: list[str], within: Column | None = None) -> list[Column]:
    return [F.sum(F.when(within, F.col(v)) if within is not None else F.col(v)).alias(f"sum_{v}") for v in values]


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str], task_turns: int = TASK_TURNS) -> DataFrame:
    """``nodes`` with every one of ``values`` replaced by its sum over the node's subtree.

    ``nodes`` has ``conv``, ``depth``, ``parent``, ``turns`` (how many turns its members have from here on) and whole-number ``values``.
    """
    columns = nodes.columns
    root = nodes.filter("depth = 0").select(F.col("conv").alias("top_conv"), F.col("turns").alias("total"))
    state = nodes.join(checked_broadcast(root)).withColumn("top_depth", F.lit(0).cast("bigint"))
    state = materialize(state.withColumns({f"more_{v}": F.lit(0).cast("bigint") for v in values}), "trie-components")
    small, done = [state.filter(F.col("total") <= task_turns)], []
    while not (large := state.filter(F.col("total") > task_turns)).isEmpty():
        # At most all turns / task_turns components are large, and each has one centroid.
        heavy = 2 * F.col("turns") > F.col("total")
        centroids = large.filter(heavy).groupBy(*_TOP).agg(F.max(F.struct("depth", "conv", "turns")).alias("centroid"))
        centroids = checked_broadcast(materialize(centroids, "trie-centroids"))
        steps = paths.select(F.col("conv").alias("member"), F.col("depth").alias("step"), F.col("node").alias("child"), F.col("parent").alias("child_parent"))
        split = large.join(centroids, _TOP)
        split = split.join(steps, (F.col("conv") == F.col("member")) & (F.col("step") == F.col("centroid.depth") + 1) & (F.col("step") <= F.col("depth")), "left")
        is_centroid = (F.col("depth") == F.col("centroid.depth")) & (F.col("conv") == F.col("centroid.conv"))
        place = (F.when(is_centroid, "centroid").when(F.col("child_parent") == F.col("centroid.conv"), "below")
                 .when(heavy, "path").otherwise("beside"))
        split = materialize(split.select(*state.columns, "centroid", "child", place.alias("place")), "trie-split")
        below = split.filter("place in ('centroid', 'below')").groupBy(*_TOP).agg(
            *_sums(values), *[F.sum(F.when(F.col("place") == "centroid", F.col(v))).alias(f"own_{v}") for v in values])
        split = split.join(checked_broadcast(materialize(below, "trie-sums")), _TOP)
        gained = {f"more_{v}": F.col(f"more_{v}") + F.when(F.col("place") == "path", F.col(f"sum_{v}")).when(
            F.col("place") == "centroid", F.col(f"sum_{v}") - F.col(f"own_{v}")).otherwise(0) for v in values}
        split = split.withColumns(gained)
        done.append(split.filter("place = 'centroid'").select(*state.columns))
        above = split.filter("place in ('path', 'beside')").withColumns({
            "turns": F.col("turns") - F.when(F.col("place") == "path", F.col("centroid.turns")).otherwise(0),
            "total": F.col("total") - F.col("centroid.turns")}).select(*state.columns)
        under = split.filter("place = 'below'").withColumns({"top_conv": F.col("child"), "top_depth": F.col("centroid.depth") + 1}).drop("total")
        # Only large components need to know their total.
        totals = under.filter((F.col("conv") == F.col("top_conv")) & (F.col("depth") == F.col("top_depth")) & (F.col("turns") > task_turns))
        totals = checked_broadcast(totals.select(*_TOP, F.col("turns").alias("total")))
        under = under.join(totals, _TOP, "left").withColumn("total", F.coalesce("total", F.lit(0).cast("bigint"))).select(*state.columns)
        state = materialize(above.unionByName(under), "trie-components")
        small.append(state.filter(F.col("total") <= task_turns))
    left = small[0]
    for more in small[1:]:
        left = left.unionByName(more)
    columns_in = [*_TOP, *columns, *[f"more_{v}" for v in values]]
    schema = left.select(*columns_in).schema
    summed = (left.select(*columns_in).repartition(*_TOP).sortWithinPartitions(*_TOP, F.col("depth").desc())
              .mapInArrow(_sum_components(values), schema))
    for more in done:
        summed = summed.unionByName(more.select(*columns_in).withColumns({v: F.col(v) + F.col(f"more_{v}") for v in values}))
    return summed.select(*columns)


def _sum_components(values: list[str]):
    """Sum whole components, which come one after another with their deepest nodes first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, open_ = None, {}
        for batch in batches:
            keys = zip(*[batch[c].to_pylist() for c in (*_TOP, "conv", "depth", "parent")])
            own = zip(*[batch[v].to_pylist() for v in values])
            out = []
            for (top_conv, top_depth, conv, depth, parent), mine in zip(keys, own):
                if top != (top_conv, top_depth):
                    top, open_ = (top_conv, top_depth), {}
                mine = [a + b for a, b in zip(mine, open_.pop((conv, depth), (0,) * len(mine)))]
                out.append(mine)
                if depth > top_depth:
                    open_[parent, depth - 1] = [a + b for a, b in zip(mine, open_.get((parent, depth - 1), (0,) * len(mine)))]
            sums = dict(zip(values, zip(*out)))
            for v in values if out else ():
                more = batch[f"more_{v}"].to_pylist()
                sums[v] = pa.array([a + b for a, b in zip(sums[v], more)], pa.int64())
            yield pa.record_batch([sums.get(n, batch[n]) for n in batch.schema.names], schema=batch.schema)

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each run of rows ``(node, depth, ids)``; a run can go on in the next batch."""
    key, state = None, None
    for batch in batches:
        out = []
        for node, depth, ids in zip(*[batch[c].to_pylist() for c in ("node", "depth", "ids")]):
            if key == (node, depth):
                state.update(b"," + ids.encode())
                continue
            if key:
                out.append((*key, state.hexdigest()))
            key, state = (node, depth), sha256(ids.encode())
        if out:
            yield _digest_batch(out)
    if key:
        yield _digest_batch([(*key, state.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))], ["conv", "depth", "ends_sha256"])


def _ends(paths: DataFrame, turnless: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in order.

    Ids are first joined in slices, so a start with very many copies leaves few rows to hash in order.
    """
    ends = paths.filter("depth = length").select("node", "depth", "conv").unionByName(turnless)
    part = F.floor(F.col("conv") / F.lit(IDS_TOGETHER)).alias("part")
    slices = ends.groupBy("node", "depth", part).agg(F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    return (slices.repartition("node", "depth").sortWithinPartitions("node", "depth", "part").select("node", "depth", "ids")
            .mapInArrow(_digests, "conv bigint, depth bigint, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row for each distinct start of a conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` can list more ids, of conversations without a turn.
    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children
    in the subtree), ``saved_tokens`` (words that need no second reading if each node of the subtree is read once) and
    ``ends_sha256`` (of the ids of members that end here).
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    ids = materialize(ids.filter("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv")).distinct(), "conversation-ids")
    paths, nodes = conversation_starts(turns, ids)
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, ["conv", "depth"], "left").select(
        "conv", "depth", "parent", "turns", "n_convs", F.coalesce("n_children", F.lit(0).cast("bigint")).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("node_words")).alias("saved_tokens"))
    summed = subtree_sums(nodes, paths, ["n_leaves", "saved_tokens"], task_turns)
    root = checked_broadcast(ids.agg(F.min("conv").alias("node")).filter("node is not null"))
    turnless = ids.join(paths.select("conv").distinct(), "conv", "left_anti").join(root).select("node", F.lit(0).cast("bigint").alias("depth"), "conv")
    return summed.join(_ends(paths, turnless), ["conv", "depth"], "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
