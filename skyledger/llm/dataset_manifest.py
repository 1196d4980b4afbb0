"""A Merkle manifest of a dataset: one root digest for all rows, and proofs for each of them.

Rows are leaves.  The leaves of each group (a language, say) stand in key order; every
eight consecutive nodes become a parent, the last ones also if they are fewer, until one
node is left, the group's root.  The groups' roots become the manifest's root in the same way.
A digest is SHA-256 in lower-case hex, over the children's digests as text.

The text of a digest is one block of SHA-256, so a parent can keep a copy of the hash state
before each child's place.  To see what a changed leaf would make of the root, ``fold``
resumes the state before it with the new digest and the siblings to its right only, and
does the same in each parent above.

Trees are built in blocks of up to 4,096 nodes, the roots of blocks form the next tier, and
so on; each block is one group of bounded size, whatever the size of a language.  On the way
down, a block gets the nodes beside its path to the root, a few hundred bytes for each level.

A null in any column is hashed as ``-``.  A null group comes first.  Rows are ordered by key, null
first, then by digest, so repeated rows have places side by side.  No rows give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.sizing import checked_broadcast
from skyledger.plans.storage import materialize, shared_dir

FANOUT = 8
#: Levels of the tree that one task builds at once.
BLOCK_LEVELS = 4


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and the value; ``-`` for a null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


class Parent:
    """A node with its children's digests and copies of the hash state before each of them."""

    def __init__(self, children: list[str]):
        self.children, self.states, state = children, [], sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def with_child(self, place: int, digest: str) -> str:
        """The parent's digest if the child at ``place`` had ``digest``."""
        state = self.states[place].copy()
        state.update("".join([digest, *self.children[place + 1:]]).encode())
        return state.hexdigest()

    def siblings(self, place: int) -> str:
        return "".join(self.children[:place] + self.children[place + 1:])


def parents_above(nodes: list[str], levels: int) -> list[list[Parent]]:
    """The parents on each of so many levels above ``nodes``."""
    out = []
    for _ in range(levels):
        out.append([Parent(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [p.digest for p in out[-1]]
    return out


def levels_over(nodes: int) -> int:
    """Levels between so many nodes and their root; none for a single node."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def fold(digest: str, place: int, levels: list[list[Parent]]) -> str:
    """What the top of ``levels`` becomes if the node at ``place`` below them has ``digest``."""
    for level in levels:
        digest, place = level[place // FANOUT].with_child(place % FANOUT, digest), place // FANOUT
    return digest


def _in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, each row's place in its group from 0, and ``total``, the group's rows.

    Rows are sorted by ranges and written; a place is the row's number in its range and the
    rows of its group in the ranges before.  So no group passes through one task.
    """
    rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = materialize(rows.withColumn("number", F.monotonically_increasing_id()), "manifest-order")
    rows = rows.withColumn("range", F.shiftright("number", 33))
    counts = rows.groupBy(group, "range").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("rows"))
    groups = Window.partitionBy(group)
    # One row for each range and group that meet.
    counts = counts.select(F.col(group).alias("of"), F.col("range").alias("part"), "first", F.sum("rows").over(groups).alias("total"),
                           (F.sum("rows").over(groups.orderBy("range")) - F.col("rows")).alias("before"))
    return (rows.join(counts, (F.col("range") == F.col("part")) & F.col(group).eqNullSafe(F.col("of")))
            .withColumn("place", F.col("number") - F.col("first") + F.col("before")).drop("number", "range", "of", "part", "first", "before"))


def _blocks(nodes: DataFrame, block_levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / F.lit(FANOUT ** block_levels)))


def _levels_in(nodes: pa.Table, block_levels: int) -> list[list[Parent]]:
    """The parents above a block's nodes, which come in order."""
    return parents_above(nodes["digest"].to_pylist(), min(block_levels, levels_over(nodes["total"][0].as_py())))


def _top_digest(nodes: pa.Table, levels: list[list[Parent]]) -> str:
    return levels[-1][0].digest if levels else nodes["digest"][0].as_py()


_NODE = "tree string, place bigint, total bigint, digest string"


class _Path:
    """The parents between a block's root and the top of the whole tree, read from text.

    Each level is ``place:digests``, the place of the path's node and the digests of its run; commas join the levels.
    """

    def __init__(self, written: str):
        levels = [x.split(":") for x in written.split(",") if x]
        self.steps = [(int(place), Parent([run[i:i + 64] for i in range(0, len(run), 64)])) for place, run in levels]
        self.siblings = "".join(parent.siblings(place) for place, parent in self.steps)

    def fold(self, digest: str) -> str:
        for place, parent in self.steps:
            digest = parent.with_child(place, digest)
        return digest


def _each_block(nodes: DataFrame, paths: DataFrame, work: Callable[[pa.Table, list, str], pa.Table], schema: str, block_levels: int) -> DataFrame:
    """Call ``work`` with each block's nodes, the levels above them in the block and the path from there."""

    def both(nodes: pa.Table, path: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        return work(nodes, _levels_in(nodes, block_levels), path["path"][0].as_py())

    return _blocks(nodes, block_levels).groupBy("tree", "block").cogroup(paths.groupBy("tree", "place")).applyInArrow(both, schema)


def _paths_of(nodes: pa.Table, levels: list[list[Parent]], above: str) -> pa.Table:
    """Each node's own path: its runs in the block, then the block's path."""
    out = []
    for i in range(len(nodes)):
        steps = [f"{i // FANOUT ** k % FANOUT}:{''.join(level[i // FANOUT ** (k + 1)].children)}" for k, level in enumerate(levels)]
        out.append(",".join([*steps, above] if above else steps))
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "digest": nodes["digest"], "path": pa.array(out, pa.string())})


def _tiers(nodes: DataFrame, block_levels: int) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of those roots' blocks, until each tree has one node."""

    def root(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        blocks = -(-nodes["total"][0].as_py() // FANOUT ** block_levels)
        return pa.table({"tree": nodes["tree"][:1], "place": nodes["block"][:1], "total": pa.array([blocks], pa.int64()),
                         "digest": pa.array([_top_digest(nodes, _levels_in(nodes, block_levels))])})

    tiers = [nodes.select("tree", "place", "total", "digest")]
    while tiers[-1].agg(F.max("total").alias("n")).first()["n"] not in (None, 1):
        roots = _blocks(tiers[-1], block_levels).groupBy("tree", "block").applyInArrow(root, _NODE)
        tiers.append(materialize(roots, "manifest-tier"))
    return tiers


def _down(tiers: list[DataFrame], paths: DataFrame, block_levels: int) -> DataFrame:
    """From the paths of each tree's root, those of all nodes on the tier above the lowest."""
    for nodes in reversed(tiers[1:-1]):
        paths = materialize(_each_block(nodes, paths, _paths_of, "tree string, place bigint, digest string, path string", block_levels), "manifest-paths")
    return paths


def verify(rows: DataFrame, columns: list[str], received: dict[str, Column] | None = None, group: str = "lang", key: str = "doc_id",
           block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``rows`` and, for each row, whether what was received of it still gives the root.

    ``columns`` are hashed, ``group`` divides the rows and ``key`` orders them.  ``received`` has the values
    of columns as they came in, where they may differ.  Returns the key as ``doc_id``, ``leaf``, ``subroot``
    (of the group), ``root``, ``proof_sha256`` (of all siblings on the way to the root), ``folded_root`` (from the
    received row and these siblings), ``verified`` and ``n_levels``.
    """
    received = received or {}
    shared_dir(rows.sparkSession)  # Places are only lasting once the order is written.
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                         F.col(key).cast("bigint").alias("doc_id"), row_digest(columns).alias("digest"),
                         row_digest([received.get(c, c) for c in columns]).alias("received"))
    leaves = _in_order(leaves, "tree", ["doc_id", "digest", "received"])
    tiers = _tiers(leaves, block_levels)
    subroots = tiers[-1].select("tree", "digest")
    # The groups' roots are the nodes of a last tree, in the order of their names; null is the empty name.
    top = _in_order(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", ["name"])
    tops = _tiers(top, block_levels)
    start = materialize(tops[-1].select("tree", "place", "digest", F.lit("").alias("path")), "manifest-start")

    def named(nodes: pa.Table, levels: list[list[Parent]], above: str) -> pa.Table:
        own = _paths_of(nodes, levels, above)
        root = _Path(above).fold(_top_digest(nodes, levels))
        return pa.table({"tree": nodes["name"], "place": pa.array([0] * len(own), pa.int64()), "path": own["path"],
                         "subroot": nodes["digest"], "root": pa.array([root] * len(own))})

    paths = materialize(_each_block(top, _down(tops, start, block_levels), named,
                                    "tree string, place bigint, path string, subroot string, root string", block_levels), "manifest-groups")
    known = checked_broadcast(paths.select("tree", "subroot", "root"))

    def proofs(nodes: pa.Table, levels: list[list[Parent]], above: str) -> pa.Table:
        path = _Path(above)
        hashes, folded = [], []
        for i, digest in enumerate(nodes["received"].to_pylist()):
            inner = "".join([level[i // FANOUT ** (k + 1)].siblings(i // FANOUT ** k % FANOUT) for k, level in enumerate(levels)])
            hashes.append(sha256((inner + path.siblings).encode()).hexdigest())
            folded.append(path.fold(fold(digest, i, levels)))
        return pa.table({"tree": nodes["tree"], "doc_id": nodes["doc_id"], "leaf": nodes["digest"], "proof_sha256": pa.array(hashes, pa.string()),
                         "folded_root": pa.array(folded, pa.string()), "n_levels": pa.array([len(levels) + len(path.steps)] * len(nodes), pa.int32())})

    done = _each_block(leaves, _down(tiers, paths.select("tree", "place", "path"), block_levels), proofs,
                       "tree string, doc_id bigint, leaf string, proof_sha256 string, folded_root string, n_levels int", block_levels)
    return (done.join(known, "tree").withColumn("verified", F.col("folded_root") == F.col("root"))
            .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "n_levels"))
