"""Merkle manifest of a data set by time-forward processing.

Every row is a leaf, a tree stands over each group of rows and one more over
the trees.  Nodes are labelled so that parents follow their children.  Digests
are messages to the parent's label: a priority queue hands each node those of
its children, and the node sends on its own.  A sweep back over the labels
then gives every node the siblings above it, which are its proof.

Spark's shuffle is the queue's external part: it brings 512 neighbouring
leaves, three levels of a tree, to one task, and what they send upwards to the
next round, which has 512 times fewer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.llm.common import runs_in_tasks, stored
from thermoflow.llm.ranks import numbered

FAN = 8
# Levels that one run of neighbours spans, and how many nodes it has at its foot.
LEVELS = 3
RUN = FAN ** LEVELS
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 (hex) of the values, each as its UTF-8 length, a colon and itself, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by its ``proof``; equals the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One SHA-256 over all siblings of a proof, from the leaf's up to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def height(size: int) -> int:
    """Levels above the foot of a run whose tree has ``size`` nodes there."""
    return next((levels for levels in range(LEVELS) if FAN ** levels >= size), LEVELS)


def node_digests(foot: list[str], levels: int) -> tuple[list[str], list[range]]:
    """Digests of all nodes of one run by label, and the labels of each inner node's children."""
    widths = [len(foot)]
    for _ in range(levels):
        widths.append(-(-widths[-1] // FAN))
    # Labels rise level by level; parents lists the label that each node sends to.
    starts = [sum(widths[:level]) for level in range(levels + 2)]
    parents = [starts[level + 1] + at // FAN for level in range(levels) for at in range(widths[level])]
    digests = foot + [""] * (starts[-1] - len(foot))
    queue = [(parents[label], label) for label in range(len(foot))] if levels else []
    heapq.heapify(queue)
    children = []
    while queue:
        node, first = queue[0]
        last = first
        while queue and queue[0][0] == node:
            last = heapq.heappop(queue)[1]
        children.append(range(first, last + 1))
        digests[node] = sha256("".join(digests[first:last + 1]).encode()).hexdigest()
        if node < len(parents):
            heapq.heappush(queue, (parents[node], node))
    return digests, children


def proofs_below(foot: list[str], levels: int, above: list[dict]) -> list[list[dict]]:
    """The proof of every node at a run's foot, given that of its top."""
    digests, children = node_digests(foot, levels)
    proofs: list[list[dict]] = [[]] * (len(digests) - 1) + [above]
    for node in range(len(digests) - 1, len(foot) - 1, -1):
        below = children[node - len(foot)]
        for label in below:
            step = {"before": "".join(digests[below.start:label]), "after": "".join(digests[label + 1:below.stop])}
            proofs[label] = [step, *proofs[node]]
    return proofs[:len(foot)]


def runs_of(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree``, ``place``, ``size``, ``digest``, ``id``, ``claimed``) as rows of at most 512 neighbours."""
    return nodes.groupBy("tree", F.expr(f"place div {RUN}").alias("run")).agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("place", "digest", "id", "claimed"))).alias("nodes"))


def tops(runs: DataFrame) -> DataFrame:
    """The node at the top of every run, placed in its tree's next round."""
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = batch.column("size").to_pylist(), []
            for row, size in enumerate(sizes):
                found.append(node_digests(batch.column("digests")[row].as_py(), height(size))[0][-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("tree"), batch.column("run"), pa.array([-(-s // RUN) for s in sizes], pa.int64()),
                 pa.array(found, pa.string())], ["tree", "place", "size", "digest"])

    return runs.select("tree", "run", "size", F.col("nodes.digest").alias("digests")).mapInArrow(
        work, "tree string, place long, size long, digest string").withColumns(
        {"id": F.lit(None).cast("long"), "claimed": F.lit(None).cast("string")})


def swept_up(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All rounds of runs from the leaves to the roots, and the root of every tree (``tree``, ``digest``)."""
    rounds = []
    while True:
        rounds.append(stored(runs_of(nodes), "manifest-runs"))
        nodes = tops(rounds[-1])
        if (rounds[-1].agg(F.max("size")).first()[0] or 0) <= RUN:
            return rounds, stored(nodes.select("tree", "digest"), "manifest-roots")


def swept_down(rounds: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """Deliver the roots' ``proofs`` (``tree``, ``subroot``, ``proof``) to the leaves of their trees."""
    @runs_in_tasks
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                nodes = one.column("nodes").flatten()
                place, digest, key, claimed = nodes.flatten()
                found = proofs_below(digest.to_pylist(), height(one.column("size")[0].as_py()), one.column("proof")[0].as_py())
                same = pa.array([0] * len(nodes))
                yield pa.RecordBatch.from_arrays(
                    [one.column("tree").take(same), place, key, digest, claimed, one.column("subroot").take(same),
                     pa.array(found, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))],
                    ["tree", "place", "id", "leaf", "claimed", "subroot", "proof"])

    proofs = proofs.withColumn("run", F.lit(0).cast("long"))
    for runs in reversed(rounds):
        nodes = runs.join(proofs.select("tree", "run", "subroot", "proof"), ["tree", "run"]).mapInArrow(
            work, f"tree string, place long, id long, leaf string, claimed string, subroot string, proof {PROOF}")
        proofs = nodes.withColumnRenamed("place", "run")
    return nodes


def manifest(docs: DataFrame, leaf: Column, claimed: Column | None = None, id_col: str = "doc_id",
             tree_col: str = "lang") -> DataFrame:
    """Digests and proofs for every row of ``docs``.

    ``leaf`` is the row's digest (see :func:`leaf_digest`).  Rows with equal
    ``tree_col`` form a tree in the order of their ids, nulls first and equal
    ids by digest; the trees' roots form the last tree in the order of that
    column's UTF-8 bytes, null first.  Every 8 neighbours become their joint
    digest until one node is left, so a lone row is its own root.  Returns
    ``id``, ``leaf``, ``claimed`` (the digest to check, by default the leaf),
    ``subroot``, ``root`` and ``proof``: per level the digests before and after.
    An empty table has no rows in its manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(id_col).cast("long").alias("id"), leaf.alias("digest"),
                         (leaf if claimed is None else claimed).alias("claimed"))
    rounds, subroots = swept_up(numbered(leaves, "tree", ["id", "digest"]))
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("claimed"), "digest", F.lit(None).cast("long").alias("id"))
    upper, roots = swept_up(numbered(named, "tree", ["claimed"]))
    root = roots.first()
    whole = roots.select("tree", F.lit(None).cast("string").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    proofs = swept_down(upper, whole).select(F.col("claimed").alias("tree"), F.col("leaf").alias("subroot"), "proof")
    return swept_down(rounds, proofs).select(
        "id", "leaf", "claimed", "subroot", F.lit(root and root.digest).alias("root"), "proof")
