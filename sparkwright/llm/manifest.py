"""Merkle manifest of a dataset: one root digest, and for every document the proof that it belongs.

Documents are leaves in the order of their ids, one tree per language. Eight consecutive nodes
have a parent whose digest covers theirs. Conditional aggregates spread the children of each
parent into eight slot columns: the columns together are what the parent hashes, and those
without a node's own column are its siblings. Every level has an eighth of the rows of the one
below, so the work above the leaves is small, and a language that holds most documents is
spread over as many tasks as any other.

A proof is the list of steps from a leaf to the root, each with the siblings before and after.
Whoever holds the root can check one document with its proof alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.operators.joins import broadcast_if_small
from sparkwright.operators.ranking import global_row_number
from sparkwright.session import cut_lineage

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_STEPS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined ``parts`` as lower-case hex; nulls are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(values: dict[str, Column] | None = None) -> Column:
    """Digest of a document's fields, each with its length in bytes so that none can run into the next.

    ``values`` replaces single fields, for instance by those of a received copy.
    """
    texts = [(values or {}).get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def recomputed_root(leaf: Column, path: Column) -> Column:
    """Root that follows from ``leaf`` and the siblings on its ``path``."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["before"], below, step["after"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level and left to right."""
    return digest(F.concat_ws("", F.transform(path, lambda step: F.concat(step["before"], step["after"]))))


def _slots() -> list[Column]:
    return [F.col(f"slot{k}") for k in range(FANOUT)]


def _parents(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """One row per ``FANOUT`` consecutive ``nodes`` (tree, place, size, digest, and ``kept`` columns).

    ``size`` is the number of nodes of the tree on this level. A tree that has come down to one
    node keeps it as it is.
    """
    child = F.struct("digest", *kept)
    slots = [F.max(F.when(F.col("place") % FANOUT == k, child)).alias(f"slot{k}") for k in range(FANOUT)]
    spread = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), "size").agg(*slots)
    joined = digest(*[slot["digest"] for slot in _slots()])
    return spread.withColumn("digest", F.when(F.col("size") == 1, F.col("slot0")["digest"]).otherwise(joined))


def _levels(nodes: DataFrame, largest: int, kept: list[str]) -> list[DataFrame]:
    """Parents of ``nodes``, their parents and so on, until each tree has one node."""
    levels = []
    while not levels or largest > 1:
        levels.append(cut_lineage(_parents(nodes, [] if levels else kept)))
        nodes = levels[-1].select("tree", "place", F.ceil(F.col("size") / FANOUT).alias("size"), "digest")
        largest = -(-largest // FANOUT)
    return levels


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes below ``levels`` with their ``path``, given that of each tree's last node in ``tops`` (tree, path, ...)."""
    carried = [name for name in tops.columns if name != "tree"]
    above = tops.withColumn("place", F.lit(0).cast("bigint"))
    for parents in reversed(levels):
        slots = _slots()
        siblings = [F.struct(F.concat_ws("", *[s["digest"] for s in slots[:k]]).alias("before"),
                             F.concat_ws("", *[s["digest"] for s in slots[k + 1:]]).alias("after")) for k in range(FANOUT)]
        children = F.array(*[F.struct((F.col("place") * FANOUT + k).alias("place"), slot.alias("node"), siblings[k].alias("step"))
                             for k, slot in enumerate(slots)])
        rows = parents.drop("digest").join(above, ["tree", "place"]).select(
            "tree", "size", *carried, F.explode(F.filter(children, lambda c: c["node"].isNotNull())).alias("child"))
        step = F.when(F.col("size") > 1, F.array("child.step")).otherwise(F.array().cast(NO_STEPS))
        above = rows.select("tree", "child.place", "child.node", *[c for c in carried if c not in ("path", "node")],
                            F.concat(step, "path").alias("path"))
        carried = [name for name in above.columns if name not in ("tree", "place", "node")]
    return above


def manifest(docs: DataFrame, copy: dict[str, Column] | None = None) -> DataFrame:
    """Digest, tree root, root and proof path of every document.

    Columns: doc_id, leaf, copy_leaf, subroot, root, path. ``copy`` names fields of a received copy
    that stand in the same row; ``copy_leaf`` is the digest of the document with these fields
    and equals ``leaf`` when nothing changed. Null fields have a mark of their own, rows
    without a language form the first tree, repeated rows are leaves of their own beside each
    other, an empty table gives no rows, and other columns are ignored.
    """
    leaves = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "lang", row_digest().alias("digest"),
                         row_digest(copy).alias("copy_leaf"))
    placed = global_row_number(leaves, ["lang", "doc_id", "digest"], "place")
    trees = cut_lineage(placed.groupBy("lang").agg(F.min("place").alias("tree"), F.count("*").alias("size")))
    widest = trees.agg(F.max("size")).first()[0]
    if not widest:
        return leaves.select("doc_id", F.col("digest").alias("leaf"), "copy_leaf", F.lit("").alias("subroot"), F.lit("").alias("root"),
                             F.array().cast(NO_STEPS).alias("path"))
    known = trees.select(F.col("lang").alias("_lang"), "tree", "size")
    nodes = (placed.join(broadcast_if_small(known), F.col("lang").eqNullSafe(F.col("_lang")))
             .select("tree", (F.col("place") - F.col("tree")).alias("place"), "size", "digest", "doc_id", "copy_leaf"))
    levels = _levels(nodes, widest, ["doc_id", "copy_leaf"])

    # The last node of each tree is a leaf of the tree above them, in the order of the languages.
    count = trees.count()
    ranked = global_row_number(levels[-1].select(F.col("tree").alias("below"), "digest"), ["below"], "place")
    subroots = ranked.select(F.lit(0).cast("bigint").alias("tree"), (F.col("place") - 1).alias("place"), F.lit(count).cast("bigint").alias("size"),
                             "digest", "below")
    upper = _levels(subroots, count, ["below"])
    root = upper[-1].select("tree", F.array().cast(NO_STEPS).alias("path"), F.col("digest").alias("root"))
    tops = _paths(upper, root).select(F.col("node.below").alias("tree"), "path", F.col("node.digest").alias("subroot"), "root")
    return _paths(levels, tops).select("node.doc_id", F.col("node.digest").alias("leaf"), "node.copy_leaf", "subroot", "root", "path")


def verified_documents(docs: DataFrame, copy: dict[str, Column]) -> DataFrame:
    """Check a received copy of every document against the manifest of ``docs``.

    Returned are doc_id, leaf, subroot, root, proof_sha256 (digest of the siblings on the path),
    folded_root (what the copy and these siblings give) and verified. Odd rows are treated as
    in ``manifest``.
    """
    folded = manifest(docs, copy).withColumn("folded_root", recomputed_root(F.col("copy_leaf"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
