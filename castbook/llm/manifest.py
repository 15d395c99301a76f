"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf, the digest of its fields. The leaves of a group, in order of
their ids, are hashed in runs of ARITY until one node is left, the group's subroot;
the subroots, in order of the groups, are hashed likewise into the root. A row's
proof is the nodes that stand beside its path. With them anyone can fold the row's
leaf up to the root, and a changed row ends elsewhere.

A tree is cut into superblocks of SUPERBLOCK neighbouring nodes. Each is reduced by
itself, and what is left is cut again, so no task sees more than one superblock.
Then the trees are walked down: a superblock's nodes meet, in one cogroup, the nodes
beside the superblock's own path, and leave with the whole path.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castbook.llm.common import column_type, table
from castbook.sources.shared import RoundTables

ARITY = 8
LEVELS = 3
SUPERBLOCK = ARITY**LEVELS
PATH = "path array<struct<at: int, beside: array<string>>>"


def digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value: Column) -> Column:
    """A field's part of a leaf: its size in bytes, a colon and the value, or a dash for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def placed(nodes: DataFrame, rounds: RoundTables, order: list[str]) -> DataFrame:
    """``nodes`` with ``place``, the row's number from 0 in its ``tree`` by ``order``,
    and ``size``, the number of rows of the tree.

    Rows are sorted across all tasks and numbered from the counts of the parts
    before them, so no task numbers a whole tree.
    """
    names = nodes.columns
    part, number = F.shiftright("number", 33), F.col("number")
    rows = rounds.keep_forever(nodes.orderBy("tree", *order).withColumn("number", F.monotonically_increasing_id()), f"sorted-{'-'.join(order)}")
    counts = rows.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("number").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("tree", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    counts = rounds.keep_forever(counts, f"parts-{'-'.join(order)}")
    return rows.withColumn("part", part).join(counts, ["tree", "part"]).select(*names, (number - F.col("first") + F.col("before")).alias("place"), "size")


def superblock() -> Column:
    return F.floor(F.col("place") / SUPERBLOCK)


def levels_of(nodes: list[str], whole: bool) -> list[list[str]]:
    """The nodes of each level, up to the last one. ``whole``: they are all of their
    tree, which ends as soon as one is left; else they are reduced LEVELS times."""
    found = [nodes]
    while len(found[-1]) > 1 if whole else len(found) <= LEVELS:
        found.append([digest(found[-1][i : i + ARITY]) for i in range(0, len(found[-1]), ARITY)])
    return found


def path_of(levels: list[list[str]], at: int) -> list[dict]:
    """What stands beside the path of the node ``at`` in each run, and the node's place there."""
    found = []
    for nodes in levels[:-1]:
        first = at // ARITY * ARITY
        run = nodes[first : first + ARITY]
        found.append({"at": at - first, "beside": run[: at - first] + run[at - first + 1 :]})
        at //= ARITY
    return found


def fold(node: str, path: list[dict]) -> str:
    """The root that ``node`` leads to by its ``path``."""
    for step in path:
        node = digest([*step["beside"][: step["at"]], node, *step["beside"][step["at"] :]])
    return node


def reduced(nodes: DataFrame) -> DataFrame:
    """(tree, place, size, node): each superblock of ``nodes`` as one node of the next table."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        top = levels_of(block.sort_values("place")["node"].tolist(), size <= SUPERBLOCK)[-1][0]
        return pd.DataFrame({"tree": [block["tree"].iloc[0]], "place": [block["place"].iloc[0] // SUPERBLOCK], "size": [-(-size // SUPERBLOCK)], "node": [top]})

    return nodes.groupBy("tree", superblock()).applyInPandas(reduce, f"tree {column_type(nodes, 'tree')}, place long, size long, node string")


def climbed(nodes: DataFrame, rounds: RoundTables, name: str) -> list[DataFrame]:
    """``nodes`` and the tables of superblocks above them, up to one node for each tree."""
    found = [nodes]
    while not found[-1].where("size > 1").isEmpty():
        found.append(rounds.keep_forever(reduced(found[-1].select("tree", "place", "size", "node")), f"{name}-{len(found)}"))
    return found


def joined_paths(block: pd.DataFrame, above: pd.DataFrame) -> list[list[dict]]:
    """The whole path of each node of a superblock, in order of ``block``, from the path of the superblock."""
    levels = levels_of(block["node"].tolist(), int(block["size"].iloc[0]) <= SUPERBLOCK)
    beyond = [{"at": int(s["at"]), "beside": list(s["beside"])} for s in above["path"].iloc[0]]
    return [path_of(levels, i) + beyond for i in range(len(block))]


def with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, place, node, path) of ``nodes``; ``above`` has the paths of their superblocks."""

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        return block[["tree", "place", "node"]].assign(path=joined_paths(block, above))

    return nodes.groupBy("tree", superblock()).cogroup(above.groupBy("tree", "place")).applyInPandas(
        join, f"tree {column_type(nodes, 'tree')}, place long, node string, {PATH}")


def build_manifest(docs: DataFrame, id_col: str, group_col: str, original: Column, present: Column | None = None) -> DataFrame:
    """For each row of ``docs``: id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``original`` is the leaf that goes into the manifest (see :func:`leaf`) and
    ``present`` the leaf of the row as it is found now, the same by default. The row
    is ``verified`` if its present leaf folds to the root. proof_sha256 digests the
    proof, its nodes in order from the leaf up. Leaves are ordered by id, null first,
    then by digest, so rows that repeat an id have a fixed order; a null group is one
    of its own and comes first. An empty table gives no rows.
    """
    rounds = RoundTables(docs.sparkSession, "manifest")
    found = original if present is None else present
    # A group's tree is named by its value after a sign, which keeps the order and tells null from empty text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), original.alias("node"), found.alias("found"))
    leaves = placed(rounds.keep_forever(leaves, "leaves"), rounds, ["id", "node", "found"])
    groups = climbed(leaves, rounds, "group")
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    tops = rounds.keep_forever(placed(tops, rounds, ["name"]), "subroots")
    roots = climbed(tops, rounds, "root")
    root = roots[-1].select("node").first()
    root = root.node if root else ""

    # Down again: first to the subroots, then through each group's superblocks.
    nothing = F.array().cast(PATH.split(" ", 1)[1])
    above = roots[-1].select("tree", "place", "node", nothing.alias("path"))
    for i, nodes in enumerate(reversed(roots[:-1])):
        above = rounds.keep_forever(with_paths(nodes, above), f"root-path-{i}")
    names = tops.select("place", "name", F.col("node").alias("subroot"))
    above = above.join(names, "place").select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "subroot", "path")
    subroots = rounds.keep_forever(above.select("tree", "subroot"), "groups")
    for i, nodes in enumerate(reversed(groups[1:-1])):
        above = rounds.keep_forever(with_paths(nodes, above), f"group-path-{i}")

    def finish(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        paths = joined_paths(block, above)
        return pd.DataFrame({
            "tree": block["tree"], "id": block["id"], "leaf": block["node"],
            "proof_sha256": [digest([node for step in path for node in step["beside"]]) for path in paths],
            "folded_root": [fold(node, path) for node, path in zip(block["found"], paths, strict=True)]})

    # In a group of one row the leaf is the subroot, and stands where the superblocks of others do.
    proofs = leaves.groupBy("tree", superblock()).cogroup(above.groupBy("tree", "place")).applyInPandas(
        finish, f"tree string, id {column_type(leaves, 'id')}, leaf string, proof_sha256 string, folded_root string")
    return proofs.join(subroots, "tree").select(
        F.col("id").alias(id_col), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def verified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, by language, checked against a copy in which a
    third of the texts, chosen by a hash of their ids, are in lower case."""
    docs = table(spark, sf_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    return build_manifest(docs, "doc_id", "lang", leaf(*fields, F.col("text")), leaf(*fields, changed))
