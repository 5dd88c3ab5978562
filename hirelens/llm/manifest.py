"""A Merkle manifest of a dataset: one digest that vouches for every row, and proofs for single rows.

Rows are the leaves of one tree for each name (a source, say), in order of
their ids. Sixteen neighbouring nodes are hashed into their parent until one is
left, the subroot; the subroots make the leaves of a last tree, whose top is
the root of the dataset. A row is checked by hashing it together with its
siblings on the way up: the result is the root only if nothing has changed.

A tree is stored in blocks of three levels. The block's own tree is laid out
after van Emde Boas: split at half its height, the upper part first, then each
lower part in one piece, and each part again likewise. A node's place follows
from its depth and index by arithmetic alone, and the way from a leaf to the top
stays within a few short stretches, whatever the size of a page or cache line.
The roots of blocks are the leaves of the next tier of blocks, so no task ever
holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.positions import with_position

#: Nodes hashed into one parent, as a power of two, and levels below the root of a block.
FAN_BITS, BLOCK_LEVELS = 4, 3
FAN = 1 << FAN_BITS
#: Characters of a digest.
WIDTH = 64

NODES = "tree bigint, block bigint, levels int, size bigint, n int, digest string, nodes binary"
PATHS = "tree bigint, block bigint, digest string, subroot string, places array<int>, siblings array<string>"
NO_PATH = [(0, 0, None, None, [], [])]
#: What a check adds to a row.
CHECKS = "subroot string, proof string, folded_root string"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a record in lower-case hex: '-' for a null, else byte count, ':' and the value as text."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def build_manifest(rows: DataFrame, path: str, tree_col: str, id_col: str, leaf_col: str, *carried: str) -> DataFrame:
    """Write the manifest of ``rows`` below ``path``; returns its leaves as read from there.

    Leaves have the columns named here, and tree, place and size: the number of
    the row's tree, the row's place in it and the tree's number of rows. Trees
    are ordered by name, rows by id and digest, all with nulls first; a null
    name is a tree of its own. Repeated rows are leaves of their own. ``leaf_col``
    holds the rows' digests (``record_digest``), which are never null, so texts
    of any length stay out of the trees. An empty table has no leaves and no root.
    """
    spark = rows.sparkSession
    named = rows.select(F.struct(tree_col, id_col, leaf_col, *carried).alias("row"), F.col(tree_col).alias("name"),
                        F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"))
    placed = with_position(named, "name", "id", "digest")
    trees = placed.groupBy(F.col("name").alias("tree_name")).agg(F.min("position").alias("start"),
                                                                 F.count("*").alias("size"))
    trees = with_position(trees, "tree_name", out="tree")
    (placed.join(trees, F.col("name").eqNullSafe(F.col("tree_name")))
     .select("row.*", "tree", (F.col("position") - F.col("start")).alias("place"), "size")
     .write.parquet(f"{path}/leaves"))
    leaves = spark.read.parquet(f"{path}/leaves")
    roots = _build(leaves.select("tree", "place", "size", F.col(leaf_col).alias("digest")), f"{path}/trees")
    n = roots.count()
    _build(roots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"),
                        F.lit(n).cast("bigint").alias("size"), "digest"), f"{path}/top")
    return leaves


def check_rows(leaves: DataFrame, path: str, digest_col: str) -> DataFrame:
    """Check digests found later against the manifest at ``path``.

    ``leaves`` are those of the manifest, or some of them, with a digest in
    ``digest_col``. Adds root and subroot; proof, the SHA-256 of the siblings
    on the way from the leaf to the root; folded_root, what the digest and
    these siblings hash to; and verified, whether that is the root. Existing
    columns of these names are replaced. A null digest has no ``folded_root``
    and isn't verified.
    """
    spark = leaves.sparkSession
    top = spark.read.parquet(f"{path}/top")
    highest = top.orderBy(F.desc("tier")).first()
    paths = _with_paths(top, spark.createDataFrame(NO_PATH, PATHS)).mapInArrow(_descend, PATHS).select(
        F.col("block").alias("tree"), F.lit(0).cast("bigint").alias("block"), "digest", F.col("digest").alias("subroot"),
        "places", "siblings")
    blocks = _with_paths(spark.read.parquet(f"{path}/trees"), paths)

    added = ("subroot", "proof", "folded_root")
    rows = leaves.drop(*added, "root", "verified")
    placed = rows.select(F.struct(*rows.columns).alias("row"), "tree", _block("place").alias("block"), "place",
                         F.col(digest_col).alias("digest"))
    row_type = placed.schema["row"].dataType.simpleString()
    checked = placed.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
        _check, f"row {row_type}, {CHECKS}")
    root = F.lit(highest and highest["digest"])
    return checked.select("row.*", *added, root.alias("root"),
                          F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))


# -- blocks -----------------------------------------------------------------------

def _levels() -> Column:
    """Levels of a tree of ``size`` leaves that fall into one block."""
    levels = F.lit(BLOCK_LEVELS)
    for n in range(BLOCK_LEVELS - 1, -1, -1):
        levels = F.when(F.col("size") <= FAN ** n, n).otherwise(levels)
    return levels


def _block(place: str) -> Column:
    return F.call_function("shiftright", F.col(place), _levels() * FAN_BITS)


def _build(nodes: DataFrame, path: str) -> DataFrame:
    """Write the blocks over ``nodes`` tier by tier until each tree has one root; returns the roots."""
    spark, tier = nodes.sparkSession, 0
    while True:
        blocks = nodes.withColumns({"block": _block("place"), "levels": _levels()})
        blocks.groupBy("tree", "block").applyInArrow(_build_block, NODES).write.parquet(f"{path}/tier={tier}")
        roots = spark.read.parquet(f"{path}/tier={tier}").select(
            "tree", F.col("block").alias("place"),
            (F.call_function("shiftright", F.col("size") - 1, F.col("levels") * FAN_BITS) + 1).alias("size"), "digest")
        if not roots.where("size > 1").head(1):
            return roots
        nodes, tier = roots, tier + 1


def addresses(depths: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of a depth lie in the layout of a tree with ``depths`` rows of nodes."""
    if depths == 1:
        return np.zeros_like(index)
    upper = depths // 2
    if depth < upper:
        return addresses(upper, depth, index)
    # The upper part comes first, then the trees that hang below it, one after the other.
    width = FAN ** (depth - upper)
    sizes = [(FAN ** n - 1) // (FAN - 1) for n in (upper, depths - upper)]
    return sizes[0] + index // width * sizes[1] + addresses(depths - upper, depth - upper, index % width)


def _rows_of(levels: int, n: int) -> list[np.ndarray]:
    """The addresses of all nodes of a block with n leaves, by depth."""
    return [addresses(levels + 1, depth, np.arange(-(-n // FAN ** (levels - depth)))) for depth in range(levels + 1)]


def _build_block(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    tree, block, levels, size = (table.column(c)[0].as_py() for c in ("tree", "block", "levels", "size"))
    rows = _rows_of(levels, table.num_rows)
    nodes = np.zeros(max(int(r.max()) for r in rows) + 1, f"S{WIDTH}")
    digests = np.array(table.column("digest").to_pylist(), nodes.dtype)
    nodes[rows[-1]] = digests
    for row in reversed(rows[:-1]):
        text = digests.tobytes()
        digests = np.array([sha256(text[i:i + FAN * WIDTH]).hexdigest() for i in range(0, len(text), FAN * WIDTH)],
                           nodes.dtype)
        nodes[row] = digests
    return pa.table({"tree": [tree], "block": [block], "levels": pa.array([levels], pa.int32()), "size": [size],
                     "n": pa.array([table.num_rows], pa.int32()), "digest": [digests[0].decode()],
                     "nodes": pa.array([nodes.tobytes()], pa.binary())})


# -- ways to the root ---------------------------------------------------------------

def _with_paths(tiers: DataFrame, paths: DataFrame) -> DataFrame:
    """The blocks of the lowest tier with the way from each to the root; ``paths`` are those of the highest."""
    highest = tiers.agg(F.max("tier")).first()[0] or 0
    for tier in range(highest, -1, -1):
        if tier < highest:
            paths = blocks.mapInArrow(_descend, PATHS)
        blocks = tiers.where(F.col("tier") == tier).drop("tier", "digest").join(paths, ["tree", "block"])
    return blocks


def _digests(block: dict) -> list[bytes]:
    """The digests of a block by depth, each row in one piece."""
    nodes = np.frombuffer(block["nodes"], f"S{WIDTH}")
    return [nodes[row].tobytes() for row in _rows_of(block["levels"], block["n"])]


def _way_up(rows: list[bytes], leaf: int) -> Iterator[tuple[int, bytes]]:
    """From a leaf to the top of its block: the place in each run of siblings, and the others of the run."""
    for row in reversed(rows[1:]):
        run = row[leaf // FAN * FAN * WIDTH:(leaf // FAN + 1) * FAN * WIDTH]
        at = leaf % FAN
        yield at, run[:at * WIDTH] + run[(at + 1) * WIDTH:]
        leaf //= FAN


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way to the root for each leaf of each block, which is the root of a block below."""
    schema = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("digest", pa.string()), ("subroot", pa.string()),
                        ("places", pa.list_(pa.int32())), ("siblings", pa.list_(pa.string()))])
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            rows, out = _digests(block), []
            for leaf in range(block["n"]):
                way = list(_way_up(rows, leaf))
                out.append({
                    "tree": block["tree"], "block": (block["block"] << FAN_BITS * block["levels"]) + leaf,
                    "digest": rows[-1][leaf * WIDTH:(leaf + 1) * WIDTH].decode(), "subroot": block["subroot"],
                    "places": [at for at, _ in way] + block["places"],
                    "siblings": [others.decode() for _, others in way] + block["siblings"]})
            yield pa.RecordBatch.from_pylist(out, schema)


def _check(leaves: pa.Table, blocks: pa.Table) -> pa.Table:
    subroots, proofs, folded = [], [], []
    if leaves.num_rows:
        block = blocks.to_pylist()[0]
        rows = _digests(block)
        above = list(zip(block["places"], [s.encode() for s in block["siblings"]], strict=True))
        first = block["block"] << FAN_BITS * block["levels"]
        for place, digest in zip(leaves.column("place").to_pylist(), leaves.column("digest").to_pylist(), strict=True):
            way = [*_way_up(rows, place - first), *above]
            subroots.append(block["subroot"])
            proofs.append(sha256(b"".join(others for _, others in way)).hexdigest())
            for at, others in way if digest is not None else ():
                digest = sha256(others[:at * WIDTH] + digest.encode() + others[at * WIDTH:]).hexdigest()
            folded.append(digest)
    return pa.table({"row": leaves.column("row"), "subroot": pa.array(subroots, pa.string()),
                     "proof": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})
