import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.llm import manifest
from hirelens.llm.manifest import addresses, build_manifest, check_rows, record_digest


def digest_of(*values):
    return sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


def tree_of(leaves):
    """The top of a tree and the siblings of each leaf, in plain Python."""
    siblings, where = [""] * len(leaves), list(range(len(leaves)))
    while len(leaves) > 1:
        for i, at in enumerate(where):
            run = at // 16 * 16
            siblings[i] += "".join(leaves[run:at] + leaves[at + 1:run + 16])
            where[i] = at // 16
        leaves = [sha256("".join(leaves[i:i + 16]).encode()).hexdigest() for i in range(0, len(leaves), 16)]
    return leaves[0], siblings


@pytest.mark.parametrize("depths", [1, 2, 3, 4])
def test_layout_gives_each_node_a_place_and_keeps_lower_trees_in_one_piece(depths):
    rows = [addresses(depths, depth, np.arange(16 ** depth)) for depth in range(depths)]
    assert sorted(np.concatenate(rows)) == list(range(sum(16 ** d for d in range(depths))))
    if depths == 4:
        # The second tree below the upper half: its root, then its sixteen leaves.
        assert rows[2][1] == 17 + 17 and rows[3][16:32].tolist() == list(range(35, 51))


@pytest.mark.parametrize("levels", [1, 3])
def test_matches_a_plain_tree_and_finds_changed_rows(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)  # small blocks give several tiers
    rng = random.Random(levels)
    sizes = {None: 1, "": 17, "a": 300, "B": 16, "é": 2} | {f"s{i}": 1 for i in range(14)}
    rows = [(name, i if i % 40 else None, rng.choice([None, "", "text", "Text " * 9])) for name, n in sizes.items()
            for i in range(n)]
    rows += rows[20:25]
    data = spark.createDataFrame(rows, "source string, doc_id long, text string").selectExpr("*", "'x' as row", "1 as tree")
    changed = F.when(F.col("text") == "text", record_digest("doc_id", F.upper("text"))).otherwise(record_digest("doc_id", "text"))
    data = data.withColumns({"leaf": record_digest("doc_id", "text"), "found": changed})
    leaves = build_manifest(data, str(tmp_path / "manifest"), "source", "doc_id", "leaf", "found")
    got = check_rows(leaves, str(tmp_path / "manifest"), "found").collect()

    trees = {}
    for name in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(((i is not None, i or 0, digest_of(i, t), t) for s, i, t in rows if s == name), key=lambda r: r[:3])
        trees[name] = own, *tree_of([r[2] for r in own])
    root, above = tree_of([top for _, top, _ in trees.values()])
    expected = []
    for (name, (own, top, siblings)), rest in zip(trees.items(), above, strict=True):
        expected += [(name, i if known else None, leaf, top, root, sha256((way + rest).encode()).hexdigest(), text != "text")
                     for (known, i, leaf, text), way in zip(own, siblings, strict=True)]
    assert sorted(map(str, expected)) == sorted(
        str((r.source, r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.verified)) for r in got)
    assert all((r.folded_root == root) == r.verified for r in got)


def test_missing_digests_single_rows_and_empty_tables(spark, tmp_path):
    one = spark.createDataFrame([("a", 1)], "source string, doc_id long").withColumn("leaf", record_digest("doc_id"))
    leaves = build_manifest(one, str(tmp_path / "one"), "source", "doc_id", "leaf")
    row = check_rows(leaves.withColumn("none", F.lit(None).cast("string")), str(tmp_path / "one"), "none").first()
    assert (row.subroot, row.root, row.folded_root, row.verified) == (digest_of(1), digest_of(1), None, False)
    assert row.proof == sha256(b"").hexdigest()
    none = build_manifest(one.limit(0), str(tmp_path / "none"), "source", "doc_id", "leaf")
    assert check_rows(none, str(tmp_path / "none"), "leaf").collect() == []
