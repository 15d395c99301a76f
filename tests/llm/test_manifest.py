"""The manifest against a direct computation of all trees and proofs."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from castbook.llm import manifest


def h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def up(nodes):
    """All levels of a tree, and for each first node what stands before and after its path."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        runs = [level[i : i + 8] for i in range(0, len(level), 8)]
        for k, place in enumerate(at):
            run = runs[place // 8]
            paths[k].append((run[: place % 8], run[place % 8 + 1 :]))
            at[k] = place // 8
        level = [h(run) for run in runs]
    return level[0], paths


def leaf(values):
    return h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def expected(rows, present):
    """{(id, leaf): (subroot, root, proof, folded root)}; ``rows`` are (id, group, text)."""
    groups = {}
    for row, now in zip(rows, present, strict=True):
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row), leaf(now)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g]), *up([r[2] for r in sorted(groups[g])])) for g in names}
    root, above = up([trees[g][1] for g in names])
    found = []
    for g, beyond in zip(names, above, strict=True):
        leaves, subroot, paths = trees[g]
        for (known, doc, node, now), path in zip(leaves, paths, strict=True):
            folded = now
            for before, after in path + beyond:
                folded = h([*before, folded, *after])
            proof = h(n for before, after in path + beyond for n in [*before, *after])
            found.append((doc if known else None, node, subroot, root, proof, folded, folded == root))
    return sorted(found, key=str)


def check(spark, rows):
    present = [(i, g, t.lower() if t and i is not None and i % 3 == 0 else t) for i, g, t in rows]
    docs = spark.createDataFrame([(*r, p[2], "x") for r, p in zip(rows, present, strict=True)], "doc_id long, lang string, text string, now string, leaf string").repartition(5)
    fields = [F.col("doc_id"), F.col("lang")]
    got = manifest.build_manifest(docs, "doc_id", "lang", manifest.leaf(*fields, F.col("text")), manifest.leaf(*fields, F.col("now")))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, present)


def test_manifest_of_groups_of_all_sizes(spark):
    """One group fills several superblocks, its last run is short, and others are a lone row or one run."""
    rng = random.Random(1)
    rows = [(i, "en", rng.choice(["Ab", "c", "", "É long text " * 9, None])) for i in range(1, 1100)]
    rows += [(5000 + i, "de", "Text") for i in range(8)] + [(6000, None, "A"), (6001, "", "A"), (None, "fr", "B"), (7, "en", "again")]
    rows += [(7000 + i, f"g{i}", "x") for i in range(9)]
    rng.shuffle(rows)
    check(spark, rows)


@pytest.mark.parametrize("n", [1, 2, 9, 512, 513])
def test_manifest_of_one_group(spark, n):
    check(spark, [(i, "en", f"T{i}") for i in range(n)])


def test_manifest_with_more_groups_than_a_superblock(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "SUPERBLOCK", 8)
    check(spark, [(i, f"g{i % 70}", f"T{i}") for i in range(300)])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.build_manifest(docs, "doc_id", "lang", manifest.leaf(F.col("text"))).count() == 0


def test_documents_by_language(spark, small_tables):
    """Only texts whose ids are divisible by 3 in their hash, and that hold capitals, fail."""
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    got = manifest.verified_documents(spark, small_tables).join(docs, "doc_id")
    wrong = (F.crc32(F.col("doc_id").cast("string")) % 3 == 0) & F.coalesce(F.col("text").rlike("[A-Z]"), F.lit(False))
    assert got.where(F.col("verified") == wrong).count() == 0 and got.count() == docs.count()
