"""Merkle manifests against trees built level by level, on rows made up here."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from smogwatch.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root of a tree and, per leaf, the digests before and after its own on every level."""
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    proofs = [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append((digest_text(run[:i]), digest_text(run[i + 1:])))
        nodes = [(digest(digest_text(run)), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0][0], proofs


def digest_text(nodes):
    return "".join(node for node, _ in nodes)


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 63, 64, 65, 500, 512])
def test_log_places_follow_from_subtree_sizes(leaves):
    digests = [str(i) for i in range(leaves)]
    levels = manifest.levels_above(leaves)
    log = manifest.complete_nodes(digests, levels)
    nodes = digests
    for level in range(levels + 1):
        assert [log[place] for place in manifest.log_places(leaves, level, levels)] == nodes
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    assert log[-1] == tree(digests)[0]


def test_proofs_lead_to_the_root_of_all_groups(spark):
    rng = random.Random(7)
    rows = [(i, None if i % 11 == 0 else rng.choice("aaaaaaé"), rng.choice(("Text", "é", "", None))) for i in range(1500)]
    copies = [(*row, "changed" if row[0] % 5 == 0 else row[2]) for row in rows]
    rng.shuffle(copies)
    docs = spark.createDataFrame(copies, "id long, kind string, body string, copy string")
    found = {row.id: row for row in manifest.check_copies(
        docs, ["id", "kind", "body"], {"body": "copy"}, "kind", "id").collect()}

    def leaf(*values):
        return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in values))

    kinds = sorted({row[1] for row in rows}, key=lambda kind: (kind is not None, (kind or "").encode()))
    groups = [[row for row in rows if row[1] == kind] for kind in kinds]
    trees = [tree([leaf(*row) for row in group]) for group in groups]
    root, above = tree([subroot for subroot, _ in trees])
    assert len(found) == len(rows)
    for group, (subroot, proofs), upper in zip(groups, trees, above):
        for row, proof in zip(group, proofs):
            mine = found[row[0]]
            assert (mine.leaf, mine.subroot, mine.root) == (leaf(*row), subroot, root)
            assert [tuple(step) for step in mine.proof] == proof + upper
            assert mine.verified == (row[0] % 5 > 0)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, None), (None, None, None), (1, None, "x")], "id long, kind string, body string")
    found = manifest.check_copies(docs, ["id", "body"], {}, "kind", "id").collect()
    assert len(found) == 3 and all(row.verified for row in found)
    alone = manifest.check_copies(docs.where("id = 1"), ["id", "body"], {}, "kind", "id").first()
    assert alone.leaf == alone.subroot == alone.root == digest("1:1", "1:x") and alone.proof == []
    assert manifest.check_copies(docs.limit(0), ["id", "body"], {}, "kind", "id").count() == 0
