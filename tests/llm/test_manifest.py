"""The manifest's digests and proofs against a tree built in plain code, on rows made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from goldleaf.llm.merkle import folded, manifest, row_digest, siblings_text

SCHEMA = "doc_id long, text string, source string, leaf string, tree int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves, arity):
    """The root, and for each leaf the digests before and after it on every level."""
    proofs, level = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), arity):
            run = level[at : at + arity]
            for j, (_, members) in enumerate(run):
                for i in members:
                    proofs[i].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1 :])))
            above.append((sha("".join(d for d, _ in run)), [i for _, members in run for i in members]))
        level = above
    return level[0][0], proofs


def plain_manifest(rows, arity):
    by_source = {}
    for doc, text, source, *_ in rows:
        by_source.setdefault(source, []).append((doc is not None, doc or 0, plain_leaf((doc, text)), doc))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for _, _, leaf, _ in sorted(by_source[s], key=lambda r: r[:3])], arity) for s in order]
    root, upper = plain_tree([subroot for subroot, _ in trees], arity)
    out = []
    for source, (subroot, proofs), more in zip(order, trees, upper, strict=True):
        for (_, _, leaf, doc), proof in zip(sorted(by_source[source], key=lambda r: r[:3]), proofs, strict=True):
            out.append((doc, leaf, subroot, root, tuple(proof + more)))
    return out


def made(n):
    """One source with most rows, one with a single row, one without a name; repeated rows and ids, and rows without id."""
    rows = [(i, f"text {i} é", None if i % 11 == 0 else "lone" if i == 1 else f"s{i % 7 // 5}", "x", 1) for i in range(n)]
    return [*rows, (3, None, "s0", "x", 1), (3, "", "s0", "x", 1), (3, "", "s0", "x", 1), (None, "a", "s0", "x", 1), (None, None, "Z", None, None), (2**62, "z" * 100_000, "é", "x", 1)]


@pytest.mark.parametrize("arity", [2, 3, 16])
def test_digests_and_proofs_are_those_of_a_plain_tree(spark, arity):
    rows = made(150)
    found = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["doc_id", "text"], arity=arity)
    got = [(r.doc_id, r.leaf, r.subroot, r.root, tuple((s.before, s.after) for s in r.proof)) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(plain_manifest(rows, arity), key=repr)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.createDataFrame(made(60), SCHEMA)
    other = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = manifest(docs, ["doc_id", "text"], keep={"tree": row_digest([docs["doc_id"], other]), "changed": F.coalesce(other != docs["text"], F.lit(False))})
    for r in found.select("changed", "root", folded(F.col("tree"), F.col("proof")).alias("again"), siblings_text(F.col("proof")).alias("siblings")).collect():
        assert (r.again != r.root) == r.changed
        assert len(r.siblings) % 64 == 0


def test_tables_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(None, None, None, None, None)], SCHEMA)
    row = manifest(one, ["text"]).first()
    assert row.leaf == row.subroot == row.root == sha("-") and row.proof == []
    assert manifest(one.where("false"), ["text"]).count() == 0
