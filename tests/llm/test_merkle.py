"""Proofs and roots against a plain recursive version, on made-up rows."""

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from valuecast.llm.merkle import check_documents, folded, with_proofs


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves, run):
    """The root, and for each leaf its siblings at each level."""
    if len(leaves) < 2:
        return leaves[0], [[] for _ in leaves]
    runs = [leaves[i:i + run] for i in range(0, len(leaves), run)]
    root, upper = _tree([_hash(*r) for r in runs], run)
    return root, [[r[:k] + r[k + 1:]] + upper[i] for i, r in enumerate(runs) for k in range(len(r))]


def _expected(rows, run):
    groups = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"], r["leaf"])):
        groups.setdefault(row["lang"], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([r["leaf"] for r in groups[g]], run) for g in order}
    root, tops = _tree([trees[g][0] for g in order], run)
    return [(row["doc_id"], row["leaf"], trees[g][0], root, [s for level in below + top for s in level])
            for g, top in zip(order, tops) for row, below in zip(groups[g], trees[g][1])]


@pytest.mark.parametrize("run, rows", [(8, 600), (2, 70), (3, 1)])
def test_proofs_equal_a_plain_tree(spark, run, rows):
    langs = ["en", "é", "z", None, "", "en", "en"]
    data = [{"doc_id": i * 7 % 1000, "lang": langs[i % 7] if i < rows - 1 else "lone", "leaf": _hash(str(i)), "root": "mine"}
            for i in range(rows)]
    data += data[:2] if rows > 1 else []
    found = with_proofs(spark.createDataFrame(data, "doc_id long, lang string, leaf string, root string").repartition(5),
                        "lang", "doc_id", "leaf", run)
    got = found.select("doc_id", "leaf", "subroot", "root", F.expr("flatten(proof.siblings)"),
                       folded(F.col("leaf"), F.col("proof")).alias("again")).collect()
    assert sorted(tuple(row)[:5] for row in got) == sorted(_expected(data, run))
    assert all(row.again == row.root for row in got)


def test_changed_documents_are_noticed(spark, tmp_path):
    texts = [None, "", "lower case", "Upper Case É", "x" * 200_000 + "Y"]
    rows = [(i, texts[i % 5], [None, "en", "de"][i % 3], "web" if i % 4 else None, i if i % 2 else None) for i in range(90)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    expected = {row[0]: row for row in _expected(
        [{"doc_id": i, "lang": lang, "leaf": _leaf(i, source, lang, n, text)} for i, text, lang, source, n in rows], 8)}
    for row in check_documents(spark, str(tmp_path)).collect():
        _, leaf, subroot, root, siblings = expected[row.doc_id]
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == (leaf, subroot, root, _hash(*siblings))
        text = texts[row.doc_id % 5]
        touched = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and text not in (None, "", "lower case")
        assert row.verified == (not touched) and (row.folded_root == root) == row.verified
    empty = with_proofs(spark.createDataFrame([], "doc_id long, lang string, leaf string"), "lang", "doc_id", "leaf")
    assert empty.count() == 0 and empty.columns[-3:] == ["subroot", "root", "proof"]
