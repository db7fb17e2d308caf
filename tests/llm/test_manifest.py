"""The Merkle manifest against one built node by node."""

import hashlib

from pyspark.sql import functions as F

from chatlens.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _top(digests, paths):
    """The top digest; ``paths`` gets the siblings above each leaf."""
    owners = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        for i, members in enumerate(owners):
            run = digests[i // 16 * 16:i // 16 * 16 + 16]
            for leaf in members:
                paths[leaf].append((run[:i % 16], run[i % 16 + 1:]))
        digests = [_hash(*digests[i:i + 16]) for i in range(0, len(digests), 16)]
        owners = [sum(owners[i:i + 16], []) for i in range(0, len(owners), 16)]
    return digests[0]


def test_manifest_equals_one_built_by_hand(spark, monkeypatch):
    monkeypatch.setattr(manifest, "NODES_PER_WINDOW", 32)
    sizes = {None: 1, "": 16, "a": 17, "b": 300, "é": 33, "ü😀": 2}
    rows = [(None if i == 3 else i // 2 if source == "a" else i, [f"Text {i} É", None, ""][i % 3], None, source, i)
            for source, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5)
    found = manifest.verify_texts(docs.withColumn("received_text", F.when(F.col("n_chars") % 4 > 0, F.col("text"))))
    by_leaf = {(r.subroot, r.leaf): r for r in found.collect()}
    assert len(by_leaf) == len(rows)

    trees = []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0], _leaf(*r)))
        paths = [[] for _ in own]
        trees.append((own, paths, _top([_leaf(*r) for r in own], paths)))
    above = [[] for _ in trees]
    root = _top([subroot for *_, subroot in trees], above)
    for (own, paths, subroot), upper in zip(trees, above, strict=True):
        for row, path in zip(own, paths, strict=True):
            got = by_leaf[subroot, _leaf(*row)]
            assert got.root == root and got.doc_id == row[0]
            assert got.proof_sha256 == _hash(*[s for left, right in path + upper for s in left + right])
            assert got.verified == (got.folded_root == root) == (row[4] % 4 > 0 or row[1] is None)


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "x", "en", "s", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    row = manifest.build_manifest(docs).first()
    assert row.leaf == row.subroot == row.root and row.path == []
    assert manifest.build_manifest(docs.limit(0)).count() == 0
