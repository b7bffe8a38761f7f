import hashlib

import pytest
from pyspark.sql import functions as F

from sparkwright.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """Root of ``nodes`` and each node's siblings (before, after) from bottom to top."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    paths[i].append(("".join(nodes[run.start:k]), "".join(nodes[k + 1:run.stop])))
        members = [[i for k in run for i in members[k]] for run in runs]
        nodes = [sha("".join(nodes[run.start:run.stop])) for run in runs]
    return nodes[0], paths


def plain_manifest(rows):
    by_lang = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        by_lang.setdefault(row[2], []).append(row)
    trees = [plain_tree([plain_leaf(r) for r in members]) for members in by_lang.values()]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    return {row[0]: (plain_leaf(row), subroot, root, path + top)
            for members, (subroot, paths), top in zip(by_lang.values(), trees, tops) for row, path in zip(members, paths)}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {None: 1, "de": 8, "en": 65, "é": 2}, {f"l{k:02}": 1 + k % 3 for k in range(11)}])
def test_manifest_equals_plain_trees(spark, sizes):
    rows, number = [], 0
    for lang, count in sizes.items():
        for _ in range(count):
            number += 7
            rows.append((number, None if number % 2 else "web", lang, None if number % 3 else number, f"Straße {number}" if number % 5 else None))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    copy = {"text": F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))}
    made = {r.doc_id: r for r in manifest.manifest(docs, copy).collect()}
    want = plain_manifest(rows)
    assert made.keys() == want.keys()
    for doc_id, (leaf, subroot, root, path) in want.items():
        row = made[doc_id]
        assert (row.leaf, row.subroot, row.root, [tuple(step) for step in row.path]) == (leaf, subroot, root, path)
    changed = {r[0] for r in rows if r[0] % 4 == 0 and r[4] is not None}
    checked = manifest.verified_documents(docs, copy).collect()
    assert {r.doc_id for r in checked if not r.verified} == changed
    for r in checked:
        assert r.proof_sha256 == sha("".join(before + after for before, after in want[r.doc_id][3]))


def test_fields_cannot_run_into_each_other(spark):
    rows = [(1, "ab", "c", 1, "x"), (1, "a", "bc", 1, "x"), (1, None, "-", 1, "x"), (1, "-", None, 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert docs.select(manifest.row_digest()).distinct().count() == 4


def test_odd_rows(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None, None, "s"), (3, "a", "en", 1, "x", "s"), (3, "a", "en", 1, "x", "s"), (3, "b", "en", 1, "x", "s")]
    docs = spark.createDataFrame(rows, SCHEMA + ", size string")
    made = manifest.verified_documents(docs, {}).collect()
    assert len(made) == 4 and all(r.verified for r in made) and len({r.root for r in made}) == 1
