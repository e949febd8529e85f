"""Merkle manifest against a tree built in memory. All documents are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from teamload.llm import manifest

ROWS = [(i * 3 % 101, f"text {i}", ("en", "de", None, "é")[i % 7 % 4], "web" if i % 5 else None, i if i % 4 else None) for i in range(90)]
# Odd rows: nulls, empty and very long texts, a repeated row, equal ids, a language of one document.
ROWS += [(None, None, None, None, None), (7, "", "en", "", 0), (7, "é" * 300_000, "en", "x", 1), (7, "", "en", "", 0), (1, "alone", "xx", "x", 5)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def path_of(levels, place):
    """Pairs (sibling, whether it is on the left), from the leaf up."""
    path = []
    for level in levels[:-1]:
        path.append((level[place ^ 1] if place ^ 1 < len(level) else "", place % 2 == 1))
        place //= 2
    return path


def expected(rows, changed):
    def leaf(doc_id, text, lang, source, n_chars):
        fields = (doc_id, source, lang, n_chars, text)
        return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))

    languages = {}
    for row in rows:
        arrived = (*row[:4], row[4] + 1) if row[0] in changed and row[4] is not None else row
        languages.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(*row), leaf(*arrived), row[0]))
    order = sorted(languages, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: levels_above([leaf[2] for leaf in sorted(languages[x])]) for x in order}
    top, found = levels_above([trees[x][-1][0] for x in order]), []
    for number, language in enumerate(order):
        for place, (_, _, digest, arrived, doc_id) in enumerate(sorted(languages[language])):
            path = path_of(trees[language], place) + path_of(top, number)
            root = arrived
            for sibling, left in path:
                root = sha(sibling + root if left else root + sibling)
            subroot, proof = trees[language][-1][0], sha("".join(s for s, _ in path))
            found.append((doc_id, digest, subroot, top[-1][0], proof, root, root == top[-1][0]))
    return sorted(found, key=repr)


def verified(spark, rows, changed=()):
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    n_chars = F.when(F.col("doc_id").isin(*changed), F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    received = F.struct("doc_id", "source", "lang", n_chars.alias("n_chars"), "text")
    # Columns with names that the operator uses itself.
    return manifest.verified_documents(documents.withColumns({"received": received, "place": F.lit("x"), "path": F.lit(1)}))


@pytest.mark.parametrize("levels", [3, 8])
def test_manifest_equals_a_tree_in_memory(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    found = sorted((tuple(r) for r in verified(spark, ROWS, (7, 9, 33)).collect()), key=repr)
    assert found == expected(ROWS, (7, 9, 33))
    assert {r[0] for r in found if not r[-1]} == {r[0] for r in ROWS if r[0] in (7, 9, 33) and r[4] is not None}


def test_manifest_of_one_document_and_of_none(spark):
    row = verified(spark, ROWS[:1]).collect()[0]
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == sha("") and row.verified
    assert verified(spark, ROWS[:0]).count() == 0
