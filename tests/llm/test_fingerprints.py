"""SimHash groups against all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from teamload.llm import fingerprints

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def simhash(text):
    words = WORD.findall((text or "").translate(LOWER))
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def flipped(value, count, rng):
    for bit in rng.sample(range(64), count):
        value ^= 1 << bit
    return value


def smallest_linked(ids, prints):
    """Smallest id that each document is linked to, from all pairs."""
    group = dict(zip(ids, ids))
    for _ in ids:
        for a, x in zip(ids, prints):
            group[a] = min(group[b] for b, y in zip(ids, prints) if (x ^ y).bit_count() <= 4)
    return group


def test_close_fingerprints_share_a_key():
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(3000)] + [0, 2**64 - 1]
    others = [flipped(p, rng.randint(0, 4), rng) for p in prints]
    pairs = [set(zip(*(x.tolist() for x in fingerprints.fingerprint_keys(np.array(p, np.uint64))))) for p in (prints, others)]
    assert {row for _, row in pairs[0] & pairs[1]} == set(range(len(prints)))


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    words = ["".join(rng.choice("abdeiklmnorstuÉ") for _ in range(rng.randint(2, 8))) for _ in range(900)]
    texts = [" ".join(words[at : at + 150]) for at in range(0, 900, 150)]
    texts += [t + f" and {n}" for t in texts[:3] for n in range(6)] + [texts[0].upper(), texts[1].replace(" ", "\n\t")]
    texts += [None, "", " \t", "one", "ONE", "a b c", "a b c d", " ".join(words * 120)]
    rows = [(100 - i, t, "x", 1) for i, t in enumerate(texts)] + [(100, texts[0], "x", 1)]
    # Other columns with names that the operator uses itself.
    documents = spark.createDataFrame(rows, "doc_id long, text string, print string, key long")
    prints = [simhash(r[1]) for r in rows]
    group = smallest_linked([r[0] for r in rows], prints)
    expected = sorted((r[0], p, group[r[0]]) for r, p in zip(rows, prints))
    for bucket in (fingerprints.BUCKET, 2):
        monkeypatch.setattr(fingerprints, "BUCKET", bucket)
        found = fingerprints.fingerprint_groups(documents).collect()
        assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == expected
    assert fingerprints.fingerprint_groups(documents.limit(0)).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BUCKET", 8)
    rng = random.Random(2)
    prints = sorted({flipped(rng.choice((5, 5 << 40)), rng.randint(0, 3), rng) for _ in range(60)})
    rows = spark.createDataFrame([(1, p - 2**64 if p >> 63 else p) for p in prints], "key long, a long")
    links = [(r.a % 2**64, r.b % 2**64) for r in fingerprints.block_links(rows).collect()]
    assert all(a != b for a, b in links)
    group = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert group == smallest_linked(prints, prints)
