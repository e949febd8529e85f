"""The corpus pipeline from documents to packed pieces, and the benchmark search in it against plain code."""

import re
from collections import Counter, defaultdict

import corpus_pipeline
from teamload.llm.decontamination import decontamination_job


def words(text):
    """Words as the benchmark search takes them: ASCII letters and digits, and everything beyond ASCII."""
    lower = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_benchmark_search_equals_plain_search(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words(item.text)
        for i in range(max(len(w) - 9, min(len(w), 1))):
            windows[tuple(w[i : i + 10])].add(item.item_id)
    sizes = {len(w) for w in windows}
    want = {}
    for doc in spark.read.parquet(f"{folder}/documents.parquet").collect():
        w, hit, items = words(doc.text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                found = windows.get(tuple(w[i : i + size]))
                if found:
                    hit.update(range(i, i + size))
                    items |= found
        want[doc.doc_id] = (len(w), len(hit), len(items), bool(hit))
    rows = decontamination_job(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in rows} == want
    assert any(r.contaminated for r in rows)


def test_stages_keep_columns_and_pieces_are_whole(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == before.columns, name
            assert docs.join(before, "doc_id", "left_anti").isEmpty()
            kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and kept[-1] > kept[0] / 2
    pieces = defaultdict(list)
    for p in docs.collect():
        pieces[p.doc_id].append((p.start, p.length, p.doc_tokens))
    assert len(pieces) == before.select("doc_id").distinct().count()
    for parts in pieces.values():
        ends = Counter(start + length for start, length, _ in parts)
        assert {start for start, _, _ in parts} == {0, *ends} - {parts[0][2]} and max(ends) == parts[0][2]
