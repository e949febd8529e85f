"""Exact Jaccard join of documents by their word shingles, as connected groups.

Jaccard distance is a metric, so documents can be joined region by region:

1. A linked pair shares a shingle among the first fifth of either set, in any
   order common to all sets. The order puts frequent shingles last.
2. Every such shingle names a pivot, the smallest of the sets that have it there.
   A set belongs to the regions of all its pivots, so sets near a border are
   replicated and a linked pair always meets in a region. Sets alone are done.
3. A small bitmap of each set gives a lower bound of its distance to others. Sets that
   are too far from all others of a region leave it before any text is sent there.
4. Within a region, distances to the pivot bound all others by the triangle
   inequality. All pairs that this leaves are compared, and each link is counted
   in one region only. Large regions are split into blocks that meet pairwise.

Equal sets are one member throughout, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teamload.llm.corpus import mix, read_corpus, text_slices, words_of
from teamload.sources.tables import new_folder

#: Words of a shingle, and the least similarity of a link in hundredths.
WORDS, PERCENT = 5, 80
#: A shingle is frequent if so many sets have it; only those reported by a task at least LOCAL times count.
FREQUENT, LOCAL, FREQUENT_SHINGLES = 10, 3, 1_000_000
#: Shingles that are counted together, and sets compared in one task.
COUNTED, BLOCK = 4_000_000, 2000
TURNS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, frequent: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text with the text's number, in the common order.

    A text with fewer words than a shingle is one shingle. ``frequent`` has the
    shingles that come last, sorted, and ``places`` their order.
    """
    words, text, _, _ = words_of(data, offsets, fold_case=True)
    count = np.bincount(text, minlength=len(offsets) - 1)
    size = max(0, len(words) - WORDS + 1)
    whole = text[:size] == text[len(text) - size :]
    hashes = sum((words[i : i + size] * TURNS[i] for i in range(WORDS)), np.zeros(size, np.uint64))[whole]
    owner = text[:size][whole]
    if len(short := np.flatnonzero((count > 0) & (count < WORDS))):
        first = (np.cumsum(count) - count)[short]
        few = [np.sum(words[a : a + n] * TURNS[:n]) + np.uint64(n) for a, n in zip(first, count[short])]
        hashes, owner = np.concatenate([hashes, np.array(few, np.uint64)]), np.concatenate([owner, short])
    hashes = mix(hashes)
    order = hashes >> np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        order = np.where(frequent[at] == hashes, places[at] | np.uint64(1 << 63), order)
    by = np.lexsort((order, owner))
    hashes, owner = hashes[by], owner[by]
    new = np.ones(len(by), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def set_keys(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size of each text's set, and one number that equal sets share."""
    sizes = np.bincount(owner, minlength=texts)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    ends = np.cumsum(sizes)
    return sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def set_bits(hashes: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A bitmap of each text's set, with at least twice as many bits as shingles, a power of two."""
    widths = bitmap_bytes(sizes)
    ends = np.cumsum(widths)
    bits = np.zeros(int(widths.sum()) * 8, bool)
    bits[(ends - widths)[owner] * 8 + (hashes & (widths[owner] * 8 - 1).astype(np.uint64)).astype(np.int64)] = True
    offsets = pa.py_buffer(np.append(0, ends).astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, offsets, pa.py_buffer(np.packbits(bits, bitorder="little"))]).cast(pa.binary())


def bitmap_bytes(sizes: np.ndarray) -> np.ndarray:
    return (1 << np.ceil(np.log2(np.maximum(sizes, 4) / 4)).astype(np.int64))


def plausible(sizes: np.ndarray, bitmaps: list[bytes]) -> np.ndarray:
    """Which of the sets may be similar enough to another one.

    A bit that only one of two bitmaps has stands for a shingle that the other lacks.
    A bitmap is folded in half to meet that of a smaller set.
    """
    may, widths = np.zeros(len(sizes), bool), np.array([len(b) for b in bitmaps])
    for width in np.unique(widths):
        own, twice = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        same = np.frombuffer(b"".join(bitmaps[i] for i in own), np.uint8).reshape(-1, width)
        wide = np.frombuffer(b"".join(bitmaps[i] for i in twice), np.uint8).reshape(-1, 2 * width)
        rows, maps = np.concatenate([own, twice]), np.concatenate([same, wide[:, :width] | wide[:, width:]])
        for at, i in enumerate(own):
            others = at + 1 + np.flatnonzero((100 * sizes[rows[at + 1 :]] >= PERCENT * sizes[i]) & (PERCENT * sizes[rows[at + 1 :]] <= 100 * sizes[i]))
            mine = sizes[i] - np.bitwise_count(maps[at] & ~maps[others]).sum(axis=1, dtype=np.int64)
            theirs = sizes[rows[others]] - np.bitwise_count(maps[others] & ~maps[at]).sum(axis=1, dtype=np.int64)
            shared = np.minimum(mine, theirs)
            near = rows[others[100 * shared >= PERCENT * (sizes[i] + sizes[rows[others]] - shared)]]
            may[near] = True
            may[i] |= len(near) > 0
    return may


def near_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (region, key) without sets that are far from all others of their region.

    Regions of more than BLOCK sets stay as they are; their blocks are compared later.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            regions = table.column("region").to_numpy()
            # The last region may go on in the next batch.
            end = int(np.searchsorted(regions, regions[-1])) if len(regions) else 0
            held = table.slice(end)
            yield kept(table.slice(0, end))
        if held is not None:
            yield kept(held)

    def kept(table: pa.Table) -> pa.RecordBatch:
        regions, keys, sizes = (table.column(c).to_numpy() for c in ("region", "key", "size"))
        bitmaps, first = table.column("bits").to_pylist(), np.flatnonzero(np.append(True, regions[1:] != regions[:-1])[: len(regions)])
        stay = [plausible(sizes[a:b], bitmaps[a:b]) for a, b in zip(first, np.append(first[1:], len(regions)))]
        stay = np.concatenate(stay or [np.zeros(0, bool)])
        return pa.RecordBatch.from_arrays([pa.array(regions[stay]), pa.array(keys[stay])], ["region", "key"])

    folder = new_folder(members.sparkSession, "similarity-near")
    counted = members.join(members.groupBy("region").count().filter("count > 1"), "region")
    small = counted.filter(F.col("count") <= BLOCK).join(sets.select("key", "size", "bits"), "key").select("region", "key", "size", "bits")
    near = small.repartition("region").sortWithinPartitions("region").mapInArrow(run, "region long, key long")
    near.union(counted.filter(F.col("count") > BLOCK).select("region", "key")).write.parquet(folder)
    return members.sparkSession.read.parquet(folder)


def no_frequent() -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(0, np.uint64), np.zeros(0, np.uint64)


def summarize(documents: DataFrame) -> DataFrame:
    """A row (doc_id, size, key, bits) for each document, and rows (shingle, sets, key) for shingles frequent in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys = [], []

        def counted() -> pa.RecordBatch:
            hashes, key = np.concatenate(held or [np.zeros(0, np.uint64)]), np.concatenate(keys or [np.zeros(0, np.int64)])
            by = np.lexsort((key, hashes))
            hashes, key = hashes[by], key[by]
            new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
            times = np.diff(np.append(new, len(hashes)))
            often = times >= LOCAL
            held.clear(), keys.clear()
            some = new[often]
            nothing = pa.nulls(len(some), pa.int64())
            return pa.RecordBatch.from_arrays([nothing, nothing, pa.array(key[some]), pa.array(hashes[some].view(np.int64)), pa.array(times[often]), pa.nulls(len(some), pa.binary())], names)

        names = ["doc_id", "size", "key", "shingle", "sets", "bits"]
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                hashes, owner = shingle_sets(data, offsets, *no_frequent())
                sizes, key = set_keys(hashes, owner, b - a)
                nothing = pa.nulls(b - a, pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(sizes), pa.array(key), nothing, nothing, set_bits(hashes, owner, sizes)], names)
                held.append(hashes)
                keys.append(key[owner])
                if sum(map(len, held)) > COUNTED:
                    yield counted()
        yield counted()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, size long, key long, shingle long, sets long, bits binary")


def region_members(documents: DataFrame, frequent: pd.DataFrame) -> DataFrame:
    """Pairs (region, key): the sets of each pivot's region, where it has more than one."""
    order = np.argsort(frequent["sets"].to_numpy(), kind="stable")
    places = np.empty(len(order), np.uint64)
    places[order] = np.arange(len(order), dtype=np.uint64)
    shingles = frequent["shingle"].to_numpy().astype(np.int64).view(np.uint64)
    by = np.argsort(shingles)
    shingles, places, pivots = shingles[by], places[by], frequent["pivot"].to_numpy().astype(np.int64)[by]

    names = ["shingle", "key", "region", "size"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(0)):
                hashes, owner = shingle_sets(data, offsets, shingles, places)
                sizes, key = set_keys(hashes, owner, b - a)
                rank = np.arange(len(hashes)) - (np.cumsum(sizes) - sizes)[owner]
                first = rank <= (sizes - -(-sizes * PERCENT // 100))[owner]
                early = (rank <= (sizes - -(-sizes * 2 * PERCENT // (100 + PERCENT)))[owner])[first]
                hashes, key, size = hashes[first], key[owner[first]], sizes[owner[first]]
                region, known = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
                if len(shingles):
                    at = np.minimum(np.searchsorted(shingles, hashes), len(shingles) - 1)
                    known = shingles[at] == hashes
                    region = pivots[at]
                    again = np.unique(np.stack([region[known], key[known]]), axis=1)
                    yield pa.RecordBatch.from_arrays([pa.nulls(again.shape[1], pa.int64()), pa.array(again[1]), pa.array(again[0]), pa.nulls(again.shape[1], pa.int64())], names)
                light = ~known
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[light].view(np.int64)), pa.array(key[light]), pa.nulls(int(light.sum()), pa.int64()), pa.array((size * 2 + early)[light])], names
                )

    folder = new_folder(documents.sparkSession, "similarity-regions")
    rows = documents.select("text").mapInArrow(run, "shingle long, key long, region long, size long")
    # Of a linked pair, the smaller set has a common shingle even earlier (odd sizes mark
    # those), and the sizes are close. Rows without such a partner are left out.
    sharing = Window.partitionBy("shingle", F.when(F.col("shingle").isNull(), F.col("key"))).orderBy("size", "key")
    size, early = F.floor(F.col("size") / 2), F.col("size") % 2 == 1
    smaller = F.last(F.when(early, size), ignorenulls=True).over(sharing.rowsBetween(Window.unboundedPreceding, -1))
    larger = F.floor(F.lead("size").over(sharing) / 2)
    partner = F.coalesce(smaller * 100 >= size * PERCENT, F.lit(False)) | F.coalesce(early & (larger * PERCENT <= size * 100), F.lit(False))
    pivot = F.first("key").over(sharing.rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.select(F.coalesce("region", pivot).alias("region"), "key", (F.col("region").isNotNull() | partner).alias("meets"))
    placed.filter("meets").select("region", "key").distinct().write.parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def shared_with(values: np.ndarray, sizes: np.ndarray) -> Callable[[int, int, int], np.ndarray]:
    """Counts the values that set i shares with each of the sets from a to b; no set is empty."""
    _, codes = np.unique(values, return_inverse=True)
    marked = np.zeros(codes.max(initial=0) + 1, np.int64)
    starts = np.cumsum(sizes) - sizes

    def common(i: int, a: int, b: int) -> np.ndarray:
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes[starts[a] : starts[b - 1] + sizes[b - 1]]], starts[a:b] - starts[a])
        marked[own] = 0
        return shared

    return common


def reordered(values: np.ndarray, sizes: np.ndarray, by: np.ndarray) -> np.ndarray:
    """The values of the sets, with the sets in another order."""
    starts = np.cumsum(sizes) - sizes
    return values[np.repeat(starts[by] - (np.cumsum(sizes[by]) - sizes[by]), sizes[by]) + np.arange(len(values))]


def linked(hashes: np.ndarray, sizes: np.ndarray, copies: np.ndarray, earlier: list[np.ndarray], block: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each set of one region, and the documents it is linked to by the pairs counted here.

    ``copies`` has the number of documents of each set. A pair is counted in the
    first region where it meets, so not if the sets share one of the ``earlier``
    regions, and sets of one ``block`` only where ``alone`` says so.
    """
    total = len(sizes)
    shared = shared_with(hashes, sizes)(0, 0, total)
    distance = 1 - shared / (sizes + sizes[0] - shared)
    by = np.argsort(distance, kind="stable")
    common = shared_with(reordered(hashes, sizes, by), sizes[by])
    # A number of its own keeps every set's list of regions from being empty.
    regions = np.unique(np.concatenate(earlier), return_inverse=True)[1] + total
    lengths = np.array([len(x) for x in earlier]) + 1
    regions = np.insert(regions, np.cumsum(lengths - 1) - (lengths - 1), np.arange(total))
    met = shared_with(reordered(regions, lengths, by), lengths[by])
    sizes, distance, copies, block, alone = sizes[by], distance[by], copies[by], block[by], alone[by]
    group, links = np.arange(total), np.zeros(total, np.int64)
    ends = np.searchsorted(distance, distance + (1 - PERCENT / 100 + 1e-9), "right")
    for i, end in enumerate(ends):
        if end <= i + 1:
            continue
        shared = common(i, i + 1, end)
        near = i + 1 + np.flatnonzero(100 * shared >= PERCENT * (sizes[i + 1 : end] + sizes[i] - shared))
        if not len(near):
            continue
        if (group[near] != group[i]).any():
            group[np.isin(group, group[near])] = group[i]
        counted = near[(met(i, near[0], near[-1] + 1)[near - near[0]] == 0) & ((block[near] != block[i]) | alone[i])]
        links[i] += copies[counted].sum()
        links[counted] += copies[i]
    result, number = np.empty(total, np.int64), np.empty(total, np.int64)
    result[by], number[by] = group, links
    return result, number


def region_links(documents: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of set keys (a, b) that tie the groups found in every region together, with the links of a counted there."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [
            (hashes, owner + a)
            for a, b, data, offsets in text_slices(pa.array(rows["text"], pa.large_string()))
            for hashes, owner in [shingle_sets(data, offsets, *no_frequent())]
        ]
        hashes, owner = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        sizes, key = set_keys(hashes, owner, len(rows))
        # Other texts with the id of a member come along; only the members count.
        member = np.flatnonzero(key == rows["key"].to_numpy())
        one = np.sort(member[np.unique(key[member], return_index=True)[1]])
        chosen = np.isin(owner, one)
        if len(one) < 2:
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        rows, key = rows.iloc[one], key[one]
        region, low, high = (rows[c].iloc[0] for c in ("region", "low", "high"))
        block = rows["own"].to_numpy()
        alone = (low == high) | ((low == 0) & ((block == high) | (high == 1)))
        earlier = [x[x < region] for x in rows["regions"]]
        group, links = linked(hashes[chosen], sizes[one], rows["copies"].to_numpy(), earlier, block, alone)
        least = pd.Series(key).groupby(group).transform("min").to_numpy()
        return pd.DataFrame({"a": key, "b": least, "links": links})[(key != least) | (links > 0)]

    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    sized = members.join(members.groupBy("region").count().filter("count > 1"), "region").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    # Each block meets every other one, and itself on the way; a single block stays alone.
    other = F.explode(F.when(F.col("blocks") < 3, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))))
    met = sized.withColumn("own", own).withColumn("other", other)
    low = F.when(F.col("blocks") < 3, 0).otherwise(F.least("own", "other"))
    high = F.when(F.col("blocks") < 3, 0).otherwise(F.greatest("own", "other"))
    regions = members.groupBy("key").agg(F.collect_list("region").alias("regions"))
    placed = met.select("key", "region", "own", low.alias("low"), high.alias("high")).join(sets.join(regions, "key"), "key")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (
        placed.join(texts, placed.first_id.eqNullSafe(texts.doc_id))
        .select("region", "low", "high", "own", "key", "copies", "regions", "text")
        .groupBy("region", "low", "high").applyInPandas(link, "a long, b long, links long")
    )


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Each linked key ``a`` with the smallest key ``b`` of its connected group.

    Alternates between tying the larger and the smaller neighbours of every key
    to its smallest one, until the links are stars. Every turn is written out.
    """
    folder, turn, before = new_folder(spark, "components"), 0, None
    links.distinct().write.parquet(f"{folder}/0")
    while True:
        pairs = spark.read.parquet(f"{folder}/{turn}")
        state = tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).head())
        if state == before:
            return pairs
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        turn, before = turn + 1, state
        small.filter("a != b").distinct().write.parquet(f"{folder}/{turn}")


def similar_documents(documents: DataFrame) -> DataFrame:
    """Every document with the size of its shingle set, the group it is linked into and its number of links.

    ``component_id`` is the smallest ``doc_id`` of the group, and ``n_links`` the
    number of other documents that are similar enough themselves. Null and wordless
    texts have no shingles and are alone. Takes ``doc_id`` and ``text`` and
    returns one row for each input row.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "similarity")
    summarize(documents).write.parquet(folder)
    summary = spark.read.parquet(folder)
    rows = summary.filter("shingle is null").select("doc_id", "size", "key")
    counts = summary.filter("shingle is not null").groupBy("shingle").agg(F.sum("sets").alias("sets"), F.min("key").alias("pivot"))
    frequent = counts.filter(F.col("sets") >= FREQUENT).orderBy(F.desc("sets"), "shingle").limit(FREQUENT_SHINGLES).toPandas()

    sets = rows.filter("size > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    bitmaps = summary.filter("size > 0").select("key", "size", "bits").dropDuplicates(["key"])
    members = near_members(region_members(documents, frequent), bitmaps)
    found = new_folder(spark, "similarity-links")
    region_links(documents, members, sets).write.parquet(found)
    links = spark.read.parquet(found)
    groups = components(spark, links.filter("a != b").select("a", "b"))
    number = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    named = sets.join(groups.withColumnRenamed("a", "key"), "key", "left").withColumn("group", F.coalesce("b", "key"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    keyed = named.join(smallest, "group").join(number, "key", "left").select("key", "component_id", n_links.alias("n_links"))
    return rows.join(keyed, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def similarity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return similar_documents(read_corpus(spark, tables_dir, "documents"))
