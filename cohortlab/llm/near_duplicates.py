"""Near-duplicate documents: every pair whose 5-word shingle sets have a Jaccard similarity of 0.75 or more.

Documents with equal sets form a class and are compared once. Two similar sets must share one of
their rarest shingles, so each class enters one tile for each of its rarest quarter and its size
band. Sets whose common part would have to start too late in that order leave the tile. Within a tile, bitmap signatures of the sets bound the overlap of two classes from above; pairs
that pass are settled by intersecting the sorted sets themselves.

Links are found in two turns. First each tile compares its members with one of them only, which joins
most of a large family of copies at once. Then all pairs whose ends are still apart are compared. So
no link between components is missed, and families are never expanded into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.components import connected_components
from cohortlab.llm.tasks import bound_batches, map_arrow, start_task, written
from cohortlab.llm.words import blocks, mix, shingle_sets, words
from cohortlab.session import ship_code

SHINGLE_WORDS = 5
SIMILARITY = 75  # per cent
#: counters of the table that tells rare shingles from frequent ones; any order gives full results
CELL_BITS = 20
#: shingles of one bucket of tiles, which a task holds at once
BUCKET_ENTRIES = 500_000


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _row_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in blocks(batch.column("text")):
        yield (first, *shingle_sets(words(data, offsets), len(offsets) - 1, SHINGLE_WORDS))


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall in each of 2**CELL_BITS cells."""
    slices = 16
    width = (1 << CELL_BITS) // slices

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_task("shingle_frequencies")
        total = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            for _, shingles, _ in _row_sets(batch):
                total += np.bincount(_cells(shingles), minlength=len(total))
        parts = [total[i * width : (i + 1) * width].tobytes() for i in range(slices)]
        yield pa.RecordBatch.from_arrays([pa.array(range(slices), pa.int32()), pa.array(parts, pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                sums[i] = sums.get(i, 0) + np.frombuffer(part, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["slice", "counts"])

    ship_code()
    bound_batches(docs.sparkSession)
    schema = "slice int, counts binary"
    rows = docs.mapInArrow(count, schema).repartition(slices, "slice").mapInArrow(add, schema).collect()
    out = np.zeros(1 << CELL_BITS, np.int64)
    for r in rows:
        out[r["slice"] * width : (r["slice"] + 1) * width] = np.frombuffer(r["counts"], np.int64)
    return np.minimum(out, np.iinfo(np.uint32).max).astype(np.uint32)


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name for a set, the same for equal sets."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def signature_words(n: int) -> int:
    """64-bit words in the signature of a set of ``n`` shingles: two bits a shingle, a power of two."""
    return 1 << max(int(2 * n - 1).bit_length() - 6, 0)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Bit i tells whether an odd number of shingles hash to i.

    Two signatures differ in no more bits than the sets differ in shingles, also after folding one
    half onto the other.
    """
    n = signature_words(len(shingles))
    bits = np.bincount((mix(shingles) % np.uint64(64 * n)).astype(np.int64), minlength=64 * n) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)


def _folded(signatures: np.ndarray, n: int) -> np.ndarray:
    while len(signatures) > n:
        signatures = signatures[: len(signatures) // 2] ^ signatures[len(signatures) // 2 :]
    return signatures


def describe_sets(docs: DataFrame) -> DataFrame:
    """Each document's doc_id and key, and of its set the size, name, signature and rarest shingles."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs.select("text")))

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for first, shingles, edges in _row_sets(batch):
            size = np.diff(edges)
            often = frequency[_cells(shingles)]
            ids, marks, rare = [], [], []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                own, n = shingles[a:b], b - a
                if not n:
                    ids.append(None), marks.append(None), rare.append(None)
                    continue
                ids.append(set_name(own))
                marks.append(signature(own))
                rare.append(own[np.argsort(often[a:b], kind="stable")[: n + (-SIMILARITY * n) // 100 + 1]].view(np.int64))
            lists = pa.list_(pa.int64())
            given = [batch.column(c).slice(first, len(size)) for c in ("doc_id", "key")]
            columns = [*given, pa.array(size), pa.array(ids, pa.int64()), pa.array(marks, lists), pa.array(rare, lists)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n_shingles", "set_id", "signature", "rare"])

    return map_arrow(docs.select("doc_id", "key", "text"), kernel, "doc_id long, key long, n_shingles long, set_id long, signature array<long>, rare array<long>")


def _tile_edges(tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each tile starts in the sorted ``tile``, and its number of members."""
    first = np.flatnonzero(np.insert(tile[1:] != tile[:-1], 0, True)) if len(tile) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(tile)))


def _can_meet(tile: np.ndarray, size: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Which members of each tile may be similar to another by way of the tile's shingle.

    A similar pair counts in the tile of its first common shingle, in order of rarity. All that the two have in common
    then lies from there on, which is ``reach`` shingles of each. That bounds the size of the partner. Pages that
    share a template but differ in the rest fall out here, before any two of them are compared.
    """
    if not len(tile):
        return np.zeros(0, bool)
    first, members = _tile_edges(tile)
    partner = (100 + SIMILARITY) * reach // SIMILARITY - size
    largest, smallest = np.maximum.reduceat(partner, first), np.minimum.reduceat(size, first)
    return (size <= np.repeat(largest, members)) & (partner >= np.repeat(smallest, members))


def shared_tiles(sets: DataFrame) -> DataFrame:
    """(tile, set_id) of all tiles with two classes or more; tiles with equal members appear once."""
    total = sets.agg(F.sum(F.size("rare"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_ENTRIES))

    def deal(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.take(pa.array(np.unique(batch.column("set_id").to_numpy(), return_index=True)[1]))  # one of each class
        rare = batch.column("rare")
        count = rare.value_lengths().to_numpy(zero_copy_only=False)
        shingle = rare.flatten().to_numpy().view(np.uint64)
        owner, size = np.repeat(batch.column("set_id").to_numpy(), count), np.repeat(batch.column("n_shingles").to_numpy(), count)
        reach = size - np.arange(len(shingle)) + np.repeat(np.cumsum(count) - count, count)  # shingles from this one on
        size = size << 32 | reach
        bucket = (mix(shingle) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        packed = [[x[order[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:])] for x in (shingle, owner, size)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), *(pa.array(x, pa.binary()) for x in packed)], ["bucket", "shingle", "owner", "size"])

    def tiles(table: pa.Table) -> pa.Table:
        shingle, owner, size = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("shingle", np.uint64), ("owner", np.int64), ("size", np.int64)))
        order = np.argsort(shingle)
        same = shingle[order][1:] == shingle[order][:-1]
        order = order[np.append(same, False) | np.insert(same, 0, False)]  # shingles that occur twice
        shingle, owner, size, reach = shingle[order], owner[order], size[order] >> 32, size[order] & 0xFFFFFFFF
        # sizes of similar sets differ by a factor of 4/3 at most: they share a band or are in the next one
        band = np.floor(np.log(np.maximum(size, 1)) / np.log(4 / 3 + 1e-9)).astype(np.int64)
        tile = np.concatenate([mix(shingle + (band + 1 - k).astype(np.uint64)) for k in (0, 1)])
        owner, size, reach = np.tile(owner, 2), np.tile(size, 2), np.tile(reach, 2)
        order = np.lexsort((owner, tile))
        order = order[np.insert((np.diff(tile[order]) != 0) | (np.diff(owner[order]) != 0), 0, True)] if len(order) else order
        order = order[_can_meet(tile[order], size[order], reach[order])]
        tile, owner = tile[order], owner[order]
        first, members = _tile_edges(tile)
        name = mix(np.add.reduceat(mix(owner.view(np.uint64)), first)) if len(first) else np.zeros(0, np.uint64)
        keep = np.zeros(len(first), bool)
        keep[np.unique(name, return_index=True)[1]] = True
        keep = np.repeat(keep & (members > 1), members)
        return pa.table({"tile": np.repeat(name, members)[keep].view(np.int64), "set_id": owner[keep]})

    packed = map_arrow(sets.where("set_id is not null").select("set_id", "n_shingles", "rare"), deal, "bucket long, shingle binary, owner binary, size binary")
    return packed.groupBy("bucket").applyInArrow(tiles, "tile long, set_id long").distinct()


def _enough(overlap: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether an overlap of two sets is enough, given the sum of their sizes."""
    return 100 * overlap >= SIMILARITY * (size - overlap)


def tile_pairs(members: DataFrame, one_each: bool) -> DataFrame:
    """Pairs (a, b) of a tile's classes that lie in different components and may be similar.

    ``members`` has tile, set_id, n_shingles, signature, component and weight. With ``one_each``,
    only pairs with the tile's member of largest weight are looked at.
    """
    def kernel(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("weight", "descending"), ("set_id", "ascending")]).combine_chunks()
        tile, ids, size, part = (table.column(c).to_numpy() for c in ("tile", "set_id", "n_shingles", "component"))
        marks = table.column("signature").combine_chunks()
        flat, edge = marks.values.to_numpy().view(np.uint64), marks.offsets.to_numpy()
        first = np.flatnonzero(np.insert(tile[1:] != tile[:-1], 0, True))
        found = []
        for a, b in zip(first.tolist(), np.append(first[1:], len(tile)).tolist()):
            if (part[a:b] == part[a]).all():
                continue
            order, turns = np.arange(a, b), 1
            if not one_each:  # one end of each pair lies outside the tile's largest component
                names, which, count = np.unique(part[a:b], return_inverse=True, return_counts=True)
                largest = which == count.argmax()
                order, turns = np.concatenate((order[~largest], order[largest])), int((~largest).sum())
            width = int(np.diff(edge[a : b + 1]).min())
            own = np.stack([_folded(flat[edge[i] : edge[i + 1]], width) for i in order.tolist()])
            for k in range(turns):
                i, rest = order[k], order[k + 1 :]
                differ = np.bitwise_count(own[k] ^ own[k + 1 :]).sum(axis=1, dtype=np.int64)
                both = size[i] + size[rest]
                most = np.minimum((both - differ) // 2, np.minimum(size[i], size[rest]))
                ok = rest[_enough(most, both) & (part[rest] != part[i])]
                found.append(np.column_stack((np.minimum(ids[i], ids[ok]), np.maximum(ids[i], ids[ok]))))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    buckets = max(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1) * 4
    return members.withColumn("_bucket", F.pmod("tile", F.lit(buckets))).groupBy("_bucket").applyInArrow(kernel, "a long, b long").distinct()


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The uint64 values of a list column end to end, and each row's offsets into them."""
    return column.flatten().to_numpy().view(np.uint64), column.offsets.to_numpy() - column.offsets[0].as_py()


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those ``pairs`` whose sorted sets (set_id, shingles) are similar."""
    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        (x, i), (y, j) = (_lists(batch.column(c)) for c in ("left", "right"))
        keep = []
        for k in range(batch.num_rows):
            one, two = x[i[k] : i[k + 1]], y[j[k] : j[k + 1]]
            at = np.minimum(np.searchsorted(one, two), len(one) - 1)
            keep.append(bool(_enough(np.count_nonzero(one[at] == two), len(one) + len(two))))
        yield batch.select(["a", "b"]).filter(pa.array(keep))

    one = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    two = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    return map_arrow(pairs.join(one, "a").join(two, "b").select("a", "b", "left", "right"), kernel, "a long, b long")


def wanted_sets(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sorted shingle sets of all classes in ``pairs``, made anew from one text of each."""
    ids = pairs.select("a").union(pairs.select("b")).distinct().toDF("set_id")
    chosen = classes.join(ids, "set_id").select("key", "set_id")

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, shingles, edges in _row_sets(batch):
            own = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(shingles.view(np.int64)))
            given = batch.column("set_id").slice(first, len(own))
            right = [set_name(shingles[a:b]) == i for a, b, i in zip(edges[:-1], edges[1:], given.to_pylist())]
            yield pa.RecordBatch.from_arrays([given, own], ["set_id", "shingles"]).filter(pa.array(right))

    # a key may repeat with other texts: those whose set is not the one asked for go
    return map_arrow(docs.join(chosen, "key").select("set_id", "text"), kernel, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that similar texts lead to. Null texts and texts without
    words have no shingles and stand alone. Rows that repeat are copies like any others; a null
    doc_id links texts but names no component. An empty table gives no rows.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("key", F.coalesce("doc_id", F.xxhash64("text")))
    sets = written(describe_sets(keyed), "sets")
    named = sets.where("set_id is not null")
    of_class = [F.min("key").alias("key"), F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")]
    classes = written(named.groupBy("set_id").agg(*of_class), "classes")
    members = written(shared_tiles(sets), "tiles")
    weight = members.groupBy("set_id").agg(F.count("*").alias("weight"))
    described = members.join(classes.select("set_id", "n_shingles", "signature").join(weight, "set_id"), "set_id")

    first = written(tile_pairs(described.withColumn("component", F.col("set_id")), True), "pairs")
    links = written(similar_pairs(first, wanted_sets(keyed, classes, first)), "links")
    joined = connected_components(links).withColumnRenamed("id", "set_id")

    apart = described.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    second = written(tile_pairs(apart, False).join(first, ["a", "b"], "left_anti"), "pairs")
    more = similar_pairs(second, wanted_sets(keyed, classes, second))
    joined = connected_components(joined.toDF("a", "b").union(more)).withColumnRenamed("id", "set_id")

    known = classes.select("set_id", "doc_id").join(joined, "set_id").groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    named_classes = classes.select("set_id", "doc_id").join(joined.join(known, "component"), "set_id", "left")
    component = named_classes.select("set_id", F.coalesce("linked_id", "doc_id").alias("component_id"))
    found = sets.select("doc_id", "n_shingles", "set_id").join(component, "set_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest doc_id.

    Documents without a doc_id stay, as do repeats of the smallest id's row.
    """
    groups = near_duplicates(docs)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest doc_id."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
