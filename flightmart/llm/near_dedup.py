"""Near-duplicate documents: MinHash bands propose pairs, odd sketches sift them, full shingle sets confirm.

A document's MinHash samples serve twice. Groups of them form band keys, under which
similar documents meet. All of them together are folded into a parity bitmap (an odd
sketch): two bitmaps differ in about as many bits as the sample sets differ in samples,
so counting the bits of their XOR estimates a high similarity closely from 64 bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.components import connected_components
from flightmart.llm.staging import stage, use_text_batches
from flightmart.llm.word_hashes import mix, shingle_sets

# 55 bands of 6 samples: a pair of similarity 0.75 shares no band once in 47,000 times.
BANDS = 55
BAND_SAMPLES = 6
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_WORDS = 8
SKETCH_BITS = 64 * SKETCH_WORDS
# The estimate from a sketch may fall this far below the wanted similarity before the pair is dropped;
# that is more than five standard errors.
SKETCH_SLACK = 0.2
# Members of a bucket are compared in blocks of about so many shingles and at most so many documents.
BLOCK_SHINGLES = 1 << 18
BLOCK_DOCUMENTS = 2048

_rng = np.random.default_rng(977)
_FACTORS = _rng.integers(1, 1 << 32, SAMPLES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
_BAND_FACTORS = _rng.integers(1, 1 << 63, (BAND_SAMPLES, 1), dtype=np.uint64) | np.uint64(1)

SIGNATURES = "id long, n_shingles long, set_key binary, bands array<long>, sketch binary"
SIGNATURE_NAMES = ["id", "n_shingles", "set_key", "bands", "sketch"]
SETS = "id long, shingles binary"


def _signature_columns(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Band keys, odd sketches and set digests of non-empty shingle sets."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    low = (joined >> np.uint64(32)).astype(np.uint32)
    samples = np.empty((SAMPLES, len(sets)), dtype=np.uint64)
    for k, factor in enumerate(_FACTORS):
        samples[k] = np.minimum.reduceat(low * factor, starts)
    tagged = mix(samples + (np.arange(SAMPLES, dtype=np.uint64)[:, None] << np.uint64(32)))
    bits = (tagged >> np.uint64(64 - int(math.log2(SKETCH_BITS)))).astype(np.int64)
    cells = np.bincount((bits + np.arange(len(sets)) * SKETCH_BITS).ravel(), minlength=len(sets) * SKETCH_BITS)
    sketches = np.packbits((cells & 1).astype(np.uint8).reshape(len(sets), SKETCH_BITS), axis=1)
    bands = np.stack(
        [(tagged[b * BAND_SAMPLES : (b + 1) * BAND_SAMPLES] * _BAND_FACTORS).sum(axis=0, dtype=np.uint64) for b in range(BANDS)]
    )
    digests = np.stack([np.add.reduceat(joined, starts), np.add.reduceat(mix(joined), starts)], axis=1)
    return mix(bands).view(np.int64).T, sketches, [d.tobytes() for d in digests]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for first, sets in shingle_sets(batch.column(1)):
            full = [i for i, s in enumerate(sets) if len(s)]
            bare = [first + i for i, s in enumerate(sets) if not len(s)]
            if bare:
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(bare)), pa.array([0] * len(bare), pa.int64())]
                    + [pa.nulls(len(bare), t) for t in (pa.binary(), pa.list_(pa.int64()), pa.binary())],
                    names=SIGNATURE_NAMES,
                )
            if not full:
                continue
            bands, sketches, digests = _signature_columns([sets[i] for i in full])
            at = pa.array(np.arange(0, len(full) * BANDS + 1, BANDS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array([first + i for i in full])),
                    pa.array([len(sets[i]) for i in full], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(at, pa.array(np.ascontiguousarray(bands).ravel())),
                    pa.array([x.tobytes() for x in sketches], pa.binary()),
                ],
                names=SIGNATURE_NAMES,
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, sets in shingle_sets(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["id", "shingles"],
            )


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of a pair may differ before its similarity must lie below ``similarity``."""
    least = max(similarity - SKETCH_SLACK, 0.0)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - least) / SKETCH_BITS)))


def _alike(similarity: float, sketch_a: np.ndarray, sketch_b: np.ndarray) -> np.ndarray:
    differing = np.bitwise_count(sketch_a ^ sketch_b).sum(axis=-1, dtype=np.int64)
    return differing <= most_differing_bits(similarity)


def _stacked(column: pa.Array, dtype: type) -> np.ndarray:
    """Values of equal byte length as the rows of one array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), -1)


def _overlaps(x: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sorted sets reach the similarity with ``x``."""
    sizes = np.array([len(y) for y in others])
    joined = np.concatenate(others)
    at = np.minimum(np.searchsorted(x, joined), len(x) - 1)
    shared = np.add.reduceat((x[at] == joined).astype(np.int64), np.r_[0, np.cumsum(sizes[:-1])])
    return shared * 100 >= (len(x) + sizes - shared) * percent


def _links_of_pairs(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in batch.column(k)] for k in (2, 3)]
            good = [bool(_overlaps(x, [y], percent)[0]) for x, y in zip(*sets, strict=True)]
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    return confirm


def _alike_in_blocks(percent: int):
    """Pairs of different groups in two blocks of a bucket whose sketches are alike, each under its first common band."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = []
                for column in (batch.column(3), batch.column(4)):
                    members = column[row].values
                    bands = members.field("bands").flatten().to_numpy().reshape(len(members), BANDS)
                    sides.append((*(members.field(f).to_numpy() for f in ("id", "own")), bands, _stacked(members.field("sketch"), np.uint64)))
                (x, x_own, x_bands, x_sketch), (y, y_own, y_bands, y_sketch) = sides
                band = batch.column(0)[row].as_py()
                found_x, found_y = [], []
                for i in range(len(x)):
                    common = x_bands[i] == y_bands
                    first = x_bands[i][common.argmax(axis=1)] == band
                    near = np.flatnonzero(first & common.any(axis=1) & (y_own != x_own[i]) & _alike(percent / 100, x_sketch[i], y_sketch))
                    found_x.append(np.full(len(near), x[i]))
                    found_y.append(y[near])
                found = [np.concatenate(f) for f in (found_x, found_y)]
                if len(found[0]):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(k).slice(row, 1) for k in range(3)] + [pa.array([f.tolist()], pa.list_(pa.int64())) for f in found],
                        names=["band", "block", "other", "x", "y"],
                    )

    return sift


def _links_of_blocks(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                members = batch.column(2)[row].values
                sets = {
                    i: np.frombuffer(s.as_buffer(), dtype=np.uint64)
                    for i, s in zip(members.field("id").to_pylist(), members.field("shingles"), strict=True)
                }
                x, y = (batch.column(k)[row].values.to_numpy() for k in (0, 1))
                for a in np.unique(x):
                    others = y[x == a]
                    linked = others[_overlaps(sets[a], [sets[b] for b in others.tolist()], percent)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(linked), a)), pa.array(linked)], names=["a", "b"])

    return confirm


def _links_to_pivots(members: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between members of a bucket and its smallest member."""

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                good = _alike(percent / 100, _stacked(batch.column(2), np.uint64), _stacked(batch.column(3), np.uint64))
                yield batch.select([0, 1]).filter(pa.array(good))

    def both_sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        of_a = table.select(F.col("id").alias("a"), F.col(column).alias("of_a"))
        of_b = table.select(F.col("id").alias("b"), F.col(column).alias("of_b"))
        return pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "of_a", "of_b")

    pairs = members.where("id > pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()
    alike = both_sides(pairs, signatures, "sketch").mapInArrow(sift, "a long, b long")
    return stage(both_sides(alike, sets, "shingles").mapInArrow(_links_of_pairs(percent), "a long, b long"), "links")


def _links_across(members: DataFrame, groups: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between members of a bucket that are still in different groups.

    Members outside the pivot's group are compared with all others, block by block,
    so a task holds two blocks however large the bucket is, and only links leave it.
    """
    grouped = (
        members.join(groups.select(F.col("node").alias("id"), F.col("component_id").alias("own")), "id", "left")
        .join(groups.select(F.col("node").alias("pivot"), F.col("component_id").alias("main")), "pivot", "left")
        .select("band", "id", F.coalesce("own", "id").alias("own"), F.coalesce("main", "pivot").alias("main"))
    )
    mixed = grouped.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("own") != F.col("main")).alias("mixed"))
    mixed = mixed.where("mixed and n > 2").select("band")
    rows = grouped.join(mixed, "band").join(signatures.select("id", "n_shingles", "bands", "sketch"), "id")
    rows = stage(rows, "mixed-buckets")
    blocks = rows.groupBy("band").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCUMENTS)).alias("blocks")
    )
    placed = rows.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    packed = F.collect_list(F.struct("id", "own", "bands", "sketch"))
    apart = placed.where("own <> main").groupBy("band", "block").agg(packed.alias("xs"))
    everyone = placed.groupBy("band", F.col("block").alias("other")).agg(packed.alias("ys"))
    alike = stage(
        apart.join(everyone, "band")
        .select("band", "block", "other", "xs", "ys")
        .mapInArrow(_alike_in_blocks(percent), "band long, block long, other long, x array<long>, y array<long>"),
        "alike-in-blocks",
    )
    key = ["band", "block", "other"]
    wanted = alike.select(*key, F.explode(F.array_union("x", "y")).alias("id"))
    with_sets = wanted.join(sets, "id").groupBy(*key).agg(F.collect_list(F.struct("id", "shingles")).alias("members"))
    found = alike.join(with_sets, key).select("x", "y", "members").mapInArrow(_links_of_blocks(percent), "a long, b long")
    return stage(found, "links")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns a row per input row: ``id_col``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (it is that one).

    Documents with equal sets count as one from the start. In each band bucket every
    member is first compared with the smallest one; members that end up in another
    group than that one are then compared with the whole bucket. So a bucket of many
    copies costs one comparison each, yet no proposed link is lost.

    Empty and null texts have no shingles and link with nothing; a text of under five
    words is one shingle. Rows with a null id are kept, with a null component.
    Rows that repeat an id share one node. An empty table gives an empty result.
    """
    use_text_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stage(texts.mapInArrow(_signatures, SIGNATURES), "signatures")
    equal_sets = (
        signed.where("id is not null and set_key is not null").groupBy("set_key").agg(F.min("id").alias("first_id"))
    )
    in_bands = signed.join(equal_sets.select(F.col("first_id").alias("id"), "set_key"), ["id", "set_key"], "left_semi").select(
        "id", F.explode("bands").alias("band")
    )
    buckets = in_bands.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("last > pivot")
    members = stage(in_bands.join(buckets.drop("last"), "band"), "band-members")

    # The merge hint keeps the texts' path the same at every size: few ids would else be broadcast.
    wanted = members.select("id").distinct().hint("merge")
    sets = stage(texts.join(wanted, "id", "left_semi").mapInArrow(_full_sets, SETS).dropDuplicates(["id"]), "shingle-sets")
    signatures = signed.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])

    links = _links_to_pivots(members, signatures, sets, percent)
    groups = connected_components(links, "a", "b")
    more = _links_across(members, groups, signatures, sets, percent)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), "a", "b")

    return (
        signed.select("id", "n_shingles", "set_key")
        .join(equal_sets, "set_key", "left")
        .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component_id", "first_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
