"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into a few segments.  Two fingerprints within the maximum
distance agree on some segment up to a small radius, so each is filed under
its own segment values and looked up under every value in a small Hamming ball
around them.  Fingerprints that meet are compared in full.  Of a group of
fingerprints that meet, only links that hold it together are kept, never all
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.storage import repeats, stored

BITS = 64
SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's word shingles, each counted as often as it occurs.

    Words are split at ASCII white space and A-Z are lower-cased.  A text of
    fewer words counts as one shingle; one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    ends = ends[min(shingle, len(words)) - 1 :] - 1
    ones, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for k in range(0, len(ends), _BLOCK):
        spans = zip(starts[k : k + _BLOCK].tolist(), ends[k : k + _BLOCK].tolist())
        h = np.array([digest(joined[s:e], SEED) for s, e in spans], np.uint64)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fp): one row per row of `docs`, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", shingle) for x in batch.column(2).cast(pa.large_binary())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "text_hash", "fp"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, text_hash long, fp long")


def _lookups(distance: int, segments: int) -> list[tuple[int, int, int, list[int]]]:
    """(number, shift, width, flips) of each segment: the bit patterns to flip when looking it up."""
    radius, rest = divmod(distance, segments)
    out, shift = [], 0
    for k in range(segments):
        width = BITS // segments + (k < BITS % segments)
        reach = radius if k <= rest else radius - 1
        flips = [sum(1 << b for b in bits) for r in range(1, reach + 1) for bits in combinations(range(width), r)]
        if reach >= 0:
            out.append((k, shift, width, flips))
        shift += width
    return out


def _meetings(fps: DataFrame, distance: int, segments: int) -> DataFrame:
    """(key, fp): each fingerprint under every segment value where it is filed or looked up.

    Of two values that differ, only the one with the higher differing bit set
    looks up the other, which halves the lookups and misses no pair.
    """

    def under(k: int, shift: int, width: int, flips: list[int]) -> Column:
        value = F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit((1 << width) - 1))
        higher = F.filter(F.array(*[F.lit(x).cast("long") for x in flips]), lambda m: value.bitwiseXOR(m) < value)
        values = F.concat(F.array(value), F.transform(higher, lambda m: value.bitwiseXOR(m))) if flips else F.array(value)
        return F.transform(values, lambda x: x.bitwiseOR(F.lit(k << 56)))

    keys = F.concat(*[under(*x) for x in _lookups(distance, segments)])
    return fps.select(F.explode(keys).alias("key"), "fp")


_SMALL = 8


def link_group(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within one group, fewer than it has members."""
    links, rest = [], fps
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            x = front.pop()
            near = np.bitwise_count(rest ^ x) <= distance
            if near.any():
                found = rest[near]
                links.append((np.full(len(found), x), found))
                front.extend(found)
                rest = rest[~near]
    return links


def _link(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compares the fingerprints under each key; rows come sorted by key."""

    def links(keys: np.ndarray, fps: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(first, len(keys)))
        found = []
        small = np.repeat(sizes <= _SMALL, sizes)
        for step in range(1, min(_SMALL, len(keys))):
            near = (keys[step:] == keys[:-step]) & small[step:] & (np.bitwise_count(fps[step:] ^ fps[:-step]) <= distance)
            found.append((fps[:-step][near], fps[step:][near]))
        for k in np.flatnonzero(sizes > _SMALL):
            found += link_group(fps[first[k] : first[k] + sizes[k]], distance)
        a, b = (np.concatenate([x[k] for x in found] or [fps[:0]]).view(np.int64) for k in (0, 1))
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, fps = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        if not len(keys):
            continue
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            held.append((keys[:cut], fps[:cut]))
        elif held and held[-1][0][-1] == keys[0]:
            held.append((keys, fps))
            continue
        if held:
            yield links(*map(np.concatenate, zip(*held)))
        held = [(keys[cut:], fps[cut:])]
    if held:
        yield links(*map(np.concatenate, zip(*held)))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, segments: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fp, component_id, root): every row of `docs` with the group of near copies it belongs to.

    Two texts are linked if their fingerprints differ in at most `distance`
    bits; a group is everything that links connect, named by its smallest id,
    and by one of its fingerprints as `root`.
    A null or empty text has fingerprint 0 and is linked like any other.  Rows
    that repeat an id each get a row; a group without any id has a null name.
    About as many fingerprints as 2 to the
    power of 64 / `segments` keep lookups cheap; any number of segments gives
    the same result.
    """
    marked = stored(fingerprints(docs, shingle, id_col, text_col))
    fps = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first")))
    met = _meetings(fps, distance, segments)
    links = met.repartition("key").sortWithinPartitions("key").mapInArrow(lambda x: _link(x, distance), "a long, b long")
    roots = connected_components(links).toDF("fp", "root")
    grouped = fps.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "root").select("fp", "component_id", "root")
    return marked.join(named, "fp").select("doc_id", "text_hash", "fp", "component_id", "root")


def one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near copies, with all its columns: the one with the smallest id.

    A row without an id stays only if its whole group has none.  Of rows that
    repeat both id and text any one stays.
    """
    grouped = stored(near_duplicates(docs, shingle, distance, id_col=id_col, text_col=text_col))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    kept = grouped.groupBy("root").agg(first).select(F.col("first.doc_id").alias("_kept_id"), F.col("first.text_hash").alias("_kept_hash"))
    found = docs.join(kept, F.col(id_col).cast("long").eqNullSafe(F.col("_kept_id")) & (F.xxhash64(text_col) == F.col("_kept_hash")), "left_semi")
    return found.dropDuplicates([id_col, text_col]) if repeats(grouped, "doc_id", "text_hash") else found
