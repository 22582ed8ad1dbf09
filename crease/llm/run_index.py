"""Removes long byte strings that an earlier document already has, with run-length indexes.

The corpus is cut so that equal strings of the minimum length always meet in
the same partition: each such string belongs to the seed inside it that a hash
ranks first, and the strings that share one occurrence of a seed travel as one
short piece of text.  Pieces whose seed no other document has stay where they
are.  Each partition indexes the pieces that meet there by a run-compressed
Burrows-Wheeler transform and streams every piece backwards through it, which
tells for each string the earliest document that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crease.llm import meeting
from crease.llm.text import byte_codes, pieces, rolling_hashes, run_hashes

LENGTH = 50
SEED = 20
_CHUNK = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)


class Pieces(NamedTuple):
    """Stretches of strings that share a seed: the first string of each, their number, the row and the seed's hash."""

    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    hashes: np.ndarray


def seeded(data: np.ndarray, offsets: np.ndarray, length: int, seed: int) -> Pieces:
    """Groups all strings of `length` bytes within rows by the occurrence of a seed that ranks first in them."""
    out = []
    reach = length - seed + 1
    for start in range(0, max(len(data) - length + 1, 0), _CHUNK):
        part = data[start : start + _CHUNK + length - 1]
        hashes = rolling_hashes(byte_codes(part), seed)
        best, width = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
        while width < reach:
            step = min(width, reach - width)
            best = np.minimum(best[:-step], best[step:])
            width += step
        places = (best & _PLACE).astype(np.int64)
        whole = np.ones(len(places), bool)
        for end in offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, start + len(places) + length)]:
            whole[max(end - length + 1 - start, 0) : max(end - start, 0)] = False
        new = np.ones(len(places), bool)
        new[1:] = (places[1:] != places[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(places)))
        keep = whole[first]
        first, counts = first[keep], counts[keep]
        row = np.searchsorted(offsets, first + start, "right") - 1
        out.append((first + start, counts, row, hashes[places[first]]))
    if not out:
        none = np.zeros(0, np.int64)
        return Pieces(none, none, none, none.astype(np.uint64))
    return Pieces(*map(np.concatenate, zip(*out)))


def _seeds(batches: Iterator[pa.RecordBatch], length: int, seed: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in pieces(batches, "text"):
        found = seeded(data, offsets, length, seed)
        yield meeting.deal(found.hashes, found.rows, rows.column("doc_id").to_numpy(), None, buckets)


def _shared(codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Codes that more than one document has."""
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    several = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
    return np.repeat(several, np.diff(np.append(first, len(codes))))


def taken_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """data[starts[i]:ends[i]] of all i, end to end."""
    sizes = ends - starts
    at = np.ones(sizes.sum(), np.int64)
    if not len(at):
        return data[:0]
    starts, sizes = starts[sizes > 0], sizes[sizes > 0]
    at[0] = starts[0]
    at[np.cumsum(sizes)[:-1]] = starts[1:] - (starts[:-1] + sizes[:-1]) + 1
    return data[np.cumsum(at)]


def _suspects(batches: Iterator[pa.RecordBatch], length: int, seed: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The pieces whose seed another document has, with their text, dealt by seed."""
    for rows, data, offsets in pieces(batches, "text"):
        found = seeded(data, offsets, length, seed)
        known = rows.column("codes")
        asked = found.rows.astype(np.uint64) << np.uint64(32) | found.hashes >> np.uint64(32)
        own = np.repeat(np.arange(rows.num_rows, dtype=np.uint64), known.value_lengths().fill_null(0).to_numpy())
        shared = np.isin(asked, own << np.uint64(32) | known.flatten().to_numpy().view(np.uint32))
        found = Pieces(*[x[shared] for x in found])
        order, starts = meeting.by_bucket(found.hashes, buckets)
        first, counts = found.starts[order], found.counts[order]
        ends = first + counts + length - 1
        sizes = np.concatenate(([0], np.cumsum(ends - first)))
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), buckets, [None, pa.py_buffer(sizes[starts].astype(np.int64)), pa.py_buffer(taken_out(data, first, ends))])
        row = found.rows[order]
        yield pa.record_batch(
            [
                pa.array(np.arange(buckets), pa.int32()),
                meeting.lists(rows.column("doc_id").fill_null(0).to_numpy()[row], starts, pa.int64()),
                meeting.lists(first - offsets[row], starts, pa.int32()),
                meeting.lists(counts, starts, pa.int32()),
                texts.cast(pa.binary()),
            ],
            ["bucket", "docs", "places", "counts", "texts"],
        )


def context_order(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings of `length` bytes at `starts`, and a mask of those that differ from the one before."""
    words = np.ndarray((len(text) - 7,), ">u8", text, strides=(1,))
    order = np.argsort(words[starts].astype(np.uint64))
    key = words[starts[order]]
    new = np.concatenate(([True], key[1:] != key[:-1]))
    for at in [*range(8, length - 7, 8), length - 8][: -(-length // 8) - 1]:
        tied = ~new
        tied[:-1] |= ~new[1:]
        tied = np.flatnonzero(tied)
        if not len(tied):
            break
        group, own = np.cumsum(new)[tied], order[tied]
        key = words[starts[own] + at].astype(np.uint64)
        again = np.lexsort((key, group))
        order[tied], key = own[again], key[again]
        new[tied[1:]] |= (key[1:] != key[:-1])
        new[tied[0]] = True
    return order, new


class RunIndex(NamedTuple):
    """A run-compressed Burrows-Wheeler transform of many pieces.

    Its rows are the strings of one length in lexical order, plus one row per
    piece for where it ends.  Rows with equal strings form a block, and those
    of a block with the same byte before them a run.  Each run is kept as one
    key, with the block that its string leads to when extended by that byte.
    The sample kept for a block is the earliest document with its string.
    """

    keys: np.ndarray
    targets: np.ndarray
    samples: np.ndarray
    entries: np.ndarray


def build_index(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, docs: np.ndarray, length: int) -> RunIndex:
    """Indexes pieces of counts[i] strings that begin at starts[i]; docs[i] is the earliest document with piece i.

    `text` has a spare byte after each piece and at least 8 at its end.
    """
    rows = counts + 1
    piece = np.repeat(np.arange(len(starts)), rows)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(rows) - rows, rows)
    at = starts[piece] + within
    order, new = context_order(text, at, length)
    block = np.cumsum(new) - 1
    within, at, piece = within[order], at[order], piece[order]
    last = within == counts[piece]
    samples = np.minimum.reduceat(np.where(last, np.iinfo(np.int64).max, docs[piece]), np.flatnonzero(new))
    entries = np.zeros(len(starts), np.int64)
    entries[piece[last]] = block[last]
    before = np.where(within > 0, text[at - 1].astype(np.int16), np.int16(-1))
    extended = np.argsort(before, kind="stable")[(before < 0).sum() :]
    keys = block[extended] << 8 | before[extended]
    keys, first = np.unique(keys, return_index=True)
    return RunIndex(keys, block[~last][first], samples, entries)


def stream(index: RunIndex, text: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The earliest document with each string of each piece, all pieces walked backwards in step."""
    ends = np.cumsum(counts)
    found = np.zeros(ends[-1] if len(ends) else 0, np.int64)
    first_run = np.minimum(np.searchsorted(index.keys, np.arange(len(index.samples)) << 8), max(len(index.keys) - 1, 0))
    active = np.argsort(-counts, kind="stable")
    block, left = index.entries[active], counts[active]
    for step in range(1, int(counts.max(initial=0)) + 1):
        on = np.searchsorted(-left, -step, "right")
        active, block, left = active[:on], block[:on], left[:on]
        byte = text[starts[active] + left - step]
        key, run = block << 8 | byte, first_run[block]
        other = np.flatnonzero(index.keys[run] != key)
        run[other] = np.searchsorted(index.keys, key[other])
        block = index.targets[run]
        found[ends[active] - step] = index.samples[block]
    return found


def _repeats(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Where stretches covered by strings that an earlier document has begin and end."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    docs, places, counts = (meeting.flat(held, c) for c in ("docs", "places", "counts"))
    text = np.frombuffer(b"".join([x.as_buffer().to_pybytes() for b in held for x in b.column("texts")]) + bytes(8), np.uint8)
    held.clear()
    counts = counts.astype(np.int64)
    ends = np.cumsum(counts + length - 1)
    starts = ends - counts - length + 1
    names = np.zeros(len(starts), np.uint64)
    for k in range(0, len(starts), 1 << 14):
        own = slice(k, k + (1 << 14))
        base = starts[own][0]
        names[own] = run_hashes(byte_codes(text[base : ends[own][-1]]), starts[own] - base, ends[own] - base)
    _, kind = np.unique(names, return_inverse=True)
    order = np.lexsort((docs, kind))
    first = order[np.concatenate(([True], kind[order][1:] != kind[order][:-1]))]
    sizes = counts[first] + length
    apart = np.cumsum(sizes) - sizes
    spaced = np.zeros(sizes.sum() + 8, np.uint8)
    spaced[np.repeat(apart - (np.cumsum(sizes - 1) - sizes + 1), sizes - 1) + np.arange((sizes - 1).sum())] = taken_out(text, starts[first], ends[first])
    del text
    index = build_index(spaced, apart, counts[first], docs[first], length)
    earliest = stream(index, spaced, apart, counts[first])
    del spaced, index
    base = np.cumsum(counts[first]) - counts[first]
    found = []
    for k in range(0, len(docs), 1 << 16):
        own = slice(k, k + (1 << 16))
        n = counts[own]
        piece = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
        late = earliest[base[kind[own]][piece] + within] < docs[own][piece]
        piece, at = piece[late], places[own][piece[late]] + within[late]
        if not len(at):
            continue
        new = np.concatenate(([True], (piece[1:] != piece[:-1]) | (at[1:] != at[:-1] + 1)))
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(at)) - 1
        found.append((docs[own][piece[begin]], at[begin], at[end] + length))
    if found:
        doc, begin, end = map(np.concatenate, zip(*found))
        yield meeting.returned(doc, [begin.astype(np.int32), end.astype(np.int32)], buckets)


def removed_bytes(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the bytes in any of the stretches; what lies beyond `size` is ignored."""
    step = np.zeros(size + 1, np.int64)
    np.add.at(step, np.minimum(starts, size), 1)
    np.add.at(step, np.minimum(ends, size), -1)
    return np.cumsum(step[:-1]) > 0


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in pieces([batch], "text"):
            out = []
            texts = memoryview(data)
            lists = [rows.column(c) for c in ("starts", "ends")]
            flat = [x.flatten().to_numpy() for x in lists]
            at = np.concatenate(([0], np.cumsum(lists[0].value_lengths().fill_null(0).to_numpy())))
            for k in range(rows.num_rows):
                own = texts[offsets[k] : offsets[k + 1]]
                if at[k] == at[k + 1]:
                    out.append((len(own), 0, 0, bytes(own)))
                    continue
                gone = removed_bytes(len(own), *[x[at[k] : at[k + 1]] for x in flat])
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
                out.append((len(own), int(gone.sum()), spans, np.frombuffer(own, np.uint8)[~gone].tobytes()))
            sizes, removed, spans, kept = zip(*out)
            found = [pa.array(sizes), pa.array(removed), pa.array(spans), pa.array([hashlib.sha256(x).hexdigest() for x in kept]), pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string())]
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
            carried = [c for c in rows.schema.names if c not in ("text", "starts", "ends")]
            yield pa.record_batch([*map(rows.column, carried), *found], [*carried, *names])


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Every document without the byte strings of `length` that a document with a smaller id has.

    Columns: doc_id, carried (a struct of the columns named in `carry`, if
    any), n_bytes, n_removed, n_spans (stretches removed), kept_sha256 (of the
    remaining bytes) and kept_text (the same as text; a character cut in two is
    dropped).  Texts count as UTF-8, null as empty, and strings are judged on
    the input.  Ids are whole numbers; rows that repeat an id count as one
    document and lose what any of them would; a row without an id stays whole
    and takes nothing from others.  `length` is 32 or more.
    """
    if length < 32:
        raise ValueError("length must be 32 or more")
    buckets = meeting.bucket_count(docs.sparkSession)
    carried = [F.struct(*carry).alias("carried")] if carry else []
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), *carried)
    seeds = texts.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(lambda x: _seeds(x, length, SEED, buckets), meeting.SCHEMA)
    shared = meeting.meet(seeds, _shared)
    # Both joins shuffle the same columns of the documents in the same way, so Spark shuffles them once.
    suspects = texts.join(shared, "doc_id", "left").mapInArrow(lambda x: _suspects(x, length, SEED, buckets), "bucket int, docs array<long>, places array<int>, counts array<int>, texts binary")
    repeats = suspects.where(F.size("docs") > 0).repartitionById(buckets, "bucket").mapInArrow(lambda x: _repeats(x, length, buckets), meeting.return_schema("int", "int"))
    spans = meeting.gathered(repeats, starts="int", ends="int")
    schema = StructType([f for f in texts.schema if f.name != "text"])
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept_sha256", "string"), ("kept_text", "string")):
        schema.add(name, kind)
    return texts.join(spans, "doc_id", "left").mapInArrow(_kept, schema)


def deduplicated(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with all their columns, the texts without what earlier documents have."""
    found = without_repeats(docs, length, id_col, text_col, [c for c in docs.columns if c != text_col])
    return found.select(*[F.col("kept_text" if c == text_col else f"carried.`{c}`").alias(c) for c in docs.columns])
