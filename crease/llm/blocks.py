"""Removes long word sequences that occur more than once, found by fixed-block anchors.

Every document is cut into blocks of equal length that do not overlap.  A
window of about two blocks always holds a whole one, so if its words stand
anywhere else, that block also turns up there as one of the rolling windows of
block length.  Rolling windows probe the index of blocks; around the hits, the
full windows are compared and those that repeat are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm import meeting
from crease.llm.run_index import taken_out
from crease.llm.text import SPACE, pieces, rolling_hashes, word_bounds, word_hashes

WINDOW = 35


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first word of each row, hashes) of the words."""
    starts, ends, rows = word_bounds(~SPACE[data], offsets)
    return starts, ends, rows, word_hashes(data, starts, ends)


def whole_windows(rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, row) of every run of `length` words that lies within one row."""
    number = np.maximum(np.diff(rows) - length + 1, 0)
    row = np.repeat(np.arange(len(number)), number)
    return rows[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number), row


def _probes(batches: Iterator[pa.RecordBatch], block: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Every rolling window of block length; the flag marks the blocks themselves."""
    for texts, data, offsets in pieces(batches, "text"):
        _, _, rows, words = _words(data, offsets)
        at, row = whole_windows(rows, block)
        aligned = ((at - rows[row]) % block == 0).astype(np.uint32)
        yield meeting.deal(rolling_hashes(words, block)[at], row, texts.column("doc_id").to_numpy(), aligned, buckets)


def _hits(codes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Codes of a block that some other window has as well."""
    flags, codes = codes & np.uint32(1), codes >> np.uint32(1)
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    sizes = np.diff(np.append(first, len(codes)))
    return np.repeat((sizes > 1) & (np.maximum.reduceat(flags, first) > 0), sizes)


def _windows(batches: Iterator[pa.RecordBatch], window: int, block: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The windows that hold a hit, dealt by the hash of their words."""
    for texts, data, offsets in pieces(batches, "text"):
        _, _, rows, words = _words(data, offsets)
        known = texts.column("codes")
        at, row = whole_windows(rows, block)
        mine = np.repeat(np.arange(texts.num_rows, dtype=np.uint64), known.value_lengths().fill_null(0).to_numpy())
        asked = row.astype(np.uint64) << np.uint64(31) | rolling_hashes(words, block)[at] >> np.uint64(33)
        hit = np.zeros(len(words) + 1, np.int64)
        hit[at[np.isin(asked, mine << np.uint64(31) | (known.flatten().to_numpy().view(np.uint32) >> np.uint32(1)))] + 1] = 1
        hit = np.cumsum(hit)
        at, row = whole_windows(rows, window)
        near = hit[at + window - block + 1] > hit[at]
        at, row = at[near], row[near]
        hashes = rolling_hashes(words, window)[at]
        order, starts = meeting.by_bucket(hashes, buckets)
        first = meeting.runs(row[order], starts)
        per_bucket = np.searchsorted(first, starts)
        yield pa.record_batch(
            [
                pa.array(np.arange(buckets), pa.int32()),
                meeting.lists(texts.column("doc_id").fill_null(0).to_numpy()[row[order][first]], per_bucket, pa.int64()),
                meeting.lists(np.diff(np.append(first, len(order))), per_bucket, pa.int32()),
                meeting.lists(hashes[order].view(np.int64), starts, pa.int64()),
                meeting.lists((at - rows[row])[order], starts, pa.int32()),
            ],
            ["bucket", "docs", "counts", "hashes", "places"],
        )


def _repeats(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Where the windows begin whose words stand in more than one place."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    hashes, places = meeting.flat(held, "hashes"), meeting.flat(held, "places")
    docs = np.repeat(meeting.flat(held, "docs"), meeting.flat(held, "counts"))
    held.clear()
    order = np.argsort(hashes)
    hashes = hashes[order]
    same = hashes[1:] == hashes[:-1]
    again = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    yield meeting.returned(docs[again], [places[again]], buckets)


def _kept(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for texts, data, offsets in pieces(batches, "text"):
        starts, ends, rows = word_bounds(~SPACE[data], offsets)
        places = texts.column("places")
        row = np.repeat(np.arange(texts.num_rows), places.value_lengths().fill_null(0).to_numpy())
        at = rows[row] + places.flatten().to_numpy()
        step = np.zeros(len(starts) + 1, np.int64)
        np.add.at(step, np.minimum(at, rows[row + 1]), 1)
        np.add.at(step, np.minimum(at + window, rows[row + 1]), -1)
        keep = np.cumsum(step[:-1]) == 0
        sizes = (ends - starts)[keep] + 1
        joined = taken_out(np.append(data, np.uint8(0)), starts[keep], ends[keep] + 1).copy()
        stops = np.cumsum(sizes)
        joined[stops - 1] = 0x20
        kept = np.concatenate(([0], np.cumsum(keep)))[rows]
        cuts = np.concatenate(([0], stops))[kept]
        view = memoryview(joined)
        out = [bytes(view[a : max(b - 1, a)]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
        found = [pa.array(np.diff(rows)), pa.array(np.diff(rows) - np.diff(kept)), pa.array([hashlib.sha256(x).hexdigest() for x in out]), pa.array([x.decode() for x in out], pa.string())]
        yield pa.record_batch([texts.column("doc_id"), *found], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def without_repeated_windows(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the runs of `window` words that also stand anywhere else, in it or in another.

    Columns: doc_id, n_words, n_removed, kept_sha256 and kept_text (the words
    left, joined by one space).  Words are split at ASCII white space and
    compared as they are; a null text has none.  All copies of a window go, the first
    too.  Rows that repeat an id count as places of their own, and each loses
    what any of them would; a row without an id stays whole and takes nothing
    from others.
    """
    block = (window + 1) // 2
    buckets = meeting.bucket_count(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    hits = meeting.meet(texts.where("doc_id IS NOT NULL").mapInArrow(lambda x: _probes(x, block, buckets), meeting.SCHEMA), _hits)
    # Both joins shuffle the documents in the same way, so Spark shuffles them once.
    near = texts.join(hits, "doc_id", "left").mapInArrow(lambda x: _windows(x, window, block, buckets), "bucket int, docs array<long>, counts array<int>, hashes array<long>, places array<int>")
    repeats = near.where(F.size("docs") > 0).repartitionById(buckets, "bucket").mapInArrow(lambda x: _repeats(x, buckets), meeting.return_schema("int"))
    return texts.join(meeting.gathered(repeats, places="int"), "doc_id", "left").mapInArrow(lambda x: _kept(x, window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
