"""Finds benchmark passages in training documents with suffix arrays.

Every task sorts the word suffixes of its share of the documents and looks up
each benchmark window by binary search.  Neighbouring windows that match merge
into the longest verbatim matches.  Documents never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.storage import stored
from crease.llm.text import LOWER, pieces, word_bounds, word_hashes

#: Bytes of words after lower-casing: 0-9, a-z and everything beyond ASCII.
WORD = np.zeros(256, bool)
WORD[0x30:0x3A] = WORD[0x61:0x7B] = WORD[0x80:] = True

BLOCK_BYTES = 16 << 20
_SHARD_BYTES = 3 << 20


class Windows(NamedTuple):
    """Benchmark windows: window i is words[starts[i]:][:lengths[i]] of item items[i]."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str | None]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = LOWER[data]
    starts, ends, rows = word_bounds(WORD[low], offsets)
    return word_hashes(low, starts, ends), rows


def windows_of(items: list[tuple[str | None, str | None]], window: int) -> Windows:
    """Every run of `window` words of each item; a shorter item is one window, one without words none."""
    data = [(text or "").encode() for _, text in items]
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in data]))).astype(np.int64)
    words, rows = _words(np.frombuffer(b"".join(data), np.uint8), offsets)
    counts = np.diff(rows)
    number = np.where(counts, np.maximum(counts - window + 1, 1), 0)
    item = np.repeat(np.arange(len(items)), number)
    within = np.arange(len(item)) - np.repeat(np.cumsum(number) - number, number)
    return Windows(words, rows[item] + within, np.minimum(counts, window)[item], item, [name for name, _ in items])


def suffix_array(ranks: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the next `depth` values, shorter suffixes first; values are 1 or more."""
    known = 1
    while True:
        bits = int(ranks.max(initial=1)).bit_length()
        take = max(min(63 // bits, -(-depth // known)), 1)
        key = np.zeros(len(ranks), np.int64)
        for k in range(take):
            key <<= bits
            key[: max(len(ranks) - k * known, 0)] |= ranks[k * known :]
        order = np.argsort(key, kind="stable")
        known *= take
        if known >= depth:
            return order
        key = key[order]
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.cumsum(np.concatenate(([1], key[1:] != key[:-1])))


def _bound(ranks: np.ndarray, order: np.ndarray, asked: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
    """Binary search in a suffix array for the first suffix not before (or after) each asked prefix."""
    low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(order))
    columns = np.arange(asked.shape[1])
    padded = np.concatenate((ranks, np.zeros(asked.shape[1], ranks.dtype)))
    ignored = columns[None, :] >= lengths[:, None]
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        there = padded[order[middle][:, None] + columns]
        differs = (there != asked) & ~ignored
        first = differs.argmax(1)
        rows = np.arange(len(asked))
        smaller = np.where(differs.any(1), there[rows, first] < asked[rows, first], after)
        going = low < high
        low = np.where(going & smaller, middle + 1, low)
        high = np.where(going & ~smaller, middle, high)
    return low


def occurrences(words: np.ndarray, windows: Windows, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, position) of every occurrence of a window among the words of a shard."""
    none = np.zeros(0, np.int64)
    if not len(words) or not len(windows.starts):
        return none, none
    known, ranks = np.unique(words, return_inverse=True)
    place = np.minimum(np.searchsorted(known, windows.words), len(known) - 1)
    asked = np.where(known[place] == windows.words, place + 1, 0)
    missing = np.concatenate(([0], np.cumsum(asked == 0)))
    able = np.flatnonzero(missing[windows.starts + windows.lengths] == missing[windows.starts])
    if not len(able):
        return none, none
    lengths = windows.lengths[able]
    columns = np.minimum(windows.starts[able][:, None] + np.arange(depth), len(asked) - 1)
    ranks = ranks.astype(np.int64) + 1
    order = suffix_array(ranks, depth)
    low, high = (_bound(ranks, order, asked[columns], lengths, after) for after in (False, True))
    count = high - low
    at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.repeat(able, count), order[at]


class Hits(NamedTuple):
    """Matches in a piece of text: `words` and `places` hold where each row begins among its words and in `hit`.

    `hit` lists the positions, within their rows, of all words in a match, and
    `found`, `at` and `rows` the window, the first word and the row of each match.
    """

    words: np.ndarray
    places: np.ndarray
    hit: np.ndarray
    found: np.ndarray
    at: np.ndarray
    rows: np.ndarray


def _hits(batches: Iterator[pa.RecordBatch], text_col: str, windows: Windows, window: int) -> Iterator[tuple[pa.RecordBatch, Hits]]:
    for rows, data, offsets in pieces(batches, text_col, _SHARD_BYTES):
        words, first = _words(data, offsets)
        found, at = occurrences(words, windows, window)
        lengths = windows.lengths[found]
        row = np.searchsorted(first, at, "right") - 1
        whole = at + lengths <= first[row + 1]
        found, at, lengths, row = found[whole], at[whole], lengths[whole], row[whole]
        step = np.zeros(len(words) + 1, np.int64)
        np.add.at(step, at, 1)
        np.add.at(step, at + lengths, -1)
        hit = np.flatnonzero(np.cumsum(step)[:-1] > 0)
        hit_rows = np.searchsorted(hit, first)
        yield rows, Hits(first, hit_rows, hit - np.repeat(first[:-1], np.diff(hit_rows)), found, at, row)


def _longest(windows: Windows, hits: Hits) -> tuple[np.ndarray, ...]:
    """(row, start, end, item, start in the item) of every longest verbatim match, by row and start.

    Windows that follow each other both in a text and in an item are one match.
    """
    shift, item = hits.at - windows.starts[hits.found], windows.items[hits.found]
    order = np.lexsort((hits.at, shift, item, hits.rows))
    found, at = hits.found[order], hits.at[order]
    fresh = np.ones(len(at) + 1, bool)
    fresh[1:-1] = np.diff(at) != 1
    for x in (shift, item, hits.rows):
        fresh[1:-1] |= np.diff(x[order]) != 0
    edges = np.flatnonzero(fresh)
    first, last = edges[:-1], edges[1:] - 1
    row, item = hits.rows[order][first], item[order][first]
    begin = hits.words[row]
    inside = windows.starts[found[first]] - windows.starts[np.searchsorted(windows.items, item)]
    matches = row, at[first] - begin, at[last] + windows.lengths[found[last]] - begin, item, inside
    by_place = np.lexsort((inside, item, matches[1], row))
    return tuple(x[by_place] for x in matches)


def _search(batches: Iterator[pa.RecordBatch], shared, window: int) -> Iterator[pa.RecordBatch]:
    windows: Windows = shared.value
    for rows, hits in _hits(batches, "text", windows, window):
        pairs = np.unique(hits.rows * len(windows.names) + windows.items[hits.found])
        item_rows = np.searchsorted(pairs, np.arange(rows.num_rows + 1) * len(windows.names))
        names = [windows.names[k] for k in (pairs % max(len(windows.names), 1)).tolist()]
        keys = [c for c in rows.schema.names if c != "text"]
        row, start, end, item, inside = _longest(windows, hits)
        named = pa.array([windows.names[k] for k in item.tolist()], pa.string())
        matches = pa.StructArray.from_arrays([*map(pa.array, (start, end)), named, pa.array(inside)], ["start", "end", "item", "item_start"])
        yield pa.record_batch(
            [
                *map(rows.column, keys),
                pa.array(np.diff(hits.words)),
                pa.ListArray.from_arrays(pa.array(hits.places, pa.int32()), pa.array(hits.hit, pa.int64())),
                pa.ListArray.from_arrays(pa.array(item_rows, pa.int32()), pa.array(names, pa.string())),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows.num_rows + 1)), pa.int32()), matches),
            ],
            [*keys, "n_words", "hit", "items", "matches"],
        )


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, limit: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark in blocks of bounded size, one at a time on the driver."""
    block, size = [], 0
    for name, text in benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        if block and size + len(text or "") > limit:
            yield block
            block, size = [], 0
        block.append((name, text))
        size += len(text or "")
    yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_words, hit, items, matches): word positions in benchmark passages and the items they come from.

    `matches` holds every longest verbatim match: its first word and the word
    after its last, counted from 0, its item, and where it begins in the item.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased.  A passage is `window` consecutive words of an item, or the
    whole item if it has fewer.  A null or empty text has no words.  Items that
    repeat an id count once.  The benchmark is sent to the tasks in blocks of
    at most `block_bytes`, each searched in a pass of its own.  Each row of
    `docs` gives one row, whatever its id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_words long, hit array<long>, items array<string>, matches array<struct<start: long, end: long, item: string, item_start: long>>"
    shared = [spark.sparkContext.broadcast(windows_of(b, window)) for b in _blocks(benchmark, item_col, item_text_col, block_bytes)]
    if len(shared) == 1:
        return texts.mapInArrow(partial(_search, shared=shared[0], window=window), schema)
    texts = stored(texts.select(F.monotonically_increasing_id().alias("row"), "*"))
    passes = [texts.mapInArrow(partial(_search, shared=block, window=window), f"row long, {schema}") for block in shared]
    merged = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return reduce(DataFrame.unionAll, passes).groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), merged("hit"), merged("items"), F.flatten(F.collect_list("matches")).alias("matches")).drop("row")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: words, words in benchmark passages, items found, a digest of their ids, the verdict, and the words of the longest match."""
    found = benchmark_hits(docs, benchmark, window)
    items = F.array_sort(F.array_distinct(F.array_compact("items")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit").cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        (F.size("hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["end"] - m["start"])), F.lit(0)).alias("longest_match"),
    )


def _clean(batches: Iterator[pa.RecordBatch], shared, window: int, text_col: str) -> Iterator[pa.RecordBatch]:
    for rows, hits in _hits(batches, text_col, shared.value, window):
        yield rows.filter(pa.array(np.diff(hits.places) == 0))


def uncontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of `docs` without any benchmark passage, with all their columns.

    Passages are those of `benchmark_hits`.  Each row is judged by itself,
    whatever its id, and dropped where it stands, without a shuffle.
    """
    context = docs.sparkSession.sparkContext
    for block in _blocks(benchmark, item_col, item_text_col, block_bytes):
        docs = docs.mapInArrow(partial(_clean, shared=context.broadcast(windows_of(block, window)), window=window, text_col=text_col), docs.schema)
    return docs
