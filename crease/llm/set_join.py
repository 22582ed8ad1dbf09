"""Links texts whose sets of word shingles are nearly equal, by prefixes of token combinations.

Sets that are alike enough differ in few tokens.  Sort the tokens of all sets
rarest first: then two such sets share a token within short prefixes.  A
frequent token would bring together many sets that have nothing else in common,
so frequent tokens count only in combinations of two or three, and prefixes are
extended so that some combination is still shared.  What meets is then compared
in full.

Most texts have so many shingles of their own that nothing can be like them.
They are found first, from a part of all shingles, and take no part in the join.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm import meeting
from crease.llm.components import connected_components
from crease.llm.storage import repeats, stored
from crease.llm.text import LOWER, SPACE, mix, pieces, rolling_hashes, run_hashes, word_bounds, word_hashes

#: Tokens in more sets than this count in combinations of two, and of three.
FREQUENT = (8, 256)

#: Groups of sets that share a combination are compared in blocks of this many.
BLOCK = 512

#: Words of 64 bits in a sketch of a set.
SKETCH = 8

#: Texts are looked up by so many bits of their hashes before they are moved, in a list of at most four million.
CODE_BITS = 22


def shingle_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, tokens, bounds): the set of row i is tokens[bounds[i]:bounds[i + 1]], distinct and ascending."""
    for texts, data, offsets in pieces(batches, "text"):
        data = LOWER[data]
        starts, ends, rows = word_bounds(~SPACE[data], offsets)
        words = word_hashes(data, starts, ends)
        runs, number = rolling_hashes(words, shingle), np.diff(rows)
        short = np.flatnonzero((number > 0) & (number < shingle))
        whole = dict(zip(short.tolist(), run_hashes(words, rows[short], rows[short + 1])))
        sets = [np.unique(runs[a : b - shingle + 1]) if b - a >= shingle else np.array([whole[i]] if b > a else [], np.uint64) for i, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist()))]
        yield texts, np.concatenate(sets), np.concatenate(([0], np.cumsum([len(x) for x in sets])))


def set_ids(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens), dtype=np.uint64)))
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sampled(tokens: np.ndarray, share: float) -> np.ndarray:
    """Which tokens belong to a fixed part of all."""
    return (tokens >> np.uint64(12) & np.uint64(0xFFFF)) < np.uint64(share * 0x10000)


def _asked(batches: Iterator[pa.RecordBatch], shingle: int, share: float, buckets: int) -> Iterator[pa.RecordBatch]:
    """The sampled tokens, each once per piece, with the set that has it; the flag marks those of several sets.

    A last row per piece, without codes, says how many tokens each set shares within the piece.
    """
    for _, tokens, bounds in shingle_sets(batches, shingle):
        ids = set_ids(tokens, bounds)
        _, first = np.unique(ids, return_index=True)
        row = np.repeat(np.arange(len(ids)), np.diff(bounds))
        taken = np.isin(row, first) & _sampled(tokens, share)
        tokens, row = tokens[taken], row[taken]
        tokens, at, back, counts = np.unique(tokens, return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(row[at], kind="stable")
        dealt = meeting.deal(tokens[order], row[at][order], ids, (counts > 1)[order].astype(np.uint32), buckets)
        yield dealt
        sharing, credits = np.unique(row[counts[back] > 1], return_counts=True)
        if len(sharing):
            place = int(ids[0].view(np.uint64) % np.uint64(buckets))
            yield pa.record_batch([pa.array([x], f.type) for x, f in zip((place, ids[sharing], credits, []), dealt.schema)], schema=dealt.schema)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set_id, shared): how many of its sampled tokens other sets have too; sets without any are left out."""
    held = []
    for batch in batches:
        counted = pa.compute.equal(pa.compute.list_value_length(batch.column("codes")), 0)
        within = batch.filter(counted)
        yield pa.record_batch([within.column("docs").flatten(), within.column("counts").flatten()], ["set_id", "shared"])
        held.append(batch.filter(pa.compute.invert(counted)))
    held = [b for b in held if b.num_rows]
    if not held:
        return
    codes = meeting.flat(held, "codes").view(np.uint32)
    sets = np.repeat(meeting.flat(held, "docs"), meeting.flat(held, "counts"))
    held.clear()
    order = np.argsort(codes)
    codes, sets = codes[order], sets[order]
    first = np.flatnonzero(np.concatenate(([True], codes[1:] >> 1 != codes[:-1] >> 1)))
    alone = np.minimum.reduceat(sets, first) == np.maximum.reduceat(sets, first)
    alone &= np.maximum.reduceat(codes & np.uint32(1), first) == 0
    met = ~np.repeat(alone, np.diff(np.append(first, len(codes)))) & (codes & np.uint32(1) == 0)
    found, counts = np.unique(sets[met], return_counts=True)
    yield pa.record_batch([pa.array(found), pa.array(counts, pa.int32())], ["set_id", "shared"])


def _packed(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """One row per piece of text with all its sets, under a number of its own."""
    for _, tokens, bounds in shingle_sets(batches, shingle):
        columns = (set_ids(tokens, bounds), np.diff(bounds), tokens.view(np.int64))
        yield pa.record_batch([pa.array([int.from_bytes(os.urandom(8), "little", signed=True)]), *(pa.array([x], pa.list_(pa.from_numpy_dtype(x.dtype))) for x in columns)], ["pack", "set_ids", "sizes", "tokens"])


def _by_bucket(tokens: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct tokens in the order of their buckets, where buckets begin, place of each given token, counts)."""
    distinct, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    order, starts = meeting.by_bucket(distinct, buckets)
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return distinct[order], starts, back[place], counts[order]


def _tallied(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each bucket, the distinct tokens of a pack and how many of its sets have them."""
    for batch in batches:
        for k in range(batch.num_rows):
            tokens, starts, _, counts = _by_bucket(batch.column("tokens")[k].values.to_numpy().view(np.uint64), buckets)
            codes = (tokens >> np.uint64(32)).astype(np.uint32).view(np.int32)
            out = pa.record_batch([pa.array(np.arange(buckets), pa.int32()), pa.array([batch.column("pack")[k].as_py()] * buckets), meeting.lists(codes, starts, pa.int32()), meeting.lists(counts, starts, pa.int32())], ["bucket", "pack", "codes", "counts"])
            yield out.filter(pa.array(np.diff(starts) > 0))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with the counts over all packs, in the order of the codes."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    _, place = np.unique(meeting.flat(held, "codes"), return_inverse=True)
    totals = np.bincount(place, meeting.flat(held, "counts")).astype(np.int64)[place]
    start = 0
    for batch in held:
        bounds = np.append(0, np.cumsum(batch.column("codes").value_lengths().to_numpy()))
        own = totals[start : start + bounds[-1]]
        start += bounds[-1]
        yield pa.record_batch([batch.column("pack"), batch.column("bucket"), meeting.lists(np.minimum(own, 1 << 30), bounds, pa.int32())], ["pack", "bucket", "totals"])


def _ranked(batches: Iterator[pa.RecordBatch], buckets: int, similarity: int) -> Iterator[pa.RecordBatch]:
    """(set_id, n, counts, tokens): the tokens of each set that other sets have too, rarest first.

    Sets with more tokens of their own than a linked set may have are left out.
    """
    for batch in batches:
        for k in range(batch.num_rows):
            sets, sizes, tokens = (batch.column(c)[k].values.to_numpy() for c in ("set_ids", "sizes", "tokens"))
            _, _, place, _ = _by_bucket(tokens.view(np.uint64), buckets)
            counts = batch.column("totals")[k].values.to_numpy()[place]
            row = np.repeat(np.arange(len(sets)), sizes)
            common = np.bincount(row[counts > 1], minlength=len(sets))
            fits = sizes - common <= sizes * (100 - similarity) // 100
            kept = (counts > 1) & fits[row]
            tokens, counts, row = tokens[kept], counts[kept], row[kept]
            order = np.lexsort((tokens, counts, row))
            bounds = np.append(0, np.cumsum(common[fits]))
            yield pa.record_batch([pa.array(sets[fits]), pa.array(sizes[fits], pa.int32()), meeting.lists(counts[order], bounds, pa.int32()), meeting.lists(tokens[order], bounds, pa.int64())], ["set_id", "n", "counts", "tokens"])


def differing(n: int, similarity: int) -> int:
    """How many of its `n` tokens a set may have that a linked set lacks."""
    return n * (100 - similarity) // 100


@cache
def classes(band: int, similarity: int) -> tuple[int, int]:
    """(longest combination, number of classes each length is split into) for sets of about 2 ** band tokens.

    Every class of combinations of k tokens costs k - 1 tokens of prefix, and
    even the smallest set that is looked up in the band must have them.
    """
    smallest = -(-(similarity**2) * 2**band // 10_000)
    split = max(2**band * (100 - similarity) // 400, 1)
    longest = max(k for k in (1, 2, 3) if split * k * (k - 1) // 2 <= max(smallest - 1, 0))
    return longest, split


def signatures(n: int, counts: list[int], tokens: list[int], similarity: int) -> set[int]:
    """Keys under which a set of `n` tokens meets every set it is linked with.

    `tokens` are those that other sets have too, rarest first, and `counts` how
    many sets have each.  Sets meet in the band of the larger one.
    """
    out = set()
    for band in {n.bit_length() - 1, (100 * n // similarity).bit_length() - 1}:
        longest, split = classes(band, similarity)
        need = differing(n, similarity) + 1 - (n - len(tokens))
        earlier: dict[tuple[int, int], list[int]] = {}
        for count, token in zip(counts, tokens):
            if need <= 0:
                break
            k = min(1 + sum(count > x for x in FREQUENT), longest)
            if k == 1:
                out.add(hash((band, token)))
                need -= 1
                continue
            before = earlier.setdefault((k, token % split), [])
            if k == 2:
                out.update(hash((band, x, token)) for x in before)
            else:
                out.update(hash((band, x, y, token)) for i, x in enumerate(before) for y in before[i + 1 :])
            need -= len(before) >= k - 1
            before.append(token)
    return out


def _signed(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            part = batch.slice(k, 256)
            found = [signatures(n, c, t, similarity) for n, c, t in zip(*(part.column(x).to_pylist() for x in ("n", "counts", "tokens")))]
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            keys = np.fromiter((x for s in found for x in s), np.int64, len(row))
            shared = part.column("tokens").value_lengths()
            common = pa.array([sum(c) / n for n, c in zip(part.column("n").to_pylist(), part.column("counts").to_pylist())], pa.float32())
            columns = (part.column("set_id"), part.column("n"), shared, common)
            yield pa.record_batch([pa.array(keys), *(x.take(pa.array(row)) for x in columns)], ["key", "set_id", "n", "shared", "common"])


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set_id, b0, b1, ...): for each class of the set's shared tokens, whether their number is odd.

    Every class in which two sets differ holds at least one token that only one of them has.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column("tokens").value_lengths().to_numpy()
        tokens = batch.column("tokens").flatten().to_numpy().view(np.uint64)
        classes_ = 64 * SKETCH
        at = np.repeat(np.arange(len(lengths)), lengths) * classes_ + (tokens % np.uint64(classes_)).astype(np.int64)
        odd = (np.bincount(at, minlength=len(lengths) * classes_) & 1).astype(np.uint8)
        bits = np.packbits(odd).view(np.int64).reshape(len(lengths), SKETCH)
        yield pa.record_batch([batch.column("set_id"), *(pa.array(bits[:, k].copy()) for k in range(SKETCH))], ["set_id", *(f"b{k}" for k in range(SKETCH))])


def _verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) that are linked, by all their tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for k in range(batch.num_rows):
                x, y = (batch.column(c)[k].values.to_numpy() for c in ("tokens_a", "tokens_b"))
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= similarity * (batch.column("n_a")[k].as_py() + batch.column("n_b")[k].as_py() - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    side = lambda x: sets.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("tokens").alias(f"tokens_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "tokens_a", "tokens_b").mapInArrow(run, "a long, b long")


def _possible(similarity: int) -> str:
    """Whether sizes and numbers of shared tokens allow two sets to be linked."""
    return f"100 * least(shared_a, shared_b) >= {similarity} * (n_a + n_b - least(shared_a, shared_b))"


def _near_enough(similarity: int) -> str:
    """Whether sketches allow two sets to be linked: tokens that no other set has differ for certain, as do odd classes."""
    odd = " + ".join(f"bit_count(b{k}_a ^ b{k}_b)" for k in range(SKETCH))
    return f"{100 + similarity} * (n_a - shared_a + n_b - shared_b + {odd}) <= {100 - similarity} * (n_a + n_b)"


def _links(sets: DataFrame, similarity: int) -> DataFrame:
    """(a, b): enough links between the sets to connect all that are connected."""
    keys = stored(sets.select("set_id", "n", "counts", "tokens").mapInArrow(lambda x: _signed(x, similarity), "key long, set_id long, n int, shared int, common float"))

    # Each group is first compared with one member only, whose tokens are the most common: where copies
    # were made from one text, that is the text.  This joins large groups of near copies.
    lead = keys.groupBy("key").agg(F.min(F.struct(-F.col("common"), "set_id", "n", "shared")).alias("lead"), F.count("*").alias("size")).where("size > 1")
    met = keys.join(lead, "key").select(F.col("lead.set_id").alias("a"), F.col("set_id").alias("b"), F.col("lead.n").alias("n_a"), F.col("n").alias("n_b"), F.col("lead.shared").alias("shared_a"), F.col("shared").alias("shared_b"))
    tried = stored(met.where("a <> b").where(_possible(similarity)).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = stored(_verified(tried, sets, similarity))

    # In groups that are still apart, members outside the largest part are compared with all others, in blocks.
    roots = connected_components(links).toDF("set_id", "root")
    rooted = keys.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    parts = rooted.groupBy("key", "root").agg(F.count("*").alias("size"))
    apart = parts.groupBy("key").agg(F.max(F.struct("size", "root")).getField("root").alias("main"), F.max("size").alias("most"), F.sum("size").alias("size")).where("most < size AND size > 2")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    apart = apart.select("key", "main", blocks(F.col("size") - F.col("most")).alias("rows"), blocks(F.col("size")).alias("columns"))
    sketches = sets.select("set_id", "tokens").mapInArrow(_sketches, ", ".join(["set_id long", *(f"b{k} long" for k in range(SKETCH))]))
    members = stored(rooted.drop("common").join(apart, "key").join(sketches, "set_id"))

    def side(x: str, rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        block = F.pmod(F.xxhash64("set_id"), F.col(own_blocks)).cast("int")
        named = [F.col(c).alias(f"{c}_{x}") for c in ("set_id", "root", "n", "shared", *(f"b{k}" for k in range(SKETCH)))]
        return rows.select("key", block.alias(own), F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)).alias(other), (F.col("root") == F.col("main")).alias(f"main_{x}"), *named)

    pairs = side("a", members.where("root <> main"), "i", "rows", "j", "columns").join(side("b", members, "j", "columns", "i", "rows"), ["key", "i", "j"])
    pairs = pairs.where("root_a <> root_b AND (main_b OR set_id_a < set_id_b)").where(_possible(similarity)).where(_near_enough(similarity))
    pairs = pairs.select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct()
    return links.unionByName(_verified(stored(pairs.join(tried, ["a", "b"], "left_anti")), sets, similarity))


def _likely(texts: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of `texts` that may be in `listed` (text_hash): nearly all others are dropped where they are read.

    Whole texts are costly to shuffle, and a long list of exact rows does not fit a broadcast.
    """
    code = lambda x: x.bitwiseAND(F.lit((1 << CODE_BITS) - 1)).cast("int")
    codes = listed.select(code(F.col("text_hash")).alias("_code")).distinct()
    return texts.join(F.broadcast(codes), code(F.xxhash64("text")) == F.col("_code"), "left_semi")


def similar_sets(docs: DataFrame, shingle: int = 5, similarity: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): every row of `docs` with the group of similar texts it belongs to.

    Words are split at ASCII white space, with A-Z in lower case.  A text's set
    holds its distinct runs of `shingle` words; a shorter text counts as one run.
    Two texts are linked if their sets have at least `similarity` percent of all
    their runs in common.  A group is everything that links connect, named by its
    smallest id.

    A text without words has an empty set and is linked with nothing, nor is a
    null.  Rows that repeat an id each get a row, and link what any of them
    does.  A row without an id is named by its group, or has a null name if the
    group has no ids.  An empty table gives an empty result.  Runs are compared
    by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    buckets = meeting.bucket_count(docs.sparkSession)
    share = min(3 * (100 - similarity) / 200, 1)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, bounds in shingle_sets(batches, shingle):
            taken = np.append(0, np.cumsum(_sampled(tokens, share)))[bounds]
            yield pa.record_batch([rows.column("doc_id"), rows.column("text_hash"), pa.array(set_ids(tokens, bounds)), pa.array(np.diff(bounds), pa.int32()), pa.array(np.diff(taken), pa.int32())], ["doc_id", "text_hash", "set_id", "n", "sampled"])

    marked = stored(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(mark, "doc_id long, text_hash long, set_id long, n int, sampled int"))
    dealt = texts.select("text").mapInArrow(lambda x: _asked(x, shingle, share, buckets), meeting.SCHEMA)
    shared = dealt.where(F.size("docs") > 0).repartitionById(buckets, "bucket").mapInArrow(_shared, "set_id long, shared int").groupBy("set_id").agg(F.sum("shared").alias("shared"))
    distinct = marked.where("n > 0").groupBy("set_id", "n", "sampled").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("name"))

    # A set may differ from a larger one only if a single further token leaves them similar.
    smallest = -(-similarity // (100 - similarity)) if similarity < 100 else 1 << 31
    open_ = stored(distinct.where(F.col("n") >= smallest).join(shared, "set_id", "left").where(f"sampled - coalesce(shared, 0) <= n * {100 - similarity} div 100").select("first.doc_id", "first.text_hash"))

    chosen = _likely(texts, open_).join(open_.toDF("_id", "_hash"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left_semi")
    # Equal tokens meet once per piece of text, however many sets have them, and only their counts travel back.
    packs = stored(chosen.select("text").mapInArrow(lambda x: _packed(x, shingle), "pack long, set_ids array<long>, sizes array<long>, tokens array<long>"))
    tallied = packs.select("pack", "tokens").mapInArrow(lambda x: _tallied(x, buckets), "bucket int, pack long, codes array<int>, counts array<int>")
    totals = tallied.repartitionById(buckets, "bucket").mapInArrow(_totals, "pack long, bucket int, totals array<int>")
    totals = totals.groupBy("pack").agg(F.flatten(F.sort_array(F.collect_list(F.struct("bucket", "totals"))).getField("totals")).alias("totals"))
    ranked = stored(packs.join(totals, "pack").mapInArrow(lambda x: _ranked(x, buckets, similarity), "set_id long, n int, counts array<int>, tokens array<long>"))
    if repeats(ranked, "set_id"):  # rows that repeat an id and its text
        ranked = stored(ranked.dropDuplicates(["set_id"]))

    roots = connected_components(_links(ranked, similarity)).toDF("set_id", "root")
    grouped = distinct.select("set_id", "name").join(roots, "set_id")
    names = grouped.groupBy("root").agg(F.min("name").alias("joined"))
    named = distinct.select("set_id", "name").join(grouped.join(names, "root").select("set_id", "joined"), "set_id", "left").select("set_id", F.coalesce("joined", "name").alias("group_name"))
    component = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("group_name"))
    return marked.join(named, "set_id", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"))
