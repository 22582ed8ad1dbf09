"""Near copies by fingerprint, against all pairs."""

import re

import numpy as np
import xxhash

from crease.llm import simhash
from crease.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 4]), 42) for k in range(max(len(words) - 3, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_groups_equal_all_pairs(documents, texts):
    own = {doc: plain_fingerprint(t) for doc, t in texts.items()}
    want = groups([(a, b) for a in own for b in own if a < b and (own[a] ^ own[b]).bit_count() <= 4], own)
    got = {r["doc_id"]: (r["fp"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(documents).collect()}
    assert got == {doc: (own[doc], want[doc]) for doc in own}
    kept = simhash.one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_every_distance_and_cut_finds_all_links(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 12, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 63, (60, 6), dtype=np.uint64)
    fps = np.unique(np.concatenate([base, base[rng.integers(0, 12, 60)] ^ np.bitwise_xor.reduce(flips, 1)]))
    table = spark.createDataFrame([(int(x),) for x in fps], "fp long")
    for distance, segments in ((4, 3), (3, 4), (5, 2)):
        met = simhash._meetings(table, distance, segments).repartition(3, "key").sortWithinPartitions("key")
        links = met.mapInArrow(lambda x, d=distance: simhash._link(x, d), "a long, b long").collect()
        want = [(a, b) for a in fps.tolist() for b in fps.tolist() if a < b and (a ^ b).bit_count() <= distance]
        assert all((a ^ b).bit_count() <= distance for a, b in links)
        assert groups(links, fps.tolist()) == groups(want, fps.tolist())


def test_large_groups_stay_connected_with_few_links():
    fps = np.array([k ^ (k >> 1) for k in range(500)], np.uint64)
    links = [(int(a), int(b)) for x, y in simhash.link_group(fps, 1) for a, b in zip(x, y)]
    assert len(links) == 499 and len(set(groups(links, fps.tolist()).values())) == 1


def test_components_of_chain_star_and_pair(spark):
    links = [(k, k + 1) for k in range(60)] + [(1000, k) for k in range(1001, 1100)] + [(5000, 5001), (7, None), (9000, 9000)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    names = {}
    for r in got:
        names.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(sorted, names.values())) == [list(range(61)), list(range(1000, 1100)), [5000, 5001], [9000]]
