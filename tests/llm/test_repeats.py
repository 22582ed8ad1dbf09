"""Removal of repeated bytes and word windows, against plain loops over every string."""

import hashlib
import re
from collections import Counter

from crease.llm import blocks, run_index


def covered(n, starts, length):
    gone = bytearray(n)
    for k in starts:
        gone[k : k + length] = b"\1" * length
    return gone


def test_bytes_of_earlier_documents_go(documents, texts):
    got = {r["doc_id"]: r for r in run_index.without_repeats(documents).collect()}
    seen = set()
    for doc, text in sorted(texts.items()):
        data = text.encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = covered(len(data), [k for k, s in enumerate(own) if s in seen], 50)
        seen |= set(own)
        kept = bytes(x for x, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        r = got.pop(doc)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    assert not got


def test_cleaned_documents_keep_their_columns(documents):
    cleaned = run_index.deduplicated(documents)
    assert cleaned.columns == documents.columns
    before, after = ({r["doc_id"]: r.asDict() for r in df.collect()} for df in (documents, cleaned))
    assert before.keys() == after.keys()
    assert all({**before[k], "text": 0} == {**after[k], "text": 0} for k in before)


def test_windows_that_stand_twice_go_everywhere(documents, texts):
    got = {r["doc_id"]: r for r in blocks.without_repeated_windows(documents).collect()}
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text) for doc, text in texts.items()}
    count = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    assert max(count.values()) > 5
    for doc, w in words.items():
        gone = covered(len(w), [k for k in range(len(w) - 34) if count[tuple(w[k : k + 35])] > 1], 35)
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        r = got.pop(doc)
        assert (r["n_words"], r["n_removed"], r["kept_sha256"], r["kept_text"]) == (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    assert not got


def test_empty_table(documents):
    none = documents.where("false")
    assert run_index.without_repeats(none).count() == 0
    assert blocks.without_repeated_windows(none).count() == 0
