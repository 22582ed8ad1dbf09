import random

import pytest

WORDS = "the of and river stone light cedar on in was harbour window märz été niño quiet seven ledger".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with copies, shared passages, odd texts and columns whose names the operators use."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    shared, long = prose(60), prose(6000)
    texts = [None, "", " \n\t ", "A.", "x" * 49, "y" * 50, "y" * 50, "ab" * 300, "word " * 120, shared, long]
    texts += [f"{prose(30)} {shared} {prose(20)}" for _ in range(12)]
    texts += [f"{prose(9)}\n{long[k * 100 : k * 100 + 900]}" for k in range(8)]
    texts += [prose(80)] * 6 + [prose(rng.randrange(1, 90)) for _ in range(40)]
    rows = [(7 * k, t, ("en", "fr", None)[k % 3], (None, "b", "a")[k % 3], k, "kept") for k, t in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, codes string").repartition(4)


@pytest.fixture(scope="session")
def texts(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}
