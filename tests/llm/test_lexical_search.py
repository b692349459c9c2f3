"""Ranked search against scores computed document by document, on invented words."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from barflow.llm import lexical_search
from barflow.llm.lexical_search import indexed, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, top):
    bags = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n_docs, length = len(bags), sum(sum(b.values()) for b in bags.values())
    held = Counter(t for b in bags.values() for t in b)
    out = set()
    for item, text in set(items):
        scored = []
        for i, bag in bags.items():
            m = 75 + 25 * sum(bag.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, i))
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:top], 1)}
    return out


def made_texts(rng, n):
    vocabulary = [f"w{k}" for k in range(400)] + ["É", "naïve", "漢字", "3x"]
    sizes = [1, 3, 20, 20, 60, 60, 300]
    texts = [" ".join(vocabulary[int(len(vocabulary) * rng.random() ** 3)] for _ in range(rng.choice(sizes))) for _ in range(n)]
    return texts + ["", None, " ,.; ", "W1-w1_W1\x00w1\x7fw2", "w3 " * 30_000, texts[0], texts[0]]


def test_equals_brute_force_with_ties_copies_and_odd_rows(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 64)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 2000)  # several blocks of items
    rng = random.Random(11)
    texts = made_texts(rng, 1500)
    items = [(k, " ".join(rng.choices([f"W{j}" for j in range(400)], k=rng.choice([1, 5, 30])))) for k in range(60)]
    items += [(60, "w1 w1 w1"), (61, ""), (62, None), (63, "unknownword"), (64, "w399 É!"), (64, "w399 É!")]
    index = indexed(documents(texts)).persist()
    found = search(index, spark.createDataFrame(items, "item_id long, text string"), top=7)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute_force(list(enumerate(texts)), items, 7)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search(indexed(documents([])), items).count() == 0
    assert search(indexed(documents(["", None])), items).count() == 0
    assert search(indexed(documents(["w1"])), items.limit(0)).count() == 0


def test_bounds_leave_most_documents_out(spark, documents, monkeypatch):
    rng = random.Random(12)
    scored = []
    exact = lexical_search._Search.score
    monkeypatch.setattr(lexical_search._Search, "score", lambda self, item, docs, *rest: (scored.append(len(docs)), exact(self, item, docs, *rest)))
    texts = [" ".join(rng.choices([f"w{k}" for k in range(5000)], k=50)) for _ in range(2000)]
    rows = [r.asDict() for r in indexed(documents(texts)).collect()]
    words = lexical_search.Words(pa.array([texts[5]]), lexical_search.TERMS)
    asked, places = np.unique(words.hashes(), return_inverse=True)
    task = lexical_search._Search(asked, np.full(len(asked), 500), places, np.array([0, len(places)]), 2000, 100_000, 5)
    for row in rows:
        task.add(row)
    assert task.ids[0][0] == 5 and sum(scored) < 600
