"""Near-copies, repeated passages and linked vectors against brute force, on invented word sequences."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from barflow.llm import embedding_dedup
from barflow.llm.embedding_dedup import linked_vectors
from barflow.llm.ngram_join import near_copies
from barflow.llm.substring_dedup import without_repeats


def sentence(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def odd_texts():
    """Copies with edits, a shared passage, repeated rows, short, empty and null texts, and one very long word."""
    rng = random.Random(5)
    base, passage = sentence(rng, 150), sentence(rng, 70)
    texts = []
    for k in range(30):
        words = list(base)
        for _ in range(k % 9):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    for _ in range(10):
        texts.append(" ".join(sentence(rng, 40) + passage + sentence(rng, 60)))
    texts += [" ".join(sentence(rng, 120)), texts[0], texts[0], texts[1].replace(" ", "\n"), "One two", "one TWO", "", None, " \t\n", "x" * 300_000]
    return texts


def linked_groups(n, links):
    group = list(range(n))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_near_copy_groups_equal_brute_force(documents):
    texts = odd_texts()
    sets = []
    for t in texts:
        w = "".join(c.lower() if c.isascii() else c for c in t or "").split()
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, linked_groups(len(sets), links)))]
    got = near_copies(documents(texts)).collect()
    assert sorted((r.id, r.n_ngrams, r.component) for r in got) == want
    assert sum(r.leads for r in got) == len({g for _, _, g in want})


def test_removed_passages_equal_brute_force(documents):
    texts = odd_texts()
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    want = []
    for i, w in enumerate(words):
        gone = [False] * len(w)
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                gone[k:k + 50] = [True] * 50
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        want.append((i, len(w), sum(gone), hashlib.sha256(kept).hexdigest()))
    got = without_repeats(documents(texts)).collect()
    assert sorted((r.id, r.n_words, r.n_removed, r.digest) for r in got) == want
    for r in got:
        if r.kept_text is not None:
            assert hashlib.sha256(b" ".join(r.kept_text.encode().split())).hexdigest() == r.digest


def test_rows_without_id_or_of_one_id_keep_their_words(documents):
    text = " ".join(sentence(random.Random(1), 80))
    rows = [(None, text, "en", "a"), (3, text, "en", "a"), (3, text + " more", "en", "a"), (4, text, None, None)]
    got = without_repeats(documents(rows)).collect()
    assert sorted((r.id or 0, r.n_removed) for r in got) == [(0, 0), (3, 0), (3, 0), (4, 80)]


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([c + rng.normal(scale=0.12, size=(60, 16)) for c in centres])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    close = unit @ unit.T >= 0.95
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] * 16), (9005, [1.0, None]), (9006, [1.0, 2.0]), (9007, [2.0, 4.0])]
    got = {r.id: r for r in linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows) + len(odd)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.999 * (close.sum() - len(rows)) <= found <= close.sum() - len(rows)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(9001, 9006))
    assert (got[9007].component, got[9007].n_links, got[9007].kept) == (9006, 1, False)


def test_a_crowd_of_near_copies_is_not_listed_pair_by_pair(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=32) + rng.normal(scale=0.02, size=(2500, 32))
    made, grouped = [], embedding_dedup._grouped

    def watched(cosine, upper):
        run = grouped(cosine, upper)
        unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        made.append(len(run(pd.DataFrame({"tree": 0, "end": 0, "node": np.arange(len(unit)), "vector": list(unit)}))))
        return run

    monkeypatch.setattr(embedding_dedup, "_grouped", watched)
    got = linked_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()
    assert {(r.n_links, r.component) for r in got} == {(2499, 0)}
    assert made and max(made) <= 8 * len(vectors)  # a row for each vector and leaf, not for each of 3 million links


@pytest.mark.parametrize("job", [near_copies, without_repeats])
def test_empty_tables_give_empty_results(documents, job):
    assert job(documents([])).count() == 0


def test_no_vectors_give_no_groups(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0
