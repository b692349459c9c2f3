"""Each stage of the corpus pipeline on invented documents whose other columns are named like helpers."""

import random

import pytest

import corpus_pipeline as pipeline

WORDS = "the river carries small boats toward an old harbour each morning while people talk about rain and bread".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "er", "ing", "ful"]) for _ in range(n))


@pytest.fixture(scope="module")
def table(spark):
    def build(texts, sources=None):
        rows = [(k, t, "en", sources[k] if sources else "web", None if t is None else len(t), k, "x", 1.0, 2) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _key long, _cut string, quality double, key int")
    return build


def kept(stage, docs):
    out = stage(docs.sparkSession, docs, "")
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r["_key"] == r["doc_id"] and (r["_cut"], r["quality"], r["key"]) == ("x", 1.0, 2) for r in rows)
    return rows


def test_quality_rules_drop_junk_and_keep_prose(table):
    rng = random.Random(1)
    texts = [prose(rng, 120) for _ in range(80)] + ["too short", None, "", "buy now cheap pills " * 30, "### $$$ %%% &&& " + " ".join(f"#{k}$%&" for k in range(90))]
    assert {r["doc_id"] for r in kept(pipeline.quality_rules, table(texts))} == set(range(80))


def test_near_copies_keep_one_of_each_group(table):
    rng = random.Random(2)
    texts = [prose(rng, 100) for _ in range(10)]
    texts += [texts[3], texts[3] + " end", texts[7].replace("the", "a", 1), None]
    ids = {r["doc_id"] for r in kept(pipeline.near_copies, table(texts))}
    assert len(ids) == 11 and len(ids & {3, 10, 11}) == 1 and len(ids & {7, 12}) == 1 and 13 in ids


def test_repeated_passages_are_cut_from_later_documents(table):
    rng = random.Random(3)
    passage = prose(rng, 70)
    first, second = prose(rng, 40), prose(rng, 40)
    found = {r["doc_id"]: r for r in kept(pipeline.repeated_passages, table([f"{first} {passage}", f"{second} {passage}", passage, None]))}
    assert set(found) == {0, 1, 3} and found[0]["text"] == f"{first} {passage}"
    assert found[1]["text"].rstrip() == second and found[1]["n_chars"] == len(found[1]["text"])


def test_source_weights_repeat_and_leave_out(table):
    rng = random.Random(4)
    texts, sources = [prose(rng, 20) for _ in range(300)], ["a"] * 200 + ["b"] * 100
    rows = kept(pipeline.source_weights, table(texts, sources))
    taken = {s: sum(r["source"] == s for r in rows) for s in "ab"}
    assert abs(taken["a"] - 100) <= 1 and abs(taken["b"] - 200) <= 1


def test_packing_holds_every_document_once(table):
    rng = random.Random(5)
    docs = table([prose(rng, rng.randrange(1, 300)) for _ in range(200)])
    assert sorted(r["doc_id"] for r in pipeline.batches(docs.sparkSession, docs, "").collect()) == list(range(200))
