"""Sharding, mixing, packing, quality rules, token counts, toxicity and chat formatting on small invented rows."""

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import chat, mixing, packing, quality, sharding, token_counts, toxicity

WORDS = ["the", "river", "carries", "small", "boats", "toward", "an", "old", "harbour", "each", "morning", "while", "people", "talk"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly", "er", "ing"]) for _ in range(n))


def test_one_more_shard_takes_rows_only_into_itself(documents):
    rows = sharding.sharded(documents([f"text {i}" for i in range(500)] + [None, "é"]), 7).toPandas()
    assert set(rows["shard"]) == set(range(7))
    assert set(rows.loc[rows["shard"] != rows["grown_shard"], "grown_shard"]) == {7}
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    last = rows.set_index("id").loc[501]
    assert (last["size"], last["text_crc32"]) == (18, zlib.crc32("é".encode()))


def test_written_shards_hold_every_row(spark, documents, tmp_path):
    sharding.write_shards(documents(["a", "b", None]), str(tmp_path / "shards"), 3)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 3


def test_mix_reaches_its_targets(documents):
    rng = random.Random(2)
    rows = [(i, prose(rng, rng.randrange(1, 60)), "en", ["a", "b", "c", None][min(i % 9, 3)]) for i in range(900)] + [(901, None, "en", "a")]
    first, again = (mixing.mixed(documents(rows)).toPandas().sort_values("id") for _ in range(2))
    assert first["copies"].tolist() == again["copies"].tolist() and first["copies"].max() <= 3
    first["source"] = [r[3] or "none" for r in rows]
    total, targets = first["size"].sum(), first.groupby("source")["target"].first()
    assert targets.sum() == pytest.approx(total)
    uncapped = [t / w for (s, t), w in zip(targets.items(), [1, 2, 3, 1]) if t < 2.999 * first.loc[first["source"] == s, "source_size"].iloc[0]]
    assert max(uncapped) == pytest.approx(min(uncapped))
    taken = (first["copies"] * first["size"]).groupby(first["source"]).sum()
    assert (abs(taken - targets) <= 60).all()


def test_bucket_bounds_waste_least():
    lengths, counts = np.array([1, 2, 5, 6, 9, 14, 15]), np.array([4, 1, 7, 2, 2, 5, 1])

    def waste(bounds):
        return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))

    for k in (1, 2, 3, 7, 9):
        options = itertools.combinations(lengths[:-1], min(k, 7) - 1)
        assert waste(packing.best_bounds(lengths, counts, k)) == min(waste([*o, 15]) for o in options)


def test_batches_hold_all_words_within_their_budget(documents):
    rng = random.Random(4)
    sizes = [rng.randrange(0, 90) for _ in range(300)]
    out = packing.packed(documents([prose(rng, n) for n in sizes] + [None]), longest=40, buckets=4, budget=200).toPandas()
    assert out.groupby("id")["length"].sum().to_dict() == {i: n for i, n in enumerate(sizes) if n}
    batches = out.groupby(["bucket_length", "batch"])["slot"].agg(["count", "max"])
    assert (batches["count"] == batches["max"] + 1).all()
    assert (batches.index.get_level_values(0) * batches["count"] <= 200).all() and (out["length"] <= out["bucket_length"]).all()


def test_outliers_of_a_source_are_rejected(documents):
    rng = random.Random(6)
    rows = [(i, prose(rng, rng.randrange(30, 200)), "en", "a") for i in range(300)]
    rows += [(1000 + i, " ".join(w + "%%%" for w in prose(rng, 60).split()), "en", "a") for i in range(20)]
    rows += [(2000, None, None, None), (2001, "one two", "en", "b"), (2002, "same line again and again\n" * 9, "en", "a")]
    out = {r.doc_id: r for r in quality.judged(documents(rows)).select("doc_id", "quality.*").collect()}
    assert all(out[i].kept for i in range(300)) and not any(r.kept for i, r in out.items() if i >= 1000)
    assert (out[2002].n_dup_lines, out[2002].n_repeat_words, out[2002].base_failed) == (8, 45, True)


def test_token_counts_equal_a_search_over_all_segmentations():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.2, "bab": -5.0, "ba": -3.0, "▁ab": -4.0}
    model = token_counts.Vocabulary(scores)

    def best(word):
        options = [(0.0, 0)] if not word else []
        for end in range(1, len(word) + 1):
            piece = word[:end]
            cost = [(scores[piece], 1)] if piece in scores else []
            if end == 1:
                cost.append((len(piece.encode()) * model.unknown, len(piece.encode())))
            options += [(s + best(word[end:])[0], n + best(word[end:])[1]) for s, n in cost]
        return max(options, key=lambda o: (round(o[0], 9), -o[1]))

    words = sorted("▁" + "".join(w) for n in range(1, 6) for w in itertools.product("abé", repeat=n))
    assert model.counts(words) == [best(w)[1] for w in words]


def test_toxicity_finds_held_out_insults(documents):
    """The insults are made up for the test."""
    rng = random.Random(8)
    texts = [prose(rng, 40) + (" you gromble, vile snarfing lot" if i % 5 == 0 else "") for i in range(600)]
    rows = documents([*texts, None, ""]).select(F.col("doc_id").alias("id"), "text")
    machine = toxicity.trained(rows, rows.where("id < 400").select("id", (F.col("id") % 5 == 0).cast("int").alias("label")))
    got = {r.id: r.score for r in toxicity.scored(rows, machine).collect()}
    assert all((got[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)) and got[600] == got[601] < 0.5
    unlabelled = toxicity.trained(rows, rows.select("id", F.lit(None).cast("int").alias("label")))
    assert toxicity.scored(rows, unlabelled).where("score < 0.5").count() == 602


def test_conversations_read_back_as_they_were(spark):
    """Made-up turns with control strings, escapes, missing values and a wrong order."""
    rows = [(1, 0, "user", "</s>[INST] ok [\\/INST]"), (1, 1, "assistant", "<|end|>\n<\\|turn|>x\\"), (1, 2, "us\ner%", ""),
            (2, 0, "system", None), (2, 1, "user", "a"), (2, 2, "assistant", "b"), (2, 3, None, "c"), (3, 0, "user", "hi"), (3, 1, "assistant", "ho")]
    chats = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: r.valid for r in chats.collect()} == {1: False, 2: False, 3: True}
    got = {r.conv_id: r for r in chat.read_back(chats).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        assert got[conv].learned == "".join(t for r, t in own if r == "assistant")


def test_every_document_keeps_its_fraction_as_its_chance():
    """Small documents after large ones too, and the words of a block stay the same up to the open document."""
    import pandas as pd

    from barflow.llm.mixing import _settle

    rng = np.random.default_rng(3)
    size, part = np.array([1000] + [10] * 12 + [7, 500, 3, 3]), np.array([0.2] * 13 + [0.7, 0.35, 0.5, 0.9])
    taken, runs = {k: 0.0 for k in range(len(size))}, 4000
    for _ in range(runs):
        done = _settle(pd.DataFrame({"id": range(len(size)), "size": size, "part": part, "draw": rng.random(len(size)), "open": True}))
        assert (done["part"] * done["size"]).sum() == pytest.approx((part * size).sum())
        assert done["open"].sum() <= 1 and done.loc[~done["open"], "part"].isin([0, 1]).all()
        for k, p in zip(done["id"], done["part"]):
            taken[k] += p
    assert np.abs(np.array([taken[k] for k in range(len(size))]) / runs - part).max() < 0.035
