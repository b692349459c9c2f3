"""Token ids and decoded texts against the sentencepiece library, on invented texts."""

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm.pieces import Encoder, PieceModel, document_pieces, with_decoded_text, with_piece_ids

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
model = PieceModel.load(MODEL)
encoder = Encoder(model)


def ids(text):
    return memoryview(encoder.encode(text)).cast("i").tolist()


@settings(max_examples=600, deadline=None)
@given(st.text(st.sampled_from("aeinrst  ▁\n.0é的ツ🙂\x00Th"), max_size=60) | st.text(max_size=30))
def test_any_text_encodes_as_in_the_library(text):
    assert ids(text) == library.encode(text)


def test_long_stretches_and_runs():
    rng = random.Random(3)
    for text in ["a" * 3000, " " * 333, "the" * 1000, "".join(rng.choice("abcdehinorst") for _ in range(20_000)),
                 "x" + " " * 17 + "y", "\n\n\t \n", "=" * 500, "naïve café Ünïcödé здравствуйте 漢字かな"]:
        assert ids(text) == library.encode(text)


def test_columns_round_trip_with_odd_rows(spark, documents):
    texts = ["The cat sat.", "", None, "  two  blanks ", "▁ a bar", "line\nline\n", "🙂🙂", "The cat sat.", "z" * 200_000, " ", ""]
    found = {r["id"]: r for r in with_decoded_text(with_piece_ids(documents(texts), model), model).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "")
        assert found[i]["ids"] == want and found[i]["text"] == library.decode(want)
    assert with_piece_ids(documents([]), model).count() == 0


def test_foreign_ids_decode_as_in_the_library(spark):
    rng = random.Random(4)
    lists = [[rng.choice([rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(rng.randrange(1, 9))] for _ in range(300)]
    rows = spark.createDataFrame([(i, ids) for i, ids in enumerate(lists)] + [(-1, None)], "id long, ids array<int>")
    found = {r["id"]: r["text"] for r in with_decoded_text(rows, model).collect()}
    assert found == {-1: ""} | {i: library.decode(ids) for i, ids in enumerate(lists)}


def test_other_kinds_of_model_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2 as layout
    other = layout.ModelProto()
    other.ParseFromString(library.serialized_model_proto())
    other.trainer_spec.model_type = layout.TrainerSpec.UNIGRAM
    (tmp_path / "other.model").write_bytes(other.SerializeToString())
    with pytest.raises(ValueError):
        PieceModel.load(str(tmp_path / "other.model"))


def test_digests_of_a_table(spark, documents, tmp_path):
    import hashlib
    documents(["The cat sat.", None]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in document_pieces(spark, str(tmp_path)).collect()}
    want = library.encode("The cat sat.")
    assert rows[0]["n_tokens"] == len(want) and rows[1]["n_tokens"] == 0
    assert rows[0]["ids_sha256"] == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
    assert rows[0]["decoded_sha256"] == hashlib.sha256(b"The cat sat.").hexdigest()
    assert rows[1]["ids_sha256"] == rows[1]["decoded_sha256"] == hashlib.sha256(b"").hexdigest()
