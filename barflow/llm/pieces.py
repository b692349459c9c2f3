"""SentencePiece encoding and decoding with a merge-type model, in time proportional to the text.

Such a model starts from characters and keeps merging the neighbours whose union ranks highest.  The result has a
useful property: each prefix of a text ends with exactly one possible token.  That token is found without any merging.
An automaton names the pieces that end at a position, and of these the right one is the piece that fits the last token of
the prefix before it.  Two tokens fit if merging their joined characters gives the same two tokens again; every
pair is tested once, from the order in which either token grows, and remembered.  The ids then follow from the end of the text backwards, token by token.

No piece has a blank after another character, characters outside all longer pieces never merge, and often no piece has
letters together with other characters.  Texts fall apart there, so a stretch between such seams is encoded once for all
its occurrences.
"""

from __future__ import annotations

import codecs
import math
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.words import pieces as slices

BLANK = "▁"
_REMEMBERED = 1 << 18  # pairs and stretches that a task keeps
_LONG = 64  # characters from which a stretch is not worth keeping


def _each_byte(error: UnicodeError):
    return "�" * (error.end - error.start), error.end


codecs.register_error("each_byte", _each_byte)


def _readable(raw: bytes) -> str:
    return raw.decode("utf-8", "each_byte")


@dataclass
class PieceModel:
    """What a merge-type model file says: ranked pieces and the ids of single bytes."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]  # empty without byte fallback
    unknown_id: int
    surfaces: list[bytes]  # what each id stands for in a decoded text
    blank_first: list[bool]  # whether an id's piece starts with a blank
    leading_blank: bool
    histories: dict[str, list] = field(default_factory=dict, repr=False)
    pairs: dict[tuple[str, str], bool] = field(default_factory=dict, repr=False)  # which tokens fit, as far as tested

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file.  Models that are not of merge type, rewrite texts or hold user-defined pieces are refused."""
        from sentencepiece import sentencepiece_model_pb2 as layout

        model = layout.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules, kinds = model.normalizer_spec, layout.ModelProto.SentencePiece
        usual = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if (model.trainer_spec.model_type != layout.TrainerSpec.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.escape_whitespaces or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
                or any(BLANK in p.lstrip(BLANK) for p in usual)):
            raise ValueError(f"{path} is not a plain merge-type model")
        surfaces, byte_ids = [], {}
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                byte_ids[int(p.piece[1:-1], 16)] = i
                surfaces.append(bytes([int(p.piece[1:-1], 16)]))
            elif p.type == kinds.UNKNOWN:
                surfaces.append(model.trainer_spec.unk_surface.encode())
            else:
                surfaces.append(b"" if p.type == kinds.CONTROL else p.piece.replace(BLANK, " ").encode())
        return cls({p: model.pieces[i].score for p, i in usual.items()}, usual,
                   [byte_ids[b] for b in range(256)] if model.trainer_spec.byte_fallback else [],
                   next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN), surfaces,
                   [p.piece.startswith(BLANK) for p in model.pieces], rules.add_dummy_prefix)

    def history(self, token: str) -> list[tuple[float, str, str]]:
        """How a token grows from its characters: for each merge its rank and the first and last part before it.

        The highest union comes first, the leftmost of equal ones.  The list ends with the whole token, or is empty if
        merging does not lead to it.
        """
        known = self.histories.get(token)
        if known is None:
            parts, known = list(token), []
            while len(parts) > 1:
                unions = [self.scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
                best = max(unions)
                if best == -math.inf:
                    break
                known.append((best, parts[0], parts[-1]))
                at = unions.index(best)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = [*known, (-math.inf, token, token)] if len(parts) == 1 else []
            self.histories[token] = known
        return known

    def fit(self, before: str, token: str) -> bool:
        """Test whether ``token`` can follow ``before``, or start a stretch if that is empty.

        Merging goes on in both tokens, whichever has the higher union next, unless the parts that meet between them
        have a higher one at some time.
        """
        left, right = iter(self.history(before)), iter(self.history(token))
        (rank, _, last), (other, first, _) = next(left, (-math.inf, "", "")), next(right, (math.inf, "", ""))
        fits = other < math.inf
        while fits:
            union = self.scores.get(last + first, -math.inf) if before else -math.inf
            if union > rank and union >= other:
                fits = False
            elif rank == other == -math.inf:
                break
            elif rank >= other:
                rank, _, last = next(left)
            else:
                other, first, _ = next(right)
        if len(self.pairs) >= _REMEMBERED:
            self.pairs.clear()
        self.pairs[before, token] = fits
        return fits

    @cached_property
    def encoder(self) -> Encoder:
        """The prefix table's automaton; Python workers that live on keep it for their next task."""
        return Encoder(self)


class Encoder:
    """Finds the last token of every prefix, with the automaton of a model's pieces."""

    def __init__(self, model: PieceModel):
        import ahocorasick

        self.model = model
        self.automaton = ahocorasick.Automaton()
        letters = set().union(*(p for p in model.ids if len(p) > 1)) | {BLANK}
        for piece in letters | set(model.ids):
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        kinds = {True: "", False: ""}
        mixed = any(len(set(map(str.isalpha, p.lstrip(BLANK)))) > 1 for p in model.ids)
        for letter in sorted(letters - {BLANK}):
            kinds[mixed or letter.isalpha()] += re.escape(letter)
        runs = [f"{BLANK}*[{kind}]+" for kind in kinds.values() if kind]
        self.stretches = re.compile("|".join([*runs, f"{BLANK}+", "."]), re.S)
        self.words = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
        self.known: dict[str, bytes] = {}  # ids of words and of the stretches that they consist of

    def tokens(self, stretch: str) -> list[str]:
        """The tokens of one stretch: the last token of every prefix, then the way back."""
        if len(stretch) == 1:
            return [stretch]
        last, fit, known = [""] * (len(stretch) + 1), self.model.fit, self.model.pairs
        for end, piece in self.automaton.iter(stretch):
            end += 1
            if not last[end]:
                before = last[end - len(piece)]
                fits = known.get((before, piece))
                if fit(before, piece) if fits is None else fits:
                    last[end] = piece
        out, end = [], len(stretch)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def ids(self, stretch: str) -> bytes:
        """The ids of one stretch as packed 32-bit integers."""
        model, out = self.model, []
        for token in self.tokens(stretch):
            known = model.ids.get(token)
            if known is not None:
                out.append(known)
            else:
                out += [model.byte_ids[b] for b in token.encode()] if model.byte_ids else [model.unknown_id]
        return array("i", out).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as packed 32-bit integers."""
        text, known = text.replace(" ", BLANK), self.known
        words = self.words.findall(BLANK + text if text and self.model.leading_blank else text)
        if len(known) > _REMEMBERED:
            known.clear()
        long = []
        for word in set(words).difference(known):
            stretches = self.stretches.findall(word)
            for stretch in set(stretches).difference(known):
                known[stretch] = self.ids(stretch)
                if len(stretch) > _LONG:
                    long.append(stretch)
            known[word] = b"".join([known[stretch] for stretch in stretches])
            if len(word) > _LONG:
                long.append(word)
        packed = b"".join([known[word] for word in words])
        for rare in long:
            known.pop(rare, None)
        return packed


def with_piece_ids(docs: DataFrame, model: PieceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``ids`` (the token ids of the whole text) for each row; null and empty texts have none.

    No begin or end ids are added.  Memory in a task follows its longest text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in slices(batches):
            packed = [encoder.encode(text) if text else b"" for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return given.mapInArrow(run, f"id {given.schema['id'].dataType.simpleString()}, ids array<int>")


def with_decoded_text(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``id`` and ``ids`` as given, and ``text``: what the ids spell.

    The blank put before a text when encoding is taken off again.  Bytes that form no character become U+FFFD each.  Null
    lists give empty texts.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((model.surfaces, model.blank_first, model.leading_blank))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surfaces, blank_first, leading_blank = shared.value
        table, blank_first = pa.array(surfaces, pa.binary()), np.array([*blank_first, False])
        for batch in batches:
            ids = pc.fill_null(batch.column("ids"), pa.scalar([], pa.list_(pa.int32())))
            values = ids.values
            spelled = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, table.take(values)), b"")
            texts = list(map(_readable, spelled.to_pylist()))
            if leading_blank:  # an empty list at the end has no first id, one further up that of the next text, but no character to cut
                heads = np.append(values.to_numpy(), len(surfaces))[ids.offsets.to_numpy()[:-1]]
                texts = [t[1:] if cut else t for t, cut in zip(texts, blank_first[heads])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("ids"), pa.array(texts, pa.string())], ["id", "ids", "text"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "ids").mapInArrow(run, f"id {kind}, ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Digests of the documents table encoded and decoded with the 32,000-piece model of ``TOKENIZER_DIR``, or another file.

    Equal digests mean equal ids and equal texts, so two runs or two tokenizers can be compared without their full output.
    """
    model = PieceModel.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = with_decoded_text(with_piece_ids(spark.read.parquet(f"{data_dir}/documents.parquet"), model), model)
    return texts.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
