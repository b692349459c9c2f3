"""Token counts of texts under a unigram vocabulary, with the work shared by all words of a common beginning.

The distinct words of a task form a trie.  The best score of a word's first n characters does not depend on what
follows, so the forward scores are computed once for each node of the trie and serve every word below it.  Visiting the
words in sorted order walks the trie depth first, which needs only the scores on the path to the current word.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.words import pieces

SPACE = "▁"  # how the vocabulary writes the blank before a word
_REMEMBERED = 1 << 20


class Vocabulary:
    """Pieces with log probabilities; a character that no piece covers costs a token for each of its bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unknown = min(scores.values(), default=0.0) - 10
        self.ends = {piece[i:] for piece in scores for i in range(len(piece))}  # to stop looking back early

    def step(self, word: str, end: int, best: list[float], tokens: list[int]) -> tuple[float, int]:
        """Best score and token count of ``word[:end]`` from those of all shorter beginnings; fewer tokens win a tie."""
        size = len(word[end - 1].encode())
        top = (best[end - 1] + size * self.unknown, -tokens[end - 1] - size)
        for begin in range(end - 1, -1, -1):
            piece = word[begin:end]
            if piece not in self.ends:
                break
            score = self.scores.get(piece)
            if score is not None:
                top = max(top, (best[begin] + score, -tokens[begin] - 1))
        return top[0], -top[1]

    def counts(self, words: list[str]) -> list[int]:
        """Token counts of distinct words in sorted order."""
        best, tokens, path, out = [0.0], [0], "", []
        for word in words:
            shared = len(os.path.commonprefix((path, word)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                score, count = self.step(word, end, best, tokens)
                best.append(score)
                tokens.append(count)
            path = word
            out.append(tokens[-1])
        return out


def load_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece model file.

    Such a file may rank its pieces instead of giving probabilities.  The piece of rank r then gets the logarithm of
    1 / (r + 1), as Zipf's law has it for words, up to a constant.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    weight = math.log(sum(1 / (rank + 1) for rank in range(len(usual))))
    return Vocabulary({model.id_to_piece(i): -math.log(rank + 1) - weight for rank, i in enumerate(usual)})


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words`` and ``n_tokens`` for each row: the sum over the words of the whole text.

    Words are runs without ASCII white space, each with the blank before it.  Null and wordless texts have no tokens.
    A task forgets the words that it has counted when they exceed a fixed number, so memory stays bounded.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.scores)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = Vocabulary(shared.value), {}
        for batch in pieces(batches):
            texts = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
            fresh = sorted({w for words in texts for w in words} - known.keys())
            known.update(zip(fresh, model.counts([SPACE + w.decode() for w in fresh])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(words) for words in texts], pa.int64()),
                 pa.array([sum(map(known.__getitem__, words)) for words in texts], pa.int64())], ["id", "n_words", "n_tokens"])
            if len(known) > _REMEMBERED:
                known.clear()

    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return given.mapInArrow(run, f"id {given.schema['id'].dataType.simpleString()}, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts of the documents table under the 32,000-piece vocabulary of ``TOKENIZER_DIR``, or another file."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = with_token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), load_vocabulary(path))
    return found.withColumnRenamed("id", "doc_id")
