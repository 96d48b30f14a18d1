"""Token counts of a unigram tokenizer, without making the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; dynamic programming carries the best score so far and the number of
pieces on that path. Ties go as in the tokenizer: of equally good paths to a
place the one whose last piece is longest wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_documents, tokenizer_file

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHE = 500_000


class Counter:
    """Counts tokens of texts for pieces with log-probability scores.

    Texts are cut before every run of spaces, which stays with the word after it,
    so pieces for several spaces match too. No piece may hold a space after another
    character. A character that no piece covers counts one token per UTF-8 byte."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {p for p, _ in pieces if len(p) == 1}
        self.unknown = min((s for _, s in pieces), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        score = [0.0] + [-float("inf")] * len(word)
        count = [0] * (len(word) + 1)
        matches = self.automaton.iter(word)
        end, value = next(matches, (len(word), None))
        for at in range(len(word)):
            while end == at:  # longest first
                length, gain = value
                start = at + 1 - length
                if score[start] + gain > score[at + 1]:
                    score[at + 1], count[at + 1] = score[start] + gain, count[start] + 1
                end, value = next(matches, (len(word), None))
            if word[at] not in self.single and score[at] + self.unknown > score[at + 1]:
                score[at + 1] = score[at] + self.unknown
                count[at + 1] = count[at] + len(word[at].encode())
        return count[-1]

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self.known) > CACHE:
            self.known.clear()
        known, total = self.known, 0
        for word in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE)):
            n = known.get(word)
            if n is None:
                n = known[word] = self.word(word)
            total += n
        return total


@lru_cache(maxsize=2)
def _counter(pieces: tuple[tuple[str, float], ...]) -> Counter:
    return Counter(pieces)


def read_pieces(model_file: str) -> tuple[tuple[str, float], ...]:
    """Ordinary pieces of a SentencePiece model file with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))


def count_tokens(docs: DataFrame, pieces: tuple[tuple[str, float], ...]) -> DataFrame:
    """One row per document: doc_id, n_tokens. Null and empty texts count 0;
    repeated rows and null ids are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(map(counter.text, b.column("text").to_pylist()), pa.int64())],
                ["doc_id", "n_tokens"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(read_documents(spark, folder), read_pieces(tokenizer_file("piece_bpe_32k.model")))
