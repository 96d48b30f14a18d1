"""BPE encoding and decoding that guesses first and merges only where it must.

Every word is first cut greedily into the longest pieces of the vocabulary. Such
a cut is the tokenizer's own exactly if no merge ever reaches across a border
between two pieces, and whether one does depends on the two pieces alone. All
borders of a batch are checked together; only words with a bad one are merged
step by step. Each distinct word is worked on once and then remembered.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain
from unicodedata import category, normalize

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import read_documents, tokenizer_file

END = "\n"  # stands for the end of a word; no piece holds it otherwise
NEVER = 1 << 40  # rank of a merge that doesn't exist
REMEMBERED = 500_000  # words kept between batches
LONG = 200  # letters from which a word is merged on its own, and not kept
TOGETHER = 4_000_000  # characters encoded at once

# Vocabularies over bytes write visible Latin-1 characters as themselves and the
# other bytes, in order, as the characters from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
ALPHABET = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in VISIBLE)}


def in_alphabet(word: str) -> str:
    """The UTF-8 bytes of a word in the letters of the vocabulary."""
    if word.isascii() and word.isprintable():
        return word
    return word.encode().decode("latin-1").translate(ALPHABET)


class Merges:
    """The merge list as arrays over piece ids: what each piece was merged from
    and when, and which merge joins two pieces."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values(), default=-1) + 1
        self.size = size
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.rank = np.full(size, -1, np.int64)
        self.joined: dict[tuple[int, int], tuple[int, int]] = {}
        self.makes = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        doubtful = np.zeros(size, bool)
        for rank, (a, b) in enumerate(merges):
            pair, made = (vocabulary[a], vocabulary[b]), vocabulary[a + b]
            self.joined[pair] = rank, made
            doubtful[made] |= self.rank[made] >= 0  # made in more than one way
            if self.rank[made] < 0:
                self.left[made], self.right[made], self.rank[made] = *pair, rank
        keys = np.array([a * size + b for a, b in self.joined], np.int64)
        ranks = np.array([rank for rank, _ in self.joined.values()], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], -1), np.append(ranks[order], NEVER)
        # Guessing is safe only if parts are always merged before the whole.
        made = np.flatnonzero(self.rank >= 0)
        late = (self.rank[self.left[made]] > self.rank[made]) | (self.rank[self.right[made]] > self.rank[made])
        self.own = ~doubtful & ~late.any()
        # A piece may also fail to come out whole when its own text is encoded.
        self.own[made] &= self.apart(self.left[made], self.right[made], self.rank[made])
        for piece in made[np.argsort(self.rank[made])]:
            self.own[piece] &= self.own[self.left[piece]] & self.own[self.right[piece]]

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge that joins each pair, or NEVER."""
        key = a * self.size + b
        at = np.searchsorted(self.keys[:-1], key)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge of a rank under ``before`` reaches across the border
        of each pair. The merges inside both pieces are taken back, latest
        first; what then stands at the border stood there until that merge."""
        good = np.ones(len(a), bool)
        until = np.broadcast_to(np.asarray(before, np.int64), a.shape).copy()
        open_ = np.arange(len(a))
        a, b = a.copy(), b.copy()
        while len(open_):
            crossed = self.between(a, b) < until
            good[open_[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            on = ~crossed & ((ra >= 0) | (rb >= 0))
            open_, a, b, ra, rb = open_[on], a[on], b[on], ra[on], rb[on]
            # Of equal merges the left one comes first.
            undo_left = ra > rb
            until = np.where(undo_left, ra, rb + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return good

    def merge(self, ids: list[int]) -> list[int]:
        """Merge step by step: always the earliest merge, leftmost first."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ids = list(ids)

        def offer(i: int, j: int) -> tuple | None:
            found = self.joined.get((ids[i], ids[j]))
            return found and (found[0], i, ids[i], ids[j], found[1])
        waiting = [m for i in range(len(ids) - 1) if (m := offer(i, i + 1))]
        heapify(waiting)
        while waiting:
            _, i, a, b, made = heappop(waiting)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # merged otherwise meanwhile
            ids[i], ids[j], after[i] = made, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if m := offer(i, after[i]):
                    heappush(waiting, m)
            if before[i] >= 0 and (m := offer(before[i], i)):
                heappush(waiting, m)
        return [x for x in ids if x >= 0]

    def merge_all(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Step-by-step merging of many words at once. ``word`` numbers the word of
        every id. Each round makes one merge in every word that still has one."""
        done_ids, done_words = [], []

        def ranks(ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(ids) - 1)
            same = (word[after] == word[at]) & (after > at)
            return np.where(same, self.between(ids[at], ids[after]), NEVER)
        rank = ranks(ids, word, np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(ids))
            best = np.minimum.reduceat(rank, starts)
            settled = np.repeat(best == NEVER, sizes)
            done_ids.append(ids[settled])
            done_words.append(word[settled])
            if settled.all():
                break
            hits = np.flatnonzero((rank == np.repeat(best, sizes)) & ~settled)
            at = hits[np.diff(word[hits], prepend=-1) > 0]  # the leftmost of each word
            ids[at] = self.makes[rank[at]]
            keep = ~settled
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            ids, word, rank, at = ids[keep], word[keep], rank[keep], place[at]
            rank[at] = ranks(ids, word, at)
            left = at[at > 0] - 1
            rank[left] = ranks(ids, word, left)
        done_ids, done_words = map(np.concatenate, (done_ids or [ids], done_words or [word]))
        order = np.argsort(done_words, kind="stable")
        return done_ids[order], done_words[order]


class Codec:
    """A BPE tokenizer over bytes that normalises to NFC and lower case, splits
    by a pattern and marks ends of words. ``spec`` is the text of its JSON file
    for the ``tokenizers`` library."""

    def __init__(self, spec: str):
        self.library, fields = Tokenizer.from_str(spec), json.loads(spec)
        steps = [n["type"] for n in fields["normalizer"]["normalizers"]]
        split, letters = fields["pre_tokenizer"]["pretokenizers"]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or letters["type"] != "ByteLevel":
            raise ValueError("this tokenizer prepares its texts in another way")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        self.assigned: set[str] = set()
        model = fields["model"]
        suffix = model["end_of_word_suffix"]
        self.merges = Merges(model["vocab"], [tuple(m) for m in model["merges"]])
        special = {t["content"]: t["id"] for t in fields["added_tokens"]}
        self.find_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.texts = {i: piece for piece, i in (model["vocab"] | special).items()}
        self.numbers = {i: str(i) for i in self.texts}
        self.longest = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.letters = np.full((2, 512), -1, np.int64)  # ids of letters inside and at the end of a word
        for piece, i in model["vocab"].items():
            last = piece.endswith(suffix)
            piece = piece.removesuffix(suffix) + END * last
            self.longest.add_word(piece, i << 12 | len(piece))
            if len(piece) == 1 + last:
                self.letters[int(last), ord(piece[0])] = i
        self.longest.make_automaton()
        self.special = {text: (str(i), text) for text, i in special.items()}
        self.known: dict[str, tuple[str, str]] = dict(self.special)
        self.merged = 0  # words that needed step-by-step merging

    def split(self, text: str) -> list[str]:
        """Words and special tokens of a text."""
        if self.find_special and self.find_special.search(text):
            return [w for part in self.find_special.split(text)
                    for w in ([part] if part in self.special else self.split(part))]
        if not text.isascii():
            new = set(text) - self.assigned
            if any(category(c) == "Cn" for c in new):  # the library may know a later Unicode than Python
                text = self.library.normalizer.normalize_str(text)
                return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
            self.assigned |= new
            text = normalize("NFC", text).replace("Σ", "σ")
        return self.words(text.lower())

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Piece ids of every word."""
        joined = "".join([word + END for word in map(in_alphabet, words)])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.flatnonzero(codes == ord(END))
        sizes = np.diff(ends, prepend=-1)
        found = np.fromiter(chain.from_iterable(self.longest.iter_long(joined)), np.int64).reshape(-1, 2)
        ids, word = found[:, 1] >> 12, np.searchsorted(ends, found[:, 0])
        bad = np.bincount(word, found[:, 1] & 4095, len(words)) != sizes
        bad[word[~self.merges.own[ids]]] = True
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, where = np.unique(ids[inner] * self.merges.size + ids[inner + 1], return_inverse=True)
        fits = self.merges.apart(pairs // self.merges.size, pairs % self.merges.size)
        bad[word[inner[~fits[where]]]] = True
        self.merged += int(bad.sum())
        letters = np.flatnonzero(np.repeat(bad & (sizes <= LONG), sizes) & (codes != ord(END)))
        again = self.merges.merge_all(self.letters[(codes[letters + 1] == ord(END)).astype(int), codes[letters]],
                                      np.searchsorted(ends, letters))
        ids, word = (np.concatenate(both) for both in zip((ids[~bad[word]], word[~bad[word]]), again))
        ids = ids[np.argsort(word, kind="stable")].tolist()
        stops = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        out = [ids[a:b] for a, b in zip([0, *stops], stops)]
        for i in np.flatnonzero(bad & (sizes > LONG)):
            own = codes[ends[i] - sizes[i] + 1:ends[i]]
            out[i] = self.merges.merge([*self.letters[0, own[:-1]].tolist(), int(self.letters[1, own[-1]])])
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The pieces' own texts with a space between them."""
        return " ".join(map(self.texts.__getitem__, ids))

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Number of tokens, ids joined by spaces and decoded text of each text."""
        rows = list(map(self.split, texts))
        new = set().union(*rows) - self.known.keys()
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.special)
            new = set().union(*rows) - self.known.keys()
        new = list(new)
        for word, ids in zip(new, self.encode_words(new)):
            self.known[word] = " ".join(map(self.numbers.__getitem__, ids)), self.decode(ids)
        for row in rows:
            if row:
                ids, decoded = map(" ".join, zip(*map(self.known.__getitem__, row)))
                yield ids.count(" ") + 1, ids, decoded
            else:
                yield 0, "", ""
        for word in new:
            if len(word) > LONG:
                del self.known[word]


@lru_cache(maxsize=1)
def _codec(spec: str) -> Codec:
    return Codec(spec)


def _encode(docs: DataFrame, file: str, schema: str, results) -> DataFrame:
    with open(file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [part.split()[0] for part in schema.split(", ")]

    def batch(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
        rows = [(n, *results(tokens, text)) for n, tokens, text in _codec(spec.value).encode(texts)]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, zip(*rows))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for b in batches:
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                ids.append(doc_id)
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > TOGETHER:
                    yield batch(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield batch(ids, texts)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def encode_texts(docs: DataFrame, file: str) -> DataFrame:
    """Encode every document with the BPE tokenizer in ``file``: doc_id,
    n_tokens, ids (joined by spaces) and decoded.

    Null texts count as empty and have no ids. Strings of special tokens in a
    text become these tokens. Repeated rows and null ids are kept."""
    return _encode(docs, file, "doc_id long, n_tokens long, ids string, decoded string",
                   lambda ids, decoded: (ids, decoded))


def encode_digests(docs: DataFrame, file: str) -> DataFrame:
    """The work of :func:`encode_texts` with SHA-256 digests of ids and decoded
    text in place of these: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    return _encode(docs, file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
                   lambda *texts: tuple(sha256(t.encode()).hexdigest() for t in texts))


def document_byte_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text they decode to."""
    return encode_digests(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
