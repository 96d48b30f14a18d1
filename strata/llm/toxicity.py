"""Toxicity scores that see through disguised spelling.

Words written with look-alike symbols, repeated letters or gaps between the
letters are restored first: a Viterbi search picks the likeliest path through
the lattice of readings under a character language model counted over all
documents (a noisy channel). A gap may be dropped or kept as a word border, so
the model decides where words begin and end. The restored words are then scored.

Only words that could be read as something telling are restored. All others
would score nothing, so scores are those of restoring every word.

A word's evidence is the log-odds, held down by its uncertainty, that documents
with this word, or with words that share its beginning or a run of letters,
are toxic. A document's score is a logistic function of its strongest words.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import fold, read_documents, stored
from strata.llm.fingerprints import sketch

# Letters that a symbol may stand for in disguised spelling.
LOOK_ALIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
CLASSES = 64  # character classes of the language model
TOP = 4  # strongest words of a document that its score looks at
CACHE = 500_000
BEGINS, ENDS = 1, 2  # a telling trait begins, or ends, where its word does

GAPS = " .-_"
DISGUISE = -3.0  # log-odds that a gap inside a word, or a doubled letter, is a disguise

_TOKEN = re.compile(r"[^\W_](?:[\w@$!|+€*]*[^\W_])?|[@$!|+€*]+[^\W_][\w@$!|+€*]*", re.UNICODE)
_ODD = re.compile(r"[0-9@$!|+€* .\-_]|(.)\1")
_SYMBOL = re.compile(r"[0-9@$!|+€* .\-_]")
_REPEATED = re.compile(r"(.)\1+", re.DOTALL)
_LETTER = re.compile(r"[^\W\d_]")


def _class(code: np.ndarray) -> np.ndarray:
    """Character classes: 0 between words, one for each letter a to z, the
    rest of the letters spread over the others."""
    letters = (code >= 97) & (code <= 122)
    return np.where(letters, code - 96, np.where(code >= 0xDF, 27 + code % (CLASSES - 27), 0))


_CLASS = _class(np.arange(0x110000)).astype(np.uint8)
_READ_AS = _CLASS.copy()  # the same, with symbols as the letter they look like
for _symbol, _letters in LOOK_ALIKE.items():
    _READ_AS[ord(_symbol)] = _CLASS[ord(_letters[0])]
_SHAPE = np.arange(0x110000)  # one value for all characters that may be read as the same letter
_SHAPE = np.where(_SHAPE < 128, _SHAPE, 128 + _SHAPE % 127).astype(np.uint8)
for _symbol, _letters in LOOK_ALIKE.items():
    _SHAPE[ord(_symbol)] = ord(_letters[0])
_SHAPE[ord("l")] = ord("i")  # "1" and "|" may be either
_IS_GAP = np.zeros(128, dtype=bool)
_IS_GAP[[ord(c) for c in GAPS]] = True


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def _shape(code: np.ndarray) -> tuple[str, np.ndarray]:
    """Shapes of characters, equal ones in a row as one, and where each run begins."""
    shape = _SHAPE[code]
    at = np.flatnonzero(np.diff(shape, prepend=np.uint8(0)))
    return shape[at].tobytes().decode("latin-1"), at


def _trigrams(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Character-class trigrams of texts, about a million at a time."""
    held, length = [], 0
    for text in texts:
        for i in range(0, len(text or ""), 1 << 20):
            c = _CLASS[_codes(f" {text[i:i + (1 << 20)].lower()} ")].astype(np.int32)
            held.append((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:])
            length += len(c)
            if length > 1 << 20:
                yield np.concatenate(held)
                held, length = [], 0
    if held:
        yield np.concatenate(held)


def count_characters(docs: DataFrame) -> np.ndarray:
    """Character-class trigram counts over all texts: a table of fixed size."""
    size = CLASSES ** 3

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for b in batches:
            for found in _trigrams(b.column("text").to_pylist()):
                counts += np.bincount(found, minlength=size)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["at", "n"])
    counts = np.zeros(size)
    found = docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts[found["at"].to_numpy()] = found["n"].to_numpy()
    return counts


@dataclass
class Channel:
    """Restores disguised words under character-class trigrams."""
    logp: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Channel:
        n = counts.reshape(CLASSES, CLASSES, CLASSES) + 0.1
        return cls(np.log(n / n.sum(axis=2, keepdims=True)).astype(np.float32))

    def restore(self, word: str) -> str:
        """The likeliest reading of a lower-case word or stretch of words. A
        symbol may be any letter it looks like, equal letters in a row may be
        one or two, and a gap may be a word border or nothing."""
        if not _ODD.search(word):
            return word
        if not _SYMBOL.search(word):
            return _REPEATED.sub(self._one_or_two, word)
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for run in re.finditer(r"(.)\1*", word, re.DOTALL):
            new: dict[tuple[int, int], tuple[float, tuple]] = {}
            options = [(o, [int(_CLASS[ord(c)]) for c in o], cost) for o, cost in _readings(word, run)]
            for (a, b), (score, text) in paths.items():
                for option, classes, cost in options:
                    x, y, s = a, b, score + cost
                    for z in classes:
                        s += float(self.logp[x, y, z])
                        x, y = y, z
                    if (x, y) not in new or s > new[x, y][0]:
                        new[x, y] = (s, (text, option))
            paths = new
        ends = [(s + float(self.logp[a, b, 0]), text) for (a, b), (s, text) in paths.items()]
        text, found = max(ends, key=lambda end: end[0])[1], []
        while text:
            text, option = text
            found.append(option)
        return "".join(reversed(found))

    def _one_or_two(self, run: re.Match) -> str:
        """Reading of a repeated letter in a word without symbols and gaps. The
        model looks two characters back, so both readings leave the same two
        behind once the next letter is read, and each run can be settled alone."""
        word, (i, j) = run.string, run.span()
        before, after = (int(_CLASS[ord(c)]) if c else 0 for c in (word[i - 1:i], word[j:j + 1]))
        letter, p = int(_CLASS[ord(run[1])]), self.logp.item
        once = p(before, letter, after) + (DISGUISE if j - i == 2 else 0.0)
        return run[1] * 2 if p(before, letter, letter) + p(letter, letter, after) > once else run[1]

    def words(self, text: str | None, telling: ahocorasick.Automaton | None = None) -> set[str]:
        """Distinct words of a text as written, lower case, and the stretches
        in which a gap may stand inside a word. Not yet restored. With
        ``telling`` shapes, only those that may be read as one of them.

        The model looks two characters back, so whether to drop a gap depends
        on the two characters on either side only; gaps between single letters
        depend on each other and are always left to ``restore``."""
        text = (text or "").lower()
        code = _codes(f"  {text}  ")
        read = _READ_AS[code]
        at = np.flatnonzero(read[2:-2] == 0) + 2
        at = at[(read[at - 1] > 0) & (read[at + 1] > 0)]
        at = at[_IS_GAP[np.minimum(code[at], 127)]]
        x, y, z, w = read[at - 2], read[at - 1], read[at + 1], read[at + 2]
        p = self.logp
        gain = p[x, y, z] + p[y, z, w] - p[x, y, 0] - p[y, 0, z] - p[0, z, w]
        single = (x == 0).astype(int) + (w == 0)
        at = at[(single == 2) | (gain + np.where(single, 0, DISGUISE) > 0)]
        if telling is None:
            found, hits = set(_TOKEN.findall(text)), at
        else:
            hits = _hits(code, at, telling)
            found = _words_at(text, (hits - 2).tolist())
        if not len(at) or not len(hits):
            return found
        border = read == 0
        border[at] = False
        border = np.flatnonzero(border)
        after = np.intersect1d(np.searchsorted(border, at), np.searchsorted(border, hits))
        stretches = {text[i - 1:j - 2] for i, j in zip(border[after - 1].tolist(), border[after].tolist())}
        return found.union(s for s in stretches if _LETTER.search(s))


def _hits(code: np.ndarray, gaps: np.ndarray, telling: ahocorasick.Automaton) -> np.ndarray:
    """Where a telling shape ends if all of ``gaps`` are dropped, and every "*",
    which may stand for nothing or any vowel."""
    hits = np.flatnonzero(code == ord("*"))
    keep = code != ord("_")
    keep[gaps] = False
    keep = np.flatnonzero(keep)
    shape, first = _shape(code[keep])
    found = np.array(list(telling.iter(shape)) if telling else [], np.int64).reshape(-1, 2)
    if not len(found):
        return hits
    border = (code < ord("a")) | (code > ord("z"))
    begins = np.logical_or.reduceat(border[keep - 1], first)  # a word may begin in this run
    ends = np.logical_or.reduceat(border[(keep + 1) % len(code)], first)
    end, (length, kind) = found[:, 0], np.divmod(found[:, 1], 4)
    fits = ((kind & BEGINS == 0) | begins[end - length + 1]) & ((kind & ENDS == 0) | ends[end])
    runs = np.zeros(len(first), dtype=bool)
    runs[end[fits]] = True
    return np.union1d(hits, keep[np.repeat(runs, np.diff(first, append=len(keep)))])


def _words_at(text: str, places: list[int]) -> set[str]:
    """Words between the spaces around the given places, which are in order."""
    found, done = set(), -1
    for place in places:
        if place > done:
            done = text.find(" ", place)
            done = len(text) if done < 0 else done
            found.update(_TOKEN.findall(text, text.rfind(" ", 0, place) + 1, done))
    return found


def _readings(word: str, run: re.Match) -> list[tuple[str, float]]:
    """What a run of equal characters may stand for, with the log-odds of it."""
    char, length = run[1], len(run[0])
    apart = GAPS + "*"
    alone = (run.start() < 2 or word[run.start() - 2] in apart) and word[run.end() + 1:run.end() + 2] in apart
    drop = [("", 0.0 if alone else DISGUISE)]
    if char in GAPS:
        return [(" ", 0.0), *(drop if length == 1 else [])]
    once = [(c, DISGUISE if length == 2 else 0.0) for c in LOOK_ALIKE.get(char, char)]
    if length > 1:
        once += [(c * 2, 0.0) for c, _ in once]
    elif char == "*":
        once += drop
    return once + ([(" ", 0.0)] if char == "!" else [])  # or it ends a sentence


def traits(words: str) -> list[str]:
    """Traits of restored words: each word itself, its first letters, runs of
    five letters."""
    return [t for word in words.split() for t in (
        "=" + word, *["^" + word[:n] for n in (4, 5, 6) if len(word) > n],
        *[word[i:i + 5] for i in range(len(word) - 4)])]


_seen: dict[str, dict[str, float]] = {}  # evidence of words met by this process, by model


@dataclass
class Model:
    """Scores texts: the channel, the evidence of telling traits, and the
    logistic weights. Without labels of both kinds every score is 0."""
    channel: Channel
    evidence: dict[str, float]
    weights: np.ndarray | None = None
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @cached_property
    def telling(self) -> ahocorasick.Automaton:
        """Shapes of the telling traits, each with its length and whether it must
        begin or end where a word does."""
        kinds: dict[str, int] = {}
        for trait in self.evidence:
            shape = _shape(_codes(trait.lstrip("=^")))[0]
            kind = {"=": BEGINS | ENDS, "^": BEGINS}.get(trait[0], 0)
            kinds[shape] = kinds.get(shape, kind) & kind
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for shape, kind in kinds.items():
            found.add_word(shape, len(shape) * 4 + kind)
        found.make_automaton()
        return found

    def word(self, word: str) -> float:
        get = self.evidence.get
        return max((get(t, 0.0) for t in traits(self.channel.restore(word))), default=0.0)

    def strongest(self, text: str | None) -> list[float]:
        cache = _seen.setdefault(self.name, {})
        if len(cache) > CACHE:
            cache.clear()
        found = []
        for word in self.channel.words(text, self.telling):
            value = cache.get(word)
            if value is None:
                value = cache[word] = self.word(word)
            if value:
                found.append(value)
        found = sorted(found, reverse=True)[:TOP]
        return found + [0.0] * (TOP - len(found))

    def score(self, text: str | None) -> float:
        if self.weights is None:
            return 0.0
        x = float(self.weights[0] + np.dot(self.weights[1:], self.strongest(text)))
        return float(1 / (1 + np.exp(-np.clip(x, -500, 500))))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [0.1] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(w)),
                               x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Text, toxic and fold of up to ``most`` labelled documents, drawn by
    hash, none of them from fold 0. Near copies would make their chance words
    look telling, so one text stays of those that share their smallest hash of
    five words in a row."""
    drawn = (labels.where("doc_id is not null and toxic in (0, 1)")
             .select(F.col("doc_id").cast("long").alias("labelled_id"), F.col("toxic").alias("is_toxic"))
             .where(fold(F.col("labelled_id")) != 0)
             .orderBy(F.xxhash64("labelled_id"), "labelled_id", "is_toxic").limit(most))

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            first = [s[0] if len(s) else 0 for s in map(sketch, b.column("text").to_pylist())]
            yield b.append_column("group", pa.array(np.array(first, np.uint64).view(np.int64)))
    return stored(docs.where("text is not null").join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id"))
                  .select("text", F.col("is_toxic").cast("int").alias("toxic"), fold(F.col("labelled_id")).alias("fold"))
                  .mapInArrow(grouped, "text string, toxic int, fold int, group long")
                  .groupBy("group", "toxic").agg(F.min(F.struct("text", "fold")).alias("kept"))
                  .select("kept.text", "toxic", "kept.fold"), "toxicity")


def _trait_counts(channel: Channel):
    def rows(clean: Counter, toxic: Counter) -> pa.RecordBatch:
        names = list(clean | toxic)
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([clean[t] for t in names], pa.int64()),
             pa.array([toxic[t] for t in names], pa.int64())], ["trait", "clean", "toxic"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clean, toxic = Counter(), Counter()
        for b in batches:
            for text, label in zip(b.column("text").to_pylist(), b.column("toxic").to_pylist()):
                (toxic if label else clean).update({t for w in channel.words(text) for t in traits(channel.restore(w))})
                if len(clean) + len(toxic) > CACHE:
                    yield rows(clean, toxic)
                    clean, toxic = Counter(), Counter()
        yield rows(clean, toxic)
    return run


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Model:
    """Learn the channel from all documents, and the evidence and weights from
    a sample of at most ``most`` labelled ones. Evidence comes from folds 1 to
    3 and the logistic weights from fold 4, so no document vouches for itself."""
    model = Model(Channel.from_counts(count_characters(docs)), {})
    sample = labelled_sample(docs, labels, most)
    sizes = {r["toxic"]: r["count"] for r in sample.where("fold < 4").groupBy("toxic").count().collect()}
    found = (sample.where("fold < 4").select("text", "toxic")
             .mapInArrow(_trait_counts(model.channel), "trait string, clean long, toxic long")
             .groupBy("trait").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where("toxic > 1 and toxic > clean").toArrow())
    clean, toxic = found["clean"].to_numpy() + 0.5, found["toxic"].to_numpy() + 0.5
    odds = np.log(toxic / (sizes.get(1, 0) + 1)) - np.log(clean / (sizes.get(0, 0) + 1))
    odds -= 2 * np.sqrt(1 / toxic + 1 / clean)
    model.evidence = {t: float(w) for t, w in zip(found["trait"].to_pylist(), odds) if w > 0}

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(model.strongest, b.column("text").to_pylist()), pa.list_(pa.float64())),
                 b.column("toxic")], ["x", "toxic"])
    rows = (sample.where("fold = 4").select("text", "toxic")
            .mapInArrow(strongest, "x array<double>, toxic int").toArrow())
    y = rows["toxic"].to_numpy()
    if len(set(y)) == 2:
        model.weights = _fit_logistic(np.array(rows["x"].to_pylist()), y)
    return model


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """The documents' columns doc_id and text scored: doc_id, score (0 to 1).
    Null and empty texts get the score of a text without telling words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(map(model.score, b.column("text").to_pylist()), pa.float64())],
                ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The documents that score under 0.5, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(b.schema.get_field_index("text")).to_pylist()
            yield b.filter(pa.array([model.score(t) < 0.5 for t in texts], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 0 is held out from training."""
    docs = read_documents(spark, folder)
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
