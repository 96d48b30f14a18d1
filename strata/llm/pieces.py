"""SentencePiece encoding and decoding with offsets into the original text.

The text is normalised with the model's compiled character map: at every place
the longest mapped prefix is replaced, and the source byte of every normalised
byte is recorded. The pieces tile the normalised text, so this alignment
projects each piece to the bytes of the original text that it stands for.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_documents, tokenizer_file

SPACE = "▁"  # stands for a space in pieces
SPACE_BYTES = SPACE.encode()
YIELD = 500_000  # tokens after which results are handed on


class CharacterMap:
    """The compiled map of a SentencePiece model: a double-array trie from
    source byte strings to places in a list of replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of text[at:]."""
        if not self.units:
            return None
        found = None

        def below(node: int, unit: int) -> int:
            return node ^ (unit >> 10) << ((unit & 1 << 9) >> 6)
        node = below(0, self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node = below(node, unit)
            if unit >> 8 & 1:
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, place = found
        return length, self.replacements[place:self.replacements.index(b"\0", place)]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Fields of a protocol-buffer message."""
    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value
    at = 0
    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at:at + size]
            at += size


class Codec:
    """A SentencePiece model with offsets. ``model`` is the file's content."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.read_settings(model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.lengths = np.array([1 if self.processor.is_byte(i) else len(p.encode())
                                 for i, p in enumerate(pieces)], dtype=np.int64)

    def read_settings(self, model: bytes) -> None:
        """The normaliser's settings: field 3 of the model."""
        spec = dict(_fields(dict(_fields(model)).get(3, b"")))
        self.map = CharacterMap(spec.get(2, b""))
        self.dummy_prefix, self.trim, self.escape = (bool(spec.get(n, 1)) for n in (3, 4, 5))

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes, and for its end, the
        byte of the original text at which it begins."""
        source = text.encode()
        space = SPACE_BYTES if self.escape else b" "
        if not self.map.units and not self.trim:
            widths = np.where(np.frombuffer(source, np.uint8) == 32, len(space), 1)
            align = np.repeat(np.arange(len(source)), widths)
            lead = space if self.dummy_prefix and source else b""
            return (lead + source.replace(b" ", space),
                    np.concatenate([np.zeros(len(lead), np.int64), align, [len(source)]]))
        out, align, at = bytearray(), [], 0
        after_space = self.trim
        while at < len(source):
            first = source[at]
            width = 1 if first < 128 else 2 if first < 224 else 3 if first < 240 else 4
            length, new = self.map.longest(source, at) or (width, source[at:at + width])
            if after_space:
                new = new.lstrip(b" ")
            if new and not out and self.dummy_prefix:
                out += space
                align += [at] * len(space)
            for byte in new:
                part = space if byte == 32 else bytes([byte])
                out += part
                align += [at] * len(part)
            if new:
                after_space = self.trim and new.endswith(b" ")
            at += length
        end = at
        while self.trim and out.endswith(space):
            end = align[len(out) - len(space)]
            del out[-len(space):], align[-len(space):]
        return bytes(out), np.array([*align, end], dtype=np.int64)

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """First and end byte of every piece in the original text. Where one
        source character became several pieces, they share its bytes."""
        normal, align = self.normalize(text)
        lengths = self.lengths[ids] if ids else np.zeros(0, np.int64)
        if lengths.sum() != len(normal):  # unknown characters have no length of their own
            lengths = np.array([len(p.encode()) for p in self.processor.encode(text, out_type=str)])
        ends = np.cumsum(lengths)
        return align[ends - lengths].astype(np.int32), align[ends].astype(np.int32)


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every document: doc_id, n_tokens, ids (joined by commas),
    begins and ends (byte spans), decoded. The work of :func:`encode_digests`
    with its full results."""
    return _encode(docs, model_file, "doc_id long, n_tokens long, ids string, begins array<int>, "
                   "ends array<int>, decoded string", lambda ids, begins, ends, decoded:
                   (ids, begins, ends, decoded))


def _encode(docs: DataFrame, model_file: str, schema: str, results) -> DataFrame:
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, rows, tokens = _codec(model.value), [], 0
        for b in batches:
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                text = text.as_py() or ""
                ids = codec.processor.encode(text)
                begins, ends = codec.spans(text, ids)
                decoded = codec.processor.decode(ids) if ids else ""
                rows.append((doc_id, len(ids), *results(",".join(map(str, ids)), begins, ends, decoded)))
                tokens += len(ids)
                if tokens > YIELD:
                    yield batch(rows)
                    rows, tokens = [], 0
        if rows:
            yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        first, *columns = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), *map(pa.array, columns)], names)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def encode_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256, and
    spans_sha256 over the pieces' end bytes. Ids are without begin and end
    marks. Null texts count as empty: no ids, and the digests of nothing.
    Repeated rows and null ids are kept."""
    def digests(ids: str, begins: np.ndarray, ends: np.ndarray, decoded: str) -> tuple[str, str, str]:
        return tuple(sha256(x).hexdigest() for x in (ids.encode(), decoded.encode(), ends.astype("<i8").tobytes()))
    return _encode(docs, model_file, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, "
                   "spans_sha256 string", digests)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return encode_digests(read_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
