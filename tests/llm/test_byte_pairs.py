import json
import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.byte_pairs import Codec, Merges, document_byte_pairs, encode_texts, in_alphabet
from strata.llm.common import tokenizer_file
from tests.llm.texts import SCHEMA, documents


@pytest.fixture(scope="module")
def file():
    return tokenizer_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library(file):
    return Tokenizer.from_file(file)


ODD = ["", "   ", "It's  WE'LL don't", "ΣΑΣ ß İstanbul ﬁ é é", "a<|endoftext|>b <|startoftext|>", "x" * 3000,
       "日本語のテキスト", "1234567", "a\x1cb\x1f c\x85d e", "Ᲊ \U00010d50x", "!!!???...", "😀👩‍🚀", "</w> a</w>",
       "<|ENDOFTEXT|>", "supercalifragilisticexpialidocious" * 40]


def test_ids_and_text_match_the_library(file, library):
    codec = Codec(open(file, encoding="utf-8").read())
    draw = random.Random(3)
    letters = "aeiouthnrsld'ñéß- .,"
    texts = ODD + ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(3000)]
    for text, (n, ids, decoded) in zip(texts, codec.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert (list(map(int, ids.split())), n) == (want, len(want)), text
        assert decoded == library.decode(want, skip_special_tokens=False)
    assert codec.merged
    codec.merged = 0
    list(codec.encode(["The first guess settles ordinary words, so that hardly any of them need to be merged."]))
    assert codec.merged <= 2


def test_borders_against_merging(file):
    model = json.load(open(file, encoding="utf-8"))["model"]
    merges = Merges(model["vocab"], [tuple(m) for m in model["merges"]])
    draw = np.random.default_rng(1)
    ends = {i for p, i in model["vocab"].items() if p.endswith("</w>")}
    inner = np.array([i for i in np.flatnonzero(merges.own) if i not in ends])
    a, b = draw.choice(inner, 4000), draw.choice(inner[:3000], 4000)

    def letters(piece: int) -> list[int]:
        return [piece] if merges.rank[piece] < 0 else letters(merges.left[piece]) + letters(merges.right[piece])
    want = [merges.merge(letters(x) + letters(y)) == [x, y] for x, y in zip(a, b)]
    assert merges.apart(a, b).tolist() == want and 0 < sum(want) < 4000


def test_merges_learnt_in_another_order():
    # "ab" + "c" is ranked before "a" + "b", so no guess may be trusted.
    vocabulary = {p: i for i, p in enumerate(["a", "b", "c", "ab", "abc", "bc"])}
    merges = Merges(vocabulary, [("ab", "c"), ("b", "c"), ("a", "b")])
    assert not merges.own.any()
    assert merges.merge([0, 1, 2]) == [0, 5] and merges.merge([0, 1, 0, 1]) == [3, 3]


def test_merging_together_and_alone(file):
    model = json.load(open(file, encoding="utf-8"))["model"]
    merges = Merges(model["vocab"], [tuple(m) for m in model["merges"]])
    draw = random.Random(8)
    words = [[model["vocab"][c] for c in draw.choices("aeinrst", k=draw.randint(1, 30))] for _ in range(500)]
    ids, word = merges.merge_all(np.array([i for w in words for i in w]),
                                 np.repeat(np.arange(500), list(map(len, words))))
    assert [ids[word == i].tolist() for i in range(500)] == [merges.merge(w) for w in words]


def test_every_character_splits_as_in_the_library(file, library):
    codec = Codec(open(file, encoding="utf-8").read())
    for first in range(0, 0x20000, 0x100):
        text = " ".join(f"a{c}b1{c}!" for c in map(chr, range(first, first + 0x100)) if not "\ud800" <= c <= "\udfff")
        parts = library.pre_tokenizer.pre_tokenize_str(library.normalizer.normalize_str(text))
        assert list(map(in_alphabet, codec.split(text))) == [p for p, _ in parts]


def test_query_over_odd_rows(spark, library, tmp_path):
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = document_byte_pairs(spark, str(tmp_path)).collect()
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                     sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_empty_table(spark, file):
    assert encode_texts(spark.createDataFrame([], SCHEMA), file).count() == 0
