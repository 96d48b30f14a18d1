import os

import pytest
import sentencepiece

from strata.llm.common import tokenizer_file
from strata.llm.pieces import Codec, encode_texts
from tests.llm.texts import SCHEMA, documents


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file("piece_bpe_32k.model", os.environ["TOKENIZER_DIR"])


def test_ids_spans_and_text_match_the_library(spark, model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = documents()
    got = encode_texts(spark.createDataFrame(rows, SCHEMA), model_file).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t, *_ in rows}
    for r in got:
        text, ids = texts[r.doc_id], list(map(int, r.ids.split(","))) if r.ids else []
        assert ids == library.encode(text) and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids)
        spans = list(zip(r.begins, r.ends))
        assert [b for b, _ in spans[1:]] == [e for _, e in spans[:-1]]  # they tile the text
        if ids:
            assert spans[0][0] == 0 and spans[-1][1] == len(text.encode())
        for (begin, end), piece in zip(spans, library.encode(text, out_type=str)):
            part = text.encode()[begin:end]
            if not piece.startswith("<0x") and "▁" not in text:
                assert part.decode() == piece.replace("▁", " ") or begin == 0


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_map_matches_the_library(rule, model_file):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True,
                                                    remove_extra_whitespaces=True)
    blob = library.serialized_model_proto()
    codec = Codec.__new__(Codec)
    codec.read_settings(blob)
    for text in ["", "  ", "ｆｕｌｌ ｗｉｄｔｈ  ①② ", " ﬁne\tŁódź ½ ㌔ x", "plain text", "가각 é"]:
        normal, align = codec.normalize(text)
        assert normal.decode() == library.normalize(text)
        assert len(align) == len(normal) + 1
        assert all(a <= b for a, b in zip(align, align[1:])) and (not normal or align[-1] <= len(text.encode()))


def test_empty_table(spark, model_file):
    assert encode_texts(spark.createDataFrame([], SCHEMA), model_file).count() == 0
