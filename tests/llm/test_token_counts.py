import os

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from strata.llm.common import tokenizer_file
from strata.llm.token_counts import count_tokens, read_pieces
from tests.llm.texts import SCHEMA, documents

SMALL = (("▁", -1.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("ba", -3.0), ("aba", -6.0), ("▁a", -3.0), ("bab", -5.0),
         ("▁▁", -1.5))


def tokenizer(pieces):
    """The same vocabulary in a tokenizer that makes the tokens of uncut texts."""
    vocabulary = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    lowest = min(s for _, s in pieces)
    vocabulary = [(p, lowest) for p, _ in vocabulary] + list(pieces)
    out = Tokenizer(models.Unigram(vocabulary, 0, True))
    out.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="never", split=False)
    return out


@pytest.mark.parametrize("small", [True, False])
def test_counts_equal_tokens(spark, small):
    pieces = SMALL if small else read_pieces(tokenizer_file("piece_bpe_32k.model", os.environ["TOKENIZER_DIR"]))
    rows = [r for r in documents() if "▁" not in (r[1] or "")]
    rows += [(900 + i, t, None, None, None, None, None) for i, t in enumerate(["abab ababa  babab", "xyxab é", " a", "x" + " " * 8 + "return  ab", "a" + " " * 40])]
    made = tokenizer(pieces)
    got = count_tokens(spark.createDataFrame(rows, SCHEMA), pieces).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id]
        tokens = made.encode(" " + text, add_special_tokens=False).ids if text else []
        assert r.n_tokens == len(tokens), text
