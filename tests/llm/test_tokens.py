"""Ids of texts cut into words against those of the tokenizer for the whole text."""

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm.tokens import TextEncoder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Made-up texts with letters, marks and spaces that tokenizers treat in special ways.
ODD = [
    None, "", "İstanbul ŒUVRE, é,. Ⅷx it's IT'S,\tx　y 12,3 |a| | ,,.", "東京, ﬁn ǅ  z  \n\n q", "a.", ". ,", "́x",
    "<|endoftext|> a<|endoftext|>, x", "ᄀ ᅡ", "ß ſ K Å", "don't,", "x\x00y \x00", "ª º ʰ,", "word " * 2_000,
]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")
def test_ids_by_word_equal_those_of_whole_texts():
    whole = Tokenizer.from_file(TOKENIZER)
    expected = [[*whole.encode(text or "", add_special_tokens=False).ids, 2] for text in ODD]
    encoder = TextEncoder(TOKENIZER)
    texts = pa.array(ODD, pa.string())
    for part in (slice(0, None), slice(3, 9)):  # the second time all words are known
        assert [ids.tolist() for ids in encoder.ids(texts[part], 2)] == expected[part]
