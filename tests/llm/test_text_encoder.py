from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskmatch.llm.queries import WORD_TOKENIZER_FILE, get_tokenizer_path
from riskmatch.llm.text_encoder import TextEncoder

LATIN1_CHARS = st.characters(max_codepoint=0xFF)
EDGE_CASE_CHARS = st.sampled_from("aSßÉÿ .,'s\n ́Σİ1")


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.text(LATIN1_CHARS) | st.text(EDGE_CASE_CHARS) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_fast_paths_match_reference_tokenizer_ids(both, texts):
    encoder, tokenizer = both
    ids, offsets = encoder.ids(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
