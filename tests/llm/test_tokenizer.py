import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tillwork.llm.tokenizer import read_vocabulary

TEXT_FRAGMENTS = [
    *"aZé東😀7½.!'\t\n\r\xa0 　\x00",
    " ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def other_library():
    hf_tokenizer = Tokenizer.from_buffer(read_vocabulary(None, "byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@settings(max_examples=500, deadline=None, derandomize=True)
@given(text=TEXTS)
def test_encoding_matches_hugging_face_and_round_trips(tokenizer, other_library, text):
    ids = tokenizer.encode(text.encode()).tolist()
    assert ids == other_library.encode(text, add_special_tokens=False).ids
    assert tokenizer.decode(ids) == text


@settings(max_examples=500, deadline=None, derandomize=True)
@given(text=TEXTS)
def test_batch_encoding_matches_per_word_encoding(tokenizer, text):
    words = pa.array(text.encode().split(), pa.binary())
    ids, offsets = tokenizer.spell(words)
    batch_ids = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert batch_ids == [
        tokenizer.spell(words[n : n + 1])[0].tolist() for n in range(len(words))
    ]
