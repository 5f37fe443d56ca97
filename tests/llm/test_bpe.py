import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hustings.llm import bpe
from hustings.llm.queries import VOCABULARY_FILE, standard_vocabulary
from tests.llm.corpora import make_documents_df, make_edge_case_documents
from tests.support import assert_rows, make_df

FRAGMENTS = [
    *"a =.-1é漢😀'\n\t\r\x1c\x85\xa0 ",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return standard_vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))


def encode_with_reference(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=30)
)
def test_encode_matches_reference_tokenizer(vocabulary, library, texts):
    encoded = bpe._encode(pa.array(texts), vocabulary).to_pylist()
    assert encoded == [encode_with_reference(library, text) for text in texts]


def test_repeated_characters_merge_left_to_right(vocabulary, library):
    texts = [
        unit * length
        for unit in ("=", "a", "0", "ab", "\n", "é")
        for length in range(80)
    ]
    encoded = bpe._encode(pa.array(texts), vocabulary).to_pylist()
    assert encoded == [encode_with_reference(library, text) for text in texts]


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), [(1, None)], []], ids=["odd", "null", "none"]
)
def test_round_trip(spark, vocabulary, library, rows):
    documents = make_documents_df(spark, rows)
    expected = [
        (doc_id, ",".join(map(str, encode_with_reference(library, text))), text or "")
        for doc_id, text in rows
    ]
    two_step_df = bpe.decode(bpe.encode(documents, vocabulary), vocabulary)
    for result in (two_step_df, bpe.encode_and_decode(documents, vocabulary)):
        assert_rows(
            result.selectExpr("doc_id", "array_join(ids, ',')", "decoded"), expected
        )


def test_decode_matches_reference_on_malformed_sequences(spark, vocabulary, library):
    token_ids = encode_with_reference(library, "a😀漢<|endoftext|>")
    slices = [
        token_ids[start:end]
        for start in range(len(token_ids))
        for end in range(start, len(token_ids) + 1)
    ]
    rows = [(ids, library.decode(ids, skip_special_tokens=False)) for ids in slices]
    rows += [(None, ""), ([token_ids[0], None, -1, 99_999], "a")]
    result = bpe.decode(
        make_df(spark, "ids array<int>, wanted string", rows), vocabulary
    )
    assert_rows(result.where("decoded IS DISTINCT FROM wanted"), [])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
