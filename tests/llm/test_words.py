import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hustings.llm.postings import RecordLayout, salt_repeated_keys
from hustings.llm.words import WordSpans


@given(st.lists(st.none() | st.text("abAB é\x00\x0b\n\xa0", max_size=60) | st.text()))
def test_words_and_hashes_match_whitespace_split(texts):
    words = WordSpans(pa.array(["skipped", *texts], pa.string())[1:], fold=True)
    expected = [(text or "").encode().lower().split() for text in texts]
    actual = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert actual == [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_bare_mode_splits_on_punctuation():
    words = (
        WordSpans(pa.array(["“Don’t”—café, v2.0\xa0漢字!"]), bare=True)
        .strings()
        .to_pylist()
    )
    assert [word.decode() for word in words] == ["Don", "t", "café", "v2", "0", "漢字"]


def test_pack_groups_by_bucket_and_truncates_to_low_bytes():
    layout = RecordLayout(short=2, whole=8)
    values = np.array([-1, 2**40 + 5, 7])
    packed = layout.pack(np.array([70_000, 3, 70_000]), short=values, whole=values)
    assert packed["bucket"].to_pylist() == [3, 70_000]
    records = layout.unpack(packed)
    assert records["short"].tolist() == [5, 65_535, 7]
    assert records["whole"].tolist() == [2**40 + 5, -1, 7]


def test_hot_key_is_emitted_unsalted_once_per_task():
    keys = np.array([9] * 1_000 + [4], np.uint64)
    owner_ids = np.arange(1_001)[::-1]
    indices, salted_keys = salt_repeated_keys(keys, owner_ids)
    assert owner_ids[indices[salted_keys == 9]].tolist() == [1]
    assert sorted(owner_ids[indices[~np.isin(salted_keys, keys)]]) == list(
        range(1, 1_001)
    )
