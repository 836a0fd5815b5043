import re
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.batches import SLICE_BYTES
from stallbook.llm.word_hashes import hash_words


def hash_texts(*texts):
    return [hashes.tolist() for hashes in hash_words(pa.array(texts, pa.string()))]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from([*"aAé1 \n.—语\0", "abcdefgh"])).map("".join)))
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = [re.findall("语|[a-hé1]+", text.lower()) for text in texts]
    per_text = zip(words, hash_texts(*texts), strict=True)
    pairs = {
        pair
        for words_and_hashes in per_text
        for pair in zip(*words_and_hashes, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_long_word_hash_depends_on_block_order():
    words = [
        "".join(blocks) for blocks in product(["aaaaaaaa", "bbbbbbbb", "c"], repeat=6)
    ]
    assert len(set(hash_texts(" ".join(words))[0])) == len(words)


def test_hashes_are_independent_of_other_texts_in_batch():
    texts = [
        "",
        "one",
        "two",
        "x" * 3 * SLICE_BYTES,
        "",
        "...",
        "one two " * SLICE_BYTES,
        "",
    ]
    assert hash_texts(*texts) == [hash_texts(text)[0] for text in texts]
