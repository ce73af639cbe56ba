import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from livret.llm.words import word_codes

TEXTS = st.lists(st.none() | st.text(alphabet="ab\x00 \t\n\x1c é", max_size=60), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(0, 3))
def test_equal_words_and_only_those_share_a_code(texts, skipped):
    codes, counts = word_codes(pa.array(texts, pa.string())[skipped:])
    split = [(t or "").encode().split() for t in texts[skipped:]]
    words = [w for text in split for w in text]
    assert counts.tolist() == list(map(len, split))
    assert len(codes) == len(words)
    assert len(set(zip(words, codes.tolist()))) == len(set(words)) == len(np.unique(codes))
