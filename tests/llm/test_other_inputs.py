"""Text jobs away from their usual input: short texts, other tokenizers, unseen labels."""
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from livret.llm import merkle
from livret.llm.word_tokens import WordEncoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_any_tokenizer_gives_its_own_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["Some  Words, and\nmore words.", "", None, "l'été 42 <|endoftext|> x"]
    ids, counts = WordEncoder(path).encode(pa.array(texts))
    want = [Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(want, []) and np.array_equal(counts, [len(w) for w in want])


def test_short_texts_with_an_unchanged_half_stay_alike(spark):
    letters = "".join(chr(97 + i * 7 % 26) for i in range(200))
    pairs = [(n, letters[:n], letters[:n - n // 2] + "#" * (n // 2)) for n in range(8, 130)]
    rows = spark.createDataFrame(pairs, "n int, l string, r string").select("n", *(merkle.fingerprint(F.col(c)).alias(c) for c in "lr"))
    found = rows.select("n", merkle.likeness(F.col("l"), F.col("r")).alias("near")).collect()
    assert all(0.2 <= r.near < 1 for r in found)
