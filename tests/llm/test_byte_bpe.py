import base64
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from votedelta.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def reference(ranks):
    tiktoken = pytest.importorskip("tiktoken")
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def odd_texts():
    rng = random.Random(5)
    parts = ["'s", "'re", "'", "'ll", "'LL", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "a", "it", "é", "ß",
             "7", "½", "12", ".", "!?", "漢字", "🙂", "é", "x'd", "​", "\r\n", "||", "'v", "'r", "<|endoftext|>"]
    yield from ["", " ", "  ", "\n", "'", "'s", " 's", "x 's's", "a\n's", "a  b", "a \n b ", "''s", "a'resets", "'re", "it'", "'l"]
    for n in (3, 8, 40, 3000):
        for _ in range(60 if n < 100 else 2):
            yield "".join(rng.choice(parts) for _ in range(n))
    yield "ab" * 4000
    yield "q" * 999


def test_ids_equal_the_reference_library(ranks, reference):
    texts = [None, *odd_texts()]
    ids, offsets = byte_bpe.encode_column(pa.array(texts), byte_bpe.Vocabulary(ranks))
    for text, own, places in zip(texts, ids.to_pylist(), offsets.to_pylist()):
        assert own == reference.encode_ordinary(text or "")
        assert places == list(np.cumsum([0, *(len(reference.decode_single_token_bytes(i)) for i in own)])[:-1])


def test_round_trip_of_a_table_with_odd_rows(spark, ranks):
    rows = [(i, t, "x") for i, t in enumerate([None, *odd_texts()])] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    back = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert sorted((r.doc_id, bytes(r.decoded)) for r in back) == sorted((i, (t or "").encode()) for i, t, _ in rows)
    empty = byte_bpe.encode(docs.where("false"), ranks)
    assert empty.count() == 0 and empty.columns == ["doc_id", "ids", "byte_offsets"]
