import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm import packing

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR has no vocabulary")


def test_ids_equal_the_tokenizers_library():
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = ["", " ", "a  b\n\n c", "I'll étudier 123 äöü", "x" * 3000, " " * 500 + "y", "end<|endoftext|>of", "​퟿ 中文字 😀"]
    encoding = packing.load_encoding(RANKS)
    for text in texts:
        assert encoding.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_is_in_its_place(documents):
    capacity = 64
    rows = packing.pack_documents(documents, RANKS, capacity).collect()
    encoding = packing.load_encoding(RANKS)
    want = sorted(
        encoding.encode(r.text or "", allowed_special="all") + [2] for r in documents.select("text").collect()
    )
    by_sequence, by_document = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.tokens, "<u2").tolist()
        assert len(ids) == r.length
        by_sequence[r.sequence_id].append((r.offset, r.length))
        by_document[r.doc_id].append((r.piece, r.start, ids))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    whole = [p for doc_id, pieces in by_document.items() if doc_id not in (None, 5) for p in [sorted(pieces)]]
    for pieces in whole:
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert [p[1] for p in pieces] == [sum(len(q[2]) for q in pieces[:i]) for i in range(len(pieces))]
        assert all(len(p[2]) == capacity for p in pieces[1:])
        assert sum((p[2] for p in pieces), []) in want
    total = sum(map(len, want))
    assert sum(r.length for r in rows) == total
    assert len(by_sequence) <= -(-total // capacity) + 3


@pytest.mark.parametrize("seed", range(5))
def test_bins_are_as_full_as_lengths_allow(seed):
    draw = random.Random(seed)
    available = {draw.randint(1, 30): draw.randint(1, 3) for _ in range(6)}
    capacity = 30
    largest = max(available)

    def best(room, lengths):
        if not lengths:
            return 0
        (length, count), *rest = lengths
        return max(n * length + best(room - n * length, rest) for n in range(min(count, room // length) + 1))

    left = {k: v - (k == largest) for k, v in available.items()}
    chosen = packing.fullest_bin(available, sorted(available), capacity)
    assert chosen[0] == largest
    assert sum(chosen) == largest + best(capacity - largest, list(left.items()))
    assert all(chosen.count(k) <= available[k] for k in chosen)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(empty, RANKS).count() == 0
