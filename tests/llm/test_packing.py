"""Packing: every token exactly once, full sequences, and a continuous curve."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chainlens.llm.packing import curve_keys, hilbert_key, pack_along_curve

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no word_bpe_49k.json")


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dims, bits):
    side = 1 << bits
    cells = np.stack(np.meshgrid(*[np.arange(side)] * dims, indexing="ij"), -1).reshape(-1, dims)
    keys = hilbert_key(cells, bits)
    assert sorted(keys) == list(range(side ** dims))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_equal_documents_share_a_place():
    a, b = np.array([5, 9, 9, 1], np.uint32), np.array([1], np.uint32)
    keys = curve_keys([a, b, a.copy()])
    assert keys[0] == keys[2] != keys[1]


@needs_tokenizer
def test_round_trip(spark):
    texts = ["One two three.", None, "", "long words " * 3000, "it's <|endoftext|> É", "Stop!!! a|b, (x)... B=\u0130- 'tis' \u0130\u0338.", "copy of a text", "copy of a text"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0)] + [(50 + i, "some more text " * (i % 40), 0) for i in range(400)]
    out = pack_along_curve(spark.createDataFrame(rows, "doc_id long, text string, offset long"), PATH, 256).collect()
    tokenizer = Tokenizer.from_file(PATH)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        docs[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted(docs.pop(doc_id))
        assert [i for _, ids, _ in pieces for i in ids] == want and pieces[0][2] == len(want)
    assert not docs
    for s, pieces in sequences.items():
        end = 0
        for offset, n in sorted(pieces):
            assert offset == end
            end += n
        assert end == 256 or s == max(sequences)


@needs_tokenizer
def test_empty_table(spark):
    assert pack_along_curve(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
