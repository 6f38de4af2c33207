"""Packed sequences hold every token once, without gaps and almost without padding."""

import os
import time
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from billprep.llm.packing import WordEncoder, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("source,length", [("odd_docs", 64), ("corpus", 2048), ("no_docs", 2048)])
def test_round_trip(request, source, length):
    docs = request.getfixturevalue(source)
    tok = Tokenizer.from_file(TOKENIZER)
    expected = {r.doc_id: tok.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    pieces = pack_documents(docs.repartition(5), TOKENIZER, length=length, merge=2).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(found.setdefault(p.doc_id, [])) and p.length == len(ids) > 0
        assert p.ids_crc32 == zlib.crc32(p.ids) and p.doc_tokens == len(expected[p.doc_id])
        found[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == expected
    fill = []
    for parts in sequences.values():
        at = 0
        for offset, n in sorted(parts):
            assert offset == at
            at += n
        fill.append(at)
    assert all(f <= length for f in fill) and sum(f < length for f in fill) <= 1


PARTS = ["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "<|", "|>", "\u0130", "I", "i\u0307", "\u0301", "e", "É", "ß", "Σ", "ς", "ǅ", "the",
         "cat's", "'s", "'", ",", ".", "!?", "...", "1", "٣", "漢", "\u0e33", "😀", "\xa0", "_", "-", " ", "  ", "\n", "\x0b", "\x1c"]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=9))
def test_ids_of_odd_words(parts):
    text = "".join(parts)
    assert np.frombuffer(ENCODER.encode([text.encode()])[0], "<u4").tolist() == TOK.encode(text, add_special_tokens=False).ids


def test_words_seen_before_cost_nothing():
    encoder = WordEncoder(TOKENIZER)
    encoder.encode([b"the cat"])
    encoder.known.update((b"%d" % i, b"") for i in range(900_000))
    start = time.process_time()
    for _ in range(100):
        encoder.encode([b"the cat"])
    assert time.process_time() - start < 0.5


TOK, ENCODER = Tokenizer.from_file(TOKENIZER), WordEncoder(TOKENIZER)
