"""Sampled segmentations against all segmentations of short texts, and the round trip."""

import itertools
import os

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from billprep.llm.segmentation import Lattice, decode_segmentations, sample_segmentations, sample_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def every_segmentation(sharpness, text):
    """All ways to cut a text, with their probabilities."""
    model = SentencePieceProcessor(model_file=MODEL)
    usable = [i for i in range(model.vocab_size())
              if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    ranked = sorted(usable, key=lambda i: -model.get_score(i))
    pieces = {model.id_to_piece(i).replace("▁", " "): ((i,), (r + 2) ** -sharpness) for r, i in enumerate(ranked)}
    rarest, weights = (len(ranked) + 1) ** -sharpness, {}

    def cut(rest, ids, weight):
        if not rest:
            weights[ids] = weight
        for n in range(1, len(rest) + 1):
            piece = pieces.get(rest[:n])
            if piece is None and n == 1:
                piece = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in rest[0].encode()), rarest
            if piece:
                cut(rest[n:], ids + piece[0], weight * piece[1])

    cut(f" {text}", (), 1.0)
    total = sum(weights.values())
    return {ids: w / total for ids, w in weights.items()}


def drawn(lattice, text, seeds, samples):
    out = [[] for _ in seeds]
    *found, threshold = sample_texts(lattice, [text] * len(seeds), np.array(seeds, np.uint64), samples)
    for at, log_p, ids, n in found:
        for doc, lp, part in zip(at, log_p, np.split(ids, np.cumsum(n)[:-1])):
            out[doc].append((tuple(part.tolist()), lp))
    return out, threshold


def test_draws_follow_the_weights_without_replacement():
    lattice = Lattice(MODEL, 0.3)
    expected = every_segmentation(0.3, "an at\no")
    n = 40_000
    out, _ = drawn(lattice, "an at\no", np.random.default_rng(1).integers(0, 2**63, n), 2)
    pairs = {}
    for (a, lp), (b, _) in out:
        assert a != b and np.isclose(lp, np.log(expected[a]))
        pairs[a, b] = pairs.get((a, b), 0) + 1
    for a, b in itertools.permutations(expected, 2):
        p = expected[a] * expected[b] / (1 - expected[a])
        assert abs(pairs.get((a, b), 0) - n * p) < 5 * np.sqrt(n * p) + 3


@pytest.mark.parametrize("text", ["the", "a\U00013000é"])
def test_all_segmentations_when_there_are_few(text):
    expected = every_segmentation(1.0, text)
    out, threshold = drawn(Lattice(MODEL, 1.0), text, [1, 2, 3], 50)
    assert all({ids for ids, _ in rows} == set(expected) and len(rows) == len(expected) for rows in out)
    assert (threshold == -np.inf).all()


@pytest.mark.parametrize("source", ["odd_docs", "corpus", "no_docs"])
def test_round_trip(request, source):
    docs = request.getfixturevalue(source)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = decode_segmentations(sample_segmentations(docs, MODEL, samples=3), MODEL).collect()
    assert all(r.text == texts[r.doc_id] and r.log_prob <= 1e-9 and -1e9 < r.log_inclusion <= 0 for r in rows)
    assert len({(r.doc_id, bytes(r.ids)) for r in rows}) == len(rows)
    count = {i: sum(r.doc_id == i for r in rows) for i in texts} if source == "odd_docs" else {}
    assert all(n == 3 or len(texts[i]) < 3 for i, n in count.items())
    assert {r.doc_id for r in rows} == set(texts)
