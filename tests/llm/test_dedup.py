"""Deduplication operators against plain Python over all pairs and windows."""

import hashlib
import random
import re

import pytest
import xxhash

from billprep.llm.exact_dedup import DigestIndex
from billprep.llm.linked_groups import linked_groups
from billprep.llm.simhash_dedup import simhash_groups, trie_links
from billprep.llm.substring_dedup import remove_repeated_passages
from billprep.session import new_run_dir


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def pairs(df, *cols):
    return {r[0]: tuple(r[1:]) for r in df.select(*cols).collect()}


def plain(text):
    return re.sub(r"[\x20\x09-\x0d]+", " ", text or "")


@pytest.mark.parametrize("source", ["odd_docs", "corpus", "no_docs"])
def test_exact_duplicates(spark, request, source):
    docs = request.getfixturevalue(source)
    groups = {}
    for r in docs.collect():
        groups.setdefault(plain(r.text), []).append(r.doc_id)
    expected = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).digest())
                for t, ids in groups.items() for i in ids}
    out = DigestIndex(spark, new_run_dir(spark, "index"), buckets=4).deduplicate(docs)
    assert pairs(out, "doc_id", "keep_id", "group_size", "kept", "digest") == expected


def test_index_persists_and_batches_may_run_again(spark):
    path = new_run_dir(spark, "index")
    first = spark.createDataFrame([(5, "a"), (6, "b"), (None, "only")], "doc_id long, text string")
    second = spark.createDataFrame([(1, "a"), (2, "c"), (9, "c")], "doc_id long, text string")
    DigestIndex(spark, path, buckets=4).deduplicate(first)
    for _ in range(2):
        out = DigestIndex(spark, path, buckets=4).deduplicate(second)
        assert pairs(out, "doc_id", "keep_id", "kept") == {1: (5, False), 2: (2, True), 9: (2, False)}
    assert DigestIndex(spark, path, buckets=4).entries().count() == 4


def fingerprint(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("source", ["odd_docs", "corpus", "no_docs"])
def test_simhash_groups(request, source):
    docs = request.getfixturevalue(source)
    fps = {r.doc_id: fingerprint(r.text) for r in docs.collect()}
    ids = sorted(fps)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[:i] if (fps[a] ^ fps[b]).bit_count() <= 4]
    reach = smallest_reachable(ids, links)
    out = pairs(simhash_groups(docs), "doc_id", "fp", "component_id")
    assert {i: (fp % 2**64, c) for i, (fp, c) in out.items()} == {i: (fps[i], reach[i]) for i in ids}


@pytest.mark.parametrize("node_size", [50, 100_000])
def test_trie_finds_every_close_pair(spark, node_size):
    rng = random.Random(3)
    fps = {rng.getrandbits(64) for _ in range(600)}
    for fp in list(fps)[:300]:  # some at the limit, some beyond it, some in dense clusters
        for bits in (1, 3, 4, 5):
            fps.add(fp ^ sum(1 << b for b in rng.sample(range(64), bits)))
    fps = dict(enumerate(sorted(fps)))
    links = [(a, b) for a in fps for b in range(a) if (fps[a] ^ fps[b]).bit_count() <= 4]
    signed = [(i, fp - 2**64 if fp >> 63 else fp) for i, fp in fps.items()]
    found = trie_links(spark.createDataFrame(signed, "id long, fp long"), 4, node_size).collect()
    assert all((fps[a] ^ fps[b]).bit_count() <= 4 for a, b in links)
    assert smallest_reachable(fps, found) == smallest_reachable(fps, links)


def test_linked_groups(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (None, 4)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)]
    out = linked_groups(spark.createDataFrame(links, "a long, b long"), "a", "b")
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert dict(out.collect()) == smallest_reachable({n for e in real for n in e}, real)
    assert out.count() == len({n for e in real for n in e})


def without_repeats(docs, span):
    words = {i: re.findall(r"[^\x20\x09-\x0d]+", t or "") for i, t in docs}
    owner = {}
    for i in sorted(words):
        for k in range(len(words[i]) - span + 1):
            owner.setdefault(tuple(words[i][k:k + span]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - span + 1) if owner[tuple(w[k:k + span])] < i for j in range(span)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("source", ["odd_docs", "corpus", "no_docs"])
def test_repeated_passages(request, source):
    docs = request.getfixturevalue(source)
    out = remove_repeated_passages(docs)
    expected = without_repeats([(r.doc_id, r.text) for r in docs.collect()], 50)
    assert pairs(out, "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_passages_that_overlap_branch_and_repeat_inside_a_document(spark):
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefghij") * rng.randrange(1, 4)
    shared = [[word() for _ in range(n)] for n in (49, 50, 51, 90, 300)] + [["la"] * 120]
    docs = []
    for i in range(80):
        text = []
        for _ in range(rng.randrange(0, 6)):
            passage = rng.choice(shared)
            a = rng.randrange(0, 20)
            text += passage[a:len(passage) - rng.randrange(0, 20)] + [word() for _ in range(rng.randrange(0, 30))]
        docs.append((i, " ".join(text)))
    out = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), span=50)
    expected = without_repeats(docs, 50)
    assert sum(n for _, n, _ in expected.values()) > 1000
    assert pairs(out, "doc_id", "n_words", "n_removed", "kept_sha256") == expected
