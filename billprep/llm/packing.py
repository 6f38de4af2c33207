"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import map_text, scratch, text_blocks, texts_of, utf8

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
         "ids binary, task long")
FIELDS = [f.split()[0] for f in PIECE.split(", ")]
TYPES = [pa.binary() if " binary" in f else pa.int64() for f in PIECE.split(", ")]
ID_BYTES = 4


SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _parted(word: bytes) -> tuple[bytes, bytes]:
    """A word and the signs after its last letter; tokenizers that cut words from signs encode them apart.

    Words that may hold a special token stay whole, and so do those whose last
    letter ends in a combining mark once it is in lower case: marks go with signs.
    """
    stem = word.rstrip(SIGNS)
    if stem == word or b"<|" in word:
        return word, b""
    if not stem[-1:].isalpha() and not stem.decode("utf-8", "replace")[-1:].lower()[-1:].isalpha():
        return word, b""
    return stem, word[len(stem):]


class WordEncoder:
    """Token ids of texts as little-endian 32-bit numbers, with a memory of words seen.

    Fits lower-casing tokenizers that cut at white space and between letters
    and signs first, so that a text's ids are its words' ids in a row.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode words of letters alone as a few texts; the ids that end a word tell them apart."""
        texts = [b" ".join(words[k:k + 200]).decode() for k in range(0, len(words), 200)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.array(list(chain.from_iterable(e.ids for e in found)), "<u4")
        cuts = ((np.flatnonzero(self.ends[ids]) + 1) * ID_BYTES).tolist()
        if len(cuts) == len(words) and cuts[-1] == len(ids) * ID_BYTES:
            data = ids.tobytes()
            self.known.update(zip(words, [data[a:b] for a, b in zip([0, *cuts], cuts)]))

    def _learn(self, words: set[bytes]) -> None:
        parts = {w: part for w in words if w[-1] in SIGNS and (part := _parted(w))[1]}
        new = words.difference(parts).union(chain.from_iterable(parts.values())).difference(self.known)
        letters = [w for w in new if w.isalpha() or w.decode("utf-8", "replace").isalpha()]
        for k in range(0, len(letters), 5000):
            self._learn_letters(letters[k:k + 5000])
        new = [w for w in new if w not in self.known]
        for k in range(0, len(new), 5000):
            part = new[k:k + 5000]
            found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in part], add_special_tokens=False)
            for w, e in zip(part, found):
                self.known[w] = array("I", e.ids).tobytes()
        for w, (stem, signs) in parts.items():
            self.known[w] = self.known[stem] + self.known[signs]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, found for 100 KB of text at a time, whose words stay in the processor's cache."""
        return [ids for i, j in text_blocks(texts, 100_000) for ids in self._encode(texts[i:j])]

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        # Special tokens are told by their case, so texts that may hold one keep theirs.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        words = set(chain.from_iterable(split))
        # Looks each word up; subtracting the keys would go through all words ever seen.
        new = words.difference(self.known)
        if new:
            if len(self.known) + len(new) > self.max_words:
                self.known.clear()
                new = words
            self._learn(new)
        ids = self.known.__getitem__
        return [b"".join(map(ids, text)) for text in split]


_encoders: dict[str, WordEncoder] = {}


def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, shared by its tasks."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


class OpenWindows:
    """At most ``limit`` sequences being filled.

    A piece goes where it leaves the least room.  Where it fits nowhere and no
    further window may be opened, it is cut so that its head completes the
    fullest window, which is then emitted without padding.
    """

    def __init__(self, length: int, limit: int, first_id: int) -> None:
        self.length, self.limit, self.next_id = length, limit, first_id
        self.open: list[list] = []  # [tokens held, pieces]
        self.done: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, data, total in pieces:
            n = len(data) // ID_BYTES
            self.done.append((doc, start, n, zlib.crc32(data), total, self.next_id, offset, data))
            offset += n
        self.next_id += 1

    def add(self, doc, start: int, data: bytes, total: int) -> None:
        size = self.length * ID_BYTES
        while len(data) >= size:
            self._emit([(doc, start, data[:size], total)])
            start, data = start + self.length, data[size:]
        while data:
            n = len(data) // ID_BYTES
            fits = [w for w in self.open if w[0] + n <= self.length]
            if not fits and len(self.open) < self.limit:
                self.open.append([0, []])
                fits = self.open[-1:]
            if fits:
                window = max(fits, key=lambda w: w[0])
                cut = n
            else:
                window = max(self.open, key=lambda w: w[0])
                cut = self.length - window[0]
            window[0] += cut
            window[1].append((doc, start, data[:cut * ID_BYTES], total))
            if window[0] == self.length:
                self._emit(window[1])
                self.open = [w for w in self.open if w is not window]
            start, data = start + cut, data[cut * ID_BYTES:]

    def close(self) -> None:
        """Emit the open windows as they are."""
        for _, pieces in self.open:
            self._emit(pieces)
        self.open = []

    def rows(self, keep_ids: bool) -> pa.RecordBatch:
        """The pieces emitted since the last call."""
        done, self.done = self.done, []
        return _batch([(*r[:7], r[7] if keep_ids else None, None) for r in done])

    def open_rows(self, task: int) -> pa.RecordBatch:
        """The pieces in open windows: with ids, without a sequence."""
        return _batch([(doc, start, len(data) // ID_BYTES, None, total, None, None, data, task)
                       for _, pieces in self.open for doc, start, data, total in pieces])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(FIELDS)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES)], FIELDS)


def _first_id(level: int, task: int) -> int:
    """Sequence ids of different tasks never meet: 2^28 for each of 2^28 tasks on each of 2^6 levels."""
    return (level << 56) + (task << 28)


def _merge(length: int, level: int, last: bool, keep_ids: bool):
    """Pour the pieces left open by a group of tasks into sequences, the longest first."""

    def run(key, table):
        group = key[0].as_py()
        windows = OpenWindows(length, 1, _first_id(level, group))
        pieces = table.select(["doc_id", "start", "ids", "doc_tokens"]).to_pylist()
        for p in sorted(pieces, key=lambda p: (-len(p["ids"]), p["doc_id"] or 0, p["start"])):
            windows.add(p["doc_id"], p["start"], p["ids"], p["doc_tokens"])
        if last:
            windows.close()
        return pa.Table.from_batches([windows.rows(keep_ids), windows.open_rows(group)])

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 2048, open_windows: int = 32, end_id: int = 1, merge: int = 64,
                   keep_ids: bool = True) -> DataFrame:
    """Cut documents into pieces and place them in sequences of ``length`` tokens.

    Returns one row per piece: the document's id, ``start`` (its tokens before
    the piece), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and, with ``keep_ids``, ``ids`` as little-endian
    32-bit numbers.  Every document ends with ``end_id``, so null and empty
    texts are one token.  Each task packs its partition with ``open_windows``
    windows; what is left open is merged over groups of ``merge`` tasks, level
    by level, until one sequence at most is short.  Documents are cut only
    where they exceed a sequence or complete one.  Rows that repeat an id, and
    rows without id, are packed like any other.  Other columns are not read.
    """
    keep = scratch(docs.sparkSession, "packing")
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches):
        task = TaskContext.get().partitionId()
        windows, encoder = OpenWindows(length, open_windows, _first_id(0, task)), _encoder(tokenizer_file)
        for b in batches:
            for doc, ids in zip(b.column(0).to_pylist(), encoder.encode(texts_of(b))):
                windows.add(doc, 0, ids + end, len(ids) // ID_BYTES + 1)
            yield windows.rows(keep_ids)
        yield windows.open_rows(task)

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(F.col(text_col)).alias("text"))
    packed = keep(map_text(source, pack, PIECE), "packed")
    parts, level = [packed], 0
    tasks = (packed.agg(F.max("task")).first()[0] or 0) + 1
    while parts[-1].where("task IS NOT NULL").limit(1).count():
        level, tasks = level + 1, -(-tasks // merge)
        left = parts[-1].where("task IS NOT NULL")
        parts.append(keep(left.groupBy(F.floor(F.col("task") / merge)).applyInArrow(
            _merge(length, level, tasks == 1, keep_ids), PIECE), f"merged-{level}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.where("task IS NULL").drop("task", *([] if keep_ids else ["ids"]))
    return out.withColumnRenamed("doc_id", id_col)
