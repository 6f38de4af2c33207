"""Language identification of whole texts and of the spans of mixed-language texts."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import map_text, scratch, text_blocks, texts_of, utf8

# Unicode ranges of the scripts told apart: name, first and last code point.
SCRIPTS = [("latin", 0x0041, 0x024F), ("greek", 0x0370, 0x03FF), ("cyrillic", 0x0400, 0x052F),
           ("armenian", 0x0530, 0x058F), ("hebrew", 0x0590, 0x05FF), ("arabic", 0x0600, 0x077F),
           ("devanagari", 0x0900, 0x097F), ("bengali", 0x0980, 0x09FF), ("tamil", 0x0B80, 0x0BFF),
           ("thai", 0x0E00, 0x0E7F), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF),
           ("latin", 0x1E00, 0x1EFF), ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF),
           ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF)]
# A script belongs to a language when at least this share of the language's letters is in it.
SCRIPT_SHARE = 0.01
# Rarer letter sequences are left out of a language's model, which so holds 2^20 of them at most.
GRAM_SHARE = 2.0 ** -20
WORDS_KEPT = 500_000
RULED_OUT = -1000.0


SCRIPT_NAMES = [*dict.fromkeys(name for name, *_ in SCRIPTS), "other"]
CODE_BITS = 21  # of a Unicode character


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Of every Unicode character: whether it is a letter, and the number of its script."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    script = np.full(0x110000, len(SCRIPT_NAMES) - 1, np.int8)
    for name, first, last in SCRIPTS:
        script[first:last + 1] = SCRIPT_NAMES.index(name)
    return letter, script


def letter_sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters and script of each word, and its sequences of three letters: their number, and all in a row.

    The script is that of the first letter, -1 without letters.  A sequence
    stands around each character from the first letter or apostrophe to the
    last; the word's ends and other characters in it count as spaces.
    """
    letter, script = _characters()
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    ends, is_letter = np.cumsum(sizes), letter[codes]
    sums = np.concatenate(([0], np.cumsum(is_letter)))
    letters = sums[ends] - sums[ends - sizes]
    scripts, n = np.full(len(words), -1), np.zeros(len(words), np.int64)
    some = np.flatnonzero(letters)
    if not len(some):
        return letters, scripts, n, np.empty(0, np.int64)
    scripts[some] = script[codes[np.flatnonzero(is_letter)[sums[(ends - sizes)[some]]]]]
    kept = is_letter | (codes == ord("'"))
    places, codes = np.flatnonzero(kept), np.where(kept, codes, ord(" "))
    first = places[np.searchsorted(places, (ends - sizes)[some])]
    last = places[np.searchsorted(places, ends[some]) - 1]
    n[some] = last - first + 1
    stop = np.cumsum(n[some])
    at = np.arange(stop[-1]) + np.repeat(first - stop + n[some], n[some])
    before, after = codes[at - 1], codes[np.minimum(at + 1, len(codes) - 1)]
    before[stop - n[some]] = after[stop - 1] = ord(" ")
    return letters, scripts, n, (before << CODE_BITS | codes[at]) << CODE_BITS | after


def gram_counts(labelled: DataFrame) -> DataFrame:
    """``lang, kind, item, n``: letter sequences and scripts of the labelled texts, by number, counted per task first."""

    def run(batches):
        words: dict[str, Counter] = defaultdict(Counter)

        def counted():
            rows = []
            for lang, seen in words.items():
                times = np.fromiter(seen.values(), np.int64, len(seen))
                _, scripts, n, sequences = letter_sequences(list(seen))
                for kind, items, k in (("gram", sequences, np.repeat(times, n)),
                                       ("script", scripts[scripts >= 0], times[scripts >= 0])):
                    found, which = np.unique(items, return_inverse=True)
                    total = np.bincount(which, k, len(found)).astype(np.int64)
                    rows += [(lang, kind, i, t) for i, t in zip(found.tolist(), total.tolist())]
            words.clear()
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.string(), pa.string(), pa.int64(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              ["lang", "kind", "item", "n"])

        for b in batches:
            for text, lang in zip(texts_of(b), b.column(1).to_pylist()):
                words[lang].update(text.decode("utf-8", "replace").lower().split())
            if sum(map(len, words.values())) > WORDS_KEPT:
                yield counted()
        yield counted()

    found = map_text(labelled, run, "lang string, kind string, item long, n long")
    return found.groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-probabilities of letter sequences per language and the languages of each script."""

    def __init__(self, counts: list[tuple[str, str, int, int]]) -> None:
        self.languages = sorted({lang for lang, *_ in counts})
        col = {lang: i for i, lang in enumerate(self.languages)}
        self.known = np.array(sorted({item for _, kind, item, _ in counts if kind == "gram"}), np.int64)
        row = {g: i for i, g in enumerate(self.known.tolist())}
        n = np.zeros((len(row) + 1, len(col)))
        scripts = np.zeros((len(SCRIPT_NAMES) + 1, len(col)))  # the last row stands for words without letters
        for lang, kind, item, k in counts:
            if kind == "gram":
                n[row[item], col[lang]] += k
            else:
                scripts[item, col[lang]] += k
        self.log_p = np.log((n + 0.5) / (n.sum(axis=0) + 0.5 * len(n))).astype(np.float32)
        self.candidates = (scripts > 0).any(axis=1)[:, None] & (scripts >= SCRIPT_SHARE * scripts.sum(axis=0))

    def score(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores per language, and the letters of each word: all, and those of a script some language uses."""
        letters, scripts, n, sequences = letter_sequences(words)
        allowed = self.candidates[scripts]
        usable = allowed.any(axis=1)
        scores = np.where(allowed | ~usable[:, None], np.float32(0), np.float32(RULED_OUT))
        if usable.any():
            sequences = sequences[np.repeat(usable, n)]
            row = np.searchsorted(self.known, sequences)
            row[self.known[np.minimum(row, len(self.known) - 1)] != sequences] = len(self.known)
            n = n[usable]
            scores[usable] += np.add.reduceat(self.log_p[row], np.cumsum(n) - n, axis=0)
        return scores, np.stack((letters, np.where(usable, letters, 0)), axis=1)


def train_language_model(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Learn from every row that has a language; rows without one are ignored."""
    labelled = docs.where(F.col(lang_col).isNotNull()).select(utf8(F.col(text_col)).alias("text"),
                                                              F.col(lang_col).alias("lang"))
    counts = scratch(docs.sparkSession, "language-id")(gram_counts(labelled), "counts")
    totals = counts.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    frequent = counts.join(F.broadcast(totals), ["lang", "kind"]).where(F.col("n") >= F.col("total") * GRAM_SHARE)
    return LanguageModel([tuple(r) for r in frequent.select("lang", "kind", "item", "n").collect()])


class _WordScores:
    """The words seen by one worker and their scores."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.row = model, {}
        self.scores = np.zeros((0, len(model.languages)), np.float32)
        self.letters = np.zeros((0, 2), np.int64)

    def rows(self, texts: list[list[str]], total: int) -> np.ndarray:
        """The row of every word of the texts; new words are scored together."""
        seen = set(chain.from_iterable(texts))
        new = list(seen - self.row.keys())
        if len(self.row) + len(new) > WORDS_KEPT:
            self.__init__(self.model)
            new = list(seen)
        scores, letters = self.model.score(new)
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
        self.scores = np.concatenate((self.scores, scores))
        self.letters = np.concatenate((self.letters, letters))
        return np.fromiter(map(self.row.__getitem__, chain.from_iterable(texts)), np.int64, total)


def single_language(scores: np.ndarray, counts: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The language that scores best over each text, and whether no change from it can pay.

    A change pays only if another language gains more than the penalty over
    some run of words, which the running sums of the gains tell.
    """
    doc = np.repeat(np.arange(len(counts)), counts)
    total = np.stack([np.bincount(doc, s, len(counts)) for s in scores.T], axis=1)
    best = total.argmax(axis=1)
    sure = np.ones(len(counts), bool)
    own = scores[np.arange(len(scores)), best[doc]].astype(float)
    for s in scores.T:
        gain = np.cumsum(s - own)
        before = np.concatenate(([0.0], gain[:-1]))
        # Each text lies below all texts before it, so that the running minimum starts anew.
        apart = doc * (2.0 * np.abs(gain).max(initial=0) + 1)
        lowest = np.minimum.accumulate(before - apart) + apart
        sure[doc[gain - lowest > penalty - 1e-3]] = False
    return best, sure


def best_labels(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word of several texts, each change costing ``penalty``.

    ``scores`` holds the texts' words one after another, ``counts`` the words
    per text.  Texts in which a change of language cannot pay are done at once;
    the others advance together, word by word.
    """
    first = np.cumsum(counts) - counts
    best, sure = single_language(scores, counts, penalty)
    labels = np.repeat(best, counts).astype(np.int16)
    first, counts = first[~sure], counts[~sure]
    order = np.argsort(-counts, kind="stable")
    alive = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    first = first[order]
    came = np.empty(scores.shape, np.int16)  # language of the word before, on the best way here
    own = np.arange(scores.shape[1], dtype=np.int16)
    value = np.zeros((len(counts), scores.shape[1]), np.float32)
    for t, n in enumerate(alive.tolist()):
        at, v = first[:n] + t, value[:n]
        top = v.argmax(axis=1)
        change = v[np.arange(n), top][:, None] - np.float32(penalty)
        came[at] = np.where(v >= change, own, top[:, None].astype(np.int16))
        # Scores are kept relative to the best, so that long texts lose no precision.
        v = np.maximum(v, change) + scores[at]
        value[:n] = v - v.max(axis=1, keepdims=True)
    now = value.argmax(axis=1)
    for t in range(len(alive) - 1, -1, -1):
        n = alive[t]
        at = first[:n] + t
        labels[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return labels


SPANS = "array<struct<start:int,n:int,lang:string>>"


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                       penalty: float = 12.0) -> DataFrame:
    """Return the id, ``lang_pred``, ``score`` and ``spans`` of every row.

    A word's script leaves its candidate languages, letter sequences score
    them, and the best path over the words, where each change of language
    costs ``penalty``, gives the spans (first word, number of words,
    language).  ``lang_pred`` is the language with the most letters and
    ``score`` its share of all letters; letters of scripts that no learned
    language uses count against every language.  Null texts and texts without
    letters are ``und`` with score 0 and no spans.  Ties go to the language
    first in alphabetical order.  Every row is judged alone; other columns are
    not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        words, names = _WordScores(shared.value), shared.value.languages
        for b in batches:
            texts = texts_of(b)
            for i, j in text_blocks(texts):
                split = [t.decode("utf-8", "replace").lower().split() for t in texts[i:j]]
                counts = np.fromiter(map(len, split), np.int64, j - i)
                index = words.rows(split, int(counts.sum()))
                doc = np.repeat(np.arange(j - i), counts)
                lang, score, spans = ["und"] * (j - i), np.zeros(j - i), [[] for _ in range(j - i)]
                if names and len(index):
                    labels = best_labels(words.scores[index], counts, penalty)
                    letters = words.letters[index]
                    held = np.bincount(doc * len(names) + labels, letters[:, 1], (j - i) * len(names))
                    held = held.reshape(-1, len(names))
                    total = np.bincount(doc, letters[:, 0], j - i)
                    score = held.max(axis=1) / np.maximum(total, 1)
                    cuts = np.flatnonzero(np.concatenate(([True], (labels[1:] != labels[:-1]) | (doc[1:] != doc[:-1]))))
                    first = np.cumsum(counts) - counts
                    for at, n in zip(cuts.tolist(), np.diff(np.append(cuts, len(labels))).tolist()):
                        if total[doc[at]]:
                            spans[doc[at]].append({"start": at - int(first[doc[at]]), "n": n, "lang": names[labels[at]]})
                    lang = [names[k] if n else "und" for k, n in zip(held.argmax(axis=1).tolist(), total.tolist())]
                span_type = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32()), ("lang", pa.string())]))
                yield pa.RecordBatch.from_arrays(
                    [b.column(1).slice(i, j - i), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                     pa.array(spans, span_type)], ["id", "lang_pred", "score", "spans"])

    source = docs.select(utf8(F.col(text_col)).alias("text"), F.col(id_col).alias("id"))
    id_type = source.schema["id"].dataType.simpleString()
    out = map_text(source, run, f"id {id_type}, lang_pred string, score double, spans {SPANS}")
    return out.withColumnRenamed("id", id_col)
