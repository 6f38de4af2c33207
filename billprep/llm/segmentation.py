"""Sampled tokenisations of texts: distinct segmentations drawn from a piece lattice, and their decoding."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billprep.llm.common import map_text, mixed, text_blocks, texts_of, utf8

# No piece holds a line break beside other characters, or a space after a letter, so texts fall into units.
UNITS = re.compile(r" *[^ \n]+| +|\n")
# Lattice edges that one worker remembers, about 100 MB.
EDGES_KEPT = 4_000_000
# Bytes of text sampled together; a longer text is sampled alone.
BLOCK_BYTES = 1_000_000
ID_BYTES = 4
CODE_BITS = 21  # of a Unicode character


class Lattice:
    """For every place in every unit seen, the pieces that may come next and their probabilities.

    A segmentation's weight is the product of its pieces' weights; a piece of
    rank r weighs ``(r + 2) ** -sharpness``.  The weights are summed from each
    unit's end, so that drawing piece after piece draws whole segmentations by
    weight.  Characters without a piece are spelled in bytes.
    """

    def __init__(self, model_file: str, sharpness: float) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        usable = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        # The pieces as a tree of characters: a node and a character lead to the next node.
        steps, piece, log_weight = {}, {0: -1}, {0: 0.0}
        for rank, i in enumerate(sorted(usable, key=lambda i: -model.get_score(i))):
            node = 0
            for ch in model.id_to_piece(i).replace("▁", " "):
                node = steps.setdefault(node << CODE_BITS | ord(ch), len(steps) + 1)
                piece.setdefault(node, -1)
                log_weight.setdefault(node, 0.0)
            piece[node], log_weight[node] = i, -sharpness * np.log(rank + 2)
        self.steps = np.array(sorted(steps), np.int64)
        self.reached = np.array([steps[k] for k in self.steps.tolist()], np.int64)
        self.piece_at = np.array([piece[k] for k in range(len(piece))], np.int32)
        self.weight_at = np.array([log_weight[k] for k in range(len(piece))])
        self.rarest = float(self.weight_at.min())
        self.clear()

    def clear(self) -> None:
        self.root: dict[str, int] = {}
        # Per place: its first edge and their number.  Per edge: probability, next place or -1, and piece,
        # where ``~code`` is a character spelled in bytes, and the probability up to this edge, 2 at the last.
        self.tables = tuple(np.empty(0, kind) for kind in (np.int64, np.int64, float, np.int32, np.int32, float))

    def _edges(self, codes: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The pieces of 1, 2, ... characters: where they start, their log-weights and ids."""
        found, at, node = [], np.arange(len(codes)), np.zeros(len(codes), np.int64)
        while len(at):
            key = node << CODE_BITS | codes[at + len(found)]
            step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = self.steps[step] == key
            start, node = at[on], self.reached[step[on]]
            whole = self.piece_at[node] >= 0
            level = start[whole], self.weight_at[node[whole]], self.piece_at[node[whole]]
            if not found:
                spelled = np.ones(len(codes), bool)
                spelled[level[0]] = False
                spelled = np.flatnonzero(spelled)
                rare = spelled, np.full(len(spelled), self.rarest), ~codes[spelled]
                level = tuple(np.concatenate(x) for x in zip(level, rare))
            found.append(level)
            more = left[start] > len(found)
            at, node = start[more], node[more]
        return found

    def add(self, units: list[str]) -> None:
        """Build the lattices of new units, all together from their ends."""
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        codes = np.frombuffer("".join(units).encode("utf-32-le"), "<u4").astype(np.int64)
        n, ends = len(codes), np.cumsum(sizes)
        left = np.repeat(ends, sizes) - np.arange(n)
        order = np.argsort(left, kind="stable")
        place = np.empty(n, np.int64)  # places are numbered by their distance from the end
        place[order] = np.arange(n)
        levels = self._edges(codes, left)
        count = np.zeros(n, np.int64)
        for start, *_ in levels:
            count[place[start]] += 1
        first = np.cumsum(count) - count
        free, total_edges = first.copy(), int(count.sum())
        weight, following, piece = np.empty(total_edges), np.empty(total_edges, np.int64), np.empty(total_edges, np.int32)
        for length in range(len(levels), 0, -1):  # long pieces, mostly the likely ones, come first
            start, log_weight, ids = levels[length - 1]
            slot = free[place[start]]
            free[place[start]] += 1
            weight[slot], piece[slot] = log_weight, ids
            following[slot] = np.where(left[start] > length, place[np.minimum(start + length, n - 1)], n)
        total = np.zeros(n + 1)
        bounds = np.cumsum(np.bincount(left)).tolist()
        for a, b in zip(bounds, bounds[1:]):
            x, y = first[a], first[b - 1] + count[b - 1]
            w, begin = weight[x:y] + total[following[x:y]], first[a:b] - x
            top = np.maximum.reduceat(w, begin)
            sums = np.add.reduceat(np.exp(w - np.repeat(top, count[a:b])), begin)
            total[a:b] = top + np.log(sums)
            weight[x:y] = np.exp(w - np.repeat(total[a:b], count[a:b]))
        up_to, at = weight.copy(), first[count > 1] + 1
        last = first + count - 1
        stop = last[count > 1]
        while len(at):
            up_to[at] += up_to[at - 1]
            at, stop = at[at < stop] + 1, stop[at < stop]
        up_to[last] = 2
        places, edges = len(self.tables[0]), len(self.tables[2])
        following = np.where(following < n, following + places, -1).astype(np.int32)
        self.tables = tuple(np.concatenate(x) for x in zip(self.tables, (first + edges, count, weight, following, piece, up_to)))
        self.root.update(zip(units, (place[ends - sizes] + places).tolist()))

    def places(self, units: list[str]) -> np.ndarray:
        """The first place of every unit."""
        if new := list(set(units).difference(self.root)):
            self.add(new)
        return np.fromiter(map(self.root.__getitem__, units), np.int64, len(units))

    def ids(self, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces in a row, and how many each has."""
        spelled = piece < 0
        code = ~piece[spelled]
        n = np.ones(len(piece), np.int64)
        n[spelled] += (code >= 0x80).astype(int) + (code >= 0x800) + (code >= 0x10000)
        out = np.repeat(piece, n).astype("<u4")
        out[np.repeat(spelled, n)] = self.bytes[np.frombuffer("".join(map(chr, code.tolist())).encode(), np.uint8)]
        return out, n


def _uniform(seed: np.ndarray, purpose: int, *counters) -> np.ndarray:
    """Numbers in (0, 1) that depend on the seeds, the purpose and the counters alone."""
    h = seed
    for c in (purpose, *counters):
        h = mixed(h ^ (np.atleast_1d(c).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)))
    return ((h >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53


def _choose(tables, place: np.ndarray, u: np.ndarray, excluded: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Draw an edge at each place by probability, leaving out the excluded ranks that hold ``gone`` together."""
    first, size, p = tables[:3]
    left, out, alive, rank = u * (1 - gone), np.full(len(place), -1), np.arange(len(place)), 0
    while len(alive):
        edge = first[place[alive]] + rank
        free = (excluded[alive] >> rank) & 1 == 0
        left[alive] -= np.where(free, p[edge], 0)
        out[alive] = np.where(free, edge, out[alive])
        alive = alive[~((free & (left[alive] < 0)) | (rank + 1 >= size[place[alive]]))]
        rank += 1
    return out


def _walk(tables, doc, unit, place, first, seed, sample: int) -> list[np.ndarray]:
    """Draw pieces from each given place to the end of its unit: text, unit, place and edge of every draw."""
    rows, step = [], 0
    while len(place):
        u, edge = _uniform(seed[doc], 1, unit - first[doc], step, sample), tables[0][place]
        beyond = np.flatnonzero(u >= tables[5][edge])
        while len(beyond):
            edge[beyond] += 1
            beyond = beyond[u[beyond] >= tables[5][edge[beyond]]]
        rows.append((doc, unit, place, edge))
        on = tables[3][edge] >= 0
        doc, unit, place, step = doc[on], unit[on], tables[3][edge[on]], step + 1
    return [np.concatenate(x) for x in zip(*rows)] if rows else [np.empty(0, np.int64)] * 4


class _Path:
    """One segmentation of each text, with the best perturbed weight among those that leave it at each draw."""

    def __init__(self, tables, draws, top: np.ndarray, seed: np.ndarray, sample: int) -> None:
        order = np.argsort(draws[1], kind="stable")
        self.doc, self.unit, self.place, self.edge, self.kept, self.excluded, self.gone = (x[order] for x in draws)
        p = tables[2][self.edge]
        self.excluded = self.excluded | (1 << (self.edge - tables[0][self.place]))
        self.gone = self.gone + p
        logs = np.log(p)
        start = np.searchsorted(self.doc, np.arange(len(top)))
        total = np.concatenate(([0.0], np.cumsum(logs)))
        self.log_p = np.bincount(self.doc, logs, len(top))
        open_ = ~self.kept & (self.excluded != (1 << tables[1][self.place]) - 1) & (self.gone < 1)
        mass = (total[:-1] - total[start[self.doc]])[open_] + np.log1p(-self.gone[open_])
        u = _uniform(seed[self.doc[open_]], 2, np.flatnonzero(open_) - start[self.doc[open_]], sample)
        # A Gumbel variable at ``mass``, cut off at the weight of this segmentation.
        self.rest = np.full(len(self.doc), -np.inf)
        self.rest[open_] = mass - np.log(np.exp(np.minimum(mass - top[self.doc[open_]], 700)) - np.log(u))


def sample_texts(lattice: Lattice, texts: list[str], seed: np.ndarray, samples: int):
    """Yield, for each further sample, its texts, log-probabilities, and ids; at last the threshold of each text.

    The perturbed log-weights of all segmentations are searched from the top:
    the best one is drawn first; every draw on its way bounds the segmentations
    that leave the way there; the highest bound is followed next.
    """
    split = [UNITS.findall(f" {t}") if t else [] for t in texts]
    if len(lattice.tables[2]) > EDGES_KEPT:
        lattice.clear()
    counts = np.fromiter(map(len, split), np.int64, len(split))
    roots = lattice.places([u for units in split for u in units])
    tables, doc, unit = lattice.tables, np.repeat(np.arange(len(texts)), counts), np.arange(len(roots))
    first = np.cumsum(counts) - counts
    top = -np.log(-np.log(_uniform(seed, 0)))
    draws = _walk(tables, doc, unit, roots, first, seed, 0)
    none = np.zeros(len(draws[0]), np.int64)
    paths = [_Path(tables, [*draws, none > 0, none, none * 0.0], top, seed, 0)]
    live = np.arange(len(texts))
    for sample in range(1, samples + 1):
        path = paths[-1]
        ids, n = lattice.ids(tables[4][path.edge])
        yield live, path.log_p[live], ids, np.bincount(path.doc, n, len(texts)).astype(np.int64)[live]
        best, where, at = np.full(len(texts), -np.inf), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for k, path in enumerate(paths):
            own = np.full(len(texts), -np.inf)
            np.maximum.at(own, path.doc, path.rest)
            better = own > best
            row = np.flatnonzero((path.rest == own[path.doc]) & better[path.doc])
            best[better], where[better] = own[better], k
            at[path.doc[row]] = row
        live, parts = np.flatnonzero(best > -np.inf), []
        if sample == samples or not len(live):
            yield best
            return
        for k, path in enumerate(paths):
            mine = live[where[live] == k]
            if not len(mine):
                continue
            turn = at[mine]
            chosen = np.full(len(texts), -1)
            chosen[mine] = turn
            before = np.flatnonzero(np.arange(len(path.doc)) < chosen[path.doc])
            u = _uniform(seed[mine], 3, sample)
            edge = _choose(tables, path.place[turn], u, path.excluded[turn], path.gone[turn])
            path.rest[turn] = -np.inf
            nothing, false = np.zeros(len(before), np.int64), np.zeros(len(mine), bool)
            parts.append([path.doc[before], path.unit[before], path.place[before], path.edge[before], nothing == 0, nothing, nothing * 0.0])
            parts.append([mine, path.unit[turn], path.place[turn], edge, false, path.excluded[turn], path.gone[turn]])
            last = np.full(len(texts), len(unit))
            last[mine] = path.unit[turn]
            later, on = unit > last[doc], tables[3][edge] >= 0
            more = _walk(tables, np.concatenate((mine[on], doc[later])), np.concatenate((path.unit[turn][on], unit[later])),
                         np.concatenate((tables[3][edge[on]], roots[later])), first, seed, sample)
            none = np.zeros(len(more[0]), np.int64)
            parts.append([*more, none > 0, none, none * 0.0])
        paths.append(_Path(tables, [np.concatenate(x) for x in zip(*parts)], best, seed, sample))


_lattices: dict[tuple[str, float], Lattice] = {}


def sample_segmentations(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                         samples: int = 2, sharpness: float = 1.0) -> DataFrame:
    """Return up to ``samples`` distinct segmentations of every text, drawn without replacement.

    Columns: the id, ``sample`` from 1, ``log_prob``, ``log_inclusion``
    (the log-probability that the segmentation is among those drawn, given the
    best perturbed weight left out) and ``ids``, little-endian 32-bit numbers that
    the model decodes to the text.  The draws depend on the id and the text
    alone, so a task that runs again gives the same.  Texts with fewer
    segmentations return all of them; null and empty texts have one, without
    ids.  Rows that repeat an id and text get the same draws; other columns
    are not read.
    """

    def run(batches):
        if (model_file, sharpness) not in _lattices:
            _lattices[model_file, sharpness] = Lattice(model_file, sharpness)
        lattice = _lattices[model_file, sharpness]
        for b in batches:
            texts = texts_of(b)
            for i, j in text_blocks(texts, BLOCK_BYTES):
                keys = [xxhash.xxh64_intdigest(str(k).encode()) for k in b.column(1).slice(i, j - i).to_pylist()]
                plain = [t.decode("utf-8", "replace") for t in texts[i:j]]
                *found, threshold = sample_texts(lattice, plain, np.array(keys, np.uint64), samples)
                for k, (at, log_p, ids, n) in enumerate(found, 1):
                    above = np.minimum(log_p - threshold[at], 700)
                    inclusion = np.where(above < -30, above, np.log(-np.expm1(-np.exp(np.maximum(above, -30)))))
                    offsets = np.concatenate(([0], np.cumsum(n * ID_BYTES))).tolist()
                    data = ids.tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [b.column(1).take(pa.array(at + i)), pa.array(np.full(len(at), k, np.int32)), pa.array(log_p),
                         pa.array(inclusion), pa.array([data[x:y] for x, y in zip(offsets, offsets[1:])], pa.binary())],
                        ["id", "sample", "log_prob", "log_inclusion", "ids"])

    source = docs.select(utf8(F.col(text_col)).alias("text"), F.col(id_col).alias("id"))
    id_type = source.schema["id"].dataType.simpleString()
    out = map_text(source, run, f"id {id_type}, sample int, log_prob double, log_inclusion double, ids binary")
    return out.withColumnRenamed("id", id_col)


def _piece_bytes(model_file: str) -> list[bytes]:
    """What each id of the model stands for."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return [b"" if model.is_control(i) else bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


def decode_segmentations(rows: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Add ``text``, decoded from the ids; null ids give null.  A column ``text`` of the input is replaced."""

    @F.pandas_udf("string")
    def decode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = np.array(_piece_bytes(model_file), object)
        for ids in parts:
            # The model puts a space before every text.
            yield ids.map(lambda x: None if x is None else b"".join(
                pieces[np.frombuffer(x, "<u4")].tolist()).removeprefix(b" ").decode("utf-8", "replace"))

    return rows.withColumn("text", decode(F.col(ids_col)))
