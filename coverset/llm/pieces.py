"""N-best segmentation of texts into the pieces of a SentencePiece model.

A text's lattice has a node between any two characters and an edge for each piece that fits; a
segmentation is a path, and its score is the sum of its pieces' scores.  Forward Viterbi gives the
best score from the start to every node.  A search backward from the end that adds these scores to
what it has already spent knows exactly what each partial path can still reach, so it meets the
complete paths in order of score and expands nothing in vain (A* with an exact heuristic).

Pieces never join characters over the start of a word, so the lattice falls apart into words.  Each
distinct word is searched once, and the best ways to differ from the best segmentation of the
whole text are combined from those of its words.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverset.llm.batches import as_text, ranges, slices

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# What an unknown character costs beyond the least likely piece.
UNKNOWN_COST = 10.0
NEVER = float("-inf")
# Distinct words whose best ids a task process remembers, in flat arrays.
HELD_WORDS = 1 << 18
# Distinct words whose other segmentations it remembers, as Python objects of about a kilobyte.
HELD_ALTERNATIVES = 1 << 16
# Ids to decode at a time.
DECODED_IDS = 1 << 19

Segmentation = tuple[float, tuple[int, ...]]
# A text's segmentation: its score, and (start, length, ids) of its changes to the best ids.
Way = tuple[float, Sequence[tuple[int, int, tuple[int, ...]]]]


@dataclass
class Segmented:
    """Best segmentations of words: their ids in a row, and per word the number of ids, score and loss."""

    ids: np.ndarray
    sizes: np.ndarray
    scores: np.ndarray
    losses: np.ndarray

    def joined(self, more: list[tuple[float, tuple[int, ...], float]]) -> Segmented:
        """These words followed by others, each (score, ids, loss)."""
        ids = np.fromiter(chain.from_iterable(m[1] for m in more), np.int32)
        return Segmented(
            np.concatenate([self.ids, ids]), np.concatenate([self.sizes, np.array([len(m[1]) for m in more], np.int64)]),
            np.concatenate([self.scores, [m[0] for m in more]]), np.concatenate([self.losses, [m[2] for m in more]]))


def least(values: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` smallest finite values, the earlier of equal ones first."""
    found = np.flatnonzero(values < np.inf)
    if len(found) > n > 0:
        found = found[values[found] <= np.partition(values[found], n - 1)[n - 1]]
    return found[np.argsort(values[found], kind="stable")[:n]]


class PieceLattice:
    """Pieces and scores of a model file's content."""

    def __init__(self, model: bytes):
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.pieces = {m.id_to_piece(i): (m.get_score(i), i) for i in usable}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("the model has pieces that join words")
        self.byte_ids = {b: m.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
        spelled = [b" " if m.is_unknown(i) else m.id_to_piece(i).encode() for i in range(m.get_piece_size())]
        for b, i in self.byte_ids.items():
            if m.is_byte(i):
                spelled[i] = bytes([b])
        self.bytes_of = pa.array(spelled, pa.large_binary())
        self.unknown = min(score for score, _ in self.pieces.values() if score > -1e8) - UNKNOWN_COST
        # Every start of a piece, so that a search along a word can end early; () if it is no piece itself.
        self.starts = {p[:n]: self.pieces.get(p[:n], ()) for p in self.pieces for n in range(1, len(p) + 1)}
        self.known: dict[str, int] = {}
        self.held = Segmented(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
        self.others: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = {}

    def edges(self, word: str) -> list[list[tuple[int, float, int]]]:
        """For each node, its incoming edges: (node before, score, piece; -1 for an unknown character)."""
        incoming: list[list[tuple[int, float, int]]] = [[] for _ in range(len(word) + 1)]
        pieces, starts = self.pieces, self.starts
        for i in range(len(word)):
            j = i + 1
            while j <= len(word) and (part := word[i:j]) in starts:
                if part in pieces:
                    incoming[j].append((i, *pieces[part]))
                j += 1
            if word[i] not in pieces:
                incoming[i + 1].append((i, self.unknown, -1))
        return incoming

    @staticmethod
    def forward(incoming: list[list[tuple[int, float, int]]]) -> list[float]:
        """The best score from the start to every node."""
        best = [0.0]
        for edges in incoming[1:]:
            best.append(max([best[i] + score for i, score, _ in edges]))
        return best

    def ids(self, word: str, path: list[tuple[int, int, int]]) -> tuple[int, ...]:
        """Piece ids of a path of (from, to, piece); unknown characters become their bytes."""
        out: list[int] = []
        for i, j, piece in path:
            out += [piece] if piece >= 0 else [self.byte_ids[b] for b in word[i:j].encode("utf-8", "replace")]
        return tuple(out)

    def n_best(self, word: str, n: int) -> list[Segmentation]:
        """Up to ``n`` best segmentations of a word, best first."""
        incoming = self.edges(word)
        best = self.forward(incoming)
        found: list[Segmentation] = []
        # Entries: (-score of the best completion, order of entry, node, score spent, pieces from there on).
        queue: list[tuple] = [(-best[-1], 0, len(word), 0.0, None)]
        entered = 1
        while queue and len(found) < n:
            _, _, node, spent, tail = heapq.heappop(queue)
            if node == 0:
                path = []
                while tail:
                    path.append(tail[0])
                    tail = tail[1]
                found.append((spent, self.ids(word, path)))
                continue
            for i, score, piece in incoming[node]:
                heapq.heappush(queue, (-(best[i] + score + spent), entered, i, score + spent, ((i, node, piece), tail)))
                entered += 1
        return found

    def viterbi(self, word: str) -> tuple[float, tuple[int, ...], float]:
        """(score, ids, loss) of a word: ``loss`` is what its second-best segmentation scores less.

        The second-best path leaves the best one at a single edge into one of its nodes, so one pass
        keeps the best and second-best way into every node.
        """
        n, known = len(word), self.starts.get
        best, second, edge = [0.0] + [NEVER] * n, [NEVER] * (n + 1), [(0, 0, 0)] * (n + 1)
        for i in range(n):
            here = best[i]
            for j in range(i + 1, n + 1):
                piece = known(word[i:j])
                if piece is None:
                    break
                if piece:
                    score = here + piece[0]
                    if score > best[j]:
                        best[j], second[j], edge[j] = score, best[j], (i, j, piece[1])
                    elif score > second[j]:
                        second[j] = score
            if word[i] not in self.pieces:
                score, j = here + self.unknown, i + 1
                if score > best[j]:
                    best[j], second[j], edge[j] = score, best[j], (i, j, -1)
                elif score > second[j]:
                    second[j] = score
        node, path, loss = n, [], float("inf")
        while node:
            loss = min(loss, best[node] - second[node])
            path.append(edge[node])
            node = edge[node][0]
        return best[n], self.ids(word, path[::-1]), loss

    def numbered(self, words: list[str]) -> tuple[np.ndarray, Segmented]:
        """(which of the segmented words each of ``words`` is, those words).

        New words are segmented, and remembered until ``HELD_WORDS`` are; frequent words come early.
        """
        coded = pa.array(words, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        numbers = np.array([self.known.get(w, -1) for w in distinct], dtype=np.int64)
        missing = np.flatnonzero(numbers < 0)
        numbers[missing] = len(self.held.scores) + np.arange(len(missing))
        found = self.held.joined([self.viterbi(distinct[i]) for i in missing])
        if len(found.scores) <= HELD_WORDS:
            self.known.update((distinct[i], int(numbers[i])) for i in missing)
            self.held = found
        return numbers[coded.indices.to_numpy(zero_copy_only=False)], found

    def alternatives(self, word: str, score: float, ids: tuple[int, ...], n: int) -> list[tuple[float, tuple[int, ...]]]:
        """(loss, ids) of up to ``n`` best segmentations of a word other than its best one."""
        key = word, n
        others = self.others.get(key)
        if others is None:
            others = [(score - s, changed) for s, changed in self.n_best(word, n) if changed != ids]
            if len(self.others) < HELD_ALTERNATIVES:
                self.others[key] = others
        return others

    def encode_all(self, texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray, list[list[Way]]]:
        """(best ids of all texts in a row, offsets of each text in them, ``n`` best segmentations of each).

        Each segmentation is (score, changes); a change (start, length, ids) replaces that many of
        the text's best ids from ``start`` on.  The first has no changes.
        """
        parts = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        bounds = np.cumsum([0, *map(len, parts)])
        words = list(chain.from_iterable(parts))
        numbers, found = self.numbered(words)
        sizes, losses = found.sizes[numbers], found.losses[numbers]
        starts = (np.cumsum(found.sizes) - found.sizes)[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = found.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
        totals = np.bincount(owners, found.scores[numbers], minlength=len(texts))
        ways = []
        for total, first, last in zip(totals.tolist(), bounds[:-1], bounds[1:]):
            combined: list[Way] = [(0.0, ())]
            # Only the words that lose least can differ in the n best segmentations.
            for i in np.sort(first + least(losses[first:last], n - 1)):
                best = tuple(ids[ends[i]:ends[i + 1]].tolist())
                change = int(ends[i] - ends[first]), len(best)
                joined = combined + [
                    (a + b, (*changes, (*change, changed))) for a, changes in combined
                    for b, changed in self.alternatives(words[i], float(found.scores[numbers[i]]), best, n)]
                combined = heapq.nsmallest(n, joined, key=lambda x: x[0])
            ways.append([(total - loss, list(changes)) for loss, changes in combined])
        return ids, ends[bounds], ways

    def encode(self, text: str, n: int) -> tuple[list[int], list[Way]]:
        """The best ids of one text and its ``n`` best segmentations, as ``encode_all`` gives them."""
        ids, _, ways = self.encode_all([text], n)
        return ids.tolist(), ways[0]

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """The text of each list of ids; null for null."""
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
        spelled = pa.LargeListArray.from_arrays(offsets, self.bytes_of.take(lists.flatten()))
        joined = pc.binary_join(spelled, pa.scalar(b"", pa.large_binary()))
        try:
            texts = joined.cast(pa.large_string())
        except pa.ArrowInvalid:  # bytes that are no UTF-8 become replacement characters
            texts = pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.large_string())
        texts = pc.replace_substring_regex(pc.replace_substring(texts, SPACE, " "), r"\A ", "")
        return pc.if_else(lists.is_valid(), texts, None)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


@lru_cache(maxsize=1)
def lattice(model: bytes) -> PieceLattice:
    return PieceLattice(model)


ENCODED = """ids array<int>, segmentations array<struct<score: double, changes: array<struct<
start: int, length: int, ids: array<int>>>>>, restored boolean"""


def shared_model(df: DataFrame, path: str):
    """A model file's content as a broadcast variable (under 1 MB for usual vocabularies)."""
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encoded(text: Column, model, n: int) -> Column:
    """A struct of the best ``ids``, the ``n`` best ``segmentations`` as changes to them, and whether the
    ids give the text back (``restored``).

    Scores are the model file's own.  Where these are merge ranks, as in BPE models, the search is exact
    for them, but its best segmentation need not be the one that merging makes.  Null and empty texts
    have no ids and one segmentation of score 0.  Texts are worked on a few megabytes at a time, and a
    longer one alone.
    """
    change = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())})
    kind = pa.list_(pa.struct({"score": pa.float64(), "changes": pa.list_(change)}))

    def part(pieces: PieceLattice, texts: pa.Array) -> pa.StructArray:
        best, offsets, ways = pieces.encode_all(texts.to_pylist(), n)
        ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(best, pa.int32()))
        found = pa.array([[{"score": s, "changes": [{"start": a, "length": b, "ids": c} for a, b, c in changes]}
                           for s, changes in w] for w in ways], kind)
        return pa.StructArray.from_arrays(
            [ids, found, pc.equal(pieces.decode_all(ids), texts)], names=["ids", "segmentations", "restored"])

    def encode(texts: pa.Array) -> pa.Array:
        pieces, texts = lattice(model.value), as_text(texts)
        return pa.concat_arrays([part(pieces, texts[a:b]) for a, b in slices(texts)] or [part(pieces, texts)])

    return F.arrow_udf(encode, ENCODED)(text)


def decoded(ids: Column, model) -> Column:
    """The text of each list of ids; null for null."""
    def decode(lists: pa.Array) -> pa.Array:
        pieces, sizes = lattice(model.value), pc.fill_null(pc.list_value_length(lists), 0)
        parts = ranges(sizes.to_numpy(zero_copy_only=False), DECODED_IDS)
        return pa.concat_arrays([pa.array([], pa.string()), *(
            pieces.decode_all(lists[start:stop]).cast(pa.string()) for start, stop in parts)])

    return F.arrow_udf(decode, "string")(ids)
