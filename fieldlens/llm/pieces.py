"""SentencePiece encoding and decoding as a shortest path through a finite-state transducer.

The transducer reads characters and writes piece ids. Its arcs are compiled from the model's
vocabulary: the normaliser's arcs turn spaces into the word mark and put one in front of a text,
each piece has an arc over its characters, and a character outside the vocabulary has an arc
that writes its UTF-8 bytes. The path with the least total weight is the encoding.

The vocabulary is of the byte-pair kind, whose encoder merges the best-scored neighbours first.
Adding up piece scores would not reproduce that. Here the states remember the last piece, and
an arc has finite weight only where the merges leave both pieces standing next to each other.
That leaves exactly the path that merging would take.

Null and empty texts have no pieces. A word mark in a text is taken for a space.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

WORD_MARK = "▁"
#: Bytes that a Python worker's remembered words may take: half for the latest, half for those before them.
REMEMBERED_BYTES = 60_000_000
#: Longer words aren't remembered.
LONGEST_REMEMBERED = 100
#: Pairs of neighbouring pieces that a Python worker remembers.
REMEMBERED_PAIRS = 150_000
#: Characters at which the search for the longest start of a piece begins.
USUAL_START = 4
#: Texts encoded at once, which bounds the ids held in a Python worker.
TEXTS_AT_ONCE = 200

#: No piece continues over a space that follows a letter or over a line end, so texts are encoded
#: in parts: spaces with the word behind them, or a line end.
_PARTS = re.compile(r" *[^ \n]+| +|\n")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces that stand for text with their scores, and the ids of single bytes and others."""

    pieces: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file with byte fallback."""
    model = SentencePieceProcessor(model_file=path)
    text_ids, byte_ids = {}, []
    for number in range(model.get_piece_size()):
        if model.is_byte(number):
            byte_ids.append(number)
        elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
            text_ids[model.id_to_piece(number)] = number
    if len(byte_ids) != 256 or any("\n" in piece or WORD_MARK in piece.lstrip(WORD_MARK) for piece in text_ids):
        raise ValueError("the model needs byte fallback and pieces that stay within a word and its spaces")
    return Vocabulary(text_ids, {piece: model.get_score(number) for piece, number in text_ids.items()}, byte_ids)


#: What a remembered word and its ids take besides their own bytes, about.
_ENTRY_BYTES = 180


class _Merges(dict[str, tuple[str, str] | None]):
    """The two parts that merging joins last into a piece; found when first asked for.

    None for pieces that merging never makes, or not in the order of their scores.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        super().__init__()
        self._scores = scores

    def merged(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """What merging leaves of a text, and the last two symbols joined if no merge outdid an earlier one."""
        symbols, last, before, in_order = list(text), None, np.inf, True
        while len(symbols) > 1:
            scores = [self._scores.get(left + right, -np.inf) for left, right in zip(symbols, symbols[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            place = scores.index(best)
            last = symbols[place], symbols[place + 1]
            symbols[place : place + 2] = [symbols[place] + symbols[place + 1]]
            in_order, before = in_order and best <= before, best
        return symbols, last if in_order else None

    def __missing__(self, piece: str) -> tuple[str, str] | None:
        symbols, last = self.merged(piece)
        found = self[piece] = last if symbols == [piece] else None
        return found


class _Neighbours(dict[tuple[str, str], bool]):
    """Whether merging the characters of two pieces ends with exactly these two; found when first asked for."""

    def __init__(self, scores: dict[str, float]) -> None:
        super().__init__()
        self._scores = scores
        self._merges = _Merges(scores)

    def __missing__(self, key: tuple[str, str]) -> bool:
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        left, right = key
        if all(len(piece) == 1 or piece and self._merges[piece] for piece in key):
            stand = self._stay_apart(left, right)
        else:
            stand = self._merges.merged(left + right)[0] == [piece for piece in key if piece]
        self[key] = stand
        return stand

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge joins symbols across the border of two pieces.

        Merges are taken back from the last to the first. Symbols that meet at the border are joined
        if their score beats that of the merge that takes one of them away; of equal ones the left comes first.
        """
        scores, merges = self._scores, self._merges
        limit, is_left_first = -np.inf, False
        while True:
            joined = scores.get(left + right)
            if joined is not None and (joined > limit or joined == limit and is_left_first):
                return False
            of_left = scores[left] if len(left) > 1 else np.inf
            of_right = scores[right] if len(right) > 1 else np.inf
            if of_left < of_right:
                limit, is_left_first, left = of_left, False, merges[left][1]
            elif len(right) > 1:
                limit, is_left_first, right = of_right, True, merges[right][0]
            else:
                return True


class PieceTransducer:
    """Encodes texts to piece ids and decodes them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pieces = vocabulary.pieces
        self._byte_ids = vocabulary.byte_ids
        self._longest, self._shorter = self._arcs()
        self._neighbours = _Neighbours(vocabulary.scores)
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._bytes = 0
        self._spelled = {number: piece.replace(WORD_MARK, " ").encode() for piece, number in self._pieces.items()}
        self._spelled |= {number: bytes([value]) for value, number in enumerate(self._byte_ids)}
        self._spellings = pa.array([self._spelled.get(number) for number in range(max(self._spelled) + 1)], pa.binary())

    def _arcs(self) -> tuple[dict[str, str], dict[str, str]]:
        """For each start of a piece the longest piece that begins it, and for each piece the next shorter one."""
        longest, shorter = {}, {}
        for piece in sorted(self._pieces, key=len):
            if piece[0] not in self._pieces:
                continue
            arc = ""
            for end in range(1, len(piece)):
                start = piece[:end]
                arc = start if start in self._pieces else arc
                longest.setdefault(start, arc)
            longest[piece], shorter[piece] = piece, arc
        return longest, shorter

    def _shortest_path(self, text: str) -> list[int]:
        """Piece ids of one part.

        Only one path has finite weight, to the end as to any place before it. So the longest arcs are
        tried first, and a place from which no arc leads on is left for good.
        """
        pieces, longest, shorter, neighbours, size = self._pieces, self._longest, self._shorter, self._neighbours, len(text)
        path: list[tuple[int, str, str]] = []
        closed: set[int] = set()
        place, before = 0, ""
        while place < size:
            # Starts of pieces are starts of longer ones, so the search may begin at a usual length.
            piece, end = "", min(place + USUAL_START, size)
            while end > place and (piece := longest.get(text[place:end], "")) == "":
                end -= 1
            if end == place + USUAL_START:
                while end < size and (arc := longest.get(text[place : end + 1])) is not None:
                    piece, end = arc, end + 1
            is_known = piece != ""
            while True:
                while piece and (place + len(piece) in closed or not neighbours[before, piece]):
                    piece = shorter[piece]
                if piece or not (is_known or place + 1 in closed):
                    break
                closed.add(place)
                place, before, piece = path.pop()
                is_known = piece != ""
                piece = shorter.get(piece, "")
            path.append((place, before, piece))
            place, before = place + (len(piece) or 1), piece
        ids: list[int] = []
        for place, _, piece in path:
            ids += [pieces[piece]] if piece else [self._byte_ids[value] for value in text[place].encode("utf-8", "replace")]
        return ids

    def _find(self, part: str) -> bytes:
        ids = self._older.get(part)
        if ids is None:
            ids = array("i", self._shortest_path(part.replace(" ", WORD_MARK))).tobytes()
        if len(part) <= LONGEST_REMEMBERED:
            self._known[part] = ids
            self._bytes += _ENTRY_BYTES + len(part) + len(ids)
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a whole text."""
        if not text:
            return np.zeros(0, np.int32)
        if 2 * self._bytes > REMEMBERED_BYTES:
            self._known, self._older, self._bytes = {}, self._known, 0
        known, find = self._known.get, self._find
        return np.frombuffer(b"".join([known(part) or find(part) for part in _PARTS.findall(" " + text.replace(WORD_MARK, " "))]), "<i4")

    def decodes(self, ids: np.ndarray, text: str | None) -> bool:
        """Whether decoding the ids gives the text."""
        # The bytes of pieces taken one after the other lie side by side.
        spelled = self._spellings.take(pa.array(ids)).buffers()[2]
        is_same = spelled is not None and spelled.to_pybytes()[1:] == (text or "").encode("utf-8", "replace")
        return is_same or self.decode(ids) == (text or "")

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space put in front when encoding."""
        spelled = self._spelled
        return b"".join([spelled[number] for number in ids.tolist()])[1:].decode("utf-8", "replace")


_transducers: dict[int, PieceTransducer] = {}


def _transducer(vocabulary: Vocabulary) -> PieceTransducer:
    """One transducer per Python worker, with the words that earlier tasks have met."""
    key = hash(tuple(vocabulary.pieces))
    if key not in _transducers:
        _transducers[key] = PieceTransducer(vocabulary)
    return _transducers[key]


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Struct of the text's piece ids and whether decoding them gives the text back."""

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(vocabulary)
        for part in parts:
            for start in range(0, len(part), TEXTS_AT_ONCE):
                texts = part[start : start + TEXTS_AT_ONCE].to_pylist()
                ids = [transducer.encode(text) for text in texts]
                same = [transducer.decodes(found, text) for found, text in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(same)], ["ids", "decodes"])

    return F.arrow_udf(run, "ids array<int>, decodes boolean")(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of an array of piece ids; null counts as empty."""

    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(vocabulary)
        for part in parts:
            yield part.map(lambda found: "" if found is None else transducer.decode(np.asarray(found)))

    return F.pandas_udf(run, "string")(ids)
