"""SentencePiece encoding and decoding in batches.

New words of one length advance together, one end position at a time: hashes of
all substrings that end there probe the sorted hashes of the pieces, and the
best piece and where it begins are stored for every word.  Reading these
backwards gives the tokens.

For a unigram model the best piece is the one with the highest total score.  A
byte-pair model defines its tokens by merges instead.  There, a split of a word
is the right one exactly when no two neighbouring tokens would have merged
otherwise, so a piece counts only when it goes with the last token before it;
one piece at most does.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.int64(1 << 40)
#: Characters encoded at a time, words whose tokens are remembered, and the length from which words are cut further.
TEXT_CHUNK, WORDS, LONG = 1 << 20, 1 << 18, 64


def _codes(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4")


def _last_merge(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts that byte-pair merging joins last to make ``piece``; none if it never does."""
    parts = list(piece)
    while len(parts) > 2:
        ranks = [rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        at = ranks.index(min(ranks))
        if ranks[at] == NEVER:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


@dataclass(frozen=True)
class Pieces:
    """A model's pieces in the order of their hashes.  The last row stands for any unknown character."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    merges: bool
    #: For byte-pair models: when a piece is made, and of which two pieces.
    made: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    #: Pairs of characters that stand side by side in some piece.
    pairs: frozenset[str]
    byte_ids: tuple[int, ...]
    unknown_id: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, -1 where there is no piece."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)

    def go_together(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves the two pieces side by side, looked at from their last merges back to characters."""
        pairs, back = np.unique(first * len(self.ids) + second, return_inverse=True)
        good = np.ones(len(pairs), bool)
        x, y = pairs // len(self.ids), pairs % len(self.ids)
        row = np.flatnonzero((x < len(self.keys)) & (y < len(self.keys)))
        x, y = x[row], y[row]
        x_until = y_until = np.full(len(row), NEVER)
        while len(row):
            joined = self.find(self.keys[x] * POWERS[self.sizes[y]] + self.keys[y])
            when = np.where(joined >= 0, self.made[joined], NEVER)
            bad = (when < x_until) & (when <= y_until)  # of equal merges the left one comes first
            good[row[bad]] = False
            go_on = ~bad & ((self.made[x] >= 0) | (self.made[y] >= 0))
            row, x, y, x_until, y_until = (v[go_on] for v in (row, x, y, x_until, y_until))
            undo = self.made[x] > self.made[y]
            x_until, y_until = np.where(undo, self.made[x], x_until), np.where(undo, y_until, self.made[y])
            x, y = np.where(undo, self.right[x], x), np.where(undo, y, self.left[y])
        return good[back]


POWERS = np.cumprod(np.append(np.uint64(1), np.full(255, BASE)), dtype=np.uint64)


def _hash(word: str) -> int:
    codes = _codes(word).astype(np.uint64) + np.uint64(1)
    return int((codes * POWERS[: len(codes)][::-1]).sum(dtype=np.uint64))


def load(model: sentencepiece.SentencePieceProcessor) -> Pieces:
    """The pieces of a byte-pair model (its scores are whole numbers) or a unigram model."""
    every = range(model.get_piece_size())
    normal = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    names = {model.id_to_piece(i): i for i in normal}
    score = {name: model.get_score(i) for name, i in names.items()}
    merges = all(s == int(s) for s in score.values())
    order = {s: n for n, s in enumerate(sorted(set(score.values()), reverse=True))}
    lowest = min(score.values()) - 10
    rank = {name: order[s] for name, s in score.items()}
    last = {name: _last_merge(name, rank) for name in names if len(name) > 1} if merges else {}
    kept = [name for name in names if len(name) == 1 or not merges or last[name]]
    kept += sorted(set("".join(names)) - set(names))  # characters that are only in longer pieces
    kept.sort(key=_hash)
    row = {name: n for n, name in enumerate(kept)}

    def part(side: int) -> np.ndarray:
        return np.array([row[last[name][side]] if last.get(name) else -1 for name in kept] + [-1])

    byte_ids = [i for i in every if model.is_byte(i)]
    return Pieces(
        keys=np.array([_hash(name) for name in kept], np.uint64),
        ids=np.array([names.get(name, -1) for name in kept] + [-1], np.int64),
        scores=np.array([score.get(name, lowest) for name in kept] + [lowest]),
        longest=max(map(len, kept)),
        merges=merges,
        made=np.array([rank[name] if len(name) > 1 else -1 for name in kept] + [-1], np.int64),
        left=part(0),
        right=part(1),
        sizes=np.array([len(name) for name in kept] + [1]),
        pairs=frozenset(a + b for name in names for a, b in zip(name, name[1:])),
        byte_ids=tuple(byte_ids) if len(byte_ids) == 256 else (),
        unknown_id=model.unk_id(),
    )


def split_words(words: list[str], pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length: the row of the last piece up to each position, and where that piece begins."""
    codes = np.stack([_codes(word) for word in words]).astype(np.uint64) + np.uint64(1)
    count, length = codes.shape
    prefix = np.zeros((length + 1, count), np.uint64)
    for at in range(length):
        prefix[at + 1] = prefix[at] * BASE + codes[:, at]
    total = np.full((length + 1, count), -np.inf)
    total[0] = 0
    piece, start = np.full((length + 1, count), -1), np.zeros((length + 1, count), np.int64)
    every = np.arange(count)
    for end in range(1, length + 1):
        sizes = np.arange(min(end, pieces.longest), 0, -1)
        begins = end - sizes
        found = pieces.find(prefix[end] - prefix[begins] * POWERS[sizes][:, None])
        found[-1] = np.where(found[-1] < 0, len(pieces.keys), found[-1])  # a single character always counts
        possible = found >= 0
        if pieces.merges:
            after = possible & (begins > 0)[:, None]
            rows = np.nonzero(after)
            possible[rows] = pieces.go_together(piece[begins[rows[0]], rows[1]], found[rows])
            value = np.where(possible, 0.0, -np.inf)
        else:
            value = np.where(possible, total[begins] + pieces.scores[found], -np.inf)
        best = value.argmax(axis=0)
        total[end], piece[end], start[end] = value[best, every], found[best, every], begins[best]
    return piece, start


class Encoder:
    """Token ids of texts, remembering the ids of words already seen."""

    def __init__(self, model: bytes, pieces: Pieces):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = pieces
        self.known: dict[str, bytes] = {}
        self.lines_apart = not any("\n" in pair for pair in pieces.pairs)

    def _with_unknown(self, word: str, found_ids: list[int], ends: list[int]) -> bytes:
        """Replaces what is no piece (-1) by the ids of its bytes, or the unknown id."""
        ids = []
        for found, end in zip(found_ids, ends):
            if found >= 0:
                ids.append(found)
            elif self.pieces.byte_ids:
                ids.extend(self.pieces.byte_ids[b] for b in word[end - 1].encode("utf-8"))
            else:
                ids.append(self.pieces.unknown_id)
        return np.array(ids, "<i4").tobytes()

    def _learn(self, words: list[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, same in by_length.items():
            for at in range(0, len(same), 1 << 15):
                some = same[at : at + (1 << 15)]
                piece, start = split_words(some, self.pieces)
                ends = np.full(len(some), length)
                steps = []
                while ends.any():  # all words walk back together; those at their beginning wait there
                    steps.append((piece[ends, np.arange(len(some))], ends))
                    ends = start[ends, np.arange(len(some))]
                rows, stops = (np.stack(x[::-1], axis=1) for x in zip(*steps))
                waits = (stops == 0).sum(axis=1)
                ids = np.ascontiguousarray(self.pieces.ids[rows], "<i4")
                data, width = ids.tobytes(), 4 * ids.shape[1]
                begins = (np.arange(len(some)) * width + 4 * waits).tolist()
                for n, (word, begin) in enumerate(zip(some, begins)):
                    self.known[word] = data[begin : (n + 1) * width]
                for n in np.flatnonzero(((ids < 0) & (stops > 0)).any(axis=1)):
                    self.known[some[n]] = self._with_unknown(some[n], ids[n, waits[n] :].tolist(), stops[n, waits[n] :].tolist())

    def _words(self, text: str) -> list[str]:
        """Parts that no piece spans: from one blank to the next, long ones also where two characters never meet."""
        if BLANK * 2 in text or "\0" in text:
            words = WORD.findall(text)
        else:
            text = text.replace("\n", "\0\n\0") if self.lines_apart else text
            words = text.replace(BLANK, "\0" + BLANK).split("\0")
        out = []
        for word in words:
            if len(word) > LONG:
                apart = [i + 1 for i in range(len(word) - 1) if word[i : i + 2] not in self.pieces.pairs]
                out.extend(word[i:j] for i, j in zip([0, *apart], [*apart, len(word)]))
            elif word:
                out.append(word)
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        words = [self._words(self.model.normalize(text)) for text in texts]
        if len(self.known) > WORDS:
            self.known.clear()
        self._learn(list(set().union(*words).difference(self.known)))
        out = []
        for parts in words:
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, parts)), "<i4")
            if not self.pieces.byte_ids:  # a run of unknown characters is one token
                lone = ids == self.pieces.unknown_id
                ids = ids[~(lone & np.append(False, lone[:-1]))] if len(ids) else ids
            out.append(ids)
        return out


def _batched(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in groups of about ``TEXT_CHUNK`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= TEXT_CHUNK:
            yield group
            group, size = [], 0
    if group:
        yield group


def _content(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` and ``round_trip`` for every row of ``docs``.

    ``ids`` are the tokens of the whole text, as the sentencepiece library gives
    them for the model; ``round_trip`` tells whether decoding gives the text
    back.  Null and empty texts have no tokens.  Rows may repeat; other columns
    are not read.  The model's content is sent to the tasks, so only the driver
    needs the file.
    """
    model = _content(model_file)
    pieces = load(sentencepiece.SentencePieceProcessor(model_proto=model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model, pieces)
        table = token_bytes(encoder.model)
        for batch in batches:
            at = 0
            for texts in _batched(text.as_py() or "" for text in batch.column("text")):
                ids = encoder.encode(texts)
                same = [join_tokens(one, table) == text for one, text in zip(ids, texts)]
                columns = [batch.column("doc_id").slice(at, len(texts)), pa.array(ids, pa.list_(pa.int32())), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "round_trip"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>, round_trip boolean")


def decode(ids: Column, model_file: str) -> Column:
    """The texts of lists of token ids; null and empty lists give an empty text."""
    model = _content(model_file)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = token_bytes(sentencepiece.SentencePieceProcessor(model_proto=model))
        for batch in batches:
            yield batch.map(lambda one: join_tokens(one, table), na_action=None)

    return text(ids)


def token_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each token stands for in a text."""
    table = []
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            table.append(bytes([int(name[1:-1], 16)]))
        elif model.is_control(i):
            table.append(b"")
        else:
            table.append(" \u2047 ".encode() if model.is_unknown(i) else name.replace(BLANK, " ").encode("utf-8"))
    return table


def join_tokens(ids: np.ndarray | None, table: list[bytes]) -> str:
    tokens = [] if ids is None else ids.tolist()
    return b"".join(map(table.__getitem__, tokens)).decode("utf-8", "replace").removeprefix(" ")
