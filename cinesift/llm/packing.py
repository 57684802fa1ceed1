"""Packing tokenized documents into training sequences of a fixed length.

Every task packs the documents that it reads, in order, by bounded-space
best-fit: a piece goes into the open sequence with the least room that still
fits it; when too many sequences are open, the fullest closes.  Sequences that
are still open at the end of a task are then packed once more, each as one
piece, across many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinesift.llm.staging import stage

#: A blank that another white-space character, a marked blank (``\0``) or the end follows: splitting there changes the tokens.
JOINED_BLANK = r" ([\x00\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|$)"
#: Bytes of text whose words are tokenized together, what a row counts besides its text, and words in one call.
TEXT_CHUNK, ROW, WORDS = 1 << 25, 64, 1000
#: Tasks whose open sequences are packed together at the end.
TASKS_TOGETHER = 256


class WordEncoder:
    """Token ids of texts, for which every different word is tokenized once.

    Byte-level tokenizers put the blank before a word with that word, so a text
    can be tokenized word by word; other white space stays with the word before
    it.  Texts with a special token's name or a zero character are tokenized
    whole.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([r"\x00", *special])
        vocabulary_ids = self.tokenizer.get_vocab()
        self.begins = np.zeros(max(vocabulary_ids.values(), default=0) + 1, bool)  # ids whose token begins with a blank
        self.begins[[i for token, i in vocabulary_ids.items() if token[0] == "\u0120"]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids.  One text a call: what the library keeps for a token takes far more memory than its id."""
        return [np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4") for text in texts]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of words that follow a blank: tokenized as texts of many words, cut again at the tokens with a blank."""
        groups = pa.ListArray.from_arrays(pa.array([*range(0, len(words), WORDS), len(words)], pa.int32()), words.cast(pa.string()))
        ids = np.concatenate([np.array([], "<u4"), *self._encode([f" {text}" for text in pc.binary_join(groups, " ").to_pylist()])])
        starts = np.flatnonzero(self.begins[ids])
        if len(starts) != len(words):
            raise ValueError("the vocabulary does not keep a blank with the word after it")
        return _binaries(4 * np.append(starts, len(ids)), pa.py_buffer(ids))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        whole = pc.match_substring_regex(texts, self.whole)
        marked = pc.if_else(whole, "", texts)
        for _ in range(2):  # a match takes the next blank along, which may be a joined one too
            marked = pc.replace_substring_regex(marked, JOINED_BLANK, "\0\\1")
        split = pc.split_pattern(marked, " ")
        words, ends = split.flatten(), split.offsets.to_numpy()
        first = np.zeros(len(words), bool)
        first[ends[:-1]] = True
        later = words.filter(pa.array(~first)).dictionary_encode()
        joined = pc.match_substring(later.dictionary, "\0")
        spaced = [f" {word}".replace("\0", " ") for word in later.dictionary.filter(joined).to_pylist()]
        begins = pc.if_else(whole, texts, pc.replace_substring(words.filter(pa.array(first)), "\0", " ")).to_pylist()
        alone = pa.array([ids.tobytes() for ids in self._encode(spaced + begins)], pa.large_binary())
        known = pa.concat_arrays([self._encode_words(later.dictionary.filter(pc.invert(joined))), alone])
        place = np.empty(len(joined), np.int64)  # of each different word in ``known``
        place[np.argsort(joined.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(joined))
        places = np.empty(len(words), np.int64)
        places[~first] = place[later.indices.to_numpy()]
        places[first] = len(joined) + np.arange(len(texts))
        _, offsets, ids = known.take(pa.array(places)).buffers()
        return _binaries(np.frombuffer(offsets, np.int64)[ends], ids)


def _binaries(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    """The stretches of ``data`` between neighbouring offsets."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), data])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of about ``TEXT_CHUNK`` bytes, however long the texts are."""
    held: list[pa.RecordBatch] = []
    filled = 0
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        ends = filled + np.cumsum(sizes + ROW, dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // TEXT_CHUNK, prepend=0)) + 1).tolist()]
        for at, to in zip(cuts, cuts[1:]):
            yield pa.Table.from_batches([*held, batch.slice(at, to - at)])
            held = []
        held.append(batch.slice(cuts[-1]))
        filled = int(ends[-1]) % TEXT_CHUNK if len(ends) else filled
    if held:
        yield pa.Table.from_batches(held)


class OpenSequences:
    """At most ``most`` open sequences of ``size`` tokens, found by a bit set of their free space."""

    def __init__(self, size: int, most: int):
        self.size, self.most = size, most
        self.bits = 0
        self.by_free: dict[int, list[list]] = {}
        self.count = 0

    def _take(self, free: int) -> list:
        same = self.by_free[free]
        found = same.pop()
        if not same:
            self.bits &= ~(1 << free)
        self.count -= 1
        return found

    def add(self, item: object, length: int) -> list[list]:
        """Places an item and returns the sequences, as lists of ``(item, offset)``, that this closes."""
        closed = []
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, []
            if self.count >= self.most:
                closed.append(self._take((self.bits & -self.bits).bit_length() - 1))
        sequence.append((item, self.size - free))
        if free == length:
            return [*closed, sequence]
        self.by_free.setdefault(free - length, []).append(sequence)
        self.bits |= 1 << (free - length)
        self.count += 1
        return closed

    def rest(self) -> list[list]:
        """The sequences still open, the fullest first."""
        return [sequence for free in sorted(self.by_free) for sequence in self.by_free[free]]


PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def _place(vocabulary: str, end_id: int, size: int, most: int):
    """Tokenizes, cuts and packs the documents of one task.  Sequences still open at its end get ``open``."""
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, sequences, number = WordEncoder(vocabulary), OpenSequences(size, most), 0
        first = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def close(sequence: list, is_open: bool = False) -> None:
            nonlocal number
            for (doc_id, piece, start, ids), offset in sequence:
                rows.append((doc_id, piece, start, len(ids) // 4, ids, first + 2 * number, offset, is_open))
            number += 1

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [pa.array([], f.type) for f in schema], schema=schema)
            rows.clear()
            return batch

        for chunk in _chunks(batches):
            texts = pc.fill_null(chunk.column("text").cast(pa.large_string()).combine_chunks(), "")
            for doc_id, ids in zip(chunk.column("doc_id").to_pylist(), encoder.encode(texts).to_pylist()):
                ids += end
                total = len(ids) // 4
                start = 0
                for piece, stop in enumerate(range(total % size or size, total + 1, size)):
                    item = (doc_id, piece, start, ids[4 * start : 4 * stop])
                    for sequence in sequences.add(item, stop - start):
                        close(sequence)
                    start = stop
            if rows:
                yield flush()
        for sequence in sequences.rest():
            close(sequence, True)
        yield flush()

    return run


def _place_again(size: int, most: int):
    """Packs whole open sequences of many tasks together: a new id for each, and by how much its pieces move."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequences, number = OpenSequences(size, most), 0
        first = (TaskContext.get().partitionId() << 33) + 1
        for batch in [*batches, None]:
            closed = sequences.rest() if batch is None else [
                sequence
                for old, length in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for sequence in sequences.add(old, length)
            ]
            moved = [(old, first + 2 * (number + i), offset) for i, sequence in enumerate(closed) for old, offset in sequence]
            number += len(closed)
            columns = list(zip(*moved)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["old", "new", "shift"])

    return run


def pack(docs: DataFrame, vocabulary_file: str, end_id: int, size: int = 1024, most_open: int = 512) -> DataFrame:
    """Packs every document of ``docs`` into sequences of at most ``size`` tokens.

    A document becomes the ids of its text and ``end_id``.  One longer than
    ``size`` is cut into pieces of ``size`` tokens, of which the first may be
    shorter.  Returns one row per piece: ``doc_id, piece`` (from 0), ``start``
    (the document's tokens before it), ``length, ids`` (little-endian unsigned
    32-bit numbers), ``sequence_id`` and ``offset`` (the place in the
    sequence).  A null text counts as empty, and an empty one is ``end_id``
    alone.  Equal documents are packed like any others.  An empty table gives
    an empty result.

    ``vocabulary_file`` is a byte-level vocabulary of the tokenizers library;
    its content is sent to the tasks, so only the driver needs the file.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    placed = stage(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _place(vocabulary, end_id, size, most_open), f"{PIECES}, open boolean"
        ),
        "packed",
    )
    still_open = placed.where("open")
    filled = still_open.groupBy("sequence_id").agg(F.sum("length").alias("length"))
    together = F.shiftright("sequence_id", 33 + TASKS_TOGETHER.bit_length() - 1)
    moves = stage(
        filled.repartition(together)
        .sortWithinPartitions(F.desc("length"), "sequence_id")
        .mapInArrow(_place_again(size, most_open), "old long, new long, shift long"),
        "packed-moves",
    )
    last = still_open.join(moves, still_open["sequence_id"] == moves["old"]).select(
        "doc_id", "piece", "start", "length", "ids", F.col("new").alias("sequence_id"), (F.col("offset") + F.col("shift")).alias("offset")
    )
    return placed.where("not open").drop("open").unionByName(last)
