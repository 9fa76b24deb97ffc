"""Pack documents into training sequences of a fixed length by bounded-space best fit.

Documents are encoded and cut into pieces where they are read.  Only the pieces are
shuffled, to tasks that each fill sequences of their own.  A task keeps a fixed
number of sequences open.  A bitset has a bit for each amount of free space that an
open sequence has, so the tightest fit is the lowest set bit from the piece's length
on.  When no open sequence fits and all places are taken, the fullest one closes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clickflow.llm.bytestrings import freeing
from clickflow.llm.tokens import Encoder, small_batches

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, spread bigint"
END_ID = 2
OPEN_SEQUENCES = 512
PIECES_PER_TASK = 100_000
CACHE_BYTES_BESIDE_IDS = 24 << 20


def cut_points(n_ids: int, length: int) -> list[int]:
    """Where the pieces of a document begin and where the last ends; the first takes the remainder."""
    return [0, *range(n_ids % length or length, n_ids + 1, length)]


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 1024, with_ids: bool = False) -> DataFrame:
    """The pieces of each document's ids with the end id: place, length and checksum.

    ``tokenizer`` is the path of a tokenizer file that the driver can open.  A null
    text is empty and gives a piece with the end id alone; repeated rows and null ids
    each give pieces of their own.  ``with_ids`` adds the ids as 32-bit numbers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    def cut(batches):
        # with ids, the task needs its memory for them afterwards
        encoder, at = Encoder(spec, CACHE_BYTES_BESIDE_IDS) if with_ids else Encoder.of_worker(spec), (TaskContext.get().partitionId() << 33)
        for batch in small_batches(batches):
            rows, kept = [], []
            texts = encoder.encode(batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), texts):
                ids += END_ID.to_bytes(4, "little")
                cuts = cut_points(len(ids) // 4, length)
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    piece = ids[4 * a:4 * b]
                    rows.append((doc_id, k, a, b - a, zlib.crc32(piece), at))
                    at += 1
                    if with_ids:
                        kept.append(np.frombuffer(piece, "<i4"))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 4))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "spread"]
            if with_ids and rows:
                ends = np.cumsum([0, *map(len, kept)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept))))
                names.append("ids")
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", "text").mapInArrow(freeing(cut), PIECE + ", ids array<int>" * with_ids)


class OpenSequences:
    """The open sequences of one task, by free space."""

    def __init__(self, length: int, places: int, first_number: int):
        self.length, self.places, self.next = length, places, first_number
        self.free, self.open, self.by_free = 0, 0, defaultdict(list)

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.open -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that a piece of this size goes to, and its offset there."""
        fits = self.free >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            found = self._take(free)
        else:
            free, found = self.length, self.next
            self.next += 1
        if free > size:
            if self.open == self.places:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free[free - size].append(found)
            self.free |= 1 << (free - size)
            self.open += 1
        return found, self.length - free


def best_fit(pieces: DataFrame, length: int = 1024, n_pieces: int | None = None,
             open_sequences: int = OPEN_SEQUENCES, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` ids.

    The number of tasks grows with ``n_pieces`` (counted when not given), so each task
    has enough pieces to fill its sequences well, and none has too many.
    """
    n_pieces = pieces.count() if n_pieces is None else n_pieces
    tasks = max(1, -(-n_pieces // pieces_per_task))

    def pack(batches):
        state = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            places = [state.place(n) for n in batch.column("length").to_pylist()]
            sequences, offsets = zip(*places) if places else ((), ())
            names = [n for n in batch.schema.names if n != "spread"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                [*names, "sequence_id", "offset"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields if f.name != "spread")
    return (pieces.repartition(tasks, "spread").sortWithinPartitions("spread")
            .mapInArrow(freeing(pack), f"{fields}, sequence_id bigint, offset bigint"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, with_ids: bool = False) -> DataFrame:
    """Encode, cut and pack a stored table of documents; see :func:`token_pieces` and :func:`best_fit`."""
    return best_fit(token_pieces(docs, tokenizer, length, with_ids), length, n_pieces=docs.count(),
                    pieces_per_task=PIECES_PER_TASK // 4 if with_ids else PIECES_PER_TASK)
