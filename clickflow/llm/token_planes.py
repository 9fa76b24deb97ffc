"""Write token ids as compressed byte or bit planes, and read them back.

Documents are stored in ascending order of ``doc_id``.  A row of the table is a
segment: whole documents with about a million ids together.  Its ids are cut into
blocks of a fixed size; a block is transposed, so that all lowest bytes (or bits)
stand together, then all second ones, and so on, and each plane is compressed with
zstandard.  ``index`` has the compressed size of each plane, so a reader can take a
single block.  Spark writes and commits the files, so a lost executor leaves no
partial segment behind, and any file system that Spark knows will do.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickflow.llm.bytestrings import freeing
from clickflow.llm.tokens import Encoder, small_batches

SEGMENT = ("part int, first_id bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
           "planes int, index array<int>, data binary")
BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
END_ID = 2


def to_planes(ids: np.ndarray, planes: int) -> list[bytes]:
    """Transpose 32-bit ids into 4 byte planes or 32 bit planes, lowest first."""
    octets = np.ascontiguousarray(ids.astype("<u4", copy=False)).view(np.uint8).reshape(-1, 4)
    if planes == 4:
        return [x.tobytes() for x in octets.T]
    bits = np.unpackbits(octets, axis=1, bitorder="little")
    return [x.tobytes() for x in np.packbits(bits.T, axis=1)]


def from_planes(planes: list[bytes], size: int) -> np.ndarray:
    """The ids of a block of ``size`` from its planes."""
    rows = np.frombuffer(b"".join(planes), np.uint8).reshape(len(planes), -1)
    if len(planes) == 32:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=size).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def compress(ids: np.ndarray, planes: int) -> tuple[list[int], bytes]:
    import zstandard

    tool = zstandard.ZstdCompressor(level=1)
    parts = [tool.compress(p) for i in range(0, len(ids), BLOCK_IDS) for p in to_planes(ids[i:i + BLOCK_IDS], planes)]
    return [len(p) for p in parts], b"".join(parts)


def decompress(n_ids: int, planes: int, index: list[int], data: bytes) -> np.ndarray:
    import zstandard

    tool, ends, out = zstandard.ZstdDecompressor(), np.cumsum([0, *index]).tolist(), []
    for k, i in enumerate(range(0, n_ids, BLOCK_IDS)):
        cuts = ends[k * planes:(k + 1) * planes + 1]
        out.append(from_planes([tool.decompress(data[a:b]) for a, b in zip(cuts, cuts[1:])], min(BLOCK_IDS, n_ids - i)))
    return np.concatenate(out) if out else np.empty(0, "<u4")


def write_token_planes(docs: DataFrame, path: str, tokenizer: str, planes: int = 4) -> None:
    """Encode documents and write their ids, each document's with the end id, to ``path``.

    ``planes`` is 4 for byte planes or 32 for bit planes.  A null text is empty; rows
    with a null ``doc_id`` come first; repeated rows are all kept.
    """
    if planes not in (4, 32):
        raise ValueError("planes must be 4 (bytes) or 32 (bits)")
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    def encode(batches):
        encoder, part, first = Encoder.of_worker(spec), TaskContext.get().partitionId(), 0
        doc_ids, texts, waiting = [], [], 0

        def segment():
            ids = np.frombuffer(b"".join(texts), "<u4")
            index, data = compress(ids, planes)
            row = [[part], [first], [len(ids)], [doc_ids], [[len(t) // 4 for t in texts]], [planes], [index], [data]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(),
                     pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, kinds)],
                                              ["part", "first_id", "n_ids", "doc_ids", "lengths", "planes", "index", "data"])

        for batch in small_batches(batches):
            rows = zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)))
            for doc_id, ids in rows:
                doc_ids.append(doc_id)
                texts.append(ids + END_ID.to_bytes(4, "little"))
                waiting += len(texts[-1]) // 4
                if waiting >= SEGMENT_IDS:
                    yield segment()
                    doc_ids, texts, first, waiting = [], [], first + waiting, 0
        if texts:
            yield segment()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(freeing(encode), SEGMENT).write.option("compression", "none").parquet(path))


def read_token_planes(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Each document's place in the whole id sequence, its length and checksum; ``with_ids`` adds the ids.

    Only one total for each written part meets in one task, to find where the part begins.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decompress(row["n_ids"], row["planes"], row["index"], row["data"])
                lengths = np.array(row["lengths"], np.int64)
                cuts = np.cumsum([0, *lengths])
                data = memoryview(ids.tobytes())
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(cuts[:-1] + row["part_start"] + row["first_id"]),
                           pa.array(lengths), pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(cuts, cuts[1:])], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids.view("<i4"))))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])

    return segments.join(starts, "part").mapInArrow(
        freeing(decode), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)
