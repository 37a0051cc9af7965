"""Documents as compressed files of token ids in doc_id order, and the files read back.

A file starts with ``TIDS`` and the size of the alphabet. Blocks follow, each with a header (numbers of ids, bytes of
codes and of the index, CRC-32 of the ids and of the index), range-coded ids, and an index of the documents that end
in it. A block can be decoded and checked without any other; a document may go on in the next one.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeledger.llm.range_coder import checksum, decode_block, encode_block
from routeledger.llm.storage import new_folder, stored
from routeledger.llm.warc import _open_folder
from routeledger.llm.word_tokens import text_encoder

END_ID = 2
BLOCK_IDS = 1 << 21
FILE_HEAD, BLOCK_HEAD = "<4sI", "<IIIII"
INDEX = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def _block(ids: np.ndarray, documents: list[tuple[int | None, int]], alphabet: int) -> bytes:
    """One block with the documents that end in it."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, INDEX, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        columns = list(zip(*documents)) or [[], []]
        writer.write_batch(pa.record_batch([pa.array(x, pa.int64()) for x in columns], schema=INDEX))
    index, codes = sink.getvalue().to_pybytes(), encode_block(ids, alphabet)
    return struct.pack(BLOCK_HEAD, len(ids), len(codes), len(index), checksum(ids), zlib.crc32(index)) + codes + index


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str | None = None,
                      end_id: int = END_ID) -> DataFrame:
    """Write the ids of ``documents`` (doc_id, text), each followed by ``end_id``; return the files: file, part, ids.

    Files follow each other by ``part`` in ascending doc_id order, null first; rows that repeat a doc_id are documents
    of their own, ordered by text. A null text has no ids but the last. Only files in the list are complete. Without
    ``folder`` a new one in the shared folder is used.
    """
    folder = folder or new_folder(documents.sparkSession, "token-ids")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_file)
        alphabet = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        system, path = _open_folder(folder)
        system.create_dir(path, recursive=True)
        name, total = f"{uuid.uuid4().hex}.tids", 0
        waiting, held, ended = [], 0, []
        with system.open_output_stream(f"{path}/{name}") as out:
            out.write(struct.pack(FILE_HEAD, b"TIDS", alphabet))
            for batch in batches:
                ids, counts = encoder.encode(batch.column(1))
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id)
                counts = counts + 1
                first = 0
                for doc_id, last, count in zip(batch.column(0).to_pylist(), np.cumsum(counts).tolist(), counts.tolist()):
                    # ids of a document that goes beyond the block are written without it
                    while held + last - first >= BLOCK_IDS:
                        cut = first + BLOCK_IDS - held
                        whole = cut == last
                        out.write(_block(np.concatenate([*waiting, ids[first:cut]]),
                                         ended + [(doc_id, count)] * whole, alphabet))
                        waiting, held, ended, first = [], 0, [], cut
                        if whole:
                            break
                    else:
                        ended.append((doc_id, count))
                        waiting.append(ids[first:last])
                        held += last - first
                        first = last
                total += len(ids)
            if held or ended:
                out.write(_block(np.concatenate(waiting), ended, alphabet))
        yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "part": TaskContext.get().partitionId(),
                                           "ids": total}])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                  .mapInArrow(written, "file string, part long, ids long"), "token-list")


def _documents(file: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, ids before it in the file, ids) of each document; a wrong checksum raises an error."""
    system, path = _open_folder(file)
    with system.open_input_stream(path) as stream:
        magic, alphabet = struct.unpack(FILE_HEAD, stream.read(struct.calcsize(FILE_HEAD)))
        if magic != b"TIDS":
            raise ValueError(f"{file} is no token file")
        rest, start = [], 0
        while head := stream.read(struct.calcsize(BLOCK_HEAD)):
            count, codes, index, ids_sum, index_sum = struct.unpack(BLOCK_HEAD, head)
            ids, index = decode_block(stream.read(codes), count, alphabet), stream.read(index)
            if checksum(ids) != ids_sum or zlib.crc32(index) != index_sum:
                raise ValueError(f"{file} has a damaged block")
            at = 0
            with pa.ipc.open_stream(index) as reader:
                for doc_id, length in zip(*(column.to_pylist() for column in reader.read_all().columns)):
                    last = at + length - sum(map(len, rest))
                    yield doc_id, start, np.concatenate([*rest, ids[at:last]])
                    rest, at, start = [], last, start + length
            if at < count:
                rest.append(ids[at:])


def read_token_files(files: DataFrame, with_ids: bool = False) -> DataFrame:
    """Documents of the listed files: doc_id, start, n_tokens, ids_crc32, and on request ids.

    ``start`` counts the ids of all documents before it, the end ids included.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, earlier in zip(*(column.to_pylist() for column in batch.columns)):
                rows = []
                for doc_id, start, ids in _documents(file):
                    rows.append({"doc_id": doc_id, "start": earlier + start, "n_tokens": len(ids),
                                 "ids_crc32": checksum(ids)} | ({"ids": ids.astype(np.int32)} if with_ids else {}))
                    if len(rows) >= (100 if with_ids else 10_000):
                        yield pa.RecordBatch.from_pylist(rows, fields)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, fields)

    fields = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "n_tokens", "ids_crc32")]
                       + [("ids", pa.list_(pa.int32()))] * with_ids)
    # one row for each file, however many documents there are
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("earlier")), "token-places")
    return placed.repartition(min(max(1, placed.count()), 100_000), "file").mapInArrow(decoded, schema)
