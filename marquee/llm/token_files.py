"""Token ids of a corpus in compact binary files, ready for training.

Documents are sorted by id over the cluster; each task codes its texts with
the tokenizers library and writes one file.  In a file, ids are stored in
blocks of fixed size.  A block is transposed into byte planes (all lowest
bytes, then all second bytes, ...), which puts like bytes together, and each
plane is compressed with zstandard by itself.

Layout: the planes of all blocks; the document table (for each document its
id, whether it has one, and its number of ids; compressed); the block index
(for each block its place, its number of ids and the sizes of its planes);
24 bytes with the sizes of these two and a mark.

A task that is run again writes another file; only files named in the
committed list count, so lost executors leave no half-written data behind.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, read_table
from marquee.llm.unit_codes import PieceCodes
from marquee.session import new_work_dir

BLOCK_IDS = 1 << 16
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
_MARK = b"IDPLANES"
_JOINED_BYTES = 1 << 17


class PieceTokenizer:
    """Codes distinct pieces with the tokenizers library.

    Most pieces are one space and a word; the tokeniser splits before such a
    space, so many of them go through the library as one text and are told
    apart by the ids that begin with a space."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = True
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        self.after_space = np.zeros(max(tokens.values()) + 1, bool)
        # The byte-level alphabet writes a space as U+0120.
        self.after_space[[k for token, k in tokens.items() if token.startswith("Ġ")]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        simple = np.array([p[:1] == b" " and p.count(b" ") == 1 and len(p) > 1 for p in pieces], bool)
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        rest = np.flatnonzero(~simple).tolist()
        group: list[int] = []
        size = 0
        for k in [*np.flatnonzero(simple).tolist(), -1]:
            if group and (k < 0 or size > _JOINED_BYTES):
                ids, = self._ids([b"".join([pieces[j] for j in group]).decode()])
                starts = np.flatnonzero(self.after_space[ids])
                if len(starts) == len(group):
                    for j, part in zip(group, np.split(ids, starts[1:])):
                        out[j] = part
                else:
                    rest += group
                group, size = [], 0
            if k >= 0:
                group.append(k)
                size += len(pieces[k])
        for first in range(0, len(rest), 1000):
            some = rest[first:first + 1000]
            for k, ids in zip(some, self._ids([pieces[k].decode() for k in some])):
                out[k] = ids
        return np.concatenate(out) if out else np.zeros(0, np.int32), np.array([len(x) for x in out], np.int64)


@lru_cache(maxsize=1)
def _task_codes(definition: bytes) -> PieceCodes:
    return PieceCodes(PieceTokenizer(definition).encode)


class PlaneWriter:
    """Writes ids block by block, and the tables behind them."""

    def __init__(self, out):
        self.out, self.place, self.index = out, 0, []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0
        self.ids, self.has_id, self.counts = [], [], []
        self.pack = zstandard.ZstdCompressor(level=1)

    def _block(self, ids: np.ndarray) -> None:
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
        packed = [self.pack.compress(plane) for plane in planes]
        self.out.write(b"".join(packed))
        self.index.append([self.place, len(ids), *map(len, packed)])
        self.place += sum(map(len, packed))

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self.has_id.append(np.asarray(doc_ids.is_valid()))
        self.ids.append(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        self.counts.append(counts.astype(np.int64))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % BLOCK_IDS
            for k in range(0, whole, BLOCK_IDS):
                self._block(ids[k:k + BLOCK_IDS])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def close(self) -> tuple[int, int]:
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        columns = np.column_stack([np.concatenate(x) for x in (self.ids, self.has_id, self.counts)]).astype("<i8")
        table = self.pack.compress(columns.tobytes())
        index = np.array(self.index, "<i8").tobytes()
        self.out.write(table + index + struct.pack("<qq8s", len(table), len(index), _MARK))
        return len(columns), int(columns[:, 2].sum())


def read_planes(source, size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Documents of a file in order: ids of documents, token ids (end to
    end), and how many each has; about a block at a time."""
    source.seek(size - 24)
    n_table, n_index, mark = struct.unpack("<qq8s", source.read(24))
    if mark != _MARK:
        raise ValueError("not a file of token id planes")
    unpack = zstandard.ZstdDecompressor()
    source.seek(size - 24 - n_index - n_table)
    documents = np.frombuffer(unpack.decompress(source.read(n_table)), "<i8").reshape(-1, 3)
    index = np.frombuffer(source.read(n_index), "<i8").reshape(-1, 6)
    ends = np.cumsum(documents[:, 2])
    waiting, before, first = [np.zeros(0, np.uint32)], 0, 0
    for place, n_ids, *sizes in index.tolist():
        source.seek(place)
        planes = [np.frombuffer(unpack.decompress(source.read(s), max_output_size=n_ids), np.uint8) for s in sizes]
        waiting.append(np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").reshape(-1))
        have = before + sum(map(len, waiting))
        last = int(np.searchsorted(ends, have, "right"))
        if last > first:
            ids = np.concatenate(waiting)
            own = documents[first:last]
            n = int(own[:, 2].sum())
            yield pa.array(own[:, 0], pa.int64(), mask=own[:, 1] == 0), ids[:n], own[:, 2]
            waiting, before, first = [ids[n:]], before + n, last


def write_token_files(documents: DataFrame, folder: str, definition: bytes) -> DataFrame:
    """Code every text and write the ids, ``END_ID`` after each document, in
    ascending doc_id order (rows without an id first; rows that share an id
    by text) to files in ``folder``, which all executors must reach.

    ``definition`` is a tokenizers library JSON file.  Null and empty texts
    have only the end id.  Returns the committed list of files: path,
    n_docs, n_ids and start, the number of ids in all files before it.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _task_codes(definition)
        writer, lowest = None, None
        for batch in batches:
            for first, last, ids, counts in codes.texts(batch.column("text")):
                if writer is None:
                    store, top = fs.FileSystem.from_uri(folder)
                    store.create_dir(top, recursive=True)
                    name = f"ids-{uuid.uuid4().hex}.planes"
                    out = store.open_output_stream(f"{top}/{name}")
                    writer, lowest = PlaneWriter(out), batch.column("doc_id")[0]
                ended = np.insert(ids, np.cumsum(counts), END_ID)
                writer.add(batch.column("doc_id").slice(first, last - first), ended, counts + 1)
        if writer is not None:
            n_docs, n_ids = writer.close()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([lowest.as_py()], pa.int64()),
                                              pa.array([n_docs], pa.int64()), pa.array([n_ids], pa.int64())],
                                             ["path", "lowest_id", "n_docs", "n_ids"])

    spark = documents.sparkSession
    written = (id_and_text(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(step, "path string, lowest_id long, n_docs long, n_ids long"))
    written.write.parquet(f"{folder}/files.parquet")
    files = spark.read.parquet(f"{folder}/files.parquet")
    # One row a file: few enough for one task to number.
    before = Window.orderBy(F.asc_nulls_first("lowest_id")).rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it in the
    whole corpus), n_tokens (with the end id) and ids, as little-endian
    unsigned 32-bit integers."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_file(at) as source:
                    for doc_ids, ids, counts in read_planes(source, source.size()):
                        ends = np.concatenate([[0], np.cumsum(counts)])
                        data = pa.Array.from_buffers(pa.large_binary(), len(counts),
                                                     [None, pa.py_buffer((4 * ends).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(ids))])
                        yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + ends[:-1]), pa.array(counts), data.cast(pa.binary())],
                                                         ["doc_id", "start", "n_tokens", "ids"])
                        start += int(ends[-1])
    return (files.select("path", "start").repartition(max(1, files.count()))
            .mapInArrow(step, "doc_id long, start long, n_tokens long, ids binary"))


def read_definition(tokenizer_dir: str | None = None) -> bytes:
    """The tokeniser's JSON file, from ``tokenizer_dir`` or $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as f:
        return f.read()


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table as token files in a new shared folder, read
    them back, and report where each document stands, with a checksum."""
    files = write_token_files(read_table(spark, folder, "documents"), new_work_dir(spark, "token-files"), read_definition())
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
