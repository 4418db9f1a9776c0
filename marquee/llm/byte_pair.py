"""Byte-level byte-pair encoding and decoding with a public rank file.

Each task gathers the distinct pieces of its texts and replays the merges
over all of them together: an index from token pair to the places where it
stands gives, in rank order, every place of the next merge at once, and a
merge touches only the neighbours of the merged pair.  Texts are put
together from their pieces.  Nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, read_table
from marquee.llm.text_arrays import list_array, spread
from marquee.llm.unit_codes import PieceCodes

# The split pattern published with the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"

_NONE = np.int64(1 << 40)


class Merges:
    """Ranks of all tokens, and of every pair of tokens that makes one."""

    def __init__(self, lines: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}
        pairs = [((self.ranks[t[:k]] << 32) | self.ranks[t[k:]], rank)
                 for t, rank in self.ranks.items() for k in range(1, len(t)) if t[:k] in self.ranks and t[k:] in self.ranks]
        keys, merged = np.array(pairs, np.int64).reshape(-1, 2).T
        order = np.argsort(keys)
        self.keys, self.merged = keys[order], merged[order]
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_length = np.array([len(t) for t in tokens])
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.split = regex.compile(SPLIT)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's token, _NONE where there is none."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], _NONE)

    def one_by_one(self, piece: bytes) -> list[int]:
        """The ids of one piece: always the lowest-ranked pair, the leftmost
        first."""
        parts = [piece[k:k + 1] for k in range(len(piece))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(a + b, _NONE), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NONE:
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [self.ranks[p] for p in parts]

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, end to end, and how many each has."""
        length = np.array([len(p) for p in pieces], np.int64)
        token = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(token)
        ends = np.cumsum(length)
        piece = np.repeat(np.arange(len(pieces)), length)
        # Neighbours; n stands for none.
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends[length > 0] - 1] = n
        before[(ends - length)[length > 0]] = n
        token = np.append(token, -1)
        pair = np.full(n + 1, _NONE)
        inner = np.flatnonzero(after[:n] < n)
        pair[inner] = self.rank(token[inner], token[after[inner]])
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(at: np.ndarray) -> None:
            ranks = pair[at]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(at)]
            for a, b, rank in zip(bounds, bounds[1:], ranks[bounds[:-1]].tolist()):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(waiting, rank)
                places[rank].append(at[a:b])

        if len(found := inner[pair[inner] < _NONE]):
            add(found)
        alive = np.ones(n + 1, bool)
        again: set[int] = set()
        while waiting:
            rank = heapq.heappop(waiting)
            lists = places.pop(rank)
            left = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            left = left[pair[left] == rank]
            if not len(left):
                continue
            if (pair[after[left]] == rank).any():
                left = _apart(left, after)
            right = after[left]
            follow = after[right]
            token[left], after[left], before[follow] = rank, follow, left
            alive[right], pair[right] = False, _NONE
            touched = np.unique(np.concatenate([left, before[left]]))
            touched = touched[touched < n]
            pair[touched] = np.where(after[touched] < n, self.rank(token[touched], token[after[touched]]), _NONE)
            new = touched[pair[touched] < _NONE]
            if len(new):
                if len(left) > 1 and (early := new[pair[new] < rank]).size:
                    # A new pair goes before this merge's further places.
                    who, many = np.unique(piece[left], return_counts=True)
                    again.update(np.intersect1d(piece[early], who[many > 1]).tolist())
                add(new)
        ids, count = token[:n][alive[:n]], np.bincount(piece[alive[:n]], minlength=len(pieces))
        if again:
            parts = np.split(ids, np.cumsum(count)[:-1])
            for k in again:
                parts[k] = np.array(self.one_by_one(pieces[k]), np.int64)
                count[k] = len(parts[k])
            ids = np.concatenate(parts)
        return ids, count

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Split texts by the pattern and code their distinct pieces."""
        number: dict[str, int] = {}
        parts, many = [], []
        for text in texts:
            found = self.split.findall(text.decode())
            many.append(len(found))
            parts += [number.setdefault(x, len(number)) for x in found]
        pieces = [x.encode() for x in number]
        whole = np.array([self.ranks.get(x, -1) for x in pieces], np.int64)
        rest = np.flatnonzero(whole < 0)
        ids, count = self.replay([pieces[k] for k in rest]) if len(rest) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        # A piece that is a token has its id, after those of the others.
        start, size = np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
        start[rest], size[rest] = np.cumsum(count) - count, count
        start[whole >= 0] = len(ids) + np.arange(len(pieces) - len(rest))
        ids = np.concatenate([ids, whole[whole >= 0]])
        parts = np.array(parts, np.int64)
        sizes = size[parts]
        before = np.concatenate([[0], np.cumsum(sizes)])
        of_text = np.concatenate([[0], np.cumsum(many)]).astype(np.int64)
        return ids[spread(start[parts], sizes)], np.diff(before[of_text])


def _apart(left: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that share a token, as in "aaa", every other one from the
    left."""
    linked = np.concatenate([[False], after[left[:-1]] == left[1:]])
    run_start = np.flatnonzero(~linked)
    place = np.arange(len(left)) - np.repeat(run_start, np.diff(np.append(run_start, len(left))))
    return left[place % 2 == 0]


@lru_cache(maxsize=1)
def _task_codes(lines: bytes) -> tuple[Merges, PieceCodes]:
    merges = Merges(lines)
    return merges, PieceCodes(merges.encode)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file's lines, from ``tokenizer_dir`` or $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of every text: doc_id, ids (array<int>), one row for each
    row of ``documents``.

    ``ranks`` holds the lines of a rank file (under a megabyte).  A null or
    empty text has no ids.  Ids are those that the tiktoken library gives
    with the same ranks and split pattern, without special tokens.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, codes = _task_codes(ranks)
        for batch in batches:
            for first, last, ids, count in codes.texts(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first),
                                                  list_array(ids, count, pa.int32())], ["doc_id", "ids"])
    return id_and_text(documents).mapInArrow(step, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """The bytes that ids stand for: doc_id, ids, decoded (binary); a null
    list of ids has no bytes."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, _ = _task_codes(ranks)
        for batch in batches:
            lists = batch.column("ids")
            for first in range(0, len(lists), 256):
                some = lists.slice(first, 256)
                ids = some.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                count = np.array(some.value_lengths().fill_null(0), np.int64)
                length = merges.token_length[ids]
                data = merges.token_bytes[spread(merges.token_start[ids], length)]
                ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(count)])]
                decoded = pa.Array.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, 256), some, decoded.cast(pa.binary())],
                                                 ["doc_id", "ids", "decoded"])
    return tokens.select("doc_id", "ids").mapInArrow(step, "doc_id long, ids array<int>, decoded binary")


def token_digests(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode; per document the number of ids and digests of the
    ids and of the decoded bytes, which tell whether two runs or two
    tokenisers agree without storing the ids."""
    return decode(encode(documents, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of every text in the documents table."""
    return token_digests(read_table(spark, folder, "documents"), read_ranks())
