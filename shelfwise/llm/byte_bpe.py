"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens. The first tier asks a minimal perfect hash over
the vocabulary whether the whole pre-token is one token. The second tier merges
the bytes of the others: the bytes form a linked list, a heap holds the
adjacent pairs that have a rank, and the pair with the lowest rank, the leftmost
first, merges until none is left.

Each task remembers the ids of the pre-tokens it has met, so a frequent one is
looked up once.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import itertools
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import read
from shelfwise.llm.words import remembered
from shelfwise.udfs import ship_by_value

ship_by_value(__name__)

#: How the vocabulary's authors cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens that a task remembers.
REMEMBERED = 800_000


def load_ranks(path: str | Path) -> list[bytes]:
    """The tokens of a rank file in the order of their ids."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("ranks must count up from 0 without gaps")
    return [tokens[i] for i in range(len(tokens))]


class PerfectHash:
    """A minimal perfect hash: n byte strings on n slots.

    Keys fall into small buckets. Each bucket, the largest first, takes the
    first displacement that sends all its keys to free slots. Buckets of one key
    come last and name their slot outright, as a negative number.
    """

    def __init__(self, shift: list[int], slots: list[int]):
        self.shift, self.slots = shift, slots

    @classmethod
    def build(cls, keys: list[bytes]) -> PerfectHash:
        if not keys:
            raise ValueError("a hash needs keys")
        table = cls([0] * (len(keys) // 2 + 1), [-1] * len(keys))
        members: list[list[int]] = [[] for _ in table.shift]
        digests = [table._digest(key) for key in keys]
        for i, (bucket, _, _) in enumerate(digests):
            members[bucket].append(i)
        for bucket in sorted(range(len(members)), key=lambda b: -len(members[b])):
            own = [digests[i][1:] for i in members[bucket]]
            if len(own) == 1:
                break
            for shift in itertools.count():
                places = [table._slot(*halves, shift) for halves in own]
                if len({*places}) == len(own) and all(table.slots[p] < 0 for p in places):
                    break
            table.shift[bucket] = shift
            for i, place in zip(members[bucket], places):
                table.slots[place] = i
        free = (place for place, i in enumerate(table.slots) if i < 0)
        for bucket, own in enumerate(members):
            if len(own) == 1:
                place = next(free)
                table.shift[bucket], table.slots[place] = -1 - place, own[0]
        return table

    def _digest(self, key: bytes) -> tuple[int, int, int]:
        import xxhash

        digest = xxhash.xxh3_128_intdigest(key)
        return (digest & 0xFFFFFFFF) % len(self.shift), digest >> 32 & 0xFFFFFFFFFFFF, digest >> 80

    def _slot(self, first: int, second: int, shift: int) -> int:
        # a multiplicative mix, so that each displacement deals a bucket's keys anew
        return ((first + shift * (2 * second + 1)) * 0x9E3779B97F4A7C15 >> 20) % len(self.slots)

    def find(self, key: bytes) -> int:
        """The position that ``key`` has if it is one of the keys; any position otherwise."""
        bucket, first, second = self._digest(key)
        shift = self.shift[bucket]
        return self.slots[-1 - shift if shift < 0 else self._slot(first, second, shift)]


class ByteBpe:
    """Encodes and decodes with a vocabulary given in rank order."""

    def __init__(self, tokens: list[bytes], table: PerfectHash):
        import regex

        self.tokens = tokens
        self.table = table
        self.ranks = {token: i for i, token in enumerate(tokens)}
        self.cut = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}

    def merge(self, data: bytes) -> list[int]:
        """The ids of a pre-token that is no token itself."""
        rank, n = self.ranks.get, len(data)
        ids = [self.ranks[data[i : i + 1]] for i in range(n)]
        # a node is the position of its first byte; `ends` leads to the next node, `before` to the last
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(data[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, end = heapq.heappop(heap)
            right = ends[i]
            if ids[i] < 0 or right >= n or ends[right] != end:
                continue  # one of the two has merged with another since
            ids[right], ids[i], ends[i] = -1, r, end
            if end < n:
                before[end] = i
                if (new := rank(data[i : ends[end]])) is not None:
                    heapq.heappush(heap, (new, i, ends[end]))
            if (left := before[i]) >= 0 and (new := rank(data[left:end])) is not None:
                heapq.heappush(heap, (new, left, end))
        return [x for x in ids if x >= 0]

    def encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        i = self.table.find(data)
        return np.array([i] if self.tokens[i] == data else self.merge(data), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        pieces = self.cut.findall(text)
        try:
            return b"".join(map(self.known.__getitem__, pieces))
        except KeyError:
            new = {p for p in pieces if p not in self.known}
            if len(self.known) + len(new) > REMEMBERED:
                self.known, new = {}, set(pieces)
            self.known.update((p, self.encode_piece(p)) for p in new)
            return b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, rank_file: str | Path, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the ids of every text as ``ids``, an array of ints. A null text counts as empty."""
    coder = _shared(docs.sparkSession, rank_file)

    @F.arrow_udf("array<int>")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = _opened(coder)
        for batch in texts:
            parts = [bpe.encode(t.as_py() or "") for t in batch]
            ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))

    return docs.withColumn(ids, encoded(F.col(text)))


def _shared(spark: SparkSession, rank_file: str | Path) -> Broadcast:
    """The vocabulary and its hash table, some 50,000 entries, for all tasks."""
    tokens = load_ranks(rank_file)
    table = PerfectHash.build(tokens)
    return spark.sparkContext.broadcast((tokens, table.shift, table.slots))


def _opened(coder: Broadcast) -> ByteBpe:
    tokens, shift, slots = coder.value
    name = f"byte encoder {zlib.crc32(b' '.join(tokens))}"
    return remembered(name, lambda: ByteBpe(tokens, PerfectHash(shift, slots)))


def digest_token_ids(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document (doc_id, text) the digests of its ids and of the bytes that they decode to."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    coder = _shared(spark, folder / "byte_bpe_50k.tiktoken")
    fields = pa.schema(
        [("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _opened(coder)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema=fields)

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(digests, schema)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document and return the digests of both."""
    return digest_token_ids(spark, read(spark, data_dir, "documents", "doc_id", "text"))
