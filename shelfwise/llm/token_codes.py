"""Token ids in a compact binary format with direct access.

An id is cut into chunks of ``CHUNK_BITS`` bits, the lowest first. Level 0 holds
the first chunk of every token, level 1 the second chunk of those tokens that
have one, and so on. A bitmap on each level marks the tokens that continue, and
a rank directory counts the marks before each block of ``RANK_BLOCK`` bits. Token
``i`` is read by following its rank from level to level; nothing around it is
decoded.

The encoded segments lie in a Parquet table in ascending document order, each a
self-contained byte string of whole documents with the number of tokens before
it, so the segment of any token is found from the table's statistics.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.tables import read
from shelfwise.llm.words import remembered
from shelfwise.session import run_folder
from shelfwise.udfs import ship_by_value

ship_by_value(__name__)

MAGIC = b"DAC1"
CHUNK_BITS = 8
RANK_BLOCK = 512
#: A segment is closed once it holds this many tokens.
SEGMENT_TOKENS = 1 << 16
#: Words whose ids a task remembers, and as many pieces of words.
REMEMBERED_WORDS = 400_000
#: Appended to every document.
END_ID = 2


def encode_segment(ids: np.ndarray) -> bytes:
    """The bytes of a sequence of unsigned 32-bit ids.

    Layout, little-endian: magic, number of levels, then per level its length,
    its chunks (one byte each), its bitmap (least bit first, padded to bytes)
    and the rank directory (one 32-bit count per block).
    """
    levels = []
    rest = np.ascontiguousarray(ids, dtype="<u4")
    while True:
        more = rest >> CHUNK_BITS
        continues = more > 0
        marks = np.add.reduceat(continues, np.arange(0, len(rest), RANK_BLOCK), dtype="<u4") if len(rest) else []
        ranks = np.concatenate([[0], np.cumsum(marks)[:-1]]).astype("<u4") if len(rest) else np.empty(0, "<u4")
        bits = np.packbits(continues, bitorder="little")
        levels.append(
            struct.pack("<I", len(rest)) + rest.astype(np.uint8).tobytes() + bits.tobytes() + ranks.tobytes()
        )
        rest = more[continues]
        if not len(rest):
            return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class Segment:
    """An encoded segment, opened without decoding it."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("these bytes are not a segment of token codes")
        (count,) = struct.unpack_from("<I", data, 4)
        self.levels, at = [], 8
        for _ in range(count):
            (n,) = struct.unpack_from("<I", data, at)
            chunks = np.frombuffer(data, np.uint8, n, at + 4)
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at + 4 + n)
            ranks = np.frombuffer(data, "<u4", -(-n // RANK_BLOCK), at + 4 + n + len(bits))
            self.levels.append((chunks, bits, ranks))
            at += 4 + n + len(bits) + 4 * len(ranks)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """Token ``i``, read from one place on each of its levels."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (CHUNK_BITS * depth)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BLOCK
            before = np.unpackbits(bits[block * RANK_BLOCK // 8 : (i >> 3) + 1], bitorder="little")
            i = int(ranks[block]) + int(before[: i - block * RANK_BLOCK].sum())
        return value

    def decode(self) -> np.ndarray:
        """All ids."""
        values = np.zeros(0, "<u4")
        for chunks, bits, _ in reversed(self.levels):
            higher, values = values, chunks.astype("<u4")
            continues = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            values[continues] |= higher << CHUNK_BITS
        return values


#: Visible characters up to U+017F. They are composed already, and each has one lower-case form (U+0130 has not).
PLAIN = re.compile("[!-~\u00a1-\u012f\u0131-\u017f]+")
#: The pieces that the tokenizer cuts a lower-cased plain word into: endings, runs of letters, single digits and runs of the rest.
LETTERS, DIGITS = "a-z\u00aa\u00b5\u00ba\u00df-\u00f6\u00f8-\u017f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
PIECES = re.compile(f"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[{DIGITS}]|[^{LETTERS}{DIGITS}]+")


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space.

    Words are remembered as the bytes of their ids. A new plain word is cut into
    the tokenizer's own pieces, most of which are known from other words; only new
    pieces go through its model. Other new words go through the whole tokenizer.
    Separator characters that the tokenizer may treat unlike ``str.split`` send
    the whole text through it instead. The strings of special tokens are ordinary
    text here, so no text can forge the end of a document.
    """

    ODD_SEPARATORS = re.compile("[\x1c-\x1f]")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        # the model reads bytes, each written as a character of its own
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.written = {i: "".join(x for x, _ in split(chr(i))) for i in range(0x21, 0x180) if PLAIN.fullmatch(chr(i))}

    def piece(self, piece: str) -> bytes:
        """The ids of a piece, remembered."""
        if len(self.pieces) >= REMEMBERED_WORDS:
            self.pieces.clear()
        found = self.model.tokenize(piece if piece.isascii() else piece.translate(self.written))
        ids = self.pieces[piece] = struct.pack(f"<{len(found)}I", *[token.id for token in found])
        return ids

    def learn(self, words: list[str]) -> None:
        known, pieces, others = self.known, self.pieces, []
        for word in words:
            if PLAIN.fullmatch(word):
                known[word] = b"".join([pieces.get(x) or self.piece(x) for x in PIECES.findall(word.lower())])
            else:
                others.append(word)
        for at in range(0, len(others), 500):
            part = others[at : at + 500]
            encoded = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
            owner = np.array(encoded.word_ids, np.int64)
            ends = np.searchsorted(owner, np.arange(len(part)), side="right") * 4
            start = 0
            for word, end in zip(part, ends.tolist()):
                known[word] = ids[start:end]
                start = end

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if self.ODD_SEPARATORS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.split()
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            new = {w for w in words if w not in self.known}
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known, new = {}, set(words)
            self.learn(list(new))
            return b"".join(map(self.known.__getitem__, words))


SEGMENT_FIELDS = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()),
        ("codes", pa.binary()),
    ]
)
SEGMENTS = "part int, segment int, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, codes binary"


def write_codes(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Encode the texts of ``docs`` (doc_id, text) into segments in ascending doc_id order.

    ``path/segments`` holds the codes and ``path/directory`` the number of
    tokens before each segment. Null ids come first, rows with equal ids in the
    order of their texts' hashes. A null text counts as empty.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"word encoder {zlib.crc32(tokenizer_json.encode())}"
        encoder = remembered(name, lambda: WordEncoder(tokenizer_json))
        part, number = TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()
        doc_ids, ids, held = [], [], 0

        def segment() -> pa.RecordBatch:
            codes = encode_segment(np.frombuffer(b"".join(ids), "<u4"))
            row = (part, number, doc_ids, [len(x) // 4 for x in ids], held, codes)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENT_FIELDS)], schema=SEGMENT_FIELDS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(encoder.encode(text.as_py() or "") + end)
                held += len(ids[-1]) // 4
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    doc_ids, ids, held, number = [], [], 0, number + 1
        if ids:
            yield segment()

    spark = docs.sparkSession
    ordered = (
        docs.select("doc_id", "text")
        .withColumn("_tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "_tie")
        .sortWithinPartitions("doc_id", "_tie")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(f"{path}/segments")
    sizes = spark.read.schema(SEGMENTS).parquet(f"{path}/segments").select("part", "segment", "n_tokens")
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # over one row per written part
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = W.partitionBy("part").orderBy("segment").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.withColumn("_within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    starts.join(parts, "part").select(
        "part", "segment", "n_tokens", (F.col("_before") + F.col("_within")).alias("start")
    ).write.parquet(f"{path}/directory")


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The written segments with the number of tokens before each (``start``)."""
    directory = spark.read.schema("part int, segment int, n_tokens bigint, start bigint").parquet(f"{path}/directory")
    return spark.read.schema(SEGMENTS).parquet(f"{path}/segments").join(directory.drop("n_tokens"), ["part", "segment"])


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The token at a position of the whole sequence, read from its segment alone."""
    directory = spark.read.parquet(f"{path}/directory")
    inside = (F.col("start") <= position) & (position < F.col("start") + F.col("n_tokens"))
    found = directory.filter(inside).head()
    if found is None:
        raise IndexError(position)
    here = (F.col("part") == found.part) & (F.col("segment") == found.segment)
    codes = spark.read.schema(SEGMENTS).parquet(f"{path}/segments").filter(here).select("codes").head().codes
    return Segment(bytes(codes))[position - found.start]


def digest_documents(segments: DataFrame) -> DataFrame:
    """Per document its first position, its number of tokens and the CRC-32 of its ids, decoded from segments."""
    fields = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, lengths, start, codes in zip(*batch.columns):
                lengths = np.array(lengths.as_py(), np.int64)
                ids = memoryview(Segment(codes.as_py()).decode().tobytes())
                ends = np.cumsum(lengths)
                begins = ends - lengths
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip((4 * begins).tolist(), (4 * ends).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids.as_py(), pa.int64()), pa.array(begins + start.as_py()), pa.array(lengths), pa.array(crcs, pa.int64())],
                    schema=fields,
                )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return segments.select("doc_ids", "lengths", "start", "codes").mapInArrow(digests, schema)


def write_document_codes(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the tokens of all documents in the compact format and describe them as read back from it."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    path = run_folder(spark, "document_codes")
    write_codes(read(spark, data_dir, "documents", "doc_id", "text"), (folder / "word_bpe_49k.json").read_text(), path)
    return digest_documents(read_segments(spark, path))
