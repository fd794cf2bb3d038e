"""Token ids of a corpus in compressed files that can be read from any position.

The ids of all documents follow each other in ascending doc_id order, in blocks of
``BLOCK`` ids.  A block stores its least id once and every id as the difference to
it, packed at a width that ``PACKED_SHARE`` of the differences fit; the others keep
their upper bits in a list of exceptions.  A file ends with where each block starts,
the documents it holds and how many ids each has, so a reader unpacks only the
blocks it needs:

    magic | blocks | block starts, ids per document, doc_ids, which doc_ids are known | footer

A block is its minimum, number of exceptions and width, then the packed ids, the
places of the exceptions and their upper bits.  All numbers are little-endian.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.common import release_memory, settle
from tideline.llm.packing import END_ID, WordTokenizer
from tideline.llm.terms import ASCII_LETTERS, text_parts
from tideline.session import ensure_checkpoint_dir
from tideline.sources.tables import read_table

BLOCK = 4096
LANES = BLOCK // 32  # ids are packed side by side in so many columns of 32
PACKED_SHARE = 0.98
IDS_AT_ONCE = 1 << 20
MAGIC = b"TLTOKEN1"
BLOCK_HEAD = struct.Struct("<IHH")  # minimum, exceptions, width
FOOTER = "<QQQ8s"  # blocks, documents, ids, magic
WHOLE_WIDTH = 32
SPACE = "\u0120"  # how the vocabulary writes a space

# whole characters that surely are no white space, by first byte; all later bytes of a character count as unsure
SOLID = np.isin(np.arange(256), [*range(33, 127), *range(0xC3, 0xE0)])
# letters, digits and punctuation, less the bar of special tokens; 0 is anything else
KIND = np.select([ASCII_LETTERS, np.isin(np.arange(256), range(48, 58)), np.isin(np.arange(256), [*range(33, 124), 125, 126])], [1, 2, 3], 0).astype(np.uint8)
ONE_KIND = re.compile(r" ?(?:[A-Za-z]+|[0-9]+|[!-/:-@\[-`{}~]+)")


class ByteTokenizer(WordTokenizer):
    """Token ids of many texts for byte-level tokenizers, which keep white space and case.

    Texts are cut only where the tokenizer cuts in any case: before the space that
    leads a word, between letters, digits and punctuation, and after a single line feed.
    """

    mark_text = between = "<|endoftext|>"

    def groups(self, words: list[str]) -> list[list[str]]:
        """Words of one kind of character first: the tokenizer's rules cut them no further, so they go straight to its model."""
        whole = list(map(ONE_KIND.fullmatch, words))
        return [[w for w, m in zip(words, whole) if m], *super().groups([w for w, m in zip(words, whole) if not m])]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not ONE_KIND.fullmatch(words[0]):
            return super()._encode(words)
        tokenize = self.tokenizer.model.tokenize
        parts = [[t.id for t in tokenize(w.replace(" ", SPACE))] for w in words]
        return np.fromiter(chain.from_iterable(parts), np.uint32), np.fromiter(map(len, parts), np.int64, len(parts))

    def split(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        around = np.concatenate([[32, 32], data, [32]]).astype(np.uint8)
        two_before, before, after = around[:-3], around[1:-2], around[3:]
        ascii_before = SOLID[before] & (before < 0x80)
        solid_before = ascii_before | (before >= 0x80) & (two_before >= 0xC3) & (two_before < 0xE0)
        # within a run of white space only its last space leads a word; "<" may begin a special token
        cut = (data == 32) & (solid_before | SOLID[after] & (after != 60))
        kind, kind_before = KIND[data], KIND[before]
        cut |= (kind * kind_before > 0) & (kind != kind_before) & ((before != 39) | (kind != 1))  # an apostrophe may begin "'s"
        cut |= (kind > 0) & (before == 10) & SOLID[two_before] & (two_before < 0x80)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data))
        return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(starts, offsets)), words)


@lru_cache(maxsize=1)
def byte_tokenizer(path: str, end_id: int) -> ByteTokenizer:
    return ByteTokenizer(path, end_id)


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` numbers below ``2 ** width`` as rows of ``width * LANES`` 32-bit words."""
    values = values.reshape(len(values), 32, LANES)
    out = np.zeros((len(values), width, LANES), np.uint32)
    for i in range(32 if width else 0):
        word, shift = divmod(i * width, 32)
        out[:, word] |= values[:, i] << np.uint32(shift)
        if shift + width > 32:
            out[:, word + 1] |= values[:, i] >> np.uint32(32 - shift)
    return out.reshape(len(values), -1)


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack``."""
    words = words.reshape(len(words), width, LANES)
    out = np.zeros((len(words), 32, LANES), np.uint32)
    for i in range(32 if width else 0):
        word, shift = divmod(i * width, 32)
        out[:, i] = words[:, word] >> np.uint32(shift)
        if shift + width > 32:
            out[:, i] |= words[:, word + 1] << np.uint32(32 - shift)
    return out.reshape(len(words), -1) & np.uint32((1 << width) - 1)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Blocks of ``ids``, whose number is a multiple of ``BLOCK``."""
    ids = ids.reshape(-1, BLOCK).astype(np.uint32)
    lowest = ids.min(axis=1)
    rest = ids - lowest[:, None]
    place = int(PACKED_SHARE * (BLOCK - 1))
    widths = np.searchsorted(1 << np.arange(WHOLE_WIDTH, dtype=np.int64), np.partition(rest, place, axis=1)[:, place].astype(np.int64), "right")
    blocks = [b""] * len(ids)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        packed = pack(rest[rows] & np.uint32((1 << width) - 1), width)
        upper = (rest[rows].astype(np.uint64) >> np.uint64(width)).astype(np.uint32)
        for row, words, high in zip(rows.tolist(), packed, upper):
            odd = np.flatnonzero(high)
            blocks[row] = b"".join([BLOCK_HEAD.pack(lowest[row], len(odd), width), words.astype("<u4").tobytes(),
                                    odd.astype("<u2").tobytes(), high[odd].astype("<u4").tobytes()])
    return blocks


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Ids of the blocks that begin at ``starts`` in ``data``."""
    heads = [BLOCK_HEAD.unpack_from(data, s) for s in starts.tolist()]
    out = np.empty((len(heads), BLOCK), np.uint32)
    for width in {h[2] for h in heads}:
        rows = [i for i, h in enumerate(heads) if h[2] == width]
        words = np.stack([np.frombuffer(data, "<u4", width * LANES, int(starts[i]) + BLOCK_HEAD.size) for i in rows])
        out[rows] = unpack(words, width)
    for row, start, (lowest, odd, width) in zip(out, starts.tolist(), heads):
        if odd:
            at = start + BLOCK_HEAD.size + 4 * width * LANES
            row[np.frombuffer(data, "<u2", odd, at)] |= np.frombuffer(data, "<u4", odd, at + 2 * odd) << np.uint32(width)
        row += np.uint32(lowest)
    return out.reshape(-1)


class TokenFile:
    """Reads ids from anywhere in a token file; only the index stays in memory."""

    def __init__(self, stream: pa.NativeFile):
        self.stream, size = stream, stream.size()
        stream.seek(size - struct.calcsize(FOOTER))
        blocks, documents, self.ids, magic = struct.unpack(FOOTER, stream.read(struct.calcsize(FOOTER)))
        if magic != MAGIC:
            raise ValueError("not a token file, or one that was cut short")
        tail = 8 * (blocks + 1) + 17 * documents
        stream.seek(size - struct.calcsize(FOOTER) - tail)
        index = stream.read(tail)
        self.starts = np.frombuffer(index, "<u8", blocks + 1).astype(np.int64)
        lengths = np.frombuffer(index, "<u8", documents, 8 * (blocks + 1)).astype(np.int64)
        self.ends = np.cumsum(lengths)  # of the documents, in ids
        self.doc_ids = np.frombuffer(index, "<i8", documents, 8 * (blocks + 1 + documents))
        self.known = np.frombuffer(index, "?", documents, 8 * (blocks + 1 + 2 * documents))

    def read(self, first: int, last: int) -> np.ndarray:
        """Ids from position ``first`` up to ``last``."""
        if last <= first:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK, -(-last // BLOCK)
        self.stream.seek(int(self.starts[a]))
        data = self.stream.read(int(self.starts[b] - self.starts[a]))
        return decode_blocks(data, self.starts[a:b] - self.starts[a])[first - a * BLOCK:last - a * BLOCK]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of ``docs`` (doc_id, text) below ``folder``; returns the files as (path, first, documents, ids).

    Documents lie in ascending doc_id order, those without one last and repeated ids
    by their text; ``first`` is the number of ids in all earlier files.  A null text
    is empty, so it has the end id only.  ``folder`` is a path or URI that every
    executor reaches.  Each attempt of a task writes a file of its own and only
    those of successful attempts are returned.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_path, end_id)
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        task = TaskContext.get()
        name = f"{base}/ids-{task.partitionId():05d}-{task.taskAttemptId()}.tokens"
        starts, lengths, doc_ids, known, waiting = [len(MAGIC)], [], [], [], np.zeros(0, np.uint32)
        with store.open_output_stream(name, compression=None) as out:
            def add(ids: np.ndarray) -> None:
                for block in encode_blocks(ids) if len(ids) else []:
                    out.write(block)
                    starts.append(starts[-1] + len(block))

            out.write(MAGIC)
            for part in text_parts(batches):
                ids, offsets = tokenizer.encode(part["text"])
                lengths.append(np.diff(offsets))
                known.append(part["doc_id"].is_valid().to_numpy(zero_copy_only=False))
                doc_ids.append(part["doc_id"].fill_null(0).to_numpy())
                waiting = np.concatenate([waiting, ids])
                full = len(waiting) // BLOCK * BLOCK
                add(waiting[:full])
                waiting = waiting[full:]
            if len(waiting):
                add(np.pad(waiting, (0, BLOCK - len(waiting)), "edge"))
            tokenizer.forget()
            release_memory()
            lengths, doc_ids, known = (np.concatenate(x or [np.zeros(0, int)]) for x in (lengths, doc_ids, known))
            total = int(lengths.sum())
            for column, kind in ((np.array(starts), "<u8"), (lengths, "<u8"), (doc_ids, "<i8"), (known, "?")):
                out.write(column.astype(kind).tobytes())
            out.write(struct.pack(FOOTER, len(starts) - 1, len(lengths), total, MAGIC))
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "path": [name], "documents": [len(lengths)], "ids": [total]})

    ordered = docs.select("doc_id", "text").orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    files = settle(ordered.mapInArrow(write, "part long, path string, documents long, ids long")).where("documents > 0")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("first"), "documents", "ids")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of ``files`` (path, first): doc_id, start and ids.

    ``start`` is the number of ids before the document and ``ids`` holds its ids as
    little-endian 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path, first in ((p, f) for b in batches for p, f in zip(b["path"].to_pylist(), b["first"].to_pylist())):
            with store.open_input_file(path) as stream:
                file = TokenFile(stream)
                at = 0
                while at < len(file.ends):
                    begin = int(file.ends[at - 1]) if at else 0
                    to = max(at + 1, int(np.searchsorted(file.ends, begin + IDS_AT_ONCE, "right")))
                    ends = file.ends[at:to] - begin
                    ids = file.read(begin, begin + int(ends[-1])).astype("<u4")
                    bounds = np.concatenate([[0], ends])
                    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), to - at, [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[at:to], mask=~file.known[at:to]), pa.array(first + begin + bounds[:-1]), column.cast(pa.binary())],
                        names=["doc_id", "start", "ids"])
                    at = to

    spread = files.select("path", "first").repartitionByRange(max(1, files.count()), "first")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")


def default_byte_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Position, number and checksum of every document's ids, read back from token files in the session's shared folder."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    files = write_token_files(read_table(spark, root, "documents", ["doc_id", "text"]), folder, default_byte_tokenizer())
    tokens = F.octet_length("ids") / 4
    return read_token_files(files, folder).select("doc_id", "start", tokens.cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
