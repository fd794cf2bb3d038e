"""Packing of tokenised documents into fixed training windows.

Every document is tokenised and closed with an end id.  Overlong documents are
first cut into full windows; what remains of each is a piece shorter than a
window.  The pieces are dealt evenly into shards, and each shard packs its own
by best fit, longest first: a segment tree over the remaining capacities finds
the tightest open window that still holds a piece.  A shard leaves at most a
few windows partly filled, so padding stays small however many shards there are.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import release_memory, row_ranges, settle
from tideline.sources.tables import read_table

WINDOW = 4096
END_ID = 2
SHARD_PIECES = 50_000
CACHED_WORDS = 250_000  # words whose ids a worker remembers before it starts afresh
BYTES_AT_ONCE = 2_000_000  # of text that a task tokenises in one go
MARK = "\x1e"  # set between words that are encoded in one go
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """Token ids of many texts at once, encoding every distinct word only once.

    For tokenizers that drop white space and never join text across it: the
    ids of a text are then those of its words, one after the other.
    """

    mark_text, between = MARK, f" {MARK} "

    def __init__(self, path: str, end_id: int = END_ID):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        self.mark = self.tokenizer.encode(self.mark_text, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        """Start with an empty word cache; row 0 stands for the end of a text."""
        self.rows: dict[str, int] = {"": 1}
        self.ids, self.starts = np.array([self.end_id], np.uint32), np.array([0, 1, 1], np.int64)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row and the number each has."""
        own = [self.mark_text in w for w in words]
        if any(own) or len(self.mark) != 1:
            parts = [self.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
            return np.array([i for p in parts for i in p], np.uint32), np.array([len(p) for p in parts])
        text = self.between.join(words)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(ids == self.mark[0])
        return ids[ids != self.mark[0]], np.diff(marks, prepend=-1, append=len(ids)) - 1

    def groups(self, words: list[str]) -> list[list[str]]:
        """``words`` in groups that are each encoded in one way."""
        marked = [w for w in words if self.mark_text in w]
        return [marked, [w for w in words if self.mark_text not in w] if marked else words]

    def _learn(self, words: list[str]) -> None:
        groups = [g for g in self.groups(words) if g]
        first = len(self.starts) - 1
        self.rows.update(zip(chain.from_iterable(groups), range(first, first + len(words))))
        parts, sizes = zip(*map(self._encode, groups))
        ends = self.starts[-1] + np.cumsum(np.concatenate(sizes))
        self.ids, self.starts = np.concatenate([self.ids, *parts]), np.concatenate([self.starts, ends])

    def split(self, texts: pa.Array) -> pa.Array:
        """A list of words for every text."""
        # lower case and a gap before punctuation make words repeat more and change no id; texts that may
        # hold special tokens, written <|name|>, stay as they are
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), "([a-z])([.,;:!?])", r"\1 \2")
        return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, plain))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by the end id, and the offsets where texts start and end."""
        if len(self.rows) > CACHED_WORDS:
            self.forget()
        split = self.split(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in distinct if w not in self.rows]
        if new:
            self._learn(new)
        row_of = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        closes = np.cumsum(per_text)
        rows = row_of[words.indices.to_numpy()] if len(distinct) else np.zeros(0, np.int64)
        rows = np.insert(rows, closes, 0)
        lengths = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[rows] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.concatenate([[0], ends[closes + np.arange(len(closes))]])


@lru_cache(maxsize=2)
def word_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """The tokenizer of this worker process, with the words it has met so far."""
    return WordTokenizer(path, end_id)


def cut_pieces(ids: np.ndarray, window: int = WINDOW) -> Iterator[tuple[int, np.ndarray]]:
    """(start, ids) of the full windows of a document and of the rest."""
    for start in range(0, len(ids), window):
        yield start, ids[start:start + window]


def document_pieces(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID,
                    with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``window`` ids of every row of ``docs`` (doc_id, text); null texts hold the end id only.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit numbers;
    ``with_ids`` adds the ids themselves.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path, end_id)
        for whole in batches:
            sizes = pc.fill_null(pc.binary_length(whole["text"]), 0).to_numpy(zero_copy_only=False)
            for first, last in row_ranges(sizes, BYTES_AT_ONCE):
                batch = whole.slice(first, last - first)
                ids, offsets = tokenizer.encode(batch["text"])
                out = {n: [] for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids")}
                for doc_id, a, b in zip(batch["doc_id"].to_pylist(), offsets[:-1], offsets[1:]):
                    for start, piece in cut_pieces(ids[a:b], window):
                        row = (doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), int(b - a),
                               piece.astype(np.int32) if with_ids else None)
                        for values, value in zip(out.values(), row):
                            values.append(value)
                arrays = [pa.array(out[n], pa.int64()) for n in list(out)[:5]]
                if with_ids:
                    arrays.append(pa.array(out["ids"], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names=list(out)[:len(arrays)])
        tokenizer.forget()
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES + (", ids array<int>" if with_ids else ""))


class OpenWindows:
    """Open windows by remaining capacity, in a segment tree that counts them."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, number: int) -> None:
        self.windows[capacity].append(number)
        node = self.size + capacity
        while node:
            self.count[node] += 1
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, number) of the window with the least capacity of at least ``need``."""
        node = self.size + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.count[2 * node])
        capacity = node - self.size
        while node:
            self.count[node] -= 1
            node >>= 1
        return capacity, self.windows[capacity].pop()


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of every piece, packed longest first into the tightest open window."""
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_, opened = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = open_.take_tightest(need) if need < window else None
        capacity, number = found or (window, opened)
        opened += found is None
        numbers[i], offsets[i] = number, window - capacity
        if capacity > need:
            open_.add(capacity - need, number)
    return numbers, offsets


def place_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` (piece, length, ...) with sequence_id and offset.

    ``piece`` numbers the pieces; dealing by it keeps the shards equal in size.
    """
    shards = max(1, -(-pieces.count() // SHARD_PIECES))
    schema = pieces.schema.simpleString()[7:-1] + ",sequence_id:bigint,offset:bigint"

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        shard = table["_shard"][0].as_py()
        numbers, offsets = best_fit(table["length"].to_numpy(), window)
        table = table.drop_columns(["_shard"])
        return table.append_column("sequence_id", pa.array(numbers + (shard << 32))).append_column("offset", pa.array(offsets))

    # piece numbers keep the partition in their upper bits, so the shard comes from their hash
    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64("piece"), F.lit(shards)))
    return dealt.groupBy("_shard").applyInArrow(pack, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence, at which offset.

    Repeated rows are packed like different documents.  Sequences are filled
    from offset 0 without gaps; what is missing at their end is padding.
    """
    pieces = document_pieces(docs, tokenizer_path, window, end_id).withColumn("piece", F.monotonically_increasing_id())
    return place_pieces(settle(pieces), window).drop("piece")


def packed_sequences(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The sequences themselves: sequence_id, their ids in order and the documents they come from."""
    pieces = settle(document_pieces(docs, tokenizer_path, window, end_id, with_ids=True)
                    .withColumn("piece", F.monotonically_increasing_id()))
    placed = place_pieces(pieces.select("piece", "length"), window).drop("length")
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (pieces.join(placed, "piece").groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")))


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Packing of all documents into windows of 4096 ids."""
    return pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]), default_tokenizer())
