"""Token ids of a corpus as Parquet files that can be read in part.

Documents lie in ascending id order over the files and within them. The token
column is a dictionary-encoded list, while ids and counts are delta-encoded.
Row groups and pages are kept small, and their min/max indexes let a reader
fetch a few documents' tokens, or all documents' metadata, without the rest.
"""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from itertools import chain
from types import ModuleType
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biomecast.llm.common import gather_ragged, read_table, text_slices
from biomecast.session import scratch_path

PARQUET_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where no dictionary is used
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}
# How word_bpe_49k.json splits a lower-case text in NFC; what lies between the matches is white space.
WORD_PIECES = r"('s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}\p{Z}\x{09}-\x{0D}\x{85}]+)"
MAX_KNOWN = 1_000_000  # pieces remembered by a Python worker, about 200 MB
SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>"


class Ragged(NamedTuple):
    """Lists of ids laid end to end, and where each starts (with the total at the end)."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Ragged:
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)]).astype(np.int64)
        return cls(np.fromiter(chain.from_iterable(lists), dtype=np.int32, count=int(offsets[-1])), offsets)

    def joined(self, index: np.ndarray, bounds: np.ndarray) -> Ragged:
        """New lists, each made of the lists ``index[bounds[i]:bounds[i + 1]]``."""
        ends = np.concatenate([[0], np.cumsum(np.diff(self.offsets)[index])])
        return Ragged(gather_ragged(self.ids, self.offsets, index), ends[bounds])


class Encoder:
    """Encodes texts with a tokenizer.

    With ``pieces``, the pattern by which the tokenizer splits a text, every
    distinct piece is encoded once and remembered. That is right for tokenizers
    that bring texts to NFC and lower case and encode each piece on its own.
    Texts that hold a special token as plain letters are encoded whole, as the
    tokenizer looks for such tokens before it splits a text.
    """

    def __init__(self, tokenizer, pieces: str | None = None):
        self.tokenizer, self.pieces = tokenizer, pieces
        self.special = [] if tokenizer.encode_special_tokens else [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.row: dict[str, int] = {}
        self.known = Ragged.of([])

    def encode(self, texts: list[str]) -> Ragged:
        return Ragged.of([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def rows(self, pieces: list[str]) -> np.ndarray:
        """Where ``known`` holds each of the distinct ``pieces``."""
        new = [p for p in pieces if p not in self.row]
        if len(self.row) + len(new) > MAX_KNOWN:
            self.forget()
            new = pieces
        ids, offsets = self.encode(new)
        self.row.update(zip(new, range(len(self.row), len(self.row) + len(new))))
        self.known = Ragged(np.concatenate([self.known.ids, ids]),
                            np.concatenate([self.known.offsets, self.known.offsets[-1] + offsets[1:]]))
        return np.fromiter(map(self.row.__getitem__, pieces), dtype=np.int64, count=len(pieces))

    def __call__(self, texts: pa.Array) -> Ragged:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        if self.pieces is None:
            return self.encode(texts.to_pylist())
        whole = np.zeros(len(texts), dtype=bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self.by_pieces(texts)
        apart = self.encode(texts.filter(pa.array(whole)).to_pylist())
        rest = self.by_pieces(pc.if_else(pa.array(whole), "", texts))
        both = Ragged(np.concatenate([rest.ids, apart.ids]), np.concatenate([rest.offsets, rest.offsets[-1] + apart.offsets[1:]]))
        return both.joined(np.where(whole, len(texts) - 1 + np.cumsum(whole), np.arange(len(texts))), np.arange(len(texts) + 1))

    def by_pieces(self, texts: pa.Array) -> Ragged:
        words, word, text_bounds = distinct_parts(pc.ascii_lower(texts))
        # In a word that is not all ASCII, letters take up their accents before the split, and the one letter whose
        # lower case is a letter and a mark is written so, as a mark is a piece of its own. Letters alone are one piece.
        mixed = pc.invert(pc.utf8_is_alpha(words))
        accented = pc.and_not(mixed, pc.string_is_ascii(words))
        composed = [normalize("NFC", w).replace("\u0130", "i\u0307") for w in words.filter(accented).to_pylist()]
        words = pc.replace_with_mask(words, accented, pa.array(composed, pa.string()))
        split = pc.replace_substring_regex(words.filter(mixed), self.pieces, r"\1 ")
        pieces, piece, word_bounds = distinct_parts(pc.replace_with_mask(words, mixed, split))
        rows = self.rows(pieces.to_numpy(zero_copy_only=False).tolist())  # far faster than to_pylist
        return self.known.joined(rows[piece], word_bounds).joined(word, text_bounds)


def worker_encoder(tokenizer_file: str, pieces: str | None, special_tokens: bool) -> Encoder:
    """The encoder of this Python worker, which its later tasks use again with all it remembers.

    Spark reuses its workers, but they receive this package anew with every
    task. So the encoder is kept in a module of its own.
    """
    kept = sys.modules.setdefault("biomecast_worker_encoders", ModuleType("biomecast_worker_encoders")).__dict__
    key = f"{tokenizer_file} {pieces} {special_tokens}"
    if key not in kept:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = not special_tokens
        kept[key] = Encoder(tokenizer, pieces)
    return kept[key]


def distinct_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct parts between white space, the number of each part in order, and where each text's parts start."""
    parts = pc.ascii_split_whitespace(texts)
    coded = parts.flatten().dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), parts.offsets.to_numpy() - parts.offsets[0].as_py()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      pieces: str | None = None, special_tokens: bool = True) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) into token files under ``path``.

    A null text counts as empty and gives only the end id. Repeated ids are
    all kept, ordered by their text. An empty table gives empty files.
    ``pieces`` speeds up tokenizers that split texts by it (see ``Encoder``).
    A special token written out in a text becomes that token, as the tokenizer
    does by default; without ``special_tokens`` it is read as plain letters.
    ``path/tokens`` holds the ids; ``path/shards`` the first token position of each file.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file, pieces, special_tokens)
        shard, start = TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "text"):
            ids, offsets = encoder(batch.column("text"))
            n = len(batch)
            ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(n + 1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.full(n, shard, np.int32)), pa.array(start + offsets[:-1]),
                pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids)),
            ], names=["doc_id", "shard", "shard_start", "n_tokens", "tokens"])
            start += int(offsets[-1])

    spark = docs.sparkSession
    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(encode, SCHEMA).write.options(**PARQUET_OPTIONS).parquet(f"{path}/tokens")
    # One row per file: the running total over them is small however large the corpus is.
    sizes = (spark.read.schema(SCHEMA).parquet(f"{path}/tokens")
                  .groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens")))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.withColumn("first_token", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)))
          .coalesce(1).write.parquet(f"{path}/shards"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path``: doc_id, start (ids of all documents before it), n_tokens, tokens.

    Filters on ``doc_id`` and unselected columns are pruned in the scan.
    """
    shards = spark.read.schema("shard int, shard_tokens long, first_token long").parquet(f"{path}/shards")
    return (spark.read.schema(SCHEMA).parquet(f"{path}/tokens").join(shards, "shard")
                 .select("doc_id", (F.col("first_token") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by the CRC-32 of its ids as little-endian 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            values, at = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            crc = [zlib.crc32(values[lo:hi]) for lo, hi in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str, docs: DataFrame | None = None,
                    tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and describe each document as read back from them."""
    docs = read_table(spark, folder, "documents") if docs is None else docs
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, path, tokenizer, end_id=2, pieces=WORD_PIECES)
    return with_checksum(read_token_files(spark, path))
