"""BPE encoding and decoding of whole corpora through a distinct-word table.

1. Documents are split into words in blocks of a bounded number of words.  A
   block keeps its distinct words once and each document as positions in that
   list.
2. The blocks' word lists meet by word hash.  Each distinct word of the corpus
   is encoded once there.
3. The ids return to the blocks, where their piece texts are looked up by id and
   every document is put together by position.

Only word lists, their ids and compressed positions are shuffled, never texts.
A block is known by its task and number, so the documents must come in the same
order when a lost task runs again: from a table, not straight from a shuffle.
Null texts count as empty, repeated rows and null ids each keep their own output
row, an empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from compclose.llm.word_tokens import REMEMBERED_WORDS, word_encoder

#: Words after which a block is closed; a longer document is a block of its own.
BLOCK_WORDS = 2_000_000

# A block's own row has its documents and positions, the others a word list or its ids.
_DOCS = "block bigint, doc_ids array<string>, sizes array<bigint>, positions binary, ranks binary"
_WORDS = f"{_DOCS}, place bigint, words binary"
_ENCODED = f"{_DOCS}, ids binary, id_counts binary"
_DOCUMENTS = "doc_id string, n_tokens bigint, ids binary, decoded binary"


def _compressed(data: bytes) -> bytes:
    return zstandard.compress(data, 12)


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed unsigned integers, bytes of equal weight together."""
    return _compressed(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _split_into_blocks(n_buckets: int, block_words: int):
    def close(block: int, docs: list, sizes: list, places: list, index: dict[bytes, int]) -> pd.DataFrame:
        words, at = list(index), np.concatenate(places)
        # Frequent words first: their positions are small numbers and compress well.
        order = np.argsort(-np.bincount(at, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        bucket = np.fromiter((zlib.crc32(words[i]) % n_buckets for i in order), np.int64, len(words))
        ranks = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[ranks], prepend=-1, append=-1))
        rows = [(block, docs, sizes, _pack(rank[at]), None, n_buckets + block, None)]
        rows += [
            (block, None, None, None, _pack(np.diff(ranks[a:b], prepend=0)), int(bucket[ranks[a]]),
             _compressed(b" ".join(words[i] for i in order[ranks[a:b]])))
            for a, b in zip(edges[:-1], edges[1:])
        ]
        names = ["block", "doc_ids", "sizes", "positions", "ranks", "place", "words"]
        return pd.DataFrame(rows, columns=names, dtype=object)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId() << 32
        docs, sizes, places, index, held = [], [], [], {}, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = text.split()
                docs.append(doc_id)
                sizes.append(len(words))
                places.append(np.fromiter(
                    (index.setdefault(w, len(index)) for w in words), np.uint32, len(words)))
                held += len(words)
                if held >= block_words:
                    yield close(block, docs, sizes, places, index)
                    block += 1
                    docs, sizes, places, index, held = [], [], [], {}, 0
        if docs:
            yield close(block, docs, sizes, places, index)

    return split


def _encode_words(definition: str):
    """Turn word lists into ids; the blocks' own rows pass through."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, table = word_encoder(definition), {}
        for batch in batches:
            ids, counts = [], []
            for words in batch["words"]:
                if words is None:
                    ids.append(None)
                    counts.append(None)
                    continue
                own = []
                for word in zstandard.decompress(words).split(b" "):
                    found = table.get(word)
                    if found is None:
                        found = table[word] = encoder.ids(word)
                    own.append(found)
                ids.append(_pack(np.frombuffer(b"".join(own), "<u4")))
                counts.append(_pack(np.fromiter(map(len, own), np.int64, len(own)) // 4))
                if len(table) > REMEMBERED_WORDS:
                    table.clear()
            yield batch.drop(columns=["place", "words"]).assign(
                ids=pd.Series(ids, batch.index, object), id_counts=pd.Series(counts, batch.index, object))

    return encode


def _assemble(definition: str):
    def assemble(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = word_encoder(definition).pieces()
        own_row = rows["positions"].notna()
        block, encoded = rows[own_row].iloc[0], rows[~own_row]
        n_words = sum(len(_unpack(r)) for r in encoded["ranks"])
        ids, texts = [b""] * n_words, [b""] * n_words
        for ranks, packed, counts in encoded[["ranks", "ids", "id_counts"]].itertuples(index=False):
            numbers, at = _unpack(packed), 0
            data, names = numbers.tobytes(), [pieces[i] for i in numbers.tolist()]
            for rank, size in zip(np.cumsum(_unpack(ranks)).tolist(), _unpack(counts).tolist()):
                ids[rank] = data[4 * at:4 * (at + size)]
                texts[rank] = b" ".join(names[at:at + size])
                at += size
        out, at = [], 0
        places = _unpack(block["positions"])
        for doc_id, size in zip(block["doc_ids"], block["sizes"]):
            own = places[at:at + size].tolist()
            at += size
            whole = b"".join(map(ids.__getitem__, own))
            decoded = b" ".join(filter(None, map(texts.__getitem__, own)))
            out.append((doc_id, len(whole) // 4, whole, decoded))
        return pd.DataFrame(out, columns=["doc_id", "n_tokens", "ids", "decoded"])

    return assemble


def encode_documents(docs: DataFrame, definition: str, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text).

    ``definition`` is the tokenizer's JSON; its BPE must split at white space.
    Returns doc_id, n_tokens, ids (binary, little-endian unsigned 32-bit) and
    decoded (UTF-8 bytes: the pieces of the ids, joined by a space).
    """
    spark = docs.sparkSession
    n_buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(
        F.col("doc_id").cast("string").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
    )
    return (
        texts.mapInPandas(_split_into_blocks(n_buckets, block_words), _WORDS)
        .repartition("place").mapInPandas(_encode_words(definition), _ENCODED)
        .groupBy("block").applyInPandas(_assemble(definition), _DOCUMENTS)
        .withColumn("doc_id", F.col("doc_id").cast("bigint"))
    )


def sha256(binary: str) -> Column:
    return F.sha2(F.col(binary), 256)


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Per document the token count and digests of its ids and of the decoded text."""
    return encode_documents(docs, definition).select(
        "doc_id", "n_tokens", sha256("ids").alias("ids_sha256"),
        sha256("decoded").alias("decoded_sha256"),
    )
