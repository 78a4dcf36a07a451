"""Token files: document after document in one id array, with compressed document boundaries.

A file is a Parquet file whose rows are blocks of consecutive documents:

* ``ids``: the block's token ids, little-endian, two bytes each when every id
  of the block fits and four otherwise (``id_bytes``);
* ``high``, ``low``, ``samples``: the documents' end offsets in Elias-Fano
  form (see :class:`EliasFano`), about two bits plus the logarithm of the mean
  document length per document, instead of 64;
* ``keys``: the documents' keys; ``shard`` and ``before`` (ids earlier in the
  shard) give the order.

Documents lie in ascending key order across shards and blocks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from harrow.llm.arrow import slices
from harrow.llm.bpe import ChunkEncoder, at_white_space, read_tokenizer

BLOCK_IDS = 1 << 20  # a block ends with the document that reaches this many ids
ENCODED_AT_ONCE = 1000  # words or chunks of text
REMEMBERED = 400_000  # different words a worker remembers, beside a block's ids
TEXT_AT_ONCE = 1 << 20  # bytes
SAMPLE_EVERY = 64  # documents between two remembered places in the high bits
BLOCKS = (
    "before long, keys array<long>, n_ids long, id_bytes int, ids binary, "
    "n_docs long, low_bits int, high binary, low binary, samples binary"
)

# How the tokenizers with word ends cut a text into words, after lower-casing it.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same for plain text: visible ASCII but "<", which opens special tokens, and Latin letters whose lower case is one letter.
LATIN = "À-ÖØ-öø-įı-ž"
PLAIN = re.compile(f"[ \\n!-;=-~{LATIN}]*")
PLAIN_WORDS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LATIN}]+|[0-9]|[^ \\na-z0-9{LATIN}]+")


@dataclass
class EliasFano:
    """A non-decreasing list of ``n`` numbers.

    Every number's ``low_bits`` lowest bits are stored as they are.  The rest
    is a bit string in which the i-th one stands at place (number >> low_bits) + i.
    ``samples`` holds the place of every 64th one, so reading one number scans
    a few bytes only.
    """

    n: int
    low_bits: int
    high: bytes
    low: bytes
    samples: bytes

    @classmethod
    def of(cls, numbers: np.ndarray) -> EliasFano:
        n = len(numbers)
        low_bits = max(0, int(numbers[-1] // n).bit_length() - 1) if n else 0
        places = (numbers >> low_bits) + np.arange(n)
        bits = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        bits[places] = 1
        low = ((numbers[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8)
        samples = places[::SAMPLE_EVERY].astype("<u4").tobytes()
        return cls(n, low_bits, np.packbits(bits).tobytes(), np.packbits(low).tobytes(), samples)

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8))[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        return ((places - np.arange(self.n)) << self.low_bits) | (low.astype(np.int64) << np.arange(self.low_bits)).sum(1)

    def select(self, i: int) -> int:
        """The i-th number, without reading the others."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE_EVERY])
        first, missing = place // 8, i % SAMPLE_EVERY
        seen, size = np.empty(0, np.int64), SAMPLE_EVERY
        while len(seen) <= missing:
            bits = np.unpackbits(np.frombuffer(self.high, np.uint8)[first : first + size])
            seen, size = np.flatnonzero(bits[place % 8 :]), 2 * size
        start, end = i * self.low_bits, (i + 1) * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[start // 8 : -(-end // 8)])[start % 8 :][: self.low_bits]
        high = place + int(seen[missing]) - i
        return (high << self.low_bits) | int((bits.astype(np.int64) << np.arange(self.low_bits)).sum())


def plain(text: str) -> bool:
    return PLAIN.fullmatch(text) is not None


def words_of(text: str | None) -> list[str]:
    """The words of a text; chunks between white space that are not plain are left whole."""
    if not text:
        return []
    if plain(text):
        return PLAIN_WORDS.findall(text.lower())
    return [w for c in at_white_space(text) for w in (PLAIN_WORDS.findall(c.lower()) if plain(c) else [c])]


def has_plain_words(definition: str) -> bool:
    """Whether the tokenizer cuts plain text as ``words_of`` does and marks the last token of each word."""
    spec = json.loads(definition)
    steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
    cuts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        bool(spec["model"].get("end_of_word_suffix"))
        and steps == ["NFC", "Replace", "Lowercase"]
        and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
        and cuts[0]["pattern"] == {"Regex": WORDS}
        and all("<" in t["content"] for t in spec["added_tokens"])
    )


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> ChunkEncoder:
    """Encodes texts with the library; built once per Python worker and used by its tasks in turn.

    Each different word is encoded once, many words in one call, and their ends
    are found by the mark on a word's last token.  A task has one core, so the
    library's own threads, which each hold on to memory, are switched off
    before its first call.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    by_word = has_plain_words(definition)
    if by_word:
        # Plain words are in lower case already; for them the library can leave out that step.
        for_words = Tokenizer.from_str(definition)
        for_words.normalizer = None
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The library's results take about a hundred times the memory of the ids, so few are held at once.
        ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for start in range(0, len(chunks), ENCODED_AT_ONCE):
            for joined, run in groupby(chunks[start : start + ENCODED_AT_ONCE], lambda chunk: by_word and plain(chunk)):
                run = list(run)
                if joined:
                    ids.append(np.array(for_words.encode_batch_fast([" ".join(run)], add_special_tokens=False)[0].ids, np.uint32))
                    counts.append(np.diff(np.flatnonzero(ends_word[ids[-1]]) + 1, prepend=0))
                else:
                    found = [e.ids for e in tokenizer.encode_batch_fast(run, add_special_tokens=False)]
                    ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
                    counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        return np.concatenate(ids), np.concatenate(counts)

    return ChunkEncoder(encode, REMEMBERED, words_of if by_word else at_white_space)


def block_row(before: int, keys: list, ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One block as a row of the file."""
    ends = EliasFano.of(np.cumsum(counts))
    width = 2 if len(ids) == 0 or ids.max() < 1 << 16 else 4
    row = {
        "before": before, "keys": keys, "n_ids": len(ids), "id_bytes": width, "ids": ids.astype(f"<u{width}").tobytes(),
        "n_docs": ends.n, "low_bits": ends.low_bits, "high": ends.high, "low": ends.low, "samples": ends.samples,
    }
    types = {"keys": pa.list_(pa.int64()), "id_bytes": pa.int32(), "low_bits": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array([v], types.get(k)) for k, v in row.items()], names=list(row))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, end each document with ``end_id`` and write the files in ascending key order.

    A NULL text is written as an empty document; NULL keys come first, and
    documents with the same key stand next to each other.  Fails if ``path`` exists.
    """
    definition = read_tokenizer(tokenizer_path)

    def run(batches):
        encode = library_encoder(definition)
        before, held, keys, parts, sizes = 0, 0, [], [], []
        for part in slices(batches, "text", TEXT_AT_ONCE):
            ids, counts = encode(part.column("text").to_pylist())
            keys += part.column("key").to_pylist()
            parts.append(np.insert(ids, np.cumsum(counts), end_id))
            sizes.append(counts + 1)
            held += len(parts[-1])
            if held >= BLOCK_IDS:
                yield block_row(before, keys, np.concatenate(parts), np.concatenate(sizes))
                before, held, keys, parts, sizes = before + held, 0, [], [], []
        if keys:
            yield block_row(before, keys, np.concatenate(parts), np.concatenate(sizes))

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key")
    blocks = ordered.mapInArrow(run, BLOCKS).withColumn("shard", F.spark_partition_id())
    blocks.write.mode("error").parquet(path)


def read_token_files(spark: SparkSession, path: str, keys: Collection[int] | None = None) -> DataFrame:
    """The documents of token files: ``key``, ``start`` (ids before it), ``n_tokens``, ``token_ids``.

    With ``keys``, only those documents: their boundaries are selected from the
    compressed lists, and nothing is decoded for the others.

    ``token_ids`` are little-endian unsigned 32-bit integers.  Blocks know
    their offset inside the shard; the shards' own offsets come from one total
    per shard.
    """
    blocks = spark.read.parquet(path)
    starts, before = {}, 0
    for shard, n in sorted(blocks.groupBy("shard").agg(F.sum("n_ids")).collect()):
        starts[shard] = before
        before += n

    def run(batches):
        for batch in batches:
            for b in batch.to_pylist():
                boundaries = EliasFano(b["n_docs"], b["low_bits"], b["high"], b["low"], b["samples"])
                wanted = [i for i, key in enumerate(b["keys"]) if keys is None or key in keys]
                ends = {i: boundaries.select(i) for i in {*wanted, *(i - 1 for i in wanted if i)}}
                starts_of = np.array([ends.get(i - 1, 0) for i in wanted], np.int64)
                counts = np.array([ends[i] for i in wanted], np.int64) - starts_of
                data = np.frombuffer(b["ids"], f"<u{b['id_bytes']}")
                texts = [data[e : e + n].astype("<u4").tobytes() for e, n in zip(starts_of.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b["keys"][i] for i in wanted], pa.int64()), pa.array(starts[b["shard"]] + b["before"] + starts_of), pa.array(counts),
                     pa.array(texts, pa.binary())],
                    names=["key", "start", "n_tokens", "token_ids"],
                )

    schema = "key long, start long, n_tokens long, token_ids binary"
    return blocks.mapInArrow(run, schema)
