"""Byte-pair encoding in numpy: many words are merged together, round by round.

All symbols of a batch of words lie in one flat array.  Each round looks up
every neighbouring pair by binary search in the sorted merge table, finds the
lowest rank in each word and merges that pair wherever it stands in the word.
Words without a mergeable pair leave the array.

The tokenizer file is a JSON file of the ``tokenizers`` library with a
byte-level BPE model, an end-of-word suffix and no decoder: white space only
separates tokens, and decoding joins the token strings with spaces.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from harrow.llm.arrow import with_text_columns
from harrow.llm.words import positions

NO_MERGE = np.iinfo(np.int64).max
# Different chunks of text whose ids a task remembers before it starts afresh.
REMEMBERED_CHUNKS = 500_000


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class BpeTokenizer:
    """The tables of one tokenizer file, and encoding and decoding with them."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, vocab = spec["model"], spec["model"]["vocab"]
        if spec["decoder"] is not None or not model["end_of_word_suffix"]:
            raise ValueError("this encoder needs a vocabulary with word ends and no decoder")
        suffix = model["end_of_word_suffix"]
        self.inner = np.array([vocab[c] for c in byte_characters()], np.int64)
        self.last = np.array([vocab[c + suffix] for c in byte_characters()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)[order]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [""] * size
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges inside words; ``word`` gives each symbol's word, ascending."""
        finished = []
        while len(symbols):
            key = (symbols[:-1] << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            joined = word[1:] == word[:-1]
            found = joined & (self.keys[at] == key)
            rank = np.append(np.where(found, self.rank[at], NO_MERGE), NO_MERGE)
            starts = np.flatnonzero(np.append(True, ~joined))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            active = lowest < NO_MERGE
            finished.append((symbols[~active], word[~active]))
            hit = (rank == lowest) & active
            # In a run such as "a a a a" every other pair is merged, from the left.
            place = np.arange(len(hit))
            opens = hit & ~np.append(False, hit[:-1])
            hit &= (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
            left = np.flatnonzero(hit)
            symbols = symbols.copy()
            symbols[left] = self.merged[at[left]]
            active[left + 1] = False
            symbols, word = symbols[active], word[active]
        if not finished:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*finished))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids per text."""
        words, owner, special = [], [], []
        for i, text in enumerate(texts):
            for part in self.special_pattern.split(text) if "<" in text else (text,):
                if part in self.special:
                    special.append((len(words), self.special[part]))
                    found = [b"\0"]
                else:
                    # The final form of sigma is a matter of spelling that the file's lower-casing ignores.
                    plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                    found = [w.encode() for w in self.word_pattern.findall(plain)]
                words.extend(found)
                owner.extend([i] * len(found))
        if not words:
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths) - 1
        symbols = self.inner[data]
        symbols[ends] = self.last[data[ends]]
        for at, token in special:
            symbols[ends[at]] = token
        symbols, word = self.merge(symbols, np.repeat(np.arange(len(words)), lengths))
        return symbols.astype(np.uint32), np.bincount(np.array(owner)[word], minlength=len(texts))

    def decode(self, ids: np.ndarray) -> str:
        """Token strings joined by spaces, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def at_white_space(text: str | None) -> list[str]:
    """The chunks of a text between spaces and line feeds."""
    return text.replace("\n", " ").split(" ") if text else []


class ChunkEncoder(dict):
    """Encodes texts by their chunks, each different chunk only once.

    ``split`` cuts where no token of the tokenizer spans the cut, so a text's
    ids are those of its chunks in order.  ``encode`` maps a list of chunks to
    all their ids and the number of ids of each.
    """

    def __init__(
        self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED_CHUNKS,
        split: Callable[[str | None], list[str]] = at_white_space,
    ):
        self.encode, self.remembered, self.split = encode, remembered, split
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.fresh: list[str] = []
        self.ids, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def __missing__(self, chunk: str) -> int:
        number = self[chunk] = len(self)
        self.fresh.append(chunk)
        return number

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids per text (0 for None)."""
        if len(self) > self.remembered:
            self.forget()
        parts = list(map(self.split, texts))
        chunks = np.fromiter(map(len, parts), np.int64, len(parts))
        chunk = np.fromiter(map(self.__getitem__, chain.from_iterable(parts)), np.int64, int(chunks.sum()))
        if self.fresh:
            ids, counts = self.encode(self.fresh)
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
            self.fresh = []
        counts = self.counts[chunk]
        row, place = positions(counts)
        first = np.cumsum(self.counts) - self.counts
        ids = self.ids[first[chunk][row] + place]
        text_of_chunk = np.repeat(np.arange(len(texts)), chunks)
        return ids, np.bincount(text_of_chunk, weights=counts, minlength=len(texts)).astype(np.int64)


def packed(ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    data, ends = ids.astype("<u4").tobytes(), np.cumsum(counts) * 4
    return [data[e - 4 * n : e] for e, n in zip(ends.tolist(), counts.tolist())]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, read once where the job is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers) of every whole text.

    No tokens are added at the ends.  A NULL text has no tokens, like an empty one.
    """
    definition = read_tokenizer(tokenizer_path)

    def make():
        encode = ChunkEncoder(BpeTokenizer(definition).encode)

        def run(texts: pa.Array) -> list[pa.Array]:
            ids, counts = encode(texts.to_pylist())
            return [pa.array(counts, pa.int64()), pa.array(packed(ids, counts), pa.binary())]

        return run

    return with_text_columns(docs, text, "n_tokens long, token_ids binary", make)


def decode_ids(docs: DataFrame, tokenizer_path: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of the packed ids in column ``ids`` (NULL ids give an empty text)."""
    definition = read_tokenizer(tokenizer_path)

    def make():
        tokenizer = BpeTokenizer(definition)
        return lambda rows: [
            pa.array([tokenizer.decode(np.frombuffer(x or b"", "<u4")) for x in rows.to_pylist()], pa.string())
        ]

    return with_text_columns(docs, ids, "decoded string", make)
