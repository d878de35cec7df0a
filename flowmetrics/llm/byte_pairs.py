"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Words are encoded together: the symbols of many words lie in one flat array, and
each round merges, in every word at once, its pair of lowest rank. Ranks come
from binary search over the sorted keys of all mergeable pairs, and only for pairs
that the last round changed. Words with nothing left to merge leave the array.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm import words
from flowmetrics.llm.store import table

#: The published pattern that cuts a text into words before byte-level merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NO_PAIR = np.iinfo(np.int64).max
#: Words that a task remembers before it starts afresh.
_REMEMBERED = 300_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes for
    themselves, the others for code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _gather(flat: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated runs flat[offsets[i]:offsets[i + 1]] of the chosen i, and their lengths."""
    sizes = np.diff(offsets)[chosen]
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(offsets[chosen] - ends + sizes, sizes)
    return flat[at], sizes


class BytePairs:
    """Encoder and decoder for the JSON text of a byte-level tokenizer file."""

    def __init__(self, description: str):
        tokenizer = json.loads(description)
        vocabulary, letters = tokenizer["model"]["vocab"], _byte_letters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in tokenizer["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.size = 1 + max([*vocabulary.values(), *self.special.values()])
        tokens = [b""] * self.size
        for token, i in vocabulary.items():
            tokens[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_offsets = np.cumsum([0, *map(len, tokens)])
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocabulary[letter]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges])
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        self.pattern = regex.compile(PATTERN)
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {token: n for n, token in enumerate(self.special)}
        self.ids = np.fromiter(self.special.values(), np.int64)
        self.offsets = np.arange(len(self.special) + 1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NO_PAIR)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty byte strings, end to end, and the offset of each."""
        symbols = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        word = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ranks = np.append(np.where(word[1:] == word[:-1], self._rank(symbols[:-1], symbols[1:]), _NO_PAIR), _NO_PAIR)
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            best = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            active = best != _NO_PAIR
            if not active.all():
                done.append((word[~active], symbols[~active]))
                word, symbols, ranks, best = word[active], symbols[active], ranks[active], best[active]
            left = ranks == best
            # of overlapping equal pairs, as in "aaa", every second one merges, from the left
            at = np.flatnonzero(left)
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            in_run = np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))
            at = at[in_run % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            word, symbols, ranks, changed = word[stays], symbols[stays], ranks[stays], changed[stays]
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            right = np.minimum(at + 1, len(symbols) - 1)
            inside = (word[at] == word[right]) & (right > at)
            ranks[at] = np.where(inside, self._rank(symbols[at], symbols[right]), _NO_PAIR)
        word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int), np.zeros(0, int))
        return symbols[np.argsort(word, kind="stable")], np.append(0, np.cumsum(np.bincount(word, minlength=len(pieces))))

    def _pieces(self, text: str) -> list[str]:
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self.pattern.findall(text)
        pieces, at = [], 0
        for found in self.special_pattern.finditer(text):
            pieces += [*self.pattern.findall(text[at : found.start()]), found[0]]
            at = found.end()
        return pieces + self.pattern.findall(text[at:])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts, end to end, and the offset of each text."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        pieces = [self._pieces(text) for text in texts]
        new = list({p for own in pieces for p in own}.difference(self.known))
        if new:
            ids, offsets = self.merge([p.encode() for p in new])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.offsets = np.append(self.offsets, self.offsets[-1] + offsets[1:])
            self.ids = np.append(self.ids, ids)
        known = self.known
        chosen = np.fromiter((known[p] for own in pieces for p in own), np.int64)
        ids, sizes = _gather(self.ids, self.offsets, chosen)
        ends = np.append(0, np.cumsum(sizes))
        return ids, ends[np.cumsum([0, *map(len, pieces)])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of token ids that lie end to end."""
        data, sizes = _gather(self.token_bytes, self.token_offsets, ids)
        data, ends = data.tobytes(), np.append(0, np.cumsum(sizes))[offsets]
        return [data[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:])]


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Content of a tokenizer file that the driver or Spark can reach."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` (doc_id, text): doc_id, ids.

    ``vocabulary`` is the text of a tokenizer file. Its special tokens are found in
    texts; none is added. Null and empty texts have no ids. Null and repeated
    doc_ids pass through. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            for at, texts in words.blocks(batch.column(1)):
                ids, offsets = pairs.encode(texts.to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """Texts of token ids (doc_id, ids): doc_id, ids, text. Null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            column = batch.column(1)
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ids, ends = column.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(sizes))
            at = 0
            while at < len(sizes):
                stop = max(at + 1, int(np.searchsorted(ends, ends[at] + words.BLOCK_BYTES // 4, side="right")) - 1)
                texts = pairs.decode(ids[ends[at] : ends[stop]], ends[at : stop + 1] - ends[at])
                own = batch.slice(at, stop - at)
                yield pa.record_batch([own.column(0), own.column(1), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])
                at = stop

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, source_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    The vocabulary defaults to byte_bpe_50k.json in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = read_vocabulary(spark, path)
    return token_digests(decode(encode(table(spark, source_dir, "documents"), vocabulary), vocabulary))


def token_digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
