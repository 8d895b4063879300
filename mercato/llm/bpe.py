"""Byte-pair encoding and decoding, with the work for shared beginnings of words done once.

The last token of a prefix decides the rest: a word's encoding is the
encoding of what stands before its last token, and then that token.  Which
token comes last after each byte follows from the same answers for shorter
prefixes; only tokens that a prefix really ends with are tried.
New words are visited in the depth-first order of their trie, which is
their sorted order, and the answers along the path are kept, so each node of
the trie is worked out once.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.shared import Step, piped
from mercato.llm.tokens import BLOCK, blocks, tokenizer_file
from mercato.sources.tables import read_table

#: How byte-level tokenizers split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 500_000  # words; the store is emptied when it grows beyond


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder of a byte-level vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec, letters = json.loads(tokenizer_json), byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(t): k for t, k in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text in self.special:
            self.ids.pop(text.encode(), None)
        self.bytes = {k: t for t, k in self.ids.items()} | {k: t.encode() for t, k in self.special.items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.merged = {(self.ids[as_bytes(a)], self.ids[as_bytes(b)]): rank for rank, (a, b) in enumerate(pairs)}
        self.made = {self.ids[self.bytes[a] + self.bytes[b]]: (rank, a, b) for (a, b), rank in self.merged.items()}
        if len(self.made) < len(self.merged):
            raise ValueError("a token of this vocabulary has more than one merge")
        self.ids = {t: k for t, k in self.ids.items() if len(t) == 1 or k in self.made}
        self.beginnings = {token[:k] for token in self.ids for k in range(1, len(token) + 1)}
        self.table = pa.array([self.bytes.get(k, b"") for k in range(max(self.bytes) + 1)], pa.large_binary())
        self.split = regex.compile(WORDS)
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.endings: dict[bytes, tuple[bytes, list[tuple[int, int]]]] = {}
        self.stay_apart: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Merge neighbours, the earliest learnt pair first; for the few bytes of one or two tokens."""
        while len(ids) > 1:
            (rank, new), at = min((self.merged.get(p, (float("inf"), -1)), k) for k, p in enumerate(zip(ids, ids[1:])))
            if new < 0:
                break
            ids[at: at + 2] = [new]
        return ids

    def apart(self, left: int, right: int) -> bool:
        """Whether two tokens in a row are what their joint bytes are encoded as.

        Their merges are undone, the latest first, which shows all neighbours that ever met
        where the two touch.  None of those may have merged before one of them grew.
        """
        at, until, byte = (left, right), len(self.merged), (-1, -1, -1)
        while self.merged.get(at, until) >= until:
            (learnt, _, end), (learnt_right, start, _) = self.made.get(at[0], byte), self.made.get(at[1], byte)
            if learnt == learnt_right == -1:
                return True
            # Of two equal merges, the one on the left comes first.
            at, until = ((end, at[1]), learnt) if learnt > learnt_right else ((at[0], start), learnt_right + 1)
        return False

    def ending(self, tail: bytes) -> tuple[bytes, list[tuple[int, int]]]:
        """The longest end of ``tail`` that begins a token, and all tokens that ``tail`` ends with, longest first."""
        if len(self.endings) > REMEMBERED:
            self.endings.clear()
        ends = [tail[k:] for k in range(len(tail)) if tail[k:] in self.beginnings]
        found = self.endings[tail] = ends[0], [(self.ids[end], len(end)) for end in ends if end in self.ids]
        return found

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Every distinct word with its ids, as little-endian 32-bit integers."""
        endings, stay_apart = self.endings.get, self.stay_apart
        if len(stay_apart) > REMEMBERED:
            stay_apart.clear()
        # last[n]: the last token of the first n bytes; tails[n]: as much of their end as a longer token can begin with
        last, tails, before = [-1], [b""], b""
        for text in sorted(words):
            word = text.encode()
            common, most = 0, min(len(word), len(before))
            while common < most and word[common] == before[common]:
                common += 1
            del last[common + 1:], tails[common + 1:]
            tail = tails[common]
            for end in range(common + 1, len(word) + 1):
                tail += word[end - 1: end]
                tail, tokens = endings(tail) or self.ending(tail)
                for token, size in tokens:
                    left = last[end - size]
                    if left >= 0:
                        pair = left << 32 | token
                        if pair not in stay_apart:
                            stay_apart[pair] = self.apart(left, token)
                        if not stay_apart[pair]:
                            continue
                    last.append(token)
                    break
                tails.append(tail)
            before, ids, end = word, [], len(word)
            while end:
                ids.append(last[end])
                end -= len(self.bytes[last[end]])
            yield text, pack(f"<{len(ids)}i", *reversed(ids))

    def learn(self, words: set[str]) -> None:
        """Work out the words that are not known yet, all in one walk over their trie."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update((w, pack("<i", k)) for w, k in self.special.items())
        self.known.update(self.encode_words(words.difference(self.known)))

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens are those tokens."""
        return np.frombuffer(self.encode_all([text])[0], "<i4").tolist()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of several texts, whose new words share their beginnings, as little-endian 32-bit integers."""
        found: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for ids, text in zip(found, texts):
            for part in self.at_special.split(text) if self.at_special else [text]:
                for block in [part] if part in self.special else blocks(part):
                    waiting.append((ids, [block] if part in self.special else self.split.findall(block)))
                    size += len(block)
                    if size > BLOCK:
                        self._append(waiting)
                        waiting, size = [], 0
        self._append(waiting)
        return list(map(b"".join, found))

    def _append(self, waiting: list[tuple[list[bytes], list[str]]]) -> None:
        """Look up the words that wait, and add their ids to those of their texts."""
        self.learn(set().union(*(words for _, words in waiting)))
        for ids, words in waiting:
            ids.append(b"".join(map(self.known.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """Text of ids; bytes that are not UTF-8 become replacement characters."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0]

    def decode_all(self, ids: pa.ListArray) -> list[str]:
        """Texts of several lists of ids; null is an empty list."""
        tokens = self.table.take(ids.flatten())
        places = np.frombuffer(tokens.buffers()[1], "<i8", len(tokens) + 1, 8 * tokens.offset)
        ends = places[np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False), dtype="i8")].tolist()
        data = memoryview(tokens.buffers()[2] or b"")
        return [str(data[start:end], "utf-8", "replace") for start, end in zip([int(places[0]), *ends], ends)]


@lru_cache(maxsize=1)
def coder_of(tokenizer_json: str) -> ByteBpe:
    """The coder of this worker process, which keeps what it learnt from task to task."""
    return ByteBpe(tokenizer_json)


def encoding(tokenizer_json: str) -> Step:
    """Step from ``(doc_id, text)`` to ``(doc_id, ids)``; null text is empty and has no ids."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder_of(tokenizer_json)
        for batch in batches:
            ids = bpe.encode_all([t or "" for t in batch.column(1).to_pylist()])
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype="i4")
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "ids"])

    return encoded


def decoding(tokenizer_json: str) -> Step:
    """Step from ``(doc_id, ids)`` to ``(doc_id, ids, decoded)``: the text that the ids stand for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder_of(tokenizer_json)
        for batch in batches:
            texts = pa.array(bpe.decode_all(batch.column(1)), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=["doc_id", "ids", "decoded"])

    return decoded


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, ids)`` of every row, those that repeat a ``doc_id`` too; null text is empty and has no ids."""
    return piped(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, ids array<int>", encoding(tokenizer_json))


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: the text that each document's ids stand for; null ids are none."""
    return piped(encoded.select("doc_id", "ids"), "doc_id long, ids array<int>, decoded string", decoding(tokenizer_json))


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every row of ``documents``; returns token counts and digests of ids and text."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    decoded = piped(docs, "doc_id long, ids array<int>, decoded string", encoding(vocabulary), decoding(vocabulary))
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
