"""Token ids of whole texts, exactly as the tokenizers library gives them, with repeats looked up."""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa

from mercato.llm.shared import Step

#: Letters that tokenizers lower-case one for one and never combine with a neighbour.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f"
#: A plain word, number or run of signs where it surely ends a token; else all up to white space; else white space.
PIECES = re.compile(rf" ?[{LETTERS}]++(?=[\x00-\x7f]|\Z)| ?[0-9]++(?=[\x00-\x7f]|\Z)"
                    r"| ?[!-&(-/:-@\[-`{-~][!-/:-@\[-`{-~]*+(?=[A-Za-z0-9 \t\n\r]|\Z)"
                    r"| ?[^ \t\n\r]+|[ \t\n\r]+(?![^ \t\n\r])|[ \t\n\r]+")
WORD = re.compile(f" ?[{LETTERS}]+")
#: Rarer white space, which may join the runs above.
RARE_SPACE = "\x0b\x0c\x1c-\x1f\x85\xa0  -     　"
#: A single space between other characters: no token reaches across its left side.
CUT = re.compile(r"(?<=[^ \t\n\r]) (?=[^ \t\n\r])")
BLOCK = 1 << 20  # characters encoded at a time
REMEMBERED = 800_000  # pieces; the store is emptied when it grows beyond


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer's JSON file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def blocks(text: str) -> Iterator[str]:
    """A text in parts that can be encoded one by one."""
    at = 0
    while len(text) - at > BLOCK and (cut := CUT.search(text, at + BLOCK)):
        yield text[at: cut.start()]
        at = cut.start()
    yield text[at:]


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Remembered(dict):
    """Results of a function by argument, worked out when first asked for."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        self[key] = value = self.function(key)
        return value


class Encoder:
    """Encodes texts with the tokenizers library, each distinct piece once while it is remembered.

    No token of the tokenizers used here reaches from one piece into the next, so
    a text's ids are those of its pieces in a row.  Texts where that does not hold
    (special tokens or rare white space) are encoded as a whole.  Plain words need
    no splitting or normalising and go straight to the library's model.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([f"[{RARE_SPACE}]", *special]))
        self.known = Remembered(self._piece)
        self.model = self.tokenizer.model
        self.lowers = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        self.drops_space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[-1][0] == "a"
        # The model knows a byte as a visible character: itself, or else the next one from 256 on.
        signs = sorted(map(ord, ByteLevel.alphabet()))
        others = iter(signs[bisect_left(signs, 256):])
        visible = set(signs)
        self.signs = {byte: byte if byte in visible else next(others) for byte in range(256)}

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.whole.search(text):
            return as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self._pieces, blocks(text)))

    def _pieces(self, text: str) -> bytes:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, PIECES.findall(text)))

    def _piece(self, piece: str) -> bytes:
        if WORD.fullmatch(piece):
            return self._word(piece)
        return as_bytes(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        """Ids of a plain word, with or without a space before it."""
        if self.drops_space:
            word = word.lstrip(" ")
        if self.lowers:
            word = word.lower()
        return as_bytes([t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.signs))])


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> Encoder:
    """The encoder of this worker process, which keeps its pieces from task to task."""
    return Encoder(tokenizer_json)


def encoding(tokenizer_json: str, end_id: int) -> Step:
    """Step from ``(doc_id, text)`` to ``(doc_id, doc_tokens, ids)``: all ids, ``end_id`` last, as 32-bit integers.

    Null text counts as empty and has the end id alone.
    """
    end = as_bytes([end_id])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_json)
        for batch in batches:
            ids = [encoder.encode(x.as_py() or "") + end for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "doc_tokens", "ids"])

    return encoded
