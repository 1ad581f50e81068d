"""Token ids of whole texts, with each distinct piece of text encoded once per task.

Tokenizers split a text before they encode it, and never join what stands on
both sides of a split. Cutting a text at some of those places and encoding the
parts gives the same ids, and most parts are frequent words whose ids are kept.
Cutting, finding the distinct parts and putting their ids in a row are done on
whole columns.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Parts whose ids a task keeps; beyond that those not seen for as many parts go, which bounds its memory.
KEPT_PARTS = 500_000
#: Longer parts (in characters) seldom return and are not kept.
KEPT_LENGTH = 100

#: What a byte of UTF-8 belongs to. Visible characters outside ASCII have no more than _VISIBLE, so no part ends
#: between them and a letter or sign; some would be joined with it once normalised.
_SPACE, _BREAK, _VISIBLE, _WORD, _SIGN, _APOSTROPHE = (1 << i for i in range(6))


def _kind(byte: int) -> int:
    c = chr(byte)
    if c in "\t\n\v\f\r ":
        return _SPACE if c == " " else _SPACE | _BREAK
    if byte >= 128:
        return _VISIBLE
    if c.isalnum():
        return _VISIBLE | _WORD
    return _VISIBLE | (_APOSTROPHE if c == "'" else _SIGN) if c.isprintable() else 0


_KINDS = bytes(map(_kind, range(256)))
_PLAIN_WORD = re.compile(" ?[0-9A-Za-z]+")
#: White space outside ASCII, which is neither visible nor a place to cut.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer from ``folder`` (by default the one that TOKENIZER_DIR names).

    Tasks get it as text, so executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _cuts(text: bytes, ends: np.ndarray) -> np.ndarray:
    """Whether a part starts at each byte of the texts that end at ``ends``.

    Parts start at white space after something visible, at the last white space
    before something visible (a space belongs to the word after it), after a
    line break there, and between letters or digits and signs, but not after an
    apostrophe, as in "'s".
    """
    plain = text if text.isascii() else _WIDE_SPACE.sub(lambda found: bytes(len(found[0])), text)
    kinds = np.frombuffer(plain.translate(_KINDS), np.uint8)
    before, after = np.zeros_like(kinds), np.zeros_like(kinds)
    before[1:], after[:-1] = kinds[:-1], kinds[1:]
    after[ends - 1] = 0  # the next text does not count
    space, visible = kinds & _SPACE != 0, kinds & _VISIBLE != 0
    cuts = space & ((before | after) & _VISIBLE != 0) | visible & (before & _BREAK != 0)
    cuts |= (before & _WORD != 0) & (kinds & (_SIGN | _APOSTROPHE) != 0) | (before & _SIGN != 0) & (kinds & _WORD != 0)
    return cuts


class _KnownParts(dict[str, bytes]):
    """Ids of text parts, each encoded when it is first looked up."""

    def __init__(self, tokenizer: Tokenizer, older: dict[str, bytes]):
        self._tokenizer, self._older = tokenizer, older
        self._stop = self._encode(".")

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def __missing__(self, part: str) -> bytes:
        ids = self._older.get(part)
        if ids is None:
            ids = self._encode(part).tobytes()
        if len(part) <= KEPT_LENGTH:
            self[part] = ids
        return ids

    def learn(self, parts: list[str]) -> None:
        """Encode the new words among ``parts`` many at a time, which takes less time, with full stops between them."""
        new = (p for p in parts if p not in self and p not in self._older and len(p) <= KEPT_LENGTH and _PLAIN_WORD.fullmatch(p))
        for words in itertools.batched(new if len(self._stop) == 1 else (), 1000):
            ids = self._encode(".".join(words) + ".")
            stops = np.flatnonzero(ids == self._stop)
            if len(stops) == len(words):  # else a word has that id too, and they are encoded one by one
                data, ends = ids.tobytes(), (4 * stops).tolist()
                self.update((w, data[i:j]) for w, i, j in zip(words, [0, *(e + 4 for e in ends)], ends))


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, each text ended by ``end_id``.

    ``spaces_matter`` tells whether a space belongs to the word after it, as in
    byte-level vocabularies, or is dropped. The string of a special token in a
    text becomes that token, as the library has it; with ``special_as_text`` it is
    text like any other.
    """

    def __init__(self, definition: str, end_id: int, spaces_matter: bool, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._special = [] if special_as_text else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._end = end_id.to_bytes(4, "little")
        self._spaces_matter = spaces_matter
        self._known = _KnownParts(self._tokenizer, {})

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        return self.encode_column(pa.array(list(texts), pa.large_string())).to_pylist()

    def encode_column(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """The ids of each text; a NULL text is that of an empty one."""
        if len(self._known) > KEPT_PARTS:
            self._known = _KnownParts(self._tokenizer, dict(self._known))
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        parts, ends = self._parts(texts)
        distinct = parts.dictionary_encode()
        words = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        if not self._spaces_matter:
            words = [w.lstrip(" ") for w in words]
        self._known.learn(words)
        ids = pa.array([*map(self._known.__getitem__, words), self._end], pa.large_binary())
        in_order = ids.take(pa.array(np.insert(distinct.indices.to_numpy(), ends, len(words))))
        _, offsets, data = in_order.buffers()
        bounds = np.frombuffer(offsets, np.int64)[np.append(0, ends + np.arange(1, len(ends) + 1))]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), data])

    def _parts(self, texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
        """The parts of all texts in a row, and how many there are up to the end of each text."""
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        text, offsets = (data or pa.py_buffer(b""))[offsets[0] : offsets[-1]], offsets - offsets[0]
        cuts = _cuts(text.to_pybytes(), offsets[1:][np.diff(offsets) > 0])
        for token in self._special:  # these are told apart before any other split
            for i in np.flatnonzero(pc.match_substring(texts, token)):
                cuts[offsets[i] : offsets[i + 1]] = False
        cuts[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.append(np.flatnonzero(cuts), len(text))
        parts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), text)
        return parts, np.searchsorted(starts, offsets[1:])


@functools.lru_cache(maxsize=2)
def encoder(definition: str, end_id: int, spaces_matter: bool) -> Encoder:
    """The task process's encoder, kept with what it has encoded for the next batch or task."""
    return Encoder(definition, end_id, spaces_matter)
