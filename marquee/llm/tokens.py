"""Whole texts to token ids with a ``tokenizers`` vocabulary file.

Byte-level vocabularies of this kind never merge across the border between a
visible character and the white space after it. A text is therefore cut there,
and every distinct piece is encoded by the library once and then looked up,
which gives the same ids in a fraction of the time. Texts with characters on
which Python and the library disagree about white space, or with markup of
special tokens, are encoded whole.
"""

from __future__ import annotations

import ctypes
import os
import re
import string
import threading
from array import array
from itertools import chain, compress, islice
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 0  # closes every document
VOCABULARY = "byte_bpe_50k.json"
MAX_PIECES = 800_000  # distinct pieces that a task remembers, about 170 MB
KEPT_PIECES = 600_000  # and those that its Python worker keeps for the next task
IDLE_SECONDS = 3.0  # after which a worker without a next task forgets them all
GROUP_LETTERS = 2_000_000  # texts whose new pieces are encoded together; a longer text is a group of its own
_PIECES = re.compile(r"\s*\S+|\s+")
_WHOLE = re.compile(r"<\||[\x1c-\x1f]")
_STOPS = string.punctuation.replace("'", "")  # an apostrophe may begin an ending such as 's
_UNEVEN = re.compile(r"[^\S\n]|(?<=.)\n|^\n?$|<\||[\x1c-\x1f]", re.DOTALL)
#: Byte-level vocabularies write each byte as a character: visible ones as themselves, the others as those from 256 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = np.zeros(256, "<u2")
_BYTE_LETTERS[_VISIBLE] = _VISIBLE
_BYTE_LETTERS[_BYTE_LETTERS == 0] = np.arange(256, 512 - len(_VISIBLE))
_LINE_BREAK = chr(_BYTE_LETTERS[ord("\n")])
_ANY_UNEVEN = re.compile(r"[^\S\n ]|[^ ]\n|\n? {2}|\n |<\||[\x1c-\x1f]")  # whether one of several is, with blanks around each


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: ``path``, or the 50k byte-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _key(piece: str) -> str:
    """How a piece is remembered: without the one blank before a word, and marked if it has no such blank."""
    if piece[0] in " \n" and len(piece) > 1 and not piece[1].isspace():
        return piece[1:] if piece[0] == " " else piece
    return "\0" + piece


def _piece(key: str) -> str:
    return key[1:] if key[0] == "\0" else key if key[0] == "\n" else " " + key


class Encoder:
    """Encodes texts to unsigned 32-bit ids as bytes, each text closed by ``END_ID``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Split

        self.library = Tokenizer.from_file(path)
        # Words of letters alone are never cut further, so they can skip the library's search for places to cut.
        self.merger = Tokenizer(self.library.model)
        self.merger.pre_tokenizer = Split(_LINE_BREAK, "isolated")
        self.path = path
        self.known: dict[str, bytes | None] = {}
        self.end = array("I", [END_ID]).tobytes()
        self.line_break = self.library.encode("\n", add_special_tokens=False).ids

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", x.ids).tobytes() for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, keys: list[str], letters: bool = False) -> list[bytes]:
        """The ids of words that each follow a blank, encoded many at a time with line breaks between them.

        ``letters`` says that they have nothing but letters.
        """
        lines, ids = [" " + "\n ".join(keys[i:i + 256]) + "\n" for i in range(0, len(keys), 256)], array("I")
        library = self.library
        if letters:
            library = self.merger
            lines = [_BYTE_LETTERS[np.frombuffer(x.encode(), np.uint8)].tobytes().decode("utf-16-le") for x in lines]
        for found in library.encode_batch_fast(lines, add_special_tokens=False):
            ids.extend(found.ids)
        ends = np.flatnonzero(np.frombuffer(ids, "u4") == self.line_break[0]) * 4
        data, begins = ids.tobytes(), np.append(0, ends + 4)[:-1]
        return [data[a:b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of each new piece; None for one that has to be cut otherwise."""
        known = self.known
        if len(known) + 2 * len(new) > MAX_PIECES:
            # The first pieces met are the common ones.
            known = self.known = dict(islice(known.items(), MAX_PIECES // 2))
        if _ANY_UNEVEN.search(f" {' '.join(new)} "):
            known.update(dict.fromkeys(x for x in new if x[:1] != "\0" and _UNEVEN.search(x)))
            new = new.difference(known)
        # Punctuation after a letter has tokens of its own, and most words also occur without it.
        ends = {x: len(x.rstrip(_STOPS)) for x in new if x[-1] in _STOPS and x[0] not in "\0\n"}
        closed = [(x, x[:n], "\0" + x[n:]) for x, n in ends.items() if n and x[n - 1].isalpha()]
        words = {x for x in new if x[0] not in "\0\n"}.difference(x for x, _, _ in closed)
        words = list(words.union(word for _, word, _ in closed).difference(known))
        plain = list(map(str.isalpha, words))
        for letters, chosen in ((True, plain), (False, map(not_, plain))):
            own = list(compress(words, chosen))
            known.update(zip(own, self._words(own, letters), strict=True))
        others = list({x for x in new if x[0] in "\0\n"}.union(stop for _, _, stop in closed).difference(known))
        known.update(zip(others, self._ids([_piece(x) for x in others]), strict=True))
        known.update((x, known[word] + known[stop]) for x, word, stop in closed)

    def _look_up(self, pieces: pa.Array, counts: list[int]) -> list[bytes | None]:
        """The ids of texts of ``counts`` pieces each; None for a text with a piece that is to be cut otherwise.

        Each distinct piece is looked up once, and the new ones are encoded together.
        """
        distinct = pieces.dictionary_encode()
        keys = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, keys))
        new = set(compress(keys, map(not_, ids))).difference(self.known)
        if new:
            self._learn(new)
        known = self.known.get
        found = pa.array([x or known(k) for k, x in zip(keys, ids, strict=True)], pa.large_binary()).take(distinct.indices)
        ends = np.cumsum(counts)
        missing = np.append(0, np.cumsum(found.is_null().to_numpy(zero_copy_only=False)))[np.append(0, ends)]
        places = np.frombuffer(found.buffers()[1], np.int64)[np.append(0, ends)].tolist()
        data = memoryview(found.buffers()[2] or b"")
        return [None if lost else bytes(data[a:b]) for a, b, lost in zip(places, places[1:], np.diff(missing).tolist(), strict=False)]

    def rest(self) -> None:
        """Forget all but the pieces met first; called at the end of a task. If no other follows soon, all memory is given back."""
        self.known = dict(islice(self.known.items(), KEPT_PIECES))
        timer = threading.Timer(IDLE_SECONDS, _forget, [self])
        timer.daemon = True
        with _lock:
            _resting[:] = [self, timer]
        timer.start()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text and the closing id; null counts as empty."""
        done, first = [], 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and size < GROUP_LETTERS:
                size += len(texts[last] or "")
                last += 1
            done += self._encode_group(texts[first:last])
            first = last
        return done

    def _encode_group(self, texts: list[str | None]) -> list[bytes]:
        done, cut, uneven = [self.end] * len(texts), {}, {}
        for i, text in enumerate(texts):
            if text and "\0" in text:
                done[i] = self._ids([text])[0] + self.end
            elif text:
                # One blank or line break between words is by far the most common, and quick to cut at.
                spaced = text.replace("\n", " \n")
                cut[i] = spaced[1:] if spaced[0] == " " else "\0" + spaced
        if cut:
            pieces = pc.split_pattern(pa.array([" ".join(cut.values())], pa.large_string()), " ").values
            found = self._look_up(pieces, [x.count(" ") + 1 for x in cut.values()])
            for (i, spaced), ids in zip(cut.items(), found, strict=True):
                first = spaced.partition(" ")[0]
                if ids is not None and not _WHOLE.search(first) and not (first[0] == "\0" and _UNEVEN.search(first, 1)):
                    done[i] = ids + self.end
                elif _WHOLE.search(texts[i]):
                    done[i] = self._ids([texts[i]])[0] + self.end
                else:
                    uneven[i] = [_key(x) for x in _PIECES.findall(texts[i])]
        if uneven:
            pieces = pa.array(chain.from_iterable(uneven.values()), pa.large_string())
            for i, ids in zip(uneven, self._look_up(pieces, list(map(len, uneven.values()))), strict=True):
                done[i] = ids + self.end
        return done


_lock = threading.Lock()
_resting: list = []  # this worker's encoder between two tasks, and the timer that will drop it


def _forget(resting: Encoder) -> None:
    with _lock:
        if not _resting or _resting[0] is not resting:
            return
        _resting.clear()
        resting.known.clear()
    del resting.library, resting.merger
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # the C library may keep what was freed
        trim(0)


def encoder(path: str) -> Encoder:
    """An encoder for a task: the one that the last task of this Python worker left, with what it learned, or a new one."""
    with _lock:
        found, timer = _resting or (None, None)
        _resting.clear()
    if timer:
        timer.cancel()
    return found if found and found.path == path else Encoder(path)
