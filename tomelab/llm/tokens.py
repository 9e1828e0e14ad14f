"""Token ids of whole texts from public vocabulary files, with each distinct word encoded once per task."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Hashable
from typing import TypeVar

import numpy as np

#: Distinct words a Python worker remembers from task to task, half of them for being new and half for having been met lately.
WORDS_KEPT = 1_000_000

T = TypeVar("T")
_kept: dict[Hashable, object] = {}


def kept_in_worker(key: Hashable, make: Callable[[], T]) -> T:
    """What ``make`` returns, kept by a Python worker for its next tasks; only the latest key's, to bound memory."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]

#: Words of Latin letters, whose ids need none of the vocabulary's rules for case, joined letters and punctuation.
_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: Bytes outside ASCII and Latin letters, and punctuation behind other characters than letters and digits.
_UNUSUAL = re.compile(rb"[^\0-\x7f\x80-\xbf\xc3]|[^a-zA-Z0-9\x80-\xbf\s][.,!?;:]\s|\xc3[\x97\xb7]")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file's bytes (a few MB); tasks get them with their code, so only the driver needs the file."""
    with open(path, "rb") as f:
        return f.read()


def decoded(words: list[bytes]) -> list[str]:
    return [word.decode("utf-8", "replace") for word in words]


def _packed(ids: list[int]) -> bytes:
    """The ids' bytes; ``I`` is 32 bits wide and little-endian on all machines that Spark runs on."""
    return array("I", ids).tobytes()


class Memory:
    """Remembers what ``learn`` returned for the words met lately; of the others, it forgets the oldest half at a time."""

    def __init__(self, learn: Callable[[list[bytes]], list[bytes]]):
        self._learn = learn
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def recall(self, words: set[bytes]) -> dict[bytes, bytes]:
        """A dictionary that holds all ``words``, and others."""
        if len(self._known) > WORDS_KEPT // 2:
            self._older, self._known = self._known, {}
        known, older = self._known, self._older
        if new := words.difference(known):
            known.update([(word, older[word]) for word in new if word in older])
            if new := [word for word in new if word not in older]:
                learned = self._learn(new)  # which may put the words in another order
                known.update(zip(new, learned))
        return known


class WordTokens:
    """Encodes texts word by word.  Words are separated by ASCII white space.

    ``encode`` turns a list of words into the bytes of their ids, 32 bits each in little-endian
    order, so a text's ids are its words' bytes joined.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], split: Callable[[bytes], list[bytes]] = bytes.split):
        self._ids = Memory(encode)
        self._split = split

    def texts(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text; none for a null or blank one."""
        split = [self._split(t or b"") for t in texts]
        ids = self._ids.recall(set().union(*split)).__getitem__
        return [b"".join(map(ids, words)) for words in split]


def piece_tokens(model: bytes) -> tuple[WordTokens, np.ndarray]:
    """A SentencePiece vocabulary, and which of its ids stand for single bytes."""
    return kept_in_worker(("pieces", model), lambda: _piece_tokens(model))


def _piece_tokens(model: bytes) -> tuple[WordTokens, np.ndarray]:
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    single = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
    return WordTokens(lambda words: list(map(_packed, pieces.encode(decoded(words), num_threads=1)))), single


def word_end_tokens(model: bytes) -> WordTokens:
    """A vocabulary that drops white space and lower-cases, so a text's ids are those of its words in turn.

    Such a vocabulary also cuts between letters and punctuation.  Texts in Latin letters are
    therefore cut there first, which leaves far fewer distinct strings.
    """
    return kept_in_worker(("word ends", model), lambda: _word_end_tokens(model))


def cut_endings(text: bytes) -> list[bytes]:
    """A text's words in small letters, without the punctuation mark at their end, which follows as a word of its own.

    A text with other characters, or with several marks in a row, is cut at white space only.
    """
    if not _UNUSUAL.search(text):
        for mark in (b".", b",", b"!", b"?", b";", b":"):
            if mark in text:
                for blank in (b" ", b"\n"):
                    text = text.replace(mark + blank, b" " + mark + blank)
    return text.lower().split()


def _word_end_tokens(model: bytes) -> WordTokens:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(model.decode("utf-8"))
    plain = json.loads(model) | {"normalizer": None, "added_tokens": []}
    plain["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
    letters = Tokenizer.from_str(json.dumps(plain))

    def encode(words: list[bytes]) -> list[bytes]:
        plain, others = [], []
        for word in words:
            (plain if _LETTERS.fullmatch(word) else others).append(word)
        words[:] = plain + others
        found = letters.encode_batch_fast(decoded(plain), add_special_tokens=False)
        found += whole.encode_batch_fast(decoded(others), add_special_tokens=False)
        return [_packed(e.ids) for e in found]

    return WordTokens(encode, cut_endings)
