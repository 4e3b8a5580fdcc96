"""Token ids of whole texts by a byte-level BPE tokenizer file.

The tokenizer splits a text into pieces (a word with its leading blank, a run
of signs, a run of white space) and encodes each piece on its own. Corpora
repeat most pieces, so each process encodes a piece once and joins the
remembered ids; the result equals encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence

import numpy as np

# Unicode White_Space, the class that the tokenizer's own splitting uses.
_BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LATIN = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\u01ba"
# A Latin word ends where a blank or an ASCII sign follows; anything else runs up to the next blank.
_PIECE = re.compile(
    f" ?[{_LATIN}]+(?![^{_BLANK}!-@\\[-`{{-~])| ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+"
)
_SPACED_WORD = re.compile(f" [{_LATIN}]+")


class PieceEncoder:
    """Encodes texts with one tokenizer file; at most ``max_pieces`` pieces are remembered."""

    def __init__(self, path: str, max_pieces: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.max_pieces = max_pieces
        self._ids: dict[str, bytes] = {}
        size = self.tokenizer.get_vocab_size()
        self.strings = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self._starts_word = np.array([s.startswith("Ġ") for s in self.strings])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; a null text has none."""
        pieces = [_PIECE.findall(t) if t else [] for t in texts]
        known = self._ids
        if len(known) > self.max_pieces:
            known.clear()
        self._learn(set().union(*pieces).difference(known))
        return [np.frombuffer(b"".join(map(known.__getitem__, text)), dtype="<u4") for text in pieces]

    def _learn(self, new: set[str]) -> None:
        words, others = [], []
        for p in new:
            (words if _SPACED_WORD.fullmatch(p) else others).append(p)
        for i in range(0, len(others), 1000):
            part = others[i : i + 1000]
            for p, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self._ids[p] = np.array(e.ids, dtype="<u4").tobytes()
        # Words with their blank keep their ids when they are joined, and one call encodes many of them.
        runs = [words[i : i + 50] for i in range(0, len(words), 50)]
        for i in range(0, len(runs), 100):
            part = runs[i : i + 100]
            found = self.tokenizer.encode_batch_fast(["".join(run) for run in part], add_special_tokens=False)
            ids = np.array([t for e in found for t in e.ids], dtype="<u4")
            data, cuts = ids.tobytes(), (4 * np.flatnonzero(self._starts_word[ids])).tolist() + [4 * len(ids)]
            self._ids.update(zip((p for run in part for p in run), map(data.__getitem__, map(slice, cuts, cuts[1:]))))


def slices_by_size(texts: Sequence[str | None], chars: int = 1_000_000) -> Iterator[slice]:
    """Runs of texts of about ``chars`` characters, so that a batch of long texts never sits in memory whole."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "") + 100
        if size >= chars:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The process's encoder for one tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
