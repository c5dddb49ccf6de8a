"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Most words of a corpus recur, so each process remembers the ids of the pieces between blanks.  That is exact for
byte-level tokenizers, whose own first step always starts a new piece at a blank before a visible character.  Texts
with other white space after a blank are encoded whole.  Arrow splits the texts and numbers their distinct pieces, so
Python handles each of those once per part of a batch, and NumPy puts the ids of all places together.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Pieces that a process remembers before it starts afresh; bounds memory only.
KNOWN_LIMIT = 700_000
#: Bytes of text encoded at a time; a longer text is a part of its own.
PART_BYTES = 8 << 20


def share_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The tokenizer file's content for all executors; by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


#: Stands ahead of a piece that follows the one before it without a blank.
_CLOSE = "\x01"
#: A mark behind a letter and ahead of a letter or blank: ids on either side don't depend on each other.
_MARK = r"(\pL)([.,]\n?)(\pL| )"
_MARK_APART = rf"\1 {_CLOSE}\2 {_CLOSE}\3"


class Encoder:
    """Encodes texts, remembering the pieces that it met.

    A piece is what stands between two blanks, without a full stop or comma at its end.  Its number leads to a run of
    ``ids``; a piece that can't stand alone has start -1.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.has_blank = np.zeros(max(vocabulary.values()) + 1, bool)
        self.has_blank[[k for token, k in vocabulary.items() if token.startswith("\u0120")]] = True  # stands for a blank
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.empty(0, "<u4")
        self.starts, self.lengths = np.empty(0, np.int64), np.empty(0, np.int64)

    def _add(self, pieces: Sequence[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.numbers.update(zip(pieces, range(len(self.numbers), len(self.numbers) + len(pieces))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])

    def _add_each(self, pieces: Sequence[str]) -> None:
        texts = [x[1:] if x[0] == _CLOSE else " " + x for x in pieces]
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self._add(pieces, np.fromiter(chain.from_iterable(ids), "<u4"), np.fromiter(map(len, ids), np.int64, len(ids)))

    def _add_words(self, words: Sequence[str]) -> None:
        """Adds words of letters, each with a blank ahead, from one text of them all."""
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        starts = np.flatnonzero(self.has_blank[ids])
        if len(starts) == len(words):
            self._add(words, ids, np.diff(starts, append=len(ids)))
        else:
            self._add_each(words)

    def _learn(self, pieces: Sequence[str]) -> None:
        if words := [x for x in pieces if x.isalpha()]:
            self._add_words(words)
        rest = [x for x in pieces if not x.isalpha()]
        if others := [x for x in rest if x and not x[0].isspace()]:
            self._add_each(others)
        if bound := [x for x in rest if not x or x[0].isspace()]:  # after a blank, white space makes a run with it
            self._add(bound, np.empty(0, "<u4"), np.zeros(len(bound), np.int64))
            self.starts[-len(bound):] = -1

    def _encode(self, texts: pa.Array) -> list[bytes]:
        if len(self.numbers) > KNOWN_LIMIT:
            self._forget()
        apart = pc.replace_substring_regex(pc.binary_join_element_wise(_CLOSE, texts, ""), _MARK, _MARK_APART)
        split = pc.split_pattern(apart, " ")
        coded, bounds = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([x for x in pieces if x not in self.numbers])
        numbers = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))[coded.indices.to_numpy()]
        starts, lengths = self.starts[numbers], self.lengths[numbers]
        ends = np.cumsum(lengths)
        data = self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()
        done = [data[a:b] for a, b in pairwise((4 * np.append(0, ends)[bounds]).tolist())]
        whole = np.logical_or.reduceat(starts < 0, bounds[:-1]) | pc.match_substring(texts, _CLOSE).to_numpy(False)
        for k in np.flatnonzero(whole).tolist():
            ids = self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids
            done[k] = np.array(ids, "<u4").tobytes()
        return done

    def encode(self, texts: pa.Array | Sequence[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a null text."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).fill_null("")
        size = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        done: list[bytes] = []
        while len(done) < len(texts):
            at = len(done)
            limit = PART_BYTES + (size[at - 1] if at else 0)
            done += self._encode(texts[at:max(at + 1, int(np.searchsorted(size, limit, "right")))])
        return done


_encoders: dict[int, Encoder] = {}


def encoder(shared: Broadcast) -> Encoder:
    """This process's encoder for a shared tokenizer."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders[key] = Encoder(shared.value)
    return _encoders[key]
