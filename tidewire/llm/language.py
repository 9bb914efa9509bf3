"""Language spans of mixed-language text."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.llm.samples import bounded_sample
from tidewire.llm.shingles import NO_LETTER, word_spans
from tidewire.llm.textblocks import blocks, utf8

#: Labelled texts that the model learns from, in the order of their ids' hashes.
TRAINING_ROWS = 4_000
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
_GRAM_BITS = 17
#: Texts are labelled together in blocks, one word of each at a time.  A block
#: has so many bytes, divided by the number of languages.
_BLOCK_CELLS = 8 << 20

#: First bytes of UTF-8 characters by script: Latin, Greek, Cyrillic, Armenian
#: and Hebrew, Arabic, Indic and other South Asian, kana, Han, Hangul.
_SCRIPT_LEADS = [(0x41, 0x7A), (0xC3, 0xCA), (0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7), (0xD8, 0xDF), (0xE0, 0xE2), (0xE3, 0xE3),
                 (0xE4, 0xE9), (0xEA, 0xED)]
_SCRIPT = np.zeros(256, np.uint8)
for _number, (_low, _high) in enumerate(_SCRIPT_LEADS):
    _SCRIPT[_low:_high + 1] = max(_number, 1)
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[NO_LETTER] = 32
_PLAIN[65:91] = _PLAIN[97:123]


@cache
def _kinds() -> np.ndarray:
    """1 for every code point that is a letter, 2 for marks and joiners, which
    belong to the letter before them, and 0 for all others."""
    kinds = np.zeros(1 << 21, np.uint8)
    for point in range(sys.maxunicode + 1):
        kinds[point] = {"L": 1, "M": 2}.get(unicodedata.category(chr(point))[0], 0)
    kinds[0x200C:0x200E] = 2
    return kinds


def letters_only(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts' bytes, with spaces for all characters beyond ASCII that are no letters."""
    at = np.flatnonzero(data >= 0xC0)
    if not len(at):
        return data
    lead = data[at].astype(np.int32)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    points = lead & (0x7F >> size)
    for k in range(1, 4):
        following = data[np.minimum(at + k, len(data) - 1)] & 0x3F
        points = np.where(k < size, points << 6 | following, points)
    kinds = _kinds()[points]
    marks = np.flatnonzero(kinds == 2)
    if len(marks):
        # A run of marks is as its first one's neighbour: part of a word or not.
        opens = np.ones(len(marks), bool)
        opens[1:] = (np.diff(marks) > 1) | (at[marks[1:]] != at[marks[:-1]] + size[marks[:-1]]) | np.isin(at[marks[1:]], offsets)
        first = marks[opens]
        before = data[np.maximum(at[first] - 1, 0)]
        letter = np.where(before < 128, ~NO_LETTER[before], kinds[np.maximum(first - 1, 0)] == 1)
        letter &= ~np.isin(at[first], offsets)
        kinds[marks] = letter[np.cumsum(opens) - 1]
    at, size = at[kinds == 0], size[kinds == 0]
    data = data.copy()
    for k in range(4):
        data[np.minimum(at + k, len(data) - 1)[k < size]] = 32
    return data


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the two, and of the four, bytes that end at each byte; all that
    is no letter counts as one kind of byte."""
    plain = np.concatenate([np.full(3, 32, np.uint32), _PLAIN[data]])
    four = plain[3:] | plain[2:-1] << 8 | plain[1:-2] << 16 | plain[:-3] << 24
    with np.errstate(over="ignore"):
        return ((x * np.uint32(0x9E3779B1)) >> np.uint32(32 - _GRAM_BITS) for x in (four & np.uint32(0xFFFF), four))


class LanguageModel:
    """Byte n-gram likelihoods and scripts of each language."""

    def __init__(self, languages: list[str], texts: list[list[str]]):
        self.languages = languages
        self.scores = np.zeros((2, 1 << _GRAM_BITS, len(languages)), np.float32)
        self.allowed = np.zeros((256, len(languages)), bool)
        for k, own in enumerate(texts):
            data = np.frombuffer(" ".join(own).encode(), np.uint8)
            data = letters_only(data, np.array([0, len(data)]))
            for n, grams in enumerate(_grams(data)):
                counts = np.bincount(grams, minlength=1 << _GRAM_BITS) + 0.1
                self.scores[n, :, k] = np.log(counts / counts.sum())
            scripts = np.bincount(_SCRIPT[data], minlength=256)
            self.allowed[:, k] = scripts >= 0.01 * max(scripts[1:].sum(), 1)
        self.scores -= self.scores.mean(axis=2, keepdims=True) if languages else 0
        self.allowed |= ~self.allowed.any(axis=1, keepdims=True)

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How well each word fits each language; a language that does not use
        the word's script is ruled out."""
        sums = np.zeros((len(data) + 2, len(self.languages)), np.float64)
        pairs, fours = _grams(np.append(data, np.uint8(32)))
        np.cumsum(self.scores[0][pairs] + self.scores[1][fours], axis=0, out=sums[1:])
        script = np.maximum.reduceat(_SCRIPT[data], starts) if len(starts) else np.zeros(0, np.uint8)
        return (sums[ends + 1] - sums[starts] - 1_000.0 * ~self.allowed[script]).astype(np.float32)


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of every word on the best path through each text, where a
    change of language costs ``penalty``.  All texts advance together."""
    if not scores.size:
        return np.zeros(len(scores), np.int16)
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes[0] if len(sizes) else 0) + 1), side="right")
    came = np.zeros(scores.shape, np.int16)
    state = np.zeros((len(sizes), scores.shape[1]), np.float32)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(active.tolist()):
        own, at = state[:n], begins[:n] + step
        best = own.argmax(axis=1)
        top = own[np.arange(n), best][:, None]
        switch = own < top - penalty
        came[at] = np.where(switch, best[:, None], stay)
        own[:] = np.where(switch, top - penalty, own) - top + scores[at]
    labels = np.zeros(len(scores), np.int16)
    current = state.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        labels[at] = current[:n]
        current[:n] = came[at, current[:n]]
    return labels


def train_language_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         language_column: str = "lang") -> LanguageModel:
    """Fit on at most ``TRAINING_ROWS`` labelled texts; rows without a text or a
    language are skipped."""
    usable = labelled.filter(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    rows = bounded_sample(usable, id_column, TRAINING_ROWS).select(
        F.col(text_column).alias("text"), F.col(language_column).alias("language")).collect()
    languages = sorted({row.language for row in rows})
    return LanguageModel(languages, [[row.text for row in rows if row.language == language] for language in languages])


def _spans(names: np.ndarray, labels: np.ndarray, owner: np.ndarray, first: np.ndarray, starts: np.ndarray, ends: np.ndarray,
           texts: np.ndarray) -> pa.Array:
    """A list per text of its stretches of one language.  ``starts`` and ``ends``
    of the words and the start of each of the ``texts`` count characters."""
    opens = np.ones(len(labels), bool)
    opens[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
    opened = np.flatnonzero(opens)
    closed = np.append(opened[1:], len(labels))[:len(opened)] - 1
    begin = texts[owner[opened]]
    spans = pa.StructArray.from_arrays(
        [pa.array(names[labels[opened]], pa.string()), pa.array((starts[opened] - begin).astype(np.int64)),
         pa.array((ends[closed] - begin).astype(np.int64))], ["language", "start", "stop"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(opened, first).astype(np.int32)), spans)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", with_spans: bool = True) -> DataFrame:
    """Add ``lang_pred``, the language of most letters, ``score``, its share of
    the letters, and ``spans``: ``(language, start, stop)`` in characters.  Without
    ``with_spans``, the last one is left out.

    A text that is null or has no letter of any script is ``und`` with score 0 and no spans,
    as is every text if the model has learned no language.  Other columns stay;
    those named like an added one are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ["lang_pred", "score", "spans"][:3 if with_spans else 2]
    piece_bytes = max((_BLOCK_CELLS >> 2) // max(len(model.languages), 1), 1 << 14)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for block in blocks(batches, text_column, 4 * piece_bytes):
            data, offsets = utf8(block.column(text_column))
            letters = letters_only(data, offsets)
            starts, ends, first = word_spans(letters, offsets, NO_LETTER)
            if not model.languages:
                starts, ends, first = starts[:0], ends[:0], first * 0
            scores = np.empty((len(starts), len(model.languages)), np.float32)
            at = 0
            while at < len(starts):
                to = max(int(np.searchsorted(ends, starts[at] + piece_bytes)), at + 1)
                low, high = starts[at], ends[to - 1]
                scores[at:to] = model.word_scores(letters[low:high], starts[at:to] - low, ends[at:to] - low)
                at = to
            labels = best_path(scores, first)
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            characters = np.zeros(len(data) + 1, np.int32)
            np.cumsum((data & 0xC0) != 0x80, dtype=np.int32, out=characters[1:])
            letters = characters[ends] - characters[starts]
            counts = np.bincount(owner * len(names) + labels, letters, (len(first) - 1) * len(names)).reshape(-1, len(names))
            counts[:, -1] += np.diff(first) == 0
            best = counts.argmax(axis=1)
            share = np.where(best == len(names) - 1, 0.0, counts.max(axis=1) / counts.sum(axis=1))
            columns = [pa.array(names[best], pa.string()), pa.array(share)]
            if with_spans:
                columns.append(_spans(names, labels, owner, first, characters[starts], characters[ends], characters[offsets]))
            for name, column in zip(added, columns):
                block = block.append_column(name, column)
            yield block

    docs = docs.drop(*added)
    span = T.StructType().add("language", "string").add("start", "long").add("stop", "long")
    schema = T.StructType([*docs.schema.fields]).add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema.add("spans", T.ArrayType(span)) if with_spans else schema)

