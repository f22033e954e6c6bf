"""Encode texts within a Spark task while minimizing calls to the `tokenizers` library.

Most vocabularies encode each word independently. For those, token ids are cached per word and cache misses are
encoded in batches, which gives the same ids several times faster. A probe at load time checks whether a
vocabulary supports this; otherwise the encoder falls back to encoding whole texts.
"""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from loadbay.llm.arrays import binary_array, bounded_ranges, flatten

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Size limit of the word cache. The whole cache is cleared once it exceeds this.
MAX_REMEMBERED_BYTES = 48 << 20
BYTES_PER_CALL = 4_096

# Detects vocabularies whose tokens span word boundaries or depend on neighboring words.
_PROBE_TEXT = "One of the  words.\n\nIt's 12 345 (in the end) \n  and\tso on,\nnaïve 東京 . ! e.g., example.com"
# Appended to each word when several words are concatenated for a single tokenizer call.
_SEPARATOR = b" ^"
_SPACE, _LF, _FULL_STOP, _COMMA = b" \n.,"


def _ends_with_non_whitespace(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flag end offsets that definitely follow non-whitespace. Non-ASCII whitespace starts with byte C2 or E1-E3."""
    last, second_last, third_last = (
        data.take(ends - offset, mode="clip") for offset in (1, 2, 3)
    )
    return (
        (last > _SPACE)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )


def _word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the offsets of word boundaries in UTF-8 bytes.

    Boundaries fall between texts, at a space or line feed after a non-whitespace character, and at a period
    or comma after an ASCII letter.
    """
    whitespace = np.flatnonzero((data == _SPACE) | (data == _LF))
    punctuation = np.flatnonzero((data == _FULL_STOP) | (data == _COMMA))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[whitespace] = _ends_with_non_whitespace(data, whitespace)
    is_start[punctuation] = np.char.isalpha(data[punctuation - 1].view("S1"))
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


class _GrowableBinaryArray:
    """A binary array that grows in place. Repeatedly copying larger Arrow arrays would fragment worker memory."""

    def __init__(self):
        self._offsets = bytearray(4)
        self._data = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) // 4 - 1

    @property
    def n_bytes(self) -> int:
        return len(self._offsets) + len(self._data)

    def view(self) -> pa.Array:
        """Return a zero-copy Arrow view. It must be released before more values are appended."""
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, *map(pa.py_buffer, (self._offsets, self._data))],
        )

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten(values)
        self._offsets += (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        self._data += data.tobytes()


class WordEncoder:
    """An encoder built from a JSON tokenizer `definition`, with a per-word token id cache."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_str(definition)
        self._model.no_truncation()
        self._model.no_padding()
        self._words = _GrowableBinaryArray()
        self._word_ids = _GrowableBinaryArray()
        probe = pa.array([_PROBE_TEXT])
        separator_ids = self._ask_model(_SEPARATOR)
        self._separator_id = int(separator_ids[0]) if len(separator_ids) == 1 else -1
        self.by_word = self._word_by_word(probe) == self._each_alone(probe)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and their offsets, appending `end_id` to each text if set."""
        data, offsets = flatten(
            self._word_by_word(texts) if self.by_word else self._each_alone(texts)
        )
        ids = data.view(ID_TYPE)
        offsets = offsets // ID_BYTES
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ask_model(self, text: bytes) -> np.ndarray:
        return np.array(
            self._model.encode_batch_fast([text.decode()], add_special_tokens=False)[
                0
            ].ids,
            ID_TYPE,
        )

    def _each_alone(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                self._ask_model(text).tobytes()
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.binary(),
        )

    def _all_together(self, words: pa.Array, joined: np.ndarray) -> pa.Array:
        """Encode `words` in one call on their `joined` text, or individually if the separator count does not match."""
        ids = self._ask_model(joined.tobytes())
        ends = np.flatnonzero(ids == self._separator_id)
        if len(ends) != len(words):
            return self._each_alone(words)
        return binary_array(
            np.delete(ids, ends), ID_BYTES * np.append(0, ends - np.arange(len(ends)))
        )

    def _new_word_ids(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten(words)
        is_batchable = np.isin(
            data[offsets[:-1]], (_SPACE, _LF)
        ) & _ends_with_non_whitespace(data, offsets[1:])
        batchable = words.filter(is_batchable)
        joined, starts = flatten(
            pc.binary_join_element_wise(batchable, _SEPARATOR, b"")
        )
        spans = bounded_ranges(np.diff(starts), BYTES_PER_CALL)
        batches = (
            self._all_together(
                batchable[span], joined[starts[span.start] : starts[span.stop]]
            )
            for span in spans
        )
        ids = pa.concat_arrays(
            [self._each_alone(words.filter(~is_batchable)), *batches]
        )
        return ids.take(np.argsort(np.argsort(is_batchable, kind="stable")))

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct `words`, caching misses. The lookup hashes `words`, not the larger cache."""
        if self._words.n_bytes + self._word_ids.n_bytes > MAX_REMEMBERED_BYTES:
            self._words, self._word_ids = _GrowableBinaryArray(), _GrowableBinaryArray()
        n_cached = len(self._words)
        indices = np.full(len(words) + 1, -1)
        indices[pc.index_in(self._words.view(), words).fill_null(-1).to_numpy()] = (
            np.arange(n_cached, dtype=np.int32)
        )
        indices, is_miss = indices[:-1], indices[:-1] < 0
        indices[is_miss] = n_cached + np.arange(is_miss.sum())
        self._word_ids.extend(self._new_word_ids(words.filter(is_miss)))
        self._words.extend(words.filter(is_miss))
        return self._word_ids.view().take(indices)

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        data, text_starts = flatten(texts)
        word_starts = _word_starts(data, text_starts)
        words = binary_array(data, word_starts).dictionary_encode()
        ids, offsets = flatten(self._recall(words.dictionary).take(words.indices))
        return binary_array(ids, offsets[np.searchsorted(word_starts, text_starts)])
