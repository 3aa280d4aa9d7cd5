"""Split batches of texts into pieces and number the distinct ones, inside Arrow."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def distinct_pieces(lists: pa.ListArray) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct strings of all lists, each string's place among them, and the length of each list."""
    coded = lists.flatten().cast(pa.binary()).dictionary_encode()
    return coded.dictionary.to_pylist(), np.asarray(coded.indices), np.asarray(lists.value_lengths()).astype(np.int64)


def distinct_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """`distinct_pieces` of the texts' words, which ASCII white space separates; null has none."""
    words, places, lengths = distinct_pieces(pc.ascii_split_whitespace(pc.fill_null(texts, "")))
    if b"" in words:  # left where a text starts or ends with white space
        blank = places == words.index(b"")
        lengths -= np.bincount(np.repeat(np.arange(len(lengths)), lengths)[blank], minlength=len(lengths))
        places = places[~blank]
    return words, places, lengths
