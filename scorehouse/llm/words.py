"""Word arrays for Arrow text columns, shared by the operators that work on words.

A word is a maximal run of characters other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """The words of a column of texts: word ``i`` of the batch is ``vocabulary[codes[i]]``, and
    text ``d`` holds the words ``starts[d]`` to ``starts[d + 1]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, equal on every machine."""
        return word_hashes(self.vocabulary)[self.codes]


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    if len(vocabulary) == 0:
        return np.zeros(0, dtype=np.uint64)
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False)


def split_words(texts: pa.Array) -> Words:
    """Words of every text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    # White space at either end of a text leaves empty strings, which are no words.
    blank = pc.index(encoded.dictionary, pa.scalar("", pa.string())).as_py()
    if blank >= 0:
        filled = codes != blank
        starts = np.concatenate([[0], np.cumsum(filled)])[starts]
        codes = codes[filled]
    return Words(codes, encoded.dictionary, starts)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``max_bytes`` of text each, so that memory
    does not depend on how many rows a batch has. A longer text makes a run of its own."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = (np.cumsum(sizes.astype(np.int64)) - sizes) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
