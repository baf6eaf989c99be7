"""Words of Arrow text columns as 64-bit hashes, for numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|-_"


def word_hashes(texts: pa.Array, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts``, and where each text's words start (with an end mark).

    Words are runs of characters other than ASCII white space, A to Z lower-cased. With
    ``bare`` all letters are lower-cased and punctuation around words is dropped. NULL texts
    have no words. Hashes are the same in every process.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts) if bare else pc.ascii_lower(texts))
    flat, starts = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    encoded = flat.dictionary_encode()
    distinct = encoded.dictionary
    if bare:
        distinct = pc.utf8_trim(distinct, PUNCTUATION)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) if len(distinct) else np.zeros(0, np.uint64)
    kept = np.asarray(pc.binary_length(distinct)) > 0
    numbers = encoded.indices.to_numpy()
    keep = kept[numbers] if len(numbers) else np.zeros(0, bool)
    before = np.concatenate([[0], np.cumsum(keep)])
    return hashes[numbers[keep]], before[starts]
