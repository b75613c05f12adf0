"""Split texts at pre-tokenization boundaries so that each distinct part is tokenized only once."""

import numpy as np
import pyarrow as pa

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_MAYBE_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def split_texts(
    texts: pa.Array, by_word: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded parts and the offsets delimiting each text's parts.

    With ``by_word``, a new part starts at each single space before a word. Otherwise each text is
    one part. An empty text has no parts.
    """
    offsets, data = string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_word:
        is_boundary[1:-2] = (
            (data[1:-1] == 0x20) & (data[:-2] != 0x20) & ~_MAYBE_WHITESPACE[data[2:]]
        )
        is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    part_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(data)
    )
    return parts.dictionary_encode(), np.searchsorted(part_offsets, offsets)


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (rebased to zero) and the data bytes of an Arrow string array."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
