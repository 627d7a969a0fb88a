"""Split texts into dictionary-encoded words without allocating a Python object per word."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from martwright.llm.tasks import sizes_to_offsets, from_byte_buffer, to_byte_buffer

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text i are ``codes[bounds[i]:bounds[i + 1]]``."""

    # The distinct words in UTF-8; a word's code is its index in this array.
    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split each text into maximal runs of characters not in the ASCII ``separators``."""
    data, text_offsets = to_byte_buffer(texts)
    is_word_byte = np.frombuffer(data.translate(_word_byte_mask(separators)), bool)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte > continues_word[1:]) - starts + 1
    words = from_byte_buffer(
        data.translate(None, separators), sizes_to_offsets(lengths)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


@cache
def _word_byte_mask(separators: bytes) -> bytes:
    return bytes(code not in separators for code in range(256))
