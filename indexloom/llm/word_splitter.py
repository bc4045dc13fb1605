"""Vectorised pre-tokenization for byte-level BPE.

Produces the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?L+| ?N+| ?[^SLN]+|S+(?![^S])|S+``, where L, N
and S are letters, numbers and whitespace. Each match boundary depends only on a few neighbouring
characters, so all boundaries in a chunk of text can be computed in a few array operations.
"""

import re
from collections.abc import Sequence

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from indexloom.llm.arrays import Ragged, run_start_mask

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
# English contraction suffixes that are split into separate words, listed without the apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split(texts: Ragged, special_tokens: Sequence[bytes]) -> tuple[Ragged, np.ndarray]:
    """Split UTF-8 texts into words, returning the words and the word count per text.

    Each special token is a single word, and the segments around it are split as separate texts.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.bounds] = True
    special_spans = _find_special_tokens(texts, special_tokens)
    for start, end in special_spans:
        is_boundary[[start, end]] = True

    classes = _byte_classes(data)
    is_word_start = is_boundary | np.append(run_start_mask(classes), True)
    _split_trailing_whitespace(data, classes, is_boundary, is_word_start)
    _split_contractions(data, is_boundary, is_word_start)
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False

    offsets = np.flatnonzero(is_word_start)
    return Ragged(data, np.diff(offsets)), np.diff(
        np.searchsorted(offsets, texts.bounds)
    )


def _find_special_tokens(
    texts: Ragged, special_tokens: Sequence[bytes]
) -> list[tuple[int, int]]:
    data = texts.values.tobytes()
    if not any(token in data for token in special_tokens):
        return []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    offsets = texts.bounds.tolist()
    return [
        match.span()
        for start, end in zip(offsets, offsets[1:])
        for match in pattern.finditer(data, start, end)
    ]


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    is_multibyte = data >= 0x80
    codepoints = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    table = _class_table(np.union1d(codepoints, np.arange(0x80)))
    classes = table[:0x100].take(data)
    classes[is_multibyte] = np.repeat(
        table[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
    )
    return classes


def _class_table(codepoints: np.ndarray) -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the tokenizers library because its Unicode version differs from Python's.
    """
    characters = "".join(map(chr, codepoints.tolist()))
    table = np.zeros(codepoints[-1] + 0x100, np.uint8)
    for class_id, pattern in _CHAR_CLASS_PATTERNS.items():
        runs = Split(Regex(f"[^{pattern}]+"), "removed").pre_tokenize_str(characters)
        table[[ord(character) for run, _ in runs for character in run]] = class_id
    return table


def _split_trailing_whitespace(
    data: np.ndarray,
    classes: np.ndarray,
    is_boundary: np.ndarray,
    is_word_start: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; an ASCII space becomes its prefix."""
    is_space = classes == _SPACE
    last_space_offsets = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    )
    is_ascii_space = data[last_space_offsets] == ord(" ")
    is_word_start[last_space_offsets[is_ascii_space] + 1] = False
    while (is_continuation_byte := data[last_space_offsets] & 0xC0 == 0x80).any():
        last_space_offsets -= is_continuation_byte
    is_word_start[last_space_offsets] = True


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
