"""The words of many texts as numbers: cut and told apart or hashed at once by NumPy and Arrow, not one by one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SEPARATOR = 32
# ASCII white space as bytes.split() knows it becomes a space, all else stays.
WHITE_SPACE = bytes(SEPARATOR if 9 <= c <= 13 else c for c in range(256))


def number_words(texts: list[str], table: bytes = WHITE_SPACE) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct words, the number of each word in them, the text it stands in), in reading order.

    `table` maps each byte to itself, to another or to SEPARATOR.
    """
    encoded = [text.encode() for text in texts]
    letters = np.frombuffer(b" ".join(encoded).translate(table), "uint8")
    inside = np.r_[False, letters != SEPARATOR, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.r_[0, np.cumsum(ends - starts)].astype("int64")
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(letters[inside[1:-1]])]).dictionary_encode()
    text_ends = np.cumsum(np.fromiter(map(len, encoded), "int64", len(encoded)) + 1)
    return words.dictionary, words.indices.to_numpy(), np.searchsorted(text_ends, starts, "right")


# What each byte is in hash_tokens: 0 ends a word, 1 is a letter (so are all bytes beyond ASCII), 2 a symbol.
_KINDS = np.array([1 if c > 127 or chr(c).isalpha() else 2 if chr(c).isprintable() and not chr(c).isalnum() and chr(c) not in " _" else 0
                   for c in range(256)], "uint8")
_LOWER = 1 << 40  # adds up to more than the capitals of any text
_CASES = np.array([1 if 65 <= c <= 90 else _LOWER if 97 <= c <= 122 else 0 for c in range(256)], "int64")
_LETTER_HASHES = np.random.default_rng(1).integers(1 << 63, size=256, dtype="uint64") * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHOUTED = np.uint64(0xD6E8FEB86659FD93)


def hash_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each token, the text it stands in), in reading order.

    A token is a run of letters or one ASCII symbol; digits, white space and punctuation beyond ASCII only part
    tokens. Case doesn't count, but words of more than three ASCII capitals and no small letter share one hash.
    """
    encoded = [text.encode() for text in texts]
    lowered = [text.lower().encode() for text in texts]
    # The few texts that change their length with their case keep it, so that both lie side by side.
    lowered = [low if len(low) == len(raw) else raw for low, raw in zip(lowered, encoded)]
    letters = np.frombuffer(b" ".join(encoded), "uint8")
    kinds = np.r_[np.uint8(0), _KINDS[letters], np.uint8(0)]
    _clear_marks(letters, kinds[1:-1])
    in_word, alone, held = kinds == 1, kinds[1:-1] == 2, kinds[1:-1] > 0
    starts = np.flatnonzero(alone | in_word[1:-1] & ~in_word[:-2])
    if not len(starts):
        return np.zeros(0, "uint64"), np.zeros(0, "int64")
    lengths = np.flatnonzero(alone | in_word[1:-1] & ~in_word[2:]) + 1 - starts
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(firsts[-1] + lengths[-1]) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    hashes = np.add.reduceat(_LETTER_HASHES[np.frombuffer(b" ".join(lowered), "uint8")[held]] * powers[places], firsts)
    cases = np.add.reduceat(_CASES[letters[held]], firsts)
    hashes = np.where((cases > 3) & (cases < _LOWER), _SHOUTED, (hashes ^ (hashes >> np.uint64(32))) * _STEP)
    text_ends = np.cumsum(np.fromiter(map(len, encoded), "int64", len(encoded)) + 1)
    return hashes, np.searchsorted(text_ends, starts, "right")


def _clear_marks(letters: np.ndarray, kinds: np.ndarray) -> None:
    """Set kinds to 0 at Latin-1 signs and at general, CJK and full-width punctuation."""
    for lead, seconds, width in ((0xC2, None, 2), (0xE2, 0x80, 3), (0xE3, 0x80, 3), (0xEF, 0xBC, 3)):
        at = np.flatnonzero(letters == lead)
        if seconds is not None:
            at = at[letters[at + 1] == seconds]
        if lead == 0xEF:
            at = at[letters[at + 2] < 0x90]
        for place in range(width):
            kinds[at + place] = 0
