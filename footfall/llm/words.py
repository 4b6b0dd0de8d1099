"""Vectorized word splitting for batches of UTF-8 texts, without a Python object per word."""

import unicodedata
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np

from footfall.llm import arrays

SEPARATOR, DIGIT, LETTER, CAPITAL = range(4)
BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def _classify_char(char: str) -> int:
    if char.isupper():
        return CAPITAL
    return {"L": LETTER, "M": LETTER, "N": DIGIT}.get(
        unicodedata.category(char)[0], SEPARATOR
    )


_ASCII_CHAR_CLASSES = bytes(_classify_char(chr(code)) for code in range(128)) + bytes(
    128
)


@lru_cache(maxsize=2**16)
def _classify_and_casefold(packed: int) -> tuple[int, int]:
    """Return a packed character's class and bytes, case-folded if the byte length is unchanged."""
    encoded = packed.to_bytes(4, "little").rstrip(b"\0")
    char = encoded.decode(errors="replace")[0]
    char_class = _classify_char(char)
    folded = char.casefold().encode()
    can_fold = char_class != SEPARATOR and len(folded) == len(encoded)
    return char_class, int.from_bytes(folded, "little") if can_fold else packed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element i is `data[i:i + 8]` read as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class TextBuffer:
    """Texts concatenated in `data`, each preceded by a newline. Text i starts at `starts[i]`."""

    def __init__(self, texts: Sequence[bytes]):
        self._joined = b"\n".join([b"", *texts, b"\n" * 8])
        self.data = np.frombuffer(self._joined, np.uint8)
        self.starts = (
            arrays.sizes_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text, including its trailing newline."""
        ranges = pairwise(self.starts.tolist())
        return np.array(
            [np.count_nonzero(mask[start:end]) for start, end in ranges], np.int64
        )

    @cached_property
    def folded(self) -> tuple[np.ndarray, np.ndarray]:
        """The case-folded data and the character class of each byte."""
        data = np.frombuffer(self._joined.lower(), np.uint8).copy()
        byte_classes = np.frombuffer(
            self._joined.translate(_ASCII_CHAR_CLASSES), np.uint8
        ).copy()
        lead_offsets = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
        packed = sliding_uint64_view(data)[lead_offsets] & BYTE_MASKS[widths]
        unique_chars, inverse = np.unique(packed, return_inverse=True)
        char_info = np.array(
            [*map(_classify_and_casefold, unique_chars.tolist())], np.int64
        ).reshape(-1, 2)
        char_classes, folded = char_info[inverse].T
        for byte_index in range(4):
            mask = (widths > byte_index) & (char_classes != SEPARATOR)
            byte_classes[lead_offsets[mask] + byte_index] = char_classes[mask]
            data[lead_offsets[mask] + byte_index] = (
                folded[mask] >> 8 * byte_index & 0xFF
            )
        return data, byte_classes

    def words(self) -> "Words":
        """Split on ASCII whitespace, preserving case."""
        return Words(
            self.data, (self.data != 0x20) & (self.data - 0x09 > 4), self.starts
        )

    def terms(self) -> "Words":
        """Extract case-folded runs of letters and digits in any script."""
        data, byte_classes = self.folded
        return Words(data, byte_classes != SEPARATOR, self.starts)


class Words:
    """Word offsets into a buffer.

    Word w is `data[starts[w]:ends[w]]`, and text i contains words `bounds[i]:bounds[i + 1]`.
    """

    def __init__(
        self, data: np.ndarray, word_mask: np.ndarray, text_starts: np.ndarray
    ):
        self.data = data
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.sizes = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.owners(self.counts)

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a zero-padded uint64."""
        return sliding_uint64_view(self.data)[self.starts] & BYTE_MASKS.take(
            self.sizes, mode="clip"
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word."""
        hashes = (
            arrays.mix64(self.heads) + self.sizes.view(np.uint64) * arrays.GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.sizes > 8)
        block_counts = (self.sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, block_counts)
        block_offsets = 8 * arrays.concat_ranges(1, block_counts)
        tail_blocks = sliding_uint64_view(self.data)[
            self.starts[word_indices] + block_offsets
        ]
        tail_blocks &= BYTE_MASKS.take(
            self.sizes[word_indices] - block_offsets, mode="clip"
        )
        block_hashes = arrays.mix64(
            tail_blocks + block_offsets.view(np.uint64) * arrays.GOLDEN_GAMMA
        )
        hashes[long_words] += arrays.segment_sums(
            block_hashes, arrays.sizes_to_offsets(block_counts)
        )
        return hashes

    def spell(self, indices: np.ndarray) -> list[str]:
        """Return the words at `indices` as strings, decoded as one newline-delimited buffer."""
        sizes = self.sizes[indices] + 1
        lines = self.data[arrays.concat_ranges(self.starts[indices], sizes)]
        lines[sizes.cumsum() - 1] = 0x0A
        return lines.tobytes().decode(errors="replace").split("\n")[:-1]


def split_lowercase_words(texts: Sequence[bytes]) -> Words:
    """Split texts on ASCII whitespace, lowercasing only ASCII letters."""
    return TextBuffer([text.lower() for text in texts]).words()
