"""Encode texts as token ids and split the token stream into fixed-length sequences."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from footfall.llm import arrays
from footfall.llm.words import TextBuffer, Words

_SLOT_BITS = 22
_POOL_IDS = 2**23
_WORD_BATCH_SIZE = 512
_PROBE_TEXT = " It's  two\tlines,\r\nSo é 12 x\x0b\x0c(y) \n"

# CLIP's tokenizer splits lowercased text into pre-tokens: letters, punctuation, or a single digit.
_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRETOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _PRETOKEN_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_END_OF_WORD_SUFFIX = "</w>"
# ASCII punctuation, excluding "'" (used in contractions) and "<" (used in special tokens).
_PUNCTUATION_CHARS = r"!-&(-/:;=-@\[-`{-~"
# Latin and Cyrillic letters, digits and punctuation that CLIP handles the same in any context.
_PLAIN_WORD_RE = re.compile(f"[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ0-9{_PUNCTUATION_CHARS}]+")
_NON_LETTER_RE = re.compile(f"([0-9]|[{_PUNCTUATION_CHARS}]+)")


@dataclass(frozen=True)
class Vocabulary:
    """A `tokenizers` JSON definition with its vocabulary size and end-of-document token id."""

    definition: str
    size: int
    end_id: int

    @classmethod
    def load(cls, path: str, end_id: int) -> "Vocabulary":
        """Load a tokenizer file. Only the driver needs the file; tasks receive its contents."""
        definition = Path(path).read_text(encoding="utf-8")
        size = _get_vocab_size(definition)
        if not 0 <= end_id < size:
            raise ValueError(f"{path} has no id {end_id}")
        return cls(definition, size, end_id)

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.size <= 2**16 else "<u4")

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Encode each text as packed token ids, appending `end_id` but no other special tokens."""
        ids, offsets = _get_encoder(self.definition, self.dtype).encode(texts)
        return arrays.pack_segments(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )


def _get_vocab_size(definition: str) -> int:
    """Return the largest id plus one. Avoids building a tokenizer, whose memory is never freed."""
    config = json.loads(definition)
    vocab = config["model"]["vocab"]
    if isinstance(vocab, list):
        vocab = {piece: token_id for token_id, (piece, _) in enumerate(vocab)}
    # Added tokens missing from the model's vocabulary are assigned the next available ids.
    added_tokens = {
        token["content"] for token in config.get("added_tokens", [])
    } - vocab.keys()
    return max(max(vocab.values(), default=-1) + 1, len(vocab) + len(added_tokens))


def _supports_pretoken_split(definition: str, tokenizer: Tokenizer) -> bool:
    """Check that a plain word always encodes to the concatenated ids of its pre-tokens.

    The model must also mark the last token of each pre-token with the end-of-word suffix.
    """
    config = json.loads(definition)
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    return (
        all(
            config.get(name) == expected
            for name, expected in _PRETOKENIZER_CONFIG.items()
        )
        and config["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not any(
            map(
                _PLAIN_WORD_RE.fullmatch,
                map(tokenizer.normalizer.normalize_str, added_tokens),
            )
        )
    )


class _PretokenModel:
    """Runs a tokenizer's model on pre-tokens, skipping the costly normalization and regex split."""

    def __init__(self, tokenizer: Tokenizer):
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        space_split = pre_tokenizers.CharDelimiterSplit(
            byte_level.pre_tokenize_str(" ")[0][0]
        )
        self._tokenizer = Tokenizer(tokenizer.model)
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [byte_level, space_split]
        )
        vocab = self._tokenizer.get_vocab()
        self._closes = np.zeros(max(vocab.values(), default=0) + 1, bool)
        self._closes[
            [vocab[token] for token in vocab if token.endswith(_END_OF_WORD_SUFFIX)]
        ] = True

    def encode(self, pretokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and the length of each group ending in an end-of-word id."""
        token_ids = []
        for batch in batched(pretokens, _WORD_BATCH_SIZE):
            token_ids += self._tokenizer.encode_batch_fast([" ".join(batch)])[0].ids
        ids = np.array(token_ids, np.int64)
        return ids, np.diff(np.flatnonzero(self._closes[ids]), prepend=-1)


class _CachingEncoder:
    """An encoder that caches the ids of recent words if the tokenizer encodes words independently.

    Where supported, pre-tokens are cached too, so the model encodes "shop" only once for "Shop",
    "shop," and "(SHOP)". A span is a (start, count) pair into the pool of cached token ids.
    """

    def __init__(self, definition: str, dtype: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_PROBE_TEXT) == self._ids(
            _PROBE_TEXT.split(), is_pretokenized=True
        )
        use_pretokens = _supports_pretoken_split(definition, self._tokenizer)
        self._run_model = _PretokenModel(self._tokenizer) if use_pretokens else None
        self._keys = np.zeros(2**_SLOT_BITS, np.uint64)
        self._places = np.zeros((2**_SLOT_BITS, 2), np.int32)
        self._pool = np.zeros(_POOL_IDS, dtype)
        self._used = 0

    def _ids(self, text, **options) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False, **options).ids

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if not self._by_word:
            ids_per_text = [self._ids(text.decode(errors="replace")) for text in texts]
            ids = np.array(
                [token for text_ids in ids_per_text for token in text_ids],
                self._pool.dtype,
            )
            return ids, arrays.sizes_to_offsets(
                np.array([len(text_ids) for text_ids in ids_per_text])
            )
        if self._used > 0.9 * _POOL_IDS:
            self._keys[:], self._used = 0, 0
        words = TextBuffer(texts).words()
        starts, counts = self._recall(
            words, self._learn if self._run_model else self._tokenize
        ).T
        return (
            self._pool[arrays.concat_ranges(starts, counts)],
            arrays.sizes_to_offsets(counts)[words.bounds],
        )

    def _recall(
        self, words: Words, encode_misses: Callable[[list[str]], np.ndarray]
    ) -> np.ndarray:
        """Look up each word's span, calling `encode_misses` for words that are not cached."""
        slots = arrays.hash_to_bucket(words.hashes, _SLOT_BITS)
        spans = self._places.take(slots, axis=0)
        misses = np.flatnonzero(self._keys[slots] != words.hashes)
        hashes, first_indices, inverse = np.unique(words.hashes[misses], True, True)
        new_spans = encode_misses(words.spell(misses[first_indices]))
        spans[misses] = new_spans[inverse]
        unique_slots, to_cache = np.unique(
            slots[misses[first_indices]], return_index=True
        )
        self._keys[unique_slots], self._places[unique_slots] = (
            hashes[to_cache],
            new_spans[to_cache],
        )
        return spans

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode uncached words and return their spans. Plain words bypass the full tokenizer."""
        is_plain = np.fromiter(
            map(bool, map(_PLAIN_WORD_RE.fullmatch, words)), bool, len(words)
        )
        spans = np.empty((len(words), 2), np.int64)
        spans[~is_plain] = self._tokenize([words[i] for i in np.flatnonzero(~is_plain)])
        spans[is_plain] = self._join_runs("\n".join(compress(words, is_plain.tolist())))
        return spans

    def _join_runs(self, lines: str) -> np.ndarray:
        """Return spans for plain words, one per line. A single-pre-token word reuses that span."""
        pretokens = TextBuffer(
            " ".join(_NON_LETTER_RE.split(lines.lower())).encode().splitlines()
        ).words()
        pretoken_spans = self._recall(pretokens, self._tokenize_runs)
        spans = pretoken_spans[pretokens.bounds[:-1]]
        is_multipart = pretokens.counts > 1
        ids = self._pool[
            arrays.concat_ranges(*pretoken_spans[is_multipart[pretokens.owners]].T)
        ]
        spans[is_multipart] = self._keep(
            ids,
            arrays.segment_sums(pretoken_spans[:, 1], pretokens.bounds)[is_multipart],
        )
        return spans

    def _tokenize_runs(self, pretokens: list[str]) -> np.ndarray:
        ids, counts = self._run_model.encode(pretokens)
        # A pre-token's boundary is lost if the model has no end-of-word token for its last byte.
        return (
            self._keep(ids, counts)
            if len(counts) == len(pretokens)
            else self._tokenize(pretokens)
        )

    def _tokenize(self, words: list[str]) -> np.ndarray:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            np.add.at(counts, start + np.array(encoding.word_ids, np.int64), 1)
        return self._keep(ids, counts)

    def _keep(self, ids: np.ndarray | list[int], counts: np.ndarray) -> np.ndarray:
        """Append the words' token ids to the pool and return each word's span."""
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return np.stack([start + arrays.sizes_to_offsets(counts)[:-1], counts], axis=1)


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


@dataclass(frozen=True)
class DocumentPieces:
    """Document slices that each lie within a single sequence, in document order."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def cut(positions: np.ndarray, lengths: np.ndarray, window: int) -> DocumentPieces:
    """Split documents at sequence boundaries, given their positions in the token stream."""
    first_sequences = positions // window
    counts = (positions + lengths - 1) // window - first_sequences + 1
    document = arrays.owners(counts)
    sequence = arrays.concat_ranges(first_sequences, counts)
    start = np.maximum(positions[document], sequence * window)
    end = np.minimum((positions + lengths)[document], (sequence + 1) * window)
    return DocumentPieces(
        document, start - positions[document], end - start, sequence, start % window
    )
