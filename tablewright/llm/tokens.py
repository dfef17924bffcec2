"""Apply pretrained tokenizers to Arrow arrays of text on executors. Tokenizers are only loaded, never trained.

Common tokenizers never merge tokens across word boundaries. Texts are therefore split into words, and each worker
encodes a distinct word only once and caches the result, which produces the same ids several times faster.
"""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, product
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tablewright.errors import DeclarationError
from tablewright.llm.batches import (
    iter_block_slices,
    bounds_from_sizes,
    to_binary_array,
    to_list_array,
    flatten_bytes,
)

# Bytes of text to encode per batch. Larger batches deduplicate more words but use more memory.
ENCODE_BATCH_BYTES = 4 << 20

# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points starting at 256.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SENTENCEPIECE_SPACE = "▁"

# Splitting at a space is safe if it is not followed by whitespace (detected by its possible UTF-8 leading bytes)
# and not preceded by an ASCII or SentencePiece space (detected by their last bytes).
_IS_SPACE_START_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_SPACE_END_BYTE = np.isin(
    np.arange(256), [ord(" "), _SENTENCEPIECE_SPACE.encode()[-1]]
)

# With a regex pre-tokenizer, it is also safe to split between a byte from the first set and one from the second.
_PATTERN_BOUNDARIES = (
    (string.ascii_letters, ".,;:!?"),
    (string.ascii_letters + string.digits + string.punctuation, "\n"),
)

# Per-word encoding is enabled only if it produces the same ids as whole-text encoding for this text.
_PROBE_TEXT = " It's 12 34 of the  end. \n\n next (New York), e.g. café: so!\nSee a.b;\n\nwhy? 7\n北京 "
_REMEMBERED_BYTES = 96 << 20
_BYTES_PER_CALL = 1 << 16


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a `tokenizers` JSON file or a SentencePiece model, so executors do not need a local copy.

    With `plain_specials`, special token strings in the input are encoded as ordinary text, as in SentencePiece.
    Disable `by_word` for tokenizers with multi-word tokens.
    """

    content: bytes = field(repr=False)
    plain_specials: bool = True
    by_word: bool = True

    @classmethod
    def read(cls, name: str, folder: str | None = None, **options: bool) -> Self:
        """Read a tokenizer file on the driver. `folder` defaults to the `TOKENIZER_DIR` environment variable."""
        if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
            raise DeclarationError(
                f"give the folder that holds {name}, or set TOKENIZER_DIR"
            )
        return cls(Path(folder, name).read_bytes(), **options)


class _JsonTokenizer:
    adds_space, edges = False, _PATTERN_BOUNDARIES

    def __init__(self, file: TokenizerFile):
        # Each task has one core, so the library's thread pool would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(file.content)
        self._tokenizer.encode_special_tokens = file.plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def token_bytes(self) -> list[bytes]:
        remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        byte_decoder = dict(enumerate(remapped_bytes, start=256))
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [
            (token or "").translate(byte_decoder).encode("latin-1", "backslashreplace")
            for token in tokens
        ]


class _SentencePieceTokenizer:
    adds_space, edges, added_tokens = True, (), ()

    def __init__(self, file: TokenizerFile):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file.content)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode texts that already have a prefix space, stripping it because the model adds its own."""
        return self._model.encode([text[1:] for text in texts], num_threads=1)

    def token_bytes(self) -> list[bytes]:
        pieces = enumerate(
            map(self._model.id_to_piece, range(self._model.get_piece_size()))
        )
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self._model.is_byte(token_id)
                else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
            )
            for token_id, piece in pieces
        ]


class CachingEncoder:
    """A tokenizer wrapper with a size-limited cache of token ids per word."""

    def __init__(self, file: TokenizerFile):
        self._tokenizer = (
            _JsonTokenizer if file.content.startswith(b"{") else _SentencePieceTokenizer
        )(file)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._is_edge = np.zeros((256, 256), bool)
        for left_chars, right_chars in self._tokenizer.edges:
            self._is_edge[
                np.ix_(list(left_chars.encode()), list(right_chars.encode()))
            ] = True
        # Use the rarest single-token two-letter word as the separator.
        candidates = [
            f" {first}{second}"
            for first, second in product(string.ascii_lowercase, repeat=2)
        ]
        single_token_words = [
            (ids[0], candidates[i])
            for i, ids in enumerate(self._tokenizer.encode(candidates))
            if len(ids) == 1
        ]
        self._marker_id, self._marker = max(single_token_words, default=(-1, ""))
        probe = pa.array(
            [_PROBE_TEXT + " x ".join([*self._tokenizer.added_tokens, "x"])],
            pa.large_binary(),
        )
        self._by_word = file.by_word and self._word_by_word(probe) == self._whole(probe)

    def token_bytes(self) -> pa.Array:
        """Return the bytes of each token, indexed by token id."""
        return pa.array(self._tokenizer.token_bytes(), pa.large_binary())

    def encode(self, texts: pa.Array, *, after_space: bool = False) -> pa.ListArray:
        """Encode binary texts to token ids without adding special tokens. Invalid UTF-8 is replaced first.

        With `after_space`, each text is encoded with a prefix space, which SentencePiece models always add.
        """
        texts = (
            add_prefix_space(texts)
            if after_space or self._tokenizer.adds_space
            else texts
        )
        return self._word_by_word(texts) if self._by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encoded = [self._ids[:0]]
        for block in iter_block_slices(texts, _BYTES_PER_CALL):
            ids = self._tokenizer.encode(
                [text.decode(errors="replace") for text in texts[block].to_pylist()]
            )
            encoded.append(
                to_list_array(
                    np.fromiter(chain.from_iterable(ids), np.int32),
                    bounds_from_sizes([*map(len, ids)]),
                )
            )
        return pa.concat_arrays(encoded)

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = flatten_bytes(texts)
        space_offsets = np.flatnonzero(data[1:-1] == ord(" ")) + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = (
            ~_IS_SPACE_END_BYTE[data[space_offsets - 1]]
            & ~_IS_SPACE_START_BYTE[data[space_offsets + 1]]
        )
        delimiter_offsets = np.flatnonzero(self._is_edge.any(axis=0).take(data[1:])) + 1
        is_boundary[delimiter_offsets] = self._is_edge[
            data[delimiter_offsets - 1], data[delimiter_offsets]
        ]
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        ids = self._recalled(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[word_bounds.searchsorted(bounds)]
        )

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses.

        A full cache evicts its newer half, because frequent words tend to be in the older half.
        """
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        if len(misses := np.flatnonzero(cache_indices < 0)):
            data, bounds = flatten_bytes(words)
            first_byte, second_byte, last_byte = data.take(
                [bounds[misses], bounds[misses] + 1, bounds[misses + 1] - 1],
                mode="clip",
            )
            is_joinable = (
                (first_byte == ord(" "))
                & ~_IS_SPACE_START_BYTE[second_byte]
                & ~_IS_SPACE_END_BYTE[last_byte]
            )
            cache_indices[np.append(misses[is_joinable], misses[~is_joinable])] = len(
                self._words
            ) + np.arange(len(misses))
            joinable_words = words.take(misses[is_joinable])
            standalone_words = words.take(misses[~is_joinable])
            ids = pa.concat_arrays(
                [
                    self._ids,
                    *self._between_markers(joinable_words),
                    self._whole(standalone_words),
                ]
            )
            self._words, self._ids = (
                pa.concat_arrays([self._words, joinable_words, standalone_words]),
                ids,
            )
        return self._ids.take(cache_indices)

    def _between_markers(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode words joined by a separator, since one long text is much cheaper to encode than many short ones.

        The result is split on the separator's id. If a word itself contains that id, its batch is encoded unjoined.
        """
        for batch in (
            words[block] for block in iter_block_slices(words, _BYTES_PER_CALL)
        ):
            text = (
                self._marker.encode()
                .join([*batch.to_pylist(), b""])
                .decode(errors="replace")
            )
            ids = np.array(self._tokenizer.encode([text])[0], np.int32)
            if len(separator_indices := np.flatnonzero(ids == self._marker_id)) == len(
                batch
            ):
                yield to_list_array(
                    np.delete(ids, separator_indices),
                    np.append(0, separator_indices - np.arange(len(separator_indices))),
                )
            else:
                yield self._whole(batch)


def add_prefix_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty binary text."""
    data, bounds = flatten_bytes(texts)
    is_non_empty = np.diff(bounds) > 0
    return to_binary_array(
        np.insert(data, bounds[:-1][is_non_empty], ord(" ")),
        bounds + bounds_from_sizes(is_non_empty),
    )
