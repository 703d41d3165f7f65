"""BPE tokenization with a fast path for pre-tokens that encode to a single token.

BPE never merges across pre-tokens, and most pre-tokens are vocabulary entries. A vocabulary match
is not sufficient, though: the merge order may still split the string. Each entry is therefore
encoded once up front, and only those that produce a single token are looked up directly.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starlift.llm.batches import TextBatch, sizes_to_offsets
from starlift.llm.merges import MAX_BYTES, BpeMerges
from starlift.sources import filesystem

ID_BYTES = 4

# Character classes and contraction suffixes used by the byte-level split pattern.
_LETTER, _DIGIT, _SIGN, _SPACE, _UNKNOWN = range(5)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Byte-level vocabularies map bytes with no visible Latin-1 character to U+0100 and above.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_UNICODE_TO_BYTE = {character: byte for byte, character in _BYTE_TO_UNICODE.items()}

# A space after a visible ASCII character always starts a pre-token, regardless of context.
_SPLIT_BOUNDARY = re.compile(rb"(?<=[!-~]) ")
_NEVER_MATCH = re.compile(rb"(?!)")


def pack_token_ids(ids: list[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return b"".join([token.to_bytes(ID_BYTES, "little") for token in ids])


class WholeTokenEncoder(ABC):
    """Batch encoder whose ids match the tokenizer library's output without added tokens."""

    def __init__(
        self,
        vocabulary: Iterable[bytes],
        special_tokens: dict[bytes, int] | None = None,
    ):
        encoded = ((entry, self._library_ids(entry)) for entry in vocabulary)
        verified = {entry: ids[0] for entry, ids in encoded if len(ids) == 1} | (
            special_tokens or {}
        )
        self.whole_tokens = pa.array(list(verified), pa.large_binary())
        self._whole_ids = pa.array(
            [pack_token_ids([i]) for i in verified.values()], pa.large_binary()
        )
        self._border = (
            _NEVER_MATCH
            if any(map(_SPLIT_BOUNDARY.search, special_tokens or ()))
            else _SPLIT_BOUNDARY
        )

    @abstractmethod
    def _library_ids(self, pre_token: bytes) -> list[int]:
        """Encode one pre-token with the underlying tokenizer library."""

    @abstractmethod
    def _split(self, texts: TextBatch) -> np.ndarray:
        """Return the pre-token start offsets in preprocessed texts, plus the final end offset."""

    def _prepare(self, texts: TextBatch) -> TextBatch:
        """Apply tokenizer-specific preprocessing."""
        return texts

    def count(self, texts: TextBatch) -> np.ndarray:
        """Count the tokens in each text. Long texts are split into segments to bound memory."""
        segments, text_offsets = self._prepare(texts).cut(self._border)
        counts = np.concatenate(
            [self._count_chunk(chunk) for chunk in segments.chunks()]
        )
        return np.diff(sizes_to_offsets(counts)[text_offsets])

    def encode(self, texts: TextBatch) -> TextBatch:
        """Return the token ids of each text in ``pack_token_ids`` format."""
        segments, text_offsets = self._prepare(texts).cut(self._border)
        encoded = [self._encode_chunk(chunk).to_arrow() for chunk in segments.chunks()]
        ids = TextBatch.of(pa.concat_arrays(encoded))
        return TextBatch(ids.data, ids.bounds[text_offsets])

    def _count_chunk(self, texts: TextBatch) -> np.ndarray:
        distinct, indices, text_offsets = self._pre_tokens(texts)
        is_whole_token = pc.is_in(distinct, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(distinct), np.int64)
        counts[~is_whole_token] = (
            np.diff(self._merge(distinct.filter(~is_whole_token)).bounds) // ID_BYTES
        )
        return np.diff(sizes_to_offsets(counts[indices])[text_offsets])

    def _encode_chunk(self, texts: TextBatch) -> TextBatch:
        distinct, indices, text_offsets = self._pre_tokens(texts)
        ids = self._whole_ids.take(pc.index_in(distinct, self.whole_tokens))
        merged = self._merge(distinct.filter(ids.is_null())).to_arrow()
        encoded = TextBatch.of(
            pc.replace_with_mask(ids, ids.is_null(), merged).take(indices)
        )
        return TextBatch(encoded.data, encoded.bounds[text_offsets])

    def _merge(self, pre_tokens: pa.Array) -> TextBatch:
        """Encode pre-tokens that are not in the whole-token lookup."""
        ids = [
            pack_token_ids(self._library_ids(pre_token))
            for pre_token in TextBatch.of(pre_tokens).strings()
        ]
        return TextBatch.of(pa.array(ids, pa.large_binary()))

    def _pre_tokens(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Dictionary-encode pre-tokens, returning distinct values, indices and per-text offsets."""
        starts = self._split(texts)
        encoded = TextBatch(texts.data, starts).to_arrow().dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, texts.bounds),
        )


class ByteLevelEncoder(WholeTokenEncoder):
    """Byte-level BPE with the standard split pattern. Special tokens are never split."""

    def __init__(self, tokenizer: Tokenizer, merges: Iterable[str | list[str]]):
        self._tokenizer = tokenizer
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        vocab = tokenizer.get_vocab(with_added_tokens=False)
        byte_ids = [
            vocab.get(chr(byte).translate(_BYTE_TO_UNICODE)) for byte in range(256)
        ]
        if None in byte_ids:
            raise ValueError("a byte-level vocabulary must hold all 256 bytes")
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        self._merges = BpeMerges(
            byte_ids, {(vocab[a], vocab[b]): vocab[a + b] for a, b in pairs}
        )
        added_tokens = {
            t.content.encode(): i
            for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        super().__init__(
            (e.translate(_UNICODE_TO_BYTE).encode("latin-1", "ignore") for e in vocab),
            added_tokens,
        )

    def _merge(self, pre_tokens: pa.Array) -> TextBatch:
        """Apply vectorized merges, falling back to the library for the few long pre-tokens."""
        is_long = pc.binary_length(pre_tokens).to_numpy() > MAX_BYTES
        short_ids = self._merges.apply(
            TextBatch.of(pre_tokens.filter(~is_long))
        ).to_arrow()
        long_ids = super()._merge(pre_tokens.filter(is_long)).to_arrow()
        merged = pc.replace_with_mask(pre_tokens, ~is_long, short_ids)
        return TextBatch.of(pc.replace_with_mask(merged, is_long, long_ids))

    def _library_ids(self, pre_token: bytes) -> list[int]:
        mapped_text = pre_token.decode("latin-1").translate(_BYTE_TO_UNICODE)
        return [token.id for token in self._tokenizer.model.tokenize(mapped_text)]

    def _split(self, texts: TextBatch) -> np.ndarray:
        data = texts.data
        classes = self._byte_classes(texts.data)
        added_spans = self._added_spans(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.bounds] = is_boundary[added_spans.ravel()] = True
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before text. A space joins the next pre-token.
        is_whitespace = classes == _SPACE
        run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        is_start[run_ends[data[run_ends] == ord(" ")] + 1] = False
        while (is_continuation_byte := data[run_ends] >> 6 == 0b10).any():
            run_ends -= is_continuation_byte
        is_start[run_ends] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True

        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _added_spans(self, texts: TextBatch) -> np.ndarray:
        data = texts.data.tobytes()
        bounds = texts.bounds.tolist()
        searches = map(self._added.finditer, [data] * len(bounds), bounds, bounds[1:])
        spans = [match.span() for search in searches for match in search]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        table = self._classes_of(np.arange(256)).tobytes()
        classes = np.frombuffer(bytearray(data).translate(table), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        classes[non_ascii] = np.repeat(self._classes_of(code_points), widths)
        return classes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, using the library on cache misses to match its Unicode version."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ):
            matches = [
                len(pre_tokenize(probe + chr(code_point))) == 1 for probe in "a1!"
            ]
            self._classes[code_point] = matches.index(True) if any(matches) else _SPACE
        return self._classes[code_points]


class SpaceSplitEncoder(WholeTokenEncoder):
    """Encoder that prepends a space to non-empty texts and splits before each run of spaces."""

    def _prepare(self, texts: TextBatch) -> TextBatch:
        strings = texts.to_arrow()
        prefixed = pc.binary_replace_slice(strings, 0, 0, b" ")
        return TextBatch.of(pc.if_else(np.diff(texts.bounds) > 0, prefixed, strings))

    def _split(self, texts: TextBatch) -> np.ndarray:
        is_space = texts.data == ord(" ")
        return np.union1d(
            np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1, texts.bounds
        )


class WordEndEncoder(SpaceSplitEncoder):
    """BPE that drops whitespace and uses an end-of-word suffix. Pre-tokens are space-delimited."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        suffix = tokenizer.model.end_of_word_suffix
        super().__init__(
            f" {e.removesuffix(suffix)}".encode() for e in tokenizer.get_vocab()
        )

    def _library_ids(self, pre_token: bytes) -> list[int]:
        return self._tokenizer.encode(pre_token.decode(), add_special_tokens=False).ids


class SentencePieceEncoder(SpaceSplitEncoder):
    """SentencePiece that preserves spaces, adds a prefix space and has no multi-word pieces."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        pieces = [self._processor.id_to_piece(i) for i in range(len(self._processor))]
        preserves_spaces = self._processor.normalize(" a\n  b ") == "▁▁a\n▁▁b▁"
        if not preserves_spaces or any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(
                "this model changes white space or has pieces that span words"
            )
        super().__init__(
            piece.replace("▁", " ").encode() for piece in pieces if "▁" in piece
        )

    def _library_ids(self, pre_token: bytes) -> list[int]:
        """Encode without the leading space; the library restores it unless the text is empty."""
        return self._processor.encode(pre_token[1:].decode()) or [
            self._processor.piece_to_id("▁")
        ]


@lru_cache(maxsize=3)
def prove_encoder(definition: bytes) -> WholeTokenEncoder:
    """Build an encoder from the contents of a ``tokenizers`` JSON file or a SentencePiece model.

    Raises ``ValueError`` if the tokenizer's pre-tokenization isn't known to be reproduced exactly.
    """
    if not definition.startswith(b"{"):
        return SentencePieceEncoder(definition)
    config = json.loads(definition)
    tokenizer = Tokenizer.from_buffer(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [model.get("dropout"), model.get("type") != "BPE"]
    for token in config["added_tokens"]:
        unsupported_options += [token["single_word"], token["lstrip"], token["rstrip"]]
    if model.get("end_of_word_suffix"):
        preserves_spaces = any(
            tokenizer.encode("  ", add_special_tokens=False).attention_mask
        )
        if not any(unsupported_options) and not preserves_spaces:
            return WordEndEncoder(tokenizer)
    elif pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    ):
        unsupported_options += [config["normalizer"], pre_tokenizer["add_prefix_space"]]
        if not any(unsupported_options) and not model.get("continuing_subword_prefix"):
            return ByteLevelEncoder(tokenizer, model["merges"])
    raise ValueError("only plain byte-level BPE and BPE with word ends are supported")


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Broadcast[WholeTokenEncoder]:
    """Verify a vocabulary's whole tokens once and broadcast the encoder to all executors.

    ``tokenizer_file`` is a Spark-readable URL or a local path. Relative paths are resolved against
    ``$TOKENIZER_DIR``. Only the vocabulary is broadcast.
    """
    if ":/" not in tokenizer_file:
        path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file)
        tokenizer_file = f"file:{os.path.abspath(path)}"
    return spark.sparkContext.broadcast(
        prove_encoder(filesystem.read_bytes(spark, tokenizer_file))
    )
