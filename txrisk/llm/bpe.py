"""Encode documents to token ids and decode them using a pretrained byte-level BPE vocabulary.

Each task splits its texts on whitespace and encodes each distinct chunk once. Merges are applied by
:mod:`txrisk.llm.merges`. Only normalization and pre-tokenization are delegated to the ``tokenizers`` library, because
the vocabulary depends on that library's Unicode tables.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from txrisk.llm.arrays import list_array, lengths_to_offsets, batch_slices
from txrisk.llm.merges import MergeTable
from txrisk.llm.text import Columns, TextBatch, with_text_columns
from txrisk.schemas import BINARY, INT, LONG, STRING, build_schema

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PACKED_ID_DTYPE = np.dtype("<u4")
OUTPUT_TYPES = {
    "n_tokens": LONG,
    "token_ids": ArrayType(INT),
    "packed_ids": BINARY,
    "decoded": STRING,
}
# Larger slices contain more duplicate chunks, which are encoded only once. Each slice is processed in small batches.
SLICE_BYTES = 2**23
BATCH_BYTES = 2**18
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The tokenizer data serialized with each task, about 1 MB for 50,000 tokens."""

    version: str
    spellings: pa.Array
    merges: MergeTable
    inner_symbols: np.ndarray
    final_symbols: np.ndarray
    special_ids: dict[str, int]
    normalizer: tokenizers.normalizers.Normalizer | None
    splitter: tokenizers.pre_tokenizers.PreTokenizer
    separator: bytes

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Vocabulary:
        """Load a vocabulary from a ``tokenizers`` JSON file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
        content = path.read_bytes()
        config = json.loads(content)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        merge_pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        return cls(
            version=f"{path.stem}-{hashlib.sha256(content).hexdigest()[:12]}",
            spellings=_build_decode_table(
                vocab, special_ids, as_bytes=config["decoder"] is not None
            ),
            merges=MergeTable.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in merge_pairs
                ]
            ),
            inner_symbols=_symbol_ids(vocab, ""),
            final_symbols=_symbol_ids(vocab, suffix),
            special_ids=special_ids,
            normalizer=tokenizer.normalizer,
            splitter=tokenizer.pre_tokenizer,
            separator=b"" if config["decoder"] else b" ",
        )

    def encode(self, texts: TextBatch) -> Iterator[TextBatch]:
        """Yield the packed token ids of each text, in small batches."""
        chunk_starts = np.flatnonzero(_is_chunk_start(texts))
        chunks = (
            TextBatch(texts.data, np.append(chunk_starts, len(texts.data)))
            .to_arrow()
            .dictionary_encode()
        )
        unique_chunks = chunks.dictionary
        chunk_offsets = np.searchsorted(chunk_starts, texts.offsets)
        batches = batch_slices(pc.binary_length(unique_chunks).to_numpy(), BATCH_BYTES)
        encoded = pa.concat_arrays(
            [
                unique_chunks[:0],
                *(
                    self._encode_chunks(unique_chunks[batch]).to_arrow()
                    for batch in batches
                ),
            ]
        )
        for text_slice in batch_slices(texts.lengths, BATCH_BYTES):
            bounds = chunk_offsets[text_slice.start : text_slice.stop + 1]
            ids = TextBatch.of(encoded.take(chunks.indices[bounds[0] : bounds[-1]]))
            yield TextBatch(ids.data, ids.offsets[bounds - bounds[0]])

    def decode(self, packed: TextBatch) -> list[str]:
        """Decode each list of packed token ids to text, skipping out-of-vocabulary ids."""
        ids = packed.data.view(PACKED_ID_DTYPE)
        in_vocab = ids < len(self.spellings)
        counts = np.diff(
            lengths_to_offsets(in_vocab)[packed.offsets // PACKED_ID_DTYPE.itemsize]
        )
        joined = pc.binary_join(
            list_array(counts, self.spellings.take(ids[in_vocab])), self.separator
        )
        return [text.decode(errors="replace") for text in joined.to_numpy(False)]

    def _encode_chunks(self, chunks: pa.Array) -> TextBatch:
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        normalize = self.normalizer.normalize_str if self.normalizer else str
        pre_tokenize = self.splitter.pre_tokenize_str
        words = []
        word_offsets = [0]
        special_ids_by_index = {}
        for chunk in chunks.to_numpy(False):
            for segment in special_pattern.split(chunk.decode(errors="replace")):
                if segment in self.special_ids:
                    # Use a single-symbol placeholder word so that no merge applies to the special token.
                    special_ids_by_index[len(words)] = self.special_ids[segment]
                    words.append("?")
                else:
                    words += [word for word, _ in pre_tokenize(normalize(segment))]
            word_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols = self.inner_symbols[code_points]
        symbols[last_indices] = self.final_symbols[code_points[last_indices]]
        symbols[last_indices[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )
        tokens, counts = self.merges.apply(symbols, lengths)
        return TextBatch(
            tokens.astype(PACKED_ID_DTYPE).view(np.uint8),
            lengths_to_offsets(counts)[word_offsets] * PACKED_ID_DTYPE.itemsize,
        )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: tuple[str, ...] = ("n_tokens", "token_ids"),
) -> DataFrame:
    """Tokenize ``text`` without truncation or a shuffle, and add the columns listed in ``outputs``.

    The options are ``n_tokens``, ``token_ids`` (an array), ``packed_ids`` (little-endian unsigned 32-bit integers) and
    ``decoded`` (the ids decoded back to text). No special tokens are added, but any that appear literally in the text
    are mapped to their ids. Null or empty text produces no tokens.
    """

    def build_columns(packed: TextBatch) -> Columns:
        counts = packed.lengths // PACKED_ID_DTYPE.itemsize
        builders = {
            "n_tokens": lambda: counts,
            "token_ids": lambda: list_array(
                counts, packed.data.view(PACKED_ID_DTYPE).astype(np.int32)
            ),
            "packed_ids": lambda: packed.to_arrow().cast(pa.binary()),
            "decoded": lambda: vocabulary.decode(packed),
        }
        return {name: builders[name]() for name in outputs}

    output_schema = build_schema(**{name: OUTPUT_TYPES[name] for name in outputs})
    return with_text_columns(
        docs,
        lambda texts: map(build_columns, vocabulary.encode(texts)),
        output_schema,
        "text",
        SLICE_BYTES,
    )


def decode(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``packed_ids`` into a ``decoded`` column, keeping special tokens. Null decodes to an empty string.

    A vocabulary with a byte-level decoder restores the original text. Without a decoder, the tokens are joined with
    spaces.
    """
    return with_text_columns(
        encoded_docs,
        lambda packed: {"decoded": vocabulary.decode(packed)},
        build_schema(decoded=STRING),
        "packed_ids",
    )


def _is_chunk_start(texts: TextBatch) -> np.ndarray:
    """Mark text starts and the last whitespace before each word. No token spans or depends on these boundaries."""
    is_space = texts.is_space()
    maybe_space = (
        is_space | np.isin(np.arange(256), MULTIBYTE_SPACE_LEAD_BYTES)[texts.data]
    )
    is_text_start = texts.is_first()
    return is_text_start | (is_space & ~np.roll(maybe_space | is_text_start, -1))


def _byte_alphabet() -> dict[str, int]:
    """Map BPE characters to bytes. Visible bytes use their own character; the rest are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _symbol_ids(vocab: dict[str, int], suffix: str) -> np.ndarray:
    alphabet = _byte_alphabet()
    lookup = np.zeros(ord(max(alphabet)) + 1, np.int32)
    lookup[[ord(character) for character in alphabet]] = [
        vocab[character + suffix] for character in alphabet
    ]
    return lookup


def _build_decode_table(
    vocab: dict[str, int], special_ids: dict[str, int], as_bytes: bool
) -> pa.Array:
    alphabet = _byte_alphabet()
    bytes_by_id = {
        token_id: bytes(map(alphabet.get, token)) if as_bytes else token.encode()
        for token, token_id in vocab.items()
    }
    bytes_by_id |= {token_id: token.encode() for token, token_id in special_ids.items()}
    return pa.array(
        [bytes_by_id[token_id] for token_id in range(len(bytes_by_id))], pa.binary()
    )


def _check_supported(config: dict) -> None:
    """Raise ``ValueError`` for options that would produce different token ids than the ``tokenizers`` library."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizer = config["normalizer"] or {}
    pre_tokenizers = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    normalizers = normalizer.get("normalizers", [normalizer])
    match_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if normalizer else []),
    )
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "symbols other than bytes": pre_tokenizers[-1].get("type") != "ByteLevel",
        "add_prefix_space": pre_tokenizers[-1].get("add_prefix_space"),
        "this normalizer": {step.get("type") for step in normalizers}
        - {None, "NFC", "NFD", "Lowercase", "Replace"},
        "this decoder": (config["decoder"] or {}).get("type")
        not in (None, "ByteLevel"),
        "options on added tokens": any(
            token[option]
            for token in config["added_tokens"]
            for option in match_options
        ),
        **{
            option: model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
    }
    if found := [name for name, present in unsupported.items() if present]:
        raise ValueError(
            f"the tokenizer file is not supported, because it uses {', '.join(found)}"
        )
