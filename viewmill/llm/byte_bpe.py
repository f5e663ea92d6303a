"""Byte-level BPE tokenization with SentencePiece, using a model built directly from a rank file.

Each byte maps to one printable character, each token becomes a piece made of those characters, and
a piece's score is its negative rank. SentencePiece merges the highest-scoring adjacent pair first,
so merges follow rank order exactly. The token ids match tiktoken's; tiktoken itself is only used
to determine which characters it classifies as letters, digits and whitespace.
"""

import base64
import codecs
import struct
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.llm.batches import as_strings, iter_chunks, make_text_udf
from viewmill.llm.columns import with_struct_fields

# Pre-tokenization pattern of the public byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the letter U+0100 + b so that pieces never contain whitespace or control characters.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}
_PRE_TOKEN_CACHE_SIZE = 300_000
# One character from each class in the split pattern, chosen so that it is not also a literal in the pattern.
_CLASS_REPRESENTATIVES = {r"\p{L}": "é", r"\p{N}": "²", r"\s": "\u2003"}


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: bytes | int | float) -> bytes:
    """Serialize one field of a protobuf message."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_ALPHABET)[0]


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialized BPE model with ranks as piece ids. Ranks must be contiguous from 0 and cover every byte."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))) or b"" in ranks:
        raise ValueError("the ranks must number non-empty tokens from 0 without gaps")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("every single byte needs a rank")
    # Field numbers and enum values come from SentencePiece's ModelProto. A piece is (1 text, 2 score, 3 type).
    pieces = [
        _encode_protobuf_field(1, _token_to_piece(token).encode())
        + _encode_protobuf_field(2, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    unk_piece = _encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(3, 2)
    trainer_spec = _encode_protobuf_field(3, 2)  # model type: BPE
    # Disable the dummy prefix, whitespace removal and whitespace escaping.
    normalizer_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, 0)
        + _encode_protobuf_field(4, 0)
        + _encode_protobuf_field(5, 0)
    )
    return (
        b"".join(_encode_protobuf_field(1, piece) for piece in [*pieces, unk_piece])
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normalizer_spec)
    )


@cache
def stand_ins() -> dict[int, str]:
    """Map code points that tiktoken and ``regex`` classify differently to unambiguous ones in tiktoken's class.

    The libraries follow different Unicode versions, so they disagree on recently added characters.
    """
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_classes, tiktoken_classes = {}, {}
    for pattern, representative in _CLASS_REPRESENTATIVES.items():
        encoding = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        tiktoken_classes |= dict.fromkeys(
            bytes(encoding.encode_ordinary(all_chars)).decode(), representative
        )
        regex_classes |= dict.fromkeys(
            regex.findall(pattern, all_chars), representative
        )
    return {
        ord(char): tiktoken_classes.get(char, "\ufffd")
        for char, _ in regex_classes.items() ^ tiktoken_classes.items()
    }


class Codec:
    """Per-task BPE encoder and decoder. ``masks`` maps code points to substitutes used only for pre-tokenization."""

    def __init__(
        self,
        model: bytes,
        pattern: str = SPLIT_PATTERN,
        masks: Mapping[int, str] | None = None,
    ):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._pattern = regex.compile(pattern)
        self._masks = masks or {}
        self._masked = frozenset(map(chr, self._masks))
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        self._ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self._bytes = pa.array(
            [piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1") for piece in pieces]
        )
        self._encoded: dict[str, bytes] = {}

    def _learn(self, pre_tokens: list[str]) -> None:
        pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        for pre_token, piece, ids in zip(
            pre_tokens, pieces, self._processor.encode(pieces, num_threads=1)
        ):
            # A pre-token found in the vocabulary encodes as that token, even if no merge sequence produces it.
            ids = [self._ids[piece]] if piece in self._ids else ids
            self._encoded[pre_token] = struct.pack(f"={len(ids)}i", *ids)

    def _split_masked(self, text: str) -> list[str]:
        return [
            text[slice(*match.span())]
            for match in self._pattern.finditer(text.translate(self._masks))
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        strings = as_strings(texts)
        pre_tokenized = [self._pattern.findall(text) for text in strings]
        unique_pre_tokens = set(chain.from_iterable(pre_tokenized))
        if not self._masked.isdisjoint("".join(unique_pre_tokens)):
            pre_tokenized = [self._split_masked(text) for text in strings]
            unique_pre_tokens = set(chain.from_iterable(pre_tokenized))
        if len(self._encoded) > _PRE_TOKEN_CACHE_SIZE:
            self._encoded.clear()
        self._learn(list(unique_pre_tokens.difference(self._encoded)))
        encoded = [
            b"".join(map(self._encoded.__getitem__, pre_tokens))
            for pre_tokens in pre_tokenized
        ]
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or out-of-vocabulary id."""
        flat_ids = ids.flatten()
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        in_vocabulary = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._bytes))
        )
        tokens = self._bytes.take(pc.if_else(in_vocabulary, flat_ids, None))
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


def encode(
    docs: DataFrame,
    model: bytes,
    pattern: str = SPLIT_PATTERN,
    decode_again: bool = False,
) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``, encoding each pattern match separately, without special tokens.

    If ``decode_again`` is set, the same pass also adds ``decoded``, the ids decoded back to bytes.
    Null or empty text yields no ids, and invalid UTF-8 is read as U+FFFD. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through unless an output column has the same name. Does not shuffle.
    """
    masks = stand_ins()

    def make_encoder():
        codec = Codec(model, pattern, masks)

        def encode_batch(texts: pa.Array) -> dict:
            ids = codec.encode(texts)
            return {
                "token_ids": ids,
                "decoded": codec.decode(ids) if decode_again else None,
            }

        return encode_batch

    schema = "token_ids array<int>" + (", decoded binary" if decode_again else "")
    return with_struct_fields(docs, make_text_udf(make_encoder, schema)("text"))


def decode(df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: empty for a null list, null for a null or unknown id."""

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(model)
        for batch in batches:
            yield from map(
                codec.decode,
                iter_chunks(batch, pc.list_value_length(batch).fill_null(0).to_numpy()),
            )

    return with_struct_fields(
        df, F.struct(decode_batches("token_ids").alias("decoded"))
    )
