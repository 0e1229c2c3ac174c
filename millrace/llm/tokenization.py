"""SentencePiece encoding and decoding that matches the output of the sentencepiece library.

Each task splits a few megabytes of text into words, applies BPE merges once per distinct word, and gathers the token
ids. No shuffle is required, and only the text column is sent to Python workers.
"""

import sys
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import apply_in_slices, flatten_utf8, lengths_to_offsets
from millrace.llm.corpus import text_or_empty, with_struct_fields
from millrace.llm.piece_merges import MergeTable, merge_words
from millrace.llm.piece_model import SPACE_MARK, PieceType, Piece, PieceModel

_CODE_POINTS = sys.maxunicode + 1
# The smallest code points that need two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)
# Each byte outside a valid UTF-8 sequence decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Encoder:
    """Lookup tables for encoding texts as token ids.

    A symbol is a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point. Each
    character that occurs in a multi-character piece gets its own class, and ``joinable`` marks the pairs of classes
    that are adjacent in at least one piece.
    """

    prefix: str
    n_pieces: int
    piece_characters: np.ndarray
    character_ids: np.ndarray
    classes: np.ndarray
    joinable: np.ndarray
    byte_ids: np.ndarray
    merges: MergeTable

    @classmethod
    def of(cls, model: PieceModel) -> "Encoder":
        """Build an encoder from the model's vocabulary."""
        vocab = {
            piece.text: (id_, piece.score)
            for id_, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted({s for _, s in vocab.values()}, reverse=True)
            )
        }
        mergeable_chars = sorted(
            {character for text in vocab if len(text) > 1 for character in text}
        )
        symbol_by_text = {
            character: len(model.pieces) + ord(character)
            for character in mergeable_chars
        }
        symbol_by_text |= {text: id_ for text, (id_, _) in vocab.items()}
        merges = [
            (
                symbol_by_text[text[:split]],
                symbol_by_text[text[split:]],
                rank_by_score[score],
                id_,
            )
            for text, (id_, score) in vocab.items()
            for split in range(1, len(text))
            if text[:split] in symbol_by_text and text[split:] in symbol_by_text
        ]
        classes = np.zeros(max(map(ord, mergeable_chars), default=0) + 2, np.int32)
        classes[[*map(ord, mergeable_chars)]] = np.arange(1, len(mergeable_chars) + 1)
        joinable = np.zeros((len(mergeable_chars) + 1,) * 2, bool)
        for left, right in {pair for text in vocab for pair in pairwise(text)}:
            joinable[classes[ord(left)], classes[ord(right)]] = True
        single_char_pieces = np.array(
            [(ord(text), id_) for text, (id_, _) in vocab.items() if len(text) == 1]
        ).T
        byte_ids = {
            piece.text: id_
            for id_, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        }
        return cls(
            SPACE_MARK if model.adds_leading_space else "",
            len(model.pieces),
            *single_char_pieces,
            classes,
            joinable,
            np.array([byte_ids[f"<0x{byte:02X}>"] for byte in range(256)]),
            MergeTable.of(merges),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        escaped_texts = [
            self.prefix + text.replace(" ", SPACE_MARK) if text else ""
            for text in texts.to_pylist()
        ]
        code_points = np.frombuffer("".join(escaped_texts).encode("utf-32-le"), "<i4")
        text_offsets = lengths_to_offsets([len(text) for text in escaped_texts])
        word_offsets = self._word_offsets(code_points, text_offsets)
        words = _binary_array(
            code_points, word_offsets * code_points.itemsize
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _word_offsets(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Find word boundaries: characters that are never adjacent in a piece cannot merge, so split between them."""
        classes = self.classes.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self.joinable.take(
            classes[:-1] * len(self.joinable) + classes[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_utf8(words)
        symbol_by_code_point = np.arange(_CODE_POINTS, dtype=np.int32) + self.n_pieces
        symbol_by_code_point[self.piece_characters] = self.character_ids
        symbols, offsets = merge_words(
            symbol_by_code_point[data.view("<i4")], np.diff(offsets) // 4, self.merges
        )
        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        is_unknown = symbols >= self.n_pieces
        code_points = (symbols[is_unknown] - self.n_pieces).astype("<i4")
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, code_points, "right"
        )
        ids = np.repeat(symbols, token_counts).astype(np.int32)
        utf8 = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(is_unknown, token_counts)] = self.byte_ids[utf8]
        return pa.ListArray.from_arrays(lengths_to_offsets(token_counts)[offsets], ids)


@dataclass(frozen=True)
class Decoder:
    """Lookup tables for decoding. ``surfaces`` holds the bytes of every id, followed by the start-of-text variants."""

    surfaces: pa.Array
    is_control: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> "Decoder":
        """Build a decoder from the model's vocabulary."""

        def get_surface(piece: Piece, is_first: bool) -> bytes:
            if piece.kind == PieceType.BYTE:
                return bytes.fromhex(piece.text[3:-1])
            if piece.kind != PieceType.NORMAL:
                return (
                    model.unknown_surface.encode()
                    if piece.kind == PieceType.UNKNOWN
                    else b""
                )
            text = (
                piece.text.removeprefix(SPACE_MARK)
                if is_first and model.adds_leading_space
                else piece.text
            )
            return text.replace(SPACE_MARK, " ").encode()

        surfaces = [
            get_surface(piece, is_first)
            for is_first in (False, True)
            for piece in model.pieces
        ]
        is_control = np.array(
            [piece.kind == PieceType.CONTROL for piece in model.pieces]
        )
        return cls(pa.array(surfaces, pa.large_binary()), is_control)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.int64)
        n_pieces = len(self.is_control)
        if len(ids) and not 0 <= ids.min() <= ids.max() < n_pieces:
            raise ValueError(f"ids must lie between 0 and {n_pieces - 1}")
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        is_control = self.is_control[ids]
        non_control_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += n_pieces
        data, byte_offsets = flatten_utf8(self.surfaces.take(ids))
        # A UTF-8 sequence cannot span a control piece, so decode the segments between control pieces separately.
        boundaries = np.union1d(offsets, np.flatnonzero(is_control))
        segments = [
            _decode_utf8(data[start:stop].tobytes())
            for start, stop in pairwise(byte_offsets[boundaries])
        ]
        texts = [
            "".join(segments[start:stop])
            for start, stop in pairwise(np.searchsorted(boundaries, offsets))
        ]
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, without BOS or EOS tokens.

    Null or empty text gives an empty list. Rows are encoded independently, so duplicate rows get the same ids and empty
    input gives empty output. Other columns are preserved, but an existing ``ids`` column is replaced.
    """
    text = F.make_valid_utf8(text_or_empty())
    return docs.withColumn(
        "ids", apply_in_slices(Encoder.of(model).encode, text, "array<int>")
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. A null list gives empty text; an out-of-range id raises an error."""
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return df.withColumn(
        "decoded", apply_in_slices(Decoder.of(model).decode, ids, "string")
    )


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single Python UDF pass."""
    encoder = Encoder.of(model)
    decoder = Decoder.of(model)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    text = F.make_valid_utf8(text_or_empty())
    return with_struct_fields(
        docs,
        apply_in_slices(round_trip, text, "struct<ids: array<int>, decoded: string>"),
    )
