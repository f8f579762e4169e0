"""Exact SentencePiece BPE encoding and decoding. Neither requires a shuffle.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of that pair's text, so merges never need to run on the full text. The encoder picks the
longest piece compatible with the previous one and backtracks when there is none. Only one valid
sequence can end at a given position, so failed positions are never retried.
"""

import itertools
import math
import re
from collections.abc import Sequence
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from tillhouse.llm.tasks import (
    Batches,
    flatten_lists,
    to_list_array,
    map_batches,
    slice_batch,
    text_bytes,
    iter_text_slices,
)

# Larger batches have a higher share of duplicate words, which are encoded only once.
ENCODE_BATCH_BYTES = 8 << 20

# Maximum number of cached pair compatibility checks per task, at about 150 bytes each.
PAIR_CACHE_SIZE = 1 << 19

# SentencePiece never allows this character in a piece.
_SEPARATOR = "\0"
_NO_PIECE = -1

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

# Surrogate escapes that Python substitutes for invalid UTF-8 bytes.
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and piece ``ids``, without BOS or EOS.

    Null or empty text yields no ids. Texts are encoded in linear time, without truncation. Rows
    with a null or duplicate id are encoded normally, and empty input yields an empty result.
    """
    return map_batches(_texts(docs), partial(_encode_batches, model), _ENCODED_SCHEMA)


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row and return its ``doc_id``, ``ids`` and ``text``.

    Control ids, null ids and null lists decode to an empty string. Each invalid UTF-8 byte is
    replaced with U+FFFD. An out-of-vocabulary id raises an error.
    """
    ids_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<int>")
    )
    return map_batches(ids_df, partial(_decode_batches, model), _DECODED_SCHEMA)


def round_trip_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode and then decode documents, using one Python worker per task instead of two."""
    return map_batches(
        _texts(docs),
        lambda batches: _decode_batches(model, _encode_batches(model, batches)),
        _DECODED_SCHEMA,
    )


class BacktrackingEncoder:
    """Vectorized BPE encoder for batches of texts.

    Texts are split into words wherever no piece spans two adjacent bytes. The words are
    deduplicated and encoded in lockstep. Pieces are stored with a plain space in place of the space
    mark, and a sentinel id past the end of the vocabulary represents any character without a piece.
    """

    def __init__(self, model: PieceModel) -> None:
        self._prefix = " " if model.leading_space else ""
        self._texts = [
            *(text.replace(SPACE_MARK, " ") for text in model.texts),
            _SEPARATOR,
        ]
        self._unknown = len(model.texts)
        self._ids = {
            self._texts[piece_id]: piece_id
            for piece_id, kind in enumerate(model.kinds)
            if kind == NORMAL
        }
        self._scores = {
            piece: model.scores[piece_id] for piece, piece_id in self._ids.items()
        }
        self._byte_ids = np.array(
            [model.texts.index(f"<0x{value:02X}>") for value in range(256)]
        )
        self._sizes = np.array([len(text) for text in self._texts])
        self._shorter = np.array([self._longest_prefix(text) for text in self._texts])
        self._is_compatible = lru_cache(PAIR_CACHE_SIZE)(self._survives_merging)

        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, piece_id in self._ids.items():
            if len(piece) > 1:
                self._matcher.add_word(piece, piece_id)
        self._matcher.make_automaton()

        # Never split a byte pair that occurs in a piece or ends in a UTF-8 continuation byte.
        self._together = np.arange(1 << 16) >> 14 == 2
        pairs = _byte_pairs(_SEPARATOR.join(self._ids).encode())
        self._together[pairs[(pairs & 255 > 0) & (pairs >> 8 > 0)]] = True

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the piece ids for each text."""
        texts = [
            (self._prefix + t.replace(SPACE_MARK, " ")).encode() if t else b""
            for t in texts
        ]
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.append(True, ~self._together[_byte_pairs(data)])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids, offsets = flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_list_array(ids, offsets[np.searchsorted(word_offsets, text_offsets)])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        text = _SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
        starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        ends, piece_ids = self._backtrack(
            self._longest_matches(text), starts[:-1], starts[1:] - 1
        )

        # Byte fallback: encode characters without a piece as their UTF-8 bytes.
        data = np.frombuffer(text.encode(), np.uint8)
        byte_starts = np.flatnonzero(data >> 6 != 2)
        is_unknown = piece_ids == self._unknown
        n_ids = np.where(is_unknown, byte_starts[ends] - byte_starts[ends - 1], 1)
        ids = np.repeat(piece_ids, n_ids)
        fallback_bytes = data[
            concat_ranges(byte_starts[ends[is_unknown] - 1], n_ids[is_unknown])
        ]
        ids[ids == self._unknown] = self._byte_ids[fallback_bytes]
        return to_list_array(
            ids, lengths_to_offsets(n_ids)[np.searchsorted(ends, starts)]
        )

    def _longest_matches(self, text: str) -> np.ndarray:
        """Return the id of the longest piece starting at each character."""
        codes, code_points = pd.factorize(
            np.frombuffer(text.encode("utf-32-le"), np.uint32)
        )
        char_ids = [
            self._ids.get(chr(code_point), self._unknown) for code_point in code_points
        ]
        longest = np.array(char_ids, np.int64)[codes]
        matches = np.fromiter(
            itertools.chain.from_iterable(self._matcher.iter(text)), np.int32
        )
        last_positions, piece_ids = matches.reshape(-1, 2).T
        sizes = self._sizes[piece_ids]
        np.maximum.at(longest, last_positions + 1 - sizes, sizes << 32 | piece_ids)
        return longest & 0xFFFFFFFF

    def _backtrack(
        self, longest_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment each start-to-stop range into pieces and return their end positions and ids."""
        failed_bitmap = np.zeros(len(longest_ids) // 8 + 1, np.uint8)
        piece_by_end = np.full(len(longest_ids), _NO_PIECE, np.int32)
        piece_by_end[starts] = self._unknown
        pos, candidates = starts, longest_ids[starts]
        while len(pos):
            end = pos + self._sizes[candidates]
            is_valid = (
                failed_bitmap[end >> 3] >> (end & 7) & 1 == 0
            ) & self._compatible(piece_by_end[pos], candidates)
            piece_by_end[end[is_valid]] = candidates[is_valid]
            pos = np.where(is_valid, end, pos)
            candidates = np.where(is_valid, longest_ids[end], self._shorter[candidates])
            while len(exhausted := np.flatnonzero(candidates == _NO_PIECE)):
                failed_pos = pos[exhausted]
                np.bitwise_or.at(
                    failed_bitmap,
                    failed_pos >> 3,
                    (1 << (failed_pos & 7)).astype(np.uint8),
                )
                popped_ids, piece_by_end[failed_pos] = (
                    piece_by_end[failed_pos],
                    _NO_PIECE,
                )
                pos[exhausted], candidates[exhausted] = (
                    failed_pos - self._sizes[popped_ids],
                    self._shorter[popped_ids],
                )
            active = pos < stops
            pos = pos[active]
            candidates = candidates[active]
            stops = stops[active]
        piece_by_end[starts] = _NO_PIECE
        ends = np.flatnonzero(piece_by_end != _NO_PIECE)
        return ends, piece_by_end[ends]

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes, pair_keys = pd.factorize(
            left.astype(np.int64) * len(self._texts) + right
        )
        return np.fromiter(map(self._is_compatible, pair_keys.tolist()), bool)[codes]

    def _survives_merging(self, pair_key: int) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) reproduce the pair."""
        pieces = [
            self._texts[piece_id] for piece_id in divmod(pair_key, len(self._texts))
        ]
        symbols = list("".join(pieces))
        get_score = self._scores.get
        no_merge = -math.inf
        scores = [
            get_score(left + right, no_merge)
            for left, right in itertools.pairwise(symbols)
        ]
        while scores and (best_score := max(scores)) > no_merge:
            pos = scores.index(best_score)
            symbols[pos] += symbols.pop(pos + 1)
            del scores[pos]
            if pos > 0:
                scores[pos - 1] = get_score(symbols[pos - 1] + symbols[pos], no_merge)
            if pos < len(scores):
                scores[pos] = get_score(symbols[pos] + symbols[pos + 1], no_merge)
        return symbols == pieces

    def _longest_prefix(self, piece: str) -> int:
        while (piece := piece[:-1]) and piece not in self._ids:
            pass
        return self._ids.get(piece, _NO_PIECE)


class Decoder:
    """Decodes lists of piece ids into text."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = pa.array(
            map(self._surface, model.texts, model.kinds), pa.binary()
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Return the decoded text for each list of ids."""
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        surfaces = self._surfaces.take(id_lists.flatten()).fill_null(b"")
        joined = pc.binary_join(to_list_array(surfaces, offsets), b"").to_pylist()
        return [
            _decode_utf8(
                text[1:] if text and self._opens_with_added_space(ids) else text
            )
            for text, ids in zip(joined, id_lists)
        ]

    def _surface(self, text: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(text.strip("<>"), 16)])
        special_surfaces = {CONTROL: "", UNKNOWN: self._model.unknown_surface}
        return special_surfaces.get(kind, text.replace(SPACE_MARK, " ")).encode()

    def _opens_with_added_space(self, ids: pa.ListScalar) -> bool:
        model = self._model
        piece_ids = (piece_id.as_py() for piece_id in ids.values if piece_id.is_valid)
        first_id = next(
            piece_id for piece_id in piece_ids if model.kinds[piece_id] != CONTROL
        )
        return model.leading_space and model.texts[first_id].startswith(SPACE_MARK)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_bytes())


def _encode_batches(model: PieceModel, batches: Batches) -> Batches:
    encoder = None
    for rows, texts in iter_text_slices(batches, ENCODE_BATCH_BYTES):
        encoder = encoder or BacktrackingEncoder(model)
        ids = encoder.encode([_decode_utf8(text) for text in texts])
        yield pa.record_batch({"doc_id": rows["doc_id"], "ids": ids})


def _decode_batches(model: PieceModel, batches: Batches) -> Batches:
    decoder = None
    for batch in batches:
        decoder = decoder or Decoder(model)
        for rows in slice_batch(
            batch, pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
        ):
            yield rows.append_column(
                "text", pa.array(decoder.decode(rows["ids"]), pa.string())
            )


def _byte_pairs(data: bytes) -> np.ndarray:
    """Return each byte and its successor as a little-endian uint16."""
    return np.ndarray((len(data),), "<u2", data + bytes(2), strides=(1,))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
