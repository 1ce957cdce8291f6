"""SentencePiece encoding and decoding using shared-prefix Viterbi over each task's distinct words.

The ``sentencepiece`` library is only used to load the model and normalise text. The resulting token ids match the
library's for both unigram and BPE models.

Null text encodes to null, empty text encodes to an empty list, and null ids decode to null. Rows are processed
independently, and other columns are preserved unless they share a name with an output column. Decoding returns the
normalised text. For a model with byte fallback and no normalisation rules, this is the original text, except that a
literal word boundary marker becomes a space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from starcast.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from starcast.llm.piece_viterbi import PrefixViterbi
from starcast.llm.text import CachedEncoder, Words, text_slices, utf8_bytes
from starcast.llm.workers import cache_per_worker

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the SentencePiece model protobuf.
_TRAINER_SPEC = 2
_MODEL_TYPE = 3
_UNIGRAM = 1
_BPE = 2


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    end = next(i for i in range(offset, len(data)) if data[i] < 0x80) + 1
    return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(data[offset:end])), end


def _parse_protobuf_fields(data: bytes) -> dict[int, int | bytes]:
    """Return the last value of each protobuf field. Needed because the library does not expose the model type."""
    fields, offset = {}, 0
    while offset < len(data):
        tag, offset = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            fields[field_number], offset = _read_varint(data, offset)
        else:
            length, offset = (
                _read_varint(data, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            fields[field_number], offset = (
                data[offset : offset + length],
                offset + length,
            )
    return fields


def _pretokenize(texts: pa.Array) -> Words:
    """Split normalised texts before each run of spaces, so that words keep their leading spaces."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
    return Words.of(words, np.searchsorted(bounds, offsets))


class _Codec:
    """Worker-side encoder and decoder. Pieces are stored with spaces in place of word boundary markers."""

    def __init__(self, model: bytes, by_merges: bool):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                self._ids[piece] = piece_id
        if any(" " in piece.lstrip(" ") for piece in self._ids):
            raise ValueError("The model has pieces that span several words")
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._prefix = (
            " " if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else ""
        )
        self._viterbi = PrefixViterbi(
            {piece: processor.get_score(id_) for piece, id_ in self._ids.items()},
            by_merges,
        )
        self._words = CachedEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        normalize = self._library.normalize
        normalized = [
            normalize(text or "").replace(WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        ids, offsets = self._words.encode(
            _pretokenize(pa.array(normalized, pa.string()))
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._library.unk_id()
        )
        surfaces = list_array(
            self._surfaces.take(ids),
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        joined = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary())).to_pylist()
        texts = [
            data.decode(errors="replace").removeprefix(self._prefix) for data in joined
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        order, segmentations = self._viterbi.segment(words)
        ids, offsets = [], [0]
        for pieces in segmentations:
            piece_ids = list(map(self._ids.get, pieces))
            ids += self._with_fallback(pieces) if None in piece_ids else piece_ids
            offsets.append(len(ids))
        inverse_order = np.argsort(order)
        offsets = np.array(offsets)
        lengths = np.diff(offsets)[inverse_order]
        return (
            np.array(ids, np.int32)[concat_ranges(offsets[inverse_order], lengths)],
            lengths,
        )

    def _with_fallback(self, pieces: list[str]) -> list[int]:
        """Encode out-of-vocabulary characters as byte ids, or as one unknown id per run without byte fallback."""
        ids, unk_id = [], self._library.unk_id()
        for piece in pieces:
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
            elif ids[-1:] != [unk_id]:
                ids.append(unk_id)
        return ids


@dataclass(frozen=True)
class SentencePieces:
    model: bytes
    by_merges: bool

    @classmethod
    def load(cls, path: str) -> "SentencePieces":
        """Load a model file. The file only needs to exist on the driver."""
        model = Path(path).read_bytes()
        model_type = _parse_protobuf_fields(
            _parse_protobuf_fields(model).get(_TRAINER_SPEC, b"")
        ).get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
        return cls(model, by_merges=model_type == _BPE)

    def encode(self, documents: DataFrame, verify: bool = False) -> DataFrame:
        """Encode ``text`` into ``ids``. With ``verify``, ``round_trips`` flags whether they decode to the input."""
        get_codec = cache_per_worker(
            documents.sparkSession, _Codec, self.model, self.by_merges
        )

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for rows in text_slices(texts.fill_null("")):
                    ids = get_codec().encode(texts[rows])
                    matches = (
                        pc.equal(get_codec().decode(ids), texts[rows])
                        if verify
                        else pa.nulls(len(ids), pa.bool_())
                    )
                    yield pa.StructArray.from_arrays(
                        [ids, matches.fill_null(True)], ["ids", "round_trips"]
                    )

        encoded = arrow_udf(encode, "ids array<int>, round_trips boolean")(
            col("text").cast("string")
        )
        return documents.withColumns(
            {
                name: encoded[name]
                for name in (["ids", "round_trips"] if verify else ["ids"])
            }
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a ``text`` column. A null or out-of-range id decodes to the unknown piece."""
        get_codec = cache_per_worker(
            encoded_df.sparkSession, _Codec, self.model, self.by_merges
        )

        def decode(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return encoded_df.withColumn(
            "text", arrow_udf(decode, "string")(col("ids").cast("array<bigint>"))
        )
