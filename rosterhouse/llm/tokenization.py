"""Encode documents as SentencePiece ids and decode them back to text, without a shuffle.

Only the model file is broadcast. Each worker compiles it once; see ``piece_transducer``.
"""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline

from rosterhouse.llm.columns import pack_columns, unpack_columns, text_or_empty
from rosterhouse.llm.piece_model import PieceKind, Piece, PieceModel, parse_model
from rosterhouse.llm.piece_transducer import SPACE_MARKER, Transducer
from rosterhouse.llm.tasks import cache_per_worker, configure_task_session

_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def read_model(path: str | None = None) -> bytes:
    """Read a model file, defaulting to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ).read_bytes()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Add each text's ``piece_ids`` and a ``round_trip`` flag for whether they decode back to it.

    No BOS or EOS token is added. Null or empty text has no pieces, long text is not truncated, and
    literal control tokens are treated as plain text. Each input row produces one output row. Other
    columns pass through unless an added column has the same name.
    """
    spark = configure_task_session(docs.sparkSession, bulky_results=True)
    get_transducer = cache_per_worker(
        spark, lambda content: Transducer(parse_model(content)), model
    )
    get_decoder = cache_per_worker(
        spark, lambda content: _Decoder(parse_model(content)), model
    )

    @arrow_udf("struct<piece_ids: array<int>, round_trip: boolean>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = get_transducer().encode(texts.to_pylist())
        fields = [ids, pc.equal(get_decoder()(ids), texts)]
        return pa.StructArray.from_arrays(fields, ["piece_ids", "round_trip"])

    encoded = pack_columns(docs, text=text_or_empty()).select(
        "row", inline(array(encode_batch("text")))
    )
    return unpack_columns(
        encoded, piece_ids=col("piece_ids"), round_trip=col("round_trip")
    )


def decode(rows: DataFrame, model: bytes) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``piece_ids``.

    This matches the original text if the model neither normalizes nor drops characters, except that
    the space marker U+2581 decodes to a space. Null lists are treated as empty, null or out-of-range
    ids map to the unknown piece, control pieces are dropped, and invalid UTF-8 bytes become U+FFFD.
    """
    spark = configure_task_session(rows.sparkSession, bulky_results=True)
    get_decoder = cache_per_worker(
        spark, lambda content: _Decoder(parse_model(content)), model
    )

    @arrow_udf("string")
    def decode_batch(piece_ids: pa.Array) -> pa.Array:
        return get_decoder()(piece_ids)

    return rows.withColumn("decoded", decode_batch("piece_ids"))


class _Decoder:
    """Decodes piece ids to text. A lookup table suffices, as each id has one arc in the lexicon."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        kinds = np.array([piece.kind for piece in model.pieces])
        self._is_control = kinds == PieceKind.CONTROL
        self._unknown = np.argmax(kinds == PieceKind.UNKNOWN)
        dummy_prefix = SPACE_MARKER * (model.adds_prefix_space or model.squeezes_spaces)
        # The second half of the table omits the dummy prefix and is used for a text's first piece.
        unprefixed = [
            piece._replace(text=piece.text.removeprefix(dummy_prefix))
            for piece in model.pieces
        ]
        self._surfaces = pa.array(
            map(self._surface, model.pieces + unprefixed), pa.binary()
        )

    def __call__(self, piece_ids: pa.Array) -> pa.Array:
        vocab_size = len(self._model.pieces)
        offsets = np.append(
            0, pc.list_value_length(piece_ids).fill_null(0).to_numpy().cumsum()
        )
        ids = piece_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((0 <= ids) & (ids < vocab_size), ids, self._unknown)
        non_control_idx = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_piece_idx = non_control_idx[
            np.searchsorted(non_control_idx, offsets[:-1])
        ]
        ids[first_piece_idx[first_piece_idx < offsets[1:]]] += vocab_size
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        return pa.array(map(_decode_utf8, text_bytes.to_pylist()), pa.string())

    def _surface(self, piece: Piece) -> bytes:
        match piece.kind:
            case PieceKind.CONTROL:
                return b""
            case PieceKind.UNKNOWN:
                return self._model.unknown_surface
            case PieceKind.BYTE:
                return bytes([int(piece.text[1:-1], 16)])
        return piece.text.replace(SPACE_MARKER, " ").encode()


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))
