"""SentencePiece encoding and decoding, using a max-plus parallel scan for oversized documents.

Each text is encoded as the best path through its token lattice. Oversized texts are split into chunks at arbitrary
offsets and distributed across the cluster. Each chunk yields a transfer matrix between the tokens that can span its
two boundaries. A document's matrices are combined associatively to resolve the token at every boundary, and each
chunk is then backtracked independently. The resulting ids match those from encoding the document in a single pass.

The SentencePiece library loads the model file and normalises the text. User-defined symbols get no special handling.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length
from sentencepiece import SentencePieceProcessor

from reelrank.llm.batches import (
    build_list_array,
    offsets,
    to_list_array,
    from_list_array,
)
from reelrank.llm.frames import pack_rows, unpack_rows, with_batch_results
from reelrank.llm.piece_lattice import Lattice, find_best_path_states
from reelrank.operators.sizing import measure
from reelrank.operators.skew import salted_join
from reelrank.session import get_shuffle_partitions
from reelrank.settings import require_at_least
from reelrank.sources.scratch import ScratchWorkspace

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_SLICE_BYTES = 3 << 20
_CHUNK_SCHEMA = (
    "text_key string, chunk_no bigint, before string, chunk string, after string"
)
_BOUNDARY_SCHEMA = "text_key string, chunk_no bigint, given int, taken int"


@dataclass(frozen=True)
class ChunkingParams:
    """Texts over `giant_bytes` are split into chunks of about `chunk_characters`. Neither setting affects the ids."""

    giant_bytes: int = 65_536
    chunk_characters: int = 16_384


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE or unigram model."""

    def __init__(self, model: bytes) -> None:
        self._model = model = SentencePieceProcessor(model_proto=model)
        all_ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(piece_id) for piece_id in all_ids]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        vocab = {
            pieces[piece_id]: piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in special_checks)
        }
        self._lattice = Lattice(
            vocab, [model.get_score(piece_id) for piece_id in all_ids], _is_bpe(model)
        )
        self._byte_ids = {
            int(pieces[piece_id][1:-1], 16): piece_id
            for piece_id in all_ids
            if model.is_byte(piece_id)
        }
        self._adds_space = model.normalize("a").startswith(_SPACE_MARKER)
        self._begins_word = np.array(
            [piece.startswith(_SPACE_MARKER) for piece in pieces]
        )

        surfaces = [
            (
                b""
                if model.is_control(i)
                else pieces[i].replace(_SPACE_MARKER, " ").encode()
            )
            for i in all_ids
        ]
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def encode(
        self, docs: DataFrame, params: ChunkingParams = ChunkingParams()
    ) -> DataFrame:
        """Add the token `ids` of the full `text`, without BOS or EOS tokens, and a `round_trip` flag.

        `round_trip` is true if decoding reproduces the text. It is false if normalisation is lossy or the text
        contains the space marker "▁". Null text yields null ids and empty text yields an empty list; both
        count as round trips. Duplicate rows get the same result.
        """
        require_at_least(
            "chunk_characters", params.chunk_characters, 2 * self._lattice.longest
        )
        packed_df = pack_rows(docs, text=col("text"))
        is_oversized = coalesce(octet_length("text") > params.giant_bytes, lit(False))
        schema = "ids array<int>, round_trip boolean"
        encoded_df = with_batch_results(
            packed_df.filter(~is_oversized),
            "text",
            self._encode_and_check,
            schema,
            _SLICE_BYTES,
        ).drop("text")
        oversized = measure(
            packed_df.filter(is_oversized).selectExpr("row", "md5(text) AS text_key")
        )
        if oversized.rows:
            texts_df = oversized.frame.select("text_key", "row.text").dropDuplicates(
                ["text_key"]
            )
            scanned_df = self.decode(
                salted_join(
                    oversized.frame,
                    self._scan(texts_df, params),
                    "text_key",
                    skew_from=oversized,
                )
            )
            encoded_df = encoded_df.unionByName(
                scanned_df.selectExpr("row", "ids", "text = row.text AS round_trip")
            )
        return unpack_rows(encoded_df, ids=col("ids"), round_trip=col("round_trip"))

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the `text` decoded from `ids`, or null if `ids` is null.

        BOS and EOS tokens decode to empty strings, null or out-of-vocabulary ids are treated as the unknown token,
        and invalid UTF-8 bytes become U+FFFD.
        """
        return with_batch_results(
            df, "ids", lambda ids: {"text": self._decode(ids)}, "text string"
        )

    def _scan(self, texts_df: DataFrame, params: ChunkingParams) -> DataFrame:
        """Encode texts with the chunked parallel scan and return the `ids` for each `text_key`."""
        spark = texts_df.sparkSession
        chunk_keys = ["text_key", "chunk_no"]

        def split_into_chunks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for key, text in zip(batch["text_key"], batch["text"]):
                    yield self._chunks(
                        key.as_py(),
                        self._model.normalize(text.as_py()),
                        params.chunk_characters,
                    )

        def compute_transfer_matrices(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                contexts = zip(
                    *(batch[name].to_pylist() for name in ("before", "chunk", "after"))
                )
                weights, overhangs = zip(
                    *(self._lattice.transfer(*context) for context in contexts)
                )
                result = batch.select(chunk_keys).append_column(
                    "weights", to_list_array([matrix.ravel() for matrix in weights])
                )
                yield result.append_column("reaches", to_list_array(overhangs))

        def encode_segments(segments: pa.Array) -> dict:
            return {"ids": self._ids(segments.to_pylist())}

        with ScratchWorkspace(spark, "piece-scan") as workspace:
            chunks_df = workspace.store(
                texts_df.mapInArrow(split_into_chunks, _CHUNK_SCHEMA).repartition(
                    get_shuffle_partitions(spark), *chunk_keys
                )
            )
            schema = "text_key string, chunk_no bigint, weights array<double>, reaches array<bigint>"
            matrices_df = chunks_df.mapInArrow(compute_transfer_matrices, schema)
            boundaries = measure(
                matrices_df.groupBy("text_key").applyInArrow(
                    _resolve_chunk_boundaries, _BOUNDARY_SCHEMA
                ),
                workspace.store,
            )
            aligned_segment = expr(
                "substring(concat(chunk, left(after, taken)), given + 1)"
            )
            chunk_ids_df = with_batch_results(
                chunks_df.join(boundaries.for_join, chunk_keys),
                aligned_segment,
                encode_segments,
                "ids array<int>",
            )
            chunk_ids_df = workspace.result(chunk_ids_df.select(*chunk_keys, "ids"))
        ids = expr(
            "flatten(sort_array(collect_list(struct(chunk_no, ids))).ids) AS ids"
        )
        merged_df = chunk_ids_df.groupBy("text_key").agg(ids)
        if self._byte_ids:
            return merged_df
        is_repeated_unknown = f"id = {self._model.unk_id()} AND get(ids, i - 1) <=> id"
        return merged_df.withColumn(
            "ids", expr(f"filter(ids, (id, i) -> NOT ({is_repeated_unknown}))")
        )

    def _chunks(self, key: str, text: str, chunk_size: int) -> pa.RecordBatch:
        num_chunks = max(1, len(text) // chunk_size)
        context_size = self._lattice.longest
        spans = list(
            pairwise(len(text) * i // num_chunks for i in range(num_chunks + 1))
        )
        return pa.record_batch(
            {
                "text_key": [key] * num_chunks,
                "chunk_no": np.arange(num_chunks),
                "before": [
                    text[max(0, start - context_size) : start] for start, _ in spans
                ],
                "chunk": [text[start:end] for start, end in spans],
                "after": [text[end : end + context_size] for _, end in spans],
            }
        )

    def _encode_and_check(self, batch: pa.Array) -> dict:
        texts = batch.to_pylist()
        ids = self._ids([self._model.normalize(text) if text else "" for text in texts])
        ids = pa.ListArray.from_arrays(ids.offsets, ids.values, mask=batch.is_null())
        return {
            "ids": ids,
            "round_trip": [
                text == decoded for text, decoded in zip(texts, self._decode(ids))
            ],
        }

    def _ids(self, normalised_texts: list[str]) -> pa.ListArray:
        """Return best-path token ids. Unknown characters use byte fallback if available, else one unknown id per run."""
        path, text_offsets = self._lattice.encode(normalised_texts)
        unknown_indices = np.flatnonzero(path < 0)
        repeats = np.ones(len(path), np.int8)
        if self._byte_ids:
            utf8_chars = [
                chr(~code).encode() for code in path[unknown_indices].tolist()
            ]
            repeats[unknown_indices] = [len(char_bytes) for char_bytes in utf8_chars]
            fallback_ids = [self._byte_ids[byte] for byte in b"".join(utf8_chars)]
        else:
            repeats[unknown_indices] = (path[unknown_indices - 1] >= 0) | np.isin(
                unknown_indices, text_offsets
            )
            fallback_ids = self._model.unk_id()
        path = np.repeat(path, repeats)
        path[path < 0] = fallback_ids
        return build_list_array(path, np.diff(offsets(repeats)[text_offsets]))

    def _decode(self, id_lists: pa.ListArray) -> list[str | None]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unk_id()
        )
        _, byte_offsets, data = self._surfaces.take(ids).buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64, len(ids) + 1)
        texts = []
        for start, end in pairwise(
            byte_offsets[
                offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
            ].tolist()
        ):
            if start < end and self._adds_space:
                start += int(
                    self._begins_word[
                        ids[byte_offsets.searchsorted(start, side="right") - 1]
                    ]
                )
            texts.append(str(data[start:end], errors="replace") if start < end else "")
        return [
            text if is_valid else None
            for text, is_valid in zip(texts, id_lists.is_valid().to_pylist())
        ]


def load_codec(model_path: str | None = None) -> PieceCodec:
    """Load a codec from a local model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a SentencePiece model file, or set TOKENIZER_DIR")
    return _get_cached_codec(
        Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )


_get_cached_codec = lru_cache(maxsize=2)(PieceCodec)


def _is_bpe(model: SentencePieceProcessor) -> bool:
    """Detect a BPE model. The library does not expose the model type, but only unigram supports n-best encoding."""
    try:
        model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False


def _resolve_chunk_boundaries(chunks: pa.Table) -> pa.Table:
    """For each chunk of a document, count the characters `given` to the previous chunk and `taken` from the next."""
    chunks = chunks.sort_by("chunk_no")
    overhangs = from_list_array(chunks["reaches"])
    matrices = [
        weights.reshape(-1, len(overhang))
        for weights, overhang in zip(from_list_array(chunks["weights"]), overhangs)
    ]
    taken = np.int32(
        [
            overhang[state]
            for overhang, state in zip(overhangs, find_best_path_states(matrices))
        ]
    )
    boundaries = chunks.select(["text_key", "chunk_no"]).append_column(
        "given", [np.roll(taken, 1)]
    )
    return boundaries.append_column("taken", [taken])
