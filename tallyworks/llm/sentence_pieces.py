"""Encoding and decoding with a SentencePiece byte-pair encoding (BPE) vocabulary.

A text starts as single characters. A priority queue holds the adjacent pairs that form a piece; the highest-scoring
pair is merged, the leftmost on a tie, and the new adjacent pairs are queued. No merge can span two characters
that are never adjacent in a piece, so texts are split there and each distinct segment is merged once.

The sentencepiece library loads the model file, normalizes texts, and validates every batch of results.
"""

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    iter_chunks,
    concat_ranges,
)
from tallyworks.llm.frames import extend, text_of
from tallyworks.llm.workers import batch_udf

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"

# Segments of up to this many characters use the vectorized merge; longer ones are merged individually with a heap.
_SHORT_SEGMENT = 32

# A merge candidate packs the piece's score rank (best first) into the high bits and its id into the low 32 bits.
_NO_MERGE = np.iinfo(np.int64).max
_ID_MASK = 0xFFFFFFFF

# Bits per character in the key of an adjacent pair. A collision only leaves a segment unsplit.
_PAIR_BITS = 10

_CHUNK_BYTES = 1 << 20
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def _adjacent_pairs(codes: np.ndarray) -> np.ndarray:
    low_bits = codes & (1 << _PAIR_BITS) - 1
    return low_bits[:-1] << _PAIR_BITS | low_bits[1:]


class _PairHashTable:
    """Open-addressing hash table for vectorized lookups of integer pairs."""

    def __init__(self, entries: dict[tuple[int, int], int]):
        self.bits = len(entries).bit_length() + 2
        self.keys = np.full((1 << self.bits) + len(entries), -1)
        self.values = np.full(len(self.keys), _NO_MERGE)
        keys = np.array([left << 32 | right for left, right in entries], np.int64)
        slots = self._slots(keys)
        order = np.argsort(slots)
        steps = np.arange(len(keys))
        free_slots = np.maximum.accumulate(slots[order] - steps) + steps
        self.keys[free_slots], self.values[free_slots] = (
            keys[order],
            np.array([*entries.values()], np.int64)[order],
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - self.bits).view(
            np.int64
        )

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32 | right).ravel()
        slots = self._slots(keys)
        stored_keys = self.keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] += 1
            stored_keys = self.keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self.values[slots].reshape(left.shape)


class PieceCodec:
    """Per-task BPE codec. A symbol is a piece id or, for an unknown character, its code point plus ``size``."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        all_ids = list(range(self.size))
        pieces = processor.id_to_piece(all_ids)
        scores = np.array(processor.get_score(all_ids))
        self.is_byte = np.array(processor.is_byte(all_ids))
        self.is_control = np.array(processor.is_control(all_ids))
        is_normal = ~(
            self.is_byte | self.is_control | np.array(processor.is_unknown(all_ids))
        )
        vocab = {pieces[id_]: id_ for id_ in np.flatnonzero(is_normal).tolist()}

        self.symbols = np.arange(0x110000) + self.size
        for piece in (piece for piece in vocab if len(piece) == 1):
            self.symbols[ord(piece)] = vocab[piece]
        symbol_ids = {
            char: int(self.symbols[ord(char)]) for char in set("".join(vocab))
        } | vocab
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        self.merges = {
            (symbol_ids[piece[:split]], symbol_ids[piece[split:]]): ranks[id_] << 32
            | id_
            for piece, id_ in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in symbol_ids and piece[split:] in symbol_ids
        }
        self.merge_table = _PairHashTable(self.merges)
        self.apart = np.ones(1 << 2 * _PAIR_BITS, bool)
        self.apart[_adjacent_pairs(_code_points("\0".join(vocab)))] = False
        self.byte_ids = {
            int(pieces[id_][1:-1], 16): id_
            for id_ in np.flatnonzero(self.is_byte).tolist()
        }

        # Each id has two surface forms: one inside a text, and one as the first piece, which may lose a leading space.
        initial = [
            text.encode()
            for text in processor.decode([[id_] for id_ in all_ids], num_threads=1)
        ]
        for byte, id_ in self.byte_ids.items():
            initial[id_] = bytes([byte])
        inner = [
            (
                pieces[id_].replace(_SPACE_MARK, " ").encode()
                if is_normal[id_]
                else initial[id_]
            )
            for id_ in all_ids
        ]
        self.surfaces = pa.array(inner + initial, pa.binary())

    def merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Apply BPE merges to one segment using a heap of candidates, skipping those invalidated by earlier merges."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < end
                and (pair := (symbols[left], symbols[right])) in self.merges
            ):
                heapq.heappush(heap, (self.merges[pair] >> 32, left, right, pair))

        for left in range(end - 1):
            push_candidate(left, left + 1)
        while heap:
            _, left, right, pair = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = self.merges[pair] & _ID_MASK, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        return symbols

    def merge_side_by_side(self, symbols: np.ndarray) -> np.ndarray:
        """Apply vectorized BPE merges to equal-length segments, one per matrix row. Output rows are padded with -1."""
        merged = np.full_like(symbols, -1)
        active_rows = np.arange(len(symbols))
        candidates = self.merge_table.get(symbols[:, :-1], symbols[:, 1:])
        while candidates.size:
            width = candidates.shape[1]
            best_pos = (candidates >> 32).argmin(axis=1)
            best = candidates[np.arange(len(best_pos)), best_pos]
            done = best == _NO_MERGE
            merged[active_rows[done], : width + 1] = symbols[done]
            keep_mask = ~done[:, None] & (np.arange(width + 1) != best_pos[:, None])
            active_rows = active_rows[~done]
            best_pos = best_pos[~done]
            best = best[~done]
            symbols = symbols[keep_mask].reshape(len(best_pos), width)
            candidates = candidates[keep_mask[:, :-1]].reshape(len(best_pos), width - 1)
            symbols[np.arange(len(best_pos)), best_pos] = best & _ID_MASK
            for pair_pos in (best_pos - 1, best_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 1))
                left = pair_pos[rows]
                candidates[rows, left] = self.merge_table.get(
                    symbols[rows, left], symbols[rows, left + 1]
                )
        merged[active_rows, : symbols.shape[1]] = symbols
        return merged

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        offsets = counts_to_offsets(lengths)
        for length in np.unique(lengths):
            indices = offsets[:-1][lengths == length, None] + np.arange(length)
            if length <= _SHORT_SEGMENT:
                symbols[indices] = self.merge_side_by_side(symbols[indices])
            else:
                symbols[indices] = [
                    self.merge_by_heap(segment) for segment in symbols[indices].tolist()
                ]
        return to_list_array(
            counts_to_offsets(symbols >= 0)[offsets], symbols[symbols >= 0]
        )

    def _spell_unknown(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply byte fallback to unknown characters or, without byte pieces, replace each run with the unknown id."""
        unknown = np.flatnonzero(symbols >= self.size)
        codes, fallback_idx = np.unique(
            symbols[unknown] - self.size, return_inverse=True
        )
        if self.byte_ids:
            fallbacks = [
                [self.byte_ids[byte] for byte in chr(code).encode()] for code in codes
            ]
        else:
            fallbacks = [[self.library.unk_id()], []]
            fallback_idx = (
                (symbols[unknown - 1] >= self.size) & ~np.isin(unknown, offsets)
            ).astype(np.int64)
        replacements = pa.array(fallbacks, pa.list_(pa.int32())).take(fallback_idx)
        counts = np.ones(len(symbols), np.int64)
        counts[unknown] = replacements.value_lengths().to_numpy()
        ids = np.repeat(symbols.astype(np.int32), counts)
        ids[ids >= self.size] = replacements.flatten().to_numpy()
        return to_list_array(counts_to_offsets(counts)[offsets], ids)

    def encode(self, texts: list[str]) -> pa.ListArray:
        normalized = self.library.normalize(texts)
        codes = _code_points("".join(normalized))
        text_offsets = counts_to_offsets([len(text) for text in normalized])
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = self.apart.take(_adjacent_pairs(codes))
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(splits * codes.itemsize), pa.py_buffer(codes)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        unique_idx = np.empty(len(segments.dictionary), np.int64)
        unique_idx[segments.indices.to_numpy()] = np.arange(len(segments))
        lengths = splits[unique_idx + 1] - splits[unique_idx]
        merged = self._merge(
            self.symbols[codes[concat_ranges(splits[unique_idx], lengths)]], lengths
        ).take(segments.indices)
        offsets = merged.offsets.to_numpy()[np.searchsorted(splits, text_offsets)]
        return self._spell_unknown(merged.flatten().to_numpy(), offsets)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().to_numpy()
        offsets = counts_to_offsets(id_lists.value_lengths().to_numpy())
        if ((ids < 0) | (ids >= self.size)).any():
            raise ValueError(f"ids must lie between 0 and {self.size - 1}")
        non_control = np.flatnonzero(~self.is_control[ids])
        first_idx = np.searchsorted(non_control, offsets[:-1])
        surface_idx = ids.astype(np.int64)
        surface_idx[non_control[first_idx[first_idx < len(non_control)]]] += self.size
        # A control id ends a byte sequence, so the spans between control ids are decoded as UTF-8 separately.
        splits = np.union1d(offsets, np.flatnonzero(self.is_control[ids]))
        spans = pc.binary_join(
            to_list_array(splits, self.surfaces.take(surface_idx)), pa.scalar(b"")
        ).to_pylist()
        texts = [_decode_utf8(span) for span in spans]
        return [
            "".join(texts[start:end])
            for start, end in pairwise(np.searchsorted(splits, offsets))
        ]

    def check_encoded(self, texts: list[str], id_lists: pa.ListArray) -> None:
        if not all(
            map(
                np.array_equal,
                self.library.encode_as_numpy(texts, num_threads=1),
                _rows(id_lists),
            )
        ):
            raise ValueError(
                "the ids differ from the sentencepiece library's; is the model of the plain BPE type?"
            )

    def check_decoded(self, id_lists: pa.ListArray, texts: list[str]) -> None:
        if texts != [
            self.library.decode(ids) if len(ids) else "" for ids in _rows(id_lists)
        ]:
            raise ValueError(
                "the decoded texts differ from the sentencepiece library's"
            )

    def framed(
        self, id_lists: pa.ListArray, add_bos: bool, add_eos: bool
    ) -> pa.ListArray:
        """Optionally prepend the model's BOS id and append its EOS id to each list."""
        if (
            add_bos
            and self.library.bos_id() < 0
            or add_eos
            and self.library.eos_id() < 0
        ):
            raise ValueError("the model lacks the start or end id that was asked for")
        counts = id_lists.value_lengths().to_numpy()
        offsets = counts_to_offsets(counts + add_bos + add_eos)
        ids = np.full(offsets[-1], self.library.eos_id(), np.int32)
        if add_bos:
            ids[offsets[:-1]] = self.library.bos_id()
        ids[concat_ranges(offsets[:-1] + add_bos, counts)] = (
            id_lists.flatten().to_numpy()
        )
        return to_list_array(offsets, ids)


def _rows(id_lists: pa.ListArray) -> list[np.ndarray]:
    ids = id_lists.values.to_numpy()
    return [ids[start:end] for start, end in pairwise(id_lists.offsets.to_numpy())]


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))


@dataclass(frozen=True)
class PieceTokenizer:
    """Tokenizer backed by a broadcast model. Rows are processed independently, without a shuffle.

    With ``check``, all results are validated against the sentencepiece library, and the job fails on a mismatch.
    """

    model: Broadcast
    start_id: bool = False
    end_id: bool = True
    check: bool = True

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, **options: bool
    ) -> "PieceTokenizer":
        """Load and broadcast a local model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return cls(spark.sparkContext.broadcast(file.read()), **options)

    def encode(
        self, docs: DataFrame, text_col: str = "text", decoded: bool = False
    ) -> DataFrame:
        """Add the ``token_ids`` of each full text and, optionally, the round-trip ``decoded`` text.

        Null texts are treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
        """

        @batch_udf("token_ids ARRAY<INT>" + (", decoded STRING" if decoded else ""))
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = None
            for texts in iter_chunks(batches, _CHUNK_BYTES):
                codec = codec or PieceCodec(self.model.value)
                columns = {"token_ids": self._encode(codec, texts.to_pylist())}
                if decoded:
                    columns["decoded"] = self._decode(codec, columns["token_ids"])
                yield pa.record_batch(columns).to_struct_array()

        return extend(docs, encode(F.make_valid_utf8(text_of(text_col))))

    def decode(self, df: DataFrame, token_ids_col: str = "token_ids") -> DataFrame:
        """Add the ``decoded`` text for each list of ids. Null ids are skipped; out-of-range ids raise an error."""

        @batch_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = PieceCodec(self.model.value)
            return (
                self._decode(codec, batch[i : i + 512])
                for batch in batches
                for i in range(0, len(batch), 512)
            )

        ids = F.coalesce(F.array_compact(token_ids_col), F.array()).cast("array<int>")
        return extend(df, F.struct(decode(ids).alias("decoded")))

    def _encode(self, codec: PieceCodec, texts: list[str]) -> pa.ListArray:
        id_lists = codec.encode(texts)
        if self.check:
            codec.check_encoded(texts, id_lists)
        return codec.framed(id_lists, self.start_id, self.end_id)

    def _decode(self, codec: PieceCodec, id_lists: pa.ListArray) -> pa.Array:
        texts = codec.decode(id_lists)
        if self.check:
            codec.check_decoded(id_lists, texts)
        return pa.array(texts, pa.string())
