"""Array-backed SentencePiece model: the vocabulary, piece scores, and a trie for matching pieces in text."""

import os
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tagtide.llm.batches import to_list_array, counts_to_offsets
from tagtide.llm.texts import from_code_points

DEFAULT_MODEL = "piece_bpe_32k.model"

# Scores are quantized to integer multiples of this unit, so sums and tie comparisons are exact.
SCORE_UNIT = 2.0**-20
CHARACTER_BITS = 21

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest piece score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

# Protobuf fields appended to a serialized model to stop its normalizer from adding a leading space or removing spaces.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"

# Probe string that is changed by every normalization rule except identity.
_NORMALIZATION_PROBE = " A  ﬁ\t "


def default_model_path() -> str:
    """Return the path of the default model in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL)


class PieceModel:
    """Vocabulary loaded from a SentencePiece model file, which only needs to exist on the driver.

    Unigram scores are log probabilities and are used directly. BPE models store merge ranks instead; these are
    detected by their integer values and converted to log probabilities using Zipf's law.
    """

    def __init__(self, path: str | None = None):
        processor = SentencePieceProcessor(model_file=str(path or default_model_path()))
        ids = range(processor.vocab_size())
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            i: processor.id_to_piece(i).replace(_SPACE_MARKER, " ")
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        bytes_by_id = {
            i: int(processor.id_to_piece(i)[1:-1], 16)
            for i in ids
            if processor.is_byte(i)
        }

        self.unknown = processor.unk_id()
        raw_scores = np.array([processor.get_score(i) for i in pieces])
        self.has_merge_ranks = np.array_equal(raw_scores, np.rint(raw_scores))
        self.scores = _quantize_scores(
            _zipf_scores(raw_scores) if self.has_merge_ranks else raw_scores,
            list(pieces),
            len(ids),
        )
        self.trie_edges, self.trie_pieces = _build_trie(pieces)
        self.may_join = _build_byte_adjacency(pieces.values())
        self._byte_ids = np.array(sorted(bytes_by_id, key=bytes_by_id.get), np.int32)
        self._prefix = " " if processor.normalize("a").startswith(_SPACE_MARKER) else ""
        is_identity = (
            processor.normalize(_NORMALIZATION_PROBE).replace(_SPACE_MARKER, " ")
            == self._prefix + _NORMALIZATION_PROBE
        )
        self._normalizer = None if is_identity else processor
        surfaces = {i: piece.encode() for i, piece in pieces.items()} | {
            i: bytes([b]) for i, b in bytes_by_id.items()
        }
        surfaces[self.unknown] = processor.decode([self.unknown]).encode()
        self._surfaces = pa.array([surfaces.get(i, b"") for i in ids], pa.binary())
        self._merger = SentencePieceProcessor(
            model_proto=processor.serialized_model_proto() + _PRESERVE_WHITESPACE_SPEC
        )

    def merged(self, segments: pa.Array) -> pa.ListArray:
        """Encode normalized text segments to piece ids with the native SentencePiece encoder."""
        return pa.array(
            self._merger.encode(segments.to_pylist(), num_threads=1),
            pa.list_(pa.int32()),
        )

    def normalized(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization rules, which usually prepend a space."""
        if self._normalizer is not None:
            escaped_texts = pa.array(
                self._normalizer.normalize(texts.to_pylist()), pa.string()
            )
            return pc.replace_substring(escaped_texts, _SPACE_MARKER, " ")
        texts = texts.cast(pa.string())
        return pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", self._prefix), texts, ""
        )

    def spelled(
        self, ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to unknown characters, if supported. Return the new ids and their count per input id."""
        is_unknown = ids == self.unknown
        counts = np.ones(len(ids), np.int64)
        if not (len(self._byte_ids) and is_unknown.any()):
            return ids, counts
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        ids = np.repeat(ids, counts)
        ids[ids == self.unknown] = self._byte_ids[
            np.frombuffer(from_code_points(code_points[is_unknown]).encode(), np.uint8)
        ]
        return ids, counts

    def decoded(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown)
        )
        surface_lists = to_list_array(
            surfaces,
            counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        joined = pc.binary_join(surface_lists, b"").to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self._prefix) for text in joined
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _zipf_scores(merge_scores: np.ndarray) -> np.ndarray:
    ranks = 1 + np.argsort(np.argsort(-merge_scores, kind="stable"))
    return -np.log(ranks * (1 / ranks).sum())


def _quantize_scores(
    log_probabilities: np.ndarray, piece_ids: list[int], vocab_size: int
) -> np.ndarray:
    """Return a fixed-point score for every id. Special and byte pieces get the unknown-character score."""
    scores = np.full(vocab_size, log_probabilities.min() - _UNKNOWN_PENALTY)
    scores[piece_ids] = log_probabilities
    return np.rint(scores / SCORE_UNIT).astype(np.int64)


def _build_trie(pieces: dict[int, str]) -> tuple[pd.Index, np.ndarray]:
    """Return trie edges keyed by (node, character) and the id of the piece ending at each edge, or -1 if none.

    Edge n leads to node n + 1.
    """
    edges, piece_id_by_node = {}, {}
    for piece_id, piece in pieces.items():
        node = 0
        for character in piece:
            node = edges.setdefault(
                node << CHARACTER_BITS | ord(character), len(edges) + 1
            )
        piece_id_by_node[node] = piece_id
    return pd.Index(np.array(list(edges))), np.array(
        [piece_id_by_node.get(node, -1) for node in edges.values()], np.int32
    )


def _build_byte_adjacency(pieces: Iterable[str]) -> np.ndarray:
    """Build a flat lookup table of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
    table = np.zeros((256, 256), bool)
    table[:, 0x80:0xC0] = True
    pairs = {
        pair for piece in map(str.encode, pieces) for pair in zip(piece, piece[1:])
    }
    table[[first for first, _ in pairs], [second for _, second in pairs]] = True
    return table.ravel()
