"""Encode texts as their N-best SentencePiece segmentations, and decode token IDs back to text.

Texts are pre-tokenized into *units*, mostly words, whose boundaries no piece can cross. A text's best segmentation
concatenates the best segmentation of each unit, so each distinct unit is segmented once per batch. The N-best can
differ from it only in the N - 1 units with the lowest margin (the score gap between best and second best), so
searching just those units is exact for the whole text. A lattice needs on the order of a hundred bytes per
character, so it is built for one block of units at a time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.llm.batches import (
    to_list_array,
    iter_bounded_slices,
    counts_to_offsets,
    pack_records,
    sum_segments,
    iter_text_slices,
    text_udf,
)
from tagtide.llm.piece_lattice import UNREACHABLE_SCORE, Lattice
from tagtide.llm.piece_model import SCORE_UNIT, PieceModel
from tagtide.llm.tables import with_struct_fields

_ENCODING = """
    token_ids array<int>, n_tokens long, score double, is_lossless boolean,
    alternatives array<struct<score: double, edits: array<struct<start: int, length: int, ids: array<int>>>>>
"""
_SLICE_BYTES = 2 << 20
_LATTICE_BYTES = 1 << 20
_IDS_AT_ONCE = 1 << 20


def encode_documents(
    docs_df: DataFrame, model: PieceModel, n_best: int = 4, with_model_ids: bool = False
) -> DataFrame:
    """Add the ``token_ids``, ``n_tokens`` and ``score`` of each document's best segmentation.

    ``alternatives`` contains up to ``n_best - 1`` further segmentations, best first. Each has a ``score`` and a
    list of ``edits`` to ``token_ids``, which :func:`segmentation` applies. ``is_lossless`` indicates whether the IDs
    round-trip to the exact text; it can be false only for models that normalize text or lack byte fallback.

    For BPE models, the best segmentation can differ from the merge-based one that a network trained with this
    tokenizer expects. Set ``with_model_ids`` to add that encoding as ``model_ids``.

    Null text is treated as empty and yields no IDs. Rows are encoded independently, so duplicates have no effect.
    """
    if n_best < 1:
        raise ValueError("n_best must be 1 or more")
    encode = partial(encode_texts, model, n_best, with_model_ids=with_model_ids)
    schema = f"{_ENCODING}, model_ids array<int>" if with_model_ids else _ENCODING
    return with_struct_fields(docs_df, text_udf(lambda: encode, schema, _SLICE_BYTES))


def segmentation(rank: Column | int) -> Column:
    """Return the token IDs of an encoded document's segmentation at zero-based ``rank``, or null if there is none.

    Varying the rank by row and epoch provides subword regularization without re-encoding.
    """

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    edits = F.get("alternatives", F.lit(rank) - 1)["edits"]
    best_ids = F.col("token_ids")
    return F.when(F.lit(rank) == 0, best_ids).otherwise(
        F.aggregate(F.reverse(edits), best_ids, apply_edit)
    )


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token ID arrays to text.

    A null array decodes to null. Control IDs are skipped, null or out-of-vocabulary IDs decode as the unknown
    piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in iter_bounded_slices(
                id_lists.value_lengths().fill_null(0).to_numpy(), _IDS_AT_ONCE
            ):
                yield model.decoded(id_lists[row_slice])

    return F.arrow_udf(decode_batches, "string")(ids)


def encode_texts(
    model: PieceModel, n_best: int, texts: pa.Array, with_model_ids: bool = False
) -> dict:
    """Compute the output columns of :func:`encode_documents` for one batch of texts."""
    units, unit_offsets = _pretokenize(model, model.normalized(texts))
    codes = units.indices.to_numpy()
    distinct_units = units.dictionary.cast(pa.string())
    blocks = [
        distinct_units[row_slice]
        for row_slice in iter_text_slices(distinct_units, _LATTICE_BYTES)
    ] or [distinct_units]
    best_ids, scores, margins = _find_best_segmentations(model, blocks)
    unit_ids = best_ids.take(codes)
    token_offsets = unit_ids.offsets.to_numpy()
    unit_margins = margins[codes]
    token_ids = to_list_array(unit_ids.values, token_offsets[unit_offsets])
    total_scores = sum_segments(scores[codes], unit_offsets)

    candidates_by_text = [
        start + _find_lowest_margin_units(unit_margins[start:stop], n_best - 1)
        for start, stop in pairwise(unit_offsets.tolist())
    ]
    candidate_codes = np.unique(codes[np.concatenate(candidates_by_text)])
    lattice = Lattice(model, distinct_units.take(candidate_codes))

    def iter_alternatives(
        first_unit: int, candidates: np.ndarray, total_score: int
    ) -> Iterator[tuple]:
        if not len(candidates):
            return
        starts = (token_offsets[candidates] - token_offsets[first_unit]).tolist()
        lengths = (token_offsets[candidates + 1] - token_offsets[candidates]).tolist()
        (best_score, best_path), *other_paths = lattice.best_paths(
            candidate_codes.searchsorted(codes[candidates]), n_best
        )
        for score, path in other_paths:
            aligned_units = zip(starts, lengths, path, best_path)
            edits = [
                (start, length, lattice.ids_of(pieces))
                for start, length, pieces, best_pieces in aligned_units
                if pieces != best_pieces
            ]
            yield (total_score + score - best_score) * SCORE_UNIT, edits

    needs_bpe_merge = with_model_ids and model.has_merge_ranks
    model_ids = (
        pa.concat_arrays([model.merged(block) for block in blocks]).take(codes)
        if needs_bpe_merge
        else unit_ids
    )
    search_args = zip(
        unit_offsets[:-1].tolist(), candidates_by_text, total_scores.tolist()
    )
    return {
        "token_ids": token_ids,
        "n_tokens": token_ids.value_lengths(),
        "score": total_scores * SCORE_UNIT,
        "is_lossless": pc.equal(model.decoded(token_ids), texts),
        "alternatives": [list(iter_alternatives(*args)) for args in search_args],
        "model_ids": to_list_array(
            model_ids.values, model_ids.offsets.to_numpy()[unit_offsets]
        ),
    }


def _pretokenize(
    model: PieceModel, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts at byte boundaries that no piece spans, and return the units and each text's unit offsets."""
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.may_join.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_records(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def _find_best_segmentations(
    model: PieceModel, blocks: list[pa.Array]
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Return each unit's best token IDs, score and margin, keeping only one block's lattice in memory at a time."""
    ids, scores, margins = zip(
        *(Lattice(model, block).best_segmentations() for block in blocks)
    )
    return pa.concat_arrays(ids), np.concatenate(scores), np.concatenate(margins)


def _find_lowest_margin_units(margins: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of the ``n`` lowest-margin units, excluding units with no alternative segmentation."""
    candidates = np.sort(_n_smallest_indices(margins, n))
    return candidates[margins[candidates] < -UNREACHABLE_SCORE // 2]


def _n_smallest_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` smallest values, breaking ties by lowest index."""
    if not 0 < n < len(values):
        return np.arange(min(n, len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, n - 1)[n - 1])
    return candidates[np.argsort(values[candidates], kind="stable")[:n]]
