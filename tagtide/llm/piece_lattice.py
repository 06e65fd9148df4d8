"""SentencePiece segmentation lattice with a forward Viterbi pass and a backward A* n-best search."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

import numpy as np
import pyarrow as pa

from tagtide.llm.batches import to_list_array, counts_to_offsets
from tagtide.llm.piece_model import CHARACTER_BITS, PieceModel
from tagtide.llm.texts import to_code_points

UNREACHABLE_SCORE = -(1 << 60)
_NO_CHARACTER = (1 << CHARACTER_BITS) - 1
_SPARE_PATHS = 256

Path = list[list[tuple[int, int]]]


class Lattice:
    """Concatenated lattices for a batch of non-empty strings, so each search step is vectorized over the batch.

    A node is the position before a character. ``pieces[node, n - 1]`` is the id of the n-character piece ending
    at that node, or -1 if there is none. ``forward[node]`` is the best score from the start of the node's string.
    """

    def __init__(self, model: PieceModel, strings: pa.Array):
        code_points, offsets = to_code_points(strings)
        self._model = model
        self._scores = np.append(model.scores, UNREACHABLE_SCORE)
        self._starts = offsets[:-1]
        self._ends = offsets[1:] - 1
        self._points = code_points.astype(np.int64)
        self._points[self._ends] = _NO_CHARACTER
        self.pieces = self._find_pieces()
        self.forward, self._steps = np.zeros((2, len(code_points)), np.int64)
        self._run_viterbi()

    def best_segmentations(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return each string's best piece ids, their score, and the margin over the second-best segmentation.

        The second-best path last merges into the best path at one of its nodes, via a different incoming piece.
        """
        is_start, on_path = np.zeros((2, len(self._points)), bool)
        is_start[self._starts], nodes = True, self._ends
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._steps[nodes]
            nodes = nodes[~is_start[nodes]]
        nodes = np.flatnonzero(on_path)
        path_starts = np.searchsorted(nodes, self._starts)
        best_columns = self._steps[nodes] - 1

        second_best = np.full(len(nodes), UNREACHABLE_SCORE)
        for column, incoming in enumerate(self.pieces[nodes].T):
            alternatives = np.flatnonzero((incoming >= 0) & (best_columns != column))
            scores = (
                self.forward[nodes[alternatives] - column - 1]
                + self._scores[incoming[alternatives]]
            )
            second_best[alternatives] = np.maximum(second_best[alternatives], scores)
        margins = np.minimum.reduceat(self.forward[nodes] - second_best, path_starts)
        ids, counts = self._model.spelled(
            self.pieces[nodes, best_columns], self._points[nodes - 1]
        )
        return (
            to_list_array(
                ids, counts_to_offsets(counts)[np.append(path_starts, len(nodes))]
            ),
            self.forward[self._ends],
            margins,
        )

    def best_paths(
        self, string_indices: Sequence[int], n: int
    ) -> Iterator[tuple[int, Path]]:
        """Yield the ``n`` best paths through a sequence of strings, as a score and (node, piece) pairs per string.

        The A* search extends paths backward from the end. The forward score is an exact heuristic, so every
        partial path on the heap completes at its estimated score and only the top ``n`` need to be kept.
        Ties are popped in LIFO order to avoid expanding many equally scored branches.
        """
        starts = self._starts[string_indices].tolist()
        ends = self._ends[string_indices].tolist()
        forward = memoryview(self.forward)
        scores = memoryview(self._scores)
        tiebreaker = count(0, -1)
        prefix_scores = list(accumulate((forward[end] for end in ends), initial=0))
        heap = [
            (
                -prefix_scores[-1],
                next(tiebreaker),
                len(string_indices) - 1,
                ends[-1],
                0,
                None,
            )
        ]
        while heap and n:
            if len(heap) > n + _SPARE_PATHS:
                heap = heapq.nsmallest(n, heap)
            _, _, string_pos, node, score, suffix = heapq.heappop(heap)
            if node == starts[string_pos]:
                if string_pos == 0:
                    yield score, _reconstruct_path(suffix, len(string_indices))
                    n -= 1
                    continue
                string_pos, node = string_pos - 1, ends[string_pos - 1]
            incoming = self.pieces[node, : node - starts[string_pos]].tolist()
            for length in range(len(incoming), 0, -1):
                if (piece := incoming[length - 1]) >= 0:
                    new_score = score + scores[piece]
                    prev_node = node - length
                    estimate = (
                        prefix_scores[string_pos] + forward[prev_node] + new_score
                    )
                    heapq.heappush(
                        heap,
                        (
                            -estimate,
                            next(tiebreaker),
                            string_pos,
                            prev_node,
                            new_score,
                            (string_pos, node, piece, suffix),
                        ),
                    )

    def ids_of(self, steps: list[tuple[int, int]]) -> list[int]:
        """Convert one string's (node, piece) steps to piece ids, applying byte fallback to unknown characters."""
        nodes, pieces = zip(*steps)
        if self._model.unknown not in pieces:
            return list(pieces)
        return self._model.spelled(np.array(pieces), self._points[np.array(nodes) - 1])[
            0
        ].tolist()

    def _find_pieces(self) -> np.ndarray:
        """Find all matching pieces with a vectorized trie traversal from every character position."""
        positions = np.arange(len(self._points))
        nodes = np.zeros(len(self._points), np.int64)
        matches = []
        while len(positions):
            edges = self._model.trie_edges.get_indexer(
                nodes << CHARACTER_BITS | self._points[positions]
            )
            has_edge = edges >= 0
            positions = positions[has_edge] + 1
            nodes = edges[has_edge] + 1
            matches.append((positions, self._model.trie_pieces[nodes - 1]))
        pieces = np.full((len(self._points), max(len(matches) - 1, 1)), -1, np.int32)
        for column, (positions, ids) in enumerate(matches[:-1]):
            pieces[positions, column] = ids
        pieces[pieces[:, 0] < 0, 0] = self._model.unknown
        return pieces

    def _run_viterbi(self) -> None:
        """Compute each node's best score and last piece length, breaking ties in favor of the shortest piece."""
        nodes = self._starts + 1
        ends = self._ends
        depth = 1
        while len(nodes):
            incoming = self.pieces[nodes, :depth]
            scores = (
                self.forward[nodes[:, None] - 1 - np.arange(incoming.shape[1])]
                + self._scores[incoming]
            )
            best_columns = scores.argmax(axis=1)
            self.forward[nodes], self._steps[nodes] = (
                scores[np.arange(len(nodes)), best_columns],
                best_columns + 1,
            )
            is_active = nodes < ends
            nodes = nodes[is_active] + 1
            ends = ends[is_active]
            depth = depth + 1


def _reconstruct_path(linked_steps: tuple | None, n_strings: int) -> Path:
    path = [[] for _ in range(n_strings)]
    while linked_steps:
        string_pos, node, piece, linked_steps = linked_steps
        path[string_pos].append((node, piece))
    return path
