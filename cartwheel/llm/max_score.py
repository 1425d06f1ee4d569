"""An inverted index over one shard of documents, with MaxScore top-k search (Turtle and Flood, 1995).

Each query term has an upper bound on its score contribution. Once k documents are known to reach a threshold, the terms
whose bounds sum to less than it are non-essential: they cannot put a document in the top k on their own. Only essential
terms have their posting lists traversed. Non-essential terms are probed only for documents that can still reach the
threshold.
"""

from __future__ import annotations

from itertools import accumulate, pairwise

import numpy as np

# Posting lists covering at least this fraction of the documents are stored as dense arrays.
_DENSITY_THRESHOLD = 0.25
_SCORE_LIMIT = 2**62


def _select_int_dtype(max_abs: int) -> type:
    """Return an integer dtype for magnitudes up to `max_abs`. Traversing postings is several times faster in int32."""
    return np.int32 if max_abs < 2**31 else np.int64


class Postings:
    """The posting list of one term: weights by document index. Documents without the term have weight 0."""

    def __init__(
        self, documents: np.ndarray, weights: np.ndarray, shard_size: int
    ) -> None:
        self.least = min(int(weights.min()), 0)
        self.greatest = max(int(weights.max()), 0)
        self._documents: np.ndarray | slice = documents
        self._weights = weights.astype(_select_int_dtype(self.greatest - self.least))
        if len(documents) >= _DENSITY_THRESHOLD * shard_size:
            self._documents, self._weights = slice(None), np.zeros(
                shard_size, self._weights.dtype
            )
            self._weights[documents] = weights

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on the term's score contribution. Query and document weights may be negative."""
        return query_weight * (self.greatest if query_weight > 0 else self.least)

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        """Add the term's contribution to the score of every document that contains it."""
        scores[self._documents] += scores.dtype.type(query_weight) * self._weights

    def probe(self, documents: np.ndarray) -> np.ndarray:
        """Look up the term's weights for the given documents."""
        if isinstance(self._documents, slice):
            return self._weights.take(documents)
        indices = np.searchsorted(self._documents, documents)
        return self._weights.take(indices, mode="clip") * (
            self._documents.take(indices, mode="clip") == documents
        )


class ShardIndex:
    """An inverted index over documents with ascending `ids`.

    `weights[n]` is the weight of `terms[n]` in the document at index `doc_indices[n]`.
    """

    def __init__(
        self,
        ids: np.ndarray,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        self._ids = ids
        order = np.argsort(terms, kind="stable")
        order = order[weights[order] != 0]
        unique_terms, starts = np.unique(terms[order], return_index=True)
        self._postings = {
            term: Postings(
                doc_indices[order[start:stop]], weights[order[start:stop]], len(ids)
            )
            for term, (start, stop) in zip(
                unique_terms.tolist(), pairwise([*starts, len(order)]), strict=True
            )
        }

    def search(
        self, query: dict[int, int], k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k documents by descending score, breaking ties by ascending id."""
        terms = [
            (self._postings[term], weight)
            for term, weight in query.items()
            if weight and term in self._postings
        ]
        score_range = sum(
            abs(weight) * (postings.greatest - postings.least)
            for postings, weight in terms
        )
        if score_range >= _SCORE_LIMIT:
            raise OverflowError("these weights give scores beyond 64 bits")
        terms.sort(key=lambda term: term[0].bound(term[1]), reverse=True)
        # bounds[i] is an upper bound on the total contribution of terms[i:].
        bounds = list(
            accumulate(
                (postings.bound(weight) for postings, weight in reversed(terms)),
                initial=0,
            )
        )[::-1]
        eligible = (
            np.arange(len(self._ids))
            if exclude_id is None
            else np.flatnonzero(self._ids != exclude_id)
        )

        scores, threshold, term_index = (
            np.zeros(len(self._ids), _select_int_dtype(score_range)),
            -score_range,
            0,
        )
        while term_index < len(terms) and bounds[term_index] >= threshold:
            postings, weight = terms[term_index]
            postings.traverse(scores, weight)
            term_index += 1
            # Once half of the total bound is covered, the current top k are likely to be final.
            # Score them fully to set the pruning threshold.
            if (
                2 * bounds[term_index] <= bounds[0] < 2 * bounds[term_index - 1]
                and len(eligible) > k
            ):
                top_docs = eligible[np.argpartition(scores[eligible], -k)[-k:]]
                remaining = sum(
                    np.int64(weight) * postings.probe(top_docs)
                    for postings, weight in terms[term_index:]
                )
                threshold = int((scores[top_docs] + remaining).min())

        candidates, scores = eligible, scores[eligible]
        for (postings, weight), remaining_bound in zip(
            terms[term_index:], bounds[term_index:], strict=False
        ):
            competitive = np.flatnonzero(scores >= threshold - remaining_bound)
            candidates = candidates.take(competitive)
            scores = scores.take(competitive) + np.int64(weight) * postings.probe(
                candidates
            )
        qualifying = np.flatnonzero(scores >= threshold)
        top_k = qualifying[np.argsort(-scores[qualifying], kind="stable")[:k]]
        return self._ids[candidates[top_k]], scores[top_k]
