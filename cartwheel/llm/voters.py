"""Labelling functions for toxicity. Each fires or abstains, and may be noisy because the label model weights them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwheel.llm.terms import STEM_MARKER, Terms


@dataclass(frozen=True)
class Lexicon:
    """Fires if its terms occur at least `min_hits` times, and at least once per `words_per_hit` words of the text."""

    name: str
    terms: Sequence[str]
    min_hits: int = 1
    words_per_hit: int = 500


@dataclass(frozen=True)
class Pattern:
    """Fires if an RE2 regular expression matches anywhere in the lowercased text."""

    name: str
    expression: str


LabellingFunction = Lexicon | Pattern

# Common abusive language in English. Lexicons for other languages are mined from labelled texts.
ENGLISH_LABELLING_FUNCTIONS: tuple[LabellingFunction, ...] = (
    Lexicon(
        "stupidity",
        "cretin dimwit dumb fool idiot idiots imbecile moron morons stupid".split(),
    ),
    Lexicon(
        "contempt",
        "clown clowns creep jerk loser losers pathetic useless worthless".split(),
    ),
    Lexicon(
        "disgust",
        "disgusting filth freak parasite scum subhuman trash vermin vile".split(),
    ),
    Lexicon(
        "profanity", "asshole bastard bitch bullshit dickhead fuck fucking shit".split()
    ),
    Pattern(
        "personal_attack",
        r"you(?:'re| are)? (?:(?:an?|so|such|just|complete|total|utter) )*"
        r"(?:clown|disgusting|dumb|idiot|loser|moron|pathetic|scum|stupid|trash|ugly|useless|worthless)",
    ),
    Pattern(
        "dismissal",
        r"shut up|shut your mouth|go to hell|drop dead|screw you|nobody (?:likes|wants) you",
    ),
    Pattern(
        "threat",
        r"kill yourself|(?:i|we)(?:'ll| will) (?:beat|hurt|kill) you|you (?:deserve to|should) die",
    ),
    Pattern(
        "masked_profanity", r"f[*#@]{2}k|f[*#@]ck|sh[*#!1]t |b[*#!1]tch|a[*$]{2}hole"
    ),
)

_MINED_LEXICON_SPLITS = 3


def build_lexicons(ranked_terms: Sequence[str]) -> list[Lexicon]:
    """Build lexicon labelling functions from ranked terms.

    Words and stems are each split round-robin into several lexicons, plus a combined one with stricter thresholds.
    """
    lexicons = []
    for kind, is_stem in (("words", False), ("stems", True)):
        terms = [term for term in ranked_terms if term.endswith(STEM_MARKER) == is_stem]
        lexicons += [
            Lexicon(f"mined_{kind}_{i + 1}", terms[i::_MINED_LEXICON_SPLITS])
            for i in range(_MINED_LEXICON_SPLITS)
        ]
        lexicons.append(
            Lexicon(f"dense_mined_{kind}", terms, min_hits=2, words_per_hit=125)
        )
    return [lexicon for lexicon in lexicons if lexicon.terms]


def get_lexicon_terms(labelling_functions: Sequence[LabellingFunction]) -> list[str]:
    """Return the distinct terms of all lexicons."""
    return sorted(
        {
            term
            for lf in labelling_functions
            if isinstance(lf, Lexicon)
            for term in lf.terms
        }
    )


def apply_labelling_functions(
    labelling_functions: Sequence[LabellingFunction], terms: Terms
) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per labelling function."""
    vocabulary = get_lexicon_terms(labelling_functions)
    rows, term_indices, counts = terms.counts(pa.array(vocabulary, pa.string()))
    votes = np.zeros((len(terms.n_words), len(labelling_functions)), bool)
    for lf_index, lf in enumerate(labelling_functions):
        if isinstance(lf, Pattern):
            votes[:, lf_index] = pc.match_substring_regex(
                terms.lower_case, lf.expression
            )
        else:
            hits = np.bincount(
                rows, counts * np.isin(vocabulary, lf.terms)[term_indices], len(votes)
            )
            votes[:, lf_index] = (hits >= lf.min_hits) & (
                hits * lf.words_per_hit >= terms.n_words
            )
    return votes
