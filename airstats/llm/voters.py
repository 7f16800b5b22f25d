"""Weak labelling functions (voters) for toxicity: lexicons and regex patterns, none reliable on its own."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airstats.llm.terms import WordIndex

# Common insults and profanity. A trailing * marks a term as a stem.
SEED_LEXICONS = {
    "name_calling": (
        "idiot*",
        "moron*",
        "imbecile",
        "cretin",
        "dimwit",
        "halfwit",
        "jerk",
        "loser",
        "losers",
    ),
    "contempt": (
        "stupid",
        "pathetic",
        "worthless",
        "disgusting",
        "despicable",
        "brainless",
        "repulsive",
    ),
    "dehumanising": (
        "scum",
        "scumbag",
        "vermin",
        "filth",
        "subhuman",
        "degenerates",
        "lowlife",
    ),
    "swearing": (
        "fuck*",
        "shit",
        "bullshit",
        "asshole",
        "bitch*",
        "bastard",
        "dumbass",
        "wanker",
    ),
    "other_languages": (
        *("arschloch", "abschaum", "dummkopf", "trottel", "vollidiot"),
        *("abruti", "connard", "crétin", "imbécile", "salaud"),
        *("cabrón", "escoria", "gilipollas", "imbécil", "pendejo"),
    ),
}

# Case-insensitive RE2 patterns for phrases that attack the reader.
SEED_PATTERNS = {
    "personal_attack": r"\byou(?: are|'re)? (?:such an? |an? |so )?(?:dumb|ugly|useless|stupid|idiot|moron|loser)\b",
    "threat": r"\b(?:kill|hurt|strangle|destroy) (?:you|yourself|your family)\b|\bhope you die\b",
    "dismissal": r"\b(?:shut (?:up|your mouth)|go to hell|drop dead|nobody (?:likes|wants) you)\b",
}

# A document's votes are packed into a bitmask, so there are at most 2 ** MAX_VOTERS combinations.
MAX_VOTERS = 20


@dataclass(frozen=True)
class Voters:
    """Named labelling functions. A lexicon fires if a text contains one of its terms, a pattern if it matches."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=SEED_LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=SEED_PATTERNS.copy)

    def __post_init__(self) -> None:
        if len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"at most {MAX_VOTERS} voters are possible; merge some lexicons"
            )

    @property
    def names(self) -> list[str]:
        """The voter names, in the column order of the vote matrix."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        """The sorted distinct terms of all lexicons."""
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def with_learned(self, terms: Sequence[str]) -> "Voters":
        """Return a copy with additional lexicons for ``terms``, which must be sorted by descending confidence.

        Each lexicon is twice the size of the previous one, so weak terms do not inherit the accuracy of strong ones.
        """
        max_tiers = MAX_VOTERS - len(self.names)
        starts = [2**tier - 1 for tier in range(max_tiers) if 2**tier <= len(terms)]
        tiers = {
            f"learned_{n}": terms[start:end]
            for n, (start, end) in enumerate(zip(starts, [*starts[1:], len(terms)]), 1)
        }
        return Voters({**self.lexicons, **tiers}, self.patterns)

    def matches(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean match matrix with one row per text and one column per pattern."""
        masks = [
            pc.match_substring_regex(texts, pattern, ignore_case=True)
            for pattern in self.patterns.values()
        ]
        return np.array(masks, bool).reshape(len(self.patterns), len(texts)).T

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return the vote matrix, with one row per text: 1 where a voter fires and 0 where it abstains."""
        terms = self.terms
        rows, term_indices = WordIndex(texts).find(pa.array(terms, pa.string()))
        votes = np.zeros((len(texts), len(self.names)), np.int8)
        for voter_index, lexicon in enumerate(map(set, self.lexicons.values())):
            in_lexicon = np.fromiter(
                (term in lexicon for term in terms), bool, len(terms)
            )
            votes[rows[in_lexicon[term_indices]], voter_index] = 1
        votes[:, len(self.lexicons) :] = self.matches(texts)
        return votes
