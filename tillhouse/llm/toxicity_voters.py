"""Noisy lexicon and regex labelling functions (voters) for toxicity, weighted during training."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import normalize_text


@dataclass(frozen=True)
class Voter:
    """A labelling function that fires on matches of its ``terms`` or its RE2 ``pattern``.

    A term is a case-folded word or phrase. A trailing ``*`` allows any suffix, and a trailing
    ``+`` requires one. Term matches must reach both ``min_hits`` and ``min_share`` of the text's
    word count; a single pattern match is enough.
    """

    name: str
    terms: tuple[str, ...] = ()
    min_hits: int = 1
    pattern: str | None = None
    min_share: float = 0.0


def _parse_terms(terms_csv: str) -> tuple[str, ...]:
    return tuple(" ".join(term.split()) for term in terms_csv.split(","))


# Abusive vocabulary, grouped by category and language.
_LEXICONS = {
    "insults": _parse_terms(
        """idiot*, moron*, imbecile*, stupid*, dumb, dumbass*, cretin*, loser, losers, jerk, jerks,
        fool, fools, halfwit*, dimwit*, nitwit*, numbskull*, jackass*, brainless, braindead"""
    ),
    "contempt": _parse_terms(
        """pathetic, worthless, useless, disgusting, repulsive, vile, despicable, hideous, clown,
        clowns, freak, freaks, creep, coward*, hypocrite*, disgrace"""
    ),
    "dehumanising": _parse_terms(
        """scum, scumbag*, trash, garbage, filth, vermin, subhuman*, parasites, cockroaches,
        savages, degenerates, lowlife*, waste of space, waste of oxygen"""
    ),
    "profanity": _parse_terms(
        """fuck*, motherfuck*, shit, shitty, shithead*, bullshit, asshole*, arsehole*, bastard*,
        dickhead*, prick, wanker*, twat*, douchebag*"""
    ),
    "sexual_abuse": _parse_terms(
        "bitch*, slut*, whore*, cunt*, skank*, pervert, perverts"
    ),
    "threats": _parse_terms(
        """kill you, hurt you, beat you up, hunt you down, break your neck, watch your back,
        know where you live, you will regret, kill yourself, hang yourself, kys, drop dead"""
    ),
    "dismissal": _parse_terms(
        "shut up, stfu, gtfo, get lost, go to hell, screw you, piss off, nobody likes you"
    ),
    "german": _parse_terms(
        """arschloch*, dummkopf*, vollidiot*, schwachkopf*, trottel*, abschaum, mistkerl*,
        wichser*, hurensohn*, schlampe*, scheiss*, halt die fresse"""
    ),
    "french": _parse_terms(
        """connard*, connasse*, salaud*, salope*, abruti*, crétin*, imbécile*, enculé*, ordure,
        putain, merde, ta gueule"""
    ),
    "spanish": _parse_terms(
        """gilipollas, imbécil, estúpid*, pendej*, cabrón, cabrones, puta, putas, mierda, escoria,
        malparid*, cállate"""
    ),
}

_PATTERNS = {
    "personal_attack": (
        r"(?i)\byou(?:'re| are)? (?:such |just |nothing but )?(?:an? )?"
        r"(?:(?:total|complete|absolute|utter) )?"
        r"(?:idiot|moron|loser|fool|clown|joke|failure|pig)\b"
    ),
    "group_hostility": (
        r"(?i)\b(?:all|those|these) \w+ (?:should|must|deserve to) "
        r"(?:die|burn|be (?:shot|killed|wiped out))\b|\bgo back to your (?:own )?country\b"
    ),
    "ill_wish": (
        r"(?i)\b(?:hope|wish) (?:you|they|he|she) (?:would )?(?:dies?|rots?|burns?|chokes?)\b"
    ),
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,3}c?k|sh[*#!1]t\b|b[*!1]tch|a[*$]{2}hole|f u c k)",
    "respelled_insult": (
        r"(?i)\b(?:1d[i1][o0]t|id1[o0]t|idi0t|m0r[o0]n|mor0n|stup1d|l0s[e3]r|los3r)"
    ),
    "shouting": r"(?:\b[A-Z]{2,}[ ,]+){3}[A-Z]{2,}!",
}

VOTERS = (
    *(Voter(name, terms) for name, terms in _LEXICONS.items()),
    Voter("sustained_abuse", sum(_LEXICONS.values(), ()), min_hits=3),
    *(Voter(name, pattern=pattern) for name, pattern in _PATTERNS.items()),
)


def remove_redundant_terms(terms: Sequence[str]) -> tuple[str, ...]:
    """Drop terms already covered by a ``+`` stem in ``terms``, to avoid double-counting words."""
    stems = [term[:-1] for term in terms if term.endswith("+")]

    def is_covered(term: str) -> bool:
        return any(
            term.startswith(stem) and term.rstrip("*+") != stem for stem in stems
        )

    return tuple(term for term in terms if not is_covered(term))


def count_terms(
    terms: Sequence[str], texts: pa.Array
) -> Iterator[tuple[Counter[str], str]]:
    """For each text, yield the counts of ``terms`` and the normalised text that was searched."""
    automaton = ahocorasick.Automaton()
    for term in terms:
        search_key = f" {term[:-1]}" if term[-1] in "*+" else f" {term} "
        automaton.add_word(search_key, {*automaton.get(search_key, ()), term})
    automaton.make_automaton()
    for text in texts.to_pylist():
        normalized_text = f" {normalize_text(text).decode()} "
        matches = automaton.iter(normalized_text) if terms else ()
        candidates = (
            (term, end) for end, matched_terms in matches for term in matched_terms
        )
        valid_hits = (
            term
            for term, end in candidates
            if term[-1] != "+" or normalized_text[end + 1] != " "
        )
        yield Counter(valid_hits), normalized_text


def cast_votes(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per voter."""
    columns_by_term = defaultdict(list)
    for column, voter in enumerate(voters):
        for term in voter.terms:
            columns_by_term[term].append(column)
    hits = np.zeros((len(texts), len(voters)), np.int32)
    n_words = np.zeros(len(texts))
    for row, (counts, normalized_text) in enumerate(
        count_terms(list(columns_by_term), texts)
    ):
        for term, count in counts.items():
            hits[row, columns_by_term[term]] += count
        if counts:
            n_words[row] = len(normalized_text.split())
    votes = hits >= np.array([voter.min_hits for voter in voters])
    votes &= hits >= np.outer(n_words, [voter.min_share for voter in voters])

    patterns = {
        column: voter.pattern for column, voter in enumerate(voters) if voter.pattern
    }
    if patterns:
        combined_pattern = "|".join(f"(?:{pattern})" for pattern in patterns.values())
        matched_rows = np.flatnonzero(pc.match_substring_regex(texts, combined_pattern))
        matched_texts = texts.take(matched_rows)
        for column, pattern in patterns.items():
            votes[matched_rows, column] |= np.asarray(
                pc.match_substring_regex(matched_texts, pattern)
            )
    return votes
