"""Match lexicon terms in texts and weight each match by its context window."""

from collections.abc import Iterator, Mapping, Set
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from tarnhouse.llm.arrays import lengths_to_offsets
from tarnhouse.llm.lexicon import FuzzyLexicon
from tarnhouse.llm.texts import code_points

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTED_SPEECH_CUES = frozenset(
    "said says wrote writes called calling quoted quotes quote word term insult slur "
    "sagte schrieb nannte zitiert wort dit écrit cite mot insulte dijo escribió llamó palabra insulto".split()
)
DIRECT_ADDRESS_CUES = frozenset(
    "you your yourself du dich dir euch tu toi vous eres usted tú".split()
)

# Context window on each side of a match: in words for cues, in characters for quotation marks.
WINDOW_WORDS, WINDOW_CHARACTERS = 5, 200

# Multipliers applied to a term's weight for each edit and each type of context.
PER_EDIT = 0.6
IF_QUOTED = 0.2
IF_REPORTED = 0.4
IF_ADDRESSED = 1.5

_QUOTATION_PATTERN = r'(?<!\w)"[^\s"](?:[^"\n]*[^\s"])?"(?!\w)|[“„][^“”\n]*[”“]|«[^»\n]*»|‘[^’\n]*’|(?<=\n)>[^\n]*'


@dataclass(frozen=True)
class TermMatch:
    """A lexicon match: the index of the source text, the matched word, its edit distance and its weight."""

    text: int
    word: str
    edits: int
    weight: float


class TermScanner:
    """Case-insensitive fuzzy matcher for weighted ``terms``. Words in ``ordinary`` can only match exactly."""

    def __init__(
        self, terms: Mapping[str, float], ordinary: Set[str], max_edits: int
    ) -> None:
        sorted_terms = sorted(terms, key=lambda term: (-terms[term], term))
        self._lexicon = FuzzyLexicon(sorted_terms, max_edits)
        self._weights = [terms[term] for term in sorted_terms]
        self._ordinary = ordinary
        self._quotation = regex.compile(_QUOTATION_PATTERN)
        unicode_chars = (
            np.arange(0x110000, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._in_word = np.zeros(len(unicode_chars), bool)
        for match in regex.finditer(WORD_PATTERN, unicode_chars):
            self._in_word[match.start() : match.end()] = True

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the total match weight and the word count for each text."""
        word_counts, matches = self.scan(texts)
        total_weights = np.zeros(len(texts))
        for match in matches:
            total_weights[match.text] += match.weight
        return total_weights, word_counts

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, Iterator[TermMatch]]:
        """Return the word count for each UTF-8 encoded text and an iterator over all matches."""
        lowercase_texts = [
            text.decode(errors="replace").lower() for text in texts.to_pylist()
        ]
        joined_text = "\n".join(["", *lowercase_texts, ""])
        char_codes = code_points(joined_text)
        is_word_char = self._in_word[char_codes]
        starts, stops = (
            (np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1).reshape(-1, 2).T
        )
        word_offsets = np.searchsorted(
            starts,
            lengths_to_offsets(np.array([len(text) + 1 for text in lowercase_texts])),
        )
        word_indices, term_indices, edit_distances = self._lexicon.match(
            char_codes, starts, stops
        )
        text_indices = np.searchsorted(word_offsets, word_indices, "right") - 1

        def iter_matches() -> Iterator[TermMatch]:
            for text_idx, word_idx, term_idx, edits in np.column_stack(
                [text_indices, word_indices, term_indices, edit_distances]
            ).tolist():
                word = joined_text[starts[word_idx] : stops[word_idx]]
                if edits and word in self._ordinary:
                    continue
                first_idx = word_offsets[text_idx]
                last_idx = word_offsets[text_idx + 1] - 1
                window_slice = slice(
                    max(word_idx - WINDOW_WORDS, first_idx),
                    min(word_idx + WINDOW_WORDS, last_idx) + 1,
                )
                window = {
                    joined_text[start:stop]
                    for start, stop in zip(
                        starts[window_slice].tolist(), stops[window_slice].tolist()
                    )
                }
                multiplier = _context_weight(window) * (
                    IF_QUOTED
                    if self._is_quoted(joined_text, int(starts[word_idx]))
                    else 1.0
                )
                yield TermMatch(
                    text_idx,
                    word,
                    edits,
                    self._weights[term_idx] * PER_EDIT**edits * multiplier,
                )

        return np.diff(word_offsets), iter_matches()

    def _is_quoted(self, text: str, position: int) -> bool:
        quotations = self._quotation.finditer(
            text, max(0, position - WINDOW_CHARACTERS), position + WINDOW_CHARACTERS
        )
        return any(
            quotation.start() < position < quotation.end() for quotation in quotations
        )


def _context_weight(window: set[str]) -> float:
    if not REPORTED_SPEECH_CUES.isdisjoint(window):
        return IF_REPORTED
    return 1.0 if DIRECT_ADDRESS_CUES.isdisjoint(window) else IF_ADDRESSED
