"""License detection using templates with optional sections and wildcards."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from reqsift.llm.frames import add_text_batch_columns, whole_text
from reqsift.llm.license_templates import BASE_PHRASES, TEMPLATES
from reqsift.llm.words import ALPHANUMERIC_TABLE, Words
from reqsift.validation import require_columns

_TEMPLATE_TOKEN = re.compile(r"<[^<>]*?(\d+)\.\.(\d+)>|([][()|<>])|([^][()|<>]+)")
_CLOSING_BRACKETS = {"[": "]", "(": ")"}
_ANY_WORD = None

_RESULT_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, "
    "matches array<struct<label: string, start_word: long, end_word: long>>"
)


class LicenseTemplate:
    """A license template compiled into an NFA that consumes one word per transition.

    ``[a b]`` is optional, ``(a|b c)`` lists alternatives, and both can be nested.
    ``<holder 1..8>`` matches any one to eight words. All other text is required and must match
    exactly, ignoring ASCII case, punctuation and whitespace.
    """

    def __init__(self, label: str, markup: str) -> None:
        self.label = label
        self._moves: list[dict[int | None, set[int]]] = [{}]
        self._accepting = self._compile(
            _TEMPLATE_TOKEN.finditer(markup), {0}, closer=None
        )
        if 0 in self._accepting or _ANY_WORD in self.first_words:
            raise ValueError(
                f"The template of {label} must begin with wording and not be optional"
            )

    @property
    def first_words(self) -> list[int | None]:
        return list(self._moves[0])

    def longest_match(self, word_hashes: np.ndarray) -> int:
        """Return the length of the longest matching prefix of ``word_hashes``, or 0 if none."""
        states, longest = {0}, 0
        for length, word in enumerate(map(int, word_hashes), start=1):
            transitions = [self._moves[state] for state in states]
            states = {
                dst
                for edges in transitions
                for key in (word, _ANY_WORD)
                for dst in edges.get(key, ())
            }
            if not states:
                break
            if states & self._accepting:
                longest = length
        return longest

    def _compile(
        self, tokens: Iterator[re.Match], entry_states: set[int], closer: str | None
    ) -> set[int]:
        """Compile one template section starting at ``entry_states`` and return its exit states."""
        exit_states, states = set(), entry_states
        for token in tokens:
            min_words, max_words, symbol, literal = token.groups()
            if literal:
                for word in Words(
                    pa.array([literal]), ALPHANUMERIC_TABLE
                ).hashes.tolist():
                    states = self._step(states, word)
            elif max_words:
                chain = [states]
                for _ in range(int(max_words)):
                    chain.append(self._step(chain[-1], _ANY_WORD))
                states = set().union(*chain[int(min_words) :])
            elif symbol in _CLOSING_BRACKETS:
                inner_states = self._compile(tokens, states, _CLOSING_BRACKETS[symbol])
                states = inner_states | states if symbol == "[" else inner_states
            elif symbol == "|":
                exit_states = exit_states | states
                states = entry_states
            elif symbol == closer:
                return exit_states | states
            else:
                raise ValueError(f"Unexpected {symbol} in the template of {self.label}")
        if closer:
            raise ValueError(f"Missing {closer} in the template of {self.label}")
        return exit_states | states

    def _step(self, states: set[int], word: int | None) -> set[int]:
        new_state = len(self._moves)
        self._moves.append({})
        for state in states:
            self._moves[state].setdefault(word, set()).add(new_state)
        return {new_state}


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    base_phrases: Sequence[tuple[str, str]] = BASE_PHRASES,
) -> DataFrame:
    """Scan each text for labelled base phrases and templates, and add the results as columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. ``n_base``
    counts base phrase matches, ``first_word`` and ``last_word`` are their minimum and maximum
    start positions (null if none), and ``base_labels`` lists their labels. ``labels`` also includes
    template labels. Both are deduplicated, sorted and comma-separated, or empty without a match.

    ``matches`` holds the longest match of each phrase or template at each start position. End
    positions are exclusive and matches may overlap. ``score`` is the fraction of words covered by
    a match: near 1 for a license file, small for a mention, and 0 for a text without words.
    """
    require_columns(documents, ["text"], "the documents")
    by_first_word = defaultdict(list)
    for is_base, definitions in ((True, base_phrases), (False, templates)):
        for template in (LicenseTemplate(*entry) for entry in definitions):
            for word in template.first_words:
                by_first_word[word].append((template, is_base))
    first_words = pd.Index(np.array(list(by_first_word), dtype=np.uint64))

    def scan_batch(texts: pa.Array) -> dict[str, Sequence]:
        words = Words(texts, ALPHANUMERIC_TABLE)
        is_covered = np.zeros(len(words.hashes), dtype=bool)
        matches = [[] for _ in words.counts]
        base_matches = [[] for _ in words.counts]
        for start in np.flatnonzero(
            first_words.get_indexer(words.hashes) >= 0
        ).tolist():
            row = words.rows[start]
            position = start - int(words.bounds[row])
            for template, is_base in by_first_word[int(words.hashes[start])]:
                if length := template.longest_match(
                    words.hashes[start : words.bounds[row + 1]]
                ):
                    is_covered[start : start + length] = True
                    matches[row].append((template.label, position, position + length))
                    if is_base:
                        base_matches[row].append(matches[row][-1])
        return {
            "n_words": words.counts,
            "n_base": [len(spans) for spans in base_matches],
            "first_word": [spans[0][1] if spans else None for spans in base_matches],
            "last_word": [spans[-1][1] if spans else None for spans in base_matches],
            "base_labels": [_format_labels(spans) for spans in base_matches],
            "labels": [_format_labels(spans) for spans in matches],
            "score": words.per_text(is_covered) / np.maximum(words.counts, 1),
            "matches": matches,
        }

    return add_text_batch_columns(
        documents, whole_text(), _RESULT_SCHEMA, lambda: scan_batch
    )


def _format_labels(matches: list[tuple[str, int, int]]) -> str:
    return ",".join(sorted({label for label, _, _ in matches}))
