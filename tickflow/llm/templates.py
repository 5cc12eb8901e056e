"""Text templates with optional groups and placeholders, compiled into word-level automata (NFAs).

    wording     literal: must match word for word, ignoring ASCII case, punctuation and spacing
    [wording]   optional group
    {one|two}   alternation
    <name:1-8>  placeholder: any 1 to 8 words

Groups can be nested. Repetition is bounded, so each automaton is acyclic, and one pass over its
transitions advances every partial match in a whole batch of texts.
"""

import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sentinel ids for a wildcard transition, an epsilon transition and an out-of-vocabulary word.
ANY, NOTHING, OTHER = -1, -2, -3
_MARKUP_PATTERN = re.compile(rf"<[^<>:]*:(\d+)-(\d+)>|[\[\]{{|}}<>]|{WORD_PATTERN}")
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


class Transition(NamedTuple):
    source: int
    target: int
    reads: int


class Automaton:
    """A compiled template. New words are added to `vocabulary`, which automata can share."""

    def __init__(self, template: str, vocabulary: dict[str, int]):
        self._vocabulary, self._states = vocabulary, 1
        self._transitions: list[Transition] = []
        tokens = list(_MARKUP_PATTERN.finditer(template.encode().lower().decode()))[
            ::-1
        ]
        self._accepting, self.mandatory_words = self._compile(tokens, 0)
        if tokens or not self.mandatory_words:
            raise ValueError(
                f"unbalanced markup or no mandatory wording in {template!r}"
            )

    def _join(self, *sources: int, reads: int = NOTHING) -> int:
        """Add a state reached from `sources` and return its id. Ids are in topological order."""
        self._transitions += [
            Transition(source, self._states, reads) for source in sources
        ]
        self._states += 1
        return self._states - 1

    def _compile(self, tokens: list[re.Match], state: int) -> tuple[int, int]:
        """Consume tokens up to a group's end; return the end state and the mandatory word count."""
        n_mandatory = 0
        while tokens and tokens[-1][0] not in "]|}<>":
            token = tokens.pop()
            if token[0] in _CLOSING_BRACKETS:
                branches = [self._compile(tokens, state)]
                while tokens and tokens[-1][0] == "|":
                    tokens.pop()
                    branches.append(self._compile(tokens, state))
                if not tokens or tokens.pop()[0] != _CLOSING_BRACKETS[token[0]]:
                    raise ValueError(f"{token[0]} is not closed in {token.string!r}")
                branches += [(state, 0)] * (token[0] == "[")
                state = self._join(*(end for end, _ in branches))
                n_mandatory += min(n_words for _, n_words in branches)
            elif token[1]:
                wildcard_states = [state]
                for _ in range(int(token[2])):
                    wildcard_states.append(self._join(wildcard_states[-1], reads=ANY))
                state = self._join(*wildcard_states[int(token[1]) :])
            else:
                word_id = self._vocabulary.setdefault(token[0], len(self._vocabulary))
                state = self._join(state, reads=word_id)
                n_mandatory = n_mandatory + 1
        return state, n_mandatory

    def find(
        self, word_ids: np.ndarray, text_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match start position and the end of the longest match starting there.

        `word_ids` are vocabulary ids, and `text_ends` holds the end position of each word's text.
        """
        # A partial match packs its start in the high 32 bits and its next position in the low 32.
        matches_by_state: dict[int, list[np.ndarray]] = defaultdict(list)
        start_states = {0}
        for source, target, reads in self._transitions:
            if source in start_states and reads == NOTHING:
                start_states.add(target)
            elif source in start_states:
                starts = (
                    np.flatnonzero(word_ids == reads)
                    if reads != ANY
                    else np.arange(len(word_ids))
                )
                matches_by_state[target].append(starts << 32 | starts + 1)
            if matches_by_state.get(source):
                chunks = matches_by_state[source]
                matches = (
                    np.unique(np.concatenate(chunks)) if len(chunks) > 1 else chunks[0]
                )
                if reads != NOTHING:
                    matches = matches[matches % 2**32 < text_ends[matches >> 32]]
                    if reads != ANY:
                        matches = matches[word_ids[matches % 2**32] == reads]
                    matches = matches + 1
                if len(matches):
                    matches_by_state[target].append(matches)
        accepted = np.unique(
            np.concatenate([np.zeros(0, np.int64), *matches_by_state[self._accepting]])
        )
        longest = accepted[np.diff(accepted >> 32, append=-1) != 0]
        return longest >> 32, longest % 2**32
