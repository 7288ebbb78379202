"""A generalised suffix automaton over words (Blumer et al., 1987).

It accepts every contiguous word sequence of any indexed item and has at most two states per indexed
word. While scanning a text, it tracks the longest match ending at each word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

_ROOT, _NONE = 0, -1


class SuffixAutomaton:
    """Matches texts against the word n-grams (*windows*) of items, where n is ``ngram_sizes[i]`` for item ``i``."""

    def __init__(self, items: Sequence[Sequence[bytes]], ngram_sizes: Sequence[int]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._longest = [0]
        self._suffix = [_NONE]
        for words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        # Maps state -> n-gram size -> ids of the items that contain that n-gram.
        self._windows: dict[int, dict[int, set[int]]] = {}
        for item_id, (words, ngram_size) in enumerate(zip(items, ngram_sizes)):
            self._mark_windows(item_id, words, ngram_size)
        # Output links: each state's nearest proper suffix state with indexed n-grams.
        self._window_suffix = [_NONE] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            suffix_link = self._suffix[state]
            self._window_suffix[state] = (
                suffix_link
                if suffix_link in self._windows
                else self._window_suffix[suffix_link]
            )
        self._narrowest = min(ngram_sizes, default=1)
        self._known_run = re.compile(b"\x01{%d,}" % self._narrowest)

    def find(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Return the ``(start, end)`` spans of matching n-grams in ``words``, and the ids of the matched items."""
        spans, matched_ngrams = [], set()
        # An out-of-vocabulary word resets to the root, so only scan runs of known words long enough to match.
        for run in self._known_run.finditer(
            bytes(map(self._moves[_ROOT].__contains__, words))
        ):
            matches = self.longest_matches(words[run.start() : run.end()])
            for end, (state, length) in enumerate(matches, run.start() + 1):
                while length >= self._narrowest and state != _NONE:
                    for ngram_size in self._windows.get(state, ()):
                        if ngram_size <= length:
                            spans.append((end - ngram_size, end))
                            matched_ngrams.add((state, ngram_size))
                    state = self._window_suffix[state]
        return spans, set().union(
            *(self._windows[state][ngram_size] for state, ngram_size in matched_ngrams)
        )

    def longest_matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions, state, length = self._moves, _ROOT, 0
        for word in words:
            while word not in transitions[state] and state != _ROOT:
                state = self._suffix[state]
                length = self._longest[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length = length + 1
            yield state, length

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, self._longest[last] + 1, _ROOT)
        while last != _NONE and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._suffix[last]
        if last != _NONE:
            self._suffix[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning if necessary."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._longest[state] + 1, self._suffix[target]
        )
        self._suffix[target] = clone
        while state != _NONE and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._suffix[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], max_length: int, suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._longest.append(max_length)
        self._suffix.append(suffix_link)
        return len(self._moves) - 1

    def _mark_windows(
        self, item_id: int, words: Sequence[bytes], ngram_size: int
    ) -> None:
        state = _ROOT
        for words_read, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._longest[self._suffix[state]] >= ngram_size:
                state = self._suffix[state]
            if words_read >= ngram_size:
                self._windows.setdefault(state, {}).setdefault(ngram_size, set()).add(
                    item_id
                )
