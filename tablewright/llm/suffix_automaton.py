"""Build a generalized suffix automaton over several texts and compute matching statistics against it."""

from collections.abc import Hashable, Iterable
from typing import NamedTuple, Self

_NO_STATE = -1


class SuffixAutomaton(NamedTuple):
    """Accepts every contiguous word sequence in the indexed texts. The lists are indexed by state; 0 is the root."""

    moves: list[dict[Hashable, int]]
    link: list[int]
    """Suffix link: the state of the longest suffix that also ends at other positions."""
    length: list[int]
    """Length in words of the state's longest sequence."""
    owner: list[int]
    """Smallest id of a document that contains the state's sequences."""

    @classmethod
    def of(cls, texts: Iterable[tuple[int, Iterable[Hashable]]]) -> Self:
        """Build the automaton in linear time from `(doc_id, words)` pairs sorted by ascending `doc_id`."""
        automaton = cls([{}], [_NO_STATE], [0], [0])
        for doc_id, words in texts:
            automaton._add(doc_id, words)
        return automaton

    def matching_statistics(
        self, words: Iterable[Hashable], before_doc_id: int
    ) -> list[int]:
        """Return the length of the longest match ending at each word, among documents before `before_doc_id`."""
        transitions, link, length, min_doc_id = self
        state, match_length, match_lengths = 0, 0, []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and min_doc_id[target] < before_doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            match_lengths.append(match_length)
        return match_lengths

    def _add(self, doc_id: int, words: Iterable[Hashable]) -> None:
        transitions, link, length, min_doc_id = self
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._exact_target(last, word)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            min_doc_id.append(doc_id)
            while state != _NO_STATE and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state != _NO_STATE:
                link[last] = self._exact_target(state, word)

    def _exact_target(self, state: int, word: Hashable) -> int:
        """Return the state whose longest sequence is that of `state` plus `word`, cloning the target if needed."""
        transitions, link, length, min_doc_id = self
        target = transitions[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        min_doc_id.append(min_doc_id[target])
        link[target] = clone
        while state != _NO_STATE and transitions[state][word] == target:
            transitions[state][word] = clone
            state = link[state]
        return clone
