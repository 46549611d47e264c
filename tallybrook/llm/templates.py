"""Text templates with optional and replaceable regions, compiled into word-level automata.

Templates use the SPDX license list markup:

- ``<<beginOptional>>`` to ``<<endOptional>>`` may be omitted as a whole. These regions may nest.
- ``<<var;name="holder";match=".+">>`` matches up to ``MAX_REPLACED_WORDS`` arbitrary words.
  With ``match=".{0,N}"`` it matches as many words as could fit in N characters, and with literal
  alternatives, as in ``match="program|library"``, it matches one of them.

All other words are mandatory. Matching ignores punctuation, whitespace and ASCII case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TAG_PATTERN = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
MATCH_RULE_PATTERN = re.compile(r'match="(.*?)"\s*(?:;|$)', re.DOTALL)
BOUNDED_WILDCARD_PATTERN = re.compile(r"\.\{\d+,(\d+)\}")
ALTERNATIVES_PATTERN = re.compile(r"[\w |-]*")

MAX_REPLACED_WORDS = 40

# Label of a wildcard transition, which matches any word.
ANY_WORD = None


class Match(NamedTuple):
    """A matched word range ``[start, end)``, in which ``replaced`` words matched wildcards."""

    start: int
    end: int
    replaced: int


def tokenize(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.encode().lower().decode())


class Template:
    """A position automaton with one state per word of the markup and no epsilon transitions.

    ``moves[state][word]`` lists the next states; 0 is the start state. ``mandatory`` holds the
    words that every matching text must contain.
    """

    def __init__(self, label: str, markup: str) -> None:
        self.label = label
        self.moves: list[dict[str | None, list[int]]] = [{}]
        self.mandatory: set[str] = set()
        frontier, optional_stack, position = {0}, [], 0
        for tag in [*TAG_PATTERN.finditer(markup), None]:
            words = tokenize(markup[position : tag and tag.start()])
            frontier = self._spell(frontier, words)
            if not optional_stack:
                self.mandatory.update(words)
            if tag is None:
                break
            position = tag.end()
            if tag[1] == "var":
                frontier = self._replaceable(frontier, tag[2])
            elif tag[1] == "beginOptional":
                optional_stack.append(frontier)
            elif optional_stack:
                frontier = frontier | optional_stack.pop()
            else:
                raise ValueError(f"{label}: an optional region ends that never began")
        if optional_stack or not self.mandatory:
            raise ValueError(
                f"{label}: optional regions must end, and some word must be mandatory"
            )
        wildcard_states = {
            state for moves in self.moves for state in moves.get(ANY_WORD, ())
        }
        self.final = frontier - wildcard_states
        self.first_words = set(self.moves[0]) - {ANY_WORD}

    def _spell(self, frontier: set[int], words: Sequence[str | None]) -> set[int]:
        for word in words:
            for state in frontier:
                self.moves[state].setdefault(word, []).append(len(self.moves))
            frontier = {len(self.moves)}
            self.moves.append({})
        return frontier

    def _replaceable(self, frontier: set[int], attributes: str) -> set[int]:
        rule = match[1] if (match := MATCH_RULE_PATTERN.search(attributes)) else ".+"
        if ALTERNATIVES_PATTERN.fullmatch(rule):
            return set().union(
                *(self._spell(frontier, tokenize(alt)) for alt in rule.split("|"))
            )
        bound = BOUNDED_WILDCARD_PATTERN.fullmatch(rule)
        end_states = set(frontier)
        for _ in range((int(bound[1]) + 1) // 2 if bound else MAX_REPLACED_WORDS):
            frontier = self._spell(frontier, [ANY_WORD])
            end_states |= frontier
        return end_states

    def find(self, words: Sequence[str]) -> Iterator[Match]:
        """Yield non-overlapping leftmost-longest matches that start and end on literal words."""
        end = 0
        for start, word in enumerate(words):
            if (
                start >= end
                and word in self.first_words
                and (match := self._run(words, start))
            ):
                end = match.end
                yield match

    def _run(self, words: Sequence[str], start: int) -> Match | None:
        """Simulate the NFA from ``start``, tracking the minimum replaced word count per state."""
        active, longest = {0: 0}, None
        for position in range(start, len(words)):
            labels = (
                (words[position], ANY_WORD) if position > start else (words[position],)
            )
            successors = [
                (replaced + (label is ANY_WORD), target)
                for state, replaced in active.items()
                for label in labels
                for target in self.moves[state].get(label, ())
            ]
            if not successors:
                break
            active = {
                target: replaced
                for replaced, target in sorted(successors, reverse=True)
            }
            if accepting := self.final & active.keys():
                longest = Match(
                    start, position + 1, min(active[state] for state in accepting)
                )
        return longest
