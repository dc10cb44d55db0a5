"""A byte-level BPE tokenizer compiled into a deterministic transducer that emits token counts.

Word and token boundaries are ambiguous in a left-to-right scan. A ``ParseState`` is one candidate parse consistent
with the input so far. A transducer state is the set of active parse states, each with a residual count: the tokens
it has completed beyond those already emitted. A transition emits the minimum count over its parse states. This is
the weighted subset construction (Mohri, 1997). The full transducer is far too large to fit in memory, so
transitions are compiled lazily on first use.
"""

import re
from collections.abc import Iterator
from enum import IntEnum

from tokenizers.pre_tokenizers import ByteLevel

from tripmetrics.llm.vocabulary import NO_TOKEN, Vocabulary

# Sentinels for end of text and for a special token. Lone surrogates never occur in the input.
_END, _SPECIAL = "\ud800", "\ud801"

_MOST_TRANSITIONS = 800_000
_CONVERGENCE_STEPS = 64


class SplitterState(IntEnum):
    """State of the word splitter (pre-tokenizer)."""

    BETWEEN = 0
    LETTERS = 1
    DIGITS = 2
    SIGNS = 3
    BLANKS = 4  # whitespace followed by more whitespace or end of text
    LEADING_SPACE = 5  # the space that begins a word
    LAST_BLANK = 6  # other whitespace directly before a word
    APOSTROPHE = 7
    NEEDS_E = 8  # within 're or 've
    NEEDS_L = 9  # within 'll
    BARS_E = 10  # an r or v after an apostrophe that does not start a contraction
    BARS_L = 11


# The splitter state, the word's last complete token, and the pending bytes after that token.
ParseState = tuple[SplitterState, int, bytes]
_START: ParseState = (SplitterState.BETWEEN, NO_TOKEN, b"")


def _get_transitions(
    state: SplitterState, char: str, kind: SplitterState
) -> list[tuple[bool, SplitterState]]:
    """Return the possible splitter transitions on ``char``: whether a word ends before it, and the next state."""
    if state in (SplitterState.NEEDS_E, SplitterState.NEEDS_L):
        return (
            [(False, SplitterState.BETWEEN)]
            if char == ("e" if state == SplitterState.NEEDS_E else "l")
            else []
        )
    if state in (SplitterState.BARS_E, SplitterState.BARS_L):
        return (
            []
            if char == ("e" if state == SplitterState.BARS_E else "l")
            else _get_transitions(SplitterState.LETTERS, char, kind)
        )
    if kind in (SplitterState.BETWEEN, SplitterState.BLANKS):
        if state in (SplitterState.LEADING_SPACE, SplitterState.LAST_BLANK):
            return []
        if kind == SplitterState.BETWEEN:
            return [(True, kind)]
        return [
            (state != kind, kind),
            (
                True,
                (
                    SplitterState.LEADING_SPACE
                    if char == " "
                    else SplitterState.LAST_BLANK
                ),
            ),
        ]
    if state == SplitterState.BLANKS:
        return []
    if state in (kind, SplitterState.LEADING_SPACE):
        return [(False, kind)]
    if state != SplitterState.APOSTROPHE:
        return [(True, SplitterState.APOSTROPHE if char == "'" else kind)]
    if char in "stmd":
        return [(False, SplitterState.BETWEEN)]
    if char in "rv":
        return [(False, SplitterState.NEEDS_E), (True, SplitterState.BARS_E)]
    if char == "l":
        return [(False, SplitterState.NEEDS_L), (True, SplitterState.BARS_L)]
    return [(kind != SplitterState.SIGNS, kind)]


class _State(dict):
    """Maps a character to the next state and the number of tokens that transition emits."""

    __slots__ = ("readings", "_transducer")

    def __init__(
        self,
        transducer: "CountingTransducer",
        parses: tuple[tuple[ParseState, int], ...],
    ):
        self.readings = parses
        self._transducer = transducer

    def __missing__(self, char: str) -> tuple["_State", int]:
        transition = self[char] = self._transducer.compile(self, char)
        return transition


class CountingTransducer:
    """Counts the tokens of chunks of text, for tokenizers that split words by the usual byte-level pattern."""

    def __init__(self, tokenizer_file: str):
        self.vocabulary = Vocabulary(tokenizer_file)
        if not self.vocabulary.splits_bytewise:
            raise ValueError(
                f"{tokenizer_file} does not split words by the byte-level pattern alone"
            )
        self._characters = dict.fromkeys((_END, _SPECIAL), (SplitterState.BETWEEN, b""))
        self._states: dict[tuple, _State] = {}
        self._shared: dict[tuple, tuple] = {}
        self._transitions = 0

    @property
    def lookback(self) -> int:
        """Number of preceding characters ``state_map`` needs: enough for one complete and one partial token."""
        return 2 * self.vocabulary.longest

    def state_map(
        self, before: str, chunk: str, is_last: bool
    ) -> dict[int, list[tuple[int, int]]]:
        """Map each possible entry state of ``chunk`` to its exit states and their token counts.

        Parse states are encoded as integers that are stable across tasks; a text starts and ends in state 0.
        Runs from different entry states converge quickly, so the rest of the chunk is usually scanned once.
        """
        chunk = self._mark_specials(chunk) + (_END if is_last else "")
        entry_states = (
            self._entries(self._mark_specials(before)) if before else [_START]
        )
        runs = {entry: (((entry, 0),), 0) for entry in entry_states}
        for segment in (chunk[:_CONVERGENCE_STEPS], chunk[_CONVERGENCE_STEPS:]):
            results = {
                parses: self._run(parses, segment)
                for parses in {parses for parses, _ in runs.values()}
            }
            runs = {
                entry: (results[parses][0], count + results[parses][1])
                for entry, (parses, count) in runs.items()
                if results[parses][0]
            }
        return {
            _encode_state(entry): [
                (_encode_state(parse), count + residual) for parse, residual in parses
            ]
            for entry, (parses, count) in runs.items()
        }

    def compile(self, state: _State, char: str) -> tuple[_State, int]:
        """Compile the transition from ``state`` on ``char``, clearing the transition cache if it exceeds its limit."""
        kind, char_bytes = self._character(char)
        parses: dict[ParseState, int] = {}
        for (splitter_state, last_token, pending), residual in state.readings:
            for word_ends, next_state in _get_transitions(splitter_state, char, kind):
                if not (word_ends and pending):
                    parses[
                        next_state, NO_TOKEN if word_ends else last_token, pending
                    ] = residual + (char == _SPECIAL)
        for byte in char_bytes:
            parses = dict(self._extend(parses, byte.to_bytes()))
        emitted = min(parses.values(), default=0)

        self._transitions += 1
        if self._transitions > _MOST_TRANSITIONS:
            for cached_state in self._states.values():
                cached_state.clear()
            self._states, self._shared, self._transitions = {}, {}, 0
        return (
            self._state(
                tuple(
                    sorted(
                        (parse, residual - emitted)
                        for parse, residual in parses.items()
                    )
                )
            ),
            emitted,
        )

    def _extend(
        self, parses: dict[ParseState, int], byte: bytes
    ) -> Iterator[tuple[ParseState, int]]:
        for (splitter_state, last_token, pending), residual in parses.items():
            token_bytes = pending + byte
            if token_bytes in self.vocabulary.beginnings:
                yield (splitter_state, last_token, token_bytes), residual
            token = self.vocabulary.tokens.get(token_bytes)
            if token is not None and self.vocabulary.stay_apart(last_token, token):
                yield (splitter_state, token, b""), residual + 1

    def _run(self, parses: tuple, text: str) -> tuple[tuple, int]:
        state, count = self._state(parses), 0
        for char in text:
            state, emitted = state[char]
            count += emitted
        return state.readings, count

    def _state(self, parses: tuple) -> _State:
        state = self._states.get(parses)
        if state is None:
            parses = tuple(map(self._shared.setdefault, parses, parses))
            state = self._states[parses] = _State(self, parses)
        return state

    def _entries(self, before: str) -> list[ParseState]:
        """Return every parse state consistent with the end of ``before``."""
        splitter_states = set(SplitterState)
        for char in before[-3:]:
            splitter_states = {
                next_state
                for state in splitter_states
                for _, next_state in _get_transitions(
                    state, char, self._character(char)[0]
                )
            }
        context = b"".join(self._character(char)[1] for char in before)
        tokens = self.vocabulary.tokens
        return [
            (state, last_token, context[boundary:])
            for boundary in range(len(context) + 1)
            if context[boundary:] in self.vocabulary.beginnings
            for last_token in {
                tokens.get(context[start:boundary], NO_TOKEN)
                for start in range(boundary + 1)
            }
            for state in splitter_states
        ]

    def _character(self, char: str) -> tuple[SplitterState, bytes]:
        """Return a character's class and bytes. Uses the tokenizer, as its Unicode tables may differ from Python's."""
        if char not in self._characters:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            probes = {
                "a": SplitterState.LETTERS,
                "1": SplitterState.DIGITS,
                "!": SplitterState.SIGNS,
            }
            kind = next(
                (
                    kind
                    for probe, kind in probes.items()
                    if len(split(probe + char)) == 1
                ),
                SplitterState.BLANKS,
            )
            self._characters[char] = kind, char.encode()
        return self._characters[char]

    def _mark_specials(self, text: str) -> str:
        return re.sub(self.vocabulary.special_pattern, _SPECIAL, text)


def _encode_state(parse: ParseState) -> int:
    """Pack a parse state into an integer. At a given text offset, the pending bytes are determined by their length."""
    splitter_state, last_token, pending = parse
    return (last_token - NO_TOKEN) << 32 | len(pending) << 4 | splitter_state
