"""Count the tokens in every prefix of a word by dynamic programming over byte-pair merges.

A token sequence is a valid byte-pair encoding (BPE) if and only if every adjacent pair is
compatible, meaning that encoding the pair on its own yields the same two tokens. The encoding of a
prefix is therefore that of a shorter prefix plus the unique token that ends at this position and is
compatible with the shorter prefix's last token. Only the last few entries of the DP table affect
later positions, so they form a state whose transitions are cached.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from collections import defaultdict
from typing import NamedTuple

from tokenizers import Tokenizer

from repotide.plans.shipping import ships_with_tasks

# Pre-tokenization rules that the supported tokenizers apply before merging bytes.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PRETOKENIZER_PATTERN = "|".join(
    [*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
)

_SPACE, _LETTER, _DIGIT, _SYMBOL = range(4)
_REMEMBERED_MOVES = 500_000


class _State(NamedTuple):
    """The suffix of the current pre-token, from the earliest position a token could still start.

    `last_tokens` and `counts` hold the DP entries before each byte of `tail` and after the last:
    the token ending there if the pre-token continues, and the token count up to that position
    relative to the current count.
    """

    kind: int = _SPACE
    contraction: str = ""
    tail: str = ""
    last_tokens: tuple[int | None, ...] = (None,)
    counts: tuple[int, ...] = (0,)


class _MergeVocabulary:
    """A BPE vocabulary with token ids assigned in merge order."""

    def __init__(self, model: dict) -> None:
        merged = [left + right for left, right in model["merges"]]
        token_texts = [*sorted(model["vocab"].keys() - set(merged)), *merged]
        token_ids = {text: token for token, text in enumerate(token_texts)}
        self._parts = {
            token_ids[a + b]: (token_ids[a], token_ids[b]) for a, b in model["merges"]
        }
        self._merged = {parts: token for token, parts in self._parts.items()}

        unreachable: set[int] = set()
        for token, parts in self._parts.items():
            if unreachable.intersection(parts) or not self._stay_apart(
                *parts, until=token
            ):
                unreachable.add(token)
        suffix = model["end_of_word_suffix"]
        vocab = {
            text: token for text, token in token_ids.items() if token not in unreachable
        }
        self._inner = {
            text: token for text, token in vocab.items() if not text.endswith(suffix)
        }
        self._final = {
            text.removesuffix(suffix): vocab[text]
            for text in vocab.keys() - self._inner
        }
        self._beginnings = {
            text[:length]
            for text in (*self._inner, *self._final)
            for length in range(len(text))
        }

    def append(self, state: _State, symbol: str) -> tuple[_State, int]:
        """Consume one byte of the pre-token and return the new state and token count delta."""
        kind, contraction, tail, last_tokens, counts = state
        tail += symbol
        delta = counts[self._ending(self._final, tail, last_tokens)[0]] + 1
        start, token = self._ending(self._inner, tail, last_tokens)
        offset = 0
        while tail[offset:] not in self._beginnings:
            offset += 1
        counts = tuple(
            [count - delta for count in (*counts[offset:], counts[start] + 1)]
        )
        return (
            _State(
                kind, contraction, tail[offset:], (*last_tokens[offset:], token), counts
            ),
            delta,
        )

    def _ending(
        self, vocab: dict[str, int], tail: str, last_tokens: tuple
    ) -> tuple[int, int]:
        """Return the start offset and id of the last token in `tail`."""
        for start, prev_token in enumerate(last_tokens):
            token = vocab.get(tail[start:])
            if token is not None and (
                prev_token is None or self._stay_apart(prev_token, token)
            ):
                return start, token
        raise ValueError(f"the vocabulary cannot spell {tail!r}")

    def _stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return whether BPE preserves the boundary between `left` and `right`.

        Undoes the merges next to the boundary in reverse order, checking whether a merge across
        it would have been applied first.
        """
        merged, parts = self._merged, self._parts
        while merged.get((left, right), until) >= until:
            if left > right and left in parts:
                until, left = left, parts[left][1]
            elif right in parts:
                # Merges of equal rank are applied left to right.
                until, right = right + 1, parts[right][0]
            else:
                return True
        return False


class PrefixCounter:
    """Counts tokens like the tokenizer in the JSON `definition`, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._merges = _MergeVocabulary(config["model"])
        self._normalize = tokenizer.normalizer.normalize_str
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        special_pattern = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._split_at_special = re.compile(f"({special_pattern or '(?!)'})").split
        self._contractions = {
            text: len(tokenizer.model.tokenize(text)) for text in CONTRACTIONS
        }
        self._forget()

    def steps(self, word: str) -> list[int]:
        """Return the change in the prefix token count at each character of `word`."""
        text, *rest = self._split_at_special(word)
        deltas = []
        for special_token, next_text in zip(rest[::2], rest[1::2]):
            # A special token counts as ordinary text until its last character completes it.
            partial_deltas = self._ordinary_steps(text + special_token[:-1])
            deltas += [*partial_deltas, 1 - sum(partial_deltas[len(text) :])]
            text = next_text
        return deltas + self._ordinary_steps(text)

    def _ordinary_steps(self, text: str) -> list[int]:
        if not unicodedata.is_normalized("NFC", text):
            return self._decomposed_steps(text)
        state_id, deltas = 0, []
        for char in text:
            state_id, delta = self._moves[char].get(state_id) or self._move(
                state_id, char
            )
            deltas.append(delta)
        return deltas

    def _decomposed_steps(self, text: str) -> list[int]:
        """Return the token count deltas for text that is not NFC-normalized.

        A combining mark modifies its base character, so the base is reprocessed with each mark.
        """
        base_state = state = _State()
        pending, prev_count, deltas = "", 0, []
        for char in text:
            if self._settles(pending, char):
                base_state, pending, prev_count = state, "", 0
            pending += char
            state, count = self._read(base_state, pending)
            deltas.append(count - prev_count)
            prev_count = count
        return deltas

    def _settles(self, before: str, char: str) -> bool:
        """Return True if neither `char` nor any later character can combine with `before`."""
        if unicodedata.combining(unicodedata.normalize("NFD", char)[0]):
            return False
        normalized_separately = self._normalize(before) + self._normalize(char)
        return self._normalize(before + char) == normalized_separately

    def _move(self, number: int, char: str) -> tuple[int, int]:
        """Compute and cache the transition on `char` from the state with id `number`."""
        state, delta = self._read(self._states[number], char)
        transitions = self._moves[char]
        self._remembered += 1
        if self._remembered > _REMEMBERED_MOVES:
            self._forget()
        next_state_id = self._numbers.setdefault(state, len(self._states))
        if next_state_id == len(self._states):
            self._states.append(state)
        transitions[number] = next_state_id, delta
        return next_state_id, delta

    def _forget(self) -> None:
        self._states, self._numbers, self._remembered = [_State()], {_State(): 0}, 0
        self._moves: dict[str, dict[int, tuple[int, int]]] = defaultdict(dict)
        self._characters: dict[str, list[tuple[str, int, str]]] = {}

    def _read(self, state: _State, raw: str) -> tuple[_State, int]:
        """Consume a character and its combining marks; return the new state and count delta."""
        classified = self._characters.get(raw) or list(
            map(self._classify, self._normalize(raw))
        )
        if len(raw) == 1:
            self._characters[raw] = classified
        total_delta = 0
        for char, kind, symbols in classified:
            candidate = state.contraction and state.contraction + char
            if candidate in self._contractions:
                # Each earlier character of the contraction was counted as its own pre-token
                # and token.
                total_delta += self._contractions[candidate] - len(state.contraction)
                state = _State()
                continue
            if kind != state.kind or kind == _DIGIT:
                state = _State(
                    kind,
                    "'" if char == "'" else candidate if len(candidate) == 2 else "",
                )
            elif candidate:
                state = state._replace(contraction="")
            for symbol in symbols:
                state, delta = self._merges.append(state, symbol)
                total_delta += delta
        return state, total_delta

    def _classify(self, char: str) -> tuple[str, int, str]:
        """Return `char`, its class and its byte symbols, using the tokenizer's Unicode tables."""
        pre_tokens = self._pieces(char)
        if not pre_tokens:
            return char, _SPACE, ""
        for kind, example in ((_LETTER, "a"), (_SYMBOL, "!")):
            if len(self._pieces(example + char)) == 1:
                return char, kind, pre_tokens[0][0]
        return char, _DIGIT, pre_tokens[0][0]


@ships_with_tasks
def read_definition(path: str) -> str:
    """Load the tokenizer JSON at `path` and validate that `PrefixCounter` supports it."""
    definition = Tokenizer.from_file(path).to_str()
    config = json.loads(definition)
    pattern_matches = json.dumps(PRETOKENIZER_PATTERN) in json.dumps(
        config["pre_tokenizer"]
    )
    if not (pattern_matches and config["model"].get("end_of_word_suffix")):
        raise ValueError(f"{path} is not a byte-pair tokenizer with word ends")
    return definition
