"""A deterministic finite automaton (DFA) that accepts exactly the tokenizations BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from a single state with a self-loop for each byte, and applies each merge `u v`
in order:

- wherever an arc `u` is followed by an arc `v`, a new arc `uv` bypasses both;
- the arcs `u` are redirected to a new copy of their target state that has no arc `v`.

All arcs with the same label share a target, so a state is identified by the last token. Every text
matches exactly one path, which encoding finds by table lookups without applying any merges.

A dense transition table would need one entry per state and token. However, `uv` is only added to
states that have an outgoing `u` at the time of the merge, so a state that loses `v` never gains the
tokens that later extend `v`. The columns are ordered to make these descendants contiguous, which
lets each row be stored as a short list of ranges.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

_NONE = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """The DFA's lookup tables, indexed by token id.

    The state after token `t` has no arc for tokens whose `column` falls in one of the ranges stored
    as start/end pairs in `gaps[rows[t]:rows[t + 1]]`. `longest` maps each label prefix to the
    longest token it starts with, and `shorter` maps a token to its longest proper prefix token.
    """

    column: array
    rows: array
    gaps: array
    longest: dict[bytes, int]
    shorter: array
    lengths: array

    @classmethod
    def compile(
        cls, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> "TokenAutomaton":
        """Build the automaton. Each merge must produce a new token from existing ones."""
        labels = _build_labels(vocabulary, merges)
        column, last_column = _assign_columns(merges)
        no_gaps = array("H" if len(labels) < 2**16 else "i")
        state_gaps = dict.fromkeys(labels[:256], no_gaps)
        latest_child: dict[bytes, bytes] = {}
        for left, right in merges:
            merged = left + right
            both_reachable = (
                state_gaps[left] is not None and state_gaps[right] is not None
            )
            if (
                both_reachable
                and bisect_right(state_gaps[left], column[right]) % 2 == 0
            ):
                state_gaps[merged] = state_gaps[right]
                end = (
                    column[latest_child[right]]
                    if right in latest_child
                    else last_column[right] + 1
                )
                state_gaps[left] = _insert_range(state_gaps[left], column[right], end)
            else:
                state_gaps[merged] = None
            latest_child[left] = merged

        vocab_size = max(vocabulary.values()) + 1
        reachable = {
            vocabulary[label]: label
            for label in labels
            if state_gaps[label] is not None
        }
        longest = _longest_labels({label: token for token, label in reachable.items()})
        columns, shorter, lengths = (array("i", [_NONE]) * vocab_size for _ in range(3))
        row_offsets, gaps = array("i", [0]), no_gaps[:]
        for token in range(vocab_size):
            if label := reachable.get(token):
                columns[token], lengths[token] = column[label], len(label)
                shorter[token] = longest.get(label[:-1], _NONE)
                gaps.extend(state_gaps[label])
            row_offsets.append(len(gaps))
        return cls(columns, row_offsets, gaps, longest, shorter, lengths)

    def has_arc(self, state: int, token: int) -> bool:
        """Return whether `token` may follow the token that identifies `state`."""
        row_bounds = self.rows[state], self.rows[state + 1]
        return bisect_right(self.gaps, self.column[token], *row_bounds) % 2 == 0

    def encode(self, word: bytes) -> list[int]:
        """Encode `word` as token ids, using longest-match-first search with backtracking.

        At most one path reaches each byte offset, so a dead end is never revisited.
        """
        longest = self.longest
        shorter = self.shorter
        lengths = self.lengths
        has_arc = self.has_arc
        path: list[int] = []
        offset, size = 0, len(word)
        while offset < size:
            end = offset + 2
            while end <= size and word[offset:end] in longest:
                end += 1
            token = longest[word[offset : end - 1]]
            while path and not has_arc(path[-1], token):
                token = shorter[token]
                while token == _NONE:
                    offset -= lengths[path[-1]]
                    token = shorter[path.pop()]
            path.append(token)
            offset += lengths[token]
        return path


def _build_labels(
    vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
) -> list[bytes]:
    """Validate the merges and return the single-byte labels followed by the merged ones."""
    labels = dict.fromkeys(bytes([byte]) for byte in range(256))
    for left, right in merges:
        if left not in labels or right not in labels or left + right in labels:
            raise ValueError(
                f"The merge {left!r} {right!r} makes no new token from earlier ones"
            )
        labels[left + right] = None
    if not labels.keys() <= vocabulary.keys():
        raise ValueError("The vocabulary lacks a byte or the result of a merge")
    return list(labels)


def _assign_columns(
    merges: Sequence[tuple[bytes, bytes]],
) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """Number tokens in preorder, latest merge first, treating `uv` as a child of `u`.

    Returns each token's column and the last column in its subtree.
    """
    children = defaultdict(list)
    for left, right in merges:
        children[left].append(left + right)
    column: dict[bytes, int] = {}
    stack = [bytes([byte]) for byte in range(256)]
    while stack:
        label = stack.pop()
        column[label] = len(column)
        stack.extend(children[label])
    last_column: dict[bytes, int] = {}
    for label in reversed(column):
        last_column[label] = (
            last_column[children[label][0]] if children[label] else column[label]
        )
    return column, last_column


def _insert_range(ranges: array, start: int, end: int) -> array:
    """Return a copy of the sorted start/end pairs in `ranges` with `[start, end)` merged in."""
    low = bisect_left(ranges, start)
    high = bisect_right(ranges, end)
    bounds = [bound for bound, index in ((start, low), (end, high)) if index % 2 == 0]
    return ranges[:low] + array(ranges.typecode, bounds) + ranges[high:]


def _longest_labels(tokens: Mapping[bytes, int]) -> dict[bytes, int]:
    longest: dict[bytes, int] = {}
    for label in tokens:
        token = _NONE
        for end in range(1, len(label) + 1):
            longest[label[:end]] = token = tokens.get(label[:end], token)
    return longest
