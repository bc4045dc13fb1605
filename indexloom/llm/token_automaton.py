"""A deterministic automaton that accepts exactly the token sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state with a self-loop for every byte. Each merge ``u v -> w`` then adds
a gadget: an arc ``w`` wherever ``u`` could be followed by ``v``, and a copy of the target state of
``u`` with its ``v`` arc removed. Every word has exactly one accepting path, so encoding reduces to
finding that path and no longer needs the merge rules.

All arcs with the same label share a target state, and the transition table is dense. It is
therefore stored as one target per token, plus the ranges of labels missing from each state.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from indexloom.llm.arrays import Ragged, run_start_mask

START_STATE = 0
NO_TOKEN = -1
# Below this many words, a vectorized step costs more than processing each word individually.
_SMALL_BATCH_WORDS = 16


@dataclass(frozen=True)
class LabelTrie:
    """A byte trie over the arc labels, used to find candidate tokens at a position in a word."""

    # Node b represents byte b. A node's children are numbered from ``first_child``, and
    # ``branches[branch_row[node], byte]`` is a child's 1-based rank among them.
    first_child: np.ndarray
    branch_row: np.ndarray
    branches: np.ndarray
    longest_token: np.ndarray
    shorter_token: np.ndarray

    @classmethod
    def of(cls, vocab: dict[bytes, int], vocab_size: int) -> "LabelTrie":
        """Build the trie. ``vocab`` must include every single byte, with ids below ``vocab_size``."""
        prefixes = {label[:end] for label in vocab for end in range(1, len(label) + 1)}
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node_id for node_id, prefix in enumerate(nodes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in nodes[256:]], np.int32)
        internal_nodes, child_offsets, rows = np.unique(
            parents, return_index=True, return_inverse=True
        )

        first_child, branch_row = np.zeros((2, len(nodes)), np.int32)
        first_child[internal_nodes], branch_row[internal_nodes] = (
            child_offsets + 256,
            np.arange(1, len(internal_nodes) + 1),
        )
        ranks = np.arange(len(parents)) - child_offsets[rows] + 1
        branches = np.zeros(
            (len(internal_nodes) + 1, 256), np.min_scalar_type(ranks.max(initial=0))
        )
        branches[rows + 1, [prefix[-1] for prefix in nodes[256:]]] = ranks

        longest = []
        shorter = np.full(vocab_size, NO_TOKEN, np.int32)
        for prefix in nodes:
            parent_match = (
                longest[node_ids[prefix[:-1]]] if len(prefix) > 1 else NO_TOKEN
            )
            longest.append(vocab.get(prefix, parent_match))
            if prefix in vocab:
                shorter[vocab[prefix]] = parent_match
        return cls(
            first_child, branch_row, branches, np.array(longest, np.int32), shorter
        )

    def longest(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the token id of the longest prefix match for each non-empty slice of ``data``."""
        nodes = data[starts].astype(np.int32)
        active, pos = np.arange(len(starts)), starts + 1
        while len(active):
            in_bounds = pos < ends[active]
            active, pos = active[in_bounds], pos[in_bounds]
            ranks = self.branches[self.branch_row[nodes[active]], data[pos]]
            has_child = ranks > 0
            active = active[has_child]
            pos = pos[has_child] + 1
            nodes[active] = self.first_child[nodes[active]] + ranks[has_child] - 1
        return self.longest_token[nodes]


@dataclass(frozen=True)
class TokenAutomaton:
    """A compiled BPE automaton whose table sizes depend only on the vocabulary."""

    labels: Ragged
    targets: np.ndarray
    # The transition table has a row per state and a column per token. ``gaps`` holds the sorted
    # flat indices at which a run of missing arcs begins or ends.
    columns: np.ndarray
    gaps: np.ndarray
    trie: LabelTrie

    @classmethod
    def compile(
        cls, labels: Sequence[bytes], merges: Sequence[tuple[int, int]]
    ) -> "TokenAutomaton":
        """Build the automaton from labels indexed by token id and pairs of ids in merge order."""
        vocab, merge_rules = _resolve_merges(labels, merges)
        columns, widths = _assign_token_columns(len(labels), merge_rules)

        targets = [START_STATE] * len(labels)
        parent_states = [START_STATE]
        removed_ranges = [(0, 0)]
        remaining_widths = list(widths)
        for left, right, merged in merge_rules:
            # Without an arc for ``right``, the new state never gains one for a token that extends
            # ``right`` in this or a later merge. Those tokens occupy the columns directly after it.
            removed_ranges.append(
                (columns[right], columns[right] + remaining_widths[right])
            )
            remaining_widths[left] -= widths[merged]
            parent_states.append(targets[left])
            targets[merged] = targets[right]
            targets[left] = len(parent_states) - 1

        parent_states = np.array(parent_states)
        removed_ranges = np.array(removed_ranges)
        columns = np.array(columns)
        for token in _tokens_without_arcs(
            merge_rules, columns, parent_states, removed_ranges
        ):
            del vocab[labels[token]]
        reachable, renumbered = np.unique([START_STATE, *targets], return_inverse=True)
        gaps = _missing_arc_boundaries(
            reachable, parent_states, removed_ranges, len(labels)
        )
        label_bytes = Ragged(
            np.frombuffer(b"".join(labels), np.uint8), np.array([*map(len, labels)])
        )
        return cls(
            label_bytes, renumbered[1:], columns, gaps, LabelTrie.of(vocab, len(labels))
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for its token, leading to ``targets[token]``."""
        flat_indices = (states * len(self.columns) + self.columns[tokens]).astype(
            self.gaps.dtype
        )
        return self.gaps.searchsorted(flat_indices, "right") % 2 == 0

    def encode(self, words: Ragged) -> Ragged:
        """Encode each non-empty word as the token ids on its unique accepting path.

        The search is vectorized across words. Each word tries its longest matching arc first and
        backtracks at a dead end. Only one path leads to each position, so failed positions are
        never retried and the number of steps is linear in the word length.
        """
        data, lengths = words.values, self.labels.lengths
        # For each byte position, the last token of the unique path ending there.
        backpointers = np.full(len(data), NO_TOKEN, np.int32)
        is_dead_end = np.zeros(len(data), bool)
        start, end = words.bounds[:-1], words.bounds[1:]
        longest = self.trie.longest(
            data, np.arange(len(data)), np.repeat(end, words.lengths)
        )
        pos, tokens = start.copy(), longest[start]
        while len(pos) >= _SMALL_BATCH_WORDS:
            states = np.where(
                pos == start, START_STATE, self.targets[backpointers[pos - 1]]
            )
            last_pos = pos + lengths[tokens] - 1
            can_advance = ~is_dead_end[last_pos] & self.has_arc(states, tokens)
            backpointers[last_pos[can_advance]] = tokens[can_advance]
            pos = np.where(can_advance, last_pos + 1, pos)
            tokens = np.where(
                can_advance,
                longest.take(pos, mode="clip"),
                self.trie.shorter_token[tokens],
            )
            while len(exhausted := np.flatnonzero(tokens == NO_TOKEN)):
                last_pos = pos[exhausted] - 1
                is_dead_end[last_pos] = True
                pos[exhausted] -= lengths[backpointers[last_pos]]
                tokens[exhausted] = self.trie.shorter_token[backpointers[last_pos]]
            is_active = pos < end
            start = start[is_active]
            end = end[is_active]
            pos = pos[is_active]
            tokens = tokens[is_active]
        for search_state in np.column_stack([start, end, pos, tokens]).tolist():
            self._finish_walk(
                *search_state, longest.data, backpointers.data, is_dead_end.data
            )
        return words.with_values(backpointers).where(
            (backpointers != NO_TOKEN) & ~is_dead_end
        )

    def _finish_walk(
        self,
        start: int,
        end: int,
        pos: int,
        token: int,
        longest: memoryview,
        backpointers: memoryview,
        is_dead_end: memoryview,
    ) -> None:
        """Finish encoding one word in a scalar loop, avoiding NumPy overhead on very long words."""
        lengths = self.labels.lengths.data
        shorter = self.trie.shorter_token.data
        targets = self.targets.data
        columns = self.columns.data
        gaps = self.gaps.data
        while True:
            while token == NO_TOKEN:
                is_dead_end[pos - 1] = True
                pos, token = (
                    pos - lengths[backpointers[pos - 1]],
                    shorter[backpointers[pos - 1]],
                )
            state = START_STATE if pos == start else targets[backpointers[pos - 1]]
            last_pos = pos + lengths[token] - 1
            if (
                is_dead_end[last_pos]
                or bisect_right(gaps, state * len(columns) + columns[token]) % 2
            ):
                token = shorter[token]
                continue
            backpointers[last_pos], pos = token, last_pos + 1
            if pos == end:
                return
            token = longest[pos]

    def decode(self, token_ids: Ragged) -> Ragged:
        """Concatenate the token labels of each row, skipping out-of-vocabulary ids."""
        valid_ids = token_ids.where(
            (token_ids.values >= 0) & (token_ids.values < len(self.targets))
        )
        return self.labels.take(valid_ids.values.astype(np.int32)).joined(
            valid_ids.lengths
        )


def _resolve_merges(
    labels: Sequence[bytes], merges: Sequence[tuple[int, int]]
) -> tuple[dict[bytes, int], list[tuple[int, int, int]]]:
    """Return the vocabulary of byte and merged tokens, and each merge as ``(left, right, merged)``."""
    label_to_id = {label: token for token, label in enumerate(labels)}
    vocab = {label: token for label, token in label_to_id.items() if len(label) == 1}
    if len(vocab) != 256:
        raise ValueError("The vocabulary must have a token for every byte.")
    merge_rules = []
    for left, right in merges:
        label = labels[left] + labels[right]
        if labels[left] not in vocab or labels[right] not in vocab or label in vocab:
            raise ValueError(
                f"The merge into {label!r} must make a new token of earlier ones."
            )
        vocab[label] = label_to_id[label]
        merge_rules.append((left, right, label_to_id[label]))
    return vocab, merge_rules


def _assign_token_columns(
    vocab_size: int, merge_rules: Sequence[tuple[int, int, int]]
) -> tuple[list[int], list[int]]:
    """Return each token's column index and the number of columns it spans with its descendants.

    Descendants extend a token to the right through merges. They follow it, latest merge first.
    """
    widths, offsets = [1] * vocab_size, {}
    for left, _, merged in reversed(merge_rules):
        offsets[merged] = widths[left]
        widths[left] += widths[merged]
    columns, next_column = [0] * vocab_size, 0
    for token in range(vocab_size):
        if token not in offsets:
            columns[token], next_column = next_column, next_column + widths[token]
    for left, _, merged in merge_rules:
        columns[merged] = columns[left] + offsets[merged]
    return columns, widths


def _tokens_without_arcs(
    merge_rules: Sequence[tuple[int, int, int]],
    columns: np.ndarray,
    parent_states: np.ndarray,
    removed_ranges: np.ndarray,
) -> set[int]:
    """Return unreachable tokens, whose two parts cannot be adjacent when their merge is applied."""
    _, right_ids, merged_ids = np.array(merge_rules, int).reshape(-1, 3).T
    states = parent_states[1:]
    right_columns = columns[right_ids]
    unreachable = set()
    while (is_copy := states != START_STATE).any():
        states = states[is_copy]
        right_columns = right_columns[is_copy]
        merged_ids = merged_ids[is_copy]
        starts, ends = removed_ranges.take(states, axis=0).T
        unreachable.update(
            merged_ids[(starts <= right_columns) & (right_columns < ends)].tolist()
        )
        states = parent_states[states]
    for left, right, merged in merge_rules:
        if left in unreachable or right in unreachable:
            unreachable.add(merged)
    return unreachable


def _missing_arc_boundaries(
    states: np.ndarray,
    parent_states: np.ndarray,
    removed_ranges: np.ndarray,
    num_columns: int,
) -> np.ndarray:
    """Return the boundaries of the arc ranges removed from each state or any of its ancestors."""
    index_dtype = np.min_scalar_type(len(states) * num_columns)
    row_starts = np.arange(len(states)) * num_columns
    runs = [np.zeros((0, 2), index_dtype)]
    while (is_copy := states != START_STATE).any():
        states = states[is_copy]
        row_starts = row_starts[is_copy]
        runs.append((row_starts[:, None] + removed_ranges[states]).astype(index_dtype))
        states = parent_states[states]
    starts, ends = np.sort(np.concatenate(runs), axis=0).T
    is_run_start = run_start_mask(starts)
    is_run_start[1:] &= starts[1:] > ends[:-1]
    return np.column_stack(
        [starts[is_run_start], ends[np.roll(is_run_start, -1)]]
    ).ravel()
