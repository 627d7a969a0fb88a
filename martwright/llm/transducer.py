"""A SentencePiece BPE model as a deterministic transducer whose transitions emit token counts.

A sequence of pieces is the BPE tokenization of its text if and only if the same holds for every
adjacent pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A nondeterministic
automaton can therefore track *hypotheses* about piece boundaries, keeping each one as long as its
current piece can follow the previous one. Weighted subset construction (Mohri, 1997) makes this
deterministic: a state is the set of active hypotheses, each with its residual count of tokens
completed but not yet emitted.

The full transducer is finite but large, and a corpus visits only a small part of it, so transitions
are compiled lazily on first use.
"""

from bisect import bisect_left
from collections import defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

# The initial state, and the end-of-text symbol, which flushes pending tokens and resets to it.
START_STATE = 0
END_SYMBOL = 0

# Symbols 1 to 4 represent characters that never merge; the symbol value is their token count.
_FIRST_LETTER = 5

_SPACE = "▁"
_LAST_CHARACTER = "\U0010ffff"

# A transition is packed as (target state << _TOKEN_BITS) + emitted token count + 1.
_TOKEN_BITS = 8

# A hypothesis: the prefix of the current piece, and a bitmask of its valid longer completions.
# At a piece boundary, the prefix is empty and the integer is the previous piece's id, or -1.
_Guess = tuple[str, int]
_State = tuple[tuple[int, int], ...]


class _PieceAdjacency:
    """Determines which pieces can be adjacent. Piece ids are assigned in lexicographic order."""

    def __init__(self, ranks: dict[str, float]):
        histories = {piece: _merge_history(piece, ranks) for piece in sorted(ranks)}
        self.pieces = [
            piece for piece, steps in histories.items() if steps[-1][0] == piece
        ]
        self.numbers = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        steps = [
            (piece_id, self.numbers[first], self.numbers[last], *step_ranks)
            for piece_id, piece in enumerate(self.pieces)
            for first, last, *step_ranks in histories[piece]
        ]
        columns = np.array(steps).T.copy()
        self._owner, self._first, self._last = columns[:3].astype(np.int64)
        self._next_rank, self._since, self._until = columns[3:]
        self._bounds = np.searchsorted(
            self._owner, np.arange(len(self.pieces) + 1)
        ).tolist()
        self._merges = defaultdict(dict)
        for piece, rank in ranks.items():
            for split in range(1, len(piece)):
                left = self.numbers.get(piece[:split])
                right = self.numbers.get(piece[split:])
                if left is not None and right is not None:
                    self._merges[left, piece[split]][right] = rank

    def extending(self, prefix: str) -> range:
        """Return the id range of pieces that have ``prefix`` as a proper prefix."""
        first = bisect_left(self.pieces, prefix + "\0")
        return range(first, bisect_left(self.pieces, prefix + _LAST_CHARACTER, first))

    def after(self, piece_id: int, char: str) -> int:
        """Return a bitmask of the pieces starting with ``char`` that can follow ``piece_id``.

        A piece is excluded if, at any step while both are being merged, a merge across their
        boundary would take priority over the next merge on either side.
        """
        low = self.numbers[char]
        high = self.extending(char).stop
        allowed = np.ones(high - low, bool)
        right = slice(self._bounds[low], self._bounds[high])
        for left in (
            range(self._bounds[piece_id], self._bounds[piece_id + 1])
            if piece_id >= 0
            else ()
        ):
            if merges := self._merges.get((self._last[left], char)):
                ranks = np.full(high - low, np.inf)
                ranks[np.fromiter(merges, np.int64) - low] = list(merges.values())
                boundary_ranks = ranks[self._first[right] - low]
                steps = np.flatnonzero(boundary_ranks < self._next_rank[left])
                boundary_ranks = boundary_ranks[steps]
                steps = steps + right.start
                has_priority = boundary_ranks <= self._next_rank[steps]
                has_priority &= self._since[left] <= self._until[steps]
                has_priority &= self._since[steps] < self._until[left]
                allowed[self._owner[steps[has_priority]] - low] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )


class Transducer:
    """Counts the tokens produced by a BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            n
            for n in range(len(processor))
            if not any(check(n) for check in special_checks)
        ]
        ranks = {processor.id_to_piece(n): -processor.get_score(n) for n in normal_ids}
        self._letters = sorted(
            {char for piece in ranks if len(piece) > 1 for char in piece}
        )
        if not ranks.keys() >= set(self._letters):
            raise ValueError(
                "the model has pieces with characters that are no pieces themselves"
            )
        self._neighbours = _PieceAdjacency(ranks)

        utf8_lengths = np.arange(1, 5, dtype=np.uint16)
        self._symbols = np.repeat(
            utf8_lengths, np.diff([0, 0x80, 0x800, 0x10000, 0x110000])
        )
        self._symbols[[ord(piece) for piece in ranks if len(piece) == 1]] = 1
        for symbol, char in enumerate(self._letters, _FIRST_LETTER):
            self._symbols[ord(char)] = symbol
        self._symbols[ord(" ")] = self._symbols[ord(_SPACE)]
        self.forget()

    def forget(self) -> None:
        """Clear all compiled states except the initial state."""
        self._guesses: list[_Guess] = []
        self._states: list[_State] = []
        self._guess_number = cache(
            lambda hyp: _append_and_get_index(self._guesses, hyp)
        )
        self._state_number = cache(
            lambda state: _append_and_get_index(self._states, state)
        )
        self._moves = cache(self._follow_guess)
        self._table = np.zeros((0, 1024), np.int32)
        self._rows = np.zeros(_FIRST_LETTER + len(self._letters), np.int64)
        self._symbols_in_use: list[int] = []
        self._state_number(((self._guess_number(("", -1)), 0),))

    @property
    def table_bytes(self) -> int:
        """The size of the compiled transition table in bytes."""
        return self._table.nbytes

    def symbols(self, text: str) -> np.ndarray:
        """Convert ``text`` to input symbols, prepending a space unless it is empty."""
        code_points = f" {text}".encode("utf-32-le") if text else b""
        return self._symbols.take(np.frombuffer(code_points, "<u4"))

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the rows of ``chunks`` in lockstep from ``states``.

        Returns the final state and token count of each row.
        """
        for symbol in np.flatnonzero(np.bincount(chunks.ravel())).tolist():
            if symbol not in self._symbols_in_use:
                self._rows[symbol] = _append_and_get_index(self._symbols_in_use, symbol)
        self._grow_table()
        token_counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            rows = self._rows.take(symbols)
            entries = self._table.take(rows * self._table.shape[1] + states)
            if not entries.all():
                misses = np.flatnonzero(entries == 0)
                for symbol, state in set(
                    zip(symbols[misses].tolist(), states[misses].tolist())
                ):
                    target, emitted = self._transition(state, symbol)
                    self._table[self._rows[symbol], state] = (
                        (target << _TOKEN_BITS) + emitted + 1
                    )
                entries[misses] = self._table[rows[misses], states[misses]]
                self._grow_table()
            token_counts += entries & (1 << _TOKEN_BITS) - 1
            states = entries >> _TOKEN_BITS
        return states, token_counts - chunks.shape[1]

    def _grow_table(self) -> None:
        num_rows, num_cols = self._table.shape
        extra_cols = (
            len(self._states) * 3 // 2 - num_cols if len(self._states) > num_cols else 0
        )
        if (extra_rows := len(self._symbols_in_use) - num_rows) or extra_cols:
            self._table = np.pad(self._table, ((0, extra_rows), (0, extra_cols)))

    def _transition(self, state: int, symbol: int) -> tuple[int, int]:
        """Return the state after ``symbol`` and the token count completed by all hypotheses."""
        if symbol < _FIRST_LETTER:
            [pending_tokens] = (
                n for hyp_id, n in self._states[state] if not self._guesses[hyp_id][0]
            )
            return START_STATE, pending_tokens + symbol
        char = self._letters[symbol - _FIRST_LETTER]
        active = [
            (next_hyp_id, residual + completed)
            for hyp_id, residual in self._states[state]
            for next_hyp_id, completed in self._moves(hyp_id, char)
        ]
        emitted = min(residual for _, residual in active)
        return (
            self._state_number(tuple(sorted((h, n - emitted) for h, n in active))),
            emitted,
        )

    def _follow_guess(self, hyp_id: int, char: str) -> tuple[tuple[int, int], ...]:
        """Return the successor hypotheses for ``char``, each with 1 if it ends a piece, else 0."""
        prefix, allowed = self._guesses[hyp_id]
        piece_id = self._neighbours.numbers.get(prefix + char)
        extensions = self._neighbours.extending(prefix + char)
        if prefix:
            allowed >>= (
                extensions.start
                - (piece_id is not None)
                - self._neighbours.extending(prefix).start
            )
        else:
            allowed = self._neighbours.after(allowed, char)
        successors = []
        if piece_id is not None:
            if allowed & 1:
                successors.append((self._guess_number(("", piece_id)), 1))
            allowed >>= 1
        if allowed := allowed & (1 << len(extensions)) - 1:
            successors.append((self._guess_number((prefix + char, allowed)), 0))
        return tuple(successors)


def _merge_history(piece: str, ranks: dict[str, float]) -> list[tuple]:
    """Return the BPE merge steps for ``piece``, lowest rank first and leftmost on ties.

    Each step holds the first and last part, the rank of the next merge, and the running maximum
    rank excluding and including that merge. The two maxima order the step relative to those of an
    adjacent piece.
    """
    parts, steps, max_rank = list(piece), [], -np.inf
    while True:
        pair_ranks = [
            ranks.get(left + right, np.inf) for left, right in pairwise(parts)
        ]
        rank = min(pair_ranks, default=np.inf)
        steps.append(
            (parts[0], parts[-1], rank, max_rank, max_rank := max(max_rank, rank))
        )
        if rank == np.inf:
            return steps
        index = pair_ranks.index(rank)
        parts[index] += parts.pop(index + 1)


def _append_and_get_index(items: list, item: object) -> int:
    items.append(item)
    return len(items) - 1
