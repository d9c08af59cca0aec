"""Exact byte-pair encoding (BPE) in linear time, using backtracking instead of applying merges.

Two tokens are *compatible* if BPE-encoding their concatenated bytes yields the same two tokens.
Exactly one tokenization of a piece has only compatible adjacent tokens, and it is the one that
BPE produces. It is therefore enough to take the longest match at each position, and to backtrack
to shorter tokens when it is incompatible with the previous token or leads to a dead end.
"""

from __future__ import annotations

import ahocorasick
import numpy as np

PAIR_CACHE_SIZE = 2**18

_NO_MERGE_RANK = 2**31


class BacktrackingEncoder:
    """Encodes one piece at a time. Bytes are stored as Latin-1 strings for the Aho-Corasick automaton."""

    def __init__(self, tokens: list[bytes], merges: np.ndarray):
        self._ids = len(tokens)
        self._lengths = [len(token) for token in tokens]
        self._compatible: dict[int, bool] = {}
        self._merge_ranks: dict[int, int] = {}
        # Maps each token reachable through BPE to (merge rank, left token, right token).
        self._origins = {
            i: (-1, i, i) for i, length in enumerate(self._lengths) if length == 1
        }
        if len({tokens[i] for i in self._origins}) < 256:
            raise ValueError("the vocabulary needs a token for every byte")
        self._replay(merges)

        self._automaton = ahocorasick.Automaton()
        vocab = {
            tokens[token_id].decode("latin-1"): token_id for token_id in self._origins
        }
        self._shorter = [-1] * self._ids
        for token_text, token_id in vocab.items():
            self._automaton.add_word(token_text, (len(token_text) - 1, token_id))
            prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
            self._shorter[token_id] = next(
                (vocab[p] for p in prefixes if p in vocab), -1
            )
        self._automaton.make_automaton()

    def encode(self, piece: str) -> list[int]:
        """Return the token IDs of a piece.

        Invariant: the tokens so far are the unique valid encoding of the prefix they cover. No
        position is reached twice, so the steps are bounded by byte count times maximum token length.
        """
        data = piece if piece.isascii() else piece.encode().decode("latin-1")
        num_bytes = len(data)
        longest_match = [-1] * (num_bytes + 1)
        for end, (end_offset, token_id) in self._automaton.iter(data):
            longest_match[end - end_offset] = token_id

        lengths = self._lengths
        longest_prefix = self._shorter
        pair_cache = self._compatible
        vocab_size = self._ids
        token_ids, pos, token_id = [], 0, longest_match[0]
        while pos < num_bytes:
            if token_id < 0:
                token_id = token_ids.pop()
                pos -= lengths[token_id]
                token_id = longest_prefix[token_id]
                continue
            is_compatible = not token_ids or pair_cache.get(
                token_ids[-1] * vocab_size + token_id
            )
            if is_compatible or (
                is_compatible is None and self._tabulate(token_ids[-1], token_id)
            ):
                token_ids.append(token_id)
                pos += lengths[token_id]
                token_id = longest_match[pos]
            else:
                token_id = longest_prefix[token_id]
        return token_ids

    def _replay(self, merges: np.ndarray) -> None:
        known_ids = set(self._origins)
        for rank, (left, right, merged) in enumerate(merges.tolist()):
            if left not in known_ids or right not in known_ids or merged in known_ids:
                raise ValueError("each merge must make a new token out of earlier ones")
            known_ids.add(merged)
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right)
            ):
                self._origins[merged] = (rank, left, right)
            self._merge_ranks[left * self._ids + right] = rank

    def _tabulate(self, left: int, right: int) -> bool:
        """Compute and cache a pair's compatibility. The full table is too large to keep in memory."""
        if len(self._compatible) >= PAIR_CACHE_SIZE:
            self._compatible.clear()
        is_compatible = self._compatible[left * self._ids + right] = self._stay_apart(
            left, right
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible.

        Undoes the merges at their boundary, latest first, to check for an earlier merge across it.
        """
        origins = self._origins
        merge_ranks = self._merge_ranks
        rank_limit = _NO_MERGE_RANK
        while merge_ranks.get(left * self._ids + right, _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_tail = origins[left]
            right_rank, right_head, _ = origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False
