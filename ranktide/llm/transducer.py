"""BPE encoding with a finite-state transducer, and a streaming UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A nondeterministic
transducer can therefore encode from left to right: it traverses the vocabulary trie, branches at
each possible token boundary, and keeps a path only if its token may follow the previous one.

``MergeTransducer`` determinises it. Each state represents all active candidate tokenizations and is
keyed by the bytes read but not yet emitted. An arc emits the candidates' common token prefix.
Lookahead is bounded because no candidate stays unresolved for longer than the longest token. The
full automaton is too large to precompute, so arcs are built lazily and cached until a size limit
is reached, at which point the cache is cleared.
"""

from collections.abc import Mapping
from itertools import pairwise

Tokens = tuple[int, ...]

# Maximum cached arcs per transducer. Each takes about 200 bytes, including related cache entries.
MAX_ARCS = 340_000

_BYTES = [bytes([byte]) for byte in range(256)]


class MergeTransducer:
    """BPE encoder equivalent to repeatedly merging the lowest-ranked adjacent pair."""

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS) -> None:
        self._ranks = ranks
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._trie = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._max_arcs = max_arcs
        # Maps state + input byte to the number of leading bytes that the arc emits.
        self._arcs: dict[bytes, int] = {}
        self._final_outputs: dict[bytes, Tokens] = {}
        self._survivors: dict[Tokens, bool] = {}

    @property
    def arcs(self) -> int:
        """The number of arcs currently cached."""
        return len(self._arcs)

    def encode(self, piece: bytes) -> list[int]:
        """Encode ``piece`` as token ids in linear time. An exact vocabulary match yields one id."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        ids, pending = self.read(piece)
        ids += self.final_output(pending)
        return ids

    def read(self, data: bytes, pending: bytes = b"") -> tuple[list[int], bytes]:
        """Consume ``data`` from state ``pending`` and return the emitted ids and the new state."""
        data, arcs = pending + data, self._arcs
        start, ids = 0, []
        for end in range(len(pending) + 1, len(data) + 1):
            if (num_emitted := arcs.get(buffer := data[start:end])) is None:
                num_emitted = self._add_arc(buffer)
            if num_emitted:
                ids += self.final_output(buffer[:num_emitted])
                start += num_emitted
        return ids, data[start:]

    def final_output(self, pending: bytes) -> Tokens:
        """Return the only valid tokenization of ``pending``, assuming the input ends there."""
        if cached := self._final_outputs.get(pending):
            return cached
        for split in range(len(pending)):
            if (last_token := self._ranks.get(pending[split:])) is not None:
                tokens = *self.final_output(pending[:split]), last_token
                if (pair := tokens[-2:]) not in self._survivors:
                    self._survivors[pair] = self._merge_apart(*pair)
                if self._survivors[pair]:
                    self._final_outputs[pending] = tokens
                    return tokens
        return ()

    def _add_arc(self, buffer: bytes) -> int:
        if self.arcs >= self._max_arcs:
            for cache in (self._arcs, self._final_outputs, self._survivors):
                cache.clear()
        splits = [split for split in range(len(buffer)) if buffer[split:] in self._trie]
        candidates = [self.final_output(buffer[:split]) for split in splits]
        num_emitted = 0
        for token, other in zip(min(candidates), max(candidates)):
            if token != other:
                break
            num_emitted += len(self._spelling[token])
        self._arcs[buffer] = num_emitted
        return num_emitted

    def _merge_apart(self, *tokens: int) -> bool:
        """Return whether applying BPE to the bytes of one or two ``tokens`` reproduces them."""
        token_bytes = [self._spelling[token] for token in tokens]
        parts = [_BYTES[byte] for byte in b"".join(token_bytes)]
        ranks = self._ranks
        while merges := [
            (ranks[merged], index)
            for index, (left, right) in enumerate(pairwise(parts))
            if (merged := left + right) in ranks
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == token_bytes


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that handles characters split across tokens.

    An incomplete trailing character is buffered until its remaining bytes arrive. Malformed bytes
    are replaced with U+FFFD, exactly as when decoding the whole input at once.
    """

    def __init__(self) -> None:
        self._begun = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the newly completed characters."""
        data = self._begun + data
        buffered = needed = 0
        # A lead byte resets the state and needs at most three more bytes, so only the tail matters.
        for byte in data[-3:]:
            if needed and 0x80 <= byte < 0xC0:
                buffered, needed = buffered + 1, needed - 1
            else:
                buffered = 1
                needed = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
        boundary = len(data) - buffered if needed else len(data)
        self._begun = data[boundary:]
        return data[:boundary].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, replacing any incomplete character with U+FFFD."""
        pending, self._begun = self._begun, b""
        return pending.decode(errors="replace")
