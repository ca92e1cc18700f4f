"""Byte-pair encoding (BPE) as a lazily built deterministic finite-state transducer.

No merge crosses a token boundary in the final encoding, so the tokens before a boundary are the encoding of
the bytes before it. Given only a prefix of the text, the one unknown is therefore where the incomplete token
starts, and it can only start where the remaining bytes are a prefix of some vocabulary token. The
deterministic transducer tracks all these candidates at once: its state is the buffered bytes, and on each
byte it emits the leading tokens common to all candidates. Its lookahead is bounded by the vocabulary, not by
the text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

The full transducer would be far too large to build, so each arc is compiled on first use.
"""

from array import array
from collections.abc import Mapping
from os.path import commonprefix

# The arc cache is cleared at this size and arcs are recompiled on demand, which does not affect the output.
MAX_ARCS = 400_000

_ID_BYTES = 4
_NO_MERGE = 1 << 62


class Transducer:
    """Encodes pieces of text using a table of merge ranks, in which a token's rank is also its id.

    Id sequences are passed around as packed 32-bit integers, which are cheap to concatenate.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = MAX_ARCS):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._openings = {token[:end] for token in ranks for end in range(len(token))}
        # For each input byte: state -> (emitted ids, next state).
        self._arcs: list[dict[bytes, tuple[bytes, bytes]]] = [{} for _ in range(256)]
        self._arc_count = 0
        self._endings: dict[bytes, bytes] = {}

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece. A piece in the vocabulary maps directly to its id, even if no merges produce it."""
        if piece in self._ranks:
            return array("i", [self._ranks[piece]]).tobytes()
        arcs, state, output = self._arcs, b"", []
        for byte in piece:
            emitted, state = arcs[byte].get(state) or self._compile(state, byte)
            output.append(emitted)
        output.append(self.finish(state))
        return b"".join(output)

    def step(self, state: bytes, byte: int) -> tuple[bytes, bytes]:
        """Consume ``byte`` and return the emitted ids and the next state. The initial state is ``b""``."""
        return self._arcs[byte].get(state) or self._compile(state, byte)

    def finish(self, state: bytes) -> bytes:
        """Return the remaining ids to emit if the piece ends in ``state``."""
        final_ids = self._endings.get(state)
        if final_ids is None:
            final_ids = self._endings[state] = self._merged(state)
        return final_ids

    def _compile(self, state: bytes, byte: int) -> tuple[bytes, bytes]:
        if self._arc_count >= self._max_arcs:
            self._arc_count = 0
            for cache in (*self._arcs, self._endings):
                cache.clear()
        buffer = state + bytes([byte])
        encoded = self._merged(buffer)
        candidates = [
            self.finish(buffer[:start])
            for start in range(len(buffer))
            if buffer[start:] in self._openings
        ]
        emitted = commonprefix([encoded, *candidates])
        emitted = emitted[: len(emitted) - len(emitted) % _ID_BYTES]
        n_consumed = sum(self._lengths[rank] for rank in array("i", emitted))
        arc = self._arcs[byte][state] = (emitted, buffer[n_consumed:])
        self._endings.setdefault(arc[1], encoded[len(emitted) :])
        self._arc_count += 1
        return arc

    def _merged(self, buffer: bytes) -> bytes:
        """Apply BPE merges to a state's short buffer, lowest rank first and leftmost first on ties."""
        get_rank = self._ranks.get
        parts = [buffer[i : i + 1] for i in range(len(buffer))]
        pair_ranks = [
            get_rank(left + right, _NO_MERGE) for left, right in zip(parts, parts[1:])
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return array("i", map(get_rank, parts)).tobytes()
