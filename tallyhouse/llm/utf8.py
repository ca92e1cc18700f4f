"""Incremental UTF-8 decoding of chunks that may end in the middle of a character."""

# Decoder states. All except the first are mid-character and expect a continuation byte.
(
    _BETWEEN,
    _ONE_MORE,
    _TWO_MORE,
    _THREE_MORE,
    _AFTER_E0,
    _AFTER_ED,
    _AFTER_F0,
    _AFTER_F4,
) = range(8)

# Well-formed byte sequences from the Unicode Standard, as (state, lowest byte, highest byte, next state).
_TRANSITION_RANGES = (
    (_BETWEEN, 0x00, 0x7F, _BETWEEN),
    (_BETWEEN, 0xC2, 0xDF, _ONE_MORE),
    (_BETWEEN, 0xE0, 0xE0, _AFTER_E0),
    (_BETWEEN, 0xE1, 0xEC, _TWO_MORE),
    (_BETWEEN, 0xED, 0xED, _AFTER_ED),
    (_BETWEEN, 0xEE, 0xEF, _TWO_MORE),
    (_BETWEEN, 0xF0, 0xF0, _AFTER_F0),
    (_BETWEEN, 0xF1, 0xF3, _THREE_MORE),
    (_BETWEEN, 0xF4, 0xF4, _AFTER_F4),
    (_ONE_MORE, 0x80, 0xBF, _BETWEEN),
    (_TWO_MORE, 0x80, 0xBF, _ONE_MORE),
    (_THREE_MORE, 0x80, 0xBF, _TWO_MORE),
    (_AFTER_E0, 0xA0, 0xBF, _ONE_MORE),
    (_AFTER_ED, 0x80, 0x9F, _ONE_MORE),
    (_AFTER_F0, 0x90, 0xBF, _TWO_MORE),
    (_AFTER_F4, 0x80, 0x8F, _TWO_MORE),
)
_TRANSITIONS = {
    (state, byte): target
    for state, low, high, target in _TRANSITION_RANGES
    for byte in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Emits each character as soon as its last byte arrives, replacing ill-formed bytes with U+FFFD."""

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode ``data``, buffering any incomplete trailing character."""
        data = self._unfinished + data
        # UTF-8 is self-synchronising, so the final state depends only on the last few bytes.
        state, char_start = _BETWEEN, len(data)
        for i in range(max(len(data) - _MAX_PENDING_BYTES, 0), len(data)):
            if state != _BETWEEN and (state, data[i]) in _TRANSITIONS:
                state = _TRANSITIONS[state, data[i]]
            else:
                state = _TRANSITIONS.get((_BETWEEN, data[i]), _BETWEEN)
                char_start = i
        n_consumed = len(data) if state == _BETWEEN else char_start
        self._unfinished = data[n_consumed:]
        return data[:n_consumed].decode(errors="replace")

    def close(self) -> str:
        """Reset the decoder for reuse. Return U+FFFD if the input ended mid-character, otherwise an empty string."""
        pending, self._unfinished = self._unfinished, b""
        return "�" if pending else ""
