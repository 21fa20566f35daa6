"""Words of a text, as UTF-8."""

from __future__ import annotations

# Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
WORD_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20
                   for byte in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()
