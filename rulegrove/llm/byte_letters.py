"""The letters by which byte-level vocabularies write bytes."""

from __future__ import annotations


def byte_letters() -> list[str]:
    """The letter of every byte: itself where it is visible in Latin-1, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]
