"""Words as runs of characters other than ASCII white space."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator
from typing import Any

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` gave for ``key``, kept until this process asks for another key.

    Workers serve one job after another; only the latest may hold on to words.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def word_blocks(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, about ``size`` bytes at a time.

    Blocks end at white space, so no word is cut and a text of any length
    takes bounded memory beside itself.
    """
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + size)
        end = cut.end() if cut else len(text)
        yield text[start:end].split()
        start = end
