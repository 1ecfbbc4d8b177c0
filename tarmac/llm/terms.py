"""Terms of texts: runs of letters (or of letters and digits) as UTF-8 bytes.

Only A-Z become lower case, and every character beyond ASCII is part of a term,
so terms are found on bytes alone, at the speed of copying them.
"""

from __future__ import annotations

_BREAKS = {digits: bytes(b if b > 127 or chr(b).isalpha() or digits and chr(b).isdigit() else 32 for b in range(256))
           for digits in (False, True)}


def terms(text: str | None, digits: bool = False) -> list[bytes]:
    """All terms of a text in order; none of a null text."""
    return (text or "").encode("utf-8", "replace").lower().translate(_BREAKS[digits]).split()
