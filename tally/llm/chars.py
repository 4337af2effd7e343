"""Character classes exactly as the ``tokenizers`` library's patterns see them.

Libraries follow different versions of Unicode, so ``\\p{L}`` of one is not that of
another. Splitting every character once with the library itself settles the classes.
"""

from __future__ import annotations

from functools import lru_cache

from tokenizers import Regex, pre_tokenizers

_SURROGATES = range(0xD800, 0xE000)
_BLOCK = 1 << 14  # code points split at once, since the library takes many bytes for each


@lru_cache(maxsize=8)
def char_ranges(members: str) -> list[tuple[int, int]]:
    """First and last code points of all runs of ``members`` (such as ``\\p{L}``)."""
    split = pre_tokenizers.Split(Regex(f"[{members}]+"), "removed", invert=True)
    runs: list[tuple[int, int]] = []
    for block in range(0, 0x110000, _BLOCK):
        chars = "".join(chr(c) for c in range(block, block + _BLOCK) if c not in _SURROGATES)
        for _, (a, b) in split.pre_tokenize_str(chars):
            first, last = ord(chars[a]), ord(chars[b - 1])
            if runs and runs[-1][1] == first - 1:
                first = runs.pop()[0]
            runs.append((first, last))
    return runs
