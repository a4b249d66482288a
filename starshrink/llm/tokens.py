"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

#: How byte-level BPE tokenizers of this kind cut text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in such a file's vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the byte strings and of the special tokens in a tokenizers JSON file."""
    stored, letters = json.loads(Path(path).read_text()), byte_letters()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    return {bytes(letters[c] for c in s): i for s, i in stored["model"]["vocab"].items() if s not in special}, special


@lru_cache(maxsize=2)
def token_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encode texts as the tokenizers library does by default with this file, several times as fast.

    Ids must rise in the order of the merges, as they do in trained byte-level
    vocabularies. A special token's string inside a text is that token.
    """
    ranks, special = vocabulary(path)
    encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
