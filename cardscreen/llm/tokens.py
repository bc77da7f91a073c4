"""Byte-level BPE token ids for whole texts."""

from __future__ import annotations

import base64
import os
from array import array

#: The split pattern that belongs to the vocabulary.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The vocabulary's own control string, which keeps its id wherever a text holds it.
SPECIAL = {"<|endoftext|>": 50256}
END_OF_DOCUMENT = 2


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoder(path: str):
    """Text to little-endian unsigned 32-bit ids."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    bpe = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return lambda text: array("I", bpe.encode(text, allowed_special="all")).tobytes()
