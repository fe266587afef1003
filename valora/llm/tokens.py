"""Token ids of whole texts under a public byte-level BPE vocabulary.

``tiktoken`` reads the same vocabulary as ``byte_bpe_50k.json`` from its list of
ranks and gives the same ids several times faster than ``tokenizers``.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np

RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY_SIZE = 50257
#: The vocabulary's split pattern, and the same for texts in which no white space is doubled.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PLAIN_PATTERN = PATTERN.replace(r"\s+(?!\S)|", "")
_DOUBLED = re.compile(r"\s\s")


@lru_cache(maxsize=1)
def _encodings(folder: str):
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return [tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
            for name, pattern in (("plain", _PLAIN_PATTERN), ("any", PATTERN))]


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder with the vocabulary files: ``folder``, or what ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]


def encode(text: str | None, folder: str | None = None) -> np.ndarray:
    """The ids of a text, none for null.  Names of special tokens in a text are ordinary text."""
    plain, full = _encodings(tokenizer_folder(folder))
    return (full if _DOUBLED.search(text or "") else plain).encode_to_numpy(text or "")


@lru_cache(maxsize=1)
def opening_ids(folder: str | None = None) -> np.ndarray:
    """For each id, whether its text begins with a space."""
    plain, _ = _encodings(tokenizer_folder(folder))
    return np.array([i < VOCABULARY_SIZE - 1 and plain.decode_single_token_bytes(i)[:1] == b" " for i in range(VOCABULARY_SIZE)])
