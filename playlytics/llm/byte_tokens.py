"""Byte-level BPE ids of whole texts of any length."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPECIAL_TOKEN = "<|endoftext|>"  # its id follows the ranks
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Over this many characters, a run of white space can exhaust the stack of the faster library.
LONG_TEXT = 300_000


def vocabulary_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=4)
def tokenizer(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks stand in the file ``vocabulary``."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL_TOKEN: len(ranks)})


@lru_cache(maxsize=4)
def long_text_tokenizer(vocabulary: str, special: bool) -> Tokenizer:
    """The same BPE from the ``.json`` file beside ``vocabulary``: slower, and safe for any text."""
    found = Tokenizer.from_file(os.path.splitext(vocabulary)[0] + ".json")
    found.encode_special_tokens = not special
    return found


def encoder(vocabulary: str, special: bool) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids; ``special`` makes the special token's text a single id."""
    fast, allowed = tokenizer(vocabulary), {SPECIAL_TOKEN} if special else set()

    def encode(text: str) -> np.ndarray:
        if len(text) > LONG_TEXT:
            return np.array(long_text_tokenizer(vocabulary, special).encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())

    return encode
