"""Token ids of texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE cuts a text before merging: contractions, words, numbers
# and punctuation with the space before them, and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_FILE = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """Path of the default tokenizer file in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's JSON text, which tasks get with their function."""
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


class ByteLevelEncoder:
    """Encodes as ``tokenizers`` does with the same file, about four times faster.

    The file must hold a byte-level BPE model without normalizer, whose ids
    follow the order of its merges.
    """

    def __init__(self, spec: str):
        self._spec = spec
        model = json.loads(spec)
        if model["pre_tokenizer"]["type"] != "ByteLevel" or model["normalizer"]:
            raise ValueError("only byte-level BPE without normalizer is supported")
        # The file writes bytes as printable characters: those that have one
        # as themselves, the others from code point 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        to_byte = {chr(b): b for b in printable}
        to_byte |= {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {
            bytes(to_byte[c] for c in token): rank
            for token, rank in model["model"]["vocab"].items()
            if token not in special
        }
        self._encoding = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )

    def __call__(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        try:
            ids = self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # The split pattern gives up on very long runs of white space.
            ids = np.array(Tokenizer.from_str(self._spec).encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4", copy=False)
