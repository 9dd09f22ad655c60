"""The byte-level tokenizer for operators that need ids but not the way they are made."""

from __future__ import annotations

import base64

import numpy as np
import tiktoken

from pitwall.llm.bpe import PIECES


class ByteTokenizer:
    """Encodes texts by the lines of a rank file; strings of special tokens are ordinary text."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_lines.splitlines()) if token}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks,
                                          special_tokens={})
        #: The number of bytes of each token by its id.
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        return self.encoding.encode_to_numpy(text, disallowed_special=())


_tokenizers: dict[int, ByteTokenizer] = {}


def tokenizer(rank_lines: bytes) -> ByteTokenizer:
    """The tokenizer for a rank file, kept by a Python worker between tasks."""
    key = hash(rank_lines)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = ByteTokenizer(rank_lines)
    return _tokenizers[key]
