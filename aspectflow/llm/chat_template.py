"""Chat template for a byte-level BPE vocabulary: reserves special token ids and escapes matching strings in content."""

import base64
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

# Conversation layout: BEGIN, then ROLE role TEXT text END_TURN for each turn, then END.
SPECIAL_TOKENS = ("<s>", "<|role|>", "<|text|>", "<|end|>", "</s>")
BEGIN, ROLE, TEXT, END_TURN, END = range(len(SPECIAL_TOKENS))
# Special tokens from other common templates, which downstream tools might interpret as control tokens.
FOREIGN_SPECIAL_TOKENS = (
    "[INST]",
    "[/INST]",
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 * 2**20

# Pre-tokenisation pattern that byte-level BPE uses to split text before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of an unbroken run, so very long runs are encoded in chunks.
_MAX_RUN_LENGTH = 2_048
_LONG_RUN_PATTERN = re.compile(rf"(\s{{{_MAX_RUN_LENGTH}}}|\S{{{_MAX_RUN_LENGTH}}})")

_SPECIAL_TOKEN_START_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})"
    for token in SPECIAL_TOKENS + FOREIGN_SPECIAL_TOKENS
)
_ESCAPE_PATTERN = re.compile(_SPECIAL_TOKEN_START_PATTERN)
_UNESCAPE_PATTERN = re.compile(rf"({_SPECIAL_TOKEN_START_PATTERN})\\")


def escape_special_tokens(text: str) -> str:
    r"""Escape each special token with a backslash, as in ``<\/s>``. Already escaped tokens get one more backslash."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape_special_tokens(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def read_bpe_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read BPE ranks from a tiktoken vocabulary file. Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to send to every executor")
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }


@dataclass
class ChatTokenizer:
    """Encodes content as ordinary token ids and decodes any ids to text. Special token ids start at ``first_reserved``."""

    ranks: dict[bytes, int]
    first_reserved: int
    _encoding: tiktoken.Encoding | None = None

    def encode(self, content: str) -> np.ndarray:
        """Escape and encode the content. The result never contains special token ids."""
        text = escape_special_tokens(content)
        chunks = (
            _LONG_RUN_PATTERN.split(text) if len(text) > _MAX_RUN_LENGTH else [text]
        )
        return np.array(
            [
                token_id
                for chunk in chunks
                for token_id in self._bpe().encode_ordinary(chunk)
            ],
            np.int32,
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids to the model's input text, with special tokens included and content still escaped."""
        return self._bpe().decode(ids.tolist())

    def _bpe(self) -> tiktoken.Encoding:
        if self._encoding is None:
            special_token_ids = {
                token: self.first_reserved + offset
                for offset, token in enumerate(SPECIAL_TOKENS)
            }
            self._encoding = tiktoken.Encoding(
                "chat",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=self.ranks,
                special_tokens=special_token_ids,
            )
        return self._encoding
