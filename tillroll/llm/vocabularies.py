"""Pretrained vocabularies. Files are read on the driver and sent to the tasks, so only the driver needs them."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Byte-level BPE files store these bytes as is, and map the others in order to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# tiktoken slows down or fails on a very long word or whitespace run, so such texts fall back to tokenizers.
_LONG_RUN = 4096

CONTINUATION_PREFIX = "##"
_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_word_pieces(path: str) -> list[str]:
    """Read a WordPiece vocabulary, in which continuation pieces are prefixed with ``##``.

    The file has one piece per line, or is a SentencePiece ``.model``. For SentencePiece, pieces with the
    word-start marker begin a word, the others are continuations, and unmarked single characters are both.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    pieces = set()
    for piece in map(model.id_to_piece, regular_ids):
        subword = piece.removeprefix(_WORD_START_MARKER)
        if not subword or _WORD_START_MARKER in subword:
            continue
        if subword == piece:
            pieces.add(CONTINUATION_PREFIX + subword)
        if (subword != piece or len(subword) == 1) and not subword.startswith(
            CONTINUATION_PREFIX
        ):
            pieces.add(subword)
    return sorted(pieces)


class ByteBpe:
    """Byte-level BPE encoder, built from a tokenizer JSON string, that produces the same ids as ``tokenizers``.

    Merging is delegated to ``tiktoken``, which is about six times as fast. Raises ValueError for a
    vocabulary on which the two could differ.
    """

    def __init__(self, description: str):
        self._description = description
        config = json.loads(description)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
            raise ValueError("The tokenizer is no byte-level BPE")
        merged_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or merged_ids != sorted(merged_ids)
        ):
            raise ValueError(
                "The tokenizer changes texts, or does not number its tokens in the order of their merges"
            )
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in model["vocab"].items()
            if token not in added_tokens
        }
        self._fast = tiktoken.Encoding(
            "bpe",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )

    @cached_property
    def _sturdy(self) -> Tokenizer:
        return Tokenizer.from_str(self._description)

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as uint32 token ids, without adding special tokens."""
        chunks = (
            text[start : start + _LONG_RUN]
            for start in range(0, len(text) - _LONG_RUN, _LONG_RUN)
        )
        if all(len(chunk.split(maxsplit=1)) == 2 for chunk in chunks):
            return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._sturdy.encode(text, add_special_tokens=False).ids, np.uint32
        )
