"""Byte-level BPE encoding and decoding using tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from inkledger.llm.frames import map_values, limit_arrow_batch_size, sanitize_text
from inkledger.llm.texts import WHITESPACE, CHUNK_CHARS, iter_text_chunks

# Pre-tokenizer used to train the vocabularies: contractions, then runs of letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Finds long matches of SPLIT_PATTERN's \s+(?!\S). A million-character match overflows tiktoken's regex engine stack.
_LONG_WHITESPACE_PATTERN = re.compile(
    f"(?<![{WHITESPACE}])([{WHITESPACE}]{{4096,}})(?![^{WHITESPACE}])"
)


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer backed by a rank file with one base64-encoded token and its id per line. Has no special tokens.

    Text is encoded in chunks of about ``piece_chars`` characters, split only where whitespace follows non-whitespace.
    The split pattern never matches or looks across such a boundary, so chunking doesn't change the token ids.
    """

    ranks: bytes = field(repr=False)
    piece_chars: int = CHUNK_CHARS

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> "Tokenizer":
        """Load a rank file from ``folder`` or ``$TOKENIZER_DIR``. The file is only needed on the driver."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError("name the folder of the rank file, or set TOKENIZER_DIR")
        return cls(Path(folder, name).read_bytes())

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        fields = self.ranks.split()
        ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encoder(self) -> Callable[[str], np.ndarray]:
        default_encoding = self.encoding()
        get_unsplit_encoding = cache(lambda: self.encoding(r"(?s).+"))

        def encode(text: str) -> np.ndarray:
            ids = []
            for chunk in iter_text_chunks(text, self.piece_chars):
                parts = (
                    _LONG_WHITESPACE_PATTERN.split(chunk)
                    if len(chunk) > 2 * CHUNK_CHARS
                    else [chunk]
                )
                for i, part in enumerate(parts):
                    ids.append(
                        np.array(
                            (
                                get_unsplit_encoding() if i % 2 else default_encoding
                            ).encode_ordinary(part),
                            np.int32,
                        )
                    )
            return np.concatenate(ids)

        return encode

    def decoder(self) -> Callable[[list | None], bytes | None]:
        encoding = self.encoding()

        def decode(ids: list | None) -> bytes | None:
            try:
                return encoding.decode_bytes(ids)
            except (KeyError, OverflowError, TypeError):
                return None

        return decode


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, *, text: str = "text"
) -> DataFrame:
    """Tokenize each text into ``token_ids`` without truncation. Null or empty text produces an empty array.

    Rows are encoded independently with no shuffle, so duplicate rows and nulls in other columns pass through.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "token_ids", map_values(sanitize_text(text), tokenizer.encoder, "array<int>")
    )


def decode_tokens(
    df: DataFrame, tokenizer: Tokenizer, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into raw bytes in a ``decoded`` column.

    The bytes may not be valid UTF-8, since a slice of ids can end mid-character. The result is null if the array is
    null or contains a null or out-of-vocabulary id.
    """
    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("decoded", map_values(col(ids), tokenizer.decoder, "binary"))
