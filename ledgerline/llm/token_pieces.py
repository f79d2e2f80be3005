"""Token ids of documents under a byte-level BPE vocabulary, cut into pieces of bounded length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEPARATOR = 0
# How this vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """Path of the vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _bytes_by_letter() -> dict[str, int]:
    """Vocabulary files write each byte as a letter: printable ones as themselves, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Token ids as uint32 arrays, equal to those of the ``tokenizers`` library for the same file."""

    def __init__(self, vocabulary: str):
        self.vocabulary = vocabulary
        content = json.loads(vocabulary)
        letters = _bytes_by_letter()
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        ranks = {
            bytes(map(letters.__getitem__, token)): rank
            for token, rank in content["model"]["vocab"].items()
            if token not in special
        }
        self.fast = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.exact: Tokenizer | None = None

    def ids(self, text: str) -> np.ndarray:
        """Ids of the text; texts that overrun the fast encoder's pattern stack take the slower library."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self.exact = self.exact or Tokenizer.from_str(self.vocabulary)
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)


def _piece_bounds(length: int, limit: int) -> list[int]:
    """Where pieces start: whole ones at the end, the first one takes the rest."""
    return [0, *range(length % limit or limit, length, limit)]


def token_pieces(documents: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for each piece of at most ``limit`` tokens.

    Every document is its token ids and a closing separator; null and empty
    texts are the separator alone. Documents within the limit are one piece.
    """
    content = Path(vocabulary).read_text()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(content)
        for batch in batches:
            rows = []
            for k, text in enumerate(batch.text):
                ids = np.append(encoder.ids(text or ""), np.uint32(SEPARATOR)).astype("<u4")
                bounds = _piece_bounds(len(ids), limit)
                for piece, (start, end) in enumerate(zip(bounds, [*bounds[1:], len(ids)], strict=True)):
                    rows.append((k, piece, start, end - start, crc32(ids[start:end].tobytes())))
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = batch.doc_id.astype("Int64").to_numpy()[out.row]
            yield out.drop(columns="row")

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        pieces, "piece int, start long, length long, ids_crc32 long, doc_id long"
    )
