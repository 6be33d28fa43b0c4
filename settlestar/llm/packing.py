"""Packing tokenised documents into sequences of fixed length.

Documents are cut into full sequences and one rest each. The rests are packed by
first-fit decreasing, in randomised groups of documents; a tree of the largest
free space below each node finds the first sequence with room in a few steps.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from settlestar.plans.storage import pin

LENGTH = 1024
GROUP = 10_000
"""About so many rests are packed together."""
END = 0
"""The id that closes each document."""
SPECIAL = "<|endoftext|>"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_bpe(tokenizer_dir: str) -> tiktoken.Encoding:
    """The 50k byte-level BPE from its rank file. It gives the ids of the same
    vocabulary's ``byte_bpe_50k.json`` at several times the speed."""
    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


@cache
def _patient_bpe(tokenizer_dir: str) -> Tokenizer:
    return Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")


def token_ids(text: str, tokenizer_dir: str) -> np.ndarray:
    """The ids of a text. Those with very long runs of white space, which the fast tokenizer refuses, take the slower one."""
    try:
        return byte_bpe(tokenizer_dir).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient_bpe(tokenizer_dir).encode(text, add_special_tokens=False).ids, np.uint32)


PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64())])


def _tokenise(tokenizer_dir: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = np.append(token_ids(text or "", tokenizer_dir), END).astype("<u4")
                    rows += [(doc, k, len(x := ids[k : k + length]), x.tobytes(), len(ids)) for k in range(0, len(ids), length)]
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), PIECE)], schema=PIECE)

    return run


def tokenise(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut every document into pieces of at most ``length`` token ids.

    Returns ``doc_id``, ``start`` (ids before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit numbers) and ``doc_tokens``. Each document ends
    with id 0, so a null or empty text is one piece of length 1.
    """
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(_tokenise(tokenizer_dir, length), "doc_id long, start long, length long, ids binary, doc_tokens long")


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each length and its offset there; lengths should come largest first."""
    leaves = 1 << max(0, math.ceil(math.log2(max(1, len(lengths)))))
    free = [capacity] * (2 * leaves)
    bins, offsets = [], []
    for n in lengths:
        at = 1
        while at < leaves:
            at *= 2
            if free[at] < n:
                at += 1
        bins.append(at - leaves)
        offsets.append(capacity - free[at])
        free[at] -= n
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
    return bins, offsets


def _pack_group(length: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "_order", "start"], ascending=[False, True, True], ignore_index=True)
        bins, rows["offset"] = first_fit(rows["length"].tolist(), length)
        rows["sequence_id"] = (int(key[0]) * (1 << 32) + np.array(bins, np.int64)) * 2 + 1
        return rows.drop(columns=["_group", "_order"])

    return run


def pack(pieces: DataFrame, length: int = LENGTH, group: int = GROUP, seed: int = 17) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``doc_id``, ``start`` and ``length``.

    A piece of full length is a sequence of its own. The others are dealt to groups
    by a seeded hash and packed there, so memory is bounded by ``group`` pieces.
    Existing columns named ``sequence_id`` or ``offset`` are replaced.
    """
    pieces = pin(pieces.drop("sequence_id", "offset"))
    full = pieces.where(F.col("length") >= length)
    rest = pieces.where(F.col("length") < length)
    groups = max(1, math.ceil(rest.count() / group))
    order = F.xxhash64(F.lit(seed), "doc_id", "start", F.monotonically_increasing_id())
    rest = rest.withColumn("_order", order).withColumn("_group", F.pmod("_order", F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    packed = rest.groupBy("_group").applyInPandas(_pack_group(length), f"{schema}, offset long, sequence_id long")
    alone = full.withColumns({"offset": F.lit(0).cast("long"), "sequence_id": F.monotonically_increasing_id() * 2})
    return alone.unionByName(packed)
