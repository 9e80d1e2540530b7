"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from creditlens.functions.lineage import materialised
from creditlens.llm.numbering import number_within_key
from creditlens.llm.words import chunks, with_arrays

#: Split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str) -> tiktoken.Encoding:
    """Encoder for a ``tokenizers`` file of byte-level BPE whose ids follow the order of its merges.

    Such files write each byte as one printable letter: printable Latin-1 bytes as themselves, the others in order from
    U+0100. The encoder gives the ids of the ``tokenizers`` library at several times its speed. Encode with ``allowed_special="all"``, so that a token
    that the file adds to the vocabulary gets its single id.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    ids, added = content["model"]["vocab"], {x["content"]: x["id"] for x in content.get("added_tokens", [])}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ranks = {bytes(letters[x] for x in token): i for token, i in ids.items() if token not in added and all(x in letters for x in token)}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def encode(text: str, vocabulary: str) -> list[int]:
    """Token ids of a text.

    The fast encoder's pattern gives up on about a million blanks in a row; such a text goes to the slower library.
    """
    try:
        return load_encoding(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def tokenise(documents: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    A document is the ids of its text (null: none), then ``end_id``. One that is longer than ``capacity`` is cut from its
    end into full pieces, so that only its first piece can be shorter. Returns ``doc_id``, ``piece`` (from 0), ``start``
    (ids of the document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers as binary). Each row
    of the input is a document of its own, also where ``doc_id`` is null or repeated.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encode(text or "", vocabulary), end_id], "<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                rows += [(doc_id, i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            names = ("doc_id", "piece", "start", "length", "ids")
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=list(names))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


def fullest(counts: Mapping[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths with the largest sum that fits into ``room``; of equals, one of long pieces.

    A subset-sum table held as the bits of one integer: bit ``s`` is set once some pieces add up to ``s``. Copies of a
    length are offered in powers of two.
    """
    reached, steps, mask = 1, [], (1 << room + 1) - 1
    for length in sorted((x for x in counts if 0 < x <= room and counts[x]), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left and not reached >> room:
            copies = min(copies, left)
            more = reached | (reached << copies * length) & mask
            if more != reached:
                steps.append((length, copies, reached))
                reached = more
            left, copies = left - copies, copies * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + copies
            total -= copies * length
    return chosen


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How to fill sequences: pairs of a number of equal sequences and the pieces (length: copies) that each holds.

    Minimum bin slack: a sequence takes the longest piece left and the fullest combination that fits beside it. The same
    combination is then used as often as the pieces last, so the work depends on the number of lengths only.
    """
    left, plan = {int(x): int(n) for x, n in counts.items() if n}, []
    while left:
        longest = max(left)
        if longest > capacity:
            raise ValueError(f"a piece of {longest} does not fit into {capacity}")
        left[longest] -= 1
        chosen = fullest(left, capacity - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[x] // n for x, n in chosen.items())
        plan.append((times, chosen))
        for x, n in chosen.items():
            left[x] -= times * n
            if not left[x]:
                del left[x]
    return plan


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Place every piece (``doc_id``, ``piece``, ``length``) in a sequence of at most ``capacity``.

    Adds ``sequence_id`` (from 0) and ``offset`` (gapless from 0 in each sequence). Only the number of pieces of each
    length, at most ``capacity`` rows, reaches the driver; there the sequences are planned, and each piece then finds its
    place from its number among the pieces of its length. Other columns pass through; keep token ids out of them where
    they are not needed.
    """
    pieces = materialised(pieces.drop("sequence_id", "offset"))
    counts = {x["length"]: x["n"] for x in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places: dict[int, list[tuple[int, int, int, int]]] = {x: [] for x in counts}
    used, sequence = dict.fromkeys(counts, 0), 0
    for times, chosen in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in sorted(chosen.items(), reverse=True):
            places[length].append((used[length], copies, sequence, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    tables = {x: np.array(rows, np.int64).T for x, rows in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(x).to_numpy() for x in ("length", "_number"))
            sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            order = np.argsort(lengths, kind="stable")
            values, begins = np.unique(lengths[order], return_index=True)
            for length, at in zip(values, np.split(order, begins[1:])):
                first, copies, base, offset = tables[int(length)]
                row = np.searchsorted(first, numbers[at], "right") - 1
                turn, slot = np.divmod(numbers[at] - first[row], copies[row])
                sequences[at], offsets[at] = base[row] + turn, offset[row] + slot * length
            yield with_arrays(batch, {"sequence_id": pa.array(sequences), "offset": pa.array(offsets)})

    numbered = number_within_key(pieces, "length", ["doc_id", "piece"], "_number").withColumn("_number", F.col("_number").cast("long"))
    schema = T.StructType([*numbered.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return numbered.mapInArrow(place, schema).select(*pieces.columns, "sequence_id", "offset")
