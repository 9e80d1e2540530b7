"""Quality rules for documents, and verdicts on the hosts that publish them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.lineage import materialised
from creditlens.llm.words import chunks, split_words, windows

#: Characters that mark menus, code and damaged text.
SYMBOLS = b"#*$%&|<>"
#: Words in the windows that count as repeated.
WINDOW = 8


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts over every whole text, with ``doc_id`` and ``source``.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in windows of eight that occur twice or more in the text. A null text has none.
    """
    symbol = np.zeros(256, bool)
    symbol[[*SYMBOLS]] = True

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            n, words = len(batch), split_words(batch.column("text"))
            total = lambda of: np.concatenate([[0], np.cumsum(of)])
            chars = total((words.data & 0xC0) != 0x80)  # all bytes but those that continue a character
            chars = total(chars[words.end] - chars[words.start])
            symbols = total(symbol[words.data])
            symbols = total(symbols[words.end] - symbols[words.start])
            at, hashes = windows(words, WINDOW)
            _, place, times = np.unique(hashes ^ (words.document[at].astype(np.uint64) << np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15),
                                        return_inverse=True, return_counts=True)
            again = at[times[place] > 1]
            change = np.bincount(again, minlength=len(words.hash) + 1) - np.bincount(again + WINDOW, minlength=len(words.hash) + 1)
            repeats = total(np.cumsum(change)[: len(words.hash)] > 0)
            lines = [[x for x in (text or "").encode().split(b"\n") if x.strip()] for text in batch.column("text").to_pylist()]
            of = lambda sums: pa.array((sums[words.first[1:]] - sums[words.first[:-1]]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(words.counts.astype(np.int64)), of(chars), of(symbols),
                 pa.array([len(x) - len(set(x)) for x in lines], pa.int64()), of(repeats)],
                names=["doc_id", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text").mapInArrow(
        measure, "doc_id long, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    )


def host_rates(judged: DataFrame, broadcast_hosts: int = 1_000_000) -> DataFrame:
    """Share of each ``source`` that ``failed``, shrunk towards the share that is usual among hosts (``host_rate``).

    The prior is a beta distribution with the hosts' common mean. Its strength follows from how much their rates differ beyond
    what chance does to hosts of their sizes (moments of the beta-binomial distribution), so a host with few documents is
    judged by the prior and one with many by its own. It lies between that of ten documents, so that one failure alone
    condemns no host, and of a hundred, and is a hundred where nothing can be told apart from chance, as with hosts of one
    document each. Up to ``broadcast_hosts`` hosts are marked for broadcasting, at some 50 bytes each.
    """
    hosts = judged.where("source is not null").groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")
    )
    count, n, bad, squares, spread = hosts.agg(
        F.count(F.lit(1)), F.sum("n"), F.sum("bad"), F.sum(F.col("n").cast("double") ** 2), F.sum(F.col("bad") * F.col("bad") / F.col("n"))).first()
    mean = bad / n if n else 0.0
    chance = mean * (1 - mean)
    room = n - squares / n - (count - 1) if n else 0.0
    alike = ((spread - bad * mean) / chance - (count - 1)) / room if chance and room > 1e-9 * n else 0.0
    strength = min(100.0, max(10.0, 1 / alike - 1)) if alike > 0 else 100.0
    rates = hosts.select("source", ((F.col("bad") + mean * strength) / (F.col("n") + strength)).alias("host_rate"))
    return F.broadcast(rates) if count <= broadcast_hosts else rates


def judge_documents(documents: DataFrame, host_limit: float = 0.5) -> DataFrame:
    """Measures and verdict for every document.

    A document fails on its own (``base_failed``) with fewer than 20 words or with more than 30 % of its words in
    repeated windows. For its host, one also counts as failed with more than one repeated line for every ten words, or
    with more than one symbol for every two words. ``kept`` is false for documents that fail on their own, and for all documents of a
    host whose shrunk rate of failures is over ``host_limit``. A null source is no host; its documents are judged alone.
    """
    measures = text_measures(documents)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    lines = F.col("n_dup_lines") * 10 > F.col("n_words")
    judged = measures.withColumn("base_failed", base).withColumn("failed", base | lines | (2 * F.col("n_symbols") > F.col("n_words")))
    judged = materialised(judged)
    out = judged.join(host_rates(judged), "source", "left")
    return out.withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= host_limit)).drop("failed")
