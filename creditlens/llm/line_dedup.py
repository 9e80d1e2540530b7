"""Removal of lines that several documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.lineage import materialised

#: Characters stripped from both ends of a line before it is compared.
WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are; ``lower`` does the same, faster, where all is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_key(line: Column) -> Column:
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def _hash(key: Column) -> Column:
    """128 bits, so that even trillions of different lines do not meet."""
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


def dedup_lines(documents: DataFrame, min_chars: int = 10, min_documents: int = 2) -> DataFrame:
    """Keep each repeated line in one document only.

    Lines are compared without white space at their ends and without case (A-Z). A line of at least ``min_chars``
    characters that at least ``min_documents`` documents hold stays in the one with the smallest ``doc_id``, there as
    often as it occurs, and goes from all others. The remaining lines keep their order and text.

    Returns the input with ``text`` replaced and with ``n_lines`` (before), ``n_dropped`` and, for the documents that
    keep nothing, an empty text. A null text is one empty line. Rows that share a ``doc_id`` count as one document; rows
    without one are never compared and keep all their lines. Input columns named ``n_lines`` or ``n_dropped`` are
    replaced.
    """
    documents = documents.drop("n_lines", "n_dropped")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    keys = F.transform(lines, lambda line, place: F.struct(line_key(line).alias("key"), place.alias("place")))
    keys = F.transform(F.filter(keys, lambda x: F.char_length(x["key"]) >= min_chars), lambda x: F.struct(_hash(x["key"]).alias("line"), x["place"].alias("place")))
    held = documents.where("doc_id is not null").select("doc_id", F.inline(keys))
    held = materialised(held)  # 20 bytes for each line; taking the texts apart costs more than reading these again
    found = held.groupBy("line").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"), F.count(F.lit(1)).alias("n"))
    shared = found.where("keeper < last")  # at least two documents hold the line
    if min_documents > 2:
        enough = held.select("line", "doc_id").distinct().groupBy("line").count().where(F.col("count") >= min_documents)
        shared = shared.join(enough.select("line"), "line", "left_semi")
    shared = materialised(shared.select("line", "keeper", "n"))

    # A line with more than this many rows is looked up by broadcast: there are fewer than 100,000 such lines.
    many = max(1000, held.count() // 100_000)
    common = F.broadcast(shared.where(F.col("n") > many))
    gone = held.join(common, "line").unionByName(held.join(common.select("line"), "line", "left_anti").join(shared.where(F.col("n") <= many), "line"))
    _gone, _lines, _kept = unused_names(documents, "gone", "lines", "kept")
    gone = gone.where("doc_id > keeper").groupBy("doc_id").agg(F.collect_list("place").alias(_gone))

    split = documents.join(gone, "doc_id", "left").withColumn(_lines, lines)
    places = F.array_except(F.sequence(F.lit(0), F.size(_lines) - 1), _gone)
    left = F.transform(places, lambda place: F.get(_lines, place))
    split = split.withColumn(_kept, F.when(F.col(_gone).isNull(), F.col(_lines)).otherwise(left))
    n_lines, n_kept = F.size(_lines).cast("long"), F.size(_kept).cast("long")
    out = split.withColumns({"text": F.array_join(_kept, "\n"), "n_lines": n_lines, "n_dropped": n_lines - n_kept})
    return out.select(*documents.columns, "n_lines", "n_dropped")


def unused_names(rows: DataFrame, *names: str) -> list[str]:
    """The names with as many underscores in front as keep them apart from all columns of ``rows``."""
    front = "_" * (1 + max([len(c) for c in rows.columns], default=0))
    return [front + name for name in names]
