"""Scores of texts under a maximum-entropy language model.

Words are sorted into classes within classes, and the probability of a token is that of each class on its way, given the
words before it and the class around, times its share of the last one by count. Each step is a softmax over a few classes
whose scores add up hashed weights: one for the word before, one for the word before that (a skip), and one for the classes
of both. The levels of classes and the rows of weights follow the square root of the corpus: a table of two megabytes for
0.1 GB of text, and of two to four gigabytes for 100 TB, so every machine can hold it. Counts of rare words stay in a
distributed table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions.lineage import materialised
from creditlens.llm.words import chunks, hash_bytes, lists, mix, split_words, with_arrays

#: Groups of words by their ending; they are neighbours in the classes.
ENDINGS = 1024
#: Classes within a class.
BRANCHES = 16
#: Last classes, and rows of weights, for the square root of the number of tokens that are learned from; both at most.
CLASSES, ROWS = 4, 16
#: Words whose counts travel with the model; the counts of all others are joined.
CACHED = 1 << 18
#: Most tokens in a gradient step; small corpora take shorter steps.
BATCH = 16384

END = np.uint64(0x5DEECE66D)


@dataclass
class Tokens:
    """Words and ends of several texts in order."""

    word: np.ndarray
    place: np.ndarray  #: tokens before it in its text
    ending: np.ndarray
    counts: np.ndarray  #: tokens of each text


def read_tokens(texts: pa.Array, endings: bool = False) -> Tokens:
    """Tokens of each text, A-Z in lower case; their ``ending`` (0 for the end of a text) only on demand."""
    words = split_words(texts, lower=True)
    counts = words.counts + 1
    word, ending = np.full(counts.sum(), END), np.zeros(counts.sum() if endings else 0, np.int32)
    at = np.arange(len(words.hash)) + words.document
    word[at] = words.hash
    if endings:
        ends = words.end - np.isin(words.data[words.end - 1], np.frombuffer(b".,", np.uint8))
        size, last = np.minimum(ends - words.start, 2), np.zeros(len(ends), np.uint64)
        for n in (1, 2):
            last[size == n] = hash_bytes(words.data, ends[size == n] - n, n)
        ending[at] = last % np.uint64(ENDINGS - 1) + np.uint64(1)
    return Tokens(word, np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts), ending, counts)


class WordClasses:
    """Last class of each word, numbered so that neighbours share the classes around them.

    Frequent words stand in the order of their endings and are cut into classes of equally many tokens; a word with more
    tokens than that has its class to itself. All other words are dealt by hash to the classes that remain.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, endings: np.ndarray, rare_tokens: int, levels: int) -> None:
        self.levels, self.size = levels, BRANCHES**levels
        order, known = np.lexsort((words, endings)), int(counts.sum())
        self.first_rare = min(self.size - 1, max(1, self.size * known // (known + rare_tokens + 1))) if known else 0
        middle = np.cumsum(counts[order]) - counts[order] / 2
        place = np.empty(len(words), np.int64)
        place[order] = middle / max(known, 1) * self.first_rare
        by_hash = np.argsort(words)
        self.words, self.place, self.counts = words[by_hash], place[by_hash], counts[by_hash]

    def find(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Last class of each word, whether it is a frequent one, and where its count is then."""
        rare = self.first_rare + np.mod(word.view(np.int64), self.size - self.first_rare)
        if not len(self.words):
            return rare, np.zeros(len(word), bool), np.zeros(len(word), np.int64)
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        cached = self.words[at] == word
        return np.where(cached, self.place[at], rare), cached, at


def contexts(tokens: Tokens, place: np.ndarray, size: int) -> np.ndarray:
    """Hash of each feature of the words before a token; the start of a text counts as zeros before it."""

    def before(values: np.ndarray, n: int) -> np.ndarray:
        moved = np.concatenate([np.zeros(n, np.uint64), values[:-n]])[: len(values)]
        return np.where(tokens.place >= n, moved, np.uint64(0))

    groups = (place // max(1, size // BRANCHES**2) + 1).astype(np.uint64)
    both = before(groups, 1) << np.uint64(16) | before(groups, 2) | np.uint64(1 << 60)
    return np.stack([mix(before(tokens.word, 1) + np.uint64(1)), mix(before(tokens.word, 2) + np.uint64(2)), mix(both)])


class ClassModel:
    """Softmax over the classes within each class.

    A row of ``weights`` has one for each branch. The first rows are shared by hash among the features, each together with
    the class that splits; the last ones belong to the classes themselves, whatever the words before.
    """

    def __init__(self, levels: int, rows: int, weights: np.ndarray | None = None) -> None:
        self.levels, self.rows = levels, rows
        shape = rows + (BRANCHES**levels - 1) // (BRANCHES - 1), BRANCHES
        self.weights = np.zeros(shape, np.float32) if weights is None else weights

    def steps(self, features: np.ndarray, place: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """From the widest class to the last: rows of weights, the branch taken, and the unscaled chances of all branches."""
        shift, first = np.uint64(65 - self.rows.bit_length()), 0
        for level in range(self.levels):
            within = BRANCHES ** (self.levels - level - 1)
            node = first + place // (within * BRANCHES)
            salt = (node.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            rows = [*(((features ^ salt) * np.uint64(0xD1342543DE82EF95)) >> shift).astype(np.int64), self.rows + node]
            scores = self.weights.take(rows[0], axis=0)
            for x in rows[1:]:
                scores += self.weights.take(x, axis=0)
            yield rows, place // within % BRANCHES, np.exp(np.clip(scores, -80, 80, out=scores), out=scores)
            first += BRANCHES**level

    def log_probabilities(self, features: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Log probability of the last class ``place`` of each token."""
        found, at, ones = np.zeros(len(place)), np.arange(len(place)), np.ones(BRANCHES, np.float32)
        for _, branch, chances in self.steps(features, place):
            found += np.log(np.maximum(chances[at, branch], 1e-35) / (chances @ ones))
        return found

    def learn(self, features: np.ndarray, place: np.ndarray, slopes: np.ndarray, uses: np.ndarray, rate: float = 0.6) -> None:
        """One gradient step on the likelihood of the classes.

        ``slopes`` gathers the squared slopes of each row, by which its later steps get shorter (AdaGrad), and ``uses`` its tokens.
        """
        at, ones = np.arange(len(place)), np.ones(BRANCHES, np.float32)
        for rows, branch, gap in self.steps(features, place):
            gap /= -(gap @ ones)[:, None]
            gap[at, branch] += 1
            used, row = np.unique(np.concatenate(rows), return_inverse=True)
            slope = np.stack([np.bincount(row, np.tile(x, len(rows))) for x in gap.T.astype(np.float64)]).astype(np.float32)
            slopes[used] += np.einsum("ij,ij->j", slope, slope)
            uses[used] += np.bincount(row)
            slope *= rate / np.sqrt(slopes[used])
            self.weights[used] = self.weights.take(used, axis=0) + slope.T


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and number ``n`` of every token in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def counted() -> pa.RecordBatch:
            word, ending = (np.concatenate(x) for x in list(zip(*held))[:2])
            word, first, n = np.unique(word, return_index=True, return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending[first]), pa.array(n)], names=["word", "ending", "n"])

        for batch in chunks(batches):
            tokens = read_tokens(batch.column("text"), endings=True)
            held.append((tokens.word, tokens.ending))
            if sum(len(x[0]) for x in held) > 2_000_000:
                yield counted()
        if held:
            yield counted()

    rows = documents.select("text").mapInArrow(count, "word long, ending int, n long")
    return rows.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def frequent_words(vocabulary: DataFrame) -> DataFrame:
    """The words above a count that at most ``CACHED`` words exceed, found from their number at each of some 1,000 levels."""
    level = F.floor(F.log2("n") * 16)
    sizes, least, total = vocabulary.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect(), 1 << 30, 0
    for x in sorted(sizes, key=lambda x: -x["level"]):
        total += x["words"]
        if total > CACHED:
            break
        least = x["level"]
    return vocabulary.where(level >= least)


def fit(documents: DataFrame, classes: WordClasses, n_tokens: int, rounds: int = 2) -> ClassModel:
    """Fit the class model to all ``documents`` by distributed gradient steps.

    Each round takes its own share of the documents. Every task starts from the same weights, follows the gradient over
    its texts, and returns how far it moved. The mean of the moves, each row's weighted by the tokens that used it, starts
    the next round. Tasks are few enough that their moves take less room than the texts.
    """
    model, slices = ClassModel(classes.levels, 1 << int(np.log2(ROWS * max(1, n_tokens) ** 0.5))), 16
    step = min(BATCH, max(256, model.rows // 2))
    tasks = max(1, 6 * n_tokens // (2 * rounds * model.weights.nbytes))
    schema = "slice int, part int, uses binary, move binary"

    def total(group: pa.Table) -> pa.Table:
        uses, move = (np.sum([np.frombuffer(x.as_py(), np.float32) for x in group.column(c)], axis=0, dtype=np.float32).tobytes() for c in ("uses", "move"))
        return pa.table({"slice": group.column("slice")[:1], "part": pa.array([0], pa.int32()), "uses": pa.array([uses], pa.binary()), "move": pa.array([move], pa.binary())})

    for turn in range(rounds):
        start = model.weights

        def follow(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own = ClassModel(model.levels, model.rows, start.copy())
            slopes, uses = np.ones(len(start), np.float32), np.zeros(len(start), np.float32)
            for batch in chunks(batches):
                tokens = read_tokens(batch.column("text"))
                place = classes.find(tokens.word)[0]
                features = contexts(tokens, place, classes.size)
                for at in range(0, len(place), step):
                    own.learn(features[:, at : at + step], place[at : at + step], slopes, uses)
            if uses.any():
                own.weights -= start
                own.weights *= uses[:, None]
                part = TaskContext.get().partitionId() % 64
                for i, (u, m) in enumerate(zip(np.array_split(uses, slices), np.array_split(own.weights, slices))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i], pa.int32()), pa.array([part], pa.int32()), pa.array([u.tobytes()], pa.binary()), pa.array([m.tobytes()], pa.binary())],
                        names=["slice", "part", "uses", "move"],
                    )

        share = documents.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text").coalesce(tasks)
        moves = share.mapInArrow(follow, schema).groupBy("slice", "part").applyInArrow(total, schema).groupBy("slice").applyInArrow(total, schema)
        rows = sorted(moves.collect(), key=lambda x: x["slice"])
        if rows:
            uses, move = (np.concatenate([np.frombuffer(x[c], np.float32) for x in rows]) for c in ("uses", "move"))
            model = ClassModel(model.levels, model.rows, start + move.reshape(start.shape) / np.maximum(uses, 1)[:, None])
    return model


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every whole text, under the model and under plain word counts.

    Both learn from the rows where ``training`` holds. Tokens are the words of a text, A-Z in lower case, and one end.
    Returns the columns of ``documents`` but ``text``, with ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (each token's count plus one, over all tokens, different words and one) and ``score``
    (the model's). Input columns of these names are replaced. A null text is an empty one: its only token is the end.
    Repeated rows are scored, and learned from, as often as they occur.
    """
    documents = documents.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [f for f in documents.schema.fields if f.name != "text"]
    rows = documents.select(F.struct(*[f.name for f in kept]).alias("about") if kept else F.struct(F.lit(0).alias("none")).alias("about"), "text", F.coalesce(training, F.lit(False)).alias("learn"))
    learned = rows.where("learn").select("text")
    vocabulary = materialised(count_words(learned))
    n_train, n_words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = frequent_words(vocabulary).toArrow()
    known, known_counts, endings = (top.column(c).to_numpy() for c in ("word", "n", "ending"))
    levels = max(1, int(np.log(CLASSES * max(1, n_train) ** 0.5) / np.log(BRANCHES)))
    classes = WordClasses(known.view(np.uint64), known_counts, endings, n_train - int(known_counts.sum()), levels)
    model = fit(learned, classes, n_train)

    totals = np.bincount(classes.place, classes.counts + 1.0, classes.size)
    totals[classes.first_rare :] += 1  # for all words that training lacks
    rare_class = F.pmod("word", F.lit(classes.size - classes.first_rare).cast("long"))
    rare_words = vocabulary.where(F.col("n") < int(known_counts.min(initial=1 << 62)))
    for x in rare_words.groupBy(rare_class.alias("place")).agg((F.sum("n") + F.count(F.lit(1))).alias("n")).collect():
        totals[classes.first_rare + x["place"]] += x["n"]
    log_totals, log_counts = np.log10(np.maximum(totals, 1)), np.log10(classes.counts + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            tokens = read_tokens(batch.column("text"))
            place, cached, at = classes.find(tokens.word)
            features, context = contexts(tokens, place, classes.size), -log_totals[place]
            for i in range(0, len(place), BATCH):
                context[i : i + BATCH] += model.log_probabilities(features[:, i : i + BATCH], place[i : i + BATCH]) / np.log(10)
            begins = np.cumsum(tokens.counts) - tokens.counts
            of = lambda values: np.add.reduceat(values, begins)
            out = with_arrays(batch, {
                "n_tokens": pa.array(tokens.counts), "known": pa.array(of(cached * 1)),
                "counts": pa.array(of(np.where(cached, log_counts[at], 0.0) if len(known) else np.zeros(len(at)))),
                "context": pa.array(of(context)), "rare": lists(tokens.word[~cached].view(np.int64), of(~cached * 1), pa.int64()),
            })
            yield out.select(schema.names)

    schema = T.StructType([
        rows.schema["about"], T.StructField("row", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("known", T.LongType()),
        T.StructField("counts", T.DoubleType()), T.StructField("context", T.DoubleType()), T.StructField("rare", T.ArrayType(T.LongType())),
    ])
    scored = materialised(rows.select("about", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(score, schema))
    rare = scored.select("row", F.explode("rare").alias("word")).join(rare_words.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counts"))
    counts = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        *[F.col("about")[f.name].alias(f.name) for f in kept], "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(n_train)).cast("long").alias("train_tokens"),
        (counts - F.col("n_tokens") * float(np.log10(n_train + n_words + 1))).alias("base_score"),
        (counts + F.col("context")).alias("score"),
    )
