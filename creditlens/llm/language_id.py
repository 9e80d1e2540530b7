"""Language of documents, from a conditional random field that labels their words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.words import Words, chunks, hash_bytes, mix, split_words, with_arrays

#: Features are hashed into so many rows of weights.
FEATURES = 1 << 17
#: Words in a chain. Longer texts are labelled in several chains.
CHAIN = 64
#: Words that stay together when passages are mixed for training, so that the model sees languages change.
SPAN = 16


def word_features(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of some words, and the number of features of each.

    The word itself (the lexicon), its first and last two to four bytes, and its sequences of two and three bytes.
    """
    start, end = words.start[which], words.end[which]
    size, found = end - start, [(np.arange(len(which)), words.hash[which])]
    for n in (2, 3, 4):
        long = np.flatnonzero(size >= n)
        found.append((long, hash_bytes(words.data, start[long], n) + np.uint64(1)))
        found.append((long, hash_bytes(words.data, end[long] - n, n) + np.uint64(2)))
    for n in (2, 3):
        count = np.maximum(size - n + 1, 0)
        owner = np.repeat(np.arange(len(which)), count)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        found.append((owner, hash_bytes(words.data, start[owner] + place, n)))
    owner, hashes = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(owner, kind="stable")
    return (mix(hashes[order]) % np.uint64(FEATURES)).astype(np.int64), np.bincount(owner, minlength=len(which))


def chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Chain and place of each word, where documents have ``counts`` words, and the number of chains."""
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    of_document = -(-counts // CHAIN)
    return np.repeat(np.cumsum(of_document) - of_document, counts) + place // CHAIN, place % CHAIN, int(of_document.sum())


def forward_backward(scores: np.ndarray, held: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every place (chain, place, label), and the expected number of each label pair.

    ``held`` marks the places that have a word; they come first in each chain.
    """
    n, length, labels = scores.shape
    emit = np.exp(scores - scores.max(2, keepdims=True))
    step = np.exp(transitions)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (back[:, t + 1] * emit[:, t + 1]) @ step.T
        back[:, t] = np.where(held[:, t + 1, None], now / now.sum(1, keepdims=True), 1.0)
    posterior = ahead * back
    posterior /= posterior.sum(2, keepdims=True)
    right = back[:, 1:] * emit[:, 1:]
    scale = np.einsum("nta,ab,ntb->nt", ahead[:, :-1], step, right)
    pairs = np.einsum("nta,ntb,nt->ab", ahead[:, :-1], right, held[:, 1:] / scale) * step
    return posterior, pairs


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def posteriors(self, words: Words) -> np.ndarray:
        """Probability of each label for each word."""
        _, which, same = np.unique(words.hash, return_index=True, return_inverse=True)
        features, counts = word_features(words, which)
        scores = np.add.reduceat(self.weights[features], np.cumsum(counts) - counts, axis=0)[same]
        chain, place, n = chains(words.counts)
        held, grid = np.zeros((n, CHAIN), bool), np.zeros((n, CHAIN, len(self.labels)), np.float32)
        held[chain, place], grid[chain, place] = True, scores
        return forward_backward(grid, held, self.transitions)[0][chain, place]


def fit(passages: list[str], languages: list[str], epochs: int = 8, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Train on passages of one language each.

    Spans of the passages are mixed into chains in which the language changes, and the likelihood of the labels is raised
    by gradient steps with a rate for each weight (AdaGrad).
    """
    labels = sorted(set(languages))
    words = split_words(pa.array(passages, pa.string()), letters=True)
    truth = np.array([labels.index(x) for x in languages])[words.document]
    random = np.random.default_rng(seed)
    weights, transitions = np.zeros((FEATURES, len(labels)), np.float32), np.zeros((len(labels), len(labels)))
    seen, seen_pairs = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    features, counts = word_features(words, np.arange(len(words.hash)))
    begins = np.cumsum(counts) - counts
    spans = np.resize(np.arange(len(words.hash)), max(CHAIN, len(words.hash)) // SPAN * SPAN).reshape(-1, SPAN)
    for _ in range(epochs):
        random.shuffle(spans)
        mixed = spans[: len(spans) * SPAN // CHAIN * CHAIN // SPAN].reshape(-1, CHAIN)
        for grid in np.array_split(mixed, -(-len(mixed) // 64)):
            flat = grid.ravel()
            n = counts[flat]
            used = features[np.repeat(begins[flat] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            scores = np.add.reduceat(weights[used], np.cumsum(n) - n, axis=0).reshape(*grid.shape, -1)
            posterior, expected = forward_backward(scores, np.ones(grid.shape, bool), transitions)
            gap = -posterior.reshape(len(flat), -1)
            gap[np.arange(len(flat)), truth[flat]] += 1
            rows, where = np.unique(used, return_inverse=True)
            spread = np.repeat(gap, n, axis=0)
            slope = np.stack([np.bincount(where, spread[:, i], len(rows)) for i in range(len(labels))], axis=1).astype(np.float32)
            seen[rows] += slope**2
            weights[rows] += rate * slope / np.sqrt(seen[rows])
            labelled = truth[grid]
            slope = -expected
            np.add.at(slope, (labelled[:, :-1], labelled[:, 1:]), 1)
            seen_pairs += slope**2
            transitions += rate * slope / np.sqrt(seen_pairs)
    return LanguageModel(labels, weights, transitions)


def training_passages(documents: DataFrame, per_language: int = 150, characters: int = 2000) -> tuple[list[str], list[str]]:
    """About ``per_language`` passages of each ``lang``, of at most ``characters``, from places drawn by a hash.

    This bounds what reaches the driver, whatever the size of the corpus and of its texts.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    shares = {x["lang"]: min(1.0, 1.2 * per_language / x["n"]) for x in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not shares:
        return [], []
    share = F.element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) / 1_000_003
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.lit(1), F.char_length("text") - characters)).cast("int") + 1
    rows = usable.where(draw < share).select("lang", F.substr("text", begin, F.lit(characters)).alias("passage")).orderBy("lang", "passage").collect()
    return [x["passage"] for x in rows], [x["lang"] for x in rows]


def identify_languages(documents: DataFrame, training: Column, per_language: int = 150) -> DataFrame:
    """Predict the language of every whole text.

    The model learns from the rows where ``training`` holds and ``lang`` is known, from a bounded number of passages
    (``training_passages``). It then labels each word of every text; the document takes the label with the largest sum
    (``lang_pred``), and ``score`` is that label's share, 0 to 1.

    A text without a letter, or null, is ``und`` with a score of 0, and so is every text where nothing could be learned.
    Other columns pass through; those named ``lang_pred`` or ``score`` are replaced. ``lang`` and ``doc_id`` have no part
    in a prediction.
    """
    documents = documents.drop("lang_pred", "score")
    passages, languages = training_passages(documents.where(training), per_language)
    model = fit(passages, languages) if passages else None

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"), letters=True)
            names, scores = ["und"] * len(batch), np.zeros(len(batch))
            if model is not None and len(words.hash):
                total = np.concatenate([np.zeros((1, len(model.labels))), np.cumsum(model.posteriors(words), axis=0, dtype=float)])
                sums = total[words.first[1:]] - total[words.first[:-1]]
                plain = np.concatenate([[0], np.cumsum((words.data >= 97) & (words.data < 123))])
                edges = np.append(words.start, len(words.data))
                letters = plain[edges[words.first[1:]]] - plain[edges[words.first[:-1]]]
                for i in np.flatnonzero(words.counts):
                    if letters[i] or any(map(str.isalpha, batch.column("text")[int(i)].as_py())):
                        best = int(sums[i].argmax())
                        names[i], scores[i] = model.labels[best], min(1.0, sums[i, best] / words.counts[i])
            yield with_arrays(batch, {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    schema = T.StructType([*documents.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(label, schema)
