"""Document probabilities under a subword unigram model, summed over all segmentations.

The pieces come from an existing subword vocabulary; their weights are counts over the training
documents.  A word's probability is the sum over every way to split it into pieces, by the forward
recursion over its lattice in log space.  A document's is the product over its words and one end.

Words repeat, so each distinct word is scored once.  Scores of words that make up one in ``FREQUENT`` tokens
or more, of which there can only be so many, travel with the tasks; the rest meet their documents in
an equi-join on the word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.storage import stored

FREQUENT = 1 << 20
#: Distinct words that a counting task holds before it passes their counts on.
COUNTED = 1_000_000
SPACE = "▁"
END_PIECE = 2


def _processor(vocabulary_file: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=vocabulary_file)


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """``word, count``: lower-cased (A-Z) words of ``docs`` with their count in training documents, maybe 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def flushed() -> Iterator[pa.RecordBatch]:
            for learns, found in counts.items():
                numbers = found.values() if learns else [0] * len(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.binary()), pa.array(list(numbers), pa.int64())], ["word", "count"]
                )
                found.clear()

        for batch in batches:
            for text, learns in zip(batch.column(0), batch.column(1), strict=True):
                counts[learns.as_py()].update((text.as_py() or b"").lower().split())
                if len(counts[True]) + len(counts[False]) > COUNTED:
                    yield from flushed()
        yield from flushed()

    texts = docs.select(F.col("text").cast("binary"), F.coalesce(training, F.lit(True)).alias("learns"))
    return texts.mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def piece_weights(words: DataFrame, documents: int, vocabulary_file: str) -> np.ndarray:
    """Natural log weight of every vocabulary piece; the end piece counts once per training document.

    Each word adds its count to the pieces of the vocabulary's own segmentation.  One is added to
    every piece, so no text is impossible.
    """

    def used(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        processor = _processor(vocabulary_file)
        totals = np.zeros(processor.vocab_size(), np.int64)
        for frame in frames:
            pieces = processor.encode([w.decode() for w in frame.word], num_threads=1)
            sizes = [len(p) for p in pieces]
            np.add.at(totals, np.concatenate([np.array(p, int) for p in pieces]), np.repeat(frame["count"], sizes))
        seen = np.flatnonzero(totals)
        yield pd.DataFrame({"piece": seen, "uses": totals[seen]})

    uses = words.where("count > 0").mapInPandas(used, "piece long, uses long")
    counts = np.ones(_processor(vocabulary_file).vocab_size())
    for row in uses.groupBy("piece").agg(F.sum("uses").alias("uses")).collect():  # at most the vocabulary
        counts[row.piece] += row.uses
    counts[END_PIECE] += documents
    return np.log(counts / counts.sum())


class Lattice:
    """Marginal probability of words under weighted pieces."""

    def __init__(self, vocabulary_file: str, weights: np.ndarray):
        processor = _processor(vocabulary_file)
        self.bytes = {}
        self.pieces: dict[str, float | None] = {}  # None: only the start of longer pieces
        for i, weight in enumerate(weights.tolist()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = weight
            elif not processor.is_control(i) and not processor.is_unknown(i):
                self.pieces[piece] = weight
        for piece in list(self.pieces):
            for size in range(1, len(piece)):
                self.pieces.setdefault(piece[:size], None)

    def log_probability(self, word: str) -> float:
        """Log of the summed probability of all segmentations; a character without a piece is spelt in bytes."""
        text, get = SPACE + word, self.pieces.get
        reaching: list[list[float]] = [[] for _ in range(len(text) + 1)]
        reaching[0].append(0.0)
        for start in range(len(text)):
            terms = reaching[start]
            so_far = terms[0] if len(terms) == 1 else _log_sum(terms)
            for end in range(start + 1, len(text) + 1):
                weight = get(text[start:end], 0)
                if weight == 0:
                    break
                if weight is not None:
                    reaching[end].append(so_far + weight)
            if get(text[start]) is None:
                reaching[start + 1].append(so_far + sum(self.bytes[b] for b in text[start].encode()))
            reaching[start] = []
        return _log_sum(reaching[-1])


def _log_sum(terms: list[float]) -> float:
    most = max(terms)
    return most + math.log(sum(math.exp(t - most) for t in terms))


def score_documents(docs: DataFrame, held_out: Column, vocabulary_file: str) -> DataFrame:
    """Log10 probability of every document's text, learned from those not ``held_out``.

    Returns per row ``doc_id, held_out, n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (words as units, add-0.1 smoothing) and ``score``
    (the lattice model).  Null text counts as empty and a null ``held_out`` as training.  Repeated
    rows are scored one by one, and count as often in training; other columns are ignored.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(held_out, F.lit(False))
    documents = docs.where(~held_out).count()
    counts = stored(word_counts(docs, ~held_out), "word-counts")
    weights = piece_weights(counts, documents, vocabulary_file)
    sums = counts.agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    tokens, distinct = (sums[0] or 0) + documents, sums[1] + (documents > 0)
    base = lambda count: math.log10((count + 0.1) / (tokens + 0.1 * (distinct + 1)))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(vocabulary_file, weights)
        for frame in frames:
            yield pd.DataFrame(
                {
                    "word": frame.word,
                    "count": frame["count"],
                    "score": [lattice.log_probability(w.decode()) / math.log(10) for w in frame.word],
                }
            )

    words = stored(counts.mapInPandas(scored, "word binary, count long, score double"), "word-scores")
    common = words.where(F.col("count") >= max(1, tokens / FREQUENT)).collect()  # so at most FREQUENT words
    frequent = spark.sparkContext.broadcast({bytes(w): (c > 0, base(c), s) for w, c, s in common})
    end = (int(documents > 0), base(documents), float(weights[END_PIECE]) / math.log(10))
    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, word binary, times long"
    arrow = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
        + [("base", pa.float64()), ("score", pa.float64()), ("word", pa.binary()), ("times", pa.int64())]
    )

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums over frequent words for each document, and a row for each of its other words."""
        known = frequent.value
        for batch in batches:
            summaries, owners, others, times = [], [], [], []
            for row, doc_id, held, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                n_tokens, (n_known, base_sum, score_sum) = 1, end
                for word, n in Counter((text or b"").lower().split()).items():
                    n_tokens += n
                    if word in known:
                        seen, a, b = known[word]
                        n_known += seen * n
                        base_sum += a * n
                        score_sum += b * n
                    else:
                        owners.append(row)
                        others.append(word)
                        times.append(n)
                # No word holds a space, so this key matches none and spreads the rows over partitions.
                summaries.append((row, doc_id, held, n_tokens, n_known, base_sum, score_sum, b" %d" % row, 0))
            if summaries:
                columns = zip(*summaries, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)
            for at in range(0, len(owners), 100_000):
                part = slice(at, at + 100_000)
                given = {"row": owners[part], "word": others[part], "times": times[part]}
                size = len(given["row"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(given[f.name], f.type) if f.name in given else pa.nulls(size, f.type) for f in arrow], schema=arrow
                )

    parts = docs.select(
        F.monotonically_increasing_id(), F.col("doc_id").cast("long"), held_out, F.col("text").cast("binary")
    ).mapInArrow(split, schema)
    word_base = F.log10((F.col("count") + 0.1) / F.lit(tokens + 0.1 * (distinct + 1)))
    plus = lambda own, other: F.sum(F.coalesce(own, F.lit(0)) + F.coalesce(other * F.col("times"), F.lit(0)))
    return (
        parts.join(words.select("word", "count", F.col("score").alias("word_score")), "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.sum("n_tokens").alias("n_tokens"),
            plus(F.col("n_known"), (F.col("count") > 0).cast("long")).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            plus(F.col("base"), word_base).alias("base_score"),
            plus(F.col("score"), F.col("word_score")).alias("score"),
        )
        .drop("row")
    )
