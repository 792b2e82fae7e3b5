"""Exact ranked search for many query texts at once, scored by dense matrix products.

A query set of any size is searched block by block.  For each block the documents' counts of its terms
are stored once; they also give the document frequencies.  Scoring then multiplies tiles: the impacts of
some documents for a compact vocabulary, the terms that a few queries use, times these queries' term
weights.  All factors are whole numbers.  A vocabulary tile is cut so small that every sum stays below
2^53, where float64 is exact, and sums of different tiles add up as 64-bit integers.  Scores are therefore
exact and ties are real, whatever the order of addition.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.storage import stored

#: Letters and digits of ASCII, and all bytes of other characters, in UTF-8 with small ASCII letters.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")

#: A term's weight and impact times these; the impact of a term stays below the second.
WEIGHT_UNIT, IMPACT_UNIT = 1000, 1_000_000

#: Query text searched in one pass over the documents, and the shape of the tiles.
BLOCK_BYTES = 1 << 18
TILE_QUERIES, TILE_TERMS, TILE_DOCS = 64, 4096, 512

RESULT = "item_id long, rank int, doc_id long, score long"


def terms(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order, ASCII letters in lower case; none for a null."""
    return TERM.findall((text or b"").lower())


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per document ``doc_id``, its number of terms ``size`` and the count of each known term it holds.

    ``terms`` has the places of these terms in ``vocabulary`` and ``counts`` how often each occurs.
    """
    known = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = known.value
        for batch in batches:
            sizes, ends, held, often = [], [0], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                sizes.append(len(found))
                for term, n in Counter(found).items():
                    if (place := places.get(term)) is not None:
                        held.append(place)
                        often.append(n)
                ends.append(len(held))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (held, often)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "counts"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(count, "doc_id long, size long, terms array<int>, counts array<int>")


def exact_parts(weights: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Cut ``weights`` (terms x queries) into row ranges whose products with impacts stay exact in float64.

    A single term that is too heavy is split into several addends.
    """

    def cut(first: int, part: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        if len(part) <= TILE_TERMS and (part.sum(axis=0) <= 2**53 // IMPACT_UNIT).all():
            yield slice(first, first + len(part)), part.astype(np.float64)
        elif len(part) > 1:
            half = len(part) // 2
            yield from cut(first, part[:half])
            yield from cut(first + half, part[half:])
        else:
            yield from cut(first, part // 2)
            yield from cut(first, part - part // 2)

    return cut(0, weights)


def _tiles(queries: list[Counter], weights: np.ndarray) -> list[tuple[int, np.ndarray, list]]:
    """Groups of queries: number of the first, the terms that they use, and weight matrices over these terms."""
    tiles = []
    for first in range(0, len(queries), TILE_QUERIES):
        group = queries[first : first + TILE_QUERIES]
        used = np.unique(np.array([t for q in group for t in q], np.int64))
        if not len(used):
            continue
        matrix = np.zeros((len(used), len(group)), np.int64)
        for i, query in enumerate(group):
            held = np.array(list(query), np.int64)
            matrix[np.searchsorted(used, held), i] = np.array(list(query.values()), np.int64) * weights[held]
        tiles.append((first, used, list(exact_parts(matrix))))
    return tiles


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` columns of each query; rows are query, minus score, id missing, id."""
    rows = rows[:, np.lexsort(rows[::-1])]
    return rows[:, np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0]) < k]


def _search_block(docs: DataFrame, items: list[tuple[int, bytes]], k: int) -> DataFrame:
    spark = docs.sparkSession
    found = [Counter(terms(text)) for _, text in items]
    vocabulary = sorted(set().union(*found))
    place = {term: i for i, term in enumerate(vocabulary)}
    queries = [Counter({place[t]: n for t, n in q.items()}) for q in found]
    counted = stored(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # the block's terms only
        holding[term] = n
    weights = np.array([math.floor(WEIGHT_UNIT * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    shared = spark.sparkContext.broadcast(_tiles(queries, weights))
    ids = [i for i, _ in items]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((4, 0), np.int64)
        for batch in (b.slice(at, TILE_DOCS) for b in batches for at in range(0, b.num_rows, TILE_DOCS)):
            doc_ids, held = batch.column(0), batch.column(2)
            length = np.diff(held.offsets.to_numpy())
            row = np.repeat(np.arange(batch.num_rows), length)
            term, often = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            slowdown = 25 + 75 * batch.column(1).to_numpy() * n_docs // max(n_terms, 1)
            impact = 1_000_000_000 * often // (1000 * often + 8 * slowdown[row])
            for first, used, parts in shared.value:
                at = np.minimum(np.searchsorted(used, term), len(used) - 1)
                matches = used[at] == term
                scores = np.zeros((batch.num_rows, parts[0][1].shape[1]), np.int64)
                for rows, part in parts:
                    inside = matches & (at >= rows.start) & (at < rows.stop)
                    tile = np.zeros((batch.num_rows, len(part)))
                    tile[row[inside], at[inside] - rows.start] = impact[inside]
                    scores += (tile @ part).astype(np.int64)
                least = np.partition(scores, -k, axis=0)[-k] if len(scores) > k else 0
                doc, query = np.nonzero((scores > 0) & (scores >= least))  # ties with the k-th stay
                new = [query + first, -scores[doc, query], doc_ids.is_null().to_numpy(False)[doc], doc_ids.fill_null(0).to_numpy()[doc]]
                best = _best(np.concatenate([best, np.array(new, np.int64)], axis=1), k)
        query, score, missing, doc = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array([ids[q] for q in query], pa.int64()), pa.array(doc, mask=missing.astype(bool)), pa.array(-score)],
            ["query", "item_id", "doc_id", "score"],
        )

    rows = counted.mapInArrow(score, "query long, item_id long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for the text of each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are ignored.  The score
    adds, over the item's terms with repeats, a weight that falls with the number of documents holding the
    term, times an impact that grows with its count in the document and falls with the document's length.
    Only scores above 0 count, and equal ones rank by ascending ``doc_id``, a missing id last.  Null and
    empty texts have no terms and never match.  Repeated items are searched once and repeated documents are
    ranked one by one; items of one id but different texts each get their own ranks.
    """
    spark = docs.sparkSession
    results, block, size = spark.createDataFrame([], RESULT), [], 0
    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    for item_id, text in texts.where("text IS NOT NULL").distinct().toLocalIterator():
        block.append((item_id, bytes(text)))
        size += len(text)
        if size >= BLOCK_BYTES:
            results, block, size = results.union(_search_block(docs, block, k)), [], 0
    return results.union(_search_block(docs, block, k)) if block else results
