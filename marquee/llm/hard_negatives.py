"""Mine hard negatives: rows that score nearly as well as a true match.

Scores are inner products of vectors in fixed-point numbers, so they are
exact and their order never depends on the machine.  They come from a
residue number system: each matrix is taken modulo several small primes, the
residues are multiplied in single precision (exact, as no sum passes 2**24),
and the Chinese remainder theorem puts the signed scores together.

Anchors and rows are dealt out in blocks, and one task scores a block of
anchors against a block of rows.  Of each block only an anchor's best rows
travel on.  A first pass finds each anchor's positives, a second one the
negatives in a window below each positive's score.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored

ANCHORS_EACH = 1024
# Vector components in a block of rows.
COMPONENTS_EACH = 1 << 18
# Components multiplied before residues are taken again.
SLICE = 4096

_NONE = np.iinfo(np.int64).min
_PAIR = "anchor_id long, positive_id long, positive_score long, other long, score long"


@lru_cache
def moduli(size: int, bound: int) -> tuple[int, ...]:
    """Odd primes whose product passes twice ``bound``, and whose residues
    give exact single-precision products of ``size`` components."""
    p, found, product = 2 * int((2 ** 24 / max(1, min(size, SLICE))) ** 0.5), [], 1
    while product <= 2 * bound + 1:
        if p % 2 and all(p % k for k in range(3, int(p ** 0.5) + 1, 2)):
            found.append(p)
            product *= p
        p -= 1
    return tuple(found)


def _central(values: np.ndarray, p: int) -> np.ndarray:
    """Residues from -(p - 1) / 2 to (p - 1) / 2."""
    rest = values % p
    return np.where(rest > p // 2, rest - p, rest)


def exact_products(a: np.ndarray, b: np.ndarray, bound: int) -> np.ndarray:
    """Inner product of every row of ``a`` with every row of ``b`` (64-bit
    integers), none of which is more than ``bound`` from zero."""
    score, product = np.zeros((len(a), len(b)), np.int64), 1
    for p in moduli(a.shape[1], bound):
        left, right = _central(a, p).astype(np.float32), _central(b, p).astype(np.float32)
        rest = sum((left[:, k:k + SLICE] @ right[:, k:k + SLICE].T).astype(np.int64) % p for k in range(0, max(1, a.shape[1]), SLICE))
        # The next digit of the score in the mixed base of all primes so far.
        digit = _central((rest - score % p) * pow(product, -1, p), p)
        with np.errstate(over="ignore"):  # the sum is right modulo 2 ** 64
            score += digit * np.uint64(product % 2 ** 64).astype(np.int64)
        product *= p
    return score


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _best(score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row that are not
    _NONE; of equal ones, those in the first columns."""
    k = min(k, score.shape[1])
    least = np.partition(score, -k, axis=1)[:, -k, None]
    row, column = np.nonzero((score >= least) & (score != _NONE))
    order = np.lexsort([column, -score[row, column], row])
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _scores(anchors: pa.Table, rows: pa.Table, size: int, bound: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    return rows, rows.column("vec_id").to_numpy(), exact_products(_matrix(anchors.column("vector"), size), _matrix(rows.column("vector"), size), bound)


def _table(*columns) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in columns], [c.split(" ")[0] for c in _PAIR.split(", ")])


def _positives(k: int, size: int, bound: int):
    def step(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return _table([], [], [], [], [])
        _, ids, score = _scores(anchors, rows, size, bound)
        own = anchors.column("vec_id").to_numpy()
        score[own[:, None] == ids] = _NONE
        a, r = _best(score, k)
        return _table(own[a], ids[r], score[a, r], ids[r], score[a, r])
    return step


def _negatives(k: int, window: tuple[int, int], size: int, bound: int):
    def step(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return _table([], [], [], [], [])
        rows, ids, score = _scores(anchors, rows, size, bound)
        score[anchors.column("label").to_numpy()[:, None] == rows.column("label").to_numpy()] = _NONE
        own, positives, parts = anchors.column("vec_id").to_numpy(), anchors.column("positives").to_pylist(), []
        for place in range(max(map(len, positives))):
            some = np.array([n for n, p in enumerate(positives) if len(p) > place])
            match, top = (np.array([positives[n][place][f] for n in some], np.int64) for f in ("positive_id", "positive_score"))
            low, high = (np.array(limits, np.int64)[:, None] for limits in
                         ([-(-int(t) * window[0] // 100) for t in top], [int(t) * window[1] // 100 for t in top]))
            a, r = _best(np.where((score[some] >= low) & (score[some] <= high), score[some], _NONE), k)
            parts.append(_table(own[some][a], match[a], top[a], ids[r], score[some][a, r]))
        return pa.concat_tables(parts)
    return step


def _blocks(anchors: DataFrame, rows: DataFrame, by: list[str], step) -> DataFrame:
    """``step`` over every block of anchors with every block of rows that
    share the columns ``by``; both say into how many ``blocks`` the anchors
    and ``parts`` the rows are dealt."""
    every, dealt = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)), lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    a = anchors.withColumn("block", dealt("blocks")).withColumn("part", every("parts")).drop("blocks", "parts")
    r = rows.withColumn("part", dealt("parts")).withColumn("block", every("blocks")).drop("blocks", "parts")
    a = a.toDF(*a.columns)  # anchors are rows too: new columns, so that the two sides are told apart
    return a.groupBy(*by, "block", "part").cogroup(r.groupBy(*by, "block", "part")).applyInArrow(step, _PAIR)


def mine_hard_negatives(embeddings: DataFrame, anchor: str = "vec_id % 50 = 0", positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), steps: int = 256) -> DataFrame:
    """The hardest ``negatives`` for each anchor and each of its positives.

    ``embeddings`` has vec_id, embedding (array of numbers) and label;
    ``anchor`` is the SQL condition on vec_id and label that makes a row an
    anchor.  A component x counts as floor(``steps`` * x).  An anchor's
    positives are the ``positives`` other rows of its label that score
    highest with it; its negatives for one of them are the rows of other
    labels that score highest among those with ``window`` percent of the
    positive's score.  Ties go to the smaller vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Rows without an id or a label, and
    vectors that are null or have null or non-finite components, take no
    part, nor do vectors so long that a score could pass 2 ** 62.  Of rows
    with the same vec_id one counts, the least by label and vector.  Shorter
    vectors are taken to end in zeros.  An anchor without positives, or a
    positive without negatives in the window, has no rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
                .withColumn("vector", F.transform("vector", lambda x: F.floor(x * steps)))
                .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
                .withColumn("squares", squares).where(F.col("squares") < 2.0 ** 62))
    rows = stored(rows, "fixed-point-vectors")
    longest, size = rows.agg(F.max("squares"), F.max(F.size("vector"))).first()
    # The sum of squares is rounded; no score passes the largest one.
    bound, size = int((longest or 0) * (1 + 1e-9)) + 1, size or 1
    rows_each, rows = max(1, COMPONENTS_EACH // max(1, size)), rows.drop("squares")
    anchors = rows.where(F.expr(anchor))

    is_anchor, shares = F.count_if(F.expr(anchor)), lambda n, each: F.greatest(F.lit(1), F.ceil(n / each)).cast("long")
    sizes = [shares(is_anchor, ANCHORS_EACH).alias("blocks"), shares(F.count("*"), rows_each).alias("parts")]
    by_label = rows.groupBy("label").agg(*sizes)
    found = _blocks(anchors.join(by_label, "label"), rows.join(by_label, "label"), ["label"], _positives(positives, size, bound))
    best = lambda *group: Window.partitionBy(*group).orderBy(F.desc("score"), "other")
    found = found.withColumn("place", F.row_number().over(best("anchor_id"))).where(F.col("place") <= positives)
    matched = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    matched = stored(anchors.join(matched, "vec_id"), "anchors")

    overall = {name: F.lit(n) for name, n in rows.agg(*sizes).first().asDict().items()}
    found = _blocks(matched.withColumns(overall), rows.withColumns(overall), [], _negatives(negatives, window, size, bound))
    return (found.withColumn("rank", F.row_number().over(best("anchor_id", "positive_id"))).where(F.col("rank") <= negatives)
                 .select("anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
