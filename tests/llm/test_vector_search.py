"""Vector search against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from topupwatch.llm.vector_search import top_inner_products


def test_top_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = rng.integers(-9, 9, (900, 6))
    rows[5:40] = rows[5]                                   # ties
    data = [(i, v.tolist()) for i, v in enumerate(rows)]
    extra = [(900, None), (901, [1, None, 2]), data[3], (None, [1])]
    df = spark.createDataFrame(data + extra, "vec_id long, vector array<long>")
    got = {tuple(r) for r in top_inner_products(df, F.col("vec_id") % 50 == 0).collect()}
    want = set()
    for i in range(0, 900, 50):
        scores = rows @ rows[i]
        best = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:5]
        want |= {(i, n, int(j), int(scores[j])) for n, j in enumerate(best, 1)}
    assert got == want
    assert top_inner_products(df.limit(0), F.lit(True)).count() == 0
    assert top_inner_products(df.where("vec_id < 2"), F.lit(True)).count() == 2
