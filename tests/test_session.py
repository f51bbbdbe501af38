"""How steps are written to the shared folder."""

from __future__ import annotations

import pyarrow as pa

from vacancylake.session import materialize


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    texts = spark.range(0, 300, 1, 1).selectExpr("repeat('a', 100000) AS text")
    found = materialize(texts.mapInArrow(sizes, "rows bigint, size bigint"), "sizes").collect()
    assert sum(row["rows"] for row in found) == 300
    assert max(row["size"] for row in found) < 4_000_000
