import time

import numpy as np
import pyarrow as pa

from reqlake.llm.graph import connected_components


def test_links_that_differ_each_time_they_are_computed(spark):
    """Chains of ten nodes, whose members are linked by another spanning tree in every run."""

    def linked(batches):
        rng = np.random.default_rng(time.time_ns())
        for batch in batches:
            a, b = [], []
            for chain in batch.column("id").to_pylist():
                nodes = rng.permutation(10) + 10 * chain
                a += nodes[:-1].tolist()
                b += nodes[1:].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    found = connected_components(spark.range(50).mapInArrow(linked, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == [(i, i - i % 10) for i in range(500)]
