"""Which sets can have a similar one, told apart however much text there is."""

import numpy as np
import pyarrow as pa

from gigstar.llm.near_duplicates import SIMILARITY, _sets
from gigstar.llm.repeat_filter import bits_for, find_repeated
from gigstar.llm.set_filter import PART_BYTES, sets_with_company


def test_only_sets_with_a_similar_one_are_named(spark):
    rng = np.random.default_rng(5)
    words = [[f"w{k}" for k in rng.integers(0, 10**9, 60)] for _ in range(400)]  # made-up texts
    near = [[*text[:-3], "x", "y", "z"] for text in words[:40]]
    texts = [" ".join(text) for text in [*words, *near]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    names = next(_sets(batch))[0]
    for parts in (1, 70):
        named = sets_with_company(docs, (parts - 1) * PART_BYTES, _sets, SIMILARITY)(names)
        assert named[:40].all() and named[400:].all()
        assert not named[40:400].any()


def test_a_filter_for_many_values_tells_more_of_them_apart(spark):
    kept, near, lone = 5 << 60, (7 << 60) + (1 << 35), 7 << 60  # the last two differ after their first 28 bits

    def values(batch):
        for k in batch.column(0).to_pylist():
            yield np.array([[kept, near], [kept, lone]][k], np.uint64)

    found = find_repeated(spark.range(2).coalesce(1), values, leading=bits_for(10**8))
    assert found(np.array([kept, near, lone], np.uint64)).tolist() == [True, False, False]
