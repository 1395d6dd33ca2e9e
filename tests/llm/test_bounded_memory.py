"""What a task of the near-duplicate join hands on at a time."""

import numpy as np
import pyarrow as pa

from registrar.llm import jaccard_join


class Rows:
    """Stands for a DataFrame and keeps the function that its tasks would run."""

    def mapInArrow(self, function, schema):
        return function


def test_shingle_sets_are_handed_on_in_small_batches(monkeypatch):
    monkeypatch.setattr(jaccard_join, "BATCH_HASHES", 1000, raising=False)
    made_up = [" ".join(f"w{i}x{j}" for j in range(300)) for i in range(20)] + [None, "", made_up_copy := "a b c d e f g", made_up_copy]
    texts = pa.record_batch({"id": pa.array(range(24), pa.int64()), "text": pa.array(made_up)})
    batches = list(jaccard_join._hashed(Rows(), 5, 80)(iter([texts])))
    assert max(batch.nbytes for batch in batches) < 8_000
    whole = pa.Table.from_batches(batches)
    assert whole["id"].to_pylist() == list(range(24))
    assert whole["n_shingles"].to_pylist() == [296] * 20 + [0, 0, 3, 3]
    assert [x is None for x in whole["cuts"].to_pylist()] == [False] * 20 + [True, True, False, True]
    assert whole["node"].null_count == 2 and len(np.unique(whole["node"].drop_null().to_numpy())) == 21
