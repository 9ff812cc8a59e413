"""N-grams stored as runs, against a plain dictionary."""

import numpy as np
import pytest

from fleetstream.llm.follower_runs import FollowerRuns, context_sums, write_runs, write_values

BITS = 10


@pytest.mark.parametrize("seed", range(4))
def test_lookups_equal_a_dictionary(tmp_path, seed):
    rng = np.random.default_rng(seed)
    # Contexts with gaps between them, one of them with very many followers.
    pairs = {(int(c), int(w)) for c, w in zip(rng.integers(0, 400, 900) * 3, rng.integers(0, 1 << BITS, 900))}
    pairs |= {(30, w) for w in range(0, 1 << BITS, 2)}
    table = {(c << BITS) | w: int(rng.choice([1, 2, 3, 254, 255, 256, 1 << 40])) for c, w in pairs}
    keys = np.array(sorted(table), np.int64)
    parts = []
    for low, high in ((0, 31), (31, 500), (500, 2000)):
        some = keys[(keys >> BITS >= low) & (keys >> BITS < high)]
        counts = np.array([table[k] for k in some.tolist()], np.int64)
        values = *write_values(str(tmp_path), counts), *write_values(str(tmp_path), context_sums(some, counts, BITS))
        parts.append((*write_runs(str(tmp_path), some, BITS), *values))
    runs = FollowerRuns(str(tmp_path), tuple(parts[::-1]), BITS)

    wanted = np.unique(np.concatenate([[-1], keys, rng.integers(0, 1300 << BITS, 3000)]))
    places = runs.find(wanted)
    order = {k: i for i, k in enumerate(keys.tolist())}
    assert places.tolist() == [order.get(k, -1) for k in wanted.tolist()]
    found, counts, followers = runs.look_up(wanted)
    assert found.tolist() == places.tolist()
    assert counts.tolist() == [table.get(k, 0) for k in wanted.tolist()]
    assert runs.keys_at(np.arange(len(keys))).tolist() == keys.tolist()

    for key, sums in zip(wanted.tolist(), followers.T.tolist()):
        same = [n for k, n in table.items() if k >> BITS == key >> BITS]
        assert sums == [sum(same), same.count(1), same.count(2), sum(n > 2 for n in same)]
