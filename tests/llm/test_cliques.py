"""Check consensus-based clique detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np

from ordersight.llm.cliques import find_clique_members
from ordersight.sources.storage import local_table


def collect_member_ids(spark, sets: list[tuple[int, set[int]]]) -> list[int]:
    rows = [
        (i, group, len(shingles), np.array(list(shingles), np.int64).tobytes())
        for i, (group, shingles) in enumerate(sets)
    ]
    sets_df = local_table(
        spark, rows, "set_id long, family long, n_shingles long, shared binary"
    )
    members_df = find_clique_members(
        sets_df, "family", lambda intersection, union: 5 * intersection >= 4 * union
    )
    return sorted(row.set_id for row in members_df.collect())


def test_all_pairs_in_a_clique_meet_the_jaccard_threshold(session):
    rng, sets = random.Random(1), []
    for group in [0, 1] * 150:
        base_shingles = rng.sample(
            range(100 * group, 100 * group + 100), 100 - rng.randint(0, 12)
        )
        sets.append(
            (group, {*base_shingles, *rng.sample(range(-50, 0), rng.randint(0, 12))})
        )
    members = [sets[set_id] for set_id in collect_member_ids(session, sets)]
    assert 50 < len(members) < 250 and {group for group, _ in members} == {0, 1}
    for (group, a), (other_group, b) in combinations(members, 2):
        assert group != other_group or 5 * len(a & b) >= 4 * len(a | b)


def test_bound_is_tight_and_disjoint_sets_form_no_clique(session):
    def make_set_with_gap(start: int, size: int) -> set[int]:
        return set(range(100)) - set(range(start, start + size))

    sets = [
        (0, make_set_with_gap(0, 10)),
        (0, make_set_with_gap(10, 10)),
        (0, make_set_with_gap(20, 11)),
        (1, {1}),
        (1, {2}),
    ]
    assert collect_member_ids(session, sets) == [0, 1]
