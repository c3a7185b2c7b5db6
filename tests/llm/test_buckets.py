import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stockwright.llm import buckets
from stockwright.llm.linkage import LINKS_PER_TASK, find_components
from tests.tables import tuples


def test_each_cross_family_pair_appears_in_exactly_one_bounded_tile(table, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(0)
    families = [rng.choice([1, 1, 1, 1, 2, None]) for _ in range(120)]
    bucket_members = {
        0: range(120),
        1: range(5),
        2: [7],
        3: [n for n in range(120) if families[n] == 1],
    }
    rows = [
        (bucket, n, families[n])
        for bucket, members in bucket_members.items()
        for n in members
    ]
    candidates_df = buckets.filter_candidate_buckets(
        table(rows, "bucket long, member long, family long")
    )
    tiled_df = buckets.assign_tiles(candidates_df, block_rows=8)

    def emit_pairs(batch, offsets):
        ids = batch["member"].to_numpy()
        for left, right in buckets.iter_tile_pairs(batch, offsets):
            low, high = np.sort([ids[left], ids[right]], axis=0)
            yield pa.record_batch(
                {"bucket": batch["bucket"].take(left), "low": low, "high": high}
            )

    assert tuples(
        buckets.map_tiles(tiled_df, emit_pairs, "bucket long, low long, high long")
    ) == [
        (bucket, low, high)
        for bucket, members in bucket_members.items()
        for low, high in combinations(members, 2)
        if families[low] is None or families[low] != families[high]
    ]
    assert max(tuples(tiled_df.groupBy(buckets.TILE_KEY).count(), "count")) < (32,)


@pytest.mark.parametrize("task_links", [40, 1000])
def test_connected_components_are_independent_of_task_size(
    table, configure, task_links
):
    configure({LINKS_PER_TASK.key: task_links})
    nodes = random.Random(0).sample(range(-50, 50), 100)
    chains = [nodes[:70], nodes[70:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    components_df = find_components(table(edges, "one long, other long"))
    assert tuples(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )
