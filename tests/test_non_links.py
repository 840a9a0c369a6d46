"""Test vectorised non-edge sampling against a row-by-row reference."""

import pytest
from pyspark.sql.functions import lit

from chainsift.functions.draws import random_int
from chainsift.learning.sampling import sample_non_edges_by_epoch
from tests import brute_force
from tests.support import make_graph, job_stages


@pytest.mark.parametrize("draws_per_part", [60, 10_000])
def test_selects_first_valid_samples_with_bounded_job_count(
    spark, monkeypatch, draws_per_part
):
    monkeypatch.setattr(
        "chainsift.learning.non_links._MOST_DRAWS_PER_PART", draws_per_part
    )
    graph = make_graph(
        spark, brute_force.generate_random_edges(wallets=25, count=100, seed=3)
    )
    edge_counts = {
        (row.src, row.dst): row.multiplicity for row in graph.links.collect()
    }
    endpoint_columns = [
        random_int(graph.size, 7, lit(3), "id", lit(endpoint))
        for endpoint in ("src", "dst")
    ]
    candidate_pairs = dict.fromkeys(
        map(tuple, spark.range(1000).select(*endpoint_columns).collect())
    )
    valid_samples = [
        (3, src, dst)
        for src, dst in candidate_pairs
        if src != dst and (src, dst) not in edge_counts
    ]
    with job_stages(spark) as jobs:
        samples_df = sample_non_edges_by_epoch(graph, range(3, 4), 7)
    assert sorted(samples_df.collect()) == sorted(
        valid_samples[: sum(edge_counts.values())]
    )
    assert len(jobs) <= 6
