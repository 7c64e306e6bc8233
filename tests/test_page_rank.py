"""PageRank iterations reuse the cached edges without sorting or shuffling them again."""

import re
from unittest.mock import patch

import pytest

from tillhouse.operators import graphs


def test_iterations_do_not_sort_or_shuffle_cached_edges(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ring_edges_df = spark.range(50).selectExpr(
        "id AS source", "(id + 1) % 50 AS target", "1L AS weight"
    )
    original_walk = graphs._walk

    def walk_and_explain(transitions_df, scores_df):
        iteration_df = original_walk(transitions_df, scores_df)
        iteration_df.explain()
        return iteration_df

    with patch.object(graphs, "_walk", walk_and_explain):
        ranks_df = graphs.page_rank(spark.range(50).toDF("node"), ring_edges_df)
    assert [row.score for row in ranks_df.collect()] == pytest.approx([0.02] * 50)
    scan_consumers = re.findall(
        r"(?m)^(.*)\n(?:.*- Filter .*\n)?.*InMemoryTableScan", capsys.readouterr().out
    )
    assert scan_consumers and all("Join" in consumer for consumer in scan_consumers)
