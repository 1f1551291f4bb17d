"""Results must not depend on how the input is partitioned."""

import pytest

from sparkworks.plans import cells, manifest, ratings, text_index, traffic
from sparkworks.sources import tables
from tests.compare import assert_same_rows, spark_rows

CASES = [
    (ratings.run_top_rated_titles, True),
    (ratings.run_user_top_items, True),
    (ratings.run_top_user_favourites_avg, False),
    (traffic.run_traffic_top_subscribers, True),
    (text_index.run_top_words, True),
    (cells.run_cells_apply_mutations, False),
    (manifest.run_listing_current, False),
]


@pytest.mark.parametrize("job,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_answer_on_1_and_13_partitions(spark, sf001, monkeypatch, job, ordered):
    real = tables.read_table

    def reading(parts):
        def read(spark_, base, name):
            return real(spark_, base, name).repartition(parts)
        return read

    results = []
    for parts in (1, 13):
        for module in (ratings, traffic, text_index, cells, manifest):
            monkeypatch.setattr(module, "read_table", reading(parts))
        results.append(spark_rows(job(spark, sf001)))
    assert_same_rows(results[0], results[1], ordered=ordered)
