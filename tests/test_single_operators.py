"""Single operators over the stored tables and the odd-row tables."""

import pytest

from sparkworks.plans import (cells, cells_sql, manifest, manifest_sql, ratings, ratings_sql, staff, staff_sql,
                              text_index, text_index_sql, traffic, traffic_sql)
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [(module, sql, name) for module, sql, names in [
    (ratings, ratings_sql, ["project_alias", "filter_equals", "filter_in_list", "join_inner", "join_star",
                            "collect_distinct", "order_by", "top_k_rows", "cte_chain"]),
    (staff, staff_sql, ["range_source", "arithmetic_cast", "concat_strings"]),
    (traffic, traffic_sql, ["filter_non_blank", "filter_min_fields", "project_fields", "parse_int"]),
    (text_index, text_index_sql, ["explode_tokens", "tokenize_whitespace", "split_literal", "utf8_roundtrip"]),
    (cells, cells_sql, ["cells_delete"]),
    (manifest, manifest_sql, ["path_qualify"]),
] for name in names]


@pytest.mark.parametrize("module,sql,name", CASES, ids=[c[2] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd_dir"])
def test_matches_reference_sql(spark, request, tables, module, sql, name):
    base = request.getfixturevalue(tables)
    want = duck(base).execute(getattr(sql, f"{name.upper()}_SQL"))
    columns = [d[0] for d in want.description]
    got = getattr(module, f"run_{name}")(spark, base)
    assert sorted(got.columns) == sorted(columns)
    assert_same_rows(spark_rows(got.select(*columns)), duck_rows(duck(base), getattr(sql, f"{name.upper()}_SQL")),
                     ordered=name in ("order_by", "top_k_rows", "cte_chain"))


def test_log_lines_are_placed_and_sorted_by_subscriber(spark, sf0001):
    parts = traffic.run_partition_and_sort(spark, sf0001).rdd.glom().collect()
    keys = [[r.subscriber for r in part] for part in parts]
    assert len(keys) == 2 and all(k == sorted(k) for k in keys) and not set(keys[0]) & set(keys[1])
    assert_same_rows(sorted(tuple(r) for part in parts for r in part), sorted(duck_rows(duck(sf0001), traffic_sql.TRAFFIC_TOTALS_SQL)))
