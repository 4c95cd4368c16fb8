"""Report tables whose row selection is a seeded sample: the sampled rows are checked
against a SQL statement of the same items, and the sample against its own rules."""

import pytest

from tests.frames import assert_frames_equal, data_dir, duck_sql
from weekcast.plans import evaluation


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_item_series_matches_sql_for_its_sample(spark, folder):
    path = data_dir(folder)
    got = evaluation.item_series(spark, path).toPandas()
    items = sorted(got["item_id"].unique())
    assert 0 < len(items) <= 10
    quoted = ", ".join("'" + i.replace("'", "''") + "'" for i in items)
    want = duck_sql(path, evaluation.SERIES_OF_ITEMS_SQL.replace("{items}", quoted))
    assert_frames_equal(got, want)


def test_item_series_sample_is_repeatable_and_sized(spark):
    path = data_dir("sf0.001")
    first = evaluation.item_series(spark, path, n=4).select("item_id").distinct().toPandas()
    again = evaluation.item_series(spark.newSession(), path, n=4).select("item_id").distinct().toPandas()
    assert sorted(first["item_id"]) == sorted(again["item_id"])
    assert len(first) == 4
    every = evaluation.item_series(spark, path, n=100_000).select("item_id").distinct().count()
    assert every == duck_sql(path, f"WITH {evaluation.SQL_EVAL_CTE} SELECT count(DISTINCT item_id) AS n FROM e")["n"][0]
