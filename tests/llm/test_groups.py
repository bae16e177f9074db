"""Group values reach their rows alike, whether the table of groups is sent to them or joined by key."""

import pytest
from pyspark.sql import functions as F

from cinelift.llm.groups import with_group_value


@pytest.mark.parametrize("max_sent", [0, 100])
def test_every_row_gets_the_value_of_its_group(spark, max_sent):
    rows = spark.createDataFrame([(i, [None, "a", "b", ""][i % 4], "x" if i % 3 else None) for i in range(60)] + [(60, "new", "x")], "n int, lang string, source string")
    groups = rows.where("n < 60").select("lang", "source").distinct().withColumn("value", F.concat_ws("/", F.coalesce("lang", F.lit("-")), F.coalesce("source", F.lit("-"))))
    got = with_group_value(rows, groups, ["lang", "source"], "value", F.lit(1), by="n", max_sent=max_sent).collect()
    assert len(got) == 61
    for r in got:
        own = f"{'-' if r.lang is None else r.lang}/{'-' if r.source is None else r.source}"
        assert r.value == (None if r.n == 60 else own)
