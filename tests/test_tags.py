"""Parsing of visit tags."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ltvforge.functions.columns import _object_maps, tag_map, tag_objects, typed_tags

# Tags made up for the test.
OBJECTS_ONLY = [
    "[]", "[{}]", '[{"a":1.50,"b":null,"c":true,"e":{"f":[1,2.0]},"g":["q\\"1",3]}]', '[{"a":1,"a":{"b":1}}]',
    ' [ {"a" : 1e5 , "b":-0.0},{"5":5} ] ', '[{"a":"","":"\\n"}]',
]
OTHERS = [
    '[{"a":1},2]', '[{"a":1},null]', '[""]', '"x"', "", '[{"a":1}', '[{"a":1}],[{"b":2}]', "[{'a':1}]",
    '[{"a":"\\u00005"}]', '[{"a":{"b":"\\u0000c"}}]', '[[{"a":1}]]', '[{"a":NaN}]', '[{"a":01}]', None,
]


@pytest.mark.parametrize("texts, whole", [(OBJECTS_ONLY, True), (OTHERS, False)])
def test_arrays_of_objects_are_parsed_in_one_go_with_the_same_tags(spark, texts, whole):
    rows = spark.createDataFrame([(t,) for t in texts], "tags string").select(
        "tags", typed_tags().alias("typed"), F.transform(tag_objects(), tag_map).alias("by_element"),
        _object_maps(F.col("tags")).isNotNull().alias("whole"),
    ).collect()
    for r in rows:
        assert r["typed"] == r["by_element"], r["tags"]
        assert r["whole"] == whole, r["tags"]
