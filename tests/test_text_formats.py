"""Text fields in forms that only almost follow their format; all inputs are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from headliner.functions.entities import surface_forms
from headliner.functions.text import lower_tokens
from headliner.functions.timeparse import parse_us_time


def _apply(spark, function, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    return [r.out for r in df.select("i", function(F.col("t")).alias("out")).orderBy("i").collect()]


def test_entities_need_a_whole_json_list(spark):
    texts = ['[{"SurfaceForms":["A"]}]', '[{"SurfaceForms":["A"]}] xyz', '[{"SurfaceForms":["A"]},"x",{"SurfaceForms":["B","C"]}]',
             '{"SurfaceForms":["A"]}', "[", "[]", None, '[1],[{"SurfaceForms":["A"]}]']
    assert _apply(spark, surface_forms, texts) == [["A"], [], ["A", "B"], [], [], [], [], []]


def test_times_keep_to_their_form(spark):
    got = _apply(spark, parse_us_time, ["5/4/2026 8:36:59 AM", "5/4/2026 8:36:60 AM", "5/4/2026 8:36:59 AM\n", "5/4/2026 13:00:00 PM"])
    assert got[0] is not None and got[1:] == [None, None, None]


def test_letters_are_lowered_one_by_one(spark):
    assert _apply(spark, lower_tokens, ["ΟΔΟΣ Σ", None]) == [["οδοσ", "σ"], []]
