"""Field splitting of long, quoted and odd lines, against values written by hand."""

from __future__ import annotations

import pytest

from limnos.functions.fields import split_fields

CASES = [
    ("a,b,", ",", ["a", "b", ""]),
    ("", ",", [""]),
    ('"a,""b""",c', ",", ['a,"b"', "c"]),
    ('a|"x|y"|z', "|", ["a", "x|y", "z"]),
    ('a,"x"\r', ",", ["a", "x\r"]),
    ('"x"y\rz,b', ",", ["xy\rz", "b"]),
    ('5" pipe,b', ",", ['5" pipe', "b"]),
    ('"' + "q," * 50_000 + '",z', ",", ["q," * 50_000, "z"]),
    ('"' + '""' * 10_000 + '"\tz', "\t", ['"' * 10_000, "z"]),
]


@pytest.mark.parametrize("by_row", [False, True])
def test_fields(spark, by_row):
    for delimiter in {case[1] for case in CASES}:
        own = [case for case in CASES if case[1] == delimiter]
        lines = spark.createDataFrame([(i, line, d) for i, (line, d, _) in enumerate(own)], "i int, line string, d string")
        found = lines.select("i", split_fields("line", lines.d if by_row else delimiter).alias("fields")).orderBy("i").collect()
        assert [row.fields for row in found] == [fields for _, _, fields in own]
