"""The line parser against a plain-Python reading of the delivered-line
format, on generated lines full of odd fields."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee.sources.lines import classify_lines, parse_movie_lines

FIELDS = ["year", "length", "title", "subject", "actor", "actress", "director",
          "popularity", "awards"]
NUMERIC = {"year", "length", "popularity"}
CONTROL = "".join(chr(c) for c in range(0x21))

number_text = st.sampled_from(
    ["1960", " 1960", "1960 ", "-5", "+7", "007", "7.5", "n/a", "1e2", "", "2147483647",
     "2147483648", "-2147483648", "99999999999", "1960s", "\t12\t", "Year", "INT"])
text = st.sampled_from(["Dawn", " Ann ", "", " ", '"Solo', "Yes", "yes", "N/A", " Bo",
                        "T\tx", "\ufeffYear"])


@st.composite
def lines(draw):
    n = draw(st.sampled_from([9, 9, 9, 3, 10, 1]))
    fields = [draw(number_text) if FIELDS[i % 9] in NUMERIC else draw(text) for i in range(n)]
    line = ";".join(fields)
    return line + draw(st.sampled_from(["", "", "\r"]))


def expected(line: str):
    body = line[:-1] if line.endswith("\r") else line
    fields = body.split(";")
    first = fields[0][1:] if fields[0].startswith("\ufeff") else fields[0]
    if body.strip(CONTROL) == "" or first in ("Year", "INT"):
        return None
    out = []
    for i, name in enumerate(FIELDS):
        raw = fields[i] if i < len(fields) and fields[i] != "" else None
        if name in NUMERIC and raw is not None:
            t = raw.strip(CONTROL)
            raw = int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31 else None
        out.append(raw)
    return tuple(out)


@settings(max_examples=15, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines(), min_size=1, max_size=40))
def test_parser_matches_plain_python(spark, batch):
    rows = [("f", i, line) for i, line in enumerate(batch)]
    df = spark.createDataFrame(rows, "file_path string, byte_offset bigint, line string")
    got = {r.byte_offset: tuple(r[f] for f in FIELDS)
           for r in parse_movie_lines(df, keep=["byte_offset"]).collect()}
    want = {i: expected(line) for i, line in enumerate(batch) if expected(line) is not None}
    assert got == want
    classes = {r.byte_offset: r.line_class for r in classify_lines(df).collect()}
    for i, line in enumerate(batch):
        if expected(line) is None:
            assert classes[i] in ("blank", "metadata")
        else:
            assert classes[i] in ("wellformed", "malformed")
