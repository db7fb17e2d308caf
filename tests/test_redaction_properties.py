"""Spark redaction agrees with the rules' Unicode regex dialect on random text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.functions import pii

PY_RULES = [(name, re.compile(p, re.IGNORECASE if ci else 0)) for name, p, ci in pii.DEFAULT_RULES]

# Pieces that make the rules fire, miss or overlap: digits of two scripts,
# phone prefixes, separators, e-mail parts, address keywords in both cases,
# Vietnamese letters, combining marks and other white space.
PIECES = ["0", "1", "4", "9", "٣", "+84", " ", "-", ".", "/", "_", "@", "a", "B", "x", "Z",
          "to", "TO", "d.", "P. ", "duong", "Đường", "phố", "quận", "tp hcm", "TP.HCM", "ha noi",
          "khu pho", "ă", "ệ", "́", "\t", " ", "\n", "A1234567", "4111 1111 1111 1111"]

texts = st.lists(st.sampled_from(PIECES), min_size=0, max_size=40).map("".join)


def py_redact(text):
    hits = 0
    for name, rx in PY_RULES:
        text, n = rx.subn(f"[REDACTED_{name}]", text)
        hits += n
    return text, hits


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=50, max_size=200))
def test_redaction_matches_python_rules(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
    df = pii.with_redaction(df, F.col("t"), "r", "h").withColumn("r2", pii.redact(F.col("t")))
    got = {row.i: (row.r, row.h, row.r2) for row in df.collect()}
    for i, text in enumerate(batch):
        want, hits = py_redact(text)
        assert got[i] == (want, hits, want), repr(text)
