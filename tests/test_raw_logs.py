"""Raw JSON log jobs against a brute-force reading of the same lines."""

import datetime as dt
import json
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from chatlens.functions import pii
from chatlens.sources.json_text import with_json_description

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$")


def distinct_lines(root):
    table = pq.read_table(f"{root}/raw_log_lines.parquet").to_pylist()
    copies = Counter((r["source_file"], r["line_no"]) for r in table)
    first = {}
    for r in table:
        first.setdefault((r["source_file"], r["line_no"]), r["value"])
    return first, copies


def parse(value):
    if value is None or value.strip() == "":
        return "blank", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "not_object", None
    return "object", obj


def ts_of(obj):
    v = obj.get("ts")
    if not isinstance(v, str) or not ISO.match(v):
        return None
    text = v if re.search(r"(Z|[+-]\d{2}:\d{2})$", v) else v + "Z"
    try:
        parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def records(root):
    first, _ = distinct_lines(root)
    out = []
    for value in first.values():
        kind, obj = parse(value)
        if kind == "object":
            out.append(obj)
    return out


def test_json_description_follows_python_json(spark):
    # Made-up lines with every kind of odd JSON.
    lines = ['{"a":1,"b":1.5,"c":"x\\u0040é","d":null,"e":{"k": [1, 2],"a":"q"},"f":[1,{"z":1}],"g":true}',
             '{"a":1,"a":"2"}', '{"a":1} x', '{"a":1}] x', '{"a":1},{}', "{'a':1}", "[1]", "3", "null", '"s"', "", " \t",
             None, "{}", '{"e":{"b":1,"b":1.5},"c":"x"}', '{"a":01}', '{"a":1,}', "NaN", '{"a":.5}', '{"a":"x',
             '{"a":null,"a":1}', '{"a":"12","b":"NaN","c":"null","d":"{}","":"1.5"}', f'{{"a":{"12" * 22}}}',
             '{"a":NaN,"b":-Infinity}', '[{"a":1,"a":2}]']
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "number",
             type(None): "null"}
    frame = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    for row in with_json_description(frame, "line", nested=("e",)).collect():
        try:
            value = json.loads(row.line) if (row.line or "").strip() else "blank"
        except ValueError:
            value = "malformed"
        if not isinstance(value, dict):
            assert row.d.kind == (value if value in ("blank", "malformed") else "not_object"), row.line
            continue
        assert row.d.kind == "object" and row.d.types == {k: names[type(v)] for k, v in value.items()}, row.line
        strings = {k: v for k, v in value.items() if isinstance(v, str)}
        assert strings.items() <= row.d["values"].items(), row.line
        if "e" in value:
            assert row.d.e.types == {k: names[type(v)] for k, v in value["e"].items()}, row.line


def _strings(value, path=()):
    """(path, text) of every string inside a parsed JSON value."""
    if isinstance(value, str):
        yield ".".join(path), value
    elif isinstance(value, dict | list):
        items = value.items() if isinstance(value, dict) else (("[]", x) for x in value)
        for key, inside in items:
            yield from _strings(inside, (*path, key))


def _inventory(records):
    expect = {}
    for record in records:
        found = Counter()
        for path, text in _strings(record):
            for name, pattern, ignore_case in pii.DEFAULT_RULES:
                text, n = re.subn(pattern, f"[REDACTED_{name}]", text, flags=re.IGNORECASE if ignore_case else 0)
                found[path, name] += n
        for key, n in found.items():
            if n:
                matches, records_with = expect.get(key, (0, 0))
                expect[key] = (matches + n, records_with + 1)
    return expect
