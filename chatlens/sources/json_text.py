"""Describing JSON text with Spark functions, under ordinary JSON rules.

Spark's JSON reader alone is too lenient for log audits: it accepts single quotes and
text after the end, and cannot tell an absent key from a null one. Here each text is
wrapped in an array before a marker object: only one complete JSON value leaves exactly
two elements. NaN and Infinity are read as numbers, and the last of repeated keys wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.session import new_subdir

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
END = "end of text"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _last_of_each_key(pairs: Column) -> Column:
    """A map from entries in which keys may repeat."""
    def without_repeats(keys: Column) -> Column:
        last = F.filter(pairs, lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), last).otherwise(pairs)

    return F.map_from_entries(_once(F.transform(pairs, lambda e: e["key"]), without_repeats))


def _json_type(text: Column, schema: Column) -> Column:
    """The JSON type of a value, from its text and its schema as a variant.

    A record without variants (one that repeats a key in a nested object) has no schema;
    there the text alone must do, so a string that reads like a number counts as one.
    """
    number = F.when(text.rlike(r"^-?[0-9]+$"), "integer").otherwise("number")
    looks = (F.when(text.isNull(), "null").when(text.isin("true", "false"), "boolean")
             .when(text.rlike(r'^(-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?|"NaN"|"-?Infinity")$'), number)
             .when(text.rlike(r"(?s)^\{.*\}$"), "object").when(text.rlike(r"(?s)^\[.*\]$"), "array")
             .otherwise("string"))
    return (F.when(schema.isNull(), looks).when(schema == "STRING", "string").when(schema == "VOID", "null")
            .when(schema == "BOOLEAN", "boolean").when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array").otherwise(number))


def _level(texts: Column, variants: Column) -> Column:
    """Maps of key to JSON type and key to value text, from the same object read in both ways."""
    schemas = F.coalesce(F.transform(F.map_values(variants), F.schema_of_variant),
                         F.transform(F.map_keys(texts), lambda k: F.lit(None).cast("string")))

    def typed(entry: Column, schema: Column) -> Column:
        kind = _once(schema, lambda s: _json_type(entry["value"], s))
        return F.struct(entry["key"].alias("key"), F.struct(kind.alias("type"), entry["value"].alias("text")).alias("value"))

    def maps(of_key: Column) -> Column:
        # NaN and Infinity come in quotes, which are no part of the number.
        return F.struct(
            F.transform_values(of_key, lambda k, v: v["type"]).alias("types"),
            F.transform_values(of_key, lambda k, v: F.when(v["type"] == "number", F.btrim(v["text"], F.lit('"')))
                               .otherwise(v["text"])).alias("values"))

    entries = F.zip_with(F.map_entries(texts), schemas, typed)
    return _once(_once(entries, _last_of_each_key), maps)


def _as_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` through a generator, so that later filters use it and do not repeat its work."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_json_description(df: DataFrame, column: str, name: str = "d", nested: tuple[str, ...] = (),
                          escaped: bool = False) -> DataFrame:
    """Add struct ``name`` describing the JSON text in ``column``.

    It holds kind (blank, malformed, not_object or object), types and values
    (map<string,string> of the top-level keys), a struct of the same two maps for each
    key of ``nested`` that has an object, and, if asked for, escaped: the text written
    anew with non-ASCII characters as \\uXXXX.
    """
    wrapped = F.concat(F.lit("["), F.col(column), F.lit(f',{{"{END}":0}}]'))
    read = lambda kind: F.from_json(wrapped, f"array<{kind}>", STRICT)
    parsed = _as_column(df, "_json", F.struct(
        read("map<string,string>").alias("texts"), read("map<string,variant>").alias("variants")))
    texts, variants = (F.get(F.col(f"_json.{c}"), F.lit(0)) for c in ("texts", "variants"))
    whole = (F.when(F.col("_json.texts").isNotNull(), (F.size("_json.texts") == 2)
                    & F.map_contains_key(F.get("_json.texts", F.lit(1)), F.lit(END)))
             .otherwise(_once(read("string"), lambda parts: (F.size(parts) == 2) & F.get(parts, F.lit(1)).contains(END))))
    kind = (F.when(F.col(column).isNull() | ~F.col(column).rlike(r"(?U)[^\s\x1C-\x1F]"), "blank")
            .when(~F.coalesce(whole, F.lit(False)), "malformed")
            .when(texts.isNull(), "not_object").otherwise("object"))
    top = _as_column(parsed.withColumn("_kind", kind), "_top", F.when(F.col("_kind") == "object", _level(texts, variants)))
    parts = [F.col("_kind").alias("kind"), F.col("_top.types").alias("types"), F.col("_top.values").alias("values")]
    for key in nested:
        inner = F.when(F.try_element_at("_top.types", F.lit(key)) == "object", F.try_element_at("_top.values", F.lit(key)))
        parts.append(_level(F.from_json(inner, "map<string,string>", STRICT),
                            F.from_json(inner, "map<string,variant>", STRICT)).alias(key))
    if escaped:
        ascii_only = {"writeNonAsciiCharacterAsCodePoint": "true"}
        parts.append(F.coalesce(F.to_json(variants, ascii_only), F.to_json("_top.values", ascii_only)).alias("escaped"))
    return _as_column(top, name, F.struct(*parts)).drop("_json", "_kind", "_top")


REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def _children(value: Column, path: Column) -> Column:
    """Path and value of everything directly inside a JSON object or list."""
    def named(name: Column) -> Column:
        return F.when(path == "", name).otherwise(F.concat(path, F.lit("."), name))

    fields = F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
                         lambda e: F.struct(named(e["key"]).alias("path"), e["value"].alias("value")))
    items = F.transform(F.try_variant_get(value, "$", "array<variant>"),
                        lambda x: F.struct(named(F.lit("[]")).alias("path"), x.alias("value")))
    return F.coalesce(fields, items)


def string_values(texts: DataFrame, column: str) -> DataFrame:
    """Every string in the JSON objects and lists of ``column``, at any depth.

    Returns the other columns of ``texts`` with path (keys joined by full stops, "[]" for
    a list's elements) and text. Of repeated keys the last counts. Texts that are not
    JSON have none. One pass opens one level of all records; what it finds is stored, so
    only objects and lists go on to the next pass.
    """
    spark, folder = texts.sparkSession, new_subdir(texts.sparkSession, "json-levels")
    others = [c for c in texts.columns if c != column]
    whole = F.get(F.from_json(F.concat(F.lit("["), F.col(column), F.lit("]")), "array<variant>", STRICT), F.lit(0))
    level, depth = texts.select(*others, F.lit("").alias("path"), whole.alias("value")), 0
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        while True:
            inside = level.select(*others, F.explode(_children(F.col("value"), F.col("path"))).alias("_child"))
            typed = _as_column(inside, "_type", F.schema_of_variant("_child.value"))
            is_text = F.col("_type") == "STRING"
            found = typed.where(is_text | F.col("_type").startswith("OBJECT") | F.col("_type").startswith("ARRAY")).select(
                *others, "_child.path", F.when(is_text, F.try_variant_get("_child.value", "$", "string")).alias("text"),
                F.when(~is_text, F.col("_child.value")).alias("value"))
            found.write.parquet(f"{folder}/depth={depth}")
            level = spark.read.schema(found.schema).parquet(f"{folder}/depth={depth}").where("value is not null")
            if level.isEmpty():
                return (spark.read.schema(found.schema).parquet(folder).where("text is not null")
                        .select(*others, "path", "text"))
            depth += 1
    finally:
        spark.conf.set(REPEATED_KEYS, before)
