"""Secrets left in texts: candidate strings judged by a random forest."""

from __future__ import annotations

import random
import string

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.session import store
from chatlens.sources.tables import read_table

# A value of 6 or more characters, quoted or unbroken, assigned to a name like "password".
_NAMED = (r"(?<=[=:\s\"'`])(?<=[=:]\s{0,3}[\"'`]?)(?<=(?i:token|secret|passw|pwd|passphrase|credential|auth|api|access"
          r"|private|key)[A-Za-z0-9_-]{0,20}[\"'`]?\s{0,3}[=:]\s{0,3}")
# An unbroken value leaves out punctuation at its end and ends before the next "&name=".
_UNBROKEN = (r"(?=\S{6})(?:[^\s\"'`&,;.)}\]]++|[,;.)}\]]++(?=[^\s\"'`&,;.)}\]])|&(?!\w+=)(?=[^\s\"'`&,;.)}\]]))++")
ASSIGNED_VALUE = (_NAMED + r"\")[^\"\n]{6,}+(?=\")|" + _NAMED + r"')[^'\n]{6,}+(?=')|"
                  + _NAMED + r")(?!(?i:bearer|basic|digest|token)\s)" + _UNBROKEN)
# At least 16 characters of keys and encoded bytes; "=" only pads the end.
CANDIDATE = ASSIGNED_VALUE + r"|(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![^\s\"'`&,;]))?"
CONTEXT_CHARS = 40
MASK = "[SECRET]"
TREES, DEPTH, SEED = 20, 5, 17
# Beside the examples, the forest is fitted on at most this many labelled findings of either
# kind, so that one frequent form does not outweigh the others.
TRAIN_ROWS = 2_000

KEYWORDS = r"(?i)(token|secret|passw|pwd|credential|auth|bearer|api|access|private|key)"
ASSIGNED = r"[=:]\s*[\"'`]?$"
TEST_PATHS = r"(?i)(?<![a-z])(test|example|sample|fixture|mock|dummy)s?(?![a-z])"
# Frequent words and word parts of names, addresses and prose in English, German, French and Spanish,
# longer ones first. Random strings hardly hold any.
DICTIONARY = "|".join(sorted("""
able access account action admin and api app archive auth back base block blog body book button call card
category center change check city class client close code color comment config content control copy count country
data date default design document download edit email ence ent error event example export field file filter font for
form free from function general get group guide head help home http image import index info ing input ion item
java key label language last left level light line link list load local login mail main manager map media member
ment message model module name ness network new next number object office online order page password path
photo plugin point policy post press price product profile project property public query release report request
response result school script search section select server service session set site social source start state
static string style support system table tag template test text that the this time title token tool tion type
update upload url user value version video view web with word work world year
ado con ción das der des die ein est heit keit les lich los nicht para que sch schaft und ung ver wissen
""".split(), key=lambda word: (-len(word), word)))


# Made-up findings that the forest always learns from: text before and after a value.
SECRET_PLACES = (('token = "', '"'), ("API_KEY=", "\n"), ("Authorization: Bearer ", "\n"), ("?api_key=", "&page=2"),
                 ('"client_secret": "', '",'), ("password: ", "\n"), ("use ", " for the upload"), ("", ""))
HARMLESS_PLACES = (("see ", " for more"), ("https://www.site.org/", " "), ("id=", "&page=2"), ('name = "', '"'),
                   ("", "="), ("", ""), ("the key ", " is"), ("access ", "."))
HARMLESS_WORDS = ("internationalisation", "Donaudampfschifffahrt", "responsibilities", "user_name_from_file_2",
                  "main-page-index-2024", "the-best-data-of-2023", "AWS_SECRET_ACCESS_KEY", "2024-01-31T10-15-00",
                  "images/2021/05/river-stone", "Wissenschaftlichkeit", "OAUTH2_CLIENT_SECRET", "release-notes-v12-final")
# Values that follow a name like "password" in prose, forms and code, but are none.
HARMLESS_VALUES = ("required", "string", "optional", "undefined", "remember", "getenv(name)", "os.environ", "nothing",
                   "available", "everything")
EXAMPLE_VALUES = 120


def examples() -> list[tuple[str, str, str, str | None, bool]]:
    """Labelled findings (value, before, after, path, is_secret), the same at every call.

    Secrets are random hex digests, access key ids, and letters with and without digits,
    in every one of ``SECRET_PLACES``, and passwords where a name precedes. Harmless are numbers, words, names and addresses.
    Both kinds also come from test files, so that a path alone decides nothing.
    """
    rng = random.Random(SEED)
    letters = string.ascii_letters

    def drawn(chars: str, n: int) -> str:
        return "".join(rng.choices(chars, k=n))

    found = []
    for i in range(EXAMPLE_VALUES):
        path = "tests" if i % 5 == 0 else None
        secrets = (drawn("0123456789abcdef", rng.choice((32, 40, 64))), "AKIA" + drawn(string.ascii_uppercase + "234567" * (i % 2), 16),
                   drawn(letters + string.digits, rng.randint(16, 44)), drawn(letters, rng.randint(16, 32)))
        harmless = (drawn(string.digits, rng.randint(16, 20)), *rng.sample(HARMLESS_WORDS, 3),
                    rng.choice(HARMLESS_WORDS[:3]).upper())
        found += [(v, *place, path, True) for v in secrets for place in SECRET_PLACES]
        password = (rng.choice(("Tiger", "blue", "Summer", "horse")) + drawn(string.digits, rng.randint(1, 4))
                    + drawn("!&$#%?*", rng.randint(1, 2)) + drawn(letters, rng.randint(0, 6)))
        named = [p for p in SECRET_PLACES if p[0].endswith(("=", ": ", '"'))]
        found += [(v, *place, path, True) for v in (password, drawn(letters + string.digits, 10)) for place in named]
        found += [(rng.choice(HARMLESS_VALUES), *place, path, False) for place in named * 2]
        found += [(v, *place, path, False) for v in harmless for place in HARMLESS_PLACES]
    return found


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every string in the whole texts that might be a secret, with the text around it.

    Returns doc_id, text_key (a hash of the text), path (the document's source),
    occurrence (its number in the text, from 0), value, before and after.
    """
    values = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    around = F.col("around")
    # A name right before a value can be a candidate itself.
    before = F.concat(F.coalesce(F.get("values", F.col("occurrence") - 1), F.lit("")), F.get(around, F.col("occurrence")))
    return (docs.where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", F.col("source").alias("path"), F.xxhash64("text").alias("text_key"),
                    values.alias("values"), F.split("text", CANDIDATE).alias("around"))
            .select("doc_id", "text_key", "path", F.posexplode("values").alias("occurrence", "value"), "around", "values")
            .select("doc_id", "text_key", "path", "occurrence", "value",
                    F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
                    F.left(F.get(around, F.col("occurrence") + 1), F.lit(CONTEXT_CHARS)).alias("after")))


def features() -> dict[str, Column]:
    """What the forest sees of a candidate."""
    value, size = F.col("value"), F.length("value")

    def count(text: str | Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    near = F.element_at(F.split("before", "\n"), -1)
    covered = size - F.length(F.regexp_replace(F.lower(value), DICTIONARY, ""))
    return {
        "size": size.cast("double"),
        "digits": count(value, "[0-9]") / size,
        "transitions": count(value, "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])") / size,
        "dictionary": covered / size,
        "slashes": count(value, "[/_-]") / size,
        "in_address": F.col("before").rlike(r"[/.@?&]$").cast("double"),
        "test_path": F.coalesce(F.col("path").rlike(TEST_PATHS), F.lit(False)).cast("double"),
        "keyword_before": near.rlike(KEYWORDS).cast("double"),
        "assigned": F.col("before").rlike(ASSIGNED).cast("double"),
        "capitals": count(value, "[A-Z]") / size,
        "symbols": count(value, "[^A-Za-z0-9+/_=\\s-]") / size,
        "spaces": count(value, "\\s") / size,
        "names": F.col("after").rlike("^[\"'`]?\\s*[=:]").cast("double"),
        "closed": F.col("after").rlike("^[\"'`]").cast("double"),
    }


def label_clear_cases(candidates: DataFrame) -> DataFrame:
    """Findings that label themselves, with column is_secret.

    Letters and digits mixed at random and assigned to a name such as "token" are a
    secret. Strings of digits only, or mostly of dictionary words, are none unless so
    assigned. Anything between is left to the forest.
    """
    f = features()
    secret = ((f["keyword_before"] == 1) & (f["assigned"] == 1) & (f["transitions"] > 0.15)
              & (f["dictionary"] < 0.3) & (f["test_path"] == 0))
    named = (f["keyword_before"] == 1) & (f["assigned"] == 1)
    harmless = ((f["digits"] == 1) | (f["dictionary"] > 0.5)) & ~named
    return (candidates.withColumn("is_secret", F.when(secret, True).when(harmless, False))
            .where("is_secret is not null"))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The candidates of ``find_candidates`` that the forest takes for secrets, with column score.

    ``labelled`` has earlier findings (value, before, after, path, is_secret) to train on.
    Without it, clear cases among the candidates are used. The forest learns from
    ``examples`` too, so it knows both kinds and judges every candidate. Null and empty
    texts have no candidates.
    """
    candidates = store(find_candidates(docs), "candidates")
    if labelled is None:
        labelled = label_clear_cases(candidates)
    inputs = features()
    order = F.xxhash64("value", "before", "after")
    columns = ["value", "before", "after", "path", "is_secret"]
    known = docs.sparkSession.createDataFrame(
        examples(), "value string, before string, after string, path string, is_secret boolean")
    for kind in (True, False):
        known = known.unionByName(labelled.where(F.col("is_secret") == kind).orderBy(order, "value")
                                  .limit(TRAIN_ROWS).select(*columns))
    known = known.select(F.col("is_secret").cast("double").alias("label"), *[c.alias(n) for n, c in inputs.items()])
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    model = forest.fit(assembler.transform(store(known, "labelled")))
    judged = model.transform(assembler.transform(candidates.withColumns(inputs)))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return judged.where("prediction = 1").withColumn("score", score).select(*candidates.columns, "score")


def mask_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in its text replaced by ``MASK``; n_chars follows the text.

    Only documents with candidates are joined with the findings; all others pass by.
    Other columns may have any names.
    """
    secrets = (scan_secrets(docs, labelled).groupBy("doc_id", "text_key")
               .agg(F.collect_set("occurrence").alias("secrets")))
    suspect = F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False))
    # The document is one column beside the findings, so that no names clash.
    rows = docs.where(suspect).select(F.struct("*").alias("row"))
    text = F.col("row.text")
    masked = F.transform(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), lambda value, i: F.when(
        F.array_contains("secrets", i), MASK).otherwise(value))
    rebuilt = F.array_join(F.flatten(F.transform(F.arrays_zip(
        F.split(text, CANDIDATE).alias("text"), masked.alias("value")), lambda x: F.array(
            x.text, F.coalesce(x.value, F.lit(""))))), "")
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64(text) == F.col("text_key"))
    changed = (rows.join(secrets, same, "left")
               .withColumn("masked", F.when(F.col("secrets").isNull(), text).otherwise(rebuilt)))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return docs.where(~suspect).unionByName(changed.select(*[
        new.get(c, F.col("row")[c]).alias(c) for c in docs.columns]))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: where they stand and a digest, but not the secret itself."""
    found = scan_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", "occurrence", F.length("value").alias("n_chars"),
                        F.sha2("value", 256).alias("value_sha256"), "score")
