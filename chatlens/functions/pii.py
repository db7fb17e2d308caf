"""Redaction of personal data in text columns.

Rules are applied in order, each to the output of the previous one; every
leftmost non-overlapping match becomes ``[REDACTED_<NAME>]``. Patterns are
written in the usual Unicode regex dialect (``\\w``, ``\\d``, ``\\s`` and
``\\b`` match any script) and translated to explicit Unicode classes so that
Java's engine gives the same matches. The result is redacted text, not
anonymised data: the default rules have known misses and over-matches
(``090 123 4567`` is kept, the word "to" counts as an address keyword).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The service's six redaction rules, in the order they run:
# (name, pattern, case-insensitive).
DEFAULT_RULES: list[tuple[str, str, bool]] = [
    ("EMAIL", r"[\w.-]+@[\w.-]+\.\w+", False),
    ("PHONE_VN", r"(?:\+84|0)[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{3,4}", False),
    ("CCCD", r"\b\d{12}\b", False),
    ("CREDIT_CARD", r"\b\d{4}[- ]?\d{4}[- ]?\d{4}[- ]?\d{4}\b", False),
    ("PASSPORT", r"\b[A-Z][0-9]{7}\b", False),
    ("VN_ADDRESS",
     r"\b(?:\d{1,4}[\w/-]*\s+)?(?:duong|d\.\s*|pho|p\.\s*|ngo|hem|to|ap|khu pho|quan|huyen"
     r"|phuong|xa|tp\.?\s*hcm|ha noi|da nang|can tho|phố|đường|ngõ|hẻm|quận|huyện|phường|xã"
     r"|thành phố)\b", True),
]

# Default rules that need a decimal digit. They cannot match a text without
# one, and a replacement marker adds none, so such texts skip them.
DIGIT_RULES = {"PHONE_VN", "CCCD", "CREDIT_CARD", "PASSPORT"}

_WORD = r"\p{L}\p{N}_"
_W = f"[{_WORD}]"
_S = r"[\s\x{1c}-\x{1f}]"

# The same six rules written for Java's engine. Each word boundary of the
# rules above borders a digit or a letter on one side, so it is spelled as
# a one-sided look-around, which is much cheaper than a general boundary.
# The address keywords that end in '.' and spaces need a word character
# next; the others need a non-word character next.
JAVA_DEFAULT_RULES: list[tuple[str, str]] = [
    ("EMAIL", r"(?U)[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+"),
    ("PHONE_VN", r"(?U)(?:\+84|0)[ .-]?\p{Nd}{3}[ .-]?\p{Nd}{3}[ .-]?\p{Nd}{3,4}"),
    ("CCCD", rf"(?U)(?<!{_W})\p{{Nd}}{{12}}(?!{_W})"),
    ("CREDIT_CARD", rf"(?U)(?<!{_W})\p{{Nd}}{{4}}[- ]?\p{{Nd}}{{4}}[- ]?\p{{Nd}}{{4}}[- ]?\p{{Nd}}{{4}}(?!{_W})"),
    ("PASSPORT", rf"(?U)(?<!{_W})[A-Z][0-9]{{7}}(?!{_W})"),
    ("VN_ADDRESS",
     rf"(?iU)(?<!{_W})(?:\p{{Nd}}{{1,4}}[\p{{L}}\p{{N}}_/-]*{_S}+)?"
     rf"(?:(?:duong|pho|ngo|hem|to|ap|khu pho|quan|huyen|phuong|xa|tp\.?{_S}*hcm|ha noi|da nang|can tho"
     rf"|phố|đường|ngõ|hẻm|quận|huyện|phường|xã|thành phố)(?!{_W})|[dp]\.{_S}*(?={_W}))"),
]
SPACE = r"\s\x{1c}-\x{1f}"
_BOUNDARY = f"(?:(?<=[{_WORD}])(?![{_WORD}])|(?<![{_WORD}])(?=[{_WORD}]))"


def java_unicode_regex(pattern: str, ignore_case: bool = False) -> str:
    """Spell ``\\w``, ``\\d``, ``\\s`` and ``\\b`` as explicit Unicode classes."""
    out = []
    in_class = False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt == "w":
                out.append(_WORD if in_class else f"[{_WORD}]")
            elif nxt == "d":
                out.append(r"\p{Nd}")
            elif nxt == "s":
                out.append(SPACE if in_class else f"[{SPACE}]")
            elif nxt == "b" and not in_class:
                out.append(_BOUNDARY)
            else:
                out.append(pattern[i:i + 2])
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(ch)
        i += 1
    # (?U) makes \s and case folding Unicode-aware in Java.
    prefix = "(?iU)" if ignore_case else "(?U)"
    return prefix + "".join(out)


def compile_rules(rules: Sequence[tuple] | None = None) -> list[tuple[str, str]]:
    """(name, Java pattern) pairs for rules given as (name, pattern[, ignore_case])."""
    if rules is None:
        return list(JAVA_DEFAULT_RULES)
    compiled = []
    for rule in rules:
        name, pattern = rule[0], rule[1]
        ignore_case = bool(rule[2]) if len(rule) > 2 else False
        compiled.append((name, java_unicode_regex(pattern, ignore_case)))
    return compiled


def has_digit(text: Column) -> Column:
    """True when ``text`` holds any decimal digit, as the rules' ``\\p{Nd}`` sees it."""
    return text.rlike(r"\p{Nd}")


def _chain(text: Column, compiled: list[tuple[str, str]]) -> Column:
    out = text
    for i, (name, pattern) in enumerate(compiled):
        replaced = F.regexp_replace(out, F.lit(pattern), F.lit(f"[REDACTED_{name}]"))
        if i == 0 and name == "EMAIL":
            # An e-mail needs an '@'; skipping other texts avoids the rule's
            # slow backtracking on long unbroken words.
            replaced = F.when(out.contains("@"), replaced).otherwise(out)
        out = replaced
    return out


def redact(text: Column, rules: Sequence[tuple] | None = None) -> Column:
    """``text`` with every rule's matches replaced by ``[REDACTED_<NAME>]``.

    Each rule reads the previous rule's output exactly once, so the
    expression stays linear in the number of rules. With the default rules
    a text without digits takes a shorter chain that leaves out the rules
    that need digits; the result is the same.
    """
    compiled = compile_rules(rules)
    full = _chain(text, compiled)
    if rules is not None:
        return full
    without_digits = _chain(text, [r for r in compiled if r[0] not in DIGIT_RULES])
    return F.when(has_digit(text), full).otherwise(without_digits)


def _with_rule_steps(df: DataFrame, text: Column, rules: Sequence[tuple] | None) -> tuple[DataFrame, dict[str, Column]]:
    """Add the text after every rule, the last as ``_redacted``, and count each rule's replacements.

    Every rule's output is its own column, so each regex runs once per row;
    matches are counted only where a rule changed the text.
    """
    compiled = compile_rules(rules)
    step, counts = "_redact_0", {}
    df = df.withColumn(step, text).withColumn("_redact_digits", has_digit(F.col(step)))
    for i, (name, pattern) in enumerate(compiled, start=1):
        prev, step = step, f"_redact_{i}"
        replaced = F.regexp_replace(F.col(prev), F.lit(pattern), F.lit(f"[REDACTED_{name}]"))
        if i == 1 and name == "EMAIL":
            replaced = F.when(F.col(prev).contains("@"), replaced).otherwise(F.col(prev))
        elif rules is None and name in DIGIT_RULES:
            replaced = F.when(F.col("_redact_digits"), replaced).otherwise(F.col(prev))
        df = df.withColumn(step, replaced)
        df = df.withColumn(f"_hits_{i}", F.when(F.col(step) != F.col(prev), F.regexp_count(F.col(prev), F.lit(pattern)))
                           .otherwise(F.lit(0)))
        counts[name] = F.coalesce(F.col(f"_hits_{i}"), F.lit(0))
    return df.withColumn("_redacted", F.col(step)), counts


def with_redaction(df: DataFrame, text: Column, out_col: str, hits_col: str,
                   rules: Sequence[tuple] | None = None) -> DataFrame:
    """Add the redacted text and the number of replacements made."""
    steps, counts = _with_rule_steps(df, text, rules)
    total = sum(counts.values(), F.lit(0))
    return steps.select(*[c for c in df.columns if c not in (out_col, hits_col)],
                        F.col("_redacted").alias(out_col), total.cast("int").alias(hits_col))


def rule_matches(df: DataFrame, text: Column, rules: Sequence[tuple] | None = None) -> DataFrame:
    """One row for each row of ``df`` and rule that matches its text: ``rule`` and ``matches``."""
    steps, counts = _with_rule_steps(df, text, rules)
    found = F.array(*[F.struct(F.lit(name).alias("rule"), n.cast("long").alias("matches")) for name, n in counts.items()])
    return (steps.select(*df.columns, F.explode(F.filter(found, lambda x: x["matches"] > 0)).alias("_found"))
            .select(*df.columns, "_found.*"))


def strip_unicode(text: Column) -> Column:
    """Remove leading and trailing white space of any script."""
    return F.regexp_replace(text, F.lit(f"(?U)^[{SPACE}]+|[{SPACE}]+$"), F.lit(""))


def safe_preview(text: Column, max_len: int = 80, rules: Sequence[tuple] | None = None) -> Column:
    """Redacted, stripped, one-line preview of at most ``max_len`` characters.

    '...' is appended only when the text was cut.
    """
    flat = F.replace(strip_unicode(redact(text, rules)), F.lit("\n"), F.lit(" "))
    # One replacement reads the redacted text once; a condition on its length would redact again.
    return F.regexp_replace(flat, F.lit(f"(?s)^(.{{{max_len}}}).+$"), F.lit("$1..."))


def pseudonym(user_id: Column, digits: int = 12) -> Column:
    """First ``digits`` hex digits of the unsalted SHA-256 of the UTF-8 id."""
    return F.substring(F.sha2(user_id, 256), 1, digits)
