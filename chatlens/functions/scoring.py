"""Column rules of the chat service: pricing, quality, token estimates,
error naming and failure blame."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that mark an answer preview as doubtful (matched in lower case).
DOUBTFUL_PHRASES = ["hallucination", "made up", "not sure", "unknown"]

# Keyword groups that blame a pipeline stage for a failure, checked in order
# against lower(detail + ' ' + error_type); substrings count.
STAGE_KEYWORDS = [
    ("Retrieval", ["vector", "retriev", "rag", "search", "embed"]),
    ("LLM Call", ["llm", "generat", "model", "token", "api", "openai", "claude", "timeout"]),
    ("Parse", ["parse", "input", "validation", "pii", "schema"]),
    ("Quality Check", ["quality", "score", "heuristic"]),
]

# Pipeline stages in execution order.
STAGES = ["parse", "retrieval", "llm_call", "quality_check", "post_process"]

# Prices in dollars per million tokens, the same for every model.
IN_PRICE_PER_MTOK = 3
OUT_PRICE_PER_MTOK = 15

SLOW_RETRIEVAL_MS = 2000
COST_SPIKE_TOKENS = 200

FALLBACK_DOCUMENT = "No domain document matched. Use general fallback answer."


def doubtful_answer(preview: Column) -> Column:
    """True when the lower-cased preview contains a doubtful phrase."""
    low = F.lower(F.coalesce(preview, F.lit("")))
    cond = F.lit(False)
    for phrase in DOUBTFUL_PHRASES:
        cond = cond | low.contains(phrase)
    return cond


def failed_stage(detail: Column, error_type: Column) -> Column:
    """The first stage whose keyword occurs in the failure text, else the error type."""
    text = F.lower(F.concat(detail, F.lit(" "), error_type))
    out = error_type
    for stage, words in reversed(STAGE_KEYWORDS):
        hit = F.lit(False)
        for word in words:
            hit = hit | text.contains(word)
        out = F.when(hit, F.lit(stage)).otherwise(out)
    return out


def stage_cause(stage: Column) -> Column:
    """Coarse cause of a failure from its blamed stage."""
    return (F.when(stage == "Retrieval", "tool").when(stage == "LLM Call", "model")
            .when(stage == "Parse", "schema").when(stage == "Quality Check", "quality")
            .otherwise("other"))


def normalize_error_type(error_class: Column, error_message: Column) -> Column:
    """Error type as the service reports it: a tool failure or the class name."""
    tool = (error_class == "RuntimeError") & (
        error_message.contains("Vector store timeout") | error_message.contains("tool_fail"))
    return F.when(F.coalesce(tool, F.lit(False)), F.lit("tool_fail")).otherwise(error_class)


def price(tokens_in: Column, tokens_out: Column, in_price=IN_PRICE_PER_MTOK,
          out_price=OUT_PRICE_PER_MTOK) -> Column:
    """Exact cost in dollars, rounded half-even to 6 decimals, as decimal(18,6)."""
    pin = F.lit(Decimal(str(in_price)))
    pout = F.lit(Decimal(str(out_price)))
    micro = tokens_in.cast("decimal(20,0)") * pin + tokens_out.cast("decimal(20,0)") * pout
    return F.bround(micro * F.lit(Decimal("0.000001")), 6).cast("decimal(18,6)")


def estimated_tokens(prompt_chars: Column) -> Column:
    """Input tokens: a quarter of the prompt's characters, at least 20."""
    return F.greatest(F.lit(20).cast("long"),
                      F.floor(prompt_chars.cast("long") / F.lit(4)).cast("long"))


def quality_tenths(message: Column, answer: Column, doc_count: Column) -> Column:
    """Heuristic answer quality in tenths (0..10).

    5, +2 with documents, +1 for an answer over 40 characters, +1 when one
    of the first three words of the message occurs in the answer, -2 when
    the answer carries a redaction marker.
    """
    low_answer = F.lower(answer)
    words = F.filter(F.split(F.lower(message), r"(?U)[\s\x{1c}-\x{1f}]+"), lambda w: w != F.lit(""))
    first3 = F.slice(words, 1, 3)
    overlap = F.exists(first3, lambda w: low_answer.contains(w))
    score = (F.lit(5)
             + F.when(doc_count > 0, 2).otherwise(0)
             + F.when(F.length(answer) > 40, 1).otherwise(0)
             + F.when(F.coalesce(overlap, F.lit(False)), 1).otherwise(0)
             - F.when(answer.contains("[REDACTED"), 2).otherwise(0))
    return F.least(F.greatest(score, F.lit(0)), F.lit(10))
