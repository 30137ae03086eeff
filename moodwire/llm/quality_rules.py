"""Rule-based quality filtering with a ledger of failures.

Each text is measured once and every rule is evaluated once; the failed rules are stored as the
bits of one integer, beside the measurements. A policy is a named set of rules, so a verdict, a
stricter policy or the effect of leaving one rule out needs only the stored bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.llm.common import per_text, words

SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")

# Name and failing condition over the measurements; a rule's bit is its place in this list.
# New rules go to the end, so that stored ledgers keep their meaning.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > 2 * n_words"),
    ("repeated_lines", "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    ("capitals", "10 * n_capitals > 4 * word_chars"),
)

BASE_POLICY = ("few_words", "repeated_windows")
POLICIES = {
    "base-1": BASE_POLICY,
    "standard-1": tuple(name for name, _ in RULES),
    # Short documents stay: for corpora in which a short text is a complete one.
    "any-length-1": tuple(name for name, _ in RULES if name != "few_words"),
}


def _repeated_window_words(tokens: list[bytes]) -> int:
    """Words in any 3-word window that occurs twice or more in the text."""
    if len(tokens) < 4:
        return 0
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in tokens), np.int64, len(tokens))
    pairs = np.unique(codes[:-2] * len(number) + codes[1:-1], return_inverse=True)[1]
    _, window, times = np.unique(pairs * len(number) + codes[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(tokens), bool)
    for shift in range(3):
        covered[shift:len(tokens) - 2 + shift] |= again
    return int(covered.sum())


def measure(text: bytes) -> dict[str, int]:
    """The measurements of one text (UTF-8 bytes), over all of it."""
    tokens = words(text)
    joined = b"".join(tokens)
    lines = [line for line in text.split(b"\n") if line.strip()]
    written = joined.decode("utf-8", "replace")
    return {
        "n_words": len(tokens), "word_chars": len(written),
        "n_symbols": len(joined) - len(joined.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": _repeated_window_words(tokens),
        "n_lines": len(lines), "n_capitals": sum(map(str.isupper, written)),
    }


def bits(rules: tuple[str, ...]) -> int:
    """The bitmask of a set of rules."""
    places = {name: i for i, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in rules)


def measured(column: str = "text") -> Column:
    """The measurements of each whole text as a struct; null and empty texts measure 0 throughout."""
    kind = pa.struct([(m, pa.int64()) for m in MEASURES])
    return per_text(measure, "struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">", kind, column)


def failures(prefix: str = "") -> Column:
    """Bits of the failed rules, from measurement columns in scope (``prefix`` names their struct)."""
    out = F.lit(0).cast("long")
    for i, (_, condition) in enumerate(RULES):
        for m in sorted(MEASURES, key=len, reverse=True) if prefix else ():
            condition = condition.replace(m, f"{prefix}.{m}")
        out = out.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(0).cast("long"))
    return out


def passes(policy: str, failed: str | Column = "failed_rules") -> Column:
    """Whether a document passes a policy, from its stored bits alone."""
    return (F.col(failed) if isinstance(failed, str) else failed).bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements and failed_rules of every document (one row per input row)."""
    rows = docs.select("doc_id", measured().alias("m")).select("doc_id", "m.*")
    return rows.withColumn("failed_rules", failures())


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and documents that only it rejects.

    Aggregates the stored bits: first to one row per distinct mask (at most 2^rules), then per rule.
    """
    mask = bits(POLICIES[policy])
    masks = rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed")).count()
    rules = F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(bits((n,))).cast("long").alias("bit")) for n in POLICIES[policy]))
    each = masks.select("failed", "count", F.inline(rules))
    hit = each["failed"].bitwiseAND(each["bit"]) != 0
    return each.groupBy("rule").agg(
        F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("rejected_by_it_alone"))


def keep_passing(docs: DataFrame, policy: str = "standard-1") -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    name = "_measured_for_policy"
    kept = docs.withColumn(name, measured()).where(passes(policy, failures(name)))
    return kept.drop(name)
