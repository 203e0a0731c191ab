"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was measured
and a bitmask of the rules that failed.  A policy is a version name with the
rules it enforces, so a new policy, or the effect of leaving a rule out, is a
matter of bit operations on the ledger and never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# A word followed by itself.
STUTTER = r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)[\x20\x09-\x0D]+\1(?![^\x20\x09-\x0D])"

# Words in a window; a window found twice makes its words repeated.
WINDOW_WORDS = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_exclamations", "n_stutters"]


def _rules() -> dict[str, Column]:
    """The rules in the order of their bits.  New rules go to the end."""
    words = F.col("n_words")
    return {
        "few_words": words < 20,
        "repeated_words": 100 * F.col("n_repeat_words") > 30 * words,
        "symbols": 100 * F.col("n_symbols") > 30 * words,
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
        "word_length": (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words),
        "exclamations": 100 * F.col("n_exclamations") > 30 * words,
        "stutters": 100 * F.col("n_stutters") > 20 * words,
    }


RULE_NAMES = ["few_words", "repeated_words", "symbols", "repeated_lines", "word_length",
              "exclamations", "stutters"]
BASE_RULES = ["few_words", "repeated_words"]

POLICIES = {"base": BASE_RULES, "strict": RULE_NAMES}
CURRENT_POLICY = "strict"


def rule_mask(rules: list[str]) -> int:
    return sum(1 << RULE_NAMES.index(rule) for rule in rules)


def _measured(rows: DataFrame, carried: str) -> DataFrame:
    """``carried`` and the measures of column ``text``, step by step: a step reads
    what the one before computed more than once, so each is computed once."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = rows.select(
        carried, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(STUTTER)).cast("long").alias("n_stutters"),
        (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long")
        .alias("n_exclamations"))
    counted = split.select(
        carried, "n_symbols", "n_exclamations", "n_stutters",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= WINDOW_WORDS, F.transform(
            F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)),
            lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS)))).alias("windows"))
    kept = [c for c in counted.columns if c != "windows"]
    # Most texts repeat no window; only the others sort theirs to find which.
    ordered = counted.select(*kept, F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda window, i: F.struct(
            window.alias("window"), i.alias("place"))))).alias("ordered"))
    same = lambda entry, i: F.get("ordered", i)["window"] == entry["window"]
    repeated = ordered.select(*kept, F.when(F.col("ordered").isNotNull(), F.sort_array(F.transform(
        F.filter("ordered", lambda entry, i: F.coalesce(same(entry, i - 1), F.lit(False))
                 | F.coalesce(same(entry, i + 1), F.lit(False))),
        lambda entry: entry["place"]))).alias("places"))
    # A repeated window adds the words that the repeated window before it did not cover.
    covered = F.aggregate(
        "places", F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words")),
        lambda sums, place: F.struct(place.alias("last"), (sums["words"] + F.least(
            F.lit(WINDOW_WORDS), place - sums["last"])).alias("words")),
        lambda sums: sums["words"].cast("long"))
    return repeated.select(*kept, F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def rule_ledger(docs: DataFrame, carried: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id`` (or the column ``carried`` instead), all
    measures and ``failures``, the bitmask of failed rules.

    Words are runs of characters other than ASCII white space.  Null and empty
    texts have no words and fail as too short.  Repeated rows get a row each, and
    other columns are ignored.
    """
    measured = _measured(docs.select(carried, "text"), carried)
    bits = [F.when(fails, F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, fails in enumerate(_rules().values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.select(carried, *MEASURES, failures.alias("failures"))


def fails_policy(rules: list[str]) -> Column:
    """Whether a row of the ledger fails any of ``rules``."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(rules))) != 0


def ablations(ledger: DataFrame, policies: dict[str, list[str]] | None = None) -> DataFrame:
    """What each rule does in each policy: ``policy``, ``rule``, ``n_failed``, and
    ``n_only_this``, the documents that the policy would keep without the rule.

    Documents are first counted by bitmask, of which there are at most two to the
    number of rules.
    """
    masks = ledger.groupBy("failures").agg(F.count(F.lit(1)).alias("n"))
    wanted = [(policy, rule, rule_mask([rule]), rule_mask(rules))
              for policy, rules in (policies or POLICIES).items() for rule in rules]
    enforced = F.explode(F.array(*[F.struct(
        F.lit(policy).alias("policy"), F.lit(rule).alias("rule"), F.lit(bit).cast("long").alias("bit"),
        F.lit(mask).cast("long").alias("mask")) for policy, rule, bit, mask in wanted]))
    counted = masks.select("failures", "n", enforced.alias("p")).select("failures", "n", "p.*")
    failed = F.col("failures").bitwiseAND(F.col("bit")) != 0
    only = F.col("failures").bitwiseAND(F.col("mask")) == F.col("bit")
    return counted.groupBy("policy", "rule").agg(
        F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(only, F.col("n"))), F.lit(0)).alias("n_only_this"))
