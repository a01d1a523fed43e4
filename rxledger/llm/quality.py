"""Quality rules that are cheap to fail first.

Every rule is a condition that good text meets.  A document is kept when it meets
all of them, so their order changes only the cost: once a rule fails, the rest are
not evaluated.  The order comes from a sample, where each rule is timed and its
rejections are counted; rules that reject most for their cost come first.
"""

from __future__ import annotations

from functools import reduce
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.session import ensure_checkpoint_dir

#: Words as runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WHITE_SPACE = " \t\n\x0b\f\r"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Rows, about, on which rules are timed; only their order depends on it.
SAMPLE_ROWS = 2000
SAMPLE_SEED = 42


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in three-word windows found at least twice, from ``windows`` in order.

    Sorted with their positions, equal windows are neighbours.  Each position of a
    repeated window covers three words, less what the next one covers again.  Only
    texts with a repeated window are sorted.  Every step is a column of its own,
    for an expression used twice within another would be evaluated twice.
    """
    n = F.size("windows")
    placed = F.sort_array(F.arrays_zip("windows", F.sequence(F.lit(0), n - 1).alias("at")))
    rows = rows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < n, placed))
    neighbours = F.zip_with(F.slice("placed", 1, n - 1), F.slice("placed", 2, n - 1), lambda a, b: F.when(
        a["windows"] == b["windows"], F.array(a["at"], b["at"])))
    rows = rows.withColumn("repeated", F.when(F.col("placed").isNotNull(), F.sort_array(F.array_distinct(
        F.flatten(F.array_compact(neighbours))))))
    gaps = F.zip_with(F.slice("repeated", 2, F.size("repeated")), F.slice("repeated", 1, F.size("repeated") - 1),
                      lambda b, a: F.least(b - a, F.lit(3)))
    covered = F.aggregate(gaps, F.lit(3), lambda total, gap: total + gap)
    return rows.withColumn("n_repeat_words", F.when(F.col("repeated").isNotNull(), covered).otherwise(0).cast("long"))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts on which rules are built, one row a document, with the text.

    (id_col, text, n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words).  A null text counts as empty; ``n_lines`` are the lines with a
    word, ``n_dup_lines`` those equal to an earlier one.  Windows of words are
    compared within a text by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(F.col(id_col), text.alias("text")).select(
        "*", F.split(F.translate("text", WHITE_SPACE, " " * len(WHITE_SPACE)), " ").alias("parts"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    words = parts.select(id_col, "text", "lines", F.array_remove("parts", "").alias("words"),
                         (F.length("text") - F.size("parts") + 1).cast("long").alias("word_chars"))
    starts = F.sequence(F.lit(0), F.size("words") - 3)
    windows = words.withColumn("windows", F.when(F.size("words") >= 3, F.transform(
        starts, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(3)]))))
    return _with_repeated_words(windows).select(
        id_col, "text", F.size("words").cast("long").alias("n_words"), "word_chars",
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words")


def base_failed() -> Column:
    """Too short, or mostly made of repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def default_rules() -> dict[str, Column]:
    """Conditions on ``measures`` that running text in any alphabetic language meets."""
    capitals = F.regexp_count("text", F.lit(r"\p{Lu}"))
    other_signs = F.length(F.regexp_replace("text", r"[\p{L}\p{M}\x20\x09-\x0D]+", ""))
    return {
        "word_length": F.col("word_chars").between(2 * F.col("n_words"), 20 * F.col("n_words")),
        "few_symbols": 10 * F.col("n_symbols") <= F.col("n_words"),
        "few_repeated_lines": 2 * F.col("n_dup_lines") <= F.col("n_lines"),
        "mostly_lower_case": 2 * capitals <= F.col("word_chars"),
        "mostly_letters": 10 * other_signs <= 4 * F.col("word_chars"),
    }


def cascade_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules, those with most rejections for their time on the sample first."""
    def seconds(column: Column) -> tuple[float, int]:
        began = perf_counter()
        rejected = sample.agg(F.count_if(~column)).first()[0]
        return perf_counter() - began, rejected

    idle = min(seconds(F.lit(True))[0] for _ in range(2))
    worth = {}
    for name, rule in rules.items():
        took, rejected = seconds(rule)
        worth[name] = rejected / max(took - idle, 1e-3)
    return sorted(rules, key=lambda name: (-worth[name], name))


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: dict[str, Column] | None = None,
            sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``measures`` of every document without its text, ``base_failed`` and ``kept``.

    ``rules`` maps names to conditions on the columns of ``measures``; a condition
    that comes out null fails.  Documents that fail the base conditions are not
    tried against the rules.  A null or blank text fails for want of words.
    Repeated rows and ties get equal results.  Other columns are not read, so their
    names can't clash.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rules = {name: F.coalesce(rule, F.lit(False)) for name, rule in (rules or default_rules()).items()}
    part = min(1.0, sample_rows / max(docs.count(), 1))
    sample = measures(docs.sample(part, seed=SAMPLE_SEED), id_col, text_col).checkpoint()
    verdict = reduce(lambda passed, name: F.when(passed, rules[name]).otherwise(False),
                     cascade_order(sample, rules), ~base_failed())
    return measures(docs, id_col, text_col).withColumn("base_failed", base_failed()).withColumn(
        "kept", verdict).drop("text", "n_lines")
