"""Quality rules whose cutoffs keep false rejections under a proven limit.

Each text is measured once: words, symbols, repeated lines and repeated eight-word runs. A rule
rejects a text when one measure, as a share of the text, reaches a cutoff. Cutoffs are chosen per
stratum (language, say) from a fixed ladder: on labelled good documents the exact binomial
test must show that the rule rejects at most its part of ``max_false``, at a significance divided by the
number of rules and strata. A ladder is climbed from its most lenient cutoff and left at the first that fails, and
tests in a fixed order need no correction among themselves. So with probability ``1 - error`` every chosen
cutoff keeps its promise at once. The strictest cutoff reached is taken; a stratum with too few
labels to prove anything gets no rule.

Everything here is built from DataFrame functions. Defined results for odd input: null, empty and blank
texts have no words and fail the base rules; a null stratum is a stratum of its own; repeated
rows are each judged; only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landgate.session import bounded_broadcast, materialize

RUN_WORDS = 8
BLANK = "[ \\t-\\r]+"
# Each rule's measure and the cutoffs it may take, strictest first.
LADDERS = {
    "symbol_share": [0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3],
    "repeat_share": [0.05, 0.1, 0.15, 0.2, 0.3],
    "dup_line_share": [0.1, 0.2, 0.3, 0.5],
}


def repeated_run_words(words: Column, size: int = RUN_WORDS) -> Column:
    """Words that lie in a run of ``size`` words found twice or more in the text, first included."""
    runs = F.when(F.size(words) > size, F.transform(F.sequence(F.lit(1), F.size(words) - (size - 1)),
                                                    lambda i: F.xxhash64(F.slice(words, i, size))))
    # Sorted by hash, equal runs are neighbours; only texts that have any are sorted.
    ranked = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(sorted_runs: Column) -> Column:
        equal = lambda x, j: F.get(sorted_runs, j)["h"].eqNullSafe(x["h"])
        twice = F.filter(sorted_runs, lambda x, j: equal(x, j + 1) | ((j > 0) & equal(x, F.greatest(j - 1, F.lit(0)))))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, first, lambda a, i: F.struct(
            (a["n"] + i + size - F.greatest(i, a["end"])).alias("n"), (i + size).alias("end")), lambda a: a["n"])

    bound = F.element_at(F.transform(F.array(ranked), covered), 1)
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), bound).otherwise(0).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Counts of every document: id, ``stratum``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines`` and ``n_repeat_words``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"),
                       F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split(text, BLANK), ""))
    rows = rows.withColumn("lines", F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]")))
    return rows.select(
        F.col("id").alias(id_col), "stratum", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_run_words(F.col("words")).alias("n_repeat_words"))


def base_failed(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def shares() -> dict[str, Column]:
    """Each rule's measure as a share of the text; zero for an empty one."""
    part = lambda n, whole: F.coalesce(F.try_divide(F.col(n), F.col(whole)), F.lit(0.0))
    return {"symbol_share": part("n_symbols", "word_chars"), "repeat_share": part("n_repeat_words", "n_words"),
            "dup_line_share": part("n_dup_lines", "n_lines")}


def at_most(k: Column, n: Column, p: float) -> Column:
    """The exact probability of at most ``k`` successes in ``n`` trials of chance ``p``.

    Terms are summed as logarithms, so that large ``n`` do not underflow.
    """
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log1p(F.lit(-p))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(a: Column, j: Column) -> Column:
        term = a["term"] + F.log((n - j + 1) / j) + odds
        high, low = F.greatest(a["total"], term), F.least(a["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.exp(F.aggregate(steps, start, add, lambda a: a["total"]))


def choose_cutoffs(good: DataFrame, max_false: float = 0.05, error: float = 0.05) -> DataFrame:
    """(stratum, rule, cutoff, n_good, n_rejected): the strictest proven cutoff of each rule and stratum.

    ``good`` holds the measures of documents labelled good. ``max_false`` is shared out among the rules.
    """
    ladder = [(rule, cut) for rule, cuts in LADDERS.items() for cut in cuts]
    measures = shares()
    counts = good.groupBy("stratum").agg(
        F.count("*").alias("n_good"),
        F.array(*[F.count_if(measures[rule] >= cut) for rule, cut in ladder]).alias("rejected"))
    counts = materialize(counts)
    tests = max(1, counts.count()) * len(LADDERS)
    each = max_false / len(LADDERS)
    steps = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff")) for rule, cut in ladder])
    tried = counts.select("stratum", "n_good", F.explode(F.arrays_zip(steps.alias("step"), F.col("rejected").alias("k"))).alias("x"))
    tried = tried.select("stratum", "n_good", "x.step.rule", "x.step.cutoff", F.col("x.k").alias("n_rejected"))
    # A rate above the limit can't pass, and is left out before the sum over its terms.
    chance = F.when(F.col("n_rejected") < each * F.col("n_good"), at_most(F.col("n_rejected"), F.col("n_good"), each))
    climb = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    passed = F.min(F.coalesce(chance, F.lit(1.0)) <= error / tests).over(climb)
    proven = tried.withColumn("passed", passed).where("passed")
    best = F.min(F.struct("cutoff", "n_good", "n_rejected")).alias("best")
    return proven.groupBy("stratum", "rule").agg(best).select("stratum", "rule", "best.*")


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``: neither a base rule nor a proven cutoff rejects it."""
    rules = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    rules = rules.withColumnRenamed("stratum", "of")
    joined = measured.join(bounded_broadcast(rules), F.col("stratum").eqNullSafe(F.col("of")), "left")
    rejected = F.lit(False)
    for rule, share in shares().items():
        rejected = rejected | F.coalesce(share >= F.col("cutoffs")[rule], F.lit(False))
    return joined.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected).drop("of", "cutoffs")


def risk_controlled(docs: DataFrame, labels: DataFrame, max_false: float = 0.05, error: float = 0.05, id_col: str = "doc_id",
                    text_col: str = "text", stratum_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """Measures and verdict of every document; cutoffs come from documents labelled 1."""
    measured = materialize(measure(docs, id_col, text_col, stratum_col))
    good = labels.where(F.col(label_col) == 1).select(id_col).distinct()
    return judge(measured, choose_cutoffs(measured.join(good, id_col), max_false, error))
