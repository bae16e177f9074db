"""Quality rules whose limits follow the data: each language and source has its own.

Every document is measured within its row. Mergeable quantile sketches gather the measures per
language and source; small groups borrow the merged sketch of their language, then that of all
documents. A document is rejected if a measure lies far outside the middle half of its group.
Only functions of Spark SQL are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.llm.groups import with_group_value
from cinelift.session import cut_lineage
from cinelift.sources.tables import read_table

#: Measure, its SQL over the counts, the least spread assumed, and which side is bad.
MEASURES = (
    ("word_length", "word_chars / n_words", 0.5, "both"),
    ("symbols", "n_symbols / n_words", 0.1, "high"),
    ("capitals", "n_capitals / word_chars", 0.1, "high"),
    ("repeated_lines", "n_dup_lines / n_lines", 0.1, "high"),
    ("repeated_words", "n_repeat_words / n_words", 0.05, "high"),
)
#: Spreads between the middle half and the limit; documents that a group needs for its own limits.
REACH = 3.0
MIN_GROUP = 200
#: Documents with fewer words fail, as do those with a larger share (%) of repeated words.
MIN_WORDS, MAX_REPEATED = 10, 20

_SPACE = r"[\\x20\\x09-\\x0D]"


def _let(name: str, value: str, body: str) -> str:
    """SQL that computes value once and names it within body."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


_HASHES = """IF(size(words) < 5, array(), transform(sequence(0, size(words) - 5), i ->
  xxhash64(get(words, i), get(words, i + 1), get(words, i + 2), get(words, i + 3), get(words, i + 4))))"""
#: Starts of the 5-word windows that occur twice or more: neighbours in order of hash.
_REPEATED = _let("s", "sort_array(transform(h, (x, i) -> struct(x, i)))", """
  sort_array(transform(filter(s, (e, k) -> e.x = get(s, k - 1).x OR e.x = get(s, k + 1).x), e -> e.i))""")
_COVERED = f"""aggregate({_REPEATED}, named_struct('n', 0L, 'end', 0),
  (a, i) -> named_struct('n', a.n + i + 5 - greatest(a.end, i), 'end', i + 5), a -> a.n)"""
_COUNTS = _let("words", f"array_remove(split(text, '{_SPACE}+'), '')", f"""named_struct(
  'n_words', cast(size(words) AS bigint),
  'word_chars', cast(length(array_join(words, '')) AS bigint),
  'n_repeat_words', {_let("h", _HASHES, f"IF(size(array_distinct(h)) = size(h), 0L, {_COVERED})")})""")
_LINES = _let("lines", r"filter(split(text, '\n'), l -> l RLIKE '[^\\x20\\x09-\\x0D]')", """named_struct(
  'n_lines', cast(size(lines) AS bigint),
  'n_dup_lines', cast(size(lines) - size(array_distinct(lines)) AS bigint))""")


def measure(docs: DataFrame) -> DataFrame:
    """docs with the counts and measures of each text. Null text counts as empty; measures of a
    text without words are null."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.withColumn("_text", text).withColumns({
        "_words": F.expr(_COUNTS.replace("split(text", "split(_text")),
        "_lines": F.expr(_LINES.replace("split(text", "split(_text")),
        "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("bigint"),
        "n_capitals": F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("bigint"),
    })
    flat = counted.select("*", "_words.*", "_lines.*").drop("_text", "_words", "_lines")
    return flat.withColumns({name: F.expr(f"IF(n_words > 0, {sql}, NULL)") for name, sql, *_ in MEASURES})


def limits(measured: DataFrame, min_group: int = MIN_GROUP, reach: float = REACH) -> DataFrame:
    """(lang, source, limits): low and high limit of each measure per language and source."""
    names = [name for name, *_ in MEASURES]
    own = cut_lineage(
        measured.where("n_words > 0").groupBy("lang", "source")
        .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.col(m).cast("double")).alias(m) for m in names))
    )

    def merged(keys: list[str], prefix: str) -> DataFrame:
        return own.groupBy(*keys).agg(
            F.sum("n").alias(f"{prefix}n"), *(F.kll_merge_agg_double(m).alias(f"{prefix}{m}") for m in names)
        )

    lang = merged(["lang"], "lang_").withColumnRenamed("lang", "_lang")
    groups = own.join(lang, F.col("lang").eqNullSafe(F.col("_lang"))).crossJoin(merged([], "all_"))

    def sketch(m: str) -> Column:
        return F.when(F.col("n") >= min_group, F.col(m)).when(F.col("lang_n") >= min_group, F.col(f"lang_{m}")).otherwise(F.col(f"all_{m}"))

    bounds = []
    for name, _, least, side in MEASURES:
        low, high = (F.kll_sketch_get_quantile_double(sketch(name), F.lit(q)) for q in (0.25, 0.75))
        spread = reach * F.greatest(high - low, F.lit(least))
        bounds.append((high + spread).alias(f"high_{name}"))
        bounds.append((low - spread if side == "both" else F.lit(float("-inf"))).alias(f"low_{name}"))
    return groups.select("lang", "source", F.struct(*bounds).alias("limits"))


def judge(docs: DataFrame, carry: Column, min_group: int = MIN_GROUP, reach: float = REACH) -> DataFrame:
    """One row per row of docs: `row` (what carry selects from it), lang, source, the counts and
    measures of its text, base_failed and kept.

    base_failed: too few words or too many repeated ones. kept: false for those, else whether all
    measures are within the limits of the document's language and source. Null languages and
    sources are groups like any other. Null and empty texts have no words and fail. Repeated rows
    are judged alike, an empty table gives an empty result, other columns are ignored.
    """
    measured = cut_lineage(measure(docs.select(carry.alias("row"), "text", "lang", "source")).drop("text"))
    bounds = limits(measured, min_group, reach)
    within = F.lit(True)
    for name, *_ in MEASURES:
        within &= F.coalesce(F.col(name).between(F.col(f"limits.low_{name}"), F.col(f"limits.high_{name}")), F.lit(True))
    failed = F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED} * n_words")
    own = with_group_value(measured, bounds, ["lang", "source"], "limits", F.lit(2 * len(MEASURES)), by="word_chars")
    return own.withColumns({"base_failed": failed, "kept": ~failed & within}).drop("limits")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of docs that pass the rules, with the columns of docs."""
    return judge(docs, F.struct("*")).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, measures and verdict of every document."""
    return judge(read_table(spark, tables, "documents"), F.col("doc_id")).select(
        F.col("row").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *(name for name, *_ in MEASURES),
    )
