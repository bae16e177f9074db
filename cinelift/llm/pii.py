"""Personal data in running text, by weak supervision. Only functions of Spark SQL are used.

Well-formed addresses and numbers are found by pattern and check digits. Further candidates
(numbers in other forms, names behind a form of address) are put to labelers: patterns, gazetteers
and the words around. No labeler is trusted as such. Expectation-maximisation estimates from their
agreement how reliable each is, and the resulting soft labels train a classifier over features of
the span, which decides.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelift.session import cut_lineage
from cinelift.sources.tables import read_table

_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_NUMBER = (
    r"(?<![0-9A-Za-z.+])(?:[0-9]{9,19}|\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){2,4})(?![0-9A-Za-z])"
)
_NAME = r"(?<!\p{L})(?:Mrs?|Ms|Dr|Prof|Herrn?|Frau|Monsieur|Madame|Señora?)\.?\x20(?:\p{Lu}\p{L}+(?:\x20(?=\p{Lu}))?){1,3}"

_DIGITS = "regexp_replace(m, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (a, i) -> a + get(
    transform(array(cast(substr({_DIGITS}, length({_DIGITS}) - i + 1, 1) AS int)),
              d -> IF(i % 2 = 0, 2 * d - IF(d > 4, 9, 0), d)), 0)) % 10 = 0"""
#: Kind, a cheap test that text may hold it, its pattern, and the check of a match m.
FORMS = (
    ("email", "contains(_text, '@')", _EMAIL, "true"),
    ("ip", r"_text RLIKE '[0-9]\\.[0-9]'", _IP, r"forall(split(m, '\\.'), p -> coalesce(try_cast(p AS decimal(38,0)), 999) <= 255)"),
    ("card", "_text RLIKE '[0-9]'", _CARD, f"length({_DIGITS}) BETWEEN 12 AND 19 AND {_LUHN}"),
    ("phone", "contains(_text, '+')", _PHONE, f"length({_DIGITS}) BETWEEN 9 AND 15"),
)
#: Kinds that labelers and the classifier decide on.
OPEN_FORMS = (
    ("number", "_text RLIKE '[0-9]'", _NUMBER, f"length({_DIGITS}) BETWEEN 7 AND 19"),
    ("name", r"_text RLIKE '\\p{Lu}\\p{L}*\\.?\\x20\\p{Lu}'", _NAME, "true"),
)
#: Characters read before a candidate.
CONTEXT = 24

_CONTACT = r"(?i)(phone|tel|mobile|call|fax|mail|contact|account|card|iban|passport|ssn|konto|telefon|téléphone|teléfono|cuenta|compte)[^\\p{L}]*$"
_GIVEN = r"(?i)\\b(james|mary|john|anna|maria|peter|thomas|laura|paul|julia|hans|petra|jean|marie|pierre|juan|carmen|jose)\\b"
#: Labelers: a yes or no about a candidate c (kind, value, before).
LABELERS = (
    ("grouped digits", r"c.value RLIKE '^\\(?[0-9]{2,5}\\)?([\\x20./-][0-9]{2,5}){1,5}$'"),
    ("usual length", "length(regexp_replace(c.value, '[^0-9]', '')) BETWEEN 9 AND 16"),
    ("area code", r"c.value RLIKE '^(\\(|0[1-9]|00[1-9])'"),
    ("given name", f"c.value RLIKE '{_GIVEN}'"),
    ("full name", r"c.value RLIKE '\\x20\\p{Lu}\\p{L}+\\x20\\p{Lu}\\p{L}+$'"),
    ("contact word", f"c.before RLIKE '{_CONTACT}'"),
    ("label before", r"c.before RLIKE '[:=(]\\x20?$'"),
    ("no sum or date", r"NOT (c.before RLIKE '[$€£%]\\x20?$' OR c.value RLIKE '^([0-9]{1,2}[./-]){2}[0-9]{4}$|^[0-9]{4}(-[0-9]{2}){2}$')"),
)
#: Features of a candidate for the classifier, each with few values.
FEATURES = (
    ("kind", "c.kind"),
    ("length", "least(length(c.value) div 4, 6)"),
    ("separator", r"coalesce(nullif(regexp_extract(c.value, '[\\x20()./-]', 0), ''), 'none')"),
    ("before", r"CASE WHEN c.before RLIKE '\\p{L}\\x20$' THEN 'word' WHEN c.before RLIKE '[0-9]\\x20?$' THEN 'digit' WHEN c.before = '' THEN 'start' ELSE 'mark' END"),
)
ROUNDS = 30

#: Matches of a pattern that are listed at a time.
BLOCK = 256


def _matches(kind: str, test: str, pattern: str, valid: str) -> str:
    """SQL for the valid matches of a pattern as (kind, start, end, value), left to right.

    Splitting at the pattern gives the text between matches, so running lengths give positions.
    """
    literal = pattern.replace("\\", "\\\\")
    span = "struct<kind:string,start:bigint,end:bigint,value:string>"
    # An array grows by copying. Blocks of matches keep that in proportion to the matches.
    block = f"""aggregate(sequence(b * {BLOCK}, least(greatest(size(t.m) - 1, 0), b * {BLOCK} + {BLOCK - 1})),
        named_struct('at', done.at, 'out', cast(array() AS array<{span}>)),
        (a, i) -> IF(i >= size(t.m), a, named_struct(
          'at', a.at + length(get(t.gap, i)) + length(get(t.m, i)),
          'out', a.out || array(named_struct('kind', '{kind}', 'start', a.at + length(get(t.gap, i)),
                                             'end', a.at + length(get(t.gap, i)) + length(get(t.m, i)), 'value', get(t.m, i))))))"""
    return f"""IF({test}, get(transform(array(struct(regexp_extract_all(_text, '{literal}', 0) AS m, split(_text, '{literal}', -1) AS gap)), t ->
      filter(flatten(aggregate(sequence(0, cast(greatest(size(t.m) - 1, 0) div {BLOCK} AS int)),
        named_struct('at', 0L, 'out', cast(array() AS array<array<{span}>>)),
        (done, b) -> get(transform(array({block}), x -> named_struct('at', x.at, 'out', done.out || array(x.out))), 0),
        done -> done.out)), x -> get(transform(array(x.value), m -> {valid}), 0))), 0), array())"""


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, `sure` (spans of FORMS) and `open` (other candidates, with votes and features)."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    found = text.select(
        "doc_id", "_text",
        F.expr(f"concat({', '.join(_matches(*f) for f in FORMS)})").alias("sure"),
        F.expr(f"concat({', '.join(_matches(*f) for f in OPEN_FORMS)})").alias("free"),
    )
    votes = ", ".join(f"cast(coalesce({sql}, false) AS int)" for _, sql in LABELERS)
    features = ", ".join(f"concat('{name}=', {sql})" for name, sql in FEATURES)
    return found.select("doc_id", "sure", F.expr(f"""
      transform(transform(
        filter(free, f -> NOT exists(sure, s -> s.start < f.end AND f.start < s.end)),
        f -> named_struct('kind', f.kind, 'start', f.start, 'end', f.end, 'value', f.value,
          'before', substring(_text, cast(greatest(f.start - {CONTEXT}, 0) + 1 AS int), cast(least(f.start, {CONTEXT}) AS int)))),
        c -> named_struct('kind', c.kind, 'start', c.start, 'end', c.end,
                          'votes', array({votes}), 'features', array({features})))""").alias("open"))


def reliabilities(votes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(votes, sure): the chance that a candidate with these votes is personal data.

    votes: (votes, n), one row per pattern of votes, at most 2 to the number of labelers.
    Expectation-maximisation for labelers that err independently, as one fold over the rounds:
    `yes` and `no` are each labeler's rates of saying yes to personal and to other data.
    """
    k = len(LABELERS)
    chance = """1 / (1 + exp(-(ln(m.prior / (1 - m.prior)) + aggregate(sequence(0, {k} - 1), 0D, (a, j) -> a +
      IF(get({v}, j) = 1, ln(get(m.yes, j) / get(m.no, j)), ln((1 - get(m.yes, j)) / (1 - get(m.no, j))))))))"""
    rate = "transform(sequence(0, {k} - 1), j -> (1 + aggregate(r, 0D, (a, p) -> a + {w} * p.n * get(p.votes, j))) / (2 + aggregate(r, 0D, (a, p) -> a + {w} * p.n)))"
    step = f"""get(transform(array(transform(seen, p -> named_struct('votes', p.votes, 'n', p.n, 'c', {chance.format(k=k, v='p.votes')}))), r ->
      named_struct('prior', (1 + aggregate(r, 0D, (a, p) -> a + p.c * p.n)) / (2 + aggregate(r, 0D, (a, p) -> a + p.n)),
                   'yes', {rate.format(k=k, w='p.c')}, 'no', {rate.format(k=k, w='(1 - p.c)')})), 0)"""
    start = f"named_struct('prior', 0.5D, 'yes', array_repeat(0.6D, {k}), 'no', array_repeat(0.3D, {k}))"
    model = votes.agg(F.collect_list(F.struct("votes", "n")).alias("seen")).select(
        "seen", F.expr(f"aggregate(sequence(1, {rounds}), {start}, (m, i) -> {step})").alias("m")
    )
    each = model.select("m", F.explode("seen.votes").alias("votes"))
    return each.select("votes", F.expr(chance.format(k=k, v="votes")).alias("sure"))


def feature_weights(found: DataFrame) -> dict[str, float]:
    """Log-odds of each feature value for personal data against the rest, trained on soft labels;
    "" has those of all candidates. FEATURES bounds their number."""
    counted = cut_lineage(
        found.select(F.explode("open").alias("c")).groupBy("c.votes", "c.features").agg(F.count("*").alias("n"))
    )
    labels = reliabilities(counted.groupBy("votes").agg(F.sum("n").alias("n")))
    soft = counted.join(labels, "votes").select(
        F.explode(F.concat("features", F.array(F.lit("")))).alias("feature"),
        (F.col("n") * F.col("sure")).alias("yes"),
        (F.col("n") * (1 - F.col("sure"))).alias("no"),
    )
    sums = {f: (y, n) for f, y, n in soft.groupBy("feature").agg(F.sum("yes"), F.sum("no")).collect()}
    yes, no = sums.pop("", (0.0, 0.0))
    odds = {f: math.log((y + 1) / (yes + 2)) - math.log((n + 1) / (no + 2)) for f, (y, n) in sums.items()}
    return {"": math.log((yes + 1) / (no + 1)), **odds}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id and its spans (kind, start, end) in characters, end
    exclusive, in order of start, then of kind as in FORMS and OPEN_FORMS.

    Spans of FORMS are always kept, other candidates if the classifier finds them likelier
    personal data than not. Null and empty texts have no spans. Repeated rows stay repeated, an
    empty table gives an empty result, other columns are ignored.
    """
    found = cut_lineage(candidates(docs))
    weights = feature_weights(found)
    table = F.create_map(*(F.lit(x) for item in sorted(weights.items()) for x in item))
    likely = F.filter("open", lambda c: F.aggregate(
        c.features, F.lit(weights[""]), lambda a, f: a + F.coalesce(F.try_element_at(table, f), F.lit(0.0))) > 0)
    order = F.array(*(F.lit(kind) for kind, *_ in (*FORMS, *OPEN_FORMS)))
    ranked = lambda s: F.struct(
        s.start.alias("start"), F.array_position(order, s.kind).alias("rank"), s.end.alias("end"), s.kind.alias("kind")
    )
    spans = F.concat(F.transform("sure", ranked), F.transform(likely, ranked))
    return found.select(
        "doc_id", F.transform(F.array_sort(spans), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("spans")
    )


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document, with a digest of the well-formed part."""
    found = find_personal_data(read_table(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint")
    joined = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    sure = [kind for kind, *_ in FORMS]
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in sure),
        F.sha2(joined(F.filter("spans", lambda s: s.kind.isin(sure))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
