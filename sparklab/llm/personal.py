"""Personal data in texts, found and redacted by built-in functions alone.

Generous patterns propose spans, which can overlap: addresses, numbers in any
grouping, long codes.  Boosted trees score each by its format and by what
stands before it, and a threshold per kind, set on rows that the trees have
not seen, decides.  Spans that meet an exact rule (a valid IP address, a card
number's check digit, ...) are always taken; so are those that the text tells
to be personal: a code assigned to a secret's name, a number that is called a
phone's or grouped as one.

Texts have no labels for personal data, so for the kinds without an exact rule
the trees learn from what the text tells and from valid phone numbers without
their country code; they add what looks the same."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

#: Kinds in the order in which spans are listed; the last two have no exact rule.
KINDS = ("email", "ip", "card", "phone", "secret", "number")

_LOCAL, _DIGITS = "[A-Za-z0-9._%+-]", r"[0-9](?:[ -]?+[0-9])"
_EMAIL = rf"{_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = _DIGITS + r"{12,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_CODE = r"[A-Za-z0-9_/+=-]{16,}+"
_NUMBER = r"[0-9(](?:[ ().-]{0,2}+[0-9]){8,14}+(?![ ().-]{0,2}[0-9])"

#: Per kind: what to find, and how to step over a place where it isn't.
_PATTERNS = {
    "email": (_EMAIL, rf"{_LOCAL}++|[^A-Za-z0-9._%+-]"),
    "ip": (_IP, r"[0-9]++|[^0-9]++"),
    "card": (_CARD, _DIGITS + r"*+|[^0-9]++"),
    "phone": (_PHONE, r"\+|[^+]++"),
    "secret": (rf"(?=[A-Za-z_/+=-]*+[0-9])(?=[0-9_/+=-]*+[A-Za-z]){_CODE}", r"[A-Za-z0-9_/+=-]++|[^A-Za-z0-9_/+=-]++"),
    "number": (_NUMBER, r"[0-9]++|[^0-9(]++|\("),
}
_SPAN = "struct<kind:string,start:int,end:int,found:string,before:string>"

_FEATURES = {
    "length": "char_length(x.found)",
    "digits": "char_length(regexp_replace(x.found, '[^0-9]', ''))",
    "letters": "char_length(regexp_replace(x.found, '[^A-Za-z]', ''))",
    "capitals": "char_length(regexp_replace(x.found, '[^A-Z]', ''))",
    "groups": "char_length(regexp_replace(x.found, '[A-Za-z0-9]+', ''))",
    "opened": "int(contains(x.found, '('))",
    "dots": "char_length(regexp_replace(x.found, '[^.]', ''))",
    "tail": "char_length(regexp_extract(x.found, '[0-9]*$', 0))",
    "quoted": "int(x.before rlike '[\"\\']$')",
    "assigned": "int(x.before rlike '[:=] ?[\"\\']?$')",
    "named": "int(lower(x.before) rlike '(token|secret|password|passwd|api.?key|credential)')",
    "called": "int(lower(x.before) rlike '(phone|tel|call|mobile|fax)')",
}
_SECRET = "lower(x.before) rlike '(token|secret|password|passwd|api.?key|credential)[a-z_]* ?[:=] ?[\"\\']?$'"
#: Ten digits as in (212) 555-0100, or an area code with its leading zero, or five pairs.
_GROUPED = (r"x.found rlike r'^((1[ .-])?(\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}"
            r"|(\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4}[ -])[0-9]{3,4}[ -]?[0-9]{3,5}|0[1-9]([ .-][0-9]{2}){4})$'")
_CALLED = (r"lower(x.before) rlike r'\b(tele)?(phone|fax|tel|call|mobile|cell|whatsapp|telefon|teléfono|téléphone)"
           r"( (number|no|us|me))?( (is|at|on))?[ .:=#]*$' and not x.found rlike r'^([0-9]+([.][0-9]+){3}|(19|20)[0-9]{2}-[01][0-9]-.*)$'")
_TOLD = f"({_SECRET} or x.kind = 'number' and ({_GROUPED} or {_CALLED}))"
#: Length of a phone number's plus sign, country code and the blank or dash after it.
_LEAD = r"if(x.kind = 'phone', char_length(regexp_extract(x.found, r'^\+[0-9]{1,3}[ -](?=[0-9(])', 0)), 0)"
_LUHN = """aggregate(sequence(1, char_length(regexp_replace(x.found, '[ -]', ''))), 0, (n, i) -> n +
    if(i % 2 = 1, int(substring(reverse(regexp_replace(x.found, '[ -]', '')), i, 1)),
       int(substring('0246813579', int(substring(reverse(regexp_replace(x.found, '[ -]', '')), i, 1)) + 1, 1)))) % 10 = 0"""
_VALID = f"""case x.kind when 'email' then true
    when 'ip' then x.found rlike r'^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(\\.|$))+$'
    when 'card' then {_LUHN}
    when 'phone' then char_length(regexp_replace(x.found, '[^0-9]', '')) between 9 and 15
    else false end"""


def _candidates(text: str) -> str:
    """SQL for all proposed spans of a text column."""
    parts = []
    for kind, (wanted, other) in _PATTERNS.items():
        pattern = f"((?:(?!{wanted})(?:{other}))*+)({wanted}|\\z)"
        hits = (f"zip_with(regexp_extract_all({text}, r'{pattern}', 1), regexp_extract_all({text}, r'{pattern}', 2), "
                "(g, m) -> struct(g as g, m as m))")
        located = (f"aggregate({hits}, struct(0 as at, cast(array() as array<{_SPAN}>) as spans), (a, x) -> struct("
                   "a.at + char_length(x.g) + char_length(x.m) as at, if(x.m = '', a.spans, array_append(a.spans, struct("
                   f"'{kind}' as kind, a.at + char_length(x.g) as start, a.at + char_length(x.g) + char_length(x.m) as end, "
                   "x.m as found, right(x.g, 32) as before))) as spans), a -> a.spans)")
        needed = f"contains({text}, '@')" if kind == "email" else f"{text} rlike '[0-9]'"
        parts.append(f"if({needed}, {located}, cast(array() as array<{_SPAN}>))")
    return f"concat({', '.join(parts)})"


def propose(documents: DataFrame, text_col: str = "text", name: str = "_spans") -> DataFrame:
    """Add an array of proposed spans with ``valid`` (it meets its kind's exact
    rule), ``told`` (the text tells what it is) and the features of each.  A
    number after a plus sign is proposed as a phone only.  A null text has none."""
    features = ", ".join(f"cast({e} as double) as {n}" for n, e in _FEATURES.items())
    return (documents.withColumn("_raw", F.expr(
                f"filter({_candidates(f"coalesce(`{text_col}`, '')")}, x -> not (x.kind = 'number' and x.before rlike '[+]$' "
                "and x.found rlike '^[0-9]'))"))
            .withColumn("_raw", F.expr(f"transform(_raw, x -> struct(x.*, {_VALID} as valid))".replace(
                "x.*", "x.kind as kind, x.start as start, x.end as end, x.found as found, x.before as before")))
            .withColumn(name, F.expr(f"transform(_raw, x -> struct(x.kind as kind, x.start as start, x.end as end, "
                                     f"x.valid as valid, {_TOLD} as told, {_LEAD} as lead, {features}))")).drop("_raw"))


@dataclass
class SpanModel:
    """``score``: SQL for a span ``x``; ``least``: the score that a span of
    each kind needs; of a kind that isn't there, only valid and told ones are taken."""
    score: str = "0D"
    least: dict[str, float] | None = None

    def spans(self, column: str = "_spans") -> Column:
        """The chosen spans, as ``(kind, start, end, valid)`` by kind, then start."""
        needed = " ".join(f"when '{k}' then {v!r}D" for k, v in (self.least or {}).items())
        chosen = f"{self.score} >= case x.kind {needed} end" if needed else "false"
        order = " ".join(f"when '{k}' then {i}" for i, k in enumerate(KINDS))
        return F.expr(f"""transform(sort_array(transform(filter({column}, x -> x.valid or x.told or coalesce({chosen}, false)),
            x -> struct(case x.kind {order} end as place, x.start as start, x.end as end, x.kind as kind, x.valid as valid))),
            x -> struct(x.kind as kind, x.start as start, x.end as end, x.valid as valid))""")


def _tree_sql(node) -> str:
    if node.getClass().getSimpleName() == "LeafNode":
        return f"{node.prediction()!r}D"
    split = node.split()
    name = list(_FEATURES)[split.featureIndex()]
    return (f"if(x.{name} <= {split.threshold()!r}D, {_tree_sql(node.leftChild())}, {_tree_sql(node.rightChild())})")


def learn_spans(proposed: DataFrame, column: str = "_spans", trees: int = 8, depth: int = 3,
                precision: float = 0.95) -> SpanModel:
    """Fit on three in four of all proposed spans of the kinds without an exact
    rule, chosen by a hash of what they are; set each kind's threshold on the
    others.  Spans with the same features are one row with their number as its
    weight, so the trees read few rows however many texts there are.  Valid phone numbers take part as
    numbers without a country code.  Without both right and wrong examples
    nothing is added to the rules."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    spark, path = proposed.sparkSession, work_dir(proposed.sparkSession, "spans")
    rows = proposed.select(F.inline(column)).where(
        "kind in ('secret', 'number') or kind = 'phone' and valid and lead > 0 and digits - lead + 2 >= 9")
    rows = rows.select(
        F.expr("if(kind = 'phone', 'number', kind)").alias("kind"), "start", "end", F.expr("double(told or kind = 'phone')").alias("label"),
        *[F.expr(f"{n} - if(kind = 'phone', {less}, 0)").alias(n) for n, less in (("length", "lead"), ("digits", "lead - 2"), ("groups", "2"))],
        *[n for n in _FEATURES if n not in ("length", "digits", "groups")])
    held = F.pmod(F.xxhash64("kind", "start", "end", *_FEATURES), F.lit(4)) == 0
    alike = ["kind", "label", "held", *_FEATURES]
    weighed = rows.withColumn("held", held).groupBy(*alike).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        weighed.sortWithinPartitions(*alike)).write.parquet(path)
    data = spark.read.parquet(path)
    if data.where("not held").agg(F.count_distinct("label")).first()[0] < 2:
        return SpanModel()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, cacheNodeIds=False, weightCol="weight").fit(data.where("not held"))
    sums = " + ".join(f"{w!r}D * {_tree_sql(tree._java_obj.rootNode())}" for w, tree in zip(model.treeWeights, model.trees))
    score = f"1 / (1 + exp(-2 * ({sums})))"
    bins = (data.where("held").select("kind", "label", "weight", F.expr(f"floor(100 * {score.replace('x.', '')})").alias("bin"))
            .groupBy("kind", "bin").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
            .orderBy("kind", F.desc("bin")).collect())
    least, right, all_ = {}, {}, {}
    for r in bins:
        right[r["kind"]] = right.get(r["kind"], 0) + r["right"]
        all_[r["kind"]] = all_.get(r["kind"], 0) + r["n"]
        if r["bin"] >= 50 and right[r["kind"]] >= precision * all_[r["kind"]]:
            least[r["kind"]] = r["bin"] / 100
    return SpanModel(score, least)


def redact(text: str, spans: str) -> Column:
    """The text with each stretch of chosen spans replaced by its kind in
    capitals and brackets; overlapping spans are one stretch."""
    return F.expr(f"""aggregate(sort_array(transform({spans}, x -> struct(x.start as start, -x.end as last, x.kind as kind))),
        struct(0 as at, '' as done), (a, x) -> struct(greatest(a.at, -x.last) as at, if(x.start >= a.at,
        concat(a.done, substring({text}, a.at + 1, x.start - a.at), '[', upper(x.kind), ']'), a.done) as done),
        a -> concat(a.done, substring({text}, a.at + 1, char_length({text}))))""")


def span_list(spans: str) -> Column:
    """``kind:start:end``, comma-joined."""
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")
