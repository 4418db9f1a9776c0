"""Find and mask personal data: e-mail and IP addresses, card and phone
numbers, and international bank account numbers.

Regular expressions propose spans, checks confirm them (number ranges, the
Luhn sum of cards, the mod-97 remainder of account numbers), and words near
a span raise its score.  All of it is column expressions on one row at a
time: nothing is shuffled and no Python runs in tasks.  The work grows with
a text's length, so very long texts and texts full of addresses are read
whole like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import id_and_text, read_table


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_address(match: Column) -> Column:
    """Four numbers, each at most 255."""
    parts = F.transform(F.split(match, "[.]"), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255))


def _is_card(match: Column) -> Column:
    """16 to 19 digits with a Luhn sum that 10 divides: from the right,
    every second digit counts twice, less 9 if that is over 9."""
    digits = F.reverse(F.split(_digits(match), ""))
    value = F.transform(digits, lambda d, k: (lambda v: F.when(k % 2 == 0, v).when(v > 4, 2 * v - 9).otherwise(2 * v))(d.cast("int")))
    return F.length(_digits(match)).between(16, 19) & (F.aggregate(value, F.lit(0), lambda total, v: total + v) % 10 == 0)


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _is_account(match: Column) -> Column:
    """With the first four characters last and letters as 10 to 35, the
    number leaves 1 when divided by 97."""
    moved = F.split(F.concat(F.substring(match, 5, 64), F.left(match, F.lit(4))), "")
    return F.aggregate(moved, F.lit(0), lambda r, c: F.when(c >= "A", (100 * r + F.ascii(c) - 55) % 97)
                                                      .otherwise((10 * r + F.ascii(c) - 48) % 97)) == 1


# Kind, pattern, check, score before context, words that often stand before.
# Possessive quantifiers (++) match the same spans as plain ones here, but
# never go back over long runs.  An e-mail address starts at the last match's
# end or where no address character stands before, an IP address where no
# digit does: a later start in the same run would fail in the same way.
KINDS = [
    ("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None, 0.7, "mail|contact|write"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_address, 0.5, "ip|host|server|address"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.7, "card|visa|credit|payment"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, 0.5, "phone|tel|call|mobile"),
    ("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])", _is_account, 0.7, "iban|account|bank"),
]
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARACTERS = 40


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, join) -> Column:
    """Each element joined with all before it, by looking 1, 2, 4, ... places
    back.  A fold that appends to an array would copy it at every element."""
    def step(done: Column, back: Column) -> Column:
        return F.transform(done, lambda v, i: join(v, F.coalesce(F.get(done, i - back), F.lit(0))))
    doubling = F.transform(F.sequence(F.lit(0), F.floor(F.log2(F.size(values))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(doubling, values, step)


def _spans(kind: str, pattern: str, check, sure: float, context: str) -> Column:
    """The confirmed spans of one kind in column text, by place.  The texts
    between matches tell where each match stands and which words precede it."""
    text = F.col("text")
    steps = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))

    def placed(steps: Column) -> Column:
        lengths = F.transform(steps, lambda s: F.length(s["gap"]) + F.coalesce(F.length(s["match"]), F.lit(0)))
        return F.zip_with(steps, _bound(lengths, lambda n: _running(n, lambda a, b: a + b)),
                          lambda s, end: F.struct(s["match"].alias("match"), s["gap"].alias("gap"), end.alias("end")))

    def finding(span: Column) -> Column:
        before = F.right(span["gap"], F.lit(CONTEXT_CHARACTERS))
        score = F.lit(sure) + F.when(before.rlike(f"(?i)(?:{context})"), 0.3).otherwise(0.0)
        return F.struct(F.lit(kind).alias("kind"), (span["end"] - F.length(span["match"])).alias("begin"),
                        span["end"].alias("end"), score.alias("score"))

    # The last text between matches has no match after it.
    found = F.filter(_bound(steps, placed), lambda span: span["match"].isNotNull() & (check(span["match"]) if check else F.lit(True)))
    none = F.array().cast("array<struct<kind:string,begin:int,end:int,score:double>>")
    return F.when(text.rlike(pattern), F.transform(found, finding)).otherwise(none)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, text and findings of every document row: kind, begin and end
    (in characters, end exclusive) and score (0 to 1) of each span, by kind
    and begin.  A null text counts as empty."""
    texts = id_and_text(documents).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return _with_findings(texts)


def _with_findings(texts: DataFrame) -> DataFrame:
    each = texts.select("*", *[_spans(*kind).alias(f"found_{kind[0]}") for kind in KINDS])
    return each.select(*texts.columns, F.concat(*[f"found_{kind[0]}" for kind in KINDS]).alias("findings"))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with all columns, each finding in text replaced by its
    kind in brackets; of findings that overlap, the one that begins first
    (the longest of several) stands for all.  A null text stays null."""
    found = _with_findings(documents.select(F.struct(*documents.columns).alias("row"), F.col("text").cast("string").alias("text")))
    ordered = F.expr("array_sort(findings, (a, b) -> case when a.begin <> b.begin then a.begin - b.begin else b.end - a.end end)")
    # With four bytes a character, a piece is cut out without reading all before it.
    order_mark = F.lit(bytearray(b"\x00\x00\xfe\xff"))

    def masked(parts: Column) -> Column:
        wide, spans, reach = parts["wide"], parts["spans"], parts["reach"]

        def piece(begin: Column, end: Column) -> Column:
            return F.decode(F.concat(order_mark, F.substring(wide, 4 * begin + 1, 4 * (end - begin))), "UTF-32")

        def before(span: Column, k: Column) -> Column:
            covered = F.coalesce(F.get(reach, k - 1), F.lit(0))
            return F.when(span["begin"] >= covered, F.concat(piece(covered, span["begin"]), F.lit("["), span["kind"], F.lit("]")))
        rest = piece(F.element_at(reach, -1), F.length("text"))
        return F.concat(F.array_join(F.transform(spans, before), ""), rest)

    parts = _bound(ordered, lambda spans: F.struct(
        F.encode("text", "UTF-32").alias("wide"), spans.alias("spans"),
        _bound(F.transform(spans, lambda f: f["end"]), lambda ends: _running(ends, F.greatest)).alias("reach")))
    text = F.when(F.size("findings") > 0, _bound(parts, masked)).otherwise(F.col("text")).alias("text")
    return found.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts by kind, all spans as text, and a digest of the base kinds'."""
    count = lambda kind: F.expr(f"size(filter(findings, f -> f.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
    written = "array_join(transform({}, f -> concat_ws(':', f.kind, f.begin, f.end)), ',')"
    base = "filter(findings, f -> f.kind in ({}))".format(", ".join(f"'{k}'" for k in BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(F.expr(written.format(base)), 256).alias("base_sha256"),
                        F.expr(written.format("findings")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of the documents table."""
    return personal_data_report(find_personal_data(read_table(spark, folder, "documents")))
