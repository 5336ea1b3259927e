"""Personal data in texts: patterns propose spans, checksums confirm them, and words nearby adjust their score.

Everything is Spark SQL.  The patterns are written so that the regular-expression engine never goes
back over a run of characters: a look-behind lets a match start only where such a run starts, or where
the last match ended.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.corpus import table


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, a cheap condition that any match meets, words that make it likelier, and its mask."""

    name: str
    pattern: str
    needs: str
    context: str
    score: float


_NAME = "A-Za-z0-9._%+-"
KINDS = [
    Kind("email", rf"(?:(?<![{_NAME}])|\G)[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "mail|contact|write to", 0.8),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9][.][0-9]", "ip|address|host|server|login", 0.5),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9][ -]?[0-9]", "card|visa|credit|payment|karte|tarjeta|carte", 0.6),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[+][0-9]", "phone|call|tel|mobile|fax", 0.6),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", "iban|account|bank|konto|cuenta|compte", 0.7),
]
BASE_KINDS = 4  # the first kinds, whose spans are reported whatever their score
CONTEXT_CHARS = 40
OTHER_NUMBERS = "serial|tracking|order|part n|article n|isbn|sku"  # words beside numbers that aren't personal


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn check digit."""
    doubled = F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    places = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, F.get(doubled, c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(places, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number in IBAN form leaves 1 when divided by 97, letters counting from 10."""
    bare = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(bare, F.lit(5)), F.left(bare, F.lit(4))), "")
    value = F.transform(turned, lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(value, F.lit(0), lambda a, x: (a * F.when(x > 9, 100).otherwise(10) + x) % 97) == 1


def _confirmed(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return match.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return n.between(12, 19) & luhn(_digits(match))
    if kind == "phone":
        return n.between(9, 15)
    if kind == "iban":
        return F.length(F.replace(match, F.lit(" "), F.lit(""))).between(15, 34) & mod97(match)
    return F.lit(True)


def _spans(kind: Kind, order: int, text: Column) -> Column:
    """Confirmed matches of one kind with their places in code points: the text between matches is split off and measured."""
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    near = F.transform(found, lambda m, i: F.lower(F.concat(F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)))))
    sized = F.transform(F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("match"), near.alias("near")), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("size"), _confirmed(kind.name, x["match"]).alias("ok"),
        (F.lit(kind.score) + F.when(x["near"].rlike(rf"\b(?:{kind.context})"), 0.2).otherwise(0.0)
         - F.when(x["near"].rlike(rf"\b(?:{OTHER_NUMBERS})"), 0.2).otherwise(0.0)).alias("score")))
    empty = "array<struct<start:int,order:int,kind:string,end:int,score:double>>"
    placed = F.aggregate(sized, F.struct(F.lit(0).alias("at"), F.array().cast(empty).alias("spans")), lambda a, x: F.struct(
        (a["at"] + x["gap"] + x["size"]).alias("at"),
        F.when(x["ok"], F.concat(a["spans"], F.array(F.struct(
            (a["at"] + x["gap"]).alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"),
            (a["at"] + x["gap"] + x["size"]).alias("end"), x["score"].alias("score"))))).otherwise(a["spans"]).alias("spans")))["spans"]
    return F.when(text.rlike(kind.needs), placed).otherwise(F.array().cast(empty))


def find_personal_data(docs: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Add ``spans``: start, order of the kind, kind, end (exclusive) and score of each find, in code points, by start.

    A null or empty text has none.  Kinds beyond the basic four count only from ``min_score`` on.  Matches of
    one kind never overlap; those of different kinds may.  A column called spans is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.concat(*[_spans(kind, i, text) for i, kind in enumerate(KINDS)])
    return docs.withColumn("spans", F.array_sort(F.filter(found, lambda s: (s["order"] < BASE_KINDS) | (s["score"] >= min_score))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every find in ``text`` by its kind in angle brackets; overlapping finds are masked as the first of them.

    The columns stay as they are, but for n_chars, which is counted anew where there is one.
    """
    given = docs.withColumnRenamed("spans", "spans_given")
    found = find_personal_data(given)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.col("text")
    folded = F.aggregate("spans", start, lambda a, s: F.when(s["start"] >= a["at"], F.struct(
        s["end"].alias("at"), F.concat(a["parts"], F.array(F.substr(text, a["at"] + 1, s["start"] - a["at"]), F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")))).alias("parts"))
    ).otherwise(F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["parts"].alias("parts"))),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substr(text, a["at"] + 1)))
    masked = found.withColumn("text", F.when(F.size("spans") > 0, folded).otherwise(text))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.select(given.columns).toDF(*docs.columns)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: finds of each basic kind, a digest of their places, and all places."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[number(k.name) for k in KINDS[:BASE_KINDS]], F.sha2(listed(F.filter("spans", lambda s: s["order"] < BASE_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
