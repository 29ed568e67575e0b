"""Personal data in texts: addresses, numbers and accounts, with a score from check digits and context.

Patterns propose spans. Card numbers must pass the Luhn check and bank accounts (IBAN) the mod-97
check; words such as "card" or "call" shortly before a span raise its score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.spans import count_kind, in_order, labelled, matches, replaced, written_out
from cohortlab.llm.tasks import set_aside

_LOCAL = "A-Za-z0-9._%+-"
#: a match may start where the last one ended, or where no part of an address comes before
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone", "iban")
#: score of a span by its pattern alone; a passed check or a nearby word adds to it
BASE_SCORE = {"email": 0.8, "ip": 0.5, "card": 0.8, "phone": 0.5, "iban": 0.8}
CONTEXT = {
    "email": "mail|contact|kontakt|correo|courriel",
    "ip": r"\bip\b|host|server|address",
    "card": "card|karte|tarjeta|carte|visa|credit",
    "phone": r"phone|call|\btel|telefon|fono|mobil",
    "iban": "iban|account|konto|cuenta|compte|bank",
}


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    def value(d: Column, i: Column) -> Column:
        doubled = d.cast("int") * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(number), ""), value), F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an IBAN passes the mod-97 check: its number, country last, leaves 1."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")

    def value(c: Column) -> Column:
        return F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)

    return F.aggregate(F.transform(turned, value), F.lit(0), lambda a, x: F.when(x > 9, a * 100 + x).otherwise(a * 10 + x) % 97) == 1


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii_spans``: (start, rank, end, kind, score) by start and kind.

    ``docs`` needs a text column; a column named pii_spans is replaced. Null and empty texts have
    no spans. Kinds may overlap: the digits of a phone number can also be a valid card number.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rules = [
        (EMAIL, None),
        (IP, lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        (CARD, lambda m: F.length(digits(m)).between(12, 19) & luhn_valid(digits(m))),
        (PHONE, lambda m: F.length(digits(m)).between(9, 15)),
        (IBAN, mod97_valid),
    ]
    groups = [labelled(matches(text, p), i, KINDS[i], keep, context=True) for i, (p, keep) in enumerate(rules)]
    base = F.create_map(*(F.lit(x) for k, v in BASE_SCORE.items() for x in (k, v)))
    words = F.create_map(*(F.lit(x) for k, v in CONTEXT.items() for x in (k, v)))

    def scored(s: Column) -> Column:
        near = F.regexp_like(F.lower(s["before"]), words[s["kind"]])
        return F.struct(
            s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"),
            F.least(F.lit(1.0), base[s["kind"]] + F.when(near, 0.2).otherwise(0.0)).alias("score"),
        )

    return docs.withColumn("pii_spans", F.transform(in_order(groups), scored))


def redact_personal_data(docs: DataFrame, by: str = "<private>", least_score: float = 0.0) -> DataFrame:
    """``docs`` with personal data that scores ``least_score`` or more replaced in text."""
    renamed, given = set_aside(docs, "text")
    found = find_personal_data(renamed)
    spans = F.filter("pii_spans", lambda s: s["score"] >= least_score)
    return found.withColumn("text", replaced(F.col("text"), spans, by)).select(*given)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and positions of the personal data in every document, with the mean score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).select("doc_id", F.col("pii_spans").alias("all"))
    base = F.filter("all", lambda s: s["rank"] < 4)
    counts = [count_kind(F.col("all"), k).alias(f"n_{k}") for k in KINDS]
    score = F.aggregate("all", F.lit(0.0), lambda a, s: a + s["score"]) / F.size("all")
    return found.select("doc_id", *counts[:4], F.sha2(written_out(base), 256).alias("base_sha256"), written_out(F.col("all")).alias("spans"), counts[4], F.when(F.size("all") > 0, score).alias("mean_score"))
