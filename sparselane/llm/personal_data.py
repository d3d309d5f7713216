"""Personal data in documents, judged by labelers whose reliability is estimated.

Patterns find candidate spans. Several simple labelers vote on each: does its
form hold up, is it on a list of service addresses or known prefixes, what do
the words before it say, does other personal data stand in the same text. No
candidate has a true label. Expectation-maximisation estimates how far each
labeler can be trusted. A logistic regression trained on the resulting
probabilities also sees the shape of a span and what it touches, so it can judge
spans on which the labelers have no opinion. It decides on all that no strict
pattern covers.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparselane.llm.common import ROW, stored, with_row
from sparselane.session import read_table

CONTEXT = 40


class Kind(NamedTuple):
    """A kind of candidate: its pattern, a string without which a text has none, and the strict form."""

    name: str
    pattern: str
    marker: str = ""


#: Possessive quantifiers keep the search linear: where one stops, no shorter match could succeed.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
    Kind("local_phone", r"(?<![0-9+().-])(?<!\+[0-9]{1,3}\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9.-])", "-"),
)
STRICT = ("email", "ip", "card", "phone")

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Mailboxes of an office rather than a person (RFC 2142 and usual ones), and domains reserved for examples (RFC 2606).
SERVICE_MAIL = (
    r"(?i)^(?:abuse|admin|billing|careers|contact|ftp|hello|help|hostmaster|info|jobs|mailer-daemon|marketing|news"
    r"|newsletter|no-?reply|noc|office|postmaster|press|privacy|root|sales|security|service|support|team|usenet|uucp"
    r"|webmaster|www)@|[@.](?:example|example\.(?:com|net|org)|invalid|localhost|test)$"
)
#: Networks that are private, reserved, for documentation or for several receivers (RFC 6890).
SPECIAL_NETWORK = (
    r"^(?:0|10|100\.(?:6[4-9]|[7-9][0-9]|1[01][0-9]|12[0-7])|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])"
    r"|192\.0\.[02]|192\.88\.99|192\.168|198\.1[89]|198\.51\.100|203\.0\.113|22[4-9]|2[34][0-9]|25[0-5])\."
)
#: First digits of card numbers: Visa, Mastercard, Maestro, American Express, Diners Club, JCB, Discover and UnionPay.
CARD_ISSUER = (
    r"^(?:4|5[0-8]|222[1-9]|22[3-9]|2[3-6]|27[01]|2720|3[47]|30[0-5]|3[689]|352[89]|35[3-8]|6011|64[4-9]|65|62)"
)
#: All calling codes in use, of one, two and three digits.
CALLING_CODE = (
    r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    r"|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])[0-9])[^0-9]"
)
CUES = r"(?i)\b(?:e-?mail|contact|call|phone|tel|fax|mobile|card|visa|account|iban|from|address)\b[^\n]{0,20}$"
NOT_CUES = r"(?i)\b(?:version|release|build|isbn|order|ticket|item|invoice|id|no)\b\W{0,3}$"

LABELERS = ("form", "listed", "context", "company")
SHAPES = ("digits", "groups", "varied", "touching", "assigned")


def candidates(documents: DataFrame) -> DataFrame:
    """For every row of `documents` (doc_id, text): the matches of each kind, with the text that stands before each."""
    rows = with_row(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    matches = rows.select(
        "*",
        *[
            F.when(F.col("text").contains(kind.marker), F.regexp_extract_all("text", F.lit(kind.pattern), 0)).alias(kind.name)
            for kind in KINDS
        ],
    )

    def located(kind: Kind) -> Column:
        before = F.transform(
            F.split("text", kind.pattern),
            lambda gap: F.struct(F.length(gap).alias("gap"), F.substring(gap, -CONTEXT, CONTEXT).alias("before")),
        )
        both = F.arrays_zip(before.alias("place"), F.col(kind.name).alias("value"))
        return F.when(F.size(kind.name) > 0, both).alias(kind.name)

    return stored(matches.select(ROW, "doc_id", *[located(kind) for kind in KINDS]), "personal-data-candidates")


def located_spans(found: DataFrame) -> DataFrame:
    """One row for each candidate: __row, kind, start, end (in characters), value, before, and `strict` for base forms."""
    per_kind = [
        found.where(F.col(kind.name).isNotNull()).select(ROW, F.lit(kind.name).alias("kind"), F.posexplode(kind.name))
        for kind in KINDS
    ]
    spans = per_kind[0]
    for other in per_kind[1:]:
        spans = spans.union(other)
    spans = spans.select(ROW, "kind", "pos", F.col("col.place.gap").alias("gap"), F.col("col.place.before").alias("before"), F.col("col.value").alias("value"))
    order = Window.partitionBy(ROW, "kind").orderBy("pos")
    length = F.coalesce(F.length("value"), F.lit(0))
    end = F.sum(F.col("gap") + length).over(order)
    digits = F.regexp_replace("value", "[^0-9]", "")
    strict = (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.col("value").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(F.col("kind") == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .otherwise(False)
    )
    return (
        spans.select(ROW, "kind", (end - length).cast("long").alias("start"), end.cast("long").alias("end"), "value", "before")
        .where("value IS NOT NULL")  # the text after the last match
        .withColumn("strict", strict)
    )


def shaped(spans: DataFrame) -> DataFrame:
    """Add the shape of each span in small whole numbers, so that spans of one shape can be counted together.

    `digits` counts them in fours up to 8, `groups` the gaps between them up to
    6, and `varied` how many different ones there are. `touching` is 1 after a
    letter, digit or sign that joins words, and `assigned` after a colon or
    equals sign.
    """
    digits = F.regexp_replace("value", "[^0-9]", "")
    gaps = F.length(F.regexp_replace("value", "[^ .()-]", ""))
    different = sum((digits.contains(str(digit)).cast("int") for digit in range(10)), F.lit(0))
    return spans.select(
        "*",
        F.least(F.floor(F.length(digits) / 4), F.lit(8)).cast("int").alias("digits"),
        F.least(gaps, F.lit(6)).alias("groups"),
        different.alias("varied"),
        F.col("before").rlike(r"[\p{L}0-9_/#.-]$").cast("int").alias("touching"),
        F.col("before").rlike(r"[:=]\s?$").cast("int").alias("assigned"),
    )


def voted(spans: DataFrame) -> DataFrame:
    """Add one vote of each labeler: 1 for personal, -1 against, 0 for no opinion."""
    value, kind = F.col("value"), F.col("kind")
    against = ((kind == "email") & value.rlike(SERVICE_MAIL)) | ((kind == "ip") & value.rlike(SPECIAL_NETWORK))
    known = ((kind == "card") & F.regexp_replace("value", "[^0-9]", "").rlike(CARD_ISSUER)) | ((kind == "phone") & value.rlike(CALLING_CODE))
    others = F.size(F.collect_set("kind").over(Window.partitionBy(ROW))) > 1
    return spans.select(
        "*",
        F.when(F.col("strict") | (kind == "local_phone"), 1).otherwise(-1).alias("form"),
        F.when(against, -1).when(known, 1).otherwise(0).alias("listed"),
        F.when(F.col("before").rlike(NOT_CUES), -1).when(F.col("before").rlike(CUES), 1).otherwise(0).alias("context"),
        F.when(others, 1).otherwise(0).alias("company"),
    )


class Reliability(NamedTuple):
    """The share of personal candidates, and for each labeler and vote its log-odds of personal against not."""

    prior: float
    log_odds: dict[tuple[str, int], float]


def estimate(patterns: list[tuple[tuple[int, ...], int]], steps: int = 50) -> Reliability:
    """Estimate reliabilities from (votes, count) pairs, of which there are at most 3 to the number of labelers.

    Starts from the majority vote and alternates between the probability of
    each pattern and the votes' rates among personal and other candidates.
    """
    personal = [min(0.9, max(0.1, 0.5 + 0.2 * sum(votes))) for votes, _ in patterns]
    total = sum(count for _, count in patterns)
    for _ in range(steps):
        yes = sum(p * count for p, (_, count) in zip(personal, patterns))
        log_odds = {}
        for at, labeler in enumerate(LABELERS):
            for vote in (-1, 0, 1):
                cast = [(p, count) for p, (votes, count) in zip(personal, patterns) if votes[at] == vote]
                hit = (sum(p * count for p, count in cast) + 1) / (yes + 3)
                miss = (sum((1 - p) * count for p, count in cast) + 1) / (total - yes + 3)
                log_odds[labeler, vote] = math.log(hit / miss)
        prior = (yes + 1) / (total + 2)
        start = math.log(prior / (1 - prior))
        sums = [start + sum(log_odds[x, vote] for x, vote in zip(LABELERS, votes)) for votes, _ in patterns]
        personal = [1 / (1 + math.exp(-max(-35.0, min(35.0, s)))) for s in sums]
    return Reliability(prior, log_odds)


def with_probability(spans: DataFrame) -> DataFrame:
    """Add `probability`, the final classifier's, to spans with votes and shapes. Without any span nothing is learned.

    Spans with the same votes and shape are one weighted example, so the training
    table is bounded by the number of such combinations.
    """
    patterns = stored(spans.groupBy("kind", *LABELERS, *SHAPES).count(), "vote-patterns")
    counts = [(tuple(row[x] for x in LABELERS), row["count"]) for row in patterns.groupBy(*LABELERS).agg(F.sum("count").alias("count")).collect()]
    if not counts:
        return spans.withColumn("probability", F.lit(0.0))
    learned = estimate(counts)
    odds = F.lit(math.log(learned.prior / (1 - learned.prior)))
    for labeler in LABELERS:
        for vote in (-1, 0, 1):
            odds = odds + F.when(F.col(labeler) == vote, learned.log_odds[labeler, vote]).otherwise(0.0)
    features = {name: F.col(name).cast("double") for name in (*LABELERS, *SHAPES)}
    features |= {f"is_{kind.name}": (F.col("kind") == kind.name).cast("double") for kind in KINDS}
    judged = patterns.select("count", *[column.alias(name) for name, column in features.items()], (1 / (1 + F.exp(-odds))).alias("p"))
    examples = judged.select("*", F.lit(1.0).alias("label"), (F.col("p") * F.col("count")).alias("weight")).union(
        judged.select("*", F.lit(0.0).alias("label"), ((1 - F.col("p")) * F.col("count")).alias("weight"))
    )
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(examples.coalesce(1))
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=25).fit(assembled)
    margin = F.lit(float(model.intercept))
    for weight, column in zip(model.coefficients, features.values()):
        margin = margin + F.lit(float(weight)) * column
    return spans.withColumn("probability", 1 / (1 + F.exp(-margin)))


def personal_data(documents: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Find personal data in every row of `documents` (doc_id, text).

    Mail addresses, IP addresses, card numbers and phone numbers of strict
    form are always kept; other candidates from `least_probability` on: long
    numbers that fail the card check as "account", and phone numbers without
    calling code as "local_phone". A null text counts as empty, repeated rows
    are judged one by one, and an empty table gives an empty result. Returns
    __row, doc_id and spans (start, end, kind, strict, probability), in the
    order of their start.
    """
    found = candidates(documents)
    spans = stored(shaped(voted(located_spans(found))), "personal-data-spans")
    kept = with_probability(spans).where(F.col("strict") | (F.col("probability") >= least_probability))
    kind = F.when((F.col("kind") == "card") & ~F.col("strict"), "account").otherwise(F.col("kind"))
    kept = kept.where(F.col("strict") | kind.isin("account", "local_phone"))
    entry = F.struct("start", "end", kind.alias("kind"), "strict", "probability")
    grouped = kept.groupBy(ROW).agg(F.array_sort(F.collect_list(entry)).alias("spans"))
    empty = F.array().cast("array<struct<start:bigint,end:bigint,kind:string,strict:boolean,probability:double>>")
    return found.select(ROW, "doc_id").join(grouped, ROW, "left").withColumn("spans", F.coalesce("spans", empty))


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document.

    Counts and `base_sha256` cover the strict forms; `spans` lists every span,
    by kind and then by start.
    """
    found = personal_data(read_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda kinds: F.array_join(
        F.transform(F.concat(*map(of_kind, kinds)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in STRICT],
        F.sha2(listed(STRICT), 256).alias("base_sha256"),
        listed((*STRICT, "account", "local_phone")).alias("spans"),
    )
