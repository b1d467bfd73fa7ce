"""Labels for bookings of payees that were never labelled, learned from all labelled bookings."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from saldora.operators.recurrence import category_votes
from saldora.session import ensure_checkpoint_dir

#: Weights of what is known of a booking: words of the payee count double.
WEIGHTS = {"payee": 1.0, "purpose": 0.5, "posting": 0.5, "size": 0.5, "sign": 0.5}
PAIR = ["group", "category"]
#: Signs that every task knows the pairs of.
COMMON = 2_000


def signs() -> Column:
    """What a booking tells about its label: words of payee and purpose, posting text, size and direction of the amount."""
    def words(column: str) -> Column:
        found = F.regexp_extract_all(F.lower(F.coalesce(column, F.lit(""))), F.lit(r"\p{L}{3,}"), F.lit(0))
        return F.transform(F.array_distinct(found), lambda word: F.concat(F.lit(f"{'payee' if column == 'applicant' else 'purpose'}:"), word))

    sign = F.when(F.col("amount") >= 0, F.lit("+")).otherwise(F.lit("-"))
    size = F.round(F.log2(F.abs("amount").cast("double") + 1) * 2).cast("int").cast("string")
    single = F.array(F.concat(F.lit("posting:"), F.col("posting_text")), F.concat(F.lit("size:"), sign, size), F.when(F.col("amount").isNotNull(), F.concat(F.lit("sign:"), sign)))
    return F.concat(words("applicant"), words("purpose"), F.filter(single, lambda s: s.isNotNull()))


def learn_labels(labelled: DataFrame) -> DataFrame:
    """How strongly each sign speaks for a pair, as naive Bayes over payees.

    A payee counts once, under its most frequent pair, however many bookings it has: a sign counts for the share of
    the payee's bookings that show it. So large payees don't outweigh small ones.
    """
    rows = labelled.where("`group` <> '' AND category <> ''").withColumn("applicant", F.coalesce("applicant", F.lit("")))
    votes = category_votes(rows)
    # Counted before they are joined, so that few rows are shuffled however many bookings a payee has.
    shown = rows.select("applicant", *PAIR, F.explode(signs()).alias("sign")).groupBy("applicant", *PAIR, "sign").agg(F.count("*").alias("shown"))
    shares = shown.join(votes, ["applicant", *PAIR]).groupBy("sign", *PAIR).agg(F.sum(F.col("shown") / F.col("votes")).alias("share"))
    payees = votes.groupBy(*PAIR).agg(F.count("*").alias("payees"))
    everyone = votes.select(F.count("*")).scalar()
    usual = shares.groupBy("sign").agg(((F.sum("share") + 0.1) / (everyone + 1)).alias("usual"), F.count("*").alias("pairs"))
    weight = F.lit(0.0)
    for kind, value in WEIGHTS.items():
        weight = F.when(F.startswith("sign", F.lit(f"{kind}:")), value).otherwise(weight)
    # Against a pair without the sign, (share + usual) / (payees + 1) to usual: the gain is what the share adds to that.
    return shares.join(usual, "sign").join(payees, PAIR).select(
        "sign", *PAIR, (weight * F.log((F.col("share") + F.col("usual")) / F.col("usual"))).alias("gain"), (weight / F.col("pairs")).alias("part"),
        F.log(F.col("payees") + 1.0).alias("width"), (F.log(F.col("payees") / everyone) * 0.3).alias("prior"))


def _judge(pairs: list[Row], common: list[Row]) -> Callable[..., Column]:
    """Function of a booking's signs, and of what its rare signs say, that gives its pair."""
    place = {(p.group, p.category): k for k, p in enumerate(pairs)}
    line = {sign: k for k, sign in enumerate(dict.fromkeys(row.sign for row in common))}
    gains, parts = np.zeros((len(line), len(pairs))), np.zeros(len(line))
    for row in common:
        gains[line[row.sign], place[row.group, row.category]] = row.gain
        parts[line[row.sign]] += row.part
    width, prior = np.array([p.width for p in pairs]), np.array([p.prior for p in pairs])
    usual = int(width.argmax())

    @F.pandas_udf("group string, category string")
    def judge(shown: pd.Series, groups: pd.Series, categories: pd.Series, gain: pd.Series, part: pd.Series) -> pd.DataFrame:
        found = []
        for signs, *rare in zip(shown, groups, categories, gain, part):
            known = [line[sign] for sign in signs if sign in line]
            total, weight = gains[known].sum(axis=0), parts[known].sum()
            for group, category, more, share in zip(*rare) if rare[0] is not None else ():
                total[place[group, category]] += more
                weight += share
            score = np.where(total > 0, prior + total - weight * width, -np.inf)  # pairs that share a sign compete
            best = pairs[int(score.argmax()) if total.any() else usual]
            found.append((best.group, best.category))
        return pd.DataFrame(found, columns=PAIR)

    return judge


def suggest_labels(rows: DataFrame, model: DataFrame) -> DataFrame:
    """The most likely pair of each booking: ``iban, row_id, applicant, group, category``.

    Pairs that share a sign with the booking compete; a booking without any known sign gets the pair of most payees.
    Every task gets what the ``COMMON`` signs with the most pairs say and weighs a booking's pairs in its row, so
    they are never shuffled. Only rarer signs, which speak for few pairs, are looked up by a join.
    """
    key, said = ["iban", "row_id"], [*PAIR, "gain", "part"]
    pairs = model.groupBy(*PAIR).agg(F.first("width").alias("width"), F.first("prior").alias("prior")).orderBy(*PAIR).collect()
    if not pairs:
        return rows.select(*key, "applicant", *PAIR).limit(0)
    top = [row.sign for row in model.groupBy("sign").count().orderBy(F.desc("count"), "sign").limit(COMMON).collect()]
    common = F.broadcast(rows.sparkSession.createDataFrame([(sign,) for sign in top], "sign string"))
    judge = _judge(pairs, model.join(common, "sign").select("sign", *said).collect())
    if len(top) < COMMON:
        rows = rows.withColumn("rare", F.lit(None).cast("array<struct<group:string,category:string,gain:double,part:double>>"))
    else:
        rare = rows.select(*key, F.explode(signs()).alias("sign")).join(common, "sign", "left_anti").join(model, "sign")
        rows = rows.join(rare.groupBy(*key).agg(F.collect_list(F.struct(*said)).alias("rare")), key, "left")
    found = rows.select(*key, "applicant", judge(signs(), *[F.col("rare")[c] for c in said]).alias("best"))
    return found.select(*key, "applicant", "best.*")


def hidden_share(labelled: DataFrame, tenth: int = 0) -> DataFrame:
    """Learn without a tenth of the payees and label their bookings: ``payees`` and the share ``right`` that get their pair on most of them."""
    rows = labelled.where("`group` <> '' AND category <> '' AND applicant IS NOT NULL")
    hidden = F.pmod(F.xxhash64("applicant"), F.lit(10)) == tenth
    votes = category_votes(rows.where(hidden)).select("applicant", *[F.col(c).alias(f"_{c}") for c in PAIR])
    ensure_checkpoint_dir(labelled.sparkSession)
    found = suggest_labels(rows.where(hidden), learn_labels(rows.where(~hidden)).checkpoint())
    found = found.groupBy("applicant", *PAIR).agg(F.count("*").alias("n")).join(votes, "applicant")
    same = F.sum(F.when((F.col("group") == F.col("_group")) & (F.col("category") == F.col("_category")), F.col("n")).otherwise(0))
    return found.groupBy("applicant").agg((same * 2 > F.sum("n")).alias("ok")).agg(F.count("*").alias("payees"), F.avg(F.col("ok").cast("int")).alias("right"))
