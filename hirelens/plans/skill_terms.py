"""Find tools and languages in job descriptions that the list of skill terms lacks."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nulls import nulled
from ..functions.patterns import SPACE_CHAR
from ..functions.skills import DESCRIPTION_SKILLS

#: Words: runs of letters, digits and + # . / - that begin and end as names of tools do.
WORD = r"[a-z0-9](?:[a-z0-9+#./-]*[a-z0-9+#])?"
#: Fewest postings that a term must occur in.
LEAST_POSTINGS = 3


def discover_skill_terms(details: DataFrame) -> DataFrame:
    """Words that stand where known skills stand: term, n (postings) and score.

    The context of a word is the pair of tokens around it. ``score`` is the
    share of a word's contexts in which a known skill occurs somewhere, with
    each context counted once for each posting.
    """
    known = sorted({word for term in DESCRIPTION_SKILLS for word in term.lower().split(" ")})
    lowered = F.translate(nulled("job_description"), string.ascii_uppercase, string.ascii_lowercase)
    # Each other character but white space is a token of its own.
    tokens = F.regexp_extract_all(lowered, F.lit(f"({WORD}|(?!{SPACE_CHAR})(?s:.))"), 1)
    placed = F.transform("tokens", lambda t, i: F.struct(
        t.alias("term"), F.struct(F.get("tokens", i - 1).alias("before"), F.get("tokens", i + 1).alias("after")).alias("context")))
    words = (details.select("job_id", tokens.alias("tokens")).where(F.size("tokens") > 0)
             .select("job_id", F.explode(F.filter(placed, lambda w: w["term"].rlike("^[a-z0-9]"))).alias("w"))
             .select("job_id", "w.*").distinct())
    of_skills = words.where(F.col("term").isin(known)).select(F.col("context").alias("skill_context")).distinct()
    others = words.where(~F.col("term").isin(known) & F.col("term").rlike("[a-z]"))
    marked = others.join(of_skills, F.col("context").eqNullSafe(F.col("skill_context")), "left")
    # Contexts of a posting are counted first, so a frequent word sends one row for each posting at most.
    per_posting = marked.groupBy("term", "job_id").agg(F.count("*").alias("contexts"), F.count("skill_context").alias("hits"))
    return (per_posting.groupBy("term").agg(F.count("job_id").alias("n"), (F.sum("hits") / F.sum("contexts")).alias("score"))
            .where(F.col("n") >= LEAST_POSTINGS))
