"""Find secrets in every version of a text, scanning each different content once.

The ledger is a table of what has been scanned: one row for each content (by
its SHA-256) and rule, with the version of the rule and the spans it found. A
scan reads only the contents and rule versions that the ledger lacks. Findings
are joined back to every row that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.positions import unused_name


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has ``least`` characters or more.

    Matches are leftmost and do not overlap; one that is too short still uses
    up its characters. Change ``version`` with the pattern.
    """

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


#: Passwords and keys given a value, cloud access keys of 20 characters or more, and
#: hexadecimal strings of 24 or more. Only the value of the first has its length checked
#: after the match: a short one may hide the start of another.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", "[0-9a-f]{24,}", 0, 24),
)
LEDGER = "blob string, kind string, version int, spans array<struct<start:bigint,end:bigint>>"


def content_id(text: Column) -> Column:
    """The SHA-256 of a text in UTF-8, in lower-case hexadecimal (null: as empty)."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan(versions: DataFrame, ledger: DataFrame | None = None, text_col: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows to add to the ledger: what each rule finds in contents it has not seen.

    Spans are in code points, end exclusive. A content without findings gets a
    row with no spans, so it is not scanned again. Null texts are empty ones.
    Only ``text_col`` of ``versions`` is read.
    """
    texts = versions.select(content_id(F.col(text_col)).alias("blob"), F.col(text_col).alias("text"))
    # One text for each content; copies are dropped before they are sent anywhere.
    texts = texts.dropDuplicates(["blob"])
    if ledger is not None:
        known = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("known"))
        texts = texts.join(known, "blob", "left")
    else:
        texts = texts.withColumn("known", F.lit(None).cast("array<struct<kind:string,version:int>>"))
    found = F.array(*[F.when(
        ~F.coalesce(F.array_contains("known", F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))),
                    F.lit(False)),
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), _matches(F.col("text"), r).alias("parts")))
        for r in rules])
    scanned = texts.select("blob", F.explode(F.filter(found, lambda x: x.isNotNull())).alias("f")).select("blob", "f.*")
    # A match starts where all before it ends: the sum of the lengths so far.
    so_far = Window.partitionBy("blob", "kind", "version").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    hits = (scanned.select("blob", "kind", "version", F.posexplode_outer("parts").alias("pos", "part"))
            .withColumn("end", F.sum(F.col("part.gap") + F.col("part.size")).over(so_far))
            .withColumn("start", F.col("end") - F.col("part.size")))
    return hits.groupBy("blob", "kind", "version").agg(F.sort_array(F.collect_list(
        F.when(F.col("part.counts"), F.struct("start", "end")))).alias("spans"))


def update_ledger(versions: DataFrame, path: str, text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``path`` lacks, add it there and return the whole ledger.

    A ledger that does not exist yet is started. Only one job at a time may
    add to a ledger.
    """
    reader = versions.sparkSession.read.schema(LEDGER)
    try:
        ledger = reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        ledger = None
    scan(versions, ledger, text_col, rules).write.mode("append").parquet(path)
    return reader.parquet(path)


def _matches(text: Column, rule: Rule) -> Column:
    """For each match: the characters between it and the one before, its size, and whether it counts."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    group = whole if rule.group == 0 else F.regexp_extract_all(text, pattern, F.lit(rule.group))
    counts = F.exists(group, lambda g: F.char_length(g) >= rule.least)
    parts = F.zip_with(
        F.zip_with(F.slice(F.split(text, rule.pattern, -1), 1, F.size(whole)), whole,
                   lambda gap, m: F.struct(F.char_length(gap).alias("gap"), F.char_length(m).alias("size"))),
        group, lambda s, g: F.struct(s["gap"].alias("gap"), s["size"].alias("size"),
                                     (F.char_length(g) >= rule.least).alias("counts")))
    return F.when(counts, parts)


def findings(versions: DataFrame, ledger: DataFrame, text_col: str = "text",
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All rows and columns of ``versions`` with ``secrets``: (start, rank, kind, end) in order.

    ``rank`` is the rule's place in ``rules``; spans are ordered by start, then
    rank. Rows whose content was not scanned, or has none, get an empty array.
    """
    blob = unused_name(versions, "_blob")
    wanted = F.array(*[F.struct(F.lit(r.kind), F.lit(r.version), F.lit(i)) for i, r in enumerate(rules)])
    rank = F.filter(wanted, lambda w: (w["col1"] == F.col("kind")) & (w["col2"] == F.col("version")))[0]["col3"]
    spans = (ledger.where(F.size("spans") > 0).select("blob", "kind", rank.alias("rank"), F.explode("spans").alias("s"))
             .where("rank is not null").groupBy(F.col("blob").alias(blob)).agg(F.sort_array(F.collect_list(F.struct(
                 F.col("s.start").alias("start"), "rank", "kind", F.col("s.end").alias("end")))).alias("secrets")))
    # The digest is a column before the join, so a caller that drops the text never sends it anywhere.
    versions = versions.drop("secrets")
    return (versions.withColumn(blob, content_id(F.col(f"`{text_col}`"))).join(spans, blob, "left")
            .select(*[F.col(f"`{c}`") for c in versions.columns], F.coalesce("secrets", F.array().cast(
                "array<struct<start:bigint,rank:int,kind:string,end:bigint>>")).alias("secrets")))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mark``."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit("").alias("done"))

    def replace(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["end"] + 1).cast("int"), (s["start"] - state["end"]).cast("int"))
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"),
                        F.when((s["start"] < state["end"]), state["done"])
                        .otherwise(F.concat(state["done"], gap, F.lit(mark))).alias("done"))

    rest = F.aggregate(secrets, start, replace, lambda s: F.concat(
        s["done"], F.substring(text, (s["end"] + 1).cast("int"), F.char_length(text))))
    return F.when(F.size(secrets) > 0, rest).otherwise(text)
