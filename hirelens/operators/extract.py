"""Page extraction as two Arrow batch passes: one over search-result pages, one over
posting pages.

Each pass ships the page rows (the html and a few narrow key columns, which
pass straight through) to Python, parses every page once and returns raw
values; defaults, positional date alignment, id parsing and every later
step are Spark expressions. Pages travel in parts of ``PART_CHARS`` characters:
Spark fills an Arrow batch with up to 10,000 rows, and Python holds two batches
at a time, so rows must be small for a task to stay small. Besides these, a task
holds ``PAGES_AT_ONCE`` pages with their parsed values and one page's element tree.
Filters that drop pages (known ids, kinds) must be applied *before* a pass:
Catalyst cannot push them through it.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import html_dom, page_fields
from ..functions.urls import detail_url

NA = "N/A"
UNKNOWN = "未知"
ANY = "不拘"
NONE = "無"
ERROR = "--"
#: Tools default of the integrated crawl ('--') and of the detail crawl ('不拘').
TOOLS_DEFAULT = ERROR
DETAIL_CRAWL_TOOLS_DEFAULT = ANY
#: Fewer cards than this on a page is reported as a short page.
FEW_CARDS = 10
#: Parsed pages that a task collects before it hands them on.
PAGES_AT_ONCE = 50
#: Characters of a page that are sent to Python in one row.
PART_CHARS = 1000

S = T.StringType()
ARR = T.ArrayType(S)

CARD = T.StructType([T.StructField(n, t, True) for n, t in [
    ("card_pos", T.IntegerType()), ("job_title", S), ("job_id", S), ("company", S),
    ("industry", S), ("location", S), ("experience", S), ("education", S), ("salary", S),
    ("tags", ARR),
]])

LIST_PASS = T.StructType([
    T.StructField("snapshot_id", T.LongType(), True),
    T.StructField("title", S, True),
    T.StructField("dates", ARR, True),
    T.StructField("cards", T.ArrayType(CARD), True),
    T.StructField("failed_html", S, True),
])

DETAIL_PASS = T.StructType([T.StructField(n, t, True) for n, t in [
    ("snapshot_id", T.LongType()), ("title", S), ("has_description", T.BooleanType()),
    ("has_tables", T.BooleanType()), ("job_description", S), ("job_categories", ARR),
    ("tools", ARR), ("work_skills", ARR), ("languages", S), ("other_conditions", S),
    ("management_responsibility", S), ("work_shift", S), ("remote_work", S), ("bt_exp", S),
    ("failed_html", S),
]])


def _ship_by_value() -> None:
    """Send the page helpers to Python workers with the function, so executors
    need not have this package installed."""
    from pyspark import cloudpickle
    for mod in (html_dom, page_fields, sys.modules[__name__]):
        try:
            cloudpickle.register_pickle_by_value(mod)
        except (ValueError, AttributeError):
            pass


def _in_parts(pages: DataFrame) -> DataFrame:
    """Pages as rows of at most ``PART_CHARS`` characters of html, in order; ``part`` counts from 0.

    An absent page stays one row without html, an empty one a row with empty html.
    """
    parts = F.regexp_extract_all("html", F.lit(f"(?s).{{1,{PART_CHARS}}}|^$"), F.lit(0))
    return pages.select(*[c for c in pages.columns if c != "html"], F.posexplode_outer(parts).alias("part", "html"))


def _whole_pages(batches):
    """Put the parts of pages together again, ``PAGES_AT_ONCE`` pages at a time.

    The parts of a page follow each other, but a page may go on in the next batch.
    """
    rows, parts = [], []

    def pages():
        others = pa.concat_batches(rows)
        html = pa.array([None if p[0] is None else "".join(p) for p in parts], type=pa.string())
        return pa.RecordBatch.from_arrays([*others.columns, html], names=[*others.schema.names, "html"])

    for batch in batches:
        others = batch.select([n for n in batch.schema.names if n not in ("part", "html")])
        for at, (part, html) in enumerate(zip(batch["part"].to_pylist(), batch["html"])):
            if part:
                parts[-1].append(html.as_py())
                continue
            if len(parts) == PAGES_AT_ONCE:
                yield pages()
                rows, parts = [], []
            rows.append(others.take(pa.array([at])))  # a copy: a slice would keep the batch in memory
            parts.append([html.as_py()])
    if parts:
        yield pages()


def _page_pass(parse_page, parsed_schema: T.StructType):
    """An Arrow batch function: keep every input column but html, append parsed fields."""
    names = [f.name for f in parsed_schema.fields if f.name != "snapshot_id"]
    types = [_arrow_type(parsed_schema[n].dataType) for n in names]

    def run(batches):
        for whole in batches:
            keep = [i for i, n in enumerate(whole.schema.names) if n != "html"]
            for start in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(start, PAGES_AT_ONCE)
                parsed = [parse_page(h.as_py()) for h in batch.column("html")]
                arrays = [batch.column(i) for i in keep]
                arrays += [pa.array([p.get(n) for p in parsed], type=t) for n, t in zip(names, types)]
                yield pa.RecordBatch.from_arrays(
                    arrays, names=[batch.schema.names[i] for i in keep] + names)

    return run


def _list_page(html):
    fields = page_fields.list_page_fields(html)
    return _keep_failed(fields, html, not fields["cards"])


def _detail_page(html):
    fields = page_fields.detail_page_fields(html)
    return _keep_failed(fields, html, not fields["has_description"] and not fields["has_tables"])


def _keep_failed(fields, html, empty):
    """Add the html of a page that cannot be used, so that it can be set aside without a join."""
    if empty or page_fields.CHALLENGE_TITLE in (fields["title"] or ""):
        return {**fields, "failed_html": html}
    return fields


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


def _run(pages: DataFrame, parse_page, parsed_schema: T.StructType) -> DataFrame:
    _ship_by_value()
    keep = [f for f in pages.schema.fields if f.name != "html"]
    out = T.StructType(keep + [f for f in parsed_schema.fields if f.name != "snapshot_id"])
    parse = _page_pass(parse_page, parsed_schema)
    return _in_parts(pages).mapInArrow(lambda parts: parse(_whole_pages(parts)), out)


def parse_list_pages(pages: DataFrame) -> DataFrame:
    """Per list page: the page's other columns plus ``title``, ``dates`` and ``cards`` (raw).

    Select only the page columns needed downstream before calling: every
    column passes through Python.
    """
    return _run(pages, _list_page, LIST_PASS)


def parse_detail_pages(pages: DataFrame) -> DataFrame:
    """Per detail page: the page's other columns plus the raw detail fields."""
    return _run(pages, _detail_page, DETAIL_PASS)


def is_challenge(title_col: str = "title"):
    return F.coalesce(F.col(title_col).contains(page_fields.CHALLENGE_TITLE), F.lit(False))


def cards_from_pages(parsed: DataFrame) -> DataFrame:
    """One row per card with the crawler's text fields ('N/A' when absent).

    ``update_date`` is the page's date at the card's position (positions
    count every card); ``tags`` are joined with ', '.
    """
    c = F.col("card")
    na = F.lit(NA)
    return (parsed.select("*", F.explode("cards").alias("card"))
            .select(
                "snapshot_id", "url", "page", "fetched_at",
                c["card_pos"].alias("card_pos"),
                F.coalesce(c["job_title"], na).alias("job_title"),
                F.coalesce(c["job_id"], na).alias("job_id"),
                F.coalesce(c["company"], na).alias("company"),
                F.coalesce(c["industry"], na).alias("industry"),
                F.coalesce(c["location"], na).alias("location"),
                F.coalesce(c["experience"], na).alias("experience"),
                F.coalesce(c["education"], na).alias("education"),
                F.coalesce(c["salary"], na).alias("salary"),
                F.when(F.size(c["tags"]) > 0, F.array_join(c["tags"], ", ")).otherwise(na)
                .alias("tags"),
                F.coalesce(F.get(F.col("dates"), c["card_pos"]), na).alias("update_date"),
                F.col("url").alias("source_url"),
            ))


def with_detail_url(cards: DataFrame) -> DataFrame:
    return cards.withColumn("detail_url", F.when(F.col("job_id") != NA, detail_url(F.col("job_id"))))


def detail_records(parsed: DataFrame, tools_default: str = TOOLS_DEFAULT) -> DataFrame:
    """Detail fields with the crawler's defaults; raw availability kept in ``has_description``."""
    def listed(col: str, default: str):
        return F.when(F.size(col) > 0, F.col(col)).otherwise(F.array(F.lit(default)))

    def text(col: str, default: str):
        return F.coalesce(F.col(col), F.lit(default))

    return parsed.select(
        "snapshot_id", "url", "job_id", "page", "fetched_at", "has_description", "title",
        "has_tables",
        F.coalesce(F.nullif(F.col("job_description"), F.lit("")), F.lit(UNKNOWN)).alias("job_description"),
        listed("job_categories", UNKNOWN).alias("job_categories"),
        text("management_responsibility", UNKNOWN).alias("management_responsibility"),
        text("work_shift", UNKNOWN).alias("work_shift"),
        text("remote_work", UNKNOWN).alias("remote_work"),
        text("bt_exp", UNKNOWN).alias("bt_exp"),
        F.coalesce(F.nullif(F.col("languages"), F.lit("")), F.lit(ANY)).alias("languages"),
        listed("tools", tools_default).alias("tools"),
        listed("work_skills", ANY).alias("work_skills"),
        text("other_conditions", NONE).alias("other_conditions"),
        F.col("job_description").alias("raw_description"),
    )


def page_audit(parsed_lists: DataFrame) -> DataFrame:
    """Per list page: card and date counts and warning flags."""
    n_cards = F.size("cards")
    n_dates = F.size("dates")
    return parsed_lists.select(
        "snapshot_id", "url",
        n_cards.cast("int").alias("n_cards"),
        n_dates.cast("int").alias("n_dates"),
        (n_cards == 0).alias("no_cards"),
        ((n_cards > 0) & (n_cards < FEW_CARDS)).alias("few_cards"),
        (n_dates < n_cards).alias("dates_short"),
        F.exists("cards", lambda c: c["industry"].isNull()).alias("missing_industry"),
        is_challenge().alias("challenge"),
    )
