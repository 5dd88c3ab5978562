import random
import re

from pyspark.sql import functions as F

from hirelens.llm.secrets import RULES, Rule, content_id, findings, redact, scan, update_ledger

# All credentials here are made up for the test.
PIECES = ["password", "PassWD", "token", "secret", "api_key", "ApiKey", ":", "=", " ", '"', "'", "abc", "abcdef",
          "AKIA", "ABCDEFGH1234567890", "0123456789abcdef", "deadbeef01", "\n", "é", "😀", ".", "-", "K"]


def brute_force(text):
    out = []
    for rank, (kind, pattern, group, least) in enumerate([
            ("assign", r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]):
        flags = re.A
        if kind == "assign":
            head, tail = pattern.split("([A-Za", 1)
            pattern = f"(?i:{head})([A-Za{tail}"
        for m in re.finditer(pattern, text or "", flags):
            if len(m[group]) >= least:
                out.append((m.start(), rank, kind, m.end()))
    return sorted(out)


def test_matches_plain_patterns(spark):
    rng = random.Random(3)
    texts = [None, "", "no", "secret: token = abcdef", "x" * 20000 + " token=abcdefg"]
    texts += ["".join(rng.choice(PIECES) for _ in range(rng.randrange(40))) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").selectExpr("*", "1 as blob")
    rows = findings(docs, scan(docs)).withColumn("clean", redact(F.col("text"), F.col("secrets"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.secrets] == brute_force(texts[r.doc_id]), repr(texts[r.doc_id])
        hidden = list(texts[r.doc_id] or "")
        for start, _, _, end in brute_force(texts[r.doc_id]):
            hidden[start:end] = [None] * (end - start)
        shown = re.escape("".join(c or "\0" for c in hidden))
        if texts[r.doc_id] is not None:
            assert re.fullmatch(re.sub("(\\\\\0|\0)+", lambda _: r"(\[secret\])+", shown), r.clean)


def test_only_unseen_contents_and_rules_are_scanned(spark):
    first = spark.createDataFrame([("a", "token=abcdef"), ("b", "clean"), ("c", "clean")], "path string, text string")
    ledger = spark.createDataFrame(scan(first).collect(), scan(first).schema)
    assert ledger.count() == 2 * len(RULES)
    more = first.union(spark.createDataFrame([("d", "new"), (None, None)], first.schema))
    added = scan(more, ledger).collect()
    assert len(added) == 2 * len(RULES)
    newer = (*RULES[:2], Rule("hex", "[0-9A-F]+", 0, 4, version=2))
    assert {(r.kind, r.version) for r in scan(first, ledger, rules=newer).collect()} == {("hex", 2)}
    assert findings(more, ledger).where("size(secrets) > 0").select("path").collect() == [("a",)]


def test_a_kept_ledger_grows_by_new_contents_only(spark, tmp_path):
    path = str(tmp_path / "ledger")
    first = spark.createDataFrame([("token=abcdef", 1, 2)], "text string, _blob int, secrets int")
    assert update_ledger(first, path).count() == len(RULES)
    assert update_ledger(first, path).count() == len(RULES)
    ledger = update_ledger(first.union(spark.createDataFrame([("new", 3, 4)], first.schema)), path)
    assert ledger.count() == 2 * len(RULES)
    (row,) = findings(first, ledger).collect()
    assert row._blob == 1 and [s.kind for s in row.secrets] == ["assign"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert scan(docs).collect() == [] and findings(docs, scan(docs)).collect() == []
    assert spark.range(1).select(content_id(F.lit(None).cast("string"))).first()[0].startswith("e3b0c442")
