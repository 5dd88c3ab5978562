from hirelens.llm.quotations import link_quotations


def linked(spark, rows):
    df = spark.createDataFrame(rows, "list string, n int, text string").selectExpr("*", "0 as root", "'' as scope")
    return {(r.list, r.n): (r.parent, r.root, r.depth, r.body) for r in link_quotations(df, "list", "n").collect()}


def test_nested_quotes_make_a_conversation(spark):
    # Messages made up for the test.
    got = linked(spark, [
        ("a", 1, "Shall we meet?\nAt noon."),
        ("a", 2, "> shall  we meet?\n> At noon.\nYes, gladly."),
        ("a", 3, ">> Shall we meet?\n> Yes, gladly.\n\nWhere?"),
        ("a", 4, "> > Yes, gladly.\n>Where?\r\nHere."),
        ("a", 5, "> never written\nNew topic"),
        ("b", 2, "> Shall we meet?\nanother list"),
        ("a", 6, ">>> Shall we meet?\nonly the deepest is left"),
        ("a", 7, None), ("a", 8, "")])
    assert got == {
        ("a", 1): (None, 1, 0, "Shall we meet?\nAt noon."), ("a", 2): (1, 1, 1, "Yes, gladly."),
        ("a", 3): (2, 1, 2, "Where?"), ("a", 4): (3, 1, 3, "Here."), ("a", 5): (None, 5, 0, "> never written\nNew topic"),
        ("b", 2): (None, 2, 0, "> Shall we meet?\nanother list"), ("a", 6): (1, 1, 1, "only the deepest is left"),
        ("a", 7): (None, 7, 0, ""), ("a", 8): (None, 8, 0, "")}


def test_lines_that_only_look_like_quotes_stay(spark):
    # Messages made up for the test.
    got = linked(spark, [("a", 1, "How?"), ("a", 2, "> How?\n>\n>>> x = 1\n> 5 is the limit"), ("a", 3, ">>> x = 1")])
    assert got["a", 2] == (1, 1, 1, ">>> x = 1\n> 5 is the limit") and got["a", 3] == (None, 3, 0, ">>> x = 1")


def test_long_chain_common_line_and_ties(spark):
    # Every message says hello; the first to do so is the source.
    rows = [("a", i, f"> m{i - 1}\nm{i}\nhello") for i in range(1, 40)] + [("a", 99, "> hello\n> m7 \nx" + "y" * 9999)]
    got = linked(spark, rows)
    assert all(got["a", i][:3] == (i - 1 or None if i > 1 else None, 1, i - 1) for i in range(1, 40))
    assert got["a", 99][0] == 1


def test_null_keys_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([(None, 1, "x"), ("a", None, "> x"), ("a", 1, "x"), ("a", 2, "> x"), ("a", 2, "> x")],
                               "list string, n int, text string")
    got = sorted(map(tuple, link_quotations(df, "list", "n").collect()), key=str)
    assert got == sorted([(None, 1, None, 1, 0, "x"), ("a", None, None, None, 0, "> x"), ("a", 1, None, 1, 0, "x"),
                          ("a", 2, 1, 1, 1, ""), ("a", 2, 1, 1, 1, "")], key=str)
    assert link_quotations(df.limit(0), "list", "n").collect() == []
