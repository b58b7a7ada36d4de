"""Shared lines are dropped as a plain version does it."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.llm.lines import WHITE_SPACE, without_shared_lines

SCHEMA = "doc_id long, text string, row string, dropped int"


def plain(docs: list[tuple], least: int, most: int) -> dict:
    """The kept text by (id, text), from nested loops."""
    low = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE_SPACE))
    order = lambda i: (i is None, i or 0)
    holders: dict[str, set] = {}
    for i, text, *_ in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(low(line), set()).add(order(i))
    goes = lambda i, key: len(key) >= least and len(holders[key]) > most and order(i) != min(holders[key])
    return {(i, text): [line for line in (text or "").split("\n") if not goes(i, low(line))] for i, text, *_ in docs}


def test_shared_lines_equal_plain_version(spark):
    long_line, other = "Licensed to all who ask", "ÄÖ second shared line"
    docs = [
        (5, f"{long_line}\nown text of five\n{long_line}", "a", 1),
        (2, f"\t {long_line.upper()} \r\nown text of two\nshort", "b", 2),
        (3, f"short\n{other}\n\n{long_line}\n", "c", 3),
        (3, f"short\n{other}\n\n{long_line}\n", "c", 3),
        (9, other, "d", 4),
        (9, other.lower(), "d", 4),
        (None, f"{other}\nx", "e", 5),
        (None, None, "f", 6),
        (7, "", "g", 7),
        (8, "\n\n", "h", 8),
        (11, "\n".join(f"line {i} of many lines" for i in range(3000)), "i", 9),
        (12, "\n".join(f"line {i} of many lines" for i in range(0, 6000, 2)), "j", 10),
    ]
    table = spark.createDataFrame(docs, SCHEMA)
    for least, most in ((10, 1), (1, 1), (10, 2)):
        want = plain(docs, least, most)
        got = without_shared_lines(table, least, most).collect()
        assert len(got) == len(docs)
        for row in got:
            lines = want[row.doc_id, row.text]
            assert row.kept_text == "\n".join(lines)
            assert row.n_lines == len((row.text or "").split("\n"))
            assert row.n_dropped == row.n_lines - len(lines)


def test_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "x", 1)], SCHEMA).withColumns({"kept_text": F.lit(0), "id": F.lit(7), "lines": F.lit(8)})
    done = without_shared_lines(docs)
    assert done.columns == ["doc_id", "text", "row", "dropped", "id", "lines", "n_lines", "n_dropped", "kept_text"]
    assert done.first()[:6] == (1, "a", "x", 1, 7, 8)
    assert without_shared_lines(docs.limit(0)).isEmpty()
