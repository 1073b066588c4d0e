"""Line removal against plain Python over small and odd rows."""

from collections import defaultdict

from cellar.llm.lines import without_repeated_lines


def brute(docs):
    upper = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(upper)
    holders = defaultdict(set)
    for d, text in docs:
        for line in (text or "").split("\n"):
            if d is not None and len(key(line)) >= 20:
                holders[key(line)].add(d)
    out = []
    for d, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if d is None or len(holders[key(x)]) < 3 or d == max(holders[key(x)])]
        out.append((d, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_lines_equal_plain_python(spark):
    notice, accented = "All rights reserved, whatever they are", "Élan vital et autres Éclats du jour"
    docs = [(i, f"{notice if i % 2 else notice.upper()}\nown line number {i} of this text\n{'short' if i % 3 else accented}  ")
            for i in range(12)]
    docs += [(20, None), (21, ""), (22, "\n\n"), (23, f" \t{notice}\r\n{notice}"), (24, accented.lower()), (None, notice),
             (5, notice + "\nsecond row of one document"), (25, "x" * 200_000), (26, "twice only in two documents"),
             (27, "twice only in two documents")]
    frame = spark.createDataFrame([(d, t, "kept") for d, t in docs], "doc_id long, text string, lines string").repartition(3)
    out = without_repeated_lines(frame)
    assert out.columns == ["doc_id", "text", "lines", "lines_before", "lines_dropped"]
    got = sorted(((r.doc_id, r.text, r.lines_before, r.lines_dropped) for r in out.collect()), key=str)
    assert got == brute(docs)


def test_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
