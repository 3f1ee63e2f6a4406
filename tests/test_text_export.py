"""The text-export reader against a sequential character-by-character parser."""

import os
import random

import duckdb
import pytest

from flatstar.functions.cells import MISSING_TOKENS
from flatstar.plans import text_jobs
from flatstar.sources import text_export

WIDTH = 15


def brute_force(lines_by_file):
    """Sequential parse of each file: (accepted, rejected) as sets of tuples."""
    good, bad = set(), set()
    for name, lines in lines_by_file.items():
        text = "\n".join(line for _, line in lines)
        starts = [no for no, _ in lines]
        offsets, pos = [], 0
        for _, line in lines:
            offsets.append(pos)
            pos += len(line) + 1
        i, n = 0, len(text)
        while i <= n - 1 or (i == n and False):
            start = i
            fields, field, quoted, bad_quote, in_q = [], [], False, False, False
            at_field_start = True
            while i < n:
                ch = text[i]
                if in_q:
                    if ch == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            field.append('"')
                            i += 2
                            continue
                        in_q = False
                        if i + 1 < n and text[i + 1] not in "\t\n":
                            bad_quote = True
                        i += 1
                        continue
                    field.append(ch)
                    i += 1
                    continue
                if ch == '"' and at_field_start:
                    in_q, quoted, at_field_start = True, True, False
                    i += 1
                    continue
                if ch == "\t":
                    fields.append(("".join(field), quoted))
                    field, quoted, at_field_start = [], False, True
                    i += 1
                    continue
                if ch == "\n":
                    break
                field.append(ch)
                at_field_start = False
                i += 1
            fields.append(("".join(field), quoted))
            bad_quote |= in_q
            record = text[start:i]
            i += 1
            line_index = max(k for k, o in enumerate(offsets) if o <= start)
            line_no = starts[line_index]
            if line_no == 1 or record == "":
                continue
            count = len(fields)
            if bad_quote:
                reason = "bad_quote"
            elif count < WIDTH:
                reason = "short"
            elif count > WIDTH:
                reason = "long"
            else:
                reason = None
            if reason is None:
                values = tuple(None if v in MISSING_TOKENS else v for v, _ in fields)
                good.add((name, line_no, *values))
            else:
                bad.add((name, line_no, count, reason, record))
    return good, bad


def load_lines(data_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{data_dir}/export_lines.parquet') ORDER BY file_name, line_no"
    ).fetchall()
    out = {}
    for f, no, line in rows:
        out.setdefault(f, []).append((no, line))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reader_matches_sequential_parser(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    good, bad = brute_force(load_lines(data_dir))
    got_good = {tuple(r) for r in text_jobs.parse_export_lines(spark, data_dir).collect()}
    got_bad = {tuple(r) for r in text_jobs.rejected_export_lines(spark, data_dir).collect()}
    assert got_good == good
    assert got_bad == bad


def test_quoted_newline_tab_and_bad_quote(spark):
    # Made-up export lines for the test: a quoted field with a tab and a
    # newline, a doubled quote, a short line, a long line and a bad quote.
    header = "\t".join(f"f{i}" for i in range(WIDTH))
    lines = [
        header,
        '1\t"a\tb',
        'c""d"' + "\t" + "\t".join(["y"] * (WIDTH - 2)),
        "",
        "2\tshort",
        "\t".join(["3"] * WIDTH) + "\t",
        '4\t"ab"c\t' + "\t".join(["z"] * (WIDTH - 2)),
    ]
    df = spark.createDataFrame([("f.txt", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    from flatstar.sources.text_export import accepted, read_records, rejected

    records = read_records(df)
    good = accepted(records).collect()
    assert len(good) == 1 and good[0]["line_no"] == 2 and good[0][3] == 'a\tb\nc"d'
    reasons = {r["line_no"]: (r["reason"], r["field_count"]) for r in rejected(records).collect()}
    assert reasons == {5: ("short", 2), 6: ("long", WIDTH + 1), 7: ("bad_quote", WIDTH)}


def test_stray_open_and_very_long_quotes(spark, monkeypatch):
    """Made-up lines with quotes anywhere, over many small chunks, against the sequential parser."""
    monkeypatch.setattr(text_export, "CHUNK_LINES", 3)
    rnd = random.Random(11)
    rest = "\t".join(["z"] * (WIDTH - 1))
    files = {"stray": ["h", 'tube 5" steel\t' + rest, "a\t" + rest, '"' + 'x""' * 50_000 + '"\t' + rest, "b\t" + rest, '"never closed\t' + rest, "c"]}
    for k in range(60):
        files[f"f{k}"] = ["h"] + ["".join(rnd.choices('"\ta', (4, 2, 3), k=rnd.randrange(9))) + rnd.choice(["", "\t" + rest]) for _ in range(12)]
    numbered = {f: list(enumerate(lines, 1)) for f, lines in files.items()}
    df = spark.createDataFrame([(f, n, x) for f, lines in numbered.items() for n, x in lines], "file_name string, line_no long, line string")
    records = text_export.read_records(df).cache()
    good, bad = brute_force(numbered)
    assert {tuple(r) for r in text_export.accepted(records).collect()} == good
    assert {tuple(r) for r in text_export.rejected(records).collect()} == bad
