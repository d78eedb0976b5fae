import csv
import io
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from oracle import assert_same_rows, duck, rows_of_spark

from lakeforge.jobs import cars, crops
from lakeforge.streaming import file_upsert


def _lines(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_car_and_crop_rows_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    assert_same_rows(cars.car_rows(cars.car_lines(spark, root)), con, cars.CAR_ROWS_SQL)
    assert_same_rows(cars.cars_origin_summary(spark, root), con, cars.ORIGIN_SUMMARY_SQL, ordered=True)
    assert_same_rows(crops.crop_rows(crops.crop_lines(spark, root)), con, crops.CROP_ROWS_SQL)
    assert_same_rows(crops.crops_yield_by_state_year(spark, root), con, crops.YIELD_BY_STATE_YEAR_SQL)


def _csv_records(rows, header=True):
    """Brute force: each file's text through Python's csv module (header mapped by name)."""
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append((r["line_no"], r["line"]))
    out = []
    for f, lines in by_file.items():
        text = "".join(re.sub("\r$", "", line) + "\n" for _, line in sorted(lines))
        records = [rec for rec in csv.reader(io.StringIO(text)) if rec]
        names = [n.strip().lower() for n in records[0]] if header else None
        for rec in records[1:] if header else records:
            out.append((names, rec))
    return out


def test_stream_merges_many_small_files_in_few_batches(spark, tmp_path, monkeypatch):
    # made-up extracts: file k reports incident k and reports incident 0 again
    landing = tmp_path / "landing"
    landing.mkdir()
    for k in range(12):
        (landing / f"{k:02d}.csv").write_text(f"header\nI{k:02d},{k:02d}\nI00,{k:02d}\n")
    want = [("I00", 11)] + [(f"I{k:02d}", k) for k in range(1, 12)]
    for name, least, n_batches in (("whole", 1 << 30, 1), ("halves", 1, 2)):
        monkeypatch.setattr(file_upsert, "LEAST_BATCH", least)
        store = str(tmp_path / name)
        table = file_upsert.run_crime_upsert(spark, str(landing), store, f"{store}/_checkpoint")
        assert sorted((r.incident_number, r.offense_code) for r in table.collect()) == want
        assert sum(c.isdigit() for c in os.listdir(f"{store}/_checkpoint/commits")) == n_batches


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_token_csv_renamed_matches_python_csv(spark, request, which):
    from lakeforge.jobs import tokens

    root = request.getfixturevalue(which)
    out = tokens.tokens_csv_renamed(spark, root)
    assert out.columns == ["sentenceid", "tokenid", "semioticclass", "inputtoken", "outputtoken"]
    want = []
    for names, rec in _csv_records(_lines(root, "token_csv_lines")):
        value = {n: (rec[i] if i < len(rec) and rec[i] != "" else None) for i, n in enumerate(names)}
        want.append(tuple(value.get(h.lower()) for h in tokens.HEADER))
    assert sorted(rows_of_spark(out), key=repr) == sorted(want, key=repr)


def _records_with_lines(rows):
    """Brute force: (file, first line, {header name: value}) per CSV record, header per file."""
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append((r["line_no"], re.sub("\r$", "", r["line"])))
    out = []
    for f, lines in by_file.items():
        lines.sort()
        header, buf, start, quotes = None, [], None, 0
        for n, line in lines:
            if not buf and line == "":
                continue
            if not buf:
                start = n
            buf.append(line)
            quotes += line.count('"')
            if quotes % 2:
                continue
            rec = next(csv.reader(io.StringIO("\n".join(buf))))
            buf, quotes = [], 0
            if header is None:
                header = [h.strip().lower() for h in rec]
                continue
            out.append((f, start, {h: (rec[i] if i < len(rec) and rec[i] != "" else None) for i, h in enumerate(header)}))
    return out


def _made_up_extracts(spark):
    """Two extracts invented for these tests, with repeated, empty and NULL incident numbers and lines that come twice."""
    rows = []
    for f in ("a.csv", "b.csv"):
        keys = ["header", *(f"I{i % 40}" for i in range(60)), "", "\\N", "I7", f"only-{f}"]
        rows += [(f, n, f"{k},{n},group,{'' if n % 3 else f},D{n % 4}") for n, k in enumerate(keys, 1)]
    return spark.createDataFrame([*rows, *rows[50:]], "source_file string, line_no long, line string")
