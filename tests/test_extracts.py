"""Extract cleanups on invented fragments, and the quarantine / kept split."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from spendscore.functions import parse_amount
from spendscore.plans.extracts import (
    allocation_rows,
    breakdown_rows,
    page_extractions,
    quarantined_fragments,
    with_page_kind,
)

SCHEMA = ("fragment_id long, source_file string, page_no int, line_no int, extracted_at timestamp, "
          "c0 string, c1 string, c2 string, c3 string, c4 string, c5 string, c6 string")
T0 = dt.datetime(2026, 7, 1, 8, 0, 0)


def _frag(i, file, page, line, cells, later=0):
    cells = list(cells) + [None] * (7 - len(cells))
    return (i, file, page, line, T0 + dt.timedelta(seconds=line, days=later), *cells)


def _fragments(spark):
    # Invented page rows: an allocation page, a breakdown page and a mixed document.
    rows = [
        _frag(1, "alloc.pdf", 1, 1, ["County", "Total Budget", "Health Total", "Health Recurrent", "Health Development"]),
        _frag(2, "alloc.pdf", 1, 2, ["Alpha", "1,000", "500", "300", "200"]),
        _frag(3, "alloc.pdf", 1, 3, [None] * 7),
        _frag(4, "alloc.pdf", 1, 4, ["Beta County", "2,000", "800", "500", "300"]),
        _frag(5, "alloc.pdf", 1, 5, ["Note: amounts in shillings", None]),
        _frag(6, "alloc.pdf", 1, 6, ["Gamma", "1,2O0", "1", "1", "0"]),
        _frag(7, "alloc.pdf", 1, 7, ["Total", "3,000", "1,300", "800", "500"]),
        _frag(10, "mixed.pdf", 2, 1, [None, "Recurrent breakdown", None, None, None, "Development breakdown", None]),
        _frag(11, "mixed.pdf", 2, 2, ["County", "Personnel Operations", "Drugs", "Training", "Other", "Buildings Equipment", "Grants"]),
        _frag(12, "mixed.pdf", 2, 3, ["Alpha", "100  50", "-", "20", "30", "60 40", "100"]),
        _frag(13, "mixed.pdf", 2, 4, ["Delta", "7,000", "1", "2", "3", "- -", "4"]),
        _frag(14, "mixed.pdf", 2, 5, [None] * 7),
        # the same allocation page extracted again later with new ids
        _frag(21, "alloc.pdf", 1, 2, ["Alpha", "1,000", "500", "300", "200"], later=3),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_allocation_rows(spark):
    kinded = with_page_kind(_fragments(spark))
    got = sorted(tuple(r) for r in allocation_rows(kinded.filter(~F.col("is_breakdown"))).collect())
    assert got == [("Alpha", "1,000", "500", "300", "200"), ("Alpha", "1,000", "500", "300", "200"),
                   ("Total", "3,000", "1,300", "800", "500")]


def test_breakdown_rows_split_cells(spark):
    kinded = with_page_kind(_fragments(spark))
    got = {r.County: r for r in breakdown_rows(kinded.filter(F.col("is_breakdown"))).collect()}
    assert set(got) == {None, "Alpha", "Delta"}  # the super-header row stays
    assert (got["Alpha"].Personnel_Emoluments, got["Alpha"].Operations_Maintenance) == ("100", "50")
    assert (got["Delta"].Personnel_Emoluments, got["Delta"].Operations_Maintenance) == ("7,000", None)
    assert (got["Delta"].Buildings, got["Delta"].Equipment_Furniture) == ("-", "-")


def test_quarantine_plus_kept_is_everything(spark):
    frags = _fragments(spark)
    reasons = {r.fragment_id: r.reason for r in quarantined_fragments(frags).collect()}
    assert reasons == {1: "header", 3: "blank", 4: "header", 5: "non_numeric", 6: "non_numeric",
                       11: "header", 14: "blank"}
    kinded = with_page_kind(frags)
    kept = allocation_rows(kinded.filter(~F.col("is_breakdown"))).count() + breakdown_rows(
        kinded.filter(F.col("is_breakdown"))).count()
    assert kept + len(reasons) == frags.count()


def test_repeated_pages(spark):
    rows = page_extractions(_fragments(spark)).collect()
    assert {(r.source_file, r.page_no) for r in rows} == {("alloc.pdf", 1)}
    trusted = [r for r in rows if r.trusted]
    assert len(trusted) == 1 and trusted[0].extraction == 1  # the complete first extraction
    assert {r.n_fragments for r in rows} == {7, 1}


def test_complete_second_extraction_is_trusted(spark):
    # Invented rows: a first run that missed two of five lines, and a full one three days later.
    rows = [_frag(100 + i, "a.pdf", 3, line, ["Alpha", str(line)]) for i, line in enumerate((1, 3, 5))]
    rows += [_frag(200 + i, "a.pdf", 3, i + 1, ["Alpha", str(i + 1)], later=3) for i in range(5)]
    rows += [_frag(300, "once.pdf", 1, 1, ["Beta", "5"])]
    got = page_extractions(spark.createDataFrame(rows, SCHEMA)).orderBy("extraction").collect()
    assert [(r.source_file, r.extraction, r.n_fragments, r.trusted) for r in got] == [
        ("a.pdf", 1, 3, False), ("a.pdf", 2, 5, True)]


def test_large_pages_are_spread_with_the_same_result(spark):
    # Invented rows: one page with many extractions, some of its lines, times and cells missing, and small pages.
    rnd = random.Random(5)
    rows, ident = [], 0
    for page, runs in ((1, 40), (2, 2), (3, 1), (None, 3)):
        for run in range(runs):
            for line in range(1, 9):
                if rnd.random() < 0.8:
                    ident += 1
                    rows.append(_frag(ident, "big.pdf", page, line, ["Alpha", str(line)], later=run // 2))
    rows += [(ident + 1, "big.pdf", 1, None, T0, *[None] * 7), (ident + 2, "big.pdf", 1, 4, None, *[None] * 7)]
    rnd.shuffle(rows)

    # Worked out row by row: NULL times come first, and a line that can't be compared starts an extraction.
    want: dict[tuple[int, int], int] = {}
    page = sorted((r for r in rows if r[2] == 1), key=lambda r: (r[4] is not None, r[4] or T0, r[0]))
    extraction, last = 0, None
    for r in page:
        extraction += last is None or r[3] is None or r[3] <= last
        last = r[3]
        want[1, extraction] = want.get((1, extraction), 0) + 1

    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    whole = sorted(map(tuple, page_extractions(df).collect()))
    for hot_rows in (50, 0):  # the large page is split off, then every page
        assert sorted(map(tuple, page_extractions(df, hot_rows).collect())) == whole
    assert {(r[1], r[2]): r[4] for r in whole if r[1] == 1} == want


def test_amounts_with_line_breaks_are_no_numbers(spark):
    df = spark.createDataFrame([("123\n",), ("1,000\r\n",), ("1,000",)], "t string")
    assert [r[0] for r in df.select(parse_amount("t")).collect()] == [None, None, 1000.0]
