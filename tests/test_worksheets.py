"""The researcher worksheet: a CSV export that an empty report leaves alone, and its cells."""

from __future__ import annotations

import csv
from pathlib import Path

from reachlens.plans import worksheets
from reachlens.sources.sinks import current_version

COLUMNS = "researcher_name string, researcher_segment string, total_citations long, publications_2021 long, h_index int"


def test_worksheet_is_replaced_by_rows_only(spark, monkeypatch, tmp_path):
    # names are made up; case, spaces, quotes and line breaks have to survive
    rows = [(' Ann "A" Lee', "rgl_x", 12, 1, None), (None, "or_y\n", 3, 0, 4), (None, "or_y\n", 3, 0, 4)]
    monkeypatch.setattr(worksheets, "researcher_report", lambda spark, size: spark.createDataFrame(rows[: int(size)], COLUMNS))

    def stored() -> list[list[str]]:
        folder = tmp_path / worksheets.WORKSHEET
        parts = Path(folder, current_version(spark, str(folder))).glob("*.csv")
        header, lines = [], []
        for part in parts:
            with open(part, newline="") as file:
                header, *more = csv.reader(file)
                lines += more
        return [header, *sorted(lines)]

    report, written = worksheets.publish_worksheet(spark, "3", str(tmp_path))
    want = [[name.split()[0] for name in COLUMNS.split(", ")], ["", "or_y\n", "3", "0", "4"], ["", "or_y\n", "3", "0", "4"], [' Ann "A" Lee', "rgl_x", "12", "1", ""]]
    assert written and stored() == want
    cells = sorted(map(tuple, worksheets.cells(report).collect()), key=repr)
    assert cells == sorted([(*row[:2], at, want[0][at], row[at]) for row in rows for at in (2, 3, 4)], key=repr)
    assert not worksheets.publish_worksheet(spark, "0", str(tmp_path))[1] and stored() == want
    assert worksheets.publish_worksheet(spark, "1", str(tmp_path))[1] and len(stored()) == 2
