"""Sheet imports keep every cell; all cells are made up."""

from __future__ import annotations

from reachlens.plans import budget, rosters
from reachlens.sources.sheets import import_cells, import_sheets
from reachlens.sources.sinks import write_csv
from tests.builders import table

ODD = ['say "hi"', '"', '""', "a,b", "back\\slash\\", '\\"', "two\nlines", "dos\r\nlines", " padded\t", "  ", "\n", "007", "Ünï 日本", "#x", "'q'", "null", "NaN"]


def test_odd_cells_come_back_unchanged(spark, tmp_path):
    names = [None, "", *ODD]
    channels = table(spark, "channel_roster", [(i, name, "s", None, f"UC{i}", "", name) for i, name in enumerate(names)])
    companies = table(spark, "company_roster", [(5, "A", None, " 12 ", None, None)])
    scholars = table(spark, "scholar_sheet", [(6, "B", "rgl_x", "https://x/citations?user=AB1")])
    cells = [["100", None, "7"], ["1", "2.50", " "]]
    amounts = spark.createDataFrame([("u1", 2, "Annual Budget", *cells[1]), ("u2", 3, "Annual Budget", *cells[0])], "entity_id string, row_no long, label string, cell_0 string, cell_1 string, cell_2 string")
    for name, sheet in {"channel_roster": channels, "company_roster": companies, "scholar_sheet": scholars, "budget_sheet": amounts}.items():
        write_csv(sheet, f"{tmp_path}/{name}.csv")

    got = {(r["sheet"], r["entity_id"], r["row_no"], r["field"]): r["value"] for r in import_cells(spark, str(tmp_path)).collect()}
    assert {k[2]: v for k, v in got.items() if k[0] == "channel_roster" and k[3] == "notes"} == dict(enumerate(ODD, 2))
    assert {k[1:]: v for k, v in got.items() if k[0] == "budget_sheet" and k[3] != "label"} == {
        ("u1", 2, "cell_0"): "1", ("u1", 2, "cell_1"): "2.50", ("u1", 2, "cell_2"): " ",
        ("u2", 3, "cell_0"): "100", ("u2", 3, "cell_2"): "7",
    }

    # the jobs run on the imported sheets
    import_sheets(spark, str(tmp_path), f"{tmp_path}/input")
    assert rosters.channel_roster_clean(spark, f"{tmp_path}/input").count() == len(names)
    assert [r["company_id"] for r in rosters.company_roster_clean(spark, f"{tmp_path}/input").collect()] == ["12"]
    assert sorted((r["entity_id"], r["year"], float(r["budget"])) for r in budget.budget_report(spark, f"{tmp_path}/input").collect()) == [
        ("u1", "2020", 1.0), ("u1", "2021", 2.5), ("u2", "2020", 100.0)
    ]
