"""CSV export bytes and reading the files back by header names."""

from pathlib import Path

from pnlforge import jobs
from pnlforge.operators.pnl import REPORT_HEADERS
from pnlforge.plans.export import export_report_csv, read_report_csv


def test_one_file_per_seller_with_bom_and_header(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    report = jobs.daily_pnl(spark, root)
    out = tmp_path / "export"
    export_report_csv(report, str(out))
    folders = sorted(p for p in out.iterdir() if p.name.startswith("tenant="))
    assert len(folders) == report.select("tenant").distinct().count()
    for folder in folders:
        files = list(folder.glob("*.csv"))
        assert len(files) == 1
        raw = files[0].read_bytes()
        assert raw.startswith("﻿".encode("utf-8"))
        lines = raw.decode("utf-8-sig").splitlines()
        assert lines[0].split(";") == [h for _, h in REPORT_HEADERS]
        assert sum(1 for line in lines if line.startswith("Дата;")) == 1
        tenant = folder.name.split("=", 1)[1]
        ordered = (report.where(report.tenant == tenant)
                   .orderBy("load_day", "report_date", "currency", "subject", "sku")
                   .select("report_date").collect())
        assert [line.split(";")[0] for line in lines[1:]] == [str(r.report_date) for r in ordered]


def test_read_back_by_header_names(spark, tmp_path):
    folder = Path(tmp_path) / "csv" / "tenant=shop"
    folder.mkdir(parents=True)
    names = [h for _, h in REPORT_HEADERS]
    shuffled = names[::-1]
    values = {h: "0" for h in names}
    values.update({"Дата": "2024-03-01", "Валюта отчёта": "RUB", "Предмет": "Шапки; зимние",
                   "Артикул WB": "101", "Продажи, руб": "12.5000"})
    body = ";".join(shuffled) + "\n" + ";".join(
        f'"{values[h]}"' if ";" in values[h] else values[h] for h in shuffled) + "\n"
    (folder / "part-0.csv").write_text(body, encoding="utf-8")
    rows = read_report_csv(spark, str(Path(tmp_path) / "csv")).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.tenant == "shop" and row.sku == 101 and row.subject == "Шапки; зимние"
    assert float(row.net_sales) == 12.5 and str(row.report_date) == "2024-03-01"
