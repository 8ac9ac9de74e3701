"""Landed API responses read as JSON with the declared schemas (made-up rows)."""

from pnlforge.operators.ledger import ledger_facts
from pnlforge.sources import read_table

DAY1 = """[{"rrd_id": 1, "date_from": "2024-03-01", "currency_name": "RUB", "subject_name": "Hats",
  "nm_id": "101", "supplier_oper_name": "Продажа", "quantity": 2,
  "retail_price_withdisc_rub": 100.5, "retail_amount": 190, "ppvz_for_pay": 150.25},
 {"rrd_id": 2, "date_from": "2024-03-01", "currency_name": "RUB", "subject_name": "Hats",
  "nm_id": "101.0", "supplier_oper_name": "Возврат", "quantity": 1,
  "retail_price_withdisc_rub": 100.5, "retail_amount": 95, "ppvz_for_pay": 75}]"""


def test_landed_json_with_partition_folders(spark, tmp_path):
    for day, body in [("2024-03-01", DAY1), ("2024-03-02", "[]")]:
        folder = tmp_path / "ledger_lines" / "tenant=shop" / f"load_day={day}"
        folder.mkdir(parents=True)
        (folder / "response.json").write_text(body, encoding="utf-8")
    lines = read_table(spark, str(tmp_path), "ledger_lines", fmt="json")
    assert lines.count() == 2
    facts = {r.rrd_id: r for r in ledger_facts(lines).collect()}
    assert facts[1].tenant == "shop" and str(facts[1].load_day) == "2024-03-01"
    assert facts[1].sku == 101 and facts[2].sku == 101
    assert float(facts[1].net_sales) == 201.0 and float(facts[2].payable) == -75.0
    assert facts[2].kind == "return" and facts[2].net_units == -1
