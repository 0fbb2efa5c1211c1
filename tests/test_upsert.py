"""Merging a trip re-export: replace, insert, quarantine, rerun."""

from decimal import Decimal

from raw_rows import write_raw
from spendtrail.operators.silver import SilverLayer
from spendtrail.plans.upsert import change_report, merge_trips, upsert_trips
from spendtrail.sinks.tables import TableStore
from spendtrail.sources.tables import read_raw, read_raw_table

COLS = ["identificador_do_processo_de_viagem", "situacao", "nome_do_orgao_superior", "valor_diarias"]
# Made-up trip records and a made-up later re-export of some of them.
BASE = [("1", "Realizada", "Órgão A", "10,00"), ("2", "Realizada", "Órgão A", "20,00"),
        ("3", "Realizada", "Órgão B", "30,00")]
DELTA = [("1", "Não realizada", "Órgão A", "10,00"),      # replaced: status changes
         ("2 ", "Realizada", "Órgão A", "abc"),            # invalid amount: quarantined, trip 2 unchanged
         ("4", "Realizada", "Órgão C", "5,00"),            # new trip
         ("5", "Realizada", "Órgão C", "1,00"), ("5", "Realizada", "Órgão C", "2,00")]  # repeated: quarantined


def _folder(spark, tmp_path):
    return write_raw(spark, tmp_path, {"raw_viagem": (COLS, BASE), "raw_viagem_delta": (COLS, DELTA)})


def test_merge(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    current = SilverLayer(read_raw(spark, folder, ("raw_viagem",))).trips
    merged = {r.id_viagem: r for r in merge_trips(current, read_raw_table(spark, folder, "raw_viagem_delta")).collect()}
    assert sorted(merged) == ["1", "2", "3", "4"]
    assert merged["1"].situacao == "Não realizada"
    assert merged["2"].valor_diarias == Decimal("20.00")
    assert merged["4"].valor_total == Decimal("5.00")


def test_change_report(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    current = SilverLayer(read_raw(spark, folder, ("raw_viagem",))).trips
    report = {r.id_viagem: r.changed for r in change_report(current, read_raw_table(spark, folder, "raw_viagem_delta")).collect()}
    assert report == {"1": ["situacao"], "4": ["inserted"]}


def test_upsert_in_place_is_idempotent(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    store = TableStore(spark, root=str(tmp_path / "store"), database="upsert_test")
    store.write(SilverLayer(read_raw(spark, folder, ("raw_viagem",))).table("silver_viagem"), "silver_viagem")
    delta = read_raw_table(spark, folder, "raw_viagem_delta")
    once = sorted(tuple(r) for r in upsert_trips(spark, store, delta).collect())
    twice = sorted(tuple(r) for r in upsert_trips(spark, store, delta).collect())
    assert once == twice and len(once) == 4
