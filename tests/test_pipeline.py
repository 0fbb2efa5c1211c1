"""The whole run from archives: reruns are identical, failures publish nothing."""

import csv
import io
import zipfile

import pytest

from spendtrail.plans.pipeline import run_pipeline
from spendtrail.schemas import LOAD_TABLES, RAW_COLUMNS, member_name
from spendtrail.sinks.tables import TableStore
from raw_rows import write_raw
from test_golden import LEGS, PAYMENTS, TICKETS, TRIPS

TABLES = {"raw_viagem": TRIPS, "raw_pagamento": PAYMENTS, "raw_trecho": LEGS, "raw_passagem": TICKETS}


def archive(path, skip=None):
    with zipfile.ZipFile(path, "w") as zf:
        for table in LOAD_TABLES:
            if table == skip:
                continue
            columns, rows = TABLES[table]
            buf = io.StringIO(newline="")
            w = csv.writer(buf, delimiter=";", lineterminator="\r\n")
            w.writerow(RAW_COLUMNS[table])
            for r in rows:
                values = dict(zip(columns, r))
                w.writerow([values.get(c, "") for c in RAW_COLUMNS[table]])
            zf.writestr(member_name(table, 2025), buf.getvalue().encode("iso-8859-1"))
    return str(path)


def test_rerun_identical_and_failure_publishes_nothing(spark, tmp_path):
    good = archive(tmp_path / "good.zip")
    store = TableStore(spark, root=str(tmp_path / "store"), database="pipeline_test")
    first = sorted(tuple(r) for r in run_pipeline(spark, [good], store).collect())
    legs_first = sorted(tuple(r) for r in store.read("silver_trecho").collect())
    assert ("FUNDO UNICO ", 2, 4) in [r[:3] for r in first]
    second = sorted(tuple(r) for r in run_pipeline(spark, [good], store).collect())
    assert first == second
    assert sorted(tuple(r) for r in store.read("silver_trecho").collect()) == legs_first

    # Reports over the published tables equal those over the raw ones, without reading raw rows.
    from spendtrail.plans import gold, legs, payments, questions
    folder = write_raw(spark, tmp_path / "raw", TABLES)
    for report in (questions.top_agencies_by_cost, gold.top_paying_agency, questions.legs_by_destination_state,
                   legs.leg_continuity_gaps, payments.payments_with_trips):
        published = report(spark, store)
        assert sorted(map(tuple, published.collect())) == sorted(map(tuple, report(spark, folder).collect()))
        assert "raw_" not in "".join(published.inputFiles())

    broken = archive(tmp_path / "broken.zip", skip="raw_trecho")
    with pytest.raises(Exception, match="broken.zip: member 2025_Trecho.csv is missing"):
        run_pipeline(spark, [good, broken], store)
    assert sorted(tuple(r) for r in store.read("gold_pagamentos_por_orgao").collect()) == first
    assert store.read("raw_viagem").count() == len(TRIPS[1])


def test_a_release_changes_all_its_tables_or_none(spark, tmp_path):
    root, database = str(tmp_path / "store"), "release_test"
    store = TableStore(spark, root, database)

    def published():
        """The same by this store, by one opened later, and by name in the catalog."""
        seen = [[sorted(map(tuple, rows.collect())) for rows in tables] for tables in (
            (store.read("a"), store.read("b")), (TableStore(spark, root, database).read("a"), TableStore(spark, root, database).read("b")),
            (spark.table(f"{database}.a"), spark.table(f"{database}.b")))]
        assert seen[0] == seen[1] == seen[2]
        return seen[0]

    with store.release() as write:
        write(spark.range(2), "a")
        write(spark.range(1), "b")
    assert published() == [[(0,), (1,)], [(0,)]]
    with pytest.raises(Exception, match="made to fail"):
        with store.release() as write:
            write(spark.range(5), "a")
            write(spark.range(5).selectExpr("raise_error('made to fail') AS id"), "b")
    assert published() == [[(0,), (1,)], [(0,)]]
    store.write(store.read("a").selectExpr("id + 1 AS id"), "a")  # a table can be made from itself
    assert published() == [[(1,), (2,)], [(0,)]]

    for n in (1, 2):
        with store.release(append=True) as write:
            write(spark.range(n), "log")
    assert TableStore(spark, root, database).read("log").count() == 3


def test_failed_release_leaves_tables_and_view(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"), "failed_switch")
    named = lambda: [[r[0] for r in spark.table(f"failed_switch.{name}").collect()] for name in ("a", "b", "sums")]
    with store.release(views={"sums": "SELECT sum(x.id + y.id) AS total FROM {a} x JOIN {b} y"}) as write:
        write(spark.range(1, 2), "a")
        write(spark.range(2, 3), "b")
    assert named() == [[1], [2], [3]]

    point, fails = TableStore._point, []

    def failing(self, name, folders):
        if name in fails:
            fails.remove(name)  # once, so not when the catalog is put back
            raise RuntimeError("made to fail")
        point(self, name, folders)

    monkeypatch.setattr(TableStore, "_point", failing)
    for last in ("b", "c"):
        fails.append(last)
        with pytest.raises(RuntimeError, match="made to fail"):
            with TableStore(spark, store.root, store.database).release() as write:
                write(spark.range(10, 11), "a")
                write(spark.range(20, 21), last)
        assert named() == [[1], [2], [3]]
        assert not spark.catalog.tableExists("failed_switch.c")
        assert [r[0] for r in TableStore(spark, store.root, store.database).read("a").collect()] == [1]

    later = TableStore(spark, store.root, store.database)  # views follow releases of later sessions
    later.write(spark.range(5, 6).selectExpr("id", "'x' AS added"), "a")
    assert named() == [[5], [2], [7]]


def test_view_readers_see_one_release(spark, tmp_path):
    import threading

    store = TableStore(spark, str(tmp_path / "store"), "read_while_switched")
    seen, failures, done = set(), [], threading.Event()

    def publish(n):
        with store.release(views={"both": "SELECT x.id AS a, y.id AS b FROM {a} x JOIN {b} y"}) as write:
            write(spark.range(n, n + 1), "a")
            write(spark.range(n, n + 1), "b")

    def read():
        while not done.is_set():
            try:
                seen.update((r.a, r.b) for r in spark.table("read_while_switched.both").collect())
            except Exception as failure:
                failures.append(failure)

    publish(0)
    reader = threading.Thread(target=read)
    reader.start()
    for n in range(1, 6):
        publish(n)
    done.set()
    reader.join()
    assert not failures and len(seen) > 1 and all(a == b for a, b in seen)


def test_child_tables_stage_only_trip_keys(spark, tmp_path, monkeypatch):
    from spendtrail.operators.silver import KEY, SilverLayer
    from spendtrail.plans.load import silver_payments

    staged, keep = {}, SilverLayer._stored
    monkeypatch.setattr(SilverLayer, "_stored", staticmethod(lambda df, name: staged.setdefault(name, keep(df, name))))
    folder = write_raw(spark, tmp_path / "raw", TABLES)
    assert silver_payments(spark, folder).count() > 0
    assert set(staged) == {"trip-keys", "checked-raw_pagamento"} and staged["trip-keys"].columns == [KEY]
    kept = staged["checked-raw_pagamento"].where("_row_ok").select("`raw:valor`").distinct().collect()
    assert [tuple(r) for r in kept] == [(None,)]


def test_full_load_finds_orphans_by_their_ids_alone(spark, tmp_path, monkeypatch):
    from spendtrail.operators.silver import KEY, SilverLayer
    from spendtrail.plans.load import silver_build

    staged, keep = {}, SilverLayer._stored
    monkeypatch.setattr(SilverLayer, "_stored", staticmethod(lambda df, name: staged.setdefault(name, keep(df, name))))
    trips = (TRIPS[0], [["1"], ["2"], ["3"], ["3"]])  # made-up rows; trip 3 is given twice, so its children have none
    folder = write_raw(spark, tmp_path / "raw", TABLES | {"raw_viagem": trips, "raw_pagamento": (PAYMENTS[0], [["1"], ["1 "], ["3"], ["9"], ["9"]])})
    counts = {r.table: (r.raw_rows, r.orphans) for r in silver_build(spark, folder).collect()}
    assert counts["silver_pagamento"] == (5, 3)
    strays = staged["strays-raw_pagamento"]
    assert strays.columns == [KEY] and sorted(r[0] for r in strays.collect()) == ["3", "9"]


def test_numbering_stores_silver_columns_alone(spark, tmp_path, monkeypatch):
    from spendtrail.operators import keys
    from spendtrail.plans.load import silver_payments
    from spendtrail.schemas import SPECS

    laid_out, keep = [], keys.stored
    monkeypatch.setattr(keys, "stored", lambda df, path: laid_out.append(df.columns) or keep(df, path))
    assert silver_payments(spark, write_raw(spark, tmp_path / "raw", TABLES)).count() > 0
    assert laid_out == [[*SPECS["raw_pagamento"].names, "__part", "__pos"]]
