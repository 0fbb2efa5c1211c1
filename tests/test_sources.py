"""Readers of the export files, with small invented files."""

import csv
import zipfile

import pytest

from spendtrail.schemas import RAW_COLUMNS
from spendtrail.sources.csv import read_export_csv
from spendtrail.sources.zipcsv import list_archives, read_zip_member

# Invented payment rows; the tricky fields exercise quoting, ';', line breaks,
# leading zeros, blanks and texts that look like nulls.
ROWS = [
    ["007", "1/25", "10", "Órgão A", "20", 'Fundo "Único"; Sul', "30", "Unidade\nNorte", "DIÁRIAS", "1.234,56"],
    ["008", "", "", "NA", "", "null", "", "  ", "PASSAGEM", ""],
    ["009", "c:\\", "", "", "", "x", "", "", "DIÁRIAS", " 5,00 "],
]


def write_csv(path, rows, header=True, width=10):
    with open(path, "w", encoding="iso-8859-1", newline="") as fh:
        w = csv.writer(fh, delimiter=";", lineterminator="\r\n")
        if header:
            w.writerow([f"Coluna {i}" for i in range(width)])
        for r in rows:
            w.writerow(r)


def test_csv_binds_by_position_and_keeps_text(spark, tmp_path):
    path = tmp_path / "pagamentos.csv"
    write_csv(path, ROWS)
    got = [list(r) for r in read_export_csv(spark, str(path), "raw_pagamento").collect()]
    assert sorted(got) == sorted(ROWS)


def test_csv_wrong_field_count_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    write_csv(path, ROWS + [["1", "2"]])
    with pytest.raises(Exception):
        read_export_csv(spark, str(path), "raw_pagamento").collect()


def make_archive(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, rows in members.items():
            buf = tmp = None
            import io
            buf = io.StringIO(newline="")
            w = csv.writer(buf, delimiter=";", lineterminator="\r\n")
            w.writerow([f"h{i}" for i in range(10)])
            for r in rows:
                w.writerow(r)
            zf.writestr(name, buf.getvalue().encode("iso-8859-1"))
            del tmp


def test_zip_member_scan(spark, tmp_path):
    make_archive(tmp_path / "a.zip", {"2025_Pagamento.csv": ROWS[:2], "LEIAME.txt": []})
    make_archive(tmp_path / "b.zip", {"2025_Pagamento.csv": ROWS[2:] + ROWS[2:], "2025_Viagem.csv": []})
    archives = list_archives(spark, tmp_path.as_uri())
    assert len(archives) == 2
    df = read_zip_member(spark, archives, "2025_Pagamento.csv", "raw_pagamento")
    assert df.columns == list(RAW_COLUMNS["raw_pagamento"])
    assert sorted(list(r) for r in df.collect()) == sorted(ROWS + ROWS[2:])


def test_zip_missing_member_names_archive(spark, tmp_path):
    make_archive(tmp_path / "c.zip", {"2025_Viagem.csv": []})
    with pytest.raises(Exception, match="c.zip: member 2025_Pagamento.csv is missing"):
        read_zip_member(spark, [str(tmp_path / "c.zip")], "2025_Pagamento.csv", "raw_pagamento").collect()


def test_zip_truncated_archive_fails(spark, tmp_path):
    make_archive(tmp_path / "d.zip", {"2025_Pagamento.csv": ROWS * 50})
    data = (tmp_path / "d.zip").read_bytes()
    (tmp_path / "e.zip").write_bytes(data[: len(data) // 2])
    with pytest.raises(Exception, match="e.zip"):
        read_zip_member(spark, [str(tmp_path / "e.zip")], "2025_Pagamento.csv", "raw_pagamento").collect()


def test_zip_wrong_field_count_fails(spark, tmp_path):
    make_archive(tmp_path / "f.zip", {"2025_Pagamento.csv": ROWS + [["1", "2", "3"]]})
    with pytest.raises(Exception, match="f.zip: member 2025_Pagamento.csv: line"):
        read_zip_member(spark, [str(tmp_path / "f.zip")], "2025_Pagamento.csv", "raw_pagamento").collect()


def test_header_only_and_blank_lines(spark, tmp_path):
    # Made-up file: a header, a blank line, one row, another blank line.
    path = tmp_path / "sparse.csv"
    path.write_bytes(("Coluna;" * 9 + "Coluna\r\n\r\n" + ";".join(["010"] + [""] * 9) + "\r\n\r\n")
                     .encode("iso-8859-1"))
    got = [list(r) for r in read_export_csv(spark, str(path), "raw_pagamento").collect()]
    assert got == [["010"] + [""] * 9]
    header_only = tmp_path / "header.csv"
    write_csv(header_only, [])
    assert read_export_csv(spark, str(header_only), "raw_pagamento").count() == 0


def test_zip_header_only_member_and_blank_lines(spark, tmp_path):
    make_archive(tmp_path / "g.zip", {"2025_Pagamento.csv": [], "2025_Viagem.csv": ROWS})
    assert read_zip_member(spark, [str(tmp_path / "g.zip")], "2025_Pagamento.csv", "raw_pagamento").count() == 0
    with zipfile.ZipFile(tmp_path / "h.zip", "w") as zf:
        zf.writestr("2025_Pagamento.csv", ("h;" * 9 + "h\r\n\r\n" + ";".join(["011"] + [""] * 9) + "\r\n")
                    .encode("iso-8859-1"))
    got = [list(r) for r in read_zip_member(spark, [str(tmp_path / "h.zip")], "2025_Pagamento.csv",
                                            "raw_pagamento").collect()]
    assert got == [["011"] + [""] * 9]


def test_quoting_cases_identical_in_csv_and_zip(spark, tmp_path):
    # Made-up fields covering embedded separators, doubled quotes, line breaks and a trailing backslash.
    rows = [["012", 'a; "b"', "x\r\ny", "c:\\", "", "NA", "null", "007", " ", "1,00"]]
    write_csv(tmp_path / "q.csv", rows)
    make_archive(tmp_path / "q.zip", {"2025_Pagamento.csv": rows})
    from_csv = [list(r) for r in read_export_csv(spark, str(tmp_path / "q.csv"), "raw_pagamento").collect()]
    from_zip = [list(r) for r in read_zip_member(spark, [str(tmp_path / "q.zip")], "2025_Pagamento.csv",
                                                 "raw_pagamento").collect()]
    assert from_zip == rows
    assert from_csv == rows
    one_line = [[v.replace("\r\n", " ") for v in rows[0]]]
    write_csv(tmp_path / "lines.csv", one_line)
    assert [list(r) for r in read_export_csv(spark, str(tmp_path / "lines.csv"), "raw_pagamento", one_line_rows=True).collect()] == one_line


def test_archives_of_one_name_and_long_fields_all_load(spark, tmp_path):
    from spendtrail.plans.ingest import ingest_incremental
    from spendtrail.schemas import LOAD_TABLES, member_name
    from spendtrail.sinks.tables import TableStore
    from spendtrail.sources.tables import read_raw_table
    archives = []
    for i, folder in enumerate(("north", "south")):  # two made-up exports with the same file name
        (tmp_path / folder).mkdir()
        archives.append(str(tmp_path / folder / "export.zip"))
        with zipfile.ZipFile(archives[-1], "w") as zf:
            for table in LOAD_TABLES:
                width = len(RAW_COLUMNS[table])
                row = [f"{i}", "x" * 200_000, *["\r\n"] * (width - 2)]
                text = ";".join(["h"] * width) + "\r\n" + ";".join(f'"{v}"' for v in row) + "\r\n"
                zf.writestr(member_name(table, 2025), text.encode("iso-8859-1"))
    store = TableStore(spark, str(tmp_path / "store"), "same_names")
    ingest_incremental(spark, archives, store, batch=1, max_batches=1)
    ingest_incremental(spark, archives, store, batch=1)
    ingest_incremental(spark, archives, store)
    for table in LOAD_TABLES:
        rows = sorted(list(r) for r in read_raw_table(spark, store, table).collect())
        assert [r[0] for r in rows] == ["0", "1"] and all(len(r[1]) == 200_000 and r[2] == "\r\n" for r in rows)


def test_blocks_and_single_rows_are_parsed_alike(monkeypatch):
    import io

    from spendtrail.sources import zipcsv
    monkeypatch.setattr(zipcsv, "READ_BYTES", 64)
    head, row = b"h;h;h\r\n", b"1;2;3\r\n"
    files = [b"", head, head[:-2], head + row * 9, head + b"\n" + row, b'"h\r\nh";h\n' + row, head + b'NA;null;""\n', head + b'a"b;"a"b;\xe7',  # made up for the test
             head + row * 30 + b'"' + b"x\r" * 200 + b'";;\r\n' + row, head + row * 30 + b"1;2\r\n" + row, head + b'1;2;"3']

    def parsed(batches):
        try:
            return [list(r.values()) for batch in batches for r in batch.to_pylist()]
        except ValueError as error:
            return str(error)

    one_by_one = [parsed(zipcsv.row_batches(io.BytesIO(file), "abc", "f", 0)) for file in files]
    assert [parsed(zipcsv.csv_batches(io.BytesIO(file), "abc", "f")) for file in files] == one_by_one
    assert one_by_one[-2] == "f: line 32 has 2 fields, expected 3" and len(one_by_one[-3]) == 32

    monkeypatch.setattr(zipcsv, "row_batches", None)  # plain rows never need it
    monkeypatch.setattr(zipcsv, "READ_BYTES", 4 << 20)
    assert parsed(zipcsv.csv_batches(io.BytesIO(head + row * 20_000), "abc", "f")) == [["1", "2", "3"]] * 20_000
