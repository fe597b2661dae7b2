"""Text readers: round trips through small files the tests write."""

from __future__ import annotations

import datetime as dt

from vigia.sources import exports as EX


def _export_line(values: dict) -> str:
    return "\t".join(str(values.get(n, "")) for n, _ in EX.EXPORT_COLUMNS)


def test_utf16_export_round_trip(spark, tmp_path):
    folder = tmp_path / "furto_veiculo" / "year=2021" / "month=03"
    folder.mkdir(parents=True)
    header = "\t".join(n for n, _ in EX.EXPORT_COLUMNS)
    # Made-up report rows: accents, a quoted field spanning two lines, a day-first birth date.
    rows = [_export_line({"ANO_BO": 2021, "NUM_BO": 7, "CIDADE": "SÃO PAULO", "DATAOCORRENCIA": "03/04/2021",
                          "DATANASCIMENTO": "01/02/1990", "IDADE": "31", "DESCRICAOLOCAL": '"VIA\nPÚBLICA"'}),
            _export_line({"ANO_BO": 2021, "NUM_BO": 8, "CIDADE": "CAMPINAS", "LATITUDE": "-23,5"})]
    (folder / "2021-03-01.xlsx").write_bytes(("\n".join([header] + rows) + "\n").encode("utf-16-le"))
    df = EX.read_incident_exports(spark, str(tmp_path / "*" / "*" / "*" / "*.xlsx"), base=str(tmp_path))
    got = sorted(df.collect(), key=lambda r: r.NUM_BO)
    assert [r.NUM_BO for r in got] == [7, 8]
    assert got[0].CIDADE == "SÃO PAULO" and got[0].DESCRICAOLOCAL == "VIA\nPÚBLICA"
    assert got[0].DATANASCIMENTO == dt.date(1990, 2, 1) and got[0].IDADE == 31.0
    assert got[0].SOURCE_FILE == "furto_veiculo/year=2021/month=03/2021-03-01.xlsx"
    assert got[1].LATITUDE == "-23,5" and got[1].LOADED_AT is not None


def test_csv_readers(spark, tmp_path):
    (tmp_path / "cep.csv").write_text("neighborhood_code,cep\n5215,03180002\n")
    assert EX.read_csv_table(spark, str(tmp_path / "cep.csv"), all_strings=True).collect()[0].cep == "03180002"
    assert EX.read_csv_table(spark, str(tmp_path / "cep.csv")).collect()[0].neighborhood_code == 5215
    (tmp_path / "cities.csv").write_text("1,Limeira,26\n2,Birigui,26\n")
    df = EX.read_headerless_csv(spark, str(tmp_path / "cities.csv"), "id_cidade long, cidade string, id_estado int")
    assert [r.cidade for r in df.orderBy("id_cidade").collect()] == ["Limeira", "Birigui"]


def test_census_csv(spark, tmp_path):
    cols = list(EX.CENSUS_COLUMNS.values())
    head = ",".join(f'"{c}"' for c in cols)
    # A made-up census extract with decimal commas inside quoted fields.
    (tmp_path / "census.csv").write_text(head + '\n"Santo André","748919","4.306,87","0,815","52.000,10"\n',
                                         encoding="utf-8")
    r = EX.read_census_csv(spark, str(tmp_path / "census.csv")).collect()[0]
    assert r.cidade == "s.andre" and r.populacao == 748919 and r.idh == 0.815
