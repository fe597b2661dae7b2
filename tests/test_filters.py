"""Generic filters on small rows built by the tests, including nulls and zeros."""

from __future__ import annotations

from vigia.operators import filters as FL


def test_filters(spark):
    df = spark.createDataFrame([(1, 0.0, 5.0, "CENTRO (ZONA 1) SUL", 2021, None),
                                (2, None, 4.0, "  VILA\t", 2020, None),
                                (3, 1.0, 0.0, "JARDIM", 2019, None),
                                (4, 2.0, 3.0, None, 2021, None)],
                               "id int, lat double, lon double, name string, year int, empty string")
    assert [r.id for r in FL.filter_nonzero_coordinates(df, "lat", "lon").collect()] == [2, 4]
    assert [r.id for r in FL.drop_incomplete(df, ["lat", "name"]).collect()] == [1, 3]
    assert [r.id for r in FL.filter_period(df, "year", [2021]).collect()] == [1, 4]
    assert [r.id for r in FL.filter_cohort(df, {"year": 2021}, {"lat": (0.0, 2.0, False)}).collect()] == [4]
    assert [r.id for r in FL.filter_text(df, "name", "^J", regex=True).collect()] == [3]
    got = [r[0] for r in df.select(FL.strip_parenthetical("name")).collect()]
    assert got == ["CENTRO", "VILA", "JARDIM", None]
    assert FL.drop_null_columns(df).columns == ["id", "lat", "lon", "name", "year"]
    assert FL.drop_null_columns(df, "any").columns == ["id", "lon", "year"]
    assert FL.normalize_headers(df.select("id", "name"), {"name": " nome  da  rua "}, "upper").columns == ["ID", "NOME DA RUA"]
    assert FL.numeric_columns(df) == ["id", "lat", "lon", "year"]


def test_recodes_and_valid_integers(spark):
    from vigia.functions.text import recode_containing, recode_exact
    df = spark.createDataFrame([("indeterminado", "Via pública ", "12"), ("Outra", "via p", "NULL "),
                                (None, None, "2015.0"), ("x", "Via p.", "-3")], "c string, l string, n string")
    got = df.select(recode_exact("c", {"indeterminado": "Indeterminada", "x": None}).alias("c"),
                    recode_containing("l", [("Via p", "Via pública")]).alias("l")).collect()
    assert [tuple(r) for r in got] == [("Indeterminada", "Via pública"), ("Outra", "via p"), (None, None),
                                       (None, "Via pública")]
    assert [r.n for r in FL.filter_valid_integers(df, "n").collect()] == [12, 2015, -3]
    assert [r.n for r in FL.filter_valid_integers(df, "n", positive=True).collect()] == [12, 2015]


def test_read_export_folder_aligns_by_name(spark, tmp_path):
    from vigia.sources.exports import read_export_folder
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    # Two made-up exports whose headers differ in order and content.
    (tmp_path / "a" / "x.tsv").write_bytes("CIDADE\tIDADE\nLIMEIRA\t30\n".encode("utf-16-le"))
    (tmp_path / "b" / "y.tsv").write_bytes("IDADE\tBAIRRO\n40\tCENTRO\n".encode("utf-16-le"))
    df = read_export_folder(spark, [str(tmp_path / "a"), str(tmp_path / "b")])
    got = sorted((r.IDADE, r.CIDADE, r.BAIRRO) for r in df.collect())
    assert got == [(30, "LIMEIRA", None), (40, None, "CENTRO")]
