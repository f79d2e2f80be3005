"""Fixed-layout scans of raw extract files, checked against a plain Python
reading of the same lines, plus CSV and lake round trips."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import quality
from ledgerline.sources import extracts, lake
from ledgerline.sources.schemas import LAYOUTS

INT = re.compile(r"[+-]?[0-9]+")
DATE = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?")
PRICE = re.compile(r"[0-9]+([.,][0-9]+)?")


def parse_field(kind, text):
    if text is None or text == "":
        return None
    if kind in ("int", "long"):
        if not INT.fullmatch(text):
            return None
        value = int(text)
        limit = 2**31 if kind == "int" else 2**63
        return value if -limit <= value < limit else None
    if kind == "stamp_date":
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}", text)
        if not m:
            return None
        try:
            return dt.date.fromisoformat(m.group(1))
        except ValueError:
            return None
    if kind == "date":
        m = DATE.fullmatch(text)
        if not m:
            return None
        try:
            return dt.date.fromisoformat(m.group(1))
        except ValueError:
            return None
    if kind == "price":
        return decimal.Decimal(text.replace(",", ".")).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP) if PRICE.fullmatch(text) else None
    return text


def python_scan(lines_by_file, folder):
    out = []
    for name, lines in lines_by_file.items():
        if name.split("/")[1] != folder:
            continue
        for number, line in enumerate(lines, start=1):
            text = line[:-1] if line.endswith("\r") else line
            if number == 1 or text == "":
                continue
            fields = text.split(";")
            out.append(tuple(parse_field(f.kind, fields[i] if i < len(fields) else None) for i, f in enumerate(LAYOUTS[folder])))
    return out


def write_files(root, lines_by_file):
    for name, lines in lines_by_file.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines))


def key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module")
def extract_files(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/extract_lines.parquet").orderBy("file_name", "line_number").collect()
    by_file: dict[str, list[str]] = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r.line)
    root = tempfile.mkdtemp(prefix="extracts-")
    write_files(root, by_file)
    return root, by_file


@pytest.mark.parametrize("folder", list(LAYOUTS))
def test_scan_matches_python_reading(spark, extract_files, folder):
    root, by_file = extract_files
    got = [tuple(r) for r in extracts.scan_extract(spark, f"{root}/landing/{folder}", folder).collect()]
    assert sorted(got, key=key) == sorted(python_scan(by_file, folder), key=key)


def test_scan_odd_file(spark, tmp_path):
    # A made-up extract with a BOM, CRLF endings, bad fields, a repeated record,
    # an extra field, a short record and a trailing empty line.
    lines = [
        "﻿id_transacao;id_assinatura;cod_produto;step_tarifacao;data_transacao;cod_metodo;status_transacao\r",
        "1;10;1;1;2024-01-05 00:00:00.000;1;1\r",
        "1;10;1;1;2024-01-05 00:00:00.000;1;1\r",
        "2;10;1;2;03/04/2024;NULL;0\r",
        "x;10;1;2;;;1;extra\r",
        "3;11;2\r",
        "",
    ]
    write_files(str(tmp_path), {"landing/transactions/2025-01-01/batch_000001.csv": lines})
    got = extracts.scan_transaction_batches(spark, f"{tmp_path}/landing/transactions").collect()
    assert sorted([tuple(r) for r in got], key=key) == sorted(
        [
            ("batch_000001.csv", 1, 10, 1, 1, dt.date(2024, 1, 5), 1, 1),
            ("batch_000001.csv", 1, 10, 1, 1, dt.date(2024, 1, 5), 1, 1),
            ("batch_000001.csv", 2, 10, 1, 2, None, None, 0),
            ("batch_000001.csv", None, 10, 1, 2, None, None, 1),
            ("batch_000001.csv", 3, 11, 2, None, None, None, None),
        ],
        key=key,
    )


def test_products_keep_commas_accents_and_long_text(spark, tmp_path):
    long_text = "Acervo digitalizado, com busca por data, tema e autor; " * 0 + "x" * 2500
    lines = [
        "﻿cod_produto;nome_produto;descricao_produto;data_criacao\r",
        "1;Jornal Aurora Digital;Edição diária, cadernos regionais;2019-03-11 00:00:00.000\r",
        f"6;Acervo Histórico;{long_text};2024-11-20 09:30:00.000\r",
    ]
    write_files(str(tmp_path), {"landing/products/products.csv": lines})
    got = sorted(tuple(r) for r in extracts.scan_products(spark, f"{tmp_path}/landing/products").collect())
    assert got == [
        (1, "Jornal Aurora Digital", "Edição diária, cadernos regionais", dt.date(2019, 3, 11)),
        (6, "Acervo Histórico", long_text, dt.date(2024, 11, 20)),
    ]


def test_tariff_prices(spark, tmp_path):
    lines = ["cod_produto;step_tarifacao;descricao_step;valor_step;dias_utilizacao", "1;1;Plano 30 dias;7,25;30",
             "1;2;Quinzena;8,5;14", "1;3;Semana;7.25;7", "1;4;Dia;1.234,56;1", "1;5;Dia;abc;1"]
    write_files(str(tmp_path), {"landing/tariffs/tariffs.csv": lines})
    got = sorted((r.step, r.price) for r in extracts.scan_tariffs(spark, f"{tmp_path}/landing/tariffs").collect())
    assert got == [(1, decimal.Decimal("7.25")), (2, decimal.Decimal("8.50")), (3, decimal.Decimal("7.25")), (4, None), (5, None)]


def test_land_extracts_refuses_existing_target(spark, extract_files, tmp_path):
    root, by_file = extract_files
    landed = {r.table_name: r.rows_landed for r in lake.land_extracts(spark, f"{root}/landing", str(tmp_path), "billing").collect()}
    expected = {}
    for name, lines in by_file.items():
        folder = name.split("/")[1]
        expected[folder] = expected.get(folder, 0) + sum(
            1 for i, line in enumerate(lines, start=1) if i != 1 and (line[:-1] if line.endswith("\r") else line) != "")
    assert landed == expected
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        lake.land_extracts(spark, f"{root}/landing", str(tmp_path), "billing")
    assert spark.read.parquet(f"{tmp_path}/billing/data/users").count() == expected["users"]


# What each field of a record must be: a whole number, date, price, status or any text; "?" may be empty.
RECORD_RULES = {
    "users": ["number", "text", "text", "number", "text", "text"],
    "subscriptions": ["number", "number", "number", "date", "date?", "date?", "status"],
    "transactions": ["number", "number", "number", "number", "date?", "number?", "number"],
    "products": ["number", "text", "text", "date"],
    "payment_methods": ["number", "text"],
    "tariffs": ["number", "number", "text", "price", "number"],
}
FIELD_RULES = {
    "number": INT.fullmatch,
    "date": DATE.fullmatch,
    "price": re.compile("[0-9]+[.,][0-9]+").fullmatch,
    "status": lambda value: value != "NULL",
    "text": lambda value: True,
}


def reason_by_hand(folder, line):
    fields, rules = line.removesuffix("\r").split(";"), RECORD_RULES[folder]
    if len(fields) != len(rules):
        return "field_count"
    if any(value == "" and not rule.endswith("?") for value, rule in zip(fields, rules, strict=True)):
        return "missing_required"
    if not all(value == "" or FIELD_RULES[rule.rstrip("?")](value) for value, rule in zip(fields, rules, strict=True)):
        return "bad_value"
    return None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quarantine_matches_python_rules(spark, data_dir, tables):
    lines = spark.read.parquet(f"{data_dir}/{tables}/extract_lines.parquet")
    # Made-up records whose owner or status says nothing.
    made_up = [
        ("landing/subscriptions/x.csv", 2, "1;abc;1;2024-01-01;;;ACTIVE"),
        ("landing/subscriptions/x.csv", 3, "1;+12;1;2024-01-01;;;NULL\r"),
        ("landing/subscriptions/x.csv", 4, "1;+12;1;2024-01-01;;;null"),
    ]
    lines = lines.select("file_name", "line_number", "line").union(spark.createDataFrame(made_up, "f string, n bigint, l string"))
    want = {}
    for file_name, number, line in lines.collect():
        if number != 1 and line.removesuffix("\r") and (reason := reason_by_hand(file_name.split("/")[1], line)):
            want[file_name, number] = reason
    found = {(r.file_name, r.line_number): r.reason for r in quality.quarantine_bad_records(lines).collect()}
    assert found == want
    assert [found.get(row[:2]) for row in made_up] == ["bad_value", "bad_value", None]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up labels with accents, inner and outer spaces.
    df = spark.createDataFrame([(1, " Plano  30 dias ", decimal.Decimal("7.49")), (2, "Promoção", decimal.Decimal("5.90")), (3, 'a;"b"', None)],
                               "id int, label string, price decimal(12,2)")
    lake.sink_csv(df, str(tmp_path / "out"))
    lake.sink_csv(df, str(tmp_path / "out"))
    back = lake.read_csv_text(spark, str(tmp_path / "out"), ["id", "label", "price"])
    assert sorted(tuple(r) for r in back.collect()) == [("1", " Plano  30 dias ", "7.49"), ("2", "Promoção", "5.90"), ("3", 'a;"b"', None)]


def test_extract_file_summary_matches_python(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/extract_lines.parquet")
    by_file: dict = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, {})[r.line_number] = r.line
    bad = {(r.file_name, r.line_number) for r in quality.quarantine_bad_records(lines).collect()}
    want = {}
    for name, numbered in by_file.items():
        records = [n for n, line in numbered.items() if n != 1 and (line[:-1] if line.endswith("\r") else line) != ""]
        want[name] = (
            name.split("/")[1],
            len(numbered),
            len(records),
            sum(1 for n in records if (name, n) in bad),
            sum(1 for n in records if numbered.get(n - 1) == numbered[n]),
            numbered.get(1, "").startswith("\ufeff"),
            all(line.endswith("\r") for line in numbered.values() if line != ""),
        )
    got = {r.file_name: tuple(r)[1:] for r in quality.extract_file_summary(lines).collect()}
    assert got == want


@pytest.mark.parametrize("table,folder", [
    ("subscriptions", "subscriptions"),
    ("billing_transactions", "transactions"),
    ("user_accounts", "users"),
    ("payment_methods", "payment_methods"),
])
def test_table_to_extract_to_scan_round_trip(spark, sf001, tmp_path, table, folder):
    names = [f.name for f in LAYOUTS[folder]]
    source = spark.read.parquet(f"{sf001}/{table}.parquet").select(*names)
    # An empty text field is written as an empty field and read back as NULL.
    expected = source.select(*[F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in names])
    extracts.write_extract(source, str(tmp_path), folder)
    back = extracts.scan_extract(spark, str(tmp_path), folder)
    assert sorted(back.collect(), key=key) == sorted(expected.collect(), key=key)


def test_tariff_and_product_dialects_round_trip(spark, tmp_path):
    # Made-up ladder and catalogue rows.
    tariffs = spark.createDataFrame([(1, 1, "Plano 30 dias", decimal.Decimal("7.49"), 30), (5, 1, "Semana", decimal.Decimal("9.90"), 7)],
                                    "product_id int, step int, step_label string, price decimal(12,2), access_days int")
    extracts.write_extract(tariffs, str(tmp_path / "t"), "tariffs")
    assert "7,49" in "".join(open(p, encoding="utf-8").read() for p in (tmp_path / "t").glob("part-*"))
    assert sorted(extracts.scan_tariffs(spark, str(tmp_path / "t")).collect()) == sorted(tariffs.collect())
    products = spark.createDataFrame([(1, "Edição diária", "Notícias, esportes", dt.date(2019, 3, 11))],
                                     "product_id int, product_name string, product_description string, created_on date")
    extracts.write_extract(products, str(tmp_path / "p"), "products")
    assert extracts.scan_products(spark, str(tmp_path / "p")).collect() == products.collect()


def test_scan_directory_filters_by_name_and_tags_files(spark, tmp_path):
    # Made-up batch files; the notes file must not be read.
    header = "id_transacao;id_assinatura;cod_produto;step_tarifacao;data_transacao;cod_metodo;status_transacao"
    write_files(str(tmp_path), {
        "landing/transactions/2025-01-01/batch_000001.csv": [header, "1;10;1;1;2024-01-05;1;1"],
        "landing/transactions/2025-01-02/batch_000002.csv": [header, "2;11;2;1;2024-01-06;;0", "3;11;2;1;;2;1"],
        "landing/transactions/2025-01-02/notes.csv": [header, "9;9;9;9;2024-01-01;9;9"],
    })
    got = extracts.scan_directory(spark, f"{tmp_path}/landing/transactions", "transactions", "batch_*.csv")
    assert sorted((r.file_name, r.transaction_id) for r in got.collect()) == [
        ("batch_000001.csv", 1), ("batch_000002.csv", 2), ("batch_000002.csv", 3)]
    day = f"{tmp_path}/landing/transactions/2025-01-01"
    one_folder = extracts.scan_directory(spark, day, "transactions", recursive=False)
    assert [r.transaction_id for r in one_folder.collect()] == [1]
    assert extracts.scan_directory(spark, f"{tmp_path}/landing/transactions", "transactions", recursive=False).count() == 0
