"""The listings CSV reader: tokens, quoting, byte-order marks and exact round trips."""

import os
import tempfile

from kirastat.sources import csv_files
from kirastat.sources.csv_files import MISSING_TOKENS, null_tokens, read_listings_csv, write_listings_csv
from kirastat.sources.tables import LISTINGS_COLUMNS, read_table
from tests.conftest import data_dir

# Made-up listing rows for the test: padded, quoted, multi-line and token values.
ROW_A = ['1', 'Kiralık', 'İstanbul', 'Kadıköy', 'Moda ', '"Deniz, manzaralı ""lüks"" daire\nikinci satır"',
         '25000', '900', 'Daire', '120.0', '100.5', '3+1', '6-10 arası', 'Bahçe Katı', '5', '2.0',
         'Evet', 'Hayır', '', 'evet', 'Belirtilmemiş', 'Boş', 'NA', 'Yok', 'None', 'N/A', ' 0555',
         'https://example.invalid/ilan/900', '2026-03-01T10:20:30.123456']
ROW_B = ['2', 'null', '', '', 'MODA', 'nan', '', '901', '', '', '', 'Stüdyo (1+0)', '', '', '', '',
         '', '', '', '', '', '', '#N/A', 'Doğalgaz', '<NA>', 'NULL', 'n/a',
         'https://example.invalid/ilan/901?x=1', '2026-03-02T00:00:00.000001']


def _write(folder: str, name: str, bom: bool) -> None:
    text = ",".join(LISTINGS_COLUMNS) + "\n" + ",".join(ROW_A) + "\n" + ",".join(ROW_B) + "\n"
    with open(os.path.join(folder, name), "wb") as f:
        f.write((b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8"))


def test_reads_tokens_quotes_and_marks(spark):
    folder = tempfile.mkdtemp(prefix="kirastat-csv-")
    _write(folder, "with_mark.csv", True)
    _write(folder, "without_mark.csv", False)
    rows = sorted(read_listings_csv(spark, folder).collect(), key=lambda r: (r["row_id"], r["url"]))
    assert len(rows) == 4
    a, b = rows[0], rows[2]
    assert rows[0] == rows[1] and rows[2] == rows[3]
    assert a["mahalle"] == "Moda " and a["baslik"] == 'Deniz, manzaralı "lüks" daire\nikinci satır'
    assert a["fiyat"] == 25000 and a["net_m2"] == 100.5 and a["banyo_sayisi"] == 2.0
    assert a["otopark"] is None and a["esyali"] == "evet" and a["isinma"] == "Yok"
    assert a["tapu_durumu"] is None and a["ilan_sahibi"] is None and a["telefon_is"] is None
    assert a["telefon_cep"] == " 0555"
    assert a["tarih"].microsecond == 123456
    assert b["evin_durumu"] is None and b["il"] is None and b["baslik"] is None and b["fiyat"] is None
    assert b["mahalle"] == "MODA" and b["tapu_durumu"] is None and b["ilan_sahibi"] is None
    assert b["telefon_is"] is None and b["telefon_cep"] is None and b["tarih"].microsecond == 1


def test_round_trip_keeps_every_row(spark):
    listings = read_table(spark, data_dir("odd"), "listings")
    folder = tempfile.mkdtemp(prefix="kirastat-csv-")
    for bom in (True, False):
        path = os.path.join(folder, f"bom={bom}")
        write_listings_csv(listings, path, byte_order_mark=bom)
        back = read_listings_csv(spark, path)
        assert back.schema == listings.schema
        original = null_tokens(listings, MISSING_TOKENS)
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
        again = os.path.join(folder, f"again={bom}")
        write_listings_csv(back, again, byte_order_mark=bom)
        reread = read_listings_csv(spark, again)
        assert reread.exceptAll(back).count() == 0 and back.exceptAll(reread).count() == 0


def test_a_large_table_becomes_many_files(spark, monkeypatch):
    listings = read_table(spark, data_dir("sf0.001"), "listings").limit(100).coalesce(1).cache()
    path = os.path.join(tempfile.mkdtemp(prefix="kirastat-csv-"), "many")
    monkeypatch.setattr(csv_files, "FILE_ROWS", 30)
    write_listings_csv(listings, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    assert read_listings_csv(spark, path).count() == 100
