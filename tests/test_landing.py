"""Raw landed files: snapshot pickles, TSV listings with drifting headers, spreadsheets.

Every file here is written by the test; names and prices are made up.
"""

import os
import pickle
import tempfile
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from quotelake.plans.feeds import clean_listings
from quotelake.plans.warehouse import Warehouse, full_load_from_landing
from quotelake.sources.landing import landed_files, read_listing_files, read_snapshot_files
from quotelake.sources.markets import market_dimension

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _write_xlsx(path, rows):
    shared = []
    sheet_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(values):
            ref = f"{chr(65 + c)}{r}"
            if value is None:
                continue
            if isinstance(value, (int, float)):
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif r == 2 and c == 0:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                shared.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="x"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')


def test_snapshot_pickles(spark):
    root = tempfile.mkdtemp(prefix="quotelake-landing-")
    folder = os.path.join(root, "2020-01")
    os.makedirs(folder)
    frame = pd.DataFrame({"symbol": ["1rPAAA", "1rABBB"], "name": ["ALPHA", "BETA"], "last": ["10.00(c)", 12.5], "volume": [100, 5]})
    with open(os.path.join(folder, "snap 2020-01-02 09:00:00.500000.pkl"), "wb") as handle:
        pickle.dump(frame.set_index("symbol", drop=False), handle)
    with open(os.path.join(folder, "snap 2020-01-02 09:05:00.1.pkl"), "wb") as handle:
        handle.write(b"not a pickle")  # deliberately corrupt, made up for the test
    manifest = landed_files(spark, root)
    assert sorted(r.file_name for r in manifest.collect()) == ["snap 2020-01-02 09:00:00.500000.pkl", "snap 2020-01-02 09:05:00.1.pkl"]
    rows, rejects = read_snapshot_files(manifest, trusted=True)
    got = sorted((r.directory, r.symbol, r.last, r.volume) for r in rows.collect())
    assert got == [("2020-01", "1rABBB", "12.5", 5.0), ("2020-01", "1rPAAA", "10.00(c)", 100.0)]
    assert [r.path.endswith("09:05:00.1.pkl") for r in rejects.collect()] == [True]


def _listing_files(root):
    with open(os.path.join(root, "Euronext_Equities_A_2020-01-02.csv"), "w", encoding="utf-8") as f:
        f.write("Name\tISIN\tTicker\tCurrency\tOpen\tHigh\tLow\tVolume\n")
        f.write("banner text\n")
        f.write("ALPHA\tFR0000000001\tAAA\tEUR\t10\t12\t9\t1000\n")
        f.write("ZETA\tFR0000000002\tZZZ\tUSD\t5\t6\t4\t50\n")
    with open(os.path.join(root, "Euronext_Equities_A_2020-01-03.CSV"), "w", encoding="utf-8") as f:
        f.write(" Symbol\tCompany Name\tISIN\tTrading Currency\tOpen Price\tHigh Price\tLow Price\tVolume\r\n")
        f.write("AAA\tALPHA\tFR0000000001\teur\t11\t13\t10\t1,500\r\n")
        f.write("ZZZ\tZETA\tFR0000000002\tUSD\t-\t-\t-\t-\r\n")
    _write_xlsx(
        os.path.join(root, "Euronext_Equities_A_2020-01-06.xlsx"),
        [["Company", "ISIN", "Ticker", "Currency", "Open", "High", "Low", "Volume"],
         ["ALPHA", "FR0000000001", "AAA", "EUR", 12, 14, 11, 900],
         ["ZETA", "FR0000000002", "ZZZ", "USD", 7, 8, 6, 70]],
    )
    with open(os.path.join(root, "Euronext_Equities_A_2020-01-07.xlsx"), "wb") as f:
        f.write(b"PK broken")  # deliberately corrupt spreadsheet, made up for the test
    with open(os.path.join(root, "Euronext_Equities_A_2020-01-08.txt"), "w") as f:
        f.write("x\n")


def test_listing_files_with_drifting_headers(spark):
    root = tempfile.mkdtemp(prefix="quotelake-landing-")
    _listing_files(root)
    rows, rejects = read_listing_files(spark, root)
    reasons = sorted((os.path.basename(r.path), r.reason.split(":")[0]) for r in rejects.collect())
    assert reasons == [("Euronext_Equities_A_2020-01-07.xlsx", "BadZipFile"), ("Euronext_Equities_A_2020-01-08.txt", "unsupported extension")]
    assert rows.count() == 7
    second = rows.where(F.col("file_name") == "Euronext_Equities_A_2020-01-03.CSV").orderBy("symbol").collect()
    assert [(r.symbol, r.company_name, r.open_price, r.trading_currency) for r in second] == [
        ("AAA", "ALPHA", "11", "eur"),
        ("ZZZ", "ZETA", "-", "USD"),
    ]
    clean = clean_listings(rows).orderBy("name", "date").collect()
    assert [(r.name, r.date.day, r.close) for r in clean] == [("ALPHA", 2, "11"), ("ALPHA", 3, "12"), ("ZETA", 2, "-")]


def test_full_load_from_landed_files(spark):
    snaps = tempfile.mkdtemp(prefix="quotelake-landing-")
    lists = tempfile.mkdtemp(prefix="quotelake-landing-")
    os.makedirs(os.path.join(snaps, "2020-01"))
    frame = pd.DataFrame(
        {"symbol": ["1rPAAA", "1rABBB", "1rPCCC"], "name": ["ALPHA", "BETA", "GAMMA"], "last": ["10.00(c)", "1 234.50", "3"], "volume": [100, 5, 0]}
    )
    with open(os.path.join(snaps, "2020-01", "snap 2020-01-02 09:00:00.500000.pkl"), "wb") as handle:
        pickle.dump(frame, handle)
    _listing_files(lists)
    warehouse = tempfile.mkdtemp(prefix="quotelake-warehouse-")
    counts = {r.table: r.rows for r in full_load_from_landing(spark, snaps, lists, market_dimension(spark), warehouse, trusted=True).collect()}
    assert counts == {"markets": 10, "companies": 3, "daystocks": 2, "stocks": 2}
    wh = Warehouse(spark, warehouse)
    assert [r.name.endswith(".pkl") for r in wh.read("loaded_files").collect()] == [True]
    assert spark.read.parquet(os.path.join(warehouse, "rejects")).count() == 2
