"""Small tables and files in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted text. Keys are drawn from short lists
to produce duplicate keys and ties between record versions.
"""

import gzip
import json
import random
from datetime import date, timedelta

from salesrefine.sources.feeds import (
    BILLING,
    CALENDAR,
    CUSTOMER,
    DISTRIBUTOR,
    MATERIAL,
    ORDERS,
    WEATHER,
)
from tests.support import LOADED, workbook

DATES = [
    "20240301",
    "01.03.2024",
    "2024-03-02",
    "20240430",
    "2025-06-03",
    "15000228",
    "99991231",
] * 2
DATES += [
    "20240231",
    "1.3.2024",
    " 20240301",
    "2024-03-01\n",
    "00000000",
    "2024/03/01",
    "",
    " ",
    None,
]
NUMBERS = [
    "1",
    "2,5",
    "12.345,60",
    "-7,005",
    "+3",
    " 4,00 ",
    "12.50",
    "0",
    "0,0004",
    "9999",
    "999,995",
] * 2
NUMBERS += [
    "1e3",
    "5-",
    "1,0,0",
    "tbd",
    "\t1",
    "٣",
    "9" * 14,
    "9" * 50,
    "#N/A",
    " - ",
    "-",
    "",
    " ",
    None,
]
WHOLE_NUMBERS = [
    "1",
    " 12 ",
    "+3",
    "-4",
    "0",
    "1,5",
    "2.0",
    "two",
    "2147483648",
    "",
    None,
]
DOCUMENTS = [f"D{i}" for i in range(60)] + [" D1", "", None, None]
DOCUMENTS += [
    "0000000000",
    "0000000002",
    "8999999999",
    "9000000000",
    " 9000000001",
    "9000000005",
    "900000007",
]
CUSTOMERS = [f"C{i}" for i in range(12)] + [" C1 ", "c1", "UNKNOWN", "", None]
MATERIALS = [
    "12",
    "0012",
    " 12 ",
    "7",
    "0" * 17 + "7",
    "00A7",
    "1" * 19,
    "99",
    "",
    None,
]
TEXTS = ["a", "A", " a", "b", "é", "\U0001f37a", "～", "", None]
TOWNS = ["Alpha", " alpha", "Béta", "unknown", "", None]
FLAGS = ["yes", " Y ", "TRUE", "1", "no", "n", "False", "0", "maybe", "", None]
TIMES = [
    *(
        "2024-03-01T10:00:00+05:30",
        "2024-03-01T04:30:00Z",
        "2024-03-01T04:30:00",
        "2024-03-01 10:29:59.9999999",
    ),
    *(
        "2024-03-03T01:00:00.5-03:00",
        "2024-03-10T02:30:00",
        "2024-04-01T00:10:00",
        "1969-12-31T23:59:59.5Z",
    ),
    *(
        "2024-02-30T10:00:00Z",
        "2024-03-01T24:00:00",
        "2024-03-01T10:00",
        "2024-03-01T10:00:00+0530",
    ),
    *("2024-03-01T10:00:00+05:30\n", "soon+01:00", "", None),
]
ORDER_LINES = [
    *(
        '[{"sku":"12","qty":1}]',
        '[{"sku":" 12","qty":1.0005},{"sku":7,"qty":2.5},{"sku":"7","qty":1e1}]',
    ),
    *(
        '[{"sku":"99","qty":"3"},{"sku":"5","qty":true},{"sku":null,"qty":1},{"sku":""},{}]',
        "[]",
    ),
    *(
        '[{"sku":"12","qty":1}',
        '[{"sku":"12","qty":1}] x',
        '{"sku":"12","qty":1}',
        "[null]",
        "[1]",
        "null",
        "",
        None,
    ),
]
LINEAGE = {
    "ingest_timestamp": [
        LOADED,
        LOADED + timedelta(hours=23),
        LOADED + timedelta(days=400),
    ],
    "batch_id": ["b1", "b2"],
    "source_file": ["f1", "f2"],
    "ingest_date": [
        date(2024, 3, 8),
        date(2024, 3, 9),
        *(date(2025, 1, 1) + timedelta(n) for n in (-8, -1, 0, 7)),
    ],
}


def _rows(feed, count, **choices):
    """Generate random rows, followed by some exact duplicates and near-duplicates with one field resampled."""
    choose = random.Random(feed.name).choice
    choices = {column: TEXTS for column in feed.columns} | LINEAGE | choices
    rows = [
        {column: choose(options) for column, options in choices.items()}
        for _ in range(count)
    ]
    resampled_columns = [choose(list(choices)) for _ in range(count // 2)]
    return (
        rows
        + rows[: count // 5]
        + [
            choose(rows) | {column: choose(choices[column])}
            for column in resampled_columns
        ]
    )


def _generate_observations():
    choose = random.Random(1).choice
    dates = ["2024-03-01", "2024-03-02", "2024-02-30", "20240301", None]
    readings = [1.5, 30.25, 0.0, -999.0, float("nan"), None]

    def generate_observation():
        measurements = {
            name: choose(readings) for name in ("temp_max_c", "temp_min_c", "rain_mm")
        }
        return {
            "obs_date": choose(dates),
            **measurements,
            "humidity_pct": choose([60, -999, None]),
        }

    return [
        None,
        [],
        [None],
        *([generate_observation() for _ in range(5)] for _ in range(12)),
    ]


def tables():
    """Return raw rows keyed by feed."""
    coordinates = ["0", "6.5", " 6.50000004", "-7.00000005", "6,5", "1000", "1e1", None]
    sheet_rows = _rows(
        DISTRIBUTOR,
        40,
        col_00=[
            "V1",
            " V1",
            "V2",
            "UNKNOWN",
            "TOTAL",
            " TOTAL",
            "Source: x",
            "source",
            " ",
            "",
            None,
        ],
        col_02=WHOLE_NUMBERS,
        col_03=[
            "94,5%",
            "97,80000305175781%",
            "93.005",
            " -5% ",
            "100%",
            "999,995",
            "n/a",
            "1.000,5",
            "",
            None,
        ],
        col_04=[
            "01/03/2024",
            "31/12/2023",
            "31/02/2024",
            "1/3/2024",
            "2024-03-01",
            None,
        ],
    )
    return {
        BILLING: _rows(
            BILLING,
            500,
            vbeln=DOCUMENTS,
            posnr=["10", " 10", "20", "30", "40", None],
            fkart=["F2"] * 6 + [" F2", "f2", "G2", "G2", "S1", None],
            kunnr=[
                *CUSTOMERS,
                *(f"X{i}" for i in range(12)),
                "ZZTEST0001",
                "0000000000",
                "#",
            ],
            matnr=[*MATERIALS, "404"],
            lifnr=["V1", "V2", "V9", "UNKNOWN", "", None],
            waerk=["LKR", "lkr ", "Rs.", "usd", "", None],
            **dict.fromkeys(("fkdat", "erdat", "aedat"), DATES),
            **dict.fromkeys(
                ("fkimg", "netwr", "mwsbp", "zzunitprice", "zzdiscpct"), NUMBERS
            ),
        ),
        CUSTOMER: _rows(
            CUSTOMER,
            40,
            kunnr=CUSTOMERS,
            ort01=TOWNS,
            regio=[
                "N Central",
                " uwa ",
                "WESTERN PROV.",
                "NorthWestern",
                "Sabaragamuva",
                "Elsewhere ",
                "",
                None,
            ],
            erdat=DATES,
            klimk=NUMBERS,
            zzcoolers=WHOLE_NUMBERS,
            zzlat=coordinates,
            zzlon=coordinates,
            loevm=[None, None, "", " ", "X", " X", "x", "Y"],
        ),
        MATERIAL: _rows(
            MATERIAL,
            20,
            matnr=[*MATERIALS, "555"],
            zzlaunchdate=DATES,
            **dict.fromkeys(("zzabv", "zzlistprice"), NUMBERS),
            **dict.fromkeys(("zzpackml", "zzunitscase"), WHOLE_NUMBERS),
        ),
        ORDERS: _rows(
            ORDERS,
            300,
            orderid=[f"O{i}" for i in range(150)] + ["O1 ", "", None, None],
            sapbillingdoc=[*DOCUMENTS, "D404"],
            outlet=[*CUSTOMERS, "X1"],
            orderlines=ORDER_LINES,
            syncstatus=["SYNCED"] * 4 + ["PENDING", "pending", "FAILED", "", None],
            capturedat=TIMES,
            syncedat=TIMES,
        ),
        WEATHER: _rows(
            WEATHER,
            25,
            stationid=["W1", "W1 ", "W2", None],
            station=TOWNS,
            observations=_generate_observations(),
        ),
        CALENDAR: _rows(
            CALENDAR,
            20,
            cal_date=[
                "2024-03-01",
                "01/03/2024",
                "02/03/2024",
                "2024-02-30",
                "20240430",
                "",
                None,
            ],
            **dict.fromkeys(
                ("public_holiday", "poya_day", "liquor_sales_prohibited"), FLAGS
            ),
        ),
        DISTRIBUTOR: [
            row | {"source_file": f"book{i % 2}", "row_num": i // 2 + 1}
            for i, row in enumerate(sheet_rows)
        ],
    }


_ORDER_LINES = r"""{"orderId": "O1", "lines": [{"sku": "12", "qty": 1.50}], "batteryPct": 1.50, "visit": {"ok": true}}
{"ORDERID": " O2é\n", "appVersion": 4.10, "outlet": -0, "repId": 1E3, "deviceId": false, "syncedAt": null}
{"orderId": "1.50", "outlet": "say \"2.50\"", "batteryPct": 12345678901234567890.10, "Odd key!": "x", "never": null}
{"orderlines": "not lines", "source_file": "elsewhere", "": 1, "syncStatus": "", "repId": 1e999}
  {}

{"orderId": "cut
{"orderId": "O3"} trailing
{"orderId": "O4"}, {"orderId": "O5"}
{"orderId": "O6"},null]}
[{"orderId": "O7"}]
{'orderId': 'O8'}
{"orderId": NaN}
null
42
not json"""


def files():
    """Return landing file contents keyed by path."""
    billing_csv = b"VBELN|POSNR|FKART|FKDAT|KUNNR|FKIMG|NETWR\nN1|10|F2|20250701|NEW|1|5,00\nN2|10|F2|20250701|X1|1|7,00\n"
    observations = [
        {
            "obs_date": "2025-07-01",
            "temp_max_c": 30,
            "temp_min_c": -999,
            "rain_mm": 0.5,
            "humidity_pct": 61,
            "UV": 3,
        },
        {"obs_date": None},
        None,
    ]
    weather_document = {
        "stationId": "W1",
        "station": " Alpha ",
        "observations": observations,
        "elevationM": 7,
    }
    sheet_xml = (
        '<row r="1"><c r="B1" t="s"><v>0</v></c></row>'
        '<row r="6"><c r="A6" t="inlineStr"><is><t> V1</t></is></c><c r="C6"><v>12.0</v></c><c t="s"><v>1</v></c>'
        '<c r="AB6"><v>1</v></c></row><row><c><v>7</v></c><c r="G7"><v>8</v></c></row><row r="9"><c r="A9"/></row>'
    )
    return {
        "readme.txt": b"no feed",
        "Billing/other.csv": billing_csv,
        "billing/ingest_date=2025-07-01/plain.csv": billing_csv,
        "billing/ingest_date=2025-07-02/packed 100%+.csv.gz": gzip.compress(
            billing_csv.replace(b"\n", b"\r\n")
        ),
        "billing/ingest_date=2025-02-30/drift.csv": b'netwr|ZZROUTE|Vbeln\n1| r |"a|b"\n\n  \n2\n3|r|N3|x\n||\n4||N4',
        "billing/cut.csv.gz": gzip.compress(billing_csv)[:-9],
        "billing/misnamed.csv.gz": billing_csv,
        "billing/_late.csv": b"VBELN\nH1",
        "billing/.x.csv": b"VBELN\nH2",
        "billing/_resend/b.csv": b"VBELN\nH3",
        "billing/not packed.csv.bz2": b"VBELN\nH4",
        "billing/empty.csv": b"",
        "billing/header.csv": b"VBELN",
        "customer/a.csv": (
            '\ufeffKUNNR,NAME1,"Route (old), no.",ERDAT,LOEVM\r\nNEW,"Café ""A"", Ltd",R1,20250701,\r\n'
            'X1,back\\slash,"",,\r\nC1,5" pipe,R2,99991231,\r\nC2,gone,,99991231,X\r\nC3,"open\r\n'
            "UNKNOWN,impostor,,99991231,\r\n,nameless,,99991231,\r\nX2,a,b,c,,e\r\n"
        ).encode(),
        "customer/deep/b.csv": b"name1,kunnr,batch_id\nbad \xff byte,C5,mine\n",
        "material/a.csv": b'MATNR,ZZABV\n0012,"4,5"\n0012,"4,5"\n7,4,5\n',
        "calendar/a.csv": b"cal_date,poya_day\n2026-01-01,no\n",
        "calendar/b.csv": b"bank_holiday,cal_date\nY,2026-07-01\nN\n",
        "orders/ingest_date=2025-07-01/a.jsonl": b'{"orderId": "O0", "syncStatus": "SYNCED"}\r\n\r\n'
        * 2,
        "orders/ingest_date=2025-07-09/b.jsonl": _ORDER_LINES.encode(),
        "orders/undated.jsonl": b'{"solo": 1}',
        "orders/_resend/.c.jsonl.gz": gzip.compress(b'{"orderId": "hidden"}'),
        "orders/empty.jsonl": b"",
        "weather/_W3/.a.json": b'{"stationId": "W3"}',
        "weather/W1/full.json": json.dumps(weather_document, indent=2).encode(),
        "weather/W1/cut.json": json.dumps(weather_document, indent=2).encode()[:-20],
        "weather/W2/none.json": b'{"stationId": 2, "observations": []}\n',
        "weather/W2/null.json": b'{"observations": null}',
        "weather/W2/twice.json": b"{}\n{}\n",
        "weather/W2/blank.json": b" \r\n",
        "distributor/list (rev 3).xlsx": workbook(
            sheet_xml, ["<t>Title</t>", "<r><t>94,</t></r><r><t>5%</t></r>"]
        ),
        "distributor/broken.xlsx": b"PK not a workbook",
        "distributor/notes.txt": b"no workbook",
    }
