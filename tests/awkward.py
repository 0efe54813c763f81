"""Edge-case rows for every job. All data is synthetic, including the corrupt text."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from voltlake.datasets import SCHEMAS

MAX_BIGINT = 2**63 - 1
# 02:30 on this date does not exist in time zones that observe US daylight saving time.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15, 999_999)
FIRST_SYNC = datetime(2024, 12, 1)
LAST_SYNC = datetime(2024, 12, 31, 18)
TIED_TIMESTAMP = datetime(2024, 12, 29, 6)
LANDED_AT = datetime(2025, 1, 30, 2, 3, 4, 5)


def customer(
    customer_id, first_name, email, city="Arn", state="Westmark", country="Velmora"
):
    return (
        customer_id,
        first_name,
        "Testperson",
        email,
        None,
        "1 Test Road",
        city,
        state,
        country,
    )


def landed(file_name, feed, body, landed_at=LANDED_AT):
    return (file_name, feed, file_name.rpartition(".")[2], landed_at, body)


EDGE_CASE_ROWS = {
    "ev_customers": [
        *[customer(9001, "Twice", "twice@x.example")] * 2,
        customer(9002, "Ana", "one@x.example"),
        customer(9002, "Ana", "two@x.example", city=None),
        customer(9002, "ana ", "one@x.example", state=None, country="Großland"),
        customer(9003, None, "line@x.example\n", None, None, None),
        customer(9004, "", "a b@x.example", "", "", "velmora"),
        customer(9005, "Ana", "a@b@x.example", country="Velmora "),
        customer(9006, "Refunded", ""),
        customer(9007, "Undated", "undated@x.example"),
        customer(MAX_BIGINT, "😀", "big@x.example"),
        customer(-5, "￮", "minus@x.example"),
        *[customer(None, "Nobody", None)] * 2,
        (None,) * 9,
    ],
    "vehicle_sales": [
        *[(9001, 9001, 901, "1/5/2023", " 100.50 ", "Cash")] * 2,
        (9001, 9001, 902, "01/05/2023", "1e3", "cash"),
        (None, 9002, 903, "02/29/2024", "+.5", ""),
        (9003, 9002, 904, "02/29/2023", "5.", None),
        (9004, 9003, 999, "6/1/2025", "7E-1", "Cash"),
        (9005, 9004, None, "1/1/2024\n", "20", "Cash"),
        (9006, 9004, 901, "1/1/2024", "30\n", "Cash"),
        (9007, 9004, 901, "3/10/2024", "40", "Cash"),
        (9008, 9005, 901, " 1/1/2024", "60000", "Cash"),
        (9009, 9006, 901, "1/1/2024", "250", "Lease"),
        (9010, 9006, 901, "1/2/2024", "-250", "Lease"),
        (9011, 9007, 901, "1/1/24", "70", "Lease"),
        (9012, MAX_BIGINT, 901, "1/2/2025", "80", "Lease"),
        (9013, -5, 901, "1/1/2025", "90", "Lease"),
        (9014, 8888, 901, "1/1/0000", "-0", "Unpriced"),
        (9015, None, 901, "13/1/2024", "0", "Lease"),
        *(
            (9100 + i, 9005, 1, "1/1/20245", price, "Barter")
            for i, price in enumerate(
                ["1e999", "Infinity", "NaN", "1d", "0x1p3", "\t5", ".", "٣"]
            )
        ),
        (None,) * 6,
    ],
    "vehicles": [
        (901, "Zephrix", "SUV", 1, 1, "Red", 2020, 1),
        (901, "Zephrix", "SUV", 1, 1, "Blue", 2020, 1),
        (902, "Zed", "", 1, 1, None, None, 1),
        (902, "éclair", "suv", 1, 1, None, None, 1),
        (903, "", None, 1, 1, None, 2021, 1),
        (904, None, None, 1, 1, None, 2021, 1),
        (None, "Marlune", "SUV", 1, 1, None, 2021, 1),
        (None,) * 8,
    ],
    "product_reviews": [
        *[("X-1", "9001", "2024-02-29", 5, "  not good  ", "Zephrix")] * 2,
        (
            "X-1",
            " +009002 ",
            "2023-02-29",
            0,
            "ZEPHRIX GT, zephrixes, Marlune+",
            "Zephrix GT",
        ),
        (None, "9002\n", "2024-1-5", 10, "\tgood, bad. never; AWFUL", "Marlune+"),
        (
            None,
            "9002.0",
            "2024-01-05 ",
            None,
            "it's don't' 'great' l'été ΟΔΟ'ς",
            "a.b(c",
        ),
        ("X-2", str(MAX_BIGINT), "0000-01-01", 5, "   ", ""),
        ("X-3", str(MAX_BIGINT + 1), "2024-01-05T00:00", 5, "😀" * 9, "\\E$1"),
        ("X-4", "-5", "2025-01-02", 5, "😀" * 10, None),
        ("X-5", "9003", "2024", 5, None, "the"),
        (
            "X-6",
            "9004",
            "2024-06-01",
            3,
            "zezephrixphrix axb(c a.b(c \\e$1 good2bad",
            "Zed",
        ),
        ("X-7", "9003", "2024-06-01", 3, "a'" * 20_000 + " not not great", "Zed"),
        (None,) * 6,
    ],
    "stations": [
        *[(9001, "a", "Arn", "s", "Velmora", "Depot", 1, "Active")] * 2,
        (9001, "a", None, "s", "Ostrevia", None, 1, "active"),
        (9002, "a", "", "s", None, "Idle", 1, ""),
        (9003, "a", "Arn ", "s", "Velmora", "Unmetered", 1, None),
        (None,) * 8,
    ],
    "charging_sessions": [
        *[(90001, 9001, 10, 1.25, 7.0, 2.0, DST_GAP_TIMESTAMP, None)] * 2,
        (90001, 9001, 20, -1.0, 7.0, 0.0, DST_GAP_TIMESTAMP, datetime(2024, 3, 10, 3)),
        (90001, 9001, 20, -1.0, None, 1.0, DST_GAP_TIMESTAMP, datetime(2024, 3, 10, 3)),
        (None, 9001, 30, 4.0, 7.0, -2.0, datetime(2024, 11, 3, 1, 30), None),
        (
            90002,
            9003,
            None,
            None,
            None,
            None,
            datetime(1969, 12, 31, 23, 59, 59, 5),
            None,
        ),
        (90003, 8888, 5, 1.0, 1.0, 1.0, datetime(2025, 1, 1, 9, 0, 1, 500_000), None),
        (90004, None, 5, 1.0, 1.0, 1.0, None, None),
        (None,) * 8,
    ],
    "vehicle_health": [
        *[
            (
                "V1",
                "Zed",
                0,
                '[{"type":"x"},{"type":"x"},{"Type":"y"},"x",null,[1]]',
                "[]",
            )
        ]
        * 2,
        (
            "v1",
            "Zed",
            2020,
            ' [ { "type" : "X" } , {"type": 1}, {"type": null} ] ',
            None,
        ),
        ("", None, 2020, '[{"type":"cut"},{"ty', ""),
        ("V2", None, None, '[{"type":"tail"}] junk', ""),
        ("V2", None, None, '[{"type":"tail"}],1]', ""),
        ("V3", "Zed", 2021, '{"type":"bare"}', ""),
        (
            None,
            "Zed",
            2021,
            '[{"type":"\\u00e9"},{"type":""},{"type":{"type":"deep"}}]',
            "",
        ),
        ("V4", "Zed", 2021, "😀" * 10, ""),
        ("V4", "Zed", 2021, " " * 11, ""),
        (None,) * 5,
    ],
    "customer_updates": [
        (9000, *customer(9006, "Timeless", "e"), "gold", None, FIRST_SYNC),
        *[(9001, *customer(9001, "Once", None), "gold", TIED_TIMESTAMP, LAST_SYNC)] * 2,
        (9002, *customer(9001, "Later change", "e"), None, TIED_TIMESTAMP, LAST_SYNC),
        (9003, *customer(9001, "No time", "e"), "tin", None, LAST_SYNC),
        (9004, *customer(9002, "Late", "e"), "tin", DST_GAP_TIMESTAMP, LAST_SYNC),
        (9005, *customer(None, "No id", "e"), "tin", TIED_TIMESTAMP, LAST_SYNC),
        (9006, *customer(9999, "New", "e"), "tin", LAST_SYNC, LAST_SYNC),
        (
            9007,
            *customer(9999, "On the cursor", "e"),
            "tin",
            LAST_SYNC,
            datetime(2025, 1, 2),
        ),
        (
            9008,
            *customer(9998, "Behind it", "e"),
            "tin",
            TIED_TIMESTAMP,
            datetime(2025, 1, 3),
        ),
    ],
    "load_log": [
        (7, "sales", "main", TIED_TIMESTAMP, None, None),
        (8, "sales", "main", TIED_TIMESTAMP, "tester", "same time"),
        (9, "sales", "Main", TIED_TIMESTAMP, None, "sound"),
        (10, "sales", "empty", TIED_TIMESTAMP, None, None),
        (11, "Sales", "hotfix", TIED_TIMESTAMP, None, None),
    ],
    "sales_history": [
        *((load_id, 1, 1, 1, "1/1/2024", "1", "same") for load_id in (7, 8, 9)),
        *((load_id, 2, 1, 1, "1/1/2024", "1", "copied") for load_id in (7, 8, 8, 9)),
        (7, 3, 1, 1, "1/1/2024", "1", "removed"),
        (8, 4, 1, 1, "1/1/2024", "1", "added"),
        (7, 5, 1, None, "1/1/2024", "1.0", None),
        (8, 5, None, None, "1/1/2024", "1", ""),
        (7, 6, 1, 1, None, "1", "crossed"),
        (7, 6, 2, 2, None, "1", "crossed"),
        (8, 6, 1, 2, None, "1", "crossed"),
        (8, 6, 2, 1, None, "1", "crossed"),
        (7, None, None, None, None, None, None),
        (8, None, None, None, None, None, None),
        (8, None, None, None, "1/1/2024", None, None),
        (12, 1, 1, 1, "1/1/2024", "1", "unlogged"),
    ],
    "feed_files": [
        landed("empty.csv", "customers", "", datetime(2024, 1, 1)),
        landed(
            "header only.csv",
            "customers",
            "\n\nid,unused\r\n\r\n",
            datetime(2024, 1, 2),
        ),
        landed(
            "quotes.csv",
            "customers",
            'Email,ID,"first_name",a.b\r\n"a,b",007,"say ""hi""\r\n\r\nthere",-1.5\r\n'
            '"",1.0, x\ry ,2\n,,,\n,,,\n5" disk,9223372036854775808,"""",3\n \nshort,1\n'
            'x,-3,y,4,long\nlast,4,y,"never closes\nlost,5,y,6\n',
        ),
        landed("long.csv", "customers", 'id,address\n1,"' + 'x"",' * 20_000 + '"'),
        landed("all bad.jsonl", "stations", "[1]\n \nnull\n"),
        landed("no fields.jsonl", "stations", "{}\r\n"),
        landed(
            "kinds.jsonl",
            "charging_sessions",
            '{"ID": 1.0, "Cost": 2, "start_time": "2024-03-10T02:30:00", "on": true}\r\n\r\n'
            '{"id": 9223372036854775808, "cost": "2", "start_time": "2024-02-30T00:00:00"}\n'
            '{"id": "3", "cost": 1e2, "end_time": "2024-03-05", "station_id": true, "on": null}\n'
            '{"id": 4} junk\n{"id": 5}{"id": 6}\n{"id": 7},1]\n{\'id\': 8}\n{"id": NaN}\n{"id": 9',
        ),
        landed(
            "nested.jsonl",
            "vehicle_health",
            '{"VehicleID": 7, "Model": "", "ManufacturingYear": "2020", "Alerts": "[1, 2]"}\n'
            '{"VehicleID": "\\u00e9", "Alerts": [{"b": null, "a": "\\ud83d\\ude00"}, 1], '
            '"MaintenanceHistory": {"x": [1, 2]}}\n{"Alerts": true, "MaintenanceHistory": 12}',
        ),
        landed(
            "a b/ü=%2F+.json",
            "sales",
            ' [{"A": null, "é": "\\u00e9\\n"}, 1, null, "", {}] ',
        ),
        landed("no elements.json", "stations", "[]"),
        landed("object.json", "stations", '{"records": [1]}'),
        landed("two arrays.json", "stations", "[1] [2]"),
        landed("blank.json", "stations", ""),
    ],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name in SCHEMAS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    for name in SCHEMAS:
        table = pq.read_schema(source_dir / f"{name}.parquet").empty_table()
        pq.write_table(table, target_dir / f"{name}.parquet")
