"""Small input tables of edge-case rows. All names and malformed lines are synthetic test data."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starlift.model import DELIVERED_SALE_SCHEMA, RETAIL_SCHEMAS

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()

SCHEMAS = {
    "source_cars_data": to_arrow_schema(DELIVERED_SALE_SCHEMA),
    "water_table": pa.schema({"last_load": TEXT}),
    "prior_dim_branch": pa.schema(
        {"dim_branch_key": LONG, "branch_id": TEXT, "branch_name": TEXT}
    ),
    "prior_dim_dealer": pa.schema(
        {"dim_dealer_key": LONG, "dealer_id": TEXT, "dealer_name": TEXT}
    ),
    "prior_fact_sales": pa.schema(
        {
            "dim_branch_key": LONG,
            "dim_dealer_key": LONG,
            "model_id": TEXT,
            "date_id": TEXT,
        }
        | {"revenue": LONG, "units_sold": LONG}
    ),
    "documents": pa.schema(
        {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT}
    ),
    "car_feed_lines": pa.schema(
        {"file_name": TEXT, "line_no": LONG, "line_text": TEXT}
    ),
    "export_lines": pa.schema(
        {"dataset": TEXT, "file_name": TEXT, "line_no": LONG, "line_text": TEXT}
    ),
    "schema_catalog": pa.schema(
        {
            "dataset": TEXT,
            "column_name": TEXT,
            "data_type": TEXT,
            "column_position": INT,
        }
    ),
}

HEADER = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName"
RECORD = "B1,D1,Orb-M1,100,2,DT00900,1,2,2025,North,Motors"

FEED_FILES = {
    "plain.csv": [
        HEADER + ",Product_Name\r",
        RECORD + ",x\r",
        RECORD + ",x\r",
        "\r",
        RECORD + ",",
    ],
    "late header.csv": [
        "",
        "\r",
        HEADER.upper(),
        "B2,,,-0,+7,DT00001, 3 ,,,NA, padded ",
    ],
    "quoted.csv": [
        ",".join(f'"{name}"' for name in reversed(HEADER.split(","))),
        r'"A \"B\", \\ C","","2025","1","1",DT00901,1,9223372036854775807,M\\1,D"2,B3',
        'é😀,x,2025,1,1,DT00902,0,5,-M,D2,"never closed, at all',
    ],
    "cut.csv": [HEADER, RECORD, "B1,D1", " ", RECORD + ",extra"],
    "numbers.csv": [
        HEADER,
        RECORD,
        HEADER,
        "B1,D1,M,9223372036854775808,x,DT1,1,1,1,a,b",
        "B1,D1,M,1,1.0,DT1,1,1,1,a,b",
        "B1,D1,M,1,1,DT1,2147483648,1,1,a,b",
        "B1,D1,M,1,1,DT1,1,\t1,1,a,b",
        "B1,D1,M,1,1,DT1,1,1,١,a,b",
    ],
    "misnamed.csv": [HEADER.replace("Units_Sold", "Quantity"), RECORD],
    "twice.csv": [HEADER + ",DAY", RECORD + ",1"],
    "header only.csv": [HEADER],
    "blank.csv": ["", "\r"],
    "_a/b=c%41 +{x}[1]*é:.csv": [HEADER + ",,", RECORD + ",,"],
    "007": [HEADER, RECORD],
    "": [HEADER, RECORD.replace("North", "No\rrth")],
}

EXPORT_FILES = {
    ("departments", "part-00000"): [
        "1,Yard",
        '2,"Tools, ""big"""',
        "2,Tools",
        "x,Nowhere",
        "3",
    ],
    ("departments", "notes.txt"): ["a,b,c,d"],
    ("categories", "part-00000"): [
        "1,1,Pots",
        "2,2,Saws",
        "3,9,Lost",
        "4,NA,None",
        "5,+03,Odd",
    ],
    ("categories", "PART-00001"): ["6,1,Ignored,too,wide"],
    ("products", "part-00000"): [
        '1,1,"Pot 3"" wide","a, b\\ \t é😀",1.50,http://img.example/a\r',
        '2,2," padded ","' + 'long "" text, ' * 4000 + '",1e2,',
        '3,3,NULL,"NA",.5,null',
        "4,5,[x],:null,-5.,\x01",
        "5,77,Lost,, +007.250 ,x",
        "5,4,Newer,,1d,x",
        "",
        '6,1,"never closed, at all',
    ],
    ("products", "part-é b%41+[1].csv"): [
        "7,1,Odd name,007,1e999,x",
        "99999999999999999999,1,Huge",
    ],
    ("products", "part-blank"): ["", "\r"],
    ("customers", "part-00000"): [
        "1,Al,Bo,al@mail.example,****,1 Row,Town,NA,00725",
        "2,Cy,Do,cy@mail.example,****,2 Row, Flat 1,Town,XY,1",
        "customer_id,fname",
        "3,Ed,Fo,ed@mail.example,****,3 Row,Town,XY,12-34",
        "4",
    ],
    ("orders", "part-00000"): [
        "1,2022-01-31 00:00:00,1,NEW",
        "2,2022-02-30 00:00:00,2,NEW",
        "2,2022-02-28 23:59:60,2,PAID",
        "3,0000-00-00 00:00:00,99,NEW",
        ",2022-01-01 00:00:00,1,NEW",
        "-9223372036854775808,2022-01-01T00:00:00,,NEW",
        "5,x,y,NEW",
    ],
    ("orders", "part-00001"): [
        "1,2022-01-31 00:00:00,3",
        "6,2023,4,NEW",
        "6,2023,4,NEW",
    ],
    ("orders", "part-00002.csv"): [
        "1,,,",
        "7,2024-02-29 12:00:00,1,NEW",
        "30000001,n/a,1,NEW",
    ],
    ("orders", "old-part-00000"): ["1,2020-01-01 00:00:00,1,OLD"],
    ("order_items", "part-00000"): [
        f"{n},{n % 9},{n % 8},1,{n}.25,2" for n in range(1, 40)
    ],
    ("order_items", "part-00001"): [
        "1,1,1,2,NaN,1",
        "2,,,1,5,5",
        "40,1,1,1,1,1,1",
        "41,x,1,1,1,1",
    ],
    ("order_items", "part-00002"): [
        "42,7,7,1,3,3",
        "42,7,7,1,3,3",
        " ",
        "43,6,1,1,abc,1",
    ],
    ("refunds", "part-00000"): ["1,1,5.00"],
    ("shipments", "notes.txt"): ["nothing yet"],
    ("a/b é", "part-0"): ["1,x", "2"],
}

TEXTS = [
    None,
    "",
    "NA",
    "\n",
    "\r",
    '"',
    '""\n"',
    ' a,"b"\r\n\r\n\\"é😀 \r',
    "1,x\n2,y\n",
]
TEXTS += ["-\n" * 30_000]


def _generate_source_rows(rng: random.Random) -> list[tuple]:
    """Generate low-cardinality source rows so duplicate ids, names and full rows are common."""
    ids = [None, "", " ", "1", "1 ", "a", "A", "é", "\uffff", "😀"]
    names = [None, "", "North", "north", "North ", 'A, "B" \\', "\uffff", "😀"]
    models = [
        None,
        "",
        "-",
        "-M1",
        "Orb",
        "Orb-M1",
        "Orb-M1",
        "Orb-M2-x",
        "orb-M1",
        " Orb-M1",
    ]
    rows = []
    for load_no in (-1, 1, 3, 9, 10, 11, 12, 14):
        dates = [
            f"DT{max(load_no * 60 + offset, 0):05d}"
            for offset in (-200, -60, -30, 0, 0, 0)
        ]
        dates += [None, "", "DT00540 ", "DT00540\t"] if load_no > 9 else [None]
        dates += ["DT999", "dt1", "x'y", "\uffff", "😀"] if load_no == 12 else []
        for _ in range(60):
            dealer = rng.randrange(load_no + 12)
            rows.append(
                (
                    rng.choice([*ids, f"B{load_no}"]),
                    rng.choice([None, "", "hot", "hot", f"D{dealer}", f"D{dealer}"]),
                    rng.choice(models),
                    rng.choice([None, 0, -500, 7, 1000, 1000, 1100, 5000, 10**15]),
                    rng.choice([None, 0, -1, 1, 1, 3]),
                    rng.choice(dates),
                    rng.choice([None, 0, 1, 1, 29, 31]),
                    rng.choice([None, 2, 2, 7, 13]),
                    rng.choice(
                        [None, -(2**31), 24, 1500, 2022, 2023, 2024, 2024, 10000]
                    ),
                    rng.choice(names),
                    rng.choice(
                        [None, "", f"Name {dealer}", f"Name {dealer // 3} & Co"]
                    ),
                    load_no,
                )
            )
        rows += [(*row[:-1], load_no) for row in rng.sample(rows, 15)]
        rows += [
            (*row[:3], None, 2, *row[5:-1], load_no) for row in rng.sample(rows, 15)
        ]
    dealer_chain = [(f"C{9 - i // 2}", f"Link {(i + 1) // 2}") for i in range(16)]
    rows += [
        ("late", d, "Hex-M1", None, 1, "DT00000", 1, 1, 2022, "L", n, 14)
        for d, n in dealer_chain
    ]
    return rows


def _generate_legacy_facts(
    rng: random.Random, source_rows: list[tuple], key_pairs: list[tuple]
) -> list[tuple]:
    """Generate fact rows on both sides of the watermark, with matching, null or orphan surrogate keys."""

    def pick_surrogate_key(natural_key: str | None) -> int | None:
        matching_keys = [
            key for key, member_id in key_pairs if member_id == natural_key
        ]
        return rng.choice(matching_keys or [None, 99, 2**40 + 1, 2**40 + 3])

    sampled_rows = source_rows[::2] + source_rows[::3]
    return [
        (pick_surrogate_key(row[0]), pick_surrogate_key(row[1]), row[2], row[5], 1, 1)
        for row in sampled_rows
    ]


def _build_catalog_rows() -> list[tuple]:
    catalog_types = {"bigint": "integer", "double": "float", "string": "string"}
    overrides = {"order_date": "timestamp", "product_name": "", "product_image": None}
    rows = [
        (
            dataset,
            field.name,
            overrides.get(field.name, catalog_types[field.dataType.simpleString()]),
            2 * n,
        )
        for dataset, schema in RETAIL_SCHEMAS.items()
        for n, field in enumerate(schema, start=1)
    ]
    rows += [
        ("shipments", "shipment_id", "integer", 1),
        ("promotions", "promotion_id", "INT", 1),
    ]
    rows += [("a/b é", 'x."y"', "timestamp", 1), ("a/b é", "file_name", "float", 2)]
    return rows[::-1]


def build_edge_case_rows() -> dict[str, list[tuple]]:
    legacy_keys = [
        (7, "1"),
        (3, "1"),
        (2**40, None),
        (5, None),
        (9, "gone"),
        (8, "gone"),
        (4, ""),
    ]
    legacy_keys += [(11, "hot"), (12, "hot"), (13, "D1"), (14, "a")]
    dim_rows = [
        (key, member_id, [None, "North", "Name 1"][key % 3])
        for key, member_id in legacy_keys
    ]
    source_rows = _generate_source_rows(random.Random(7))
    return {
        "source_cars_data": source_rows,
        "prior_fact_sales": _generate_legacy_facts(
            random.Random(8), source_rows, legacy_keys
        ),
        "documents": [
            (n - 3, text, TEXTS[n - 2], TEXTS[n - 5]) for n, text in enumerate(TEXTS)
        ],
        "water_table": [("DT00100",), (None,), ("DT00540",)],
        "prior_dim_branch": dim_rows,
        "prior_dim_dealer": dim_rows,
        "car_feed_lines": [
            (name, 3 * n, text)
            for name, lines in FEED_FILES.items()
            for n, text in enumerate(lines, 1)
        ][::-1],
        "export_lines": [
            (*file, n, text)
            for file, lines in EXPORT_FILES.items()
            for n, text in enumerate(lines, 1)
        ][::-1],
        "schema_catalog": _build_catalog_rows(),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to ``output_dir``; tables missing from ``rows_by_table`` are empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
