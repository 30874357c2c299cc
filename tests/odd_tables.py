"""Small synthetic input tables in which nearly every row is an edge case.

Each column is sampled from a small pool of edge-case values, so nulls, ties and hot keys are common.
"""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.sources.tables import table_path
from tests.support import create_df

NAN, INF = float("nan"), float("inf")

SHOP_DATES = [
    *[
        "03/04/2023",
        "3/4/2023",
        "3-4-2023",
        "3/4/23",
        "2023-04-03",
        "29/02/2024",
        "1/1/99",
    ]
    * 3,
    *[
        "01/01/1678",
        "31/12/2261",
        "31/12/1677",
        "01/01/2262",
        "31/02/2023",
        "3-4-23",
        "2023-4-3",
    ],
    *[" 03/04/2023", "03/04/2023\n", "03/04/2023 10:00", "0", "", None],
]
ARRIVAL_DATES = ["2023-04-10", "2023-04-11", "2024-06-30", "2024-07-01", "2024-12-01"]
LABELS = ["Norte"] * 8 + ["norte", "Norte ", "Sur", "0", ""]
LABELS += ["é", "é", "￮", "🍷" * 20, None]
LONG_LABELS = LABELS * 2 + ["x" * 21, "x" * 50, "x" * 51, "x" * 101]
MONEY_VALUES = ["1.50"] * 3 + ["0", "-2.25", "2.25", "19.99", "250", "99999.99", None]

PRODUCTS = ["Cable"] * 4 + [
    "cable",
    "Cámara",
    "Ratón, óptico",
    'TV 32"',
    "🍷",
    "\uffee",
]
PARTIES = ["Ana"] * 6 + [
    "ana",
    "Ana ",
    "",
    None,
    *[f"Socio {number}" for number in range(12)],
]
AMOUNTS = ["1", "2", " 3 ", "0.5", "-0.05", "10.01", "0"] * 4 + [
    "99999999.99",
    "100000000",
]
AMOUNTS += ["1,5", "1.234", "1.", "+1", "1e2", "\t1", "1\n", "", None]
ISO_DATES = [
    "2024-10-02",
    "2024-10-03",
    "2024-12-31",
    "2025-01-01",
    "2024-02-29",
    "1500-03-01",
] * 4
ISO_DATES += ["2023-02-29", "2024-1-1", "2024-01-01 ", "0000-01-01", None]
ORDER_LINE_VALUE_POOLS = [
    PARTIES,
    PRODUCTS * 2 + ["Cables", "", None],
    AMOUNTS,
    AMOUNTS,
    AMOUNTS,
    ISO_DATES,
]

IDS = [4] * 40 + list(range(1, 130))
ORDER_NAMES = ["P1"] * 20 + [f"P{number}" for number in range(150)]
ORIGINS = [*ORDER_NAMES, *["P2"] * 20, "p3", "P3 ", "", None]
PRODUCT_IDS = [1, 1, 2, 4, 999, None]
QUANTITIES = ["1", "1", "2", "-1", "0", "0.5", "99999999.99"]
LAB_READINGS = [1.0] * 6 + [
    0.0,
    -0.0,
    0.1,
    0.3,
    0.7,
    1.1,
    2.5,
    40.0,
    -9.0,
    NAN,
    INF,
    -INF,
    None,
]

CSV_FIELDS = [
    "1",
    "-7",
    "007",
    "1.5",
    '"2"',
    "Cable",
    "Cámara",
    "2024-02-29",
    "",
    '""',
] * 5
CSV_FIELDS += [
    "NA",
    '"NULL"',
    '"a,b;c"',
    '"a ""b"""',
    " 3 ",
    "1e5",
    "1.234",
    "3000000000",
]
CSV_FIELDS += ["9" * 19, '"cut', 'a"b', '"a"b', "back\\slash"]
FEED_COLUMN_COUNTS = {
    "shop": 12,
    "wine": 12,
    "purchases": 6,
    "sales": 6,
    "employees": 5,
    "products": 6,
}

# Value pools by table, one for each column after the leading ID column.
VALUE_POOLS = {
    "shop_orders": [
        ARRIVAL_DATES,
        [None, 0, 2**40, -1, *range(1, 300)],
        SHOP_DATES,
        [7, 7, 7, 7, None, 0, *range(10, 20)],
        LONG_LABELS,
        [None, 0, -1, 30, 31, 2**31 - 1, -(2**31)],
        LONG_LABELS,
        LONG_LABELS,
        MONEY_VALUES,
        [1, 1, 2, 0, -3, 2**31 - 1, None],
        MONEY_VALUES,
        LONG_LABELS,
        LONG_LABELS,
    ],
    "wine_samples": [
        *[LAB_READINGS] * 3,
        [0.1],
        [None, NAN],
        *[LAB_READINGS] * 6,
        [3, 5, 5, 6, 8, None],
    ],
    "purchase_feed": ORDER_LINE_VALUE_POOLS,
    "sales_feed": [[*PARTIES, "Sólo cliente"], *ORDER_LINE_VALUE_POOLS[1:]],
    "erp_products": [
        [*PRODUCTS, "Unsold"],
        LABELS,
        MONEY_VALUES,
        [True, False, None],
        LABELS,
    ],
    "erp_partners": [PARTIES[5:14], [0, 1, None], [0, 1, None]],
    "erp_purchase_orders": [
        ORDER_NAMES,
        IDS,
        ARRIVAL_DATES,
        ["purchase", "purchase", "purchase", "draft", "draft", "Draft", "cancel", None],
    ],
    "erp_order_lines": [
        IDS,
        PRODUCT_IDS,
        ["note"],
        QUANTITIES,
        ["0.01", "10.05", "-3"],
        [1, None],
    ],
    "erp_receipts": [ORIGINS, ["ready", "ready", "done", "done", "cancel", None]],
    "erp_receipt_lines": [[*IDS, None], PRODUCT_IDS, [*QUANTITIES, None]],
    "erp_vendor_bills": [
        ORIGINS,
        [*IDS, None],
        [*ARRIVAL_DATES, None],
        [*ARRIVAL_DATES, None],
        MONEY_VALUES,
        ["posted", "posted", "draft", "cancel"],
    ],
    "erp_sales_orders": [IDS, ISO_DATES[:2], ["sale", "sale", "draft", "cancel", None]],
    "erp_sales_order_lines": [
        IDS,
        [*IDS[35:], None],
        ["note"],
        ["1", "2"],
        ["1", "2", "0.5"],
    ],
    "lineitem": [[1, 2, None], LAB_READINGS, [0.5], ["A", None], ["O"], ["2024-01-01"]],
}
LINEITEM_SCHEMA = (
    "l_orderkey bigint, l_linenumber int, l_quantity double, l_tax double, l_returnflag string, "
    "l_linestatus string, l_shipdate date"
)


def _generate_table_rows(rng: random.Random, table_name: str, rows: int) -> list[tuple]:
    """Generate rows with a unique leading ID; about 20% duplicate an earlier row's other columns."""
    if not table_name.startswith("erp_"):
        ids = rng.sample(range(1, 10**11), rows)
    elif table_name.endswith("_lines"):
        ids = rng.sample(range(1, 2 * rows + 1), rows)
    else:
        ids = rng.sample(range(1, rows // 2 + 1), rows * 2 // 5)
    sampled_rows: list[list] = []
    for _ in ids:
        is_duplicate = sampled_rows and rng.random() < 0.2
        sampled_rows.append(
            rng.choice(sampled_rows)
            if is_duplicate
            else [rng.choice(pool) for pool in VALUE_POOLS[table_name]]
        )
    return [(row_id, *values) for row_id, values in zip(ids, sampled_rows)]


def _generate_inbox_lines(rng: random.Random, rows: int) -> list[tuple]:
    lines = []
    for line_no in rng.sample(range(1, 10**11), 3 * rows):
        feed = rng.choice(list(FEED_COLUMN_COUNTS))
        field_count = FEED_COLUMN_COUNTS[feed] + rng.choice([0] * 8 + [-1, -3, 1, -12])
        body = (";" if feed == "wine" else ",").join(
            rng.choices(CSV_FIELDS, k=max(field_count, 0))
        )
        bom = "\N{BYTE ORDER MARK}" if rng.random() < 0.1 else ""
        lines.append((line_no, feed, f"{rng.choice('aaaabcdef')}.csv", bom + body))
    return lines


FILE_HEADERS = {
    "purchases": [
        "Proveedor",
        "Producto",
        "Cantidad",
        "Precio Unitario",
        '"Fecha Orden"',
    ],
    "sales": [
        "Cliente",
        "Producto",
        "Cantidad",
        "Precio Unitario",
        "Fecha Orden",
        "Precio Total",
    ],
    "products": ["Nombre", "Categoría", "Precio", "Disponible", "Descripción"],
    "lab": ["pH", "ph", '"a.b; `c`"', "measure", "note"],
}
UNEXPECTED_HEADERS = ["", "Producto", "note", '"two\nlines"', '"cut']
MULTILINE_FIELDS = ['"a\nb"', '"\n"', '"\r\n\r\n,"', '"x\n""y"",1\n"', '"']
LAB_NUMERIC_FIELDS = ["1", "1.0", '"2"', "-0", "0", "5e-06", "NA", ""]


def _generate_files(rng: random.Random, rows: int) -> list[tuple]:
    files = []
    for file_id in rng.sample(range(1, 10**11), rows // 3):
        feed = rng.choice(list(FILE_HEADERS))
        headers = FILE_HEADERS[feed] + rng.choices(
            UNEXPECTED_HEADERS, k=rng.random() < 0.4
        )
        headers = rng.sample(headers, len(headers) - (rng.random() < 0.2))
        default_pool = (
            CSV_FIELDS if feed == "lab" else CSV_FIELDS + MULTILINE_FIELDS * 2
        )
        lines = [headers]
        for _ in range(rng.randrange(15)):
            pools = [
                (
                    LAB_NUMERIC_FIELDS
                    if header in FILE_HEADERS["lab"][:4]
                    else default_pool
                )
                for header in headers
            ]
            fields = [rng.choice(pool) for pool in [*pools, default_pool]]
            lines.append(fields[: rng.choice([-1] * 8 + [-2, 0, 99])])
        newline = rng.choice(["\n", "\r\n"])
        text = newline.join(
            (";" if feed == "lab" else ",").join(line) for line in lines
        )
        text = (
            rng.choice(["", "", "\N{BYTE ORDER MARK}", newline])
            + text
            + rng.choice(["", newline])
        )
        files.append(
            (file_id, feed, f"{rng.randrange(20)}.csv", text * (rng.random() < 0.95))
        )
    return files + [(-file_id, *rest) for file_id, *rest in files[:5]]


def write(spark: SparkSession, data_dir: Path, rows: int, seed: int = 5) -> str:
    """Write all input tables with roughly ``rows`` rows each and return the data directory."""
    rng = random.Random(seed)
    tables = {name: _generate_table_rows(rng, name, rows) for name in VALUE_POOLS} | {
        "inbox_lines": _generate_inbox_lines(rng, rows)
    }
    tables["inbox_files"] = _generate_files(rng, rows)
    for name, table_rows in tables.items():
        df = create_df(
            spark, LINEITEM_SCHEMA if name == "lineitem" else name, table_rows
        )
        df.repartition(3).write.parquet(table_path(str(data_dir), name))
    return str(data_dir)
