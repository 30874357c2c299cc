"""Tests for the output and idempotency of the ERP jobs. All names are fictional."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.erp import audits, full_load, queries, tables, workflow
from tallyhouse.plans.erp.imports import import_purchases, import_sales
from tallyhouse.plans.erp.order_lines import PURCHASES, SALES, order_lines_from_feed
from tallyhouse.plans.erp.tables import open_erp
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.headers import CATALOGUE_HEADER
from tallyhouse.sources.schemas import TEXT, columns
from tallyhouse.sources.store import Changes
from tallyhouse.sources.tables import read_table
from tests.support import create_df, rows_of

DAY = date(2024, 3, 1)

MASTER_DATA = {
    tables.PARTNERS: [(4, "Known", 1, 0), (9, "Known", 0, 1)],
    tables.PRODUCTS: [
        {"product_id": 3, "name": "Cable"},
        {"product_id": 2, "name": "Cable"},
    ],
}
IMPORT_LINES = [
    (10, "Skipped", "Cable", "1,5", "1", None, "2024-03-01"),
    (20, "New", "Hovercraft", "1", "1", None, "2024-03-01"),
    (30, "Known", "Cable", "0.5", "5.35", "999", "2024-03-01"),
    (40, "Known", "Cable", "0.5", "5.35", "999", "2024-03-01"),
]
BUSINESS_TABLES = [name for name in tables.SCHEMAS if name.startswith("erp_")]


def create_erp(spark, erp_dir, rows_by_table: dict[str, list]):
    erp = open_erp(spark, str(erp_dir))
    seed_dfs = {
        name: create_df(spark, tables.SCHEMAS[name], rows)
        for name, rows in rows_by_table.items()
    }
    erp.run_once(None, lambda: Changes(append=seed_dfs))
    return erp


def collect_tables(erp, table_names=BUSINESS_TABLES) -> dict[str, list]:
    return {name: rows_of(erp[name]) for name in table_names}


def test_purchase_line_creates_one_document_of_each_type(spark, tmp_path):
    existing_rows = {
        tables.ORDERS: [(99999, "P99999", 4, DAY, "cancel")],
        tables.RECEIPTS: [(7, None, None)],
    }
    erp = create_erp(spark, tmp_path, MASTER_DATA | existing_rows)
    lines = order_lines_from_feed(
        create_df(spark, "purchase_feed", IMPORT_LINES), PURCHASES
    )
    appended = erp.run_once("file 1", lambda: import_purchases(erp, lines))

    quantity = Decimal("0.5")
    price = Decimal("5.35")
    amount = Decimal("2.68")
    assert rows_of(appended[tables.PARTNERS]) == [(10, "New", 0, 1)]
    assert rows_of(appended[tables.ORDERS])[1] == (
        100001,
        "P100001",
        4,
        DAY,
        "purchase",
    )
    assert rows_of(appended[tables.ORDER_LINES])[1] == (
        2,
        100001,
        2,
        "Cable",
        quantity,
        price,
        1,
    )
    assert rows_of(appended[tables.RECEIPTS]) == [
        (8, "P100000", "done"),
        (9, "P100001", "done"),
    ]
    assert rows_of(appended[tables.RECEIPT_LINES]) == [
        (1, 8, 2, quantity),
        (2, 9, 2, quantity),
    ]
    assert rows_of(appended[tables.BILLS])[1] == (
        2,
        "P100001",
        4,
        DAY,
        DAY,
        amount,
        "posted",
    )
    rejects = rows_of(appended[tables.QUARANTINE], "line_no", "reason", "body")
    assert [reject[:2] for reject in rejects] == [
        (10, "bad_number"),
        (20, "unknown_product"),
    ]
    assert '"1,5"' in rejects[0][2]


def test_sales_orders_stay_draft_with_sequential_ids_across_imports(spark, tmp_path):
    erp = create_erp(spark, tmp_path, MASTER_DATA)
    lines = order_lines_from_feed(create_df(spark, "sales_feed", IMPORT_LINES), SALES)
    for run_id in ("file 1", "file 1", "file 2"):
        erp.run_once(run_id, lambda: import_sales(erp, lines))
    assert rows_of(erp[tables.PARTNERS])[2:] == [(10, "New", 1, 0)]
    assert rows_of(erp[tables.SALES_ORDERS]) == [
        (n, 4, DAY, "draft") for n in (1, 2, 3, 4)
    ]
    assert rows_of(erp[tables.SALES_ORDER_LINES], "order_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


@pytest.fixture
def half_done(spark, tmp_path):
    """Create an ERP with orders pending confirmation, receipt and posting, plus a note-only order."""
    states = ["draft", "purchase", "purchase", "draft"]
    return create_erp(
        spark,
        tmp_path,
        {
            tables.ORDERS: [
                (n, f"P{n}", 4, DAY, state) for n, state in enumerate(states, start=1)
            ],
            tables.ORDER_LINES: [
                (1, 1, 2, "Cable", 3, 10, 1),
                (2, 1, 2, "Cable", 1, 10, 1),
                (3, 2, 2, "Cable", 5, 10, 1),
                (4, 3, 2, "Cable", 6, 10, 1),
                (5, 4, None, "A note", 0, 0, None),
            ],
            tables.RECEIPTS: [
                (1, "P2", "ready"),
                (2, "P3", "done"),
                (3, "P1", "cancel"),
            ],
            tables.RECEIPT_LINES: [(1, 1, 2, 0), (2, 2, 2, 4), (3, 3, 2, 9)],
            tables.BILLS: [
                (1, "P3", 4, None, None, 40, "draft"),
                (2, "P2", 4, None, None, 1, "cancel"),
            ],
        },
    )


def test_confirm_orders_creates_receipt_with_zero_quantities(half_done):
    written = half_done.run_once(None, lambda: workflow.confirm_orders(half_done))
    assert set(rows_of(half_done[tables.ORDERS], "state")) == {("purchase",)}
    assert rows_of(written[tables.RECEIPTS]) == [(4, "P1", "ready")]
    assert rows_of(written[tables.RECEIPT_LINES]) == [(4, 4, 2, 0), (5, 4, 2, 0)]


def test_resume_workflow_completes_remaining_steps_for_each_order(half_done):
    half_done.run_once(None, lambda: workflow.resume_workflow(half_done))
    snapshot = collect_tables(half_done)
    assert [order[-1] for order in snapshot[tables.ORDERS]] == ["purchase"] * 3 + [
        "draft"
    ]
    assert [row[-1] for row in snapshot[tables.RECEIPTS]] == [
        "done",
        "done",
        "cancel",
        "done",
    ]
    assert [line[-1] for line in snapshot[tables.RECEIPT_LINES]] == [5, 4, 9, 3, 1]
    assert snapshot[tables.BILLS] == [
        (1, "P3", 4, DAY, DAY, 40, "posted"),
        (2, "P2", 4, None, None, 1, "cancel"),
        (3, "P1", 4, DAY, DAY, 40, "posted"),
        (4, "P2", 4, DAY, DAY, 50, "posted"),
    ]


LINES_WITH_DIFFERENT_PRICES = [
    (1, 1, 2, "Cable", 3, 10, 1),
    (2, 1, 2, "Cable", 1, 20, 1),
]


@pytest.mark.parametrize(
    "before", [[], [workflow.confirm_orders]], ids=["draft", "confirmed"]
)
def test_product_on_two_lines_is_received_once_and_billed_at_both_prices(
    spark, tmp_path, before
):
    order = {
        tables.ORDERS: [(1, "P1", 4, DAY, "draft")],
        tables.ORDER_LINES: LINES_WITH_DIFFERENT_PRICES,
    }
    erp = create_erp(spark, tmp_path, order)
    for step in [*before, workflow.resume_workflow]:
        erp.run_once(None, lambda step=step: step(erp))
    assert rows_of(audits.three_way_match(erp)) == [(1, 4, 4, 50, 50, 0, "matched")]


def test_allocates_under_and_over_deliveries_to_order_lines_sequentially(
    spark, tmp_path
):
    received_by_order = dict(enumerate([2, 3.5, 6, -1, None]))
    documents = {
        tables.ORDERS: [(n, f"P{n}", 4, DAY, "purchase") for n in received_by_order],
        tables.ORDER_LINES: [
            (2 * n + k, n, *rest)
            for n in received_by_order
            for k, _, *rest in LINES_WITH_DIFFERENT_PRICES
        ],
        tables.RECEIPTS: [(n, f"P{n}", "done") for n in received_by_order],
        tables.RECEIPT_LINES: [
            (n, n, 2, quantity) for n, quantity in received_by_order.items()
        ],
    }
    erp = create_erp(spark, tmp_path, documents)
    erp.run_once(None, lambda: workflow.resume_workflow(erp))
    assert [bill[-2] for bill in rows_of(erp[tables.BILLS])] == [20, 40, 90, -10, 0]


def test_orders_received_and_billed_on_resume_pass_three_way_match(
    spark, large_dir, tmp_path
):
    summary_df = queries.purchase_workflow_resume(spark, large_dir, str(tmp_path))
    completed_df = summary_df.filter("receipts_created = 1 AND bills_created = 1")
    audit_df = audits.three_way_match(open_erp(spark, str(tmp_path))).join(
        completed_df, "order_id"
    )
    assert set(rows_of(audit_df, "verdict")) == {("matched",)}


ORDER_HEADER = "Proveedor,Producto,Cantidad,Precio Unitario,Precio Total,Fecha Orden"


def test_imports_each_file_in_directory_exactly_once(spark, tmp_path):
    def write_order_file(file_name: str, vendor: str) -> None:
        (input_dir / file_name).write_text(
            f"{ORDER_HEADER}\n{vendor},Cable,1,5,5,2024-03-01\n"
        )

    def raise_interrupted(*_):
        raise InterruptedError

    erp = create_erp(spark, tmp_path / "erp", MASTER_DATA)
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    write_order_file("b.csv", "Known")
    full_load.load_csv(erp, PURCHASES, str(input_dir))
    write_order_file("a.csv", "New")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(full_load.STAGES, PURCHASES, raise_interrupted)
        full_load.load_csv(erp, PURCHASES, str(input_dir))
    write_order_file("copy of b.csv", "Known")
    full_load.load_csv(erp, PURCHASES, str(input_dir))
    assert rows_of(erp[tables.BILLS], "bill_id", "partner_id") == [
        (1, 4),
        (2, 10),
        (3, 4),
    ]


def test_catalogue_with_multiline_descriptions_round_trips(spark, tmp_path):
    descriptions = [
        "First line\nSecond line\nThird line",
        'A,B,1,1\r\n\r\n"C",D',
        "\n",
        "Plain",
    ]
    products = [
        (f"Lumo {n}", "TV", "5", "1", text) for n, text in enumerate(descriptions)
    ]
    schema = columns(**dict.fromkeys(CATALOGUE_HEADER, TEXT))
    write_csv(
        create_df(spark, schema, products).coalesce(1),
        str(tmp_path / "files"),
        CATALOGUE_HEADER,
    )
    erp = open_erp(spark, str(tmp_path / "erp"))
    full_load.load_csv(erp, "products", str(tmp_path / "files"))
    assert rows_of(erp[tables.PRODUCTS], "name", "description") == [
        p[::4] for p in products
    ]
    assert erp[tables.QUARANTINE].isEmpty()


def test_load_inbox_writes_expected_row_counts(spark, tmp_path):
    files = {
        "employees": ["Ana,a@example.com,01,Clerk,Sales"] * 2 + [",nameless"],
        "products": ["Lamp,Home,9,1,Bright", "Cable,Home,2,1,", "Sofa,Home,dear,1,"],
        PURCHASES: [
            "Acme,Lamp,2,3,6,2024-03-01",
            "Known,Cable,1,1,1,2024-03-01",
            "Beta,Sofa,1,1",
        ],
        SALES: ["Acme,Lamp,1,9,9,2024-03-02", "Bo,Lamp,1,9,9,2024-03-02", 'Bo,"cut'],
    }
    lines = [
        (feed, "a.csv", body) for feed in files for body in ["header", *files[feed]]
    ]
    inbox = create_df(
        spark, "inbox_lines", [(n, *line) for n, line in enumerate(lines)]
    )
    counts_df = full_load.load_inbox(create_erp(spark, tmp_path, MASTER_DATA), inbox)

    purchase_tables = [
        tables.ORDERS,
        tables.ORDER_LINES,
        tables.RECEIPTS,
        tables.RECEIPT_LINES,
    ]
    purchase_tables.append(tables.BILLS)
    sales_counts = dict.fromkeys([tables.SALES_ORDERS, tables.SALES_ORDER_LINES], 2)
    expected = {
        "employees": {tables.EMPLOYEES: 1},
        "products": {tables.PRODUCTS: 3, tables.CATALOGUE_LOG: 2},
        PURCHASES: {
            **dict.fromkeys(purchase_tables, 2),
            tables.PARTNERS: 2,
            tables.PURCHASE_LOG: 3,
        },
        SALES: {**sales_counts, tables.PARTNERS: 1, tables.SALES_LOG: 3},
    }
    common_counts = {tables.QUARANTINE: 1, tables.LOADED_FILES: 1}
    rows = [
        (feed, *count)
        for feed, feed_counts in expected.items()
        for count in (feed_counts | common_counts).items()
    ]
    assert rows_of(counts_df) == sorted(rows)


@pytest.mark.parametrize(
    "job",
    [
        queries.purchase_import,
        queries.sales_order_import,
        queries.partner_get_or_create,
        queries.confirm_purchase_orders,
        queries.receive_goods,
        queries.post_vendor_bills,
        queries.purchase_workflow_resume,
    ],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    erp_dir = str(tmp_path)
    snapshots = [collect_tables(open_erp(spark, erp_dir, odd_dir))]
    for _ in range(2):
        job(spark, odd_dir, erp_dir)
        snapshots.append(collect_tables(open_erp(spark, erp_dir)))
    assert snapshots[0] != snapshots[1] == snapshots[2]


def test_reloading_master_data_under_new_name_is_idempotent(spark, odd_dir, tmp_path):
    erp = open_erp(spark, str(tmp_path), odd_dir)
    inbox = read_table(spark, odd_dir, "inbox_lines")
    full_load.load_inbox(erp, inbox, ["employees", "products"], "Monday")
    before = collect_tables(erp)
    full_load.load_inbox(erp, inbox, ["employees", "products"], "Tuesday")
    assert collect_tables(erp) == before


def test_interrupted_full_load_resumes_after_last_completed_stage(
    spark, small_dir, tmp_path
):
    def raise_interrupted(*_):
        raise InterruptedError

    baseline_dir = str(tmp_path / "whole")
    interrupted_dir = str(tmp_path / "stopped")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(full_load.STAGES, SALES, raise_interrupted)
        queries.erp_full_load(spark, small_dir, interrupted_dir)
    reports = [
        rows_of(queries.erp_full_load(spark, small_dir, erp_dir))
        for erp_dir in (baseline_dir, interrupted_dir)
    ]

    assert reports[0] == reports[1]
    table_names = [*BUSINESS_TABLES, tables.QUARANTINE]
    assert collect_tables(
        open_erp(spark, interrupted_dir), table_names
    ) == collect_tables(open_erp(spark, baseline_dir), table_names)
