"""Command-line interface. See ``python -m tallyhouse --help``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.summaries import describe
from tallyhouse.plans.erp import full_load, workflow
from tallyhouse.plans.erp import queries as erp_queries
from tallyhouse.plans.erp.tables import open_erp
from tallyhouse.plans.generators import files as generated
from tallyhouse.plans.generators import queries as generator_queries
from tallyhouse.plans.generators.shop import Shop
from tallyhouse.plans.sales import queries as sales_queries
from tallyhouse.plans.sales.report import write_sales_report
from tallyhouse.plans.sales.star import STAR_TABLES
from tallyhouse.plans.sales.warehouse import Warehouse, star_of_database
from tallyhouse.plans.wine import queries as wine_queries
from tallyhouse.plans.wine.any_columns import Charts, write_numeric_report_of_files
from tallyhouse.plans.wine.profile import write_profile_report_of_csv
from tallyhouse.session import build_session, create_literal_df
from tallyhouse.sources import queries as source_queries
from tallyhouse.sources import staging
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.jdbc import Database
from tallyhouse.streaming import jobs
from tallyhouse.streaming import queries as streaming_queries

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    sales_queries,
    wine_queries,
    erp_queries,
    generator_queries,
    source_queries,
    streaming_queries,
)

_WORKFLOW_STEPS = {
    "confirm": workflow.confirm_orders,
    "receive": workflow.receive_goods,
    "bill": workflow.post_bills,
    "resume": workflow.resume_workflow,
}

_STREAMS = {
    "distinct-sales": jobs.DISTINCT_SALES_JOB,
    "warehouse": jobs.WAREHOUSE_JOB,
    "monthly-sales": jobs.MONTHLY_SALES_JOB,
    "purchases": jobs.PURCHASES_JOB,
    "billing": jobs.BILLING_JOB,
    "wine-summary": jobs.WINE_SUMMARY_JOB,
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    result = discover_queries()[args.name](spark, args.data_dir)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.database, args.location)
    actions = {
        "create": warehouse.create,
        "verify": warehouse.verify,
        "drop": warehouse.drop,
    }
    actions[args.action]()
    return warehouse.inventory()


def _load_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.database)
    warehouse.load_csv(args.files, args.run_id)
    return warehouse.inventory()


def _report_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    return write_sales_report(Warehouse(spark, args.database).star(), args.folder)


def _database(spark: SparkSession, args: Namespace) -> DataFrame:
    database = _connect(spark, args)
    table_names = list(STAR_TABLES)
    {"verify": database.verify, "drop": database.drop_tables}[args.action](table_names)
    missing = database.missing_tables(table_names)
    rows = [(name, name not in missing) for name in table_names]
    return create_literal_df(spark, rows, "table_name string, present boolean")


def _report_database(spark: SparkSession, args: Namespace) -> DataFrame:
    return write_sales_report(star_of_database(_connect(spark, args)), args.folder)


def _connect(spark: SparkSession, args: Namespace) -> Database:
    return Database.from_session(spark, args.url)


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    charts = Charts(dict.fromkeys(args.histogram, args.bins), args.box, args.scatter)
    report = write_numeric_report_of_files(
        spark, args.files, args.folder, args.separator, charts
    )
    return report["summary"].select("summary_line")


def _stage(spark: SparkSession, args: Namespace) -> DataFrame:
    staging_area = staging.open_staging(spark, args.staging_dir)
    return staging.stage_folder(staging_area, args.feed, args.files).row_counts()


def _import_staged(spark: SparkSession, args: Namespace) -> DataFrame:
    lines = staging.to_inbox_lines(staging.open_staging(spark, args.staging_dir))
    feeds = [feed for feed in full_load.STAGES if feed in staging.FEED_HEADERS]
    return full_load.load_inbox(
        open_erp(spark, args.erp_dir, args.extracts), lines, feeds
    )


def _report_wine(spark: SparkSession, args: Namespace) -> DataFrame:
    return write_profile_report_of_csv(spark, args.files, args.folder).select(
        "summary_line"
    )


def _describe(spark: SparkSession, args: Namespace) -> DataFrame:
    return describe(read_csv(spark, args.files, separator=args.separator).distinct())


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    erp = open_erp(spark, args.erp_dir, args.extracts)
    return full_load.load_csv(erp, args.feed, args.files, args.run_id)


def _load_erp(spark: SparkSession, args: Namespace) -> DataFrame:
    return erp_queries.erp_full_load(spark, args.data_dir, args.erp_dir)


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    job = _STREAMS[args.job]
    target = job.open_target(spark, args.target)
    job.start(args.inbox, target, args.checkpoint, args.every).awaitTermination()
    return target.inventory() if isinstance(target, Warehouse) else target.row_counts()


def _workflow(spark: SparkSession, args: Namespace) -> DataFrame:
    erp = open_erp(spark, args.erp_dir, args.extracts)
    return erp.run_once(None, lambda: _WORKFLOW_STEPS[args.step](erp)).row_counts()


def _generate(spark: SparkSession, args: Namespace) -> DataFrame:
    shop = Shop(spark, args.seed, args.first_day, args.last_day)
    if args.kind == "shop":
        return generated.write_shop_files(shop, args.size, args.folder)
    n_baskets = generated.BASKET_COUNT * args.size
    n_products = generated.PRODUCT_COUNT * args.size
    return generated.write_basket_files(shop, n_baskets, n_products, args.folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description="Retail data jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, help_text: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        return subparser

    query_cmd = add_command(
        "query", _query, "run a named query on a folder of Parquet tables"
    )
    query_cmd.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )

    warehouse_cmd = add_command("warehouse", _warehouse, "manage the star's tables")
    warehouse_cmd.add_argument("action", choices=["create", "verify", "drop"])
    warehouse_cmd.add_argument("database")
    warehouse_cmd.add_argument("--location", help="the folder of a new database")

    load_sales_cmd = add_command(
        "load-sales", _load_sales, "add sales CSV files to the star"
    )
    load_sales_cmd.add_argument("files")
    load_sales_cmd.add_argument("database")

    report_sales_cmd = add_command(
        "report-sales", _report_sales, "analyse the stored star"
    )
    report_sales_cmd.add_argument("database")
    report_sales_cmd.add_argument("folder")

    db_cmd = add_command(
        "database", _database, "manage the star in a relational database"
    )
    db_cmd.add_argument("action", choices=["verify", "drop"])
    db_cmd.add_argument("url", help="its JDBC address")

    report_db_cmd = add_command(
        "report-database", _report_database, "analyse a relational star"
    )
    report_db_cmd.add_argument("url", help="its JDBC address")
    report_db_cmd.add_argument("folder")

    profile_cmd = add_command(
        "profile", _profile, "report on the numeric columns of any delimited files"
    )
    profile_cmd.add_argument("files")
    profile_cmd.add_argument("folder")
    profile_cmd.add_argument("--separator", default=",")
    profile_cmd.add_argument("--bins", type=int, default=20)
    for chart_flag in ("--histogram", "--box"):
        profile_cmd.add_argument(
            chart_flag, action="append", default=[], metavar="MEASURE"
        )
    profile_cmd.add_argument(
        "--scatter", action="append", default=[], nargs=2, metavar=("X", "Y")
    )

    report_wine_cmd = add_command(
        "report-wine", _report_wine, "profile laboratory CSV files"
    )
    report_wine_cmd.add_argument("files")
    report_wine_cmd.add_argument("folder")

    describe_cmd = add_command(
        "describe", _describe, "summarise the numeric columns of any CSV files"
    )
    describe_cmd.add_argument("files")
    describe_cmd.add_argument("--separator", default=",")

    import_cmd = add_command("import", _import, "import CSV files into the ERP")
    import_cmd.add_argument("feed", choices=list(full_load.STAGES))
    import_cmd.add_argument("files")

    stage_cmd = add_command(
        "stage", _stage, "stage new CSV files in any sender's layout"
    )
    stage_cmd.add_argument("feed", choices=list(staging.FEED_HEADERS))
    stage_cmd.add_argument("files")
    import_staged_cmd = add_command(
        "import-staged", _import_staged, "import newly staged files into the ERP"
    )
    for staging_cmd in (stage_cmd, import_staged_cmd):
        staging_cmd.add_argument("staging_dir")

    workflow_cmd = add_command(
        "workflow", _workflow, "move the ERP's purchase orders on"
    )
    workflow_cmd.add_argument("step", choices=list(_WORKFLOW_STEPS))

    for erp_cmd in (import_cmd, import_staged_cmd, workflow_cmd):
        erp_cmd.add_argument("erp_dir")
        erp_cmd.add_argument(
            "--extracts", help="a data folder from which a new ERP starts"
        )
    for ingest_cmd in (load_sales_cmd, import_cmd):
        ingest_cmd.add_argument(
            "--run-id", help="names the delivery; by default its content does"
        )

    load_erp_cmd = add_command(
        "load-erp", _load_erp, "load all feeds of a data folder's inbox into the ERP"
    )
    load_erp_cmd.add_argument("data_dir")
    load_erp_cmd.add_argument("erp_dir")

    stream_cmd = add_command(
        "stream", _stream, "keep a result current as Parquet files arrive"
    )
    stream_cmd.add_argument("job", choices=list(_STREAMS))
    stream_cmd.add_argument(
        "inbox", help="holds a folder of arriving files for each input table"
    )
    stream_cmd.add_argument(
        "target", help="the folder to keep, or the warehouse's database"
    )
    stream_cmd.add_argument("checkpoint")
    stream_cmd.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when caught up"
    )

    generate_cmd = add_command(
        "generate", _generate, "write invented shop data as CSV files"
    )
    generate_cmd.add_argument("kind", choices=["shop", "baskets"])
    generate_cmd.add_argument("folder")
    generate_cmd.add_argument(
        "--size", type=int, default=1, help="multiplies all row counts"
    )
    generate_cmd.add_argument("--seed", type=int, default=Shop.seed)
    generate_cmd.add_argument(
        "--first-day", type=date.fromisoformat, default=Shop.first_day
    )
    generate_cmd.add_argument(
        "--last-day", type=date.fromisoformat, default=Shop.last_day
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    uses_catalog = args.run in (_warehouse, _load_sales, _report_sales) or (
        args.run is _stream and _STREAMS[args.job] is jobs.WAREHOUSE_JOB
    )
    # Use the Hive metastore: Spark's default in-memory catalog does not persist across runs.
    settings = {"spark.sql.catalogImplementation": "hive"} if uses_catalog else {}
    args.run(build_session(settings=settings), args).show(truncate=False)
