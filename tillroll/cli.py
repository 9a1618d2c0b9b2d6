"""The command line: run a job against a warehouse folder, or a ready-made query against a dataset."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from tillroll.jobs import basket_mining, store_sales, web_sales
from tillroll.plans.index import discover_queries
from tillroll.schemas import STORE_LINES_SCHEMA, WEB_LINES_SCHEMA
from tillroll.session import build_session, clone_session
from tillroll.sources import files
from tillroll.sources.warehouse import WAREHOUSE_CONFIG_KEY, Warehouse
from tillroll.streaming import store, web
from tillroll.streaming.feeds import Feed

STREAMS = {
    "clean-store-lines": (store.append_cleaned_lines, STORE_LINES_SCHEMA),
    "close-store-days": (store.close_store_days, STORE_LINES_SCHEMA),
    "assemble-baskets": (store.assemble_baskets, STORE_LINES_SCHEMA),
    "web-daily-sales": (web.update_daily_sales, WEB_LINES_SCHEMA),
    "drop-web-repeats": (web.drop_repeated_lines, WEB_LINES_SCHEMA),
}
MINING_INPUT = "mining_input"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    options.run(options)


def _list_queries(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:32}{query.summary}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or export all of them."""
    spark = build_session()
    if options.warehouse:
        # Queries reprocess their full input, so reusing a warehouse would append to a previous run's tables.
        if files.exists(spark, options.warehouse):
            raise SystemExit(f"{options.warehouse} exists already")
        spark = clone_session(spark, {WAREHOUSE_CONFIG_KEY: options.warehouse})
    result_df = discover_queries()[options.name].run(spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _run_store_sales(options: argparse.Namespace) -> None:
    """Load, clean, export and report on the store CSV shards."""
    flags = options.keep_columns, options.shard_tables, options.quarantine
    store_sales.run_store_job(_build_warehouse(options), options.input, *flags)


def _run_web_sales(options: argparse.Namespace) -> None:
    """Load and report on the web shop's CSV export."""
    web_sales.run_web_job(
        _build_warehouse(options),
        options.input,
        options.postcodes,
        options.keep_columns,
    )


def _run_store_baskets(options: argparse.Namespace) -> None:
    """Mine cleaned store lines and suggest further products for every receipt."""
    basket_mining.run_store_basket_job(
        _build_warehouse_with_lines(options),
        MINING_INPUT,
        options.support,
        options.confidence,
    )


def _run_web_baskets(options: argparse.Namespace) -> None:
    """Mine a text file with one basket per line."""
    basket_mining.run_web_basket_job(
        _build_warehouse(options), options.input, options.support, options.confidence
    )


def _run_rule_network(options: argparse.Namespace) -> None:
    """Build the product network of the rules in cleaned store lines."""
    thresholds = options.support, options.confidence, options.cut
    basket_mining.run_rule_network_job(
        _build_warehouse_with_lines(options), MINING_INPUT, *thresholds
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Process the Parquet files that have arrived in a folder since the last run."""
    job, schema = STREAMS[options.job]
    job(_build_warehouse(options), Feed(options.input, schema))


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse, options.database)


def _build_warehouse_with_lines(options: argparse.Namespace) -> Warehouse:
    warehouse = _build_warehouse(options)
    warehouse.attach(MINING_INPUT, options.input)
    return warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillroll", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(
        name: str, handler: Callable, input_help: str, **thresholds: float
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="folder for the tables that the job saves",
        )
        subparser.add_argument("--database", help="catalog database for those tables")
        for threshold, default in thresholds.items():
            subparser.add_argument(
                f"--{threshold}",
                type=float,
                default=default,
                help=f"default: {default}",
            )
        return subparser

    add_command("list", _list_queries)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    query_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    query_parser.add_argument(
        "--warehouse",
        help="new folder in which to keep the tables that the query saves on the way",
    )

    store_parser = add_job(
        "store-sales", _run_store_sales, "folder with one CSV file or folder per shard"
    )
    store_parser.add_argument(
        "--shard-tables", action="store_true", help="also save each shard as a table"
    )
    store_parser.add_argument(
        "--quarantine", action="store_true", help="also save the faulty records"
    )
    web_parser = add_job("web-sales", _run_web_sales, "CSV file or folder")
    web_parser.add_argument("--postcodes", required=True, help="CSV file of postcodes")
    for ingest_parser in (store_parser, web_parser):
        ingest_parser.add_argument(
            "--keep-columns",
            action="store_true",
            help="keep further CSV columns, as text",
        )
    lines_help = "Parquet folder of cleaned store lines"
    confidence = basket_mining.CONFIDENCE
    add_job(
        "store-baskets",
        _run_store_baskets,
        lines_help,
        support=basket_mining.STORE_SUPPORT,
        confidence=confidence,
    )
    add_job(
        "web-baskets",
        _run_web_baskets,
        "text file or folder",
        support=basket_mining.WEB_SUPPORT,
        confidence=confidence,
    )
    add_job(
        "rule-network",
        _run_rule_network,
        lines_help,
        support=basket_mining.NETWORK_SUPPORT,
        confidence=basket_mining.NETWORK_CONFIDENCE,
        cut=basket_mining.NETWORK_CUT,
    )
    add_job(
        "stream", _run_stream, "folder into which Parquet files arrive"
    ).add_argument("job", choices=STREAMS)
    return parser
