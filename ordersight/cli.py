"""Identify the marketplace orders, sellers and products most likely to receive a bad review."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ordersight.complaints.batches import BatchLabeller
from ordersight.complaints.hosted import (
    API_KEY_ENV_VAR,
    HostedClassifier,
    build_system_prompt,
)
from ordersight.complaints.labels import get_labelled_complaints
from ordersight.complaints.replies import get_latest_batch_labels
from ordersight.complaints.reviews import MESSAGE_COLUMN, REVIEW_FACT_COLUMNS
from ordersight.complaints.taxonomy import with_starter_taxonomy
from ordersight.complaints.text_model import TextModelLabeller
from ordersight.jobs import (
    diagnostics,
    end_to_end,
    facts,
    features,
    ingest,
    labelling,
    scoring,
    sellers,
    training,
)
from ordersight.jobs.audit import audit_foreign_keys
from ordersight.models.classifiers import FOREST_DEPTH, OneClassError
from ordersight.operators.facts import order_facts
from ordersight.operators.features import LeakageError
from ordersight.plans.catalog import QUERIES
from ordersight.session import build_session
from ordersight.sources.label_log import LabelLog
from ordersight.sources.marketplace import Marketplace, MissingInputError
from ordersight.sources.schemas import CORE_TABLES
from ordersight.streaming.complaint_routing import ComplaintRoutingStream
from ordersight.streaming.micro_batches import read_table_stream
from ordersight.streaming.monthly_trend import MonthlyTrendStream
from ordersight.streaming.order_scoring import OrderScoringStream
from ordersight.streaming.seller_history import SellerHistoryStream
from ordersight.streaming.seller_risk import SellerRiskStream

STREAMS = {
    "monthly-trend": MonthlyTrendStream,
    "seller-risk": SellerRiskStream,
    "seller-history": SellerHistoryStream,
    "complaint-routing": ComplaintRoutingStream,
    "order-scoring": OrderScoringStream,
}

logger = logging.getLogger("ordersight")


def _run_ingest(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Load the CSV exports into the data folder."""
    file_names = {
        table: [name for file_table, name in options.file if file_table == table]
        for table, _ in options.file
    }
    tables = options.only or CORE_TABLES
    profile = ingest.ingest_exports(
        market.spark,
        options.exports,
        options.data,
        file_names,
        options.single_line,
        tables,
    )
    return profile.orderBy("table_name", "column_name")


def _run_audit(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Check foreign keys between the source tables and write the orphaned rows."""
    return audit_foreign_keys(market, f"{options.output}/audit").orderBy(
        "child_table", "child_column"
    )


def _run_pipeline(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Run facts, diagnostics, features and train in order."""
    return end_to_end.run_all(market.spark, options.data, options.output)


def _facts(market: Marketplace, options: argparse.Namespace) -> None:
    """Build the order fact table."""
    facts.write_order_facts(market, options.output)


def _run_refresh(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Merge orders and reviews from the data folder into the fact store, creating it on the first run."""
    store = facts.FactStore(market.spark, f"{options.output}/fact_store")
    if store.exists():
        if options.restate:
            store.restate(market)
        store.merge(market)
    else:
        store.rebuild(market)
    return store.read().groupBy("change_type").count()


def _run_diagnostics(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Write the outcome diagnostics as CSV tables."""
    if options.labels:
        label_log = LabelLog(market.spark, options.labels)
        if not label_log.exists():
            raise MissingInputError(
                f"Missing input: there is no label log at {options.labels}"
            )
        market = market.with_tables(label_log=label_log.read())
    return diagnostics.write_diagnostics(market, f"{options.output}/diagnostics")


def _run_features(market: Marketplace, options: argparse.Namespace) -> None:
    """Build and validate the feature table."""
    features.write_features(market, f"{options.output}/features")


def _run_train(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Train and compare the models, and save the production model."""
    return training.train_risk_model(
        market, f"{options.output}/model", forest_depth=options.forest_depth
    ).comparison


def _run_retrain(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Fit a new model for each held-out month, resuming where the previous run stopped."""
    scores = scoring.retrain_monthly(
        features.build_features(market), f"{options.output}/monthly_models"
    )
    return scores.groupBy("purchase_month", "n_train").count().orderBy("purchase_month")


def _run_score(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Score unreviewed orders with a saved model."""
    model = scoring.load_model(
        market.spark, options.model or f"{options.output}/model/model"
    )
    scores = scoring.write_scores(
        model, features.build_features(market).open_orders, options.output
    )
    return scores.orderBy("score", ascending=False)


def _run_sellers(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Write the seller risk ranking."""
    ranking = sellers.write_seller_ranking(market, options.output)
    return ranking.select(
        "risk_rank", "seller_id", "n_orders", "bad_review_rate_smoothed"
    ).orderBy("risk_rank")


def _build_labeller(
    market: Marketplace, options: argparse.Namespace
) -> labelling.Labeller | None:
    if options.text_model:
        return TextModelLabeller.fit(
            get_labelled_complaints(
                order_facts(market, REVIEW_FACT_COLUMNS), market["label_log"]
            )
        )
    if options.hosted:
        classifier = HostedClassifier(
            *options.hosted, build_system_prompt(market["complaint_taxonomy"])
        )
        # Fail fast on an invalid endpoint or API key, because failures in the label log are never retried.
        classifier([{"order_id": "0", MESSAGE_COLUMN: "Teste."}])
        rate_limits = {
            "max_parallel_calls": options.parallel_calls,
            "call_delay": options.pause,
            "retry_delay": 15.0,
        }
        return BatchLabeller(classifier, **rate_limits)
    return None


def _run_label(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Assign a complaint category to each negative review, using keyword matching by default."""
    output_dir = f"{options.output}/complaints"
    labelled = labelling.label_complaints(
        market, output_dir, _build_labeller(market, options), options.reviews_per_append
    )
    return (
        labelled.groupBy("category_id", "category_name").count().orderBy("category_id")
    )


def _run_route(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Route every bad review to a team, including reviews without text."""
    return (
        labelling.write_routed_orders(market, f"{options.output}/complaints")
        .groupBy("team", "split")
        .count()
    )


def _run_merge_labels(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Validate recorded classifier replies and merge their labels into the current labels table."""
    output_dir = f"{options.output}/complaints"
    incoming_labels = get_latest_batch_labels(
        labelling.validate_replies(market["classifier_calls"], output_dir)
    )
    return (
        labelling.merge_labels(market["label_log"], incoming_labels, output_dir)
        .groupBy("change_type")
        .count()
    )


def _run_stream(market: Marketplace, options: argparse.Namespace) -> DataFrame:
    """Incrementally update a table as Parquet files of reviews or orders land in a folder."""
    source_stream = read_table_stream(
        market.spark, options.arrivals, STREAMS[options.job].source
    )
    job = STREAMS[options.job](market, f"{options.output}/{options.job}")
    job.start(source_stream, options.interval).awaitTermination()
    return job.read()


def _run_query(market: Marketplace, options: argparse.Namespace) -> DataFrame | None:
    """Show or save the result of a predefined query."""
    result = QUERIES[options.name](market.spark, options.data)
    return result.write.parquet(options.save) if options.save else result


def _parse_export_name(text: str) -> tuple[str, str]:
    table, _, file_name = text.partition("=")
    if table not in CORE_TABLES or not file_name:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=NAME with one of {', '.join(CORE_TABLES)}"
        )
    return table, file_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordersight", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, requires_output: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        sub.add_argument(
            "--data",
            required=True,
            help="folder with the source tables, as <table>.parquet",
        )
        if requires_output:
            sub.add_argument("--output", required=True, help="folder for the results")
        sub.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows of the result to print",
        )
        sub.add_argument(
            "--starter-taxonomy",
            action="store_true",
            help="use the built-in complaint categories",
        )
        return sub

    sub = add_command("ingest", _run_ingest, requires_output=False)
    sub.add_argument(
        "--exports", required=True, help="folder with the exports, as <table>.csv"
    )
    append_kwargs = {"action": "append", "default": []}
    file_help = (
        "an export's own name; repeat it for the parts of one export, in their order"
    )
    sub.add_argument(
        "--file",
        **append_kwargs,
        type=_parse_export_name,
        metavar="TABLE=NAME",
        help=file_help,
    )
    table_kwargs = {**append_kwargs, "choices": CORE_TABLES, "metavar": "TABLE"}
    sub.add_argument(
        "--only", **table_kwargs, help="load just this table instead of all nine"
    )
    sub.add_argument(
        "--single-line",
        **table_kwargs,
        help="its fields hold no line breaks, which spares a pass",
    )
    add_command("audit", _run_audit)
    add_command("run", _run_pipeline)
    add_command("facts", _facts)
    add_command("refresh", _run_refresh).add_argument(
        "--restate",
        action="store_true",
        help="also take in changes to stored orders, such as their delivery",
    )
    add_command("diagnostics", _run_diagnostics).add_argument(
        "--labels", help="use the label_log that label wrote"
    )
    add_command("features", _run_features)
    add_command("train", _run_train).add_argument(
        "--forest-depth",
        type=int,
        choices=range(1, 31),
        default=FOREST_DEPTH,
        metavar="N",
        help="from 1 to 30",
    )
    add_command("retrain", _run_retrain)
    add_command("score", _run_score).add_argument(
        "--model", help="a saved model; by default that of train"
    )
    add_command("sellers", _run_sellers)

    sub = add_command("label", _run_label)
    method_group = sub.add_mutually_exclusive_group()
    method_group.add_argument(
        "--text-model", action="store_true", help="use a model learned from label_log"
    )
    method_group.add_argument(
        "--hosted",
        nargs=2,
        metavar=("URL", "MODEL"),
        help=f"use a chat-completions service; key: ${API_KEY_ENV_VAR}",
    )
    sub.add_argument(
        "--parallel-calls", type=int, default=4, help="calls to the service at a time"
    )
    sub.add_argument(
        "--pause", type=float, default=0.0, help="seconds to wait before each call"
    )
    sub.add_argument(
        "--reviews-per-append",
        type=int,
        help="the most labels in one segment of the log",
    )
    add_command("route", _run_route)
    add_command("merge-labels", _run_merge_labels)

    sub = add_command("stream", _run_stream)
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument("--arrivals", required=True, help="folder in which the files land")
    sub.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop after catching up"
    )

    sub = add_command("query", _run_query, requires_output=False)
    sub.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    sub.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    market = Marketplace(build_session(), options.data)
    try:
        result = options.action(
            with_starter_taxonomy(market) if options.starter_taxonomy else market,
            options,
        )
    except (
        MissingInputError,
        LeakageError,
        OneClassError,
        end_to_end.StageError,
    ) as error:
        logger.error("%s", error)
        return 1
    if result is not None:
        result.show(options.show, truncate=40)
    return 0
