"""Command-line interface: ``python -m semblance list | job | run | stream``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from semblance import workflow
from semblance.model.network import Weights
from semblance.model.weights import latest_weights
from semblance.plans import (
    images,
    indexes,
    models,
    recommendations,
    releases,
    sampling,
    searches,
    training,
    vectors,
)
from semblance.session import build_session
from semblance.sources.dataset import SCHEMAS
from semblance.store.workspace import Workspace
from semblance.streaming import catalogue, ingest, serving
from semblance.streaming.runner import read_landing_stream

_JOB_MODULES = (
    images,
    sampling,
    vectors,
    searches,
    recommendations,
    indexes,
    models,
    training,
    releases,
)

# Maps each stream name to the input table whose rows arrive in its inbox.
_STREAMS = {
    "deliveries": "idx_manifest",
    "catalogue": "idx_manifest",
    "pictures": "png_files",
    "changes": "embedding_changes",
    "requests": "recommend_requests",
    "lookups": "recommend_requests",
    "searches": "search_requests",
    "outcomes": "recommend_requests",
}


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in ``plans`` whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("semblance").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "semblance", description="Similar-picture search on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name the jobs").set_defaults(command=_list_jobs)

    job_parser = subparsers.add_parser("job", help="run one job on a dataset")
    job_parser.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="NAME",
        help="one of the names that `list` prints",
    )
    job_parser.add_argument("--data", required=True, help="the dataset folder")
    job_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    job_parser.set_defaults(command=_run_job)

    run_parser = subparsers.add_parser(
        "run", help="go from delivered files to recommendations, or resume doing so"
    )
    run_parser.add_argument(
        "--manifest", required=True, help="the Parquet table of deliveries"
    )
    run_parser.add_argument(
        "--landing",
        required=True,
        help="the folder that the manifest's paths are relative to",
    )
    run_parser.add_argument(
        "--workspace",
        required=True,
        help="the folder for tables, pictures and the index",
    )
    run_parser.add_argument(
        "--name",
        default="default",
        help="stages that finished under this name are skipped",
    )
    run_parser.set_defaults(command=_run_workflow)

    stream_parser = subparsers.add_parser(
        "stream", help="handle what has landed in an inbox since the last call"
    )
    stream_parser.add_argument("name", choices=_STREAMS, help="what to do with it")
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files land"
    )
    stream_parser.add_argument(
        "--workspace",
        required=True,
        help="the folder for tables, the index and the stream's progress",
    )
    stream_parser.add_argument(
        "--landing",
        help="for deliveries, the folder that the manifest's paths are relative to",
    )
    stream_parser.add_argument(
        "--max-bytes",
        type=int,
        default=1 << 30,
        help="the most that one batch takes from the inbox",
    )
    stream_parser.set_defaults(command=_stream)
    return parser


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, function in discover_jobs().items():
        print(f"{name:30}{inspect.getdoc(function).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    result_df = discover_jobs()[arguments.name](
        _get_or_create_session(), arguments.data
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _run_workflow(arguments: argparse.Namespace) -> None:
    spark = _get_or_create_session()
    manifest_df = spark.read.schema(SCHEMAS["idx_manifest"]).parquet(arguments.manifest)
    stages = workflow.run_all(
        Workspace(spark, arguments.workspace),
        manifest_df,
        arguments.landing,
        run=arguments.name,
    )
    print(f"ran {', '.join(stages)}" if stages else "nothing was left to do")


def _stream(arguments: argparse.Namespace) -> None:
    if _STREAMS[arguments.name] == "idx_manifest" and not arguments.landing:
        raise SystemExit("deliveries need --landing")
    workspace = Workspace(_get_or_create_session(), arguments.workspace)
    stream_df = read_landing_stream(
        workspace.spark, arguments.inbox, _STREAMS[arguments.name], arguments.max_bytes
    )
    match arguments.name:
        case "deliveries":
            query = ingest.ingest_deliveries(stream_df, arguments.landing, workspace)
        case "catalogue":
            query = catalogue.keep_current(
                stream_df, arguments.landing, _load_latest_weights(workspace), workspace
            )
        case "pictures":
            query = ingest.embed_pictures(
                stream_df, _load_latest_weights(workspace), workspace
            )
        case "changes":
            query = ingest.sync_index(stream_df, workspace)
        case "requests":
            query = serving.answer_requests(
                stream_df, serving.make_live_index_recommender(workspace), workspace
            )
        case "lookups":
            query = serving.answer_requests(
                stream_df, serving.make_precomputed_recommender(workspace), workspace
            )
        case "searches":
            query = serving.answer_searches(stream_df, workspace)
        case _:
            query = serving.count_outcomes(
                stream_df, workspace.index().snapshot().vectors, workspace
            )
    query.awaitTermination()


def _load_latest_weights(workspace: Workspace) -> Weights:
    return latest_weights(workspace.table(workflow.WEIGHTS_TABLE).read())[1]


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
