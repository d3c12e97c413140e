"""Match, merge and analyse place datasets with Apache Spark."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from placematch import plans, streaming
from placematch.embeddings import NameEncoder, SentenceModelEncoder, word_vector_encoder
from placematch.errors import PlacematchError
from placematch.functions.geo import Box
from placematch.functions.scores import DEFAULT_THRESHOLD_M
from placematch.matching import serving
from placematch.matching.areas import DEFAULT_SEARCH_TERM
from placematch.matching.places import Snapshots
from placematch.plans.pipeline import STAGES, Sources, reconcile
from placematch.session import build_session
from placematch.sources.tables import read_table
from placematch.storage import WorkArea

# Streaming job name -> (job class, landing folders, reader for the static input in --data).
_STREAMING_JOBS = {
    "features": (streaming.FeatureFeed, ["pages"], None),
    "place-state": (streaming.PlaceStateTracker, ["responses"], None),
    "arrivals": (
        streaming.ArrivalMatcher,
        ["pages"],
        lambda *read_args: read_table(*read_args, "osm_raw"),
    ),
    "run-pairs": (streaming.RunPairer, ["pages", "responses"], None),
    "lookups": (streaming.LookupMonitor, ["requests"], Snapshots.read),
}

# Maps each job parameter that accepts a stored result to the table that holds it.
_STORED_TABLES_BY_PARAM = {
    "merged": "merged_places",
    "scored": "candidate_pairs_scored",
    "index": "lookup_index",
}


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs in ``placematch.plans``, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name == "inputs":
            continue
        module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _get_doc_summary(obj) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _get_job_settings(job: Callable) -> dict[str, object]:
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        p.name: p.default
        for p in parameters
        if p.name not in ("area", "encoder", *_STORED_TABLES_BY_PARAM)
    }


def _encoder(spark: SparkSession, args: argparse.Namespace) -> NameEncoder | None:
    if args.sentence_model:
        return SentenceModelEncoder(spark, args.sentence_model)
    return (
        word_vector_encoder(spark.read.parquet(args.word_vectors))
        if args.word_vectors
        else None
    )


def _get_serving_tables(area: WorkArea) -> list[DataFrame]:
    return [area.table(name) for name in (*STAGES["scores"], *STAGES["features"])]


def _reconcile(area: WorkArea, args: argparse.Namespace) -> None:
    """Run or resume the reconciliation, from raw data to stored, scored pairs."""
    if args.clean:
        area.purge()
    sources = Sources(
        **{f.name: getattr(args, f.name) for f in dataclasses.fields(Sources)}
    )
    settings = args.distance_threshold, args.redo_from, args.stop_after
    print(json.dumps(reconcile(area, sources, _encoder(area.spark, args), *settings)))


def _top(area: WorkArea, args: argparse.Namespace) -> None:
    """Print the best stored pairs as a GeoJSON FeatureCollection."""
    top_pairs = serving.top_pairs(*_get_serving_tables(area), args.limit)
    print(serving.as_feature_collection(top_pairs).first()[0])


def _lookup(area: WorkArea, args: argparse.Namespace) -> None:
    """Print the best stored pair for an id from either source as a GeoJSON Feature."""
    pair = serving.lookup_pair(*_get_serving_tables(area), args.id).first()
    if pair is None:
        raise PlacematchError(f"no pair has a place with the id {args.id}")
    print(pair.feature)


def _purge(area: WorkArea, args: argparse.Namespace) -> None:
    """Drop all tables and outputs of a work area, and list the folders that can now be deleted."""
    print(json.dumps({"dropped": area.purge(), "left_on_disk": area.retired_folders()}))


def _run(area: WorkArea, args: argparse.Namespace) -> None:
    """Run one batch job over a data folder."""
    job, options = get_batch_jobs()[args.job], {}
    defaults = _get_job_settings(job)
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise ValueError(
                f"{args.job} has the settings {list(defaults)}, but not {name}"
            )
        options[name] = _parse_setting_value(text, defaults[name])
    for name, default in defaults.items():
        if default is inspect.Parameter.empty and name not in options:
            raise ValueError(f"{args.job} needs --set {name}=...")
    dependencies = {"area": area, "encoder": _encoder(area.spark, args)}
    parameters = inspect.signature(job).parameters
    options |= {name: dependencies[name] for name in dependencies.keys() & parameters}
    if args.stored:
        for name in _STORED_TABLES_BY_PARAM.keys() & parameters:
            options[name] = _read_stored_table(area, _STORED_TABLES_BY_PARAM[name])
    result = job(area.spark, args.data, **options)
    if args.save_as:
        result = area.write_parquet(args.save_as, result)
        print(f"saved to {area.path(args.save_as)}")
    result.show(args.show)


def _read_stored_table(area: WorkArea, name: str) -> DataFrame:
    """Read the keyed table maintained by refreshes if it exists, otherwise the last full overwrite."""
    keyed_table = area.keyed_table(name, "poi_key")
    return keyed_table.read() if keyed_table.exists() else area.table(name)


def _parse_setting_value(text: str, default: object) -> object:
    if default is inspect.Parameter.empty or isinstance(default, (str, Box)):
        return text
    try:
        value = json.loads(text)
    except ValueError:
        raise ValueError(
            f"expected JSON for a value such as {default!r}, not {text!r}"
        ) from None
    return (
        dataclasses.replace(default, **value)
        if dataclasses.is_dataclass(default)
        else value
    )


def _stream(area: WorkArea, args: argparse.Namespace) -> None:
    """Run a streaming job over landing folders."""
    job_class, folders, read_static = _STREAMING_JOBS[args.stream]
    static_inputs = [read_static(area.spark, args.data)] if read_static else []
    job = job_class(
        area, *[getattr(args, folder) for folder in folders], *static_inputs
    )
    if args.every:
        job.start(args.state_partitions, processingTime=args.every)
        area.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(args.state_partitions)
        job.result().show()


def _box(text: str) -> Box:
    try:
        return Box.of(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None


def _list_jobs() -> None:
    for name, job in get_batch_jobs().items():
        print(
            f"{name}({', '.join(_get_job_settings(job))})\n    {_get_doc_summary(job)}"
        )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--area", required=True, help="root folder of the work area"
    )
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    common_parser.add_argument(
        "--verbose", action="store_true", help="log the progress of each step"
    )
    encoder_parser = argparse.ArgumentParser(add_help=False)
    encoder_group = encoder_parser.add_mutually_exclusive_group()
    encoder_group.add_argument("--word-vectors", help="Parquet table of token and vec")
    encoder_group.add_argument(
        "--sentence-model", help="folder with model.onnx and tokenizer.json"
    )

    parser = argparse.ArgumentParser(prog="placematch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the batch jobs and their settings.")

    def add_command(name: str, handler: Callable, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), parents=list(parents)
        )
        subparser.set_defaults(handler=handler)
        return subparser

    reconcile_parser = add_command(
        "reconcile", _reconcile, common_parser, encoder_parser
    )
    reconcile_parser.add_argument(
        "--fsq-export", help="bulk CSV export of the feed; preferred if present"
    )
    reconcile_parser.add_argument("--fsq-file", help="raw feed places as Parquet")
    reconcile_parser.add_argument("--fsq-pages", help="landing folder of feed pages")
    reconcile_parser.add_argument("--osm-file", help="raw map places as Parquet")
    reconcile_parser.add_argument(
        "--osm-responses", help="landing folder of map responses"
    )
    reconcile_parser.add_argument(
        "--bbox", dest="box", type=_box, help="min_lon,min_lat,max_lon,max_lat"
    )
    reconcile_parser.add_argument(
        "--search-term", default=DEFAULT_SEARCH_TERM, help="applies with --bbox"
    )
    reconcile_parser.add_argument(
        "--distance-threshold", type=float, default=DEFAULT_THRESHOLD_M
    )
    reconcile_parser.add_argument("--redo-from", choices=STAGES, default="candidates")
    reconcile_parser.add_argument("--stop-after", choices=STAGES, default="scores")
    reconcile_parser.add_argument(
        "--clean", action="store_true", help="purge the work area first"
    )

    add_command("top", _top, common_parser).add_argument(
        "--limit", type=int, default=serving.DEFAULT_LIMIT
    )
    add_command("lookup", _lookup, common_parser).add_argument("id")
    add_command("purge", _purge, common_parser)

    run_parser = add_command("run", _run, common_parser, encoder_parser)
    run_parser.add_argument("job", choices=get_batch_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="folder with the input tables"
    )
    run_parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    run_parser.add_argument(
        "--stored", action="store_true", help="use the area's stored matches"
    )
    run_parser.add_argument(
        "--save-as", help="also write the result to this file output of the area"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )

    stream_subparsers = add_command("stream", _stream).add_subparsers(
        dest="stream", required=True
    )
    for name, (job_class, folders, read_static) in _STREAMING_JOBS.items():
        stream_parser = stream_subparsers.add_parser(
            name, help=_get_doc_summary(job_class), parents=[common_parser]
        )
        stream_parser.add_argument(
            "--every", help="keep running with this trigger, such as '1 minute'"
        )
        stream_parser.add_argument(
            "--state-partitions", type=int, help="fixed by the first start"
        )
        for folder in folders:
            stream_parser.add_argument(
                f"--{folder}", required=True, help=f"landing folder of {folder}"
            )
        if read_static:
            stream_parser.add_argument(
                "--data", required=True, help="folder with the snapshots"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("placematch").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        spark = SparkSession.getActiveSession() or build_session(args.master)
        args.handler(WorkArea(spark, args.area), args)
    except (PlacematchError, AnalysisException, ValueError, FileNotFoundError) as error:
        print(f"placematch: {error}", file=sys.stderr)
        return 1
    return 0
