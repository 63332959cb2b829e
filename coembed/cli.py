"""Learn word and item vectors from co-occurrence counts on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from coembed.jobs import ingest, train
from coembed.queries import algebra, counts, lookups, models, scoring, training, updates
from coembed.session import build_session
from coembed.settings import DEFAULTS, UPDATE_RULES, INIT_DISTRIBUTIONS, Settings
from coembed.sources import triples
from coembed.sources.manifest import Manifest


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("coembed").setLevel(logging.INFO)
    arguments.command(arguments)


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions in :mod:`coembed.queries`, keyed by name."""
    return {
        name: job
        for module in (counts, models, training, updates, scoring, lookups, algebra)
        for name, job in vars(module).items()
        if inspect.isfunction(job) and job.__module__ == module.__name__
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("coembed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name,
            help=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        cmd.set_defaults(command=handler)
        return cmd

    train_cmd = add_command("train", _train)
    trial_cmd = add_command("trial", _trial)
    load_cmds = train_cmd, trial_cmd, add_command("ingest", _ingest)
    for input_cmd in (*load_cmds, add_command("audit", _audit)):
        input_cmd.add_argument(
            "input", help="text files with one triple 'i j x' per line"
        )
        input_cmd.add_argument("output", help="folder for the results")
    for load_cmd in load_cmds:
        load_cmd.add_argument(
            "--extra-fields", action="store_true", help="ignore further fields"
        )
        load_cmd.add_argument(
            "--crlf", action="store_true", help="accept CRLF line ends as well"
        )
    for model_cmd in (train_cmd, trial_cmd):
        model_cmd.add_argument(
            "--dim", type=int, default=DEFAULTS.dim, help="size of the vectors"
        )
        model_cmd.add_argument(
            "--vocab-size", type=int, help="give the model the ids from 1 to this"
        )
    train_cmd.add_argument(
        "--sample", type=float, default=1.0, help="share of the lines to train on"
    )
    train_cmd.add_argument(
        "--mirror", action="store_true", help="count each line in both directions"
    )
    train_cmd.add_argument(
        "--iterations", type=int, default=DEFAULTS.iterations, help="updates to run"
    )
    train_cmd.add_argument(
        "--eta", type=float, default=DEFAULTS.eta, help="learning rate"
    )
    train_cmd.add_argument(
        "--x-max", type=float, default=DEFAULTS.x_max, help="count of full weight"
    )
    train_cmd.add_argument(
        "--alpha", type=float, default=DEFAULTS.alpha, help="exponent of the weight"
    )
    train_cmd.add_argument(
        "--rule", choices=UPDATE_RULES, default=DEFAULTS.rule, help="update rule"
    )
    train_cmd.add_argument(
        "--start",
        choices=INIT_DISTRIBUTIONS,
        default=DEFAULTS.start,
        help="law of the start",
    )
    train_cmd.add_argument(
        "--tied", action="store_true", help="start both vectors of an id equal"
    )
    train_cmd.add_argument(
        "--seed", type=int, default=DEFAULTS.seed, help="seed of all draws"
    )

    superseded_cmd = add_command("superseded", _superseded)
    superseded_cmd.add_argument(
        "folder", help="the output folder of an incremental or streaming job"
    )
    superseded_cmd.add_argument(
        "--keep", type=int, default=2, help="the latest versions that stay readable"
    )

    add_command("list", _list)
    run_cmd = add_command("run", _run)
    run_cmd.add_argument(
        "job", choices=get_builtin_jobs(), metavar="job", help="a name from 'list'"
    )
    run_cmd.add_argument("data_dir", help="folder with the Parquet tables")
    run_cmd.add_argument(
        "--output", help="folder for its files, required if the job writes any"
    )
    run_cmd.add_argument(
        "--result", help="write the result here as Parquet instead of showing its top"
    )
    return parser


def _train(arguments: argparse.Namespace) -> None:
    """train on text triple files and save the model"""
    settings = Settings(*(getattr(arguments, field.name) for field in fields(Settings)))
    paths = arguments.input, arguments.output
    read_options = (
        arguments.vocab_size,
        arguments.sample,
        _get_line_format(arguments),
        arguments.mirror,
    )
    train.train_from_file(build_session(), *paths, settings, *read_options)


def _trial(arguments: argparse.Namespace) -> None:
    """try three lagged updates on a hundredth of the lines"""
    paths = (arguments.input, arguments.output)
    sizes = (arguments.dim, arguments.vocab_size)
    cells = train.trial_run(
        build_session(), *paths, *sizes, line_format=_get_line_format(arguments)
    )
    cells.write.parquet(f"{arguments.output}/cells")


def _ingest(arguments: argparse.Namespace) -> None:
    """sum text triple files into a table of cells"""
    paths = arguments.input, arguments.output
    ingest.ingest_triple_files(build_session(), *paths, _get_line_format(arguments))


def _get_line_format(arguments: argparse.Namespace) -> triples.LineFormat:
    return triples.LineFormat(arguments.extra_fields, arguments.crlf)


def _audit(arguments: argparse.Namespace) -> None:
    """report the faults and the column types of each text triple file"""
    lines = triples.read_numbered_lines(build_session(), arguments.input)
    triples.count_lines_by_status(lines).write.parquet(f"{arguments.output}/faults")
    triples.infer_schemas(lines).write.parquet(f"{arguments.output}/schemas")


def _superseded(arguments: argparse.Namespace) -> None:
    """list the stored tables that a job no longer needs"""
    for path in Manifest(build_session(), arguments.folder).superseded(arguments.keep):
        print(path)


def _list(_: argparse.Namespace) -> None:
    """list the ready-made jobs over a data folder"""
    jobs = get_builtin_jobs().items()
    print(
        "\n".join(
            f"{name:26}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs
        )
    )


def _run(arguments: argparse.Namespace) -> None:
    """run one ready-made job"""
    job = get_builtin_jobs()[arguments.job]
    writes_files = "output" in inspect.signature(job).parameters
    if writes_files and not arguments.output:
        raise SystemExit(
            f"{arguments.job} writes files; name their folder with --output"
        )
    if arguments.output and not writes_files:
        raise SystemExit(f"{arguments.job} writes no files of its own; use --result")
    options = {"output": arguments.output} if writes_files else {}
    result = job(build_session(), arguments.data_dir, **options)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show()
