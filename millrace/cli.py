"""Command-line interface: one subcommand per job, with arguments derived from the job's signature."""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Mapping, Sequence

from millrace.discovery import get_public_functions
from millrace.jobs import (
    accidents,
    directory,
    films,
    graphs,
    search,
    tables,
    text,
    tweets,
)
from millrace.session import build_session

JOBS = get_public_functions(
    text, films, accidents, tweets, directory, search, graphs, tables
)

# Help text is shared because a parameter name has the same meaning in every job.
PARAMETER_HELP = {
    "actors": "raw actor lists",
    "actresses": "raw actress lists",
    "articles": "the article files",
    "ascending": "put the rarest first",
    "by_rank": "combine the text score with the rank that set-ranks has stored",
    "counts": "lines of key, tab and count",
    "credits": "tab-separated credits",
    "damping": "the probability of following a link",
    "display": "write display strings",
    "edges": "lines of source, tab and target",
    "every": 'keep running and look for input this often, such as "10 seconds"',
    "explain": "write the parts of the scores",
    "export": "a new folder for a plain Parquet copy of the table",
    "from_pairs": "read the output of pair-costars",
    "gzip": "compress the output",
    "header_lines": "the lines to skip in each file",
    "index": "the folder of the index",
    "iterations": "the number of updates",
    "k": "how many to take",
    "keep_trailing": "count the empty tokens at the end of a line",
    "keywords": "what to look for, in any case",
    "language": "the language tag to keep",
    "limit": "the most lines to write",
    "log": "Parquet files of directory calls",
    "merge_namesakes": "treat series of one name and year as one",
    "min_matches": "the matching records that a burst needs",
    "min_score": "the score that a good rating needs",
    "min_share": "the share of matching records that a burst needs",
    "min_votes": "the votes that a good rating needs",
    "model": "the folder of the model",
    "n": "the words in an n-gram",
    "name": "the name of the query",
    "output": "the folder to write",
    "producer": "the folder that keeps the producer's progress",
    "quarantine": "a new folder for the unusable lines",
    "queries": "text files with one search per line",
    "ranks": "lines of page, tab and rank",
    "ratings": "the rating files",
    "raw": "take raw exports, and clean them on the way",
    "records": "Parquet files of topic records",
    "reverse": "sort backwards",
    "source": "the input: a file, a folder or a pattern",
    "starting": "where a new consumer starts: earliest or latest",
    "strict": "fail on a short line",
    "table": "a Parquet table",
    "tables": "the folder of Parquet tables",
    "title_boost": "the weight of a match in the title",
    "tolerance": "the share by which a rank may be off",
    "topic": "kafka://host:port/name, or a folder",
    "topics": "the number of topics",
    "tweets": "raw tweet exports",
    "users": "raw account exports",
    "weight": "how much PageRank counts",
    "work": "the folder that keeps finished steps for a later run",
}


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter, help_text: str
) -> None:
    """Add a job parameter as a positional argument, or as an option if it has a default."""
    annotation = parameter.annotation
    if annotation is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"type": (typing.get_args(annotation) or [annotation])[0]}
        if typing.get_origin(annotation) in (list, tuple):
            kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, help=help_text, **kwargs)
        return
    if parameter.default is not None:
        help_text += " (default: %(default)s)"
    subparser.add_argument(
        "--" + parameter.name.replace("_", "-"),
        default=parameter.default,
        help=help_text,
        **kwargs,
    )


def build_parser(
    program: str = "millrace",
    jobs: Mapping[str, Callable] = JOBS,
    parameter_help: Mapping[str, str] = PARAMETER_HELP,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a job and print its report as JSON."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter, parameter_help[parameter.name])
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the arguments, run the selected job and print its report as JSON."""
    arguments = vars((parser or build_parser()).parse_args(argv))
    job: Callable = arguments.pop("job")
    report = job(build_session(f"millrace {job.__name__}"), **arguments)
    print(json.dumps(report, ensure_ascii=False, indent=2))
